from pyspark.sql import functions as F

from verdant.sources.publish import latest_published, publish


def test_latest_publish_wins_and_partitions_keep_columns(spark):
    first = spark.range(5).select(F.col("id").cast("int").alias("year_label"), F.lit("a").alias("v"))
    publish(first, "publish_test_table", partition_by=["year_label"])
    second = spark.range(3).select(F.col("id").cast("int").alias("year_label"), F.lit("b").alias("v"))
    out = publish(second, "publish_test_table", partition_by=["year_label"])
    assert out.columns == ["year_label", "v"]
    latest = latest_published(spark, "publish_test_table")
    assert sorted((r.year_label, r.v) for r in latest.collect()) == [(0, "b"), (1, "b"), (2, "b")]


def test_publish_many_logs_the_set_together(spark):
    from verdant.sources.publish import publish_many
    a = spark.range(2).select(F.col("id").alias("a"))
    b = spark.range(3).select(F.col("id").alias("b"))
    out = publish_many({"publish_set_a": a, "publish_set_b": b})
    assert out["publish_set_a"].count() == 2 and out["publish_set_b"].count() == 3
    assert latest_published(spark, "publish_set_b").count() == 3
