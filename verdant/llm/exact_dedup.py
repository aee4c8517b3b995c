"""Exact duplicate documents by sorting their content.

Texts are equal when they are the same after each run of white space is
replaced by one space. Sampled splitters range-partition the rows on the
leading characters of the normalised text and its digest, Spark's external
sort puts equal texts next to each other, and neighbours are compared in full.

A text that a large share of all rows repeats is dealt over slices, each
sorted by a different task; the slices' first rows are then merged by digest.

Defined results: a null text counts as empty; a null id sorts after all
others; of rows with the same id and text exactly one is kept; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.sources.tables import read_table

SLICE_ROWS = 20_000  # copies of one text that one task sorts, about
HEAD_CHARS = 32  # leading characters in the splitters, which keeps their sample small


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``."""
    plain = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = docs.select(F.col(id_col).alias("id"), plain.alias("plain")).withColumn("sha", F.sha2("plain", 256))

    # At most one text in SLICE_ROWS rows can be this frequent, so the table stays small.
    frequent = (rows.groupBy("sha").count().filter(F.col("count") > SLICE_ROWS)
                .select("sha", F.ceil(F.col("count") / SLICE_ROWS).alias("slices")))
    rows = (rows.join(frequent, "sha", "left")
            .withColumn("slice", F.pmod(F.xxhash64("id"), F.coalesce("slices", F.lit(1))))
            .withColumn("head", F.substring("plain", 1, HEAD_CHARS)))

    run = ["head", "sha", "slice", "plain"]
    ordered = Window.partitionBy(*run).orderBy(F.col("id").asc_nulls_last())
    compared = (rows.repartitionByRange("head", "sha", "slice")
                .withColumn("place", F.row_number().over(ordered))
                .select("id", "sha", "slice", "place"))

    first = F.struct(F.col("id").isNull().alias("none"), F.col("id").alias("id"), F.col("slice").alias("slice"))
    sliced = compared.groupBy("sha", "slice").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    groups = (sliced.groupBy("sha")
              .agg(F.min(first).alias("first"), F.sum("n").alias("size"), F.collect_list("slice").alias("slices"))
              .select("sha", "first", "size", F.explode("slices").alias("slice")))
    kept = (F.col("place") == 1) & (F.col("slice") == F.col("first.slice"))
    return compared.join(groups, ["sha", "slice"]).select(
        F.col("id").alias(id_col),
        F.col("first.id").alias("keep_id"),
        F.col("size").alias("group_size"),
        kept.alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(read_table(spark, base, "documents"))


DOCUMENT_DUPLICATES_SQL = r"""
WITH d AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER g AS keep_id,
       count(*) OVER g AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept,
       text_sha256
FROM d
WINDOW g AS (PARTITION BY text_sha256)
"""
