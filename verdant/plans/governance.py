"""Governance: flag, classify and aggregate governance facts.

Rows are flagged as rates (label), currency amounts (unit, ignoring case and
accents through a collation) or totals, given one of nine topics by the first
matching keyword rule, and aggregated per year and topic into count, rate and
amount marts in a single grouped pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from verdant.functions.numbers import sql_exact_mean
from verdant.functions.rules import (
    GOVERNANCE_CURRENCY, GOVERNANCE_RATE, GOVERNANCE_TOPICS, GOVERNANCE_TOTAL, any_keyword, match_first,
    sql_any_keyword, sql_match_first,
)
from verdant.operators.quality import density
from verdant.sources.publish import publish, publish_many
from verdant.sources.tables import Tables

DEC = DecimalType(38, 6)
STREAMS = ["count", "rate", "amount"]
SECTIONS = {"count": "counts_by_year", "rate": "rates_by_year", "amount": "amounts_by_year"}


def currency_unit(unit: Column) -> Column:
    """True when the unit mentions EUR in any case or accent form; NULL unit is false."""
    return F.coalesce(F.contains(F.collate(unit, "UNICODE_CI_AI"), F.lit(GOVERNANCE_CURRENCY)), F.lit(False))


def classify_governance(gov: DataFrame, *keep: str) -> DataFrame:
    """Non-total rows with a value, flagged, with a topic and a metric type; columns in ``keep`` stay."""
    kept = gov.filter(F.col("value_num").isNotNull() & ~any_keyword(F.lower(F.col("label_norm")), GOVERNANCE_TOTAL))
    # Columns of their own, so each is worked out once for a fact.
    labelled = kept.withColumns({"_label": F.lower(F.col("label_norm")), "_currency": currency_unit(F.col("derived_unit"))})
    label, rate, currency = map(F.col, ("_label", "_rate", "_currency"))
    return labelled.withColumn("_rate", any_keyword(label, GOVERNANCE_RATE)).select(
        "year", "source", "sheet", "row_label", "value_num", "derived_unit", "label_norm",
        rate.cast("int").alias("is_rate_like"),
        currency.cast("int").alias("is_currency_like"),
        match_first(label, GOVERNANCE_TOPICS).alias("measure_group"),
        F.when(rate, F.lit("rate")).when(currency, F.lit("amount")).otherwise(F.lit("count")).alias("metric_type"), *keep,
    )


def governance_marts(gov: DataFrame) -> DataFrame:
    """All three marts in one pass: ``(stream, year, metric, value_num)``.

    Counts and amounts are sums, rates are means rounded half away from zero
    to six places. A NULL year is its own group.
    """
    c = classify_governance(gov)
    agg = c.groupBy(F.col("metric_type").alias("stream"), "year", F.col("measure_group").alias("metric")).agg(
        F.sum("value_num").alias("s"), F.count("value_num").alias("n"))
    value = F.when(F.col("stream") == "rate", F.try_divide(F.col("s"), F.col("n"))).otherwise(F.col("s"))
    return agg.select("stream", "year", "metric", value.cast(DEC).alias("value_num"))


def stream_mart(marts: DataFrame, stream: str, metric_name: str, value_name: str = "value_num") -> DataFrame:
    """One governance mart of the long marts, with its columns named as the mart names them."""
    return marts.filter(F.col("stream") == stream).select(
        "year", F.col("metric").alias(metric_name), F.col("value_num").alias(value_name))


def top_topics(marts: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` topics per stream at the latest year of all classified rows."""
    y = marts.agg(F.max("year")).scalar()
    w = Window.partitionBy("stream").orderBy(F.col("value_num").desc_nulls_last(), F.col("metric").asc())
    return marts.filter(F.col("year") == y).withColumn("_r", F.row_number().over(w)).filter(
        F.col("_r") <= k).select("stream", "metric", "value_num", "year")


def _streams(spark: SparkSession) -> DataFrame:
    """The three streams with the prefix of their release figures."""
    return spark.createDataFrame([("count", "counts"), ("rate", "rates"), ("amount", "amounts")],
                                 "stream string, prefix string")


def _marts(spark: SparkSession, base: str) -> DataFrame:
    return governance_marts(Tables(spark, base).governance_facts)


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def governance_classified(spark: SparkSession, base: str) -> DataFrame:
    """Governance facts with flags, topic and metric type; totals and empty values left out."""
    return classify_governance(Tables(spark, base).governance_facts)


def governance_counts(spark: SparkSession, base: str) -> DataFrame:
    """Yearly sums of governance counts per topic."""
    return stream_mart(_marts(spark, base), "count", "measure_group")


def governance_rates(spark: SparkSession, base: str) -> DataFrame:
    """Yearly means of governance rates per topic."""
    return stream_mart(_marts(spark, base), "rate", "rate_metric")


def governance_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Yearly sums of governance currency amounts per topic, as stated."""
    return stream_mart(_marts(spark, base), "amount", "measure_group", "amount_eur")


def governance_cards(spark: SparkSession, base: str) -> DataFrame:
    """Top five topics per stream at the latest year."""
    return top_topics(_marts(spark, base))


def governance_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Per topic, the number of count, rate and amount rows."""
    t = F.col("metric_type")
    return governance_classified(spark, base).groupBy("measure_group").agg(
        F.count_if(t == "count").alias("n_count_rows"),
        F.count_if(t == "rate").alias("n_rate_rows"),
        F.count_if(t == "amount").alias("n_amount_rows"))


def governance_recent_marts(spark: SparkSession, base: str) -> DataFrame:
    """Governance mart rows of the sixteen years up to each mart's latest year."""
    marts = _marts(spark, base)
    latest = F.coalesce(F.max("year").over(Window.partitionBy("stream")), F.lit(0))
    section = F.when(F.col("stream") == "count", F.lit(SECTIONS["count"])).when(
        F.col("stream") == "rate", F.lit(SECTIONS["rate"])).otherwise(F.lit(SECTIONS["amount"]))
    return marts.withColumn("_y", latest).filter(F.col("year") >= F.col("_y") - 15).select(
        section.alias("section"), "year", "metric", "value_num")


def governance_density(spark: SparkSession, base: str) -> DataFrame:
    """Governance facts per year before any filter, NULL year included."""
    return density(Tables(spark, base).governance_facts)


def governance_top_outliers(spark: SparkSession, base: str) -> DataFrame:
    """The fifty governance count facts with the largest absolute values."""
    rows = governance_classified(spark, base).filter(F.col("metric_type") == "count")
    return rows.orderBy(F.abs("value_num").desc(), F.col("year").asc_nulls_first(),
                        F.col("measure_group").asc_nulls_first(), F.col("value_num").asc()).limit(50).select(
        "year", "measure_group", "value_num")


def governance_latest_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows of each governance mart in total and at the latest year of all three."""
    marts = _marts(spark, base)
    y = marts.agg(F.max("year")).scalar()
    per = marts.groupBy("stream").agg(F.count(F.lit(1)).alias("total"),
                                      F.count_if(F.col("year") == y).alias("latest"))
    full = _streams(spark).join(per, "stream", "left")
    prefix = F.col("prefix")
    return full.select(
        F.explode(F.array(
            F.struct(F.concat(prefix, F.lit("_total")).alias("metric"),
                     F.coalesce("total", F.lit(0)).cast("bigint").alias("val")),
            F.struct(F.concat(prefix, F.lit("_latest")).alias("metric"),
                     F.coalesce("latest", F.lit(0)).cast("bigint").alias("val")),
        )).alias("r")).select("r.metric", "r.val")


def governance_marts_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Publish the three marts and the top-five cards; return the marts as one long table."""
    marts = publish(_marts(spark, base), "governance_marts")
    publish_many({
        "governance_counts": stream_mart(marts, "count", "measure_group"),
        "governance_rates": stream_mart(marts, "rate", "rate_metric"),
        "governance_amounts": stream_mart(marts, "amount", "measure_group", "amount_eur"),
        "governance_cards": top_topics(marts),
    })
    return marts


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_L = "lower(label_norm)"
GOVERNANCE_CLASSIFIED_SQL = f"""
SELECT year, source, sheet, row_label, value_num, derived_unit, label_norm, is_rate_like, is_currency_like,
  measure_group,
  CASE WHEN is_rate_like = 1 THEN 'rate' WHEN is_currency_like = 1 THEN 'amount' ELSE 'count' END AS metric_type
FROM (
  SELECT *, CAST({sql_any_keyword(_L, GOVERNANCE_RATE)} AS INTEGER) AS is_rate_like,
    CAST(contains(lower(strip_accents(coalesce(derived_unit, ''))), 'eur') AS INTEGER) AS is_currency_like,
    {sql_match_first(_L, GOVERNANCE_TOPICS)} AS measure_group
  FROM governance_facts
  WHERE value_num IS NOT NULL AND NOT {sql_any_keyword(_L, GOVERNANCE_TOTAL)}) g
"""

GOVERNANCE_COUNTS_SQL = f"""
SELECT year, measure_group, CAST(sum(value_num) AS DECIMAL(38,6)) AS value_num
FROM ({GOVERNANCE_CLASSIFIED_SQL}) c WHERE metric_type = 'count' GROUP BY year, measure_group
"""

GOVERNANCE_RATES_SQL = f"""
SELECT year, measure_group AS rate_metric, {sql_exact_mean('value_num')} AS value_num
FROM ({GOVERNANCE_CLASSIFIED_SQL}) c WHERE metric_type = 'rate' GROUP BY year, measure_group
"""

GOVERNANCE_AMOUNTS_SQL = f"""
SELECT year, measure_group, CAST(sum(value_num) AS DECIMAL(38,6)) AS amount_eur
FROM ({GOVERNANCE_CLASSIFIED_SQL}) c WHERE metric_type = 'amount' GROUP BY year, measure_group
"""

GOVERNANCE_MARTS_SQL = f"""
SELECT 'count' AS stream, year, measure_group AS metric, value_num FROM ({GOVERNANCE_COUNTS_SQL}) a
UNION ALL SELECT 'rate', year, rate_metric, value_num FROM ({GOVERNANCE_RATES_SQL}) b
UNION ALL SELECT 'amount', year, measure_group, amount_eur FROM ({GOVERNANCE_AMOUNTS_SQL}) c
"""

GOVERNANCE_CARDS_SQL = f"""
SELECT stream, metric, value_num, year FROM (
  SELECT *, row_number() OVER (PARTITION BY stream ORDER BY value_num DESC NULLS LAST, metric ASC) AS r
  FROM ({GOVERNANCE_MARTS_SQL}) m
  WHERE year = (SELECT max(year) FROM ({GOVERNANCE_CLASSIFIED_SQL}) c)) t
WHERE r <= 5
"""

GOVERNANCE_CANDIDATES_SQL = f"""
SELECT measure_group, count(*) FILTER (WHERE metric_type = 'count') AS n_count_rows,
  count(*) FILTER (WHERE metric_type = 'rate') AS n_rate_rows,
  count(*) FILTER (WHERE metric_type = 'amount') AS n_amount_rows
FROM ({GOVERNANCE_CLASSIFIED_SQL}) c GROUP BY measure_group
"""

GOVERNANCE_RECENT_MARTS_SQL = f"""
SELECT CASE stream WHEN 'count' THEN 'counts_by_year' WHEN 'rate' THEN 'rates_by_year'
       ELSE 'amounts_by_year' END AS section, year, metric, value_num
FROM (SELECT *, coalesce(max(year) OVER (PARTITION BY stream), 0) AS y FROM ({GOVERNANCE_MARTS_SQL}) m) t
WHERE year >= y - 15
"""

GOVERNANCE_DENSITY_SQL = "SELECT year, count(*) AS row_count FROM governance_facts GROUP BY year"

GOVERNANCE_TOP_OUTLIERS_SQL = f"""
SELECT year, measure_group, value_num FROM ({GOVERNANCE_CLASSIFIED_SQL}) c WHERE metric_type = 'count'
ORDER BY abs(value_num) DESC, year ASC NULLS FIRST, measure_group ASC NULLS FIRST, value_num ASC LIMIT 50
"""

GOVERNANCE_LATEST_COUNTS_SQL = f"""
WITH m AS ({GOVERNANCE_MARTS_SQL}), y AS (SELECT max(year) AS y FROM m),
s(stream, prefix) AS (VALUES ('count', 'counts'), ('rate', 'rates'), ('amount', 'amounts'))
SELECT s.prefix || '_total' AS metric, CAST(count(m.stream) AS BIGINT) AS val
FROM s LEFT JOIN m ON m.stream = s.stream GROUP BY s.prefix
UNION ALL
SELECT s.prefix || '_latest', CAST(count(m.stream) AS BIGINT)
FROM s LEFT JOIN m ON m.stream = s.stream AND m.year = (SELECT y FROM y) GROUP BY s.prefix
"""
