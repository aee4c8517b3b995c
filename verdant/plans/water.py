"""Water: tag, filter and collapse discovered water facts, keep the stored
water table in sync, and report on it.

Tagging and filtering are narrow (one scan stage). Collapsing groups by the
natural key ``(sheet_name, year, row_label)`` with partial aggregation before
the shuffle. The sync is one full outer join on that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from verdant.functions.rules import (
    WATER_INDEX, WATER_INTENSITY, WATER_NOTE, WATER_RATE, WATER_TOTAL, match_any, sql_any_keyword,
)
from verdant.functions.text import cut
from verdant.operators.latest import keep_latest
from verdant.operators.quality import density, duplicate_keys, ordered_sample, table_extent, text_report, trailing_years
from verdant.operators.sizing import broadcast_if_small
from verdant.operators.reconcile import action_counts, differs, next_ids, reconcile
from verdant.sources.publish import publish, publish_many
from verdant.sources.tables import Tables

NATURAL_KEY = ["sheet_name", "year", "row_label"]
FLAGS = ["is_rate_like", "is_intensity_like", "is_index_like", "is_total_like", "is_note_like"]
VOLUME_UNITS = ["m³", "m3"]
VALUE_CEILING = 100_000_000
WATER_UNIT = "m³"

# Default unit factors to cubic metres: (unit, base_unit, factor).
DEFAULT_FACTORS = [("m³", "m³", "1"), ("m3", "m³", "1"), ("l", "m³", "0.001"), ("ML", "m³", "1000")]


# ---------------------------------------------------------------------------
# Steps
# ---------------------------------------------------------------------------

def tag_water(facts: DataFrame) -> DataFrame:
    """Add the five 0/1 flags tested on the upper-cased label (NULL as empty)."""
    label = F.col("_label")
    return facts.withColumn("_label", F.upper(F.coalesce(F.col("row_label"), F.lit("")))).withColumns({
        "is_rate_like": match_any(label, WATER_RATE),
        "is_intensity_like": match_any(label, WATER_INTENSITY),
        "is_index_like": match_any(label, WATER_INDEX),
        "is_total_like": match_any(label, WATER_TOTAL),
        "is_note_like": match_any(label, WATER_NOTE),
    }).drop("_label")


def filter_water(tagged: DataFrame) -> DataFrame:
    """Keep volume rows in m³ that are no rate, intensity, index or total.

    The note flag does not filter. Values outside 0..100,000,000 become NULL
    and the row stays.
    """
    unit = F.lower(F.rtrim(F.col("derived_unit")))
    keep = unit.isin(VOLUME_UNITS) & (
        F.col("is_rate_like") + F.col("is_intensity_like") + F.col("is_index_like") + F.col("is_total_like") == 0
    )
    value = F.col("value")
    return tagged.filter(keep).withColumn(
        "value", F.when(value.between(0, VALUE_CEILING), value).cast(DecimalType(38, 6))
    )


def collapse_water(filtered: DataFrame) -> DataFrame:
    """One row per natural key: summed value, minimum category and subcategory, unit m³."""
    return filtered.groupBy(*NATURAL_KEY).agg(
        F.min("category").alias("category"),
        F.min("subcategory").alias("subcategory"),
        F.sum("value").cast(DecimalType(38, 6)).alias("value"),
    ).select(*NATURAL_KEY, "category", "subcategory", "value", F.lit(WATER_UNIT).alias("derived_unit"))


def factor_table(spark: SparkSession, factors=DEFAULT_FACTORS) -> DataFrame:
    """Unit factors as a DataFrame (unit, base_unit, factor)."""
    return spark.createDataFrame(list(factors), "unit string, base_unit string, factor string").select(
        "unit", "base_unit", F.col("factor").cast(DecimalType(20, 10)).alias("factor")
    )


def normalize_units(facts: DataFrame, factors: DataFrame, *keep: str) -> DataFrame:
    """Scale values to a base unit; unknown or NULL units pass through unchanged, and so do columns in ``keep``.

    ``factors`` is a caller's parameter table (unit, base_unit, factor) and is
    broadcast after a size check; units match exactly after trimming spaces.
    """
    f = factors.select(F.col("unit").alias("_f_unit"), F.col("base_unit").alias("_f_base"),
                       F.col("factor").alias("_f_factor"))
    joined = facts.join(broadcast_if_small(f), F.trim(facts["derived_unit"]) == f["_f_unit"], "left")
    matched = F.col("_f_unit").isNotNull()
    return joined.select(
        "sheet_name", "category", "subcategory", "year", "row_label",
        F.when(matched, (F.col("value") * F.col("_f_factor")).cast(DecimalType(38, 6)))
        .otherwise(F.col("value")).alias("value"),
        F.when(matched, F.col("_f_base")).otherwise(F.col("derived_unit")).alias("derived_unit"), *keep,
    )


def water_flag_totals(facts: DataFrame) -> DataFrame:
    """Rows carrying each exclusion flag, in one aggregation pass."""
    tagged = tag_water(facts)
    sums = tagged.agg(
        F.count_if(F.col("is_rate_like") == 1).alias("rates"),
        F.count_if(F.col("is_intensity_like") == 1).alias("intensity"),
        F.count_if(F.col("is_index_like") == 1).alias("index"),
        F.count_if(F.col("is_total_like") == 1).alias("totals"),
    )
    return sums.unpivot([], ["rates", "intensity", "index", "totals"], "flag", "row_count")


def sum_by_year(stored: DataFrame) -> DataFrame:
    """Water volume per year."""
    return stored.groupBy("year").agg(F.sum("value").cast(DecimalType(38, 6)).alias("water_m3"))


def sum_by_sheet_year(stored: DataFrame) -> DataFrame:
    """Water volume per sheet and year."""
    return stored.groupBy("sheet_name", "year").agg(F.sum("value").cast(DecimalType(38, 6)).alias("water_m3"))


def dedupe_stored(stored: DataFrame) -> DataFrame:
    """Newest ``load_dts`` per natural key, then the highest id."""
    return keep_latest(stored, NATURAL_KEY, ["load_dts", "water_yearly_id"])


def refresh_source(facts: DataFrame) -> DataFrame:
    """Collapsed facts ready to sync: empty labels read as NULL, NULL years left out."""
    cleaned = facts.withColumn("row_label", F.nullif(F.col("row_label"), F.lit("")))
    return collapse_water(filter_water(tag_water(cleaned))).filter(F.col("year").isNotNull())


def sync_water(stored: DataFrame, source: DataFrame, run_ts: Column) -> DataFrame:
    """Changes that bring the stored table in line with ``source``, with audit stamps."""
    target = dedupe_stored(stored)
    base_id = stored.agg(F.max("water_yearly_id")).scalar()

    def changed(t: Column, s: Column) -> Column:
        empty = F.lit("")
        return (
            differs(t["value"], s["value"], F.lit(0).cast(DecimalType(38, 6)))
            | differs(t["derived_unit"], s["derived_unit"], empty)
            | differs(t["category"], s["category"], empty)
            | differs(t["subcategory"], s["subcategory"], empty)
        )

    ch = reconcile(target, source, NATURAL_KEY, changed, null_safe=["row_label"])
    a, t, s = F.col("action"), F.col("_t"), F.col("_s")
    take_source = a.isin("insert", "update")

    def pick(name: str) -> Column:
        return F.when(take_source, s[name]).otherwise(t[name])

    return ch.select(
        F.when(a == "insert", next_ids(base_id)).otherwise(t["water_yearly_id"]).alias("water_yearly_id"),
        "sheet_name",
        pick("category").alias("category"),
        pick("subcategory").alias("subcategory"),
        "year",
        F.when(a == "insert", s["row_label"]).otherwise(t["row_label"]).alias("row_label"),
        pick("value").alias("value"),
        pick("derived_unit").alias("derived_unit"),
        F.when(take_source, run_ts.cast("timestamp")).otherwise(t["load_dts"]).alias("load_dts"),
        "action",
    )


def qa_filtered_report(facts: DataFrame, stored: DataFrame) -> DataFrame:
    """Text report over tagging, collapsed facts, yearly and sheet totals, and the stored extent."""
    collapsed = collapse_water(filter_water(tag_water(facts)))
    peek = ordered_sample(collapsed, [F.col("year").desc_nulls_last(), F.col("sheet_name").asc_nulls_first(),
                                      F.col("row_label").asc_nulls_first()], 200)
    latest_years = ordered_sample(sum_by_year(stored), [F.col("year").desc_nulls_last()], 25)
    extent = table_extent(stored)
    return text_report({
        "tag_counts": water_flag_totals(facts),
        "yearly_peek": peek.select("sheet_name", "year", cut("row_label", 300), "value"),
        "totals_by_year": latest_years,
        "by_sheet_year": sum_by_sheet_year(stored),
        "table_counts": extent.select(F.lit("water_yearly"), "row_count", "first_year", "last_year"),
    })


def qa_final_report(stored: DataFrame, current_year: int) -> DataFrame:
    """Text report on the stored table: density, duplicate keys, recent rows, largest values."""
    top = ordered_sample(stored.filter(F.col("value").isNotNull()), [
        F.col("value").desc(), F.col("sheet_name").asc_nulls_first(), F.col("year").asc_nulls_first(),
        F.col("row_label").asc_nulls_first(), F.col("water_yearly_id").asc_nulls_first()], 50)
    rows = ["sheet_name", "year", cut("row_label", 280), "value"]
    return text_report({
        "counts_by_year": density(stored),
        "dup_natural_keys": duplicate_keys(stored, NATURAL_KEY).select(
            "sheet_name", "year", cut("row_label", 280), "count"),
        "recent_sample": trailing_years(stored, 5, current_year).select(*rows),
        "top_outliers": top.select(*rows),
    })


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def normalize_water_units(spark: SparkSession, base: str) -> DataFrame:
    """Water facts scaled to cubic metres with the default factor table."""
    return normalize_units(Tables(spark, base).water_facts, factor_table(spark))


def water_filtered(spark: SparkSession, base: str) -> DataFrame:
    """Tagged water facts that are plausible volumes in m³."""
    return filter_water(tag_water(Tables(spark, base).water_facts))


def water_collapse(spark: SparkSession, base: str) -> DataFrame:
    """Filtered water facts summed per sheet, year and label."""
    return collapse_water(water_filtered(spark, base))


def water_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Stored water volume per year."""
    return sum_by_year(Tables(spark, base).water_yearly)


def water_by_sheet_year(spark: SparkSession, base: str) -> DataFrame:
    """Stored water volume per sheet and year."""
    return sum_by_sheet_year(Tables(spark, base).water_yearly)


def keep_latest_water(spark: SparkSession, base: str) -> DataFrame:
    """The stored water table with one row per natural key, the most recently loaded."""
    return dedupe_stored(Tables(spark, base).water_yearly)


def water_flag_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per exclusion flag over all water facts."""
    return water_flag_totals(Tables(spark, base).water_facts)


def water_refresh(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Sync collapsed water facts into the stored table.

    Writes the change set once, then publishes the next water table (deletes
    removed), the change counts and the yearly and per-sheet totals computed
    from the written table. Returns the change set.
    """
    t = Tables(spark, base)
    stamp = F.lit(run_ts) if run_ts is not None else F.current_timestamp()
    changes = publish(sync_water(t.water_yearly, refresh_source(t.water_facts), stamp), "water_changes")
    next_table = changes.filter(F.col("action") != "delete").drop("action")
    publish_many({
        "water_yearly_next": next_table,
        "water_sync_counts": action_counts(changes),
        "water_by_year": sum_by_year(next_table),
        "water_by_sheet_year": sum_by_sheet_year(next_table),
    })
    return changes


def water_qa_filtered(spark: SparkSession, base: str) -> DataFrame:
    """Text report over tagging, collapsed facts, totals and the stored table's extent."""
    t = Tables(spark, base)
    return qa_filtered_report(t.water_facts, t.water_yearly)


def water_qa_final(spark: SparkSession, base: str, current_year: int | None = None) -> DataFrame:
    """Text report on the stored water table: density, duplicate keys, recent rows, largest values."""
    year = current_year if current_year is not None else dt.date.today().year
    return qa_final_report(Tables(spark, base).water_yearly, year)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the same tables, used by the tests
# ---------------------------------------------------------------------------

_LABEL = "upper(coalesce(row_label, ''))"
WATER_TAGGED_SQL = f"""
SELECT *,
  CAST({sql_any_keyword(_LABEL, WATER_RATE)} AS INTEGER) AS is_rate_like,
  CAST({sql_any_keyword(_LABEL, WATER_INTENSITY)} AS INTEGER) AS is_intensity_like,
  CAST({sql_any_keyword(_LABEL, WATER_INDEX)} AS INTEGER) AS is_index_like,
  CAST({sql_any_keyword(_LABEL, WATER_TOTAL)} AS INTEGER) AS is_total_like,
  CAST({sql_any_keyword(_LABEL, WATER_NOTE)} AS INTEGER) AS is_note_like
FROM water_facts
"""

WATER_FILTERED_SQL = f"""
SELECT sheet_name, category, subcategory, year, row_label,
  CAST(CASE WHEN value BETWEEN 0 AND 100000000 THEN value END AS DECIMAL(38,6)) AS value,
  derived_unit, is_rate_like, is_intensity_like, is_index_like, is_total_like, is_note_like
FROM ({WATER_TAGGED_SQL}) t
WHERE lower(rtrim(derived_unit)) IN ('m³', 'm3')
  AND is_rate_like + is_intensity_like + is_index_like + is_total_like = 0
"""

WATER_COLLAPSE_SQL = f"""
SELECT sheet_name, year, row_label, min(category) AS category, min(subcategory) AS subcategory,
  CAST(sum(value) AS DECIMAL(38,6)) AS value, 'm³' AS derived_unit
FROM ({WATER_FILTERED_SQL}) f
GROUP BY sheet_name, year, row_label
"""

WATER_BY_YEAR_SQL = """
SELECT year, CAST(sum(value) AS DECIMAL(38,6)) AS water_m3 FROM water_yearly GROUP BY year
"""

WATER_BY_SHEET_YEAR_SQL = """
SELECT sheet_name, year, CAST(sum(value) AS DECIMAL(38,6)) AS water_m3
FROM water_yearly GROUP BY sheet_name, year
"""

KEEP_LATEST_WATER_SQL = """
SELECT water_yearly_id, sheet_name, category, subcategory, year, row_label, value, derived_unit, load_dts
FROM (
  SELECT *, row_number() OVER (PARTITION BY sheet_name, year, row_label
                               ORDER BY load_dts DESC, water_yearly_id DESC) AS rn
  FROM water_yearly) w
WHERE rn = 1
"""

WATER_FLAG_COUNTS_SQL = f"""
SELECT flag, row_count FROM (
  SELECT 'rates' AS flag, CAST(sum(is_rate_like) AS BIGINT) AS row_count FROM ({WATER_TAGGED_SQL}) a
  UNION ALL SELECT 'intensity', CAST(sum(is_intensity_like) AS BIGINT) FROM ({WATER_TAGGED_SQL}) b
  UNION ALL SELECT 'index', CAST(sum(is_index_like) AS BIGINT) FROM ({WATER_TAGGED_SQL}) c
  UNION ALL SELECT 'totals', CAST(sum(is_total_like) AS BIGINT) FROM ({WATER_TAGGED_SQL}) d)
"""

NORMALIZE_UNITS_SQL = """
WITH factors(unit, base_unit, factor) AS (
  VALUES ('m³', 'm³', CAST(1 AS DECIMAL(20,10))), ('m3', 'm³', CAST(1 AS DECIMAL(20,10))),
         ('l', 'm³', CAST(0.001 AS DECIMAL(20,10))), ('ML', 'm³', CAST(1000 AS DECIMAL(20,10))))
SELECT w.sheet_name, w.category, w.subcategory, w.year, w.row_label,
  CASE WHEN f.unit IS NOT NULL THEN CAST(w.value * f.factor AS DECIMAL(38,6)) ELSE w.value END AS value,
  CASE WHEN f.unit IS NOT NULL THEN f.base_unit ELSE w.derived_unit END AS derived_unit
FROM water_facts w LEFT JOIN factors f ON trim(w.derived_unit) = f.unit
"""

WATER_QA_FILTERED_SQL = f"""
WITH tags AS ({WATER_FLAG_COUNTS_SQL}),
coll AS ({WATER_COLLAPSE_SQL}),
yr AS ({WATER_BY_YEAR_SQL}),
sy AS ({WATER_BY_SHEET_YEAR_SQL})
SELECT 'tag_counts' AS section, flag AS k1, CAST(row_count AS VARCHAR) AS k2, NULL AS k3, NULL AS k4 FROM tags
UNION ALL SELECT * FROM (
  SELECT 'yearly_peek', sheet_name, CAST(year AS VARCHAR), substr(row_label, 1, 300), CAST(value AS VARCHAR)
  FROM coll ORDER BY year DESC NULLS LAST, sheet_name ASC NULLS FIRST, row_label ASC NULLS FIRST LIMIT 200)
UNION ALL SELECT * FROM (
  SELECT 'totals_by_year', CAST(year AS VARCHAR), CAST(water_m3 AS VARCHAR), NULL, NULL
  FROM yr ORDER BY year DESC NULLS LAST LIMIT 25)
UNION ALL SELECT 'by_sheet_year', sheet_name, CAST(year AS VARCHAR), CAST(water_m3 AS VARCHAR), NULL FROM sy
UNION ALL SELECT 'table_counts', 'water_yearly', CAST(count(*) AS VARCHAR), CAST(min(year) AS VARCHAR),
  CAST(max(year) AS VARCHAR) FROM water_yearly
"""

WATER_QA_FINAL_SQL = """
SELECT 'counts_by_year' AS section, CAST(year AS VARCHAR) AS k1, CAST(count(*) AS VARCHAR) AS k2,
  NULL AS k3, NULL AS k4 FROM water_yearly GROUP BY year
UNION ALL SELECT 'dup_natural_keys', sheet_name, CAST(year AS VARCHAR), substr(row_label, 1, 280),
  CAST(count(*) AS VARCHAR) FROM water_yearly GROUP BY sheet_name, year, row_label HAVING count(*) > 1
UNION ALL SELECT 'recent_sample', sheet_name, CAST(year AS VARCHAR), substr(row_label, 1, 280),
  CAST(value AS VARCHAR) FROM water_yearly WHERE year >= year(current_date) - 5
UNION ALL SELECT * FROM (
  SELECT 'top_outliers', sheet_name, CAST(year AS VARCHAR), substr(row_label, 1, 280), CAST(value AS VARCHAR)
  FROM water_yearly WHERE value IS NOT NULL
  ORDER BY value DESC, sheet_name ASC NULLS FIRST, year ASC NULLS FIRST, row_label ASC NULLS FIRST,
           water_yearly_id ASC NULLS FIRST LIMIT 50)
"""

# The sync at a run time given as $run_ts (a TIMESTAMP literal); ids of inserted rows are left NULL.
WATER_REFRESH_SQL = f"""
WITH src AS (
  SELECT * FROM ({WATER_COLLAPSE_SQL.replace(
      "FROM water_facts",
      "FROM (SELECT sheet_name, category, subcategory, year, nullif(row_label, '') AS row_label, value, "
      "derived_unit FROM water_facts) wf")}) c
  WHERE year IS NOT NULL),
tgt AS ({KEEP_LATEST_WATER_SQL}),
j AS (
  SELECT t.water_yearly_id AS t_id, t.sheet_name AS t_sheet, t.category AS t_cat, t.subcategory AS t_sub,
    t.year AS t_year, t.row_label AS t_label, t.value AS t_value, t.derived_unit AS t_unit, t.load_dts AS t_dts,
    s.sheet_name AS s_sheet, s.category AS s_cat, s.subcategory AS s_sub, s.year AS s_year,
    s.row_label AS s_label, s.value AS s_value, s.derived_unit AS s_unit,
    CASE WHEN t.sheet_name IS NULL THEN 'insert' WHEN s.sheet_name IS NULL THEN 'delete'
         WHEN coalesce(t.value, 0) <> coalesce(s.value, 0) OR coalesce(t.derived_unit, '') <> coalesce(s.derived_unit, '')
           OR coalesce(t.category, '') <> coalesce(s.category, '') OR coalesce(t.subcategory, '') <> coalesce(s.subcategory, '')
         THEN 'update' ELSE 'none' END AS action
  FROM tgt t FULL OUTER JOIN src s
    ON t.sheet_name = s.sheet_name AND t.year = s.year AND t.row_label IS NOT DISTINCT FROM s.row_label)
SELECT CASE WHEN action = 'insert' THEN NULL ELSE t_id END AS water_yearly_id,
  coalesce(t_sheet, s_sheet) AS sheet_name,
  CASE WHEN action IN ('insert', 'update') THEN s_cat ELSE t_cat END AS category,
  CASE WHEN action IN ('insert', 'update') THEN s_sub ELSE t_sub END AS subcategory,
  coalesce(t_year, s_year) AS year,
  CASE WHEN action = 'insert' THEN s_label ELSE t_label END AS row_label,
  CASE WHEN action IN ('insert', 'update') THEN s_value ELSE t_value END AS value,
  CASE WHEN action IN ('insert', 'update') THEN s_unit ELSE t_unit END AS derived_unit,
  CASE WHEN action IN ('insert', 'update') THEN $run_ts ELSE t_dts END AS load_dts,
  action
FROM j
"""
