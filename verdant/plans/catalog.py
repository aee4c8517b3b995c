"""Sheet catalog maintenance: upserts from sheet listings, hand-made
overrides, unit seeds and constraint checks before writing.

Parquet has no MERGE, identity columns or check constraints, so each job
computes the next table state with a keyed full outer join, stamps audit
columns from a run timestamp passed in by the caller, checks constraints as
a DataFrame of violations, and writes the result to a new location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from verdant.functions.text import loose_key
from verdant.operators.constraints import breaking_rows, broken_counts
from verdant.operators.reconcile import next_ids, reconcile
from verdant.plans.grid import category_lookup
from verdant.sources.publish import publish, publish_many
from verdant.sources.tables import Tables

CATALOG_KEY = ["year_label", "sheet_name"]
CATALOG_COLUMNS = ["sheet_id", "year_label", "sheet_name", "category", "source_file", "created_at", "updated_at"]

# Allowed catalog categories (case matters).
CATEGORIES = ["Environment", "Social", "Governance", "General"]
# Longest allowed text per catalog column, in characters.
LENGTH_LIMITS = {"sheet_name": 128, "category": 16, "source_file": 260}
NOT_NULL = ["year_label", "sheet_name", "category", "source_file"]

# Hand-made catalog entries for sheets no pillar workbook lists:
# (year_label, sheet_name, category, source_file).
MANUAL_ENTRIES = [
    (2024, "Composition of the Sustainabili", "General", "manual"),
    (2024, "Coverage", "General", "manual"),
    (2024, "Portfolio", "General", "manual"),
    (2023, "General Key Figures", "General", "manual"),
    (2022, "General Key Figures", "General", "manual"),
    (2022, "Investment in Maintenance", "General", "manual"),
]

# Default unit override: (sheet_name, year_label, unit); year_label -1 applies to every edition.
UNIT_SEEDS = [("Greenhouse Gas Balance", -1, "t CO2e")]


def _stamp(run_ts: dt.datetime | None) -> Column:
    return (F.lit(run_ts) if run_ts is not None else F.current_timestamp()).cast("timestamp")


def violations(entries: DataFrame) -> DataFrame:
    """One row per entry and broken rule: ``seq, year_label, sheet_name, rule``."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null_{c}")) for c in NOT_NULL]
    checks += [F.when(F.length(c) > n, F.lit(f"too_long_{c}")) for c, n in LENGTH_LIMITS.items()]
    checks.append(F.when(~F.col("category").isin(CATEGORIES), F.lit("bad_category")))
    return entries.select("seq", "year_label", "sheet_name",
                          F.explode(F.array_compact(F.array(*checks))).alias("rule"))


def is_valid(entries: DataFrame) -> Column:
    """True when an entry breaks no catalog constraint."""
    ok = F.lit(True)
    for c in NOT_NULL:
        ok = ok & F.col(c).isNotNull()
    for c, n in LENGTH_LIMITS.items():
        ok = ok & F.coalesce(F.length(c) <= n, F.lit(True))
    return ok & F.coalesce(F.col("category").isin(CATEGORIES), F.lit(False))


def listing_entries(listing: DataFrame) -> DataFrame:
    """Catalog entries of a sheet listing: the rows of pillar workbooks (non-NULL category)."""
    return listing.filter(F.col("category").isNotNull())


# Width of the seq ranges that split one key's entries across tasks in the upsert summary.
SEQ_RANGE = 1_000_000


def previous_entry(entries: DataFrame, seq_range: int = SEQ_RANGE) -> DataFrame:
    """Each entry with the category and file of the entry before it on its key.

    Adds ``_has_prev``, ``_prev_cat`` and ``_prev_src``. A sheet name can recur
    in every workbook of an edition, so one key may hold a large share of the
    entries. Entries are therefore grouped by key and ``seq`` range: ``lag``
    runs inside each (key, range) group, and the first entry of a range takes
    the last entry of the key's previous non-empty range, found with a window
    over one summary row per (key, range). No task holds more than one range
    of a key.
    """
    e = entries.withColumn("_range", F.floor(F.col("seq") / seq_range))
    inner = Window.partitionBy(*CATALOG_KEY, "_range").orderBy("seq")
    e = e.withColumns({"_lag_seq": F.lag("seq").over(inner), "_lag_cat": F.lag("category").over(inner),
                       "_lag_src": F.lag("source_file").over(inner)})
    last = e.groupBy(*CATALOG_KEY, "_range").agg(F.max(F.struct("seq", "category", "source_file")).alias("_last"))
    across = Window.partitionBy(*CATALOG_KEY).orderBy("_range")
    carry = last.select(*CATALOG_KEY, "_range", F.lag("_last").over(across).alias("_carry"))
    e = e.join(carry, [*CATALOG_KEY, "_range"], "left")
    in_range = F.col("_lag_seq").isNotNull()
    return e.select(
        *entries.columns,
        (in_range | F.col("_carry").isNotNull()).alias("_has_prev"),
        F.when(in_range, F.col("_lag_cat")).otherwise(F.col("_carry.category")).alias("_prev_cat"),
        F.when(in_range, F.col("_lag_src")).otherwise(F.col("_carry.source_file")).alias("_prev_src"),
    )


def upsert_summary(catalog: DataFrame, entries: DataFrame, seq_range: int = SEQ_RANGE) -> DataFrame:
    """Inserted, updated and unchanged counts per edition and incoming category.

    Entries apply in ``seq`` order; each is compared with the entry before it
    on its key, else with the stored row. NULL reads as empty.
    """
    stored = catalog.select(*CATALOG_KEY, F.col("category").alias("_st_cat"),
                            F.col("source_file").alias("_st_src"), F.lit(True).alias("_stored"))
    e = previous_entry(entries.select("seq", *CATALOG_KEY, "category", "source_file"), seq_range).join(
        stored, CATALOG_KEY, "left")
    has_prev = F.col("_has_prev")
    state_cat = F.when(has_prev, F.col("_prev_cat")).otherwise(F.col("_st_cat"))
    state_src = F.when(has_prev, F.col("_prev_src")).otherwise(F.col("_st_src"))
    empty = F.lit("")
    status = (
        F.when(~has_prev & F.col("_stored").isNull(), F.lit("inserted"))
        .when((F.coalesce(state_cat, empty) != F.coalesce(F.col("category"), empty))
              | (F.coalesce(state_src, empty) != F.coalesce(F.col("source_file"), empty)), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    s = F.col("_status")
    return e.withColumn("_status", status).groupBy("year_label", "category").agg(
        F.count_if(s == "inserted").alias("inserted"), F.count_if(s == "updated").alias("updated"),
        F.count_if(s == "unchanged").alias("unchanged"))


def upsert_catalog(catalog: DataFrame, entries: DataFrame, run_ts: Column) -> DataFrame:
    """Next catalog state: per key the entry with the highest ``seq`` is applied.

    New keys are inserted with a fresh id; stored keys whose category or file
    differ (NULL as empty) are updated; everything else stays. Nothing is
    deleted. Returns the catalog columns plus ``action``.
    """
    winners = entries.groupBy(*CATALOG_KEY).agg(
        F.max(F.struct("seq", "category", "source_file")).alias("_w")).select(
        *CATALOG_KEY, F.col("_w.category").alias("category"), F.col("_w.source_file").alias("source_file"))
    empty = F.lit("")

    def changed(t: Column, s: Column) -> Column:
        return ((F.coalesce(t["category"], empty) != F.coalesce(s["category"], empty))
                | (F.coalesce(t["source_file"], empty) != F.coalesce(s["source_file"], empty)))

    return _apply(catalog, winners, changed, run_ts, keep_deleted=True)


def apply_entries(catalog: DataFrame, entries: DataFrame, run_ts: dt.datetime | None = None,
                  seq_range: int = SEQ_RANGE) -> DataFrame:
    """Publish the next catalog, the entries that break a constraint and the counts of changes."""
    valid = entries.filter(is_valid(entries))
    out = publish_many({
        "catalog_quarantine": violations(entries),
        "catalog_upsert_counts": upsert_summary(catalog, valid, seq_range),
        "sheet_catalog": upsert_catalog(catalog, valid, _stamp(run_ts)),
    })
    return out["sheet_catalog"]


def override_catalog(catalog: DataFrame, manual: DataFrame, run_ts: Column) -> DataFrame:
    """Force hand-made entries in: a matching key is always overwritten and stamped."""
    return _apply(catalog, manual, lambda t, s: F.lit(True), run_ts, keep_deleted=True)


def _apply(catalog: DataFrame, entries: DataFrame, changed, run_ts: Column, keep_deleted: bool) -> DataFrame:
    base_id = catalog.agg(F.max("sheet_id")).scalar()
    ch = reconcile(catalog, entries.select(*CATALOG_KEY, "category", "source_file"), CATALOG_KEY, changed)
    a, t, s = F.col("action"), F.col("_t"), F.col("_s")
    # A stored key without an entry is kept as it is.
    action = F.when(a == "delete", F.lit("none")).otherwise(a)
    take_source = action.isin("insert", "update")
    return ch.select(
        F.when(action == "insert", next_ids(base_id)).otherwise(t["sheet_id"]).alias("sheet_id"),
        "year_label", "sheet_name",
        F.when(take_source, s["category"]).otherwise(t["category"]).alias("category"),
        F.when(take_source, s["source_file"]).otherwise(t["source_file"]).alias("source_file"),
        F.when(action == "insert", run_ts).otherwise(t["created_at"]).alias("created_at"),
        F.when(action == "update", run_ts).when(action == "insert", F.lit(None).cast("timestamp"))
        .otherwise(t["updated_at"]).alias("updated_at"),
        action.alias("action"),
    )


def manual_entries(spark: SparkSession, entries: Sequence[tuple] = MANUAL_ENTRIES) -> DataFrame:
    """Hand-made catalog entries as a DataFrame."""
    return spark.createDataFrame(list(entries), "year_label int, sheet_name string, category string, "
                                                "source_file string")


def unit_seeds(spark: SparkSession, seeds: Sequence[tuple] = UNIT_SEEDS) -> DataFrame:
    """Unit seeds as a DataFrame; a repeated key keeps its first seed."""
    first: dict[tuple, tuple] = {}
    for sheet, year, unit in seeds:
        first.setdefault((sheet, year), (sheet, year, unit))
    return spark.createDataFrame(list(first.values()), "sheet_name string, year_label int, unit string")


def seed_units(units: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every stored override plus each seed whose key is not stored yet."""
    missing = seeds.join(units.select("sheet_name", "year_label"), ["sheet_name", "year_label"], "left_anti")
    return units.select("sheet_name", "year_label", "unit").unionByName(missing.select("sheet_name", "year_label", "unit"))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def catalog_override(spark: SparkSession, base: str, run_ts: dt.datetime | None = None,
                     entries: Sequence[tuple] = MANUAL_ENTRIES) -> DataFrame:
    """Force the hand-made entries into the stored catalog and write the next snapshot."""
    out = override_catalog(Tables(spark, base).sheet_catalog, manual_entries(spark, entries), _stamp(run_ts))
    return publish(out, "sheet_catalog_override")


def seed_missing_units(spark: SparkSession, base: str, seeds: Sequence[tuple] = UNIT_SEEDS) -> DataFrame:
    """Stored unit overrides plus the default seeds whose key is not stored yet."""
    return seed_units(Tables(spark, base).sheet_units, unit_seeds(spark, seeds))


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    """Listing entries that break a catalog constraint, one row per broken rule."""
    return violations(listing_entries(Tables(spark, base).sheet_listing))


def catalog_upsert_summary(spark: SparkSession, base: str) -> DataFrame:
    """Inserted, updated and unchanged counts of applying the listing to the catalog."""
    t = Tables(spark, base)
    return upsert_summary(t.sheet_catalog, listing_entries(t.sheet_listing))


def catalog_refresh(spark: SparkSession, base: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Apply valid listing entries to the catalog and write the next catalog to a new folder.

    Entries breaking a constraint are quarantined (published apart, not
    applied). Also publishes the per-edition insert/update/unchanged counts.
    """
    t = Tables(spark, base)
    return apply_entries(t.sheet_catalog, listing_entries(t.sheet_listing), run_ts)


# Constraints of the stored tables: (rule, column or key columns, parameter).
STORED_TABLE_RULES = {
    "sheet_catalog": [
        *[("not_null", c, None) for c in [*NOT_NULL, "created_at"]],
        *[("too_long", c, n) for c, n in LENGTH_LIMITS.items()],
        ("bad_value", "category", CATEGORIES),
        ("unique", "sheet_id", None), ("unique", "year_label,sheet_name", None),
    ],
    "sheet_units": [
        *[("not_null", c, None) for c in ["sheet_name", "year_label", "unit"]],
        ("too_long", "sheet_name", 200), ("too_long", "unit", 100),
        ("unique", "sheet_name,year_label", None),
    ],
    "water_yearly": [
        *[("not_null", c, None) for c in ["sheet_name", "year", "derived_unit", "load_dts"]],
        ("too_long", "sheet_name", 255), ("too_long", "category", 255), ("too_long", "subcategory", 255),
        ("too_long", "row_label", 1000), ("too_long", "derived_unit", 50),
        ("unique", "water_yearly_id", None), ("unique", "sheet_name,year,row_label", None),
    ],
    "sheet_rows": [("unique", "source_file,sheet_name,row_num", None)],
}


def stored_table_checks(spark: SparkSession, base: str) -> DataFrame:
    """Rows that break each constraint of the stored tables; the rows themselves are published per table."""
    tables = {name: getattr(Tables(spark, base), name) for name in STORED_TABLE_RULES}
    publish_many({f"{name}_breaking_rows": breaking_rows(table, STORED_TABLE_RULES[name]) for name, table in tables.items()})
    counts = [broken_counts(table, STORED_TABLE_RULES[name]).select(F.lit(name).alias("table_name"), "rule", "checked", "broken")
              for name, table in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def name_pieces(name: Column) -> Column:
    """The distinct three-character pieces of a name, or the whole of a shorter one."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda k: F.substring(name, k, F.lit(3))))


def similar_entries(sheets: DataFrame, catalog: DataFrame) -> DataFrame:
    """The most similar catalog entry for each ``(year_label, sheet_name)``, with the share of pieces both names have.

    Names are compared without case and outer blanks. Only names that share a
    piece meet, in a join on pieces of distinct names. Equal scores go to the
    nearest edition, then the later one, then the first name.
    """
    def pieces(rows: DataFrame, name: str) -> DataFrame:
        names = rows.select(loose_key(F.col("sheet_name")).alias(name)).distinct()
        found = names.withColumn("pieces", name_pieces(F.col(name)))
        # The outer form keeps Spark from testing for empty lists, and so cutting up names, before they are made distinct.
        return found.select(name, F.size("pieces").alias(f"{name}_size"), F.explode_outer("pieces").alias("piece"))

    shared = F.count("*")
    scores = (pieces(sheets, "wanted").join(pieces(catalog, "known"), "piece")
              .groupBy("wanted", "known", "wanted_size", "known_size").agg(shared.alias("shared"))
              .select("wanted", "known", (F.col("shared") / (F.col("wanted_size") + F.col("known_size") - F.col("shared"))).alias("score")))
    entries = catalog.select(loose_key(F.col("sheet_name")).alias("known"), F.col("sheet_name").alias("name"),
                             F.col("year_label").alias("edition"), "category").distinct()
    rank = F.struct((-F.col("score")).alias("score"), F.abs(F.col("edition") - F.col("year_label")).alias("distance"),
                    (-F.col("edition")).alias("edition"), "name", "category")
    best = (sheets.withColumn("wanted", loose_key(F.col("sheet_name"))).join(scores, "wanted", "left").join(entries, "known", "left")
            .groupBy("year_label", "sheet_name").agg(F.min(F.when(F.col("score").isNotNull(), rank)).alias("best")))
    return best.select("year_label", "sheet_name", F.col("best.name").alias("suggested_name"),
                       (-F.col("best.edition")).alias("suggested_year"), "best.category",
                       F.coalesce(-F.col("best.score"), F.lit(0.0)).alias("score"))


def unmatched_sheet_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """A catalog entry to look at for every loaded sheet that the catalog lookup doesn't find."""
    t = Tables(spark, base)
    sheets = t.sheet_rows.select("year_label", "source_file", "sheet_name").distinct()
    unmatched = category_lookup(sheets, t.sheet_catalog).filter("match_kind = 'none'").select("year_label", "sheet_name").distinct()
    return similar_entries(unmatched, t.sheet_catalog)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

SEED_MISSING_UNITS_SQL = """
SELECT sheet_name, year_label, unit FROM sheet_units
UNION ALL SELECT 'Greenhouse Gas Balance', -1, 't CO2e'
WHERE NOT EXISTS (SELECT 1 FROM sheet_units WHERE sheet_name = 'Greenhouse Gas Balance' AND year_label = -1)
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH e AS (SELECT * FROM sheet_listing WHERE category IS NOT NULL)
SELECT seq, year_label, sheet_name, rule FROM (
  SELECT seq, year_label, sheet_name, 'not_null_year_label' AS rule FROM e WHERE year_label IS NULL
  UNION ALL SELECT seq, year_label, sheet_name, 'not_null_sheet_name' FROM e WHERE sheet_name IS NULL
  UNION ALL SELECT seq, year_label, sheet_name, 'not_null_category' FROM e WHERE category IS NULL
  UNION ALL SELECT seq, year_label, sheet_name, 'not_null_source_file' FROM e WHERE source_file IS NULL
  UNION ALL SELECT seq, year_label, sheet_name, 'too_long_sheet_name' FROM e WHERE length(sheet_name) > 128
  UNION ALL SELECT seq, year_label, sheet_name, 'too_long_category' FROM e WHERE length(category) > 16
  UNION ALL SELECT seq, year_label, sheet_name, 'too_long_source_file' FROM e WHERE length(source_file) > 260
  UNION ALL SELECT seq, year_label, sheet_name, 'bad_category' FROM e
    WHERE category NOT IN ('Environment', 'Social', 'Governance', 'General'))
"""

CATALOG_UPSERT_SUMMARY_SQL = """
WITH e AS (
  SELECT seq, year_label, sheet_name, category, source_file,
    lag(seq) OVER w AS prev_seq, lag(category) OVER w AS prev_cat, lag(source_file) OVER w AS prev_src
  FROM sheet_listing WHERE category IS NOT NULL
  WINDOW w AS (PARTITION BY year_label, sheet_name ORDER BY seq)),
s AS (SELECT e.*, c.category AS st_cat, c.source_file AS st_src, c.sheet_id IS NOT NULL AS stored
      FROM e LEFT JOIN sheet_catalog c USING (year_label, sheet_name)),
x AS (SELECT *, CASE
        WHEN prev_seq IS NULL AND NOT stored THEN 'inserted'
        WHEN coalesce(CASE WHEN prev_seq IS NOT NULL THEN prev_cat ELSE st_cat END, '') <> coalesce(category, '')
          OR coalesce(CASE WHEN prev_seq IS NOT NULL THEN prev_src ELSE st_src END, '') <> coalesce(source_file, '')
          THEN 'updated' ELSE 'unchanged' END AS status FROM s)
SELECT year_label, category, count(*) FILTER (WHERE status = 'inserted') AS inserted,
  count(*) FILTER (WHERE status = 'updated') AS updated,
  count(*) FILTER (WHERE status = 'unchanged') AS unchanged
FROM x GROUP BY year_label, category
"""

# The next catalog at a run time given as $run_ts (a TIMESTAMP literal); ids of inserted keys are left NULL.
CATALOG_REFRESH_SQL = """
WITH e AS (
  SELECT * FROM sheet_listing
  WHERE category IS NOT NULL AND year_label IS NOT NULL AND sheet_name IS NOT NULL AND source_file IS NOT NULL
    AND length(sheet_name) <= 128 AND length(category) <= 16 AND length(source_file) <= 260
    AND category IN ('Environment', 'Social', 'Governance', 'General')),
w AS (SELECT year_label, sheet_name, arg_max(category, seq) AS category, arg_max(source_file, seq) AS source_file
      FROM e GROUP BY year_label, sheet_name),
j AS (
  SELECT c.sheet_id, coalesce(c.year_label, w.year_label) AS year_label,
    coalesce(c.sheet_name, w.sheet_name) AS sheet_name,
    c.category AS c_cat, c.source_file AS c_src, c.created_at, c.updated_at,
    w.category AS w_cat, w.source_file AS w_src,
    CASE WHEN c.sheet_id IS NULL THEN 'insert' WHEN w.sheet_name IS NULL THEN 'none'
         WHEN coalesce(c.category, '') <> coalesce(w.category, '') OR coalesce(c.source_file, '') <> coalesce(w.source_file, '')
         THEN 'update' ELSE 'none' END AS action
  FROM sheet_catalog c FULL OUTER JOIN w ON c.year_label = w.year_label AND c.sheet_name = w.sheet_name)
SELECT CASE WHEN action = 'insert' THEN NULL ELSE sheet_id END AS sheet_id, year_label, sheet_name,
  CASE WHEN action IN ('insert', 'update') THEN w_cat ELSE c_cat END AS category,
  CASE WHEN action IN ('insert', 'update') THEN w_src ELSE c_src END AS source_file,
  CASE WHEN action = 'insert' THEN $run_ts ELSE created_at END AS created_at,
  CASE WHEN action = 'update' THEN $run_ts WHEN action = 'insert' THEN NULL ELSE updated_at END AS updated_at,
  action
FROM j
"""

# The catalog after forcing the default entries in at $run_ts; ids of inserted keys are left NULL.
CATALOG_OVERRIDE_SQL = """
WITH m(year_label, sheet_name, category, source_file) AS (VALUES
  (2024, 'Composition of the Sustainabili', 'General', 'manual'), (2024, 'Coverage', 'General', 'manual'),
  (2024, 'Portfolio', 'General', 'manual'), (2023, 'General Key Figures', 'General', 'manual'),
  (2022, 'General Key Figures', 'General', 'manual'), (2022, 'Investment in Maintenance', 'General', 'manual'))
SELECT CASE WHEN c.sheet_id IS NULL THEN NULL ELSE c.sheet_id END AS sheet_id,
  CAST(coalesce(c.year_label, m.year_label) AS INTEGER) AS year_label, coalesce(c.sheet_name, m.sheet_name) AS sheet_name,
  CASE WHEN m.sheet_name IS NOT NULL THEN m.category ELSE c.category END AS category,
  CASE WHEN m.sheet_name IS NOT NULL THEN m.source_file ELSE c.source_file END AS source_file,
  CASE WHEN c.sheet_id IS NULL THEN $run_ts ELSE c.created_at END AS created_at,
  CASE WHEN c.sheet_id IS NULL THEN NULL WHEN m.sheet_name IS NOT NULL THEN $run_ts ELSE c.updated_at END AS updated_at,
  CASE WHEN c.sheet_id IS NULL THEN 'insert' WHEN m.sheet_name IS NOT NULL THEN 'update' ELSE 'none' END AS action
FROM sheet_catalog c FULL OUTER JOIN m ON c.year_label = m.year_label AND c.sheet_name = m.sheet_name
"""
