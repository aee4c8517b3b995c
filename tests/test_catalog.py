import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import compare
from verdant.plans import catalog

CASES = [
    (catalog.seed_missing_units, catalog.SEED_MISSING_UNITS_SQL),
    (catalog.constraint_violations, catalog.CONSTRAINT_VIOLATIONS_SQL),
    (catalog.catalog_upsert_summary, catalog.CATALOG_UPSERT_SUMMARY_SQL),
]

RUN_TS = dt.datetime(2026, 3, 1, 12, 0, 0)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    compare(job(spark, sf001), sf001, sql)
    compare(job(spark, odd), odd, sql)


def test_seeding_twice_changes_nothing(spark, sf001):
    from verdant.sources.tables import Tables
    units = Tables(spark, sf001).sheet_units.filter("not (sheet_name = 'Greenhouse Gas Balance' and year_label = -1)")
    seeds = catalog.unit_seeds(spark, catalog.UNIT_SEEDS + [("Greenhouse Gas Balance", -1, "kt")])
    once = catalog.seed_units(units, seeds)
    twice = catalog.seed_units(once, seeds)
    assert once.count() == units.count() + 1 == twice.count()
    assert once.filter("year_label = -1 and sheet_name = 'Greenhouse Gas Balance'").first().unit == "t CO2e"


def test_override_touches_every_match(spark, sf001):
    out = catalog.catalog_override(spark, sf001, run_ts=RUN_TS).cache()
    keys = out.select("year_label", "sheet_name").distinct().count()
    assert keys == out.count()
    manual = out.filter(F.col("source_file") == "manual")
    assert manual.count() == len(catalog.MANUAL_ENTRIES)
    assert manual.filter("action = 'update'").filter(F.col("updated_at") == F.lit(RUN_TS)).count() == \
        manual.filter("action = 'update'").count()
    inserts = manual.filter("action = 'insert'")
    assert inserts.filter(F.col("updated_at").isNull() & (F.col("created_at") == F.lit(RUN_TS))).count() == \
        inserts.count()
    assert out.select("sheet_id").distinct().count() == out.count()


def test_refresh_then_rerun_is_quiet(spark, sf001):
    from verdant.sources.tables import Tables
    t = Tables(spark, sf001)
    entries = catalog.listing_entries(t.sheet_listing)
    valid = entries.filter(catalog.is_valid(entries))
    first = catalog.upsert_catalog(t.sheet_catalog, valid, F.lit(RUN_TS)).cache()
    acts = {r.action for r in first.select("action").distinct().collect()}
    assert "insert" in acts and "update" in acts
    assert first.select("sheet_id").distinct().count() == first.count()
    assert first.filter(~F.col("category").isin(catalog.CATEGORIES)).count() == 0
    again = catalog.upsert_catalog(first.drop("action"), valid, F.lit(RUN_TS))
    assert {r.action for r in again.select("action").distinct().collect()} == {"none"}
    # the winning entry per key is the one with the highest seq
    winner = valid.orderBy(F.col("seq").desc()).first()
    row = first.filter((F.col("year_label") == winner.year_label) & (F.col("sheet_name") == winner.sheet_name)).first()
    assert (row.category, row.source_file) == (winner.category, winner.source_file)


def test_summary_is_the_same_with_narrow_seq_ranges(spark, odd):
    from tests.compare import bag
    from verdant.sources.tables import Tables
    t = Tables(spark, odd)
    entries = catalog.listing_entries(t.sheet_listing)
    wide = catalog.upsert_summary(t.sheet_catalog, entries)
    narrow = catalog.upsert_summary(t.sheet_catalog, entries, seq_range=3)
    assert bag(wide.collect()) == bag(narrow.collect())


def test_previous_entry_across_ranges(spark):
    rows = [(1, 2024, "S", "Social", "a"), (2, 2024, "S", "Social", "b"), (7, 2024, "S", "Social", "b"),
            (8, 2024, "T", "General", "x"), (20, 2024, "S", "Governance", "b")]
    entries = spark.createDataFrame(rows, "seq bigint, year_label int, sheet_name string, category string, "
                                          "source_file string")
    out = {r.seq: (r._has_prev, r._prev_cat, r._prev_src)
           for r in catalog.previous_entry(entries, seq_range=5).collect()}
    assert out == {1: (False, None, None), 2: (True, "Social", "a"), 7: (True, "Social", "b"),
                   8: (False, None, None), 20: (True, "Social", "b")}


def test_refresh_matches_reference_sql(spark, sf001, odd):
    from tests.compare import compare
    sql = catalog.CATALOG_REFRESH_SQL.replace("$run_ts", "TIMESTAMP '2026-03-01 12:00:00'")
    for base in (sf001, odd):
        out = catalog.catalog_refresh(spark, base, run_ts=RUN_TS)
        hidden = out.withColumn("sheet_id", F.when(F.col("action") == "insert", F.lit(None)).otherwise(F.col("sheet_id")))
        compare(hidden, base, sql)


def test_override_matches_reference_sql(spark, sf001, odd):
    from tests.compare import compare
    sql = catalog.CATALOG_OVERRIDE_SQL.replace("$run_ts", "TIMESTAMP '2026-03-01 12:00:00'")
    for base in (sf001, odd):
        out = catalog.catalog_override(spark, base, run_ts=RUN_TS)
        hidden = out.withColumn("sheet_id", F.when(F.col("action") == "insert", F.lit(None)).otherwise(F.col("sheet_id")))
        compare(hidden, base, sql)
