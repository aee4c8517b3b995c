import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import compare
from verdant.plans import water

CASES = [
    (water.water_filtered, water.WATER_FILTERED_SQL),
    (water.water_collapse, water.WATER_COLLAPSE_SQL),
    (water.water_by_year, water.WATER_BY_YEAR_SQL),
    (water.water_by_sheet_year, water.WATER_BY_SHEET_YEAR_SQL),
    (water.keep_latest_water, water.KEEP_LATEST_WATER_SQL),
    (water.water_flag_counts, water.WATER_FLAG_COUNTS_SQL),
    (water.normalize_water_units, water.NORMALIZE_UNITS_SQL),
    (water.water_qa_filtered, water.WATER_QA_FILTERED_SQL),
    (water.water_qa_final, water.WATER_QA_FINAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    compare(job(spark, sf001), sf001, sql)
    compare(job(spark, odd), odd, sql)


def _facts(spark, rows):
    return spark.createDataFrame(
        [(s, c, sc, y, lbl, Decimal(v) if v is not None else None, u) for s, c, sc, y, lbl, v, u in rows],
        "sheet_name string, category string, subcategory string, year int, row_label string, "
        "value decimal(38,6), derived_unit string",
    )


def test_flags_and_filter_examples(spark):
    facts = _facts(spark, [
        ("W", "Water", "a", 2020, "Withdrawal generated", "5", "m³"),     # 'generated' holds RATE
        ("W", "Water", "a", 2020, "Use per m2", "5", "m3"),               # intensity
        ("W", "Water", "a", 2020, "Summer use", "5", "m3"),               # 'summer' holds SUMME
        ("W", "Water", "a", 2020, "Groundwater note", "5", "M3 "),        # note does not filter
        ("W", "Water", "a", 2020, "Groundwater", "200000000", "m³"),      # too large: value NULL
        ("W", "Water", "a", 2020, "Groundwater", "-1", "m³"),             # negative: value NULL
        ("W", "Water", "a", 2020, None, "7", "m³"),                       # NULL label kept
        ("W", "Water", "a", 2020, "Litres", "7", "l"),                    # other unit dropped
    ])
    out = water.filter_water(water.tag_water(facts)).collect()
    labels = sorted((r.row_label or "", r.value) for r in out)
    assert labels == [("", Decimal("7")), ("Groundwater", None), ("Groundwater", None),
                      ("Groundwater note", Decimal("5"))]


def test_sync_second_run_changes_nothing(spark, sf001):
    from verdant.sources.tables import Tables
    t = Tables(spark, sf001)
    ts = dt.datetime(2026, 1, 1)
    source = water.refresh_source(t.water_facts)
    first = water.sync_water(t.water_yearly, source, F.lit(ts)).cache()
    assert first.filter("action = 'insert'").count() > 0
    ids = first.select("water_yearly_id").distinct().count()
    assert ids == first.count()
    stored = first.filter("action != 'delete'").drop("action")
    second = water.sync_water(stored, source, F.lit(ts))
    assert {r.action for r in second.select("action").distinct().collect()} == {"none"}


def _ids_of_inserts_hidden(df, id_col):
    return df.withColumn(id_col, F.when(F.col("action") == "insert", F.lit(None)).otherwise(F.col(id_col)))


def test_refresh_matches_reference_sql(spark, sf001, odd):
    from tests.compare import compare
    ts = dt.datetime(2026, 1, 1, 6, 30)
    sql = water.WATER_REFRESH_SQL.replace("$run_ts", "TIMESTAMP '2026-01-01 06:30:00'")
    for base in (sf001, odd):
        out = water.water_refresh(spark, base, run_ts=ts)
        inserted = out.filter("action = 'insert'")
        assert inserted.select("water_yearly_id").distinct().count() == inserted.count()
        compare(_ids_of_inserts_hidden(out, "water_yearly_id"), base, sql)
