from pyspark.sql import functions as F

from tests.compare import compare
from verdant.operators import quality
from verdant.sources.tables import Tables

UNMATCHED_SQL = """
SELECT DISTINCT year_label, sheet_name FROM sheet_rows s
WHERE NOT EXISTS (SELECT 1 FROM sheet_catalog c WHERE c.year_label = s.year_label AND c.sheet_name = s.sheet_name)
"""

DUPLICATE_KEYS_SQL = """
SELECT sheet_name, year, row_label, count(*) AS count FROM water_yearly
GROUP BY sheet_name, year, row_label HAVING count(*) > 1
"""


def test_unmatched_sheets(spark, sf001, odd):
    for base in (sf001, odd):
        t = Tables(spark, base)
        compare(quality.unmatched_sheets(t.sheet_rows, t.sheet_catalog), base, UNMATCHED_SQL)


def test_duplicate_keys(spark, odd):
    t = Tables(spark, odd)
    compare(quality.duplicate_keys(t.water_yearly, ["sheet_name", "year", "row_label"]), odd, DUPLICATE_KEYS_SQL)


def test_union_editions_keeps_repeats(spark, sf001):
    grid = Tables(spark, sf001).sheet_rows.drop("year_label")
    two = grid.limit(5)
    out = quality.union_editions({2023: two, 2024: two.unionAll(two)})
    assert out.filter(F.col("year_label") == 2024).count() == 2 * out.filter(F.col("year_label") == 2023).count()


def test_trailing_years_and_extent(spark, sf001):
    stored = Tables(spark, sf001).water_yearly
    ext = quality.table_extent(stored).first()
    kept = quality.trailing_years(stored, 2, stored.agg(F.max("year")).scalar())
    assert kept.agg(F.min("year")).first()[0] >= ext.last_year - 2
    assert ext.row_count == stored.count()


def test_text_report_pads_keys(spark, sf001):
    stored = Tables(spark, sf001).water_yearly
    rep = quality.text_report({"a": quality.table_extent(stored), "b": quality.density(stored)})
    assert rep.columns == ["section", "k1", "k2", "k3", "k4"]
    assert rep.filter("section = 'b' and k3 is not null").count() == 0
