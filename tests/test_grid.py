from decimal import Decimal

import pytest

from tests.compare import compare
from verdant.plans import grid
from verdant.sources.tables import CELL_COLUMNS

CASES = [
    (grid.detect_header_years, grid.DETECT_HEADER_YEARS_SQL),
    (grid.parse_numbers, grid.PARSE_NUMBERS_SQL),
    (grid.ghg_yearly, grid.GHG_YEARLY_SQL),
    (grid.grid_reload, grid.GRID_RELOAD_SQL),
    (grid.ghg_refresh, grid.GHG_REFRESH_SQL),
    (grid.lookup_category, grid.LOOKUP_CATEGORY_SQL),
    (grid.load_checks, grid.LOAD_CHECKS_SQL),
    (grid.first_sheet_sample, grid.FIRST_SHEET_SAMPLE_SQL),
    (grid.missing_workbooks, grid.MISSING_WORKBOOKS_SQL),
    (grid.promote_header, grid.PROMOTE_HEADER_SQL),
    (grid.ghg_restated, grid.GHG_RESTATED_SQL),
    (grid.union_editions, grid.UNION_EDITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    compare(job(spark, sf001), sf001, sql)
    compare(job(spark, odd), odd, sql)


NUMBER_EXAMPLES = [
    ("1234.5", "1234.5"), ("1.234,56", "1234.56"), ("12,5", "12.5"), ("1 234,5", "1234.5"),
    ("\t1 234 ", "1234"), ("−7,25", "-7.25"), ("(1.234,5)", "-1234.5"), ("(42)", "-42"),
    ("1,234.56", "1.2346"), ("1,234", "1.234"), ("1.234", "1.234"), ("1.234.567", None),
    ("1,234,567", None), ("(-5)", None), ("12%", None), ("1e3", None), ("", None), ("n/a", None),
]


def test_number_examples(spark):
    from pyspark.sql import functions as F

    from verdant.functions.numbers import parse_report_number
    df = spark.createDataFrame([(t,) for t, _ in NUMBER_EXAMPLES], "t string")
    got = [r.v for r in df.select(parse_report_number(F.col("t")).alias("v")).collect()]
    assert got == [Decimal(v) if v is not None else None for _, v in NUMBER_EXAMPLES]


def test_reload_is_idempotent(spark, sf001):
    from verdant.sources.tables import Tables
    t = Tables(spark, sf001)
    once = grid.replace_sheets(t.sheet_rows, t.reload_rows, t.reload_sheets)
    twice = grid.replace_sheets(once, t.reload_rows, t.reload_sheets)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_ghg_second_sync_is_quiet(spark, sf001):
    from verdant.sources.tables import Tables
    t = Tables(spark, sf001)
    after = grid.ghg_facts(grid.replace_sheets(t.sheet_rows, t.reload_rows, t.reload_sheets), t.sheet_units)
    first = grid.sync_ghg(grid.ghg_facts(t.sheet_rows, t.sheet_units), after)
    kept = first.filter("action != 'delete'").withColumnRenamed("unit", "derived_unit").drop("action")
    second = grid.sync_ghg(kept, after)
    assert {r.action for r in second.select("action").distinct().collect()} == {"none"}


def test_restated_series_takes_each_entitys_newest_edition(spark):
    """A restated 2022 for entity A, none for B, which is absent from the newest edition; one row staged twice."""
    rows = [("A_ESG_FY22_All.xlsx", 2022, 2022, 5, "10"), ("A_ESG_FY23_All.xlsx", 2023, 2022, 5, "12"),
            ("A_ESG_FY23_All.xlsx", 2023, 2022, 5, "12"), ("B_ESG_FY22_All.xlsx", 2022, 2022, 9, "100")]
    facts = spark.createDataFrame(rows, "source_file string, year_label int, year int, row_num int, value_text string").selectExpr(
        "*", "'Scope 1' label", "'t' derived_unit", "cast(value_text as decimal(38,4)) value_num")
    assert [tuple(r) for r in grid.restated_series(facts).collect()] == [(2022, "Scope 1", "t", 2023, 112, 2)]


def test_restated_figures_count_changes_between_editions(spark, tmp_path):
    def sheet(year, value):
        cells = {"c01": "Site", "c02": "t", "c05": value, "c07": None, "c09": "5"}
        head = {"c05": str(year - 2), "c07": str(year - 1), "c09": str(year)}
        return [{**dict.fromkeys(CELL_COLUMNS), **c, "entity": "S", "sheet_name": "E", "row_num": k, "source_file": f"S{year}.xlsx",
                 "year_label": year} for k, c in enumerate((head, cells), 1)]
    rows = sheet(2020, "1") + sheet(2022, "7.5") + sheet(2021, "3")
    schema = "entity string, sheet_name string, row_num int, source_file string, year_label int, " + ", ".join(f"{c} string" for c in CELL_COLUMNS)
    names = [x.split()[0] for x in schema.split(", ")]
    spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema).write.parquet(str(tmp_path / "site_rows.parquet"))
    got = [tuple(r) for r in grid.restated_figures(spark, str(tmp_path)).collect()]
    assert got == [("S", "E", "Site", "t", 2020, 2, 5, Decimal("7.5"), Decimal("2.5"), 1)]
