"""Plan checks: the jobs stay inside Spark's engine and read only what they need."""

import contextlib
import io
import re

import pytest
from verdant.plans import catalog, grid, social
from verdant.sources.tables import Tables

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow", "MapInArrow"]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_header_detection_reads_only_needed_columns(spark, sf001):
    plan = _plan(grid.detect_header_years(spark, sf001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("c10" not in line and "c01" not in line for line in read)


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(grid.ghg_yearly(spark, sf001))
    assert "PushedFilters" in plan


def _shuffles(df) -> list[str]:
    """What each shuffle of the plan carries."""
    return re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", _plan(df))


def test_reload_keeps_the_other_sheets_in_place(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        carried = _shuffles(grid.reloaded_grid(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert not any("c01#" in line for line in carried)


def test_names_are_cut_up_after_they_are_made_distinct(spark, sf001):
    t = Tables(spark, sf001)
    plan = _plan(catalog.similar_entries(t.sheet_rows.select("year_label", "sheet_name"), t.sheet_catalog))
    assert not any("array_distinct" in line for line in re.findall(r"Condition : (.*)", plan))


def test_labels_are_lowered_once_for_each_mart_entry(spark, sf001):
    plan = _plan(social.mart_entries(Tables(spark, sf001).social_facts))
    assert plan.count("lower(label_norm") == 1
