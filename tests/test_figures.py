"""Where figures come from, how a reload changes them, and what earlier editions knew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from verdant.plans import  grid
from verdant.sources.tables import Tables

FIGURE = ["pillar", "stream", "year", "metric"]


def by_figure(dataset) -> dict:
    return {tuple(r[c] for c in FIGURE): r.value_num for r in dataset.collect()}


def test_later_editions_leave_earlier_totals_alone(spark, sf001):
    rows = Tables(spark, sf001).site_rows
    newest = rows.agg(F.max("year_label")).first()[0]
    full = {tuple(r) for r in grid.known_totals(rows).filter(F.col("as_of") < newest).collect()}
    assert full == {tuple(r) for r in grid.known_totals(rows.filter(F.col("year_label") < newest)).collect()}
