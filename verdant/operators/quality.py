"""Data-quality checks that return DataFrames.

Each check is one grouped aggregation (or a bounded ordered sample), so it
runs where the data lives and only small results reach a report. Text reports
stack unlike checks as ``(section, k1..k4)`` strings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_KEYS = ["k1", "k2", "k3", "k4"]


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (NULLs grouped together) seen more than once, with their count."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def density(df: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Rows per group (per year by default), NULL groups included."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"))


def table_extent(df: DataFrame, year: str = "year") -> DataFrame:
    """One row: row count, first year and last year."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.min(year).alias("first_year"),
                  F.max(year).alias("last_year"))


def trailing_years(df: DataFrame, back: int, anchor: Column | int, year: str = "year") -> DataFrame:
    """Rows with ``year >= anchor - back``; the anchor is a number or a one-value column
    (for example ``other.agg(max("year")).scalar()``). NULL years never pass."""
    a = anchor if isinstance(anchor, Column) else F.lit(anchor)
    return df.filter(F.col(year) >= a - back)


def ordered_sample(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in a total ``order`` (planned as a per-task top-n)."""
    return df.orderBy(*order).limit(n)


def text_report(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Stack unlike checks as text: ``section`` plus their columns as ``k1..k4`` strings.

    Each section's columns fill ``k1``, ``k2``, ... in order; unused keys are NULL.
    """
    out = None
    for name, frame in sections.items():
        cols = frame.columns
        if len(cols) > len(REPORT_KEYS):
            raise ValueError(f"section {name!r} has {len(cols)} columns; a report holds {len(REPORT_KEYS)}")
        keys = [F.col(cols[i]).cast("string") if i < len(cols) else F.lit(None).cast("string")
                for i in range(len(REPORT_KEYS))]
        part = frame.select(F.lit(name).alias("section"), *[k.alias(REPORT_KEYS[i]) for i, k in enumerate(keys)])
        out = part if out is None else out.unionByName(part)
    return out


def union_editions(grids: Mapping[int, DataFrame]) -> DataFrame:
    """Stack per-edition grids, adding the edition as ``year_label``; repeated rows stay."""
    out = None
    for edition, grid in grids.items():
        part = grid.withColumn("year_label", F.lit(edition).cast("int"))
        out = part if out is None else out.unionByName(part)
    return out


def distinct_sheets(grid: DataFrame) -> DataFrame:
    """Sheets present in each edition."""
    return grid.select("year_label", "sheet_name").distinct()


def unmatched_sheets(grid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (edition, sheet) pairs with no catalog entry of exactly that name."""
    return distinct_sheets(grid).join(catalog.select("year_label", "sheet_name"),
                                      ["year_label", "sheet_name"], "left_anti")
