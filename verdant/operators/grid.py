"""Operators over the staged cell grid ``(source_file, sheet_name, row_num, c01..c28, year_label)``.

Workbook sheets are staged positionally as text. These operators find the
year header of a sheet, unpivot its value columns and type its cells. They
group by the sheet (file and name together), never by a sheet name alone, so
a name that recurs in every workbook does not form one hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SHEET_KEY = ["source_file", "sheet_name"]
ROW_KEY = ["source_file", "sheet_name", "row_num"]
VALUE_COLUMNS = ["c05", "c07", "c09"]


def year_cell(c: Column) -> Column:
    """The year a cell holds: four digits from 2000 to 2100 after trimming blanks, else NULL."""
    t = F.trim(c)
    year = F.when(t.rlike(r"\A[0-9]{4}\z"), t.try_cast("int"))
    return F.when(year.between(2000, 2100), year)


def header_years(grid: DataFrame, columns: Sequence[str] = VALUE_COLUMNS, min_years: int = 2) -> DataFrame:
    """Per sheet, the lowest row whose value columns hold at least ``min_years`` years.

    Returns ``source_file, sheet_name, year_label, header_row, y1, y2, y3``.
    A grouped ``min`` over a struct led by ``row_num`` picks the row with
    partial aggregation, so repeated rows change nothing.
    """
    named = [year_cell(F.col(c)).alias(f"y{i + 1}") for i, c in enumerate(columns)]
    candidates = grid.select(*SHEET_KEY, "row_num", "year_label", *named).filter(
        sum((F.col(f"y{i + 1}").isNotNull().cast("int") for i in range(len(columns))), F.lit(0)) >= min_years)
    picked = candidates.groupBy(*SHEET_KEY).agg(F.min(F.struct(
        "row_num", "year_label", *[f"y{i + 1}" for i in range(len(columns))])).alias("h"))
    return picked.select(*SHEET_KEY, F.col("h.year_label").alias("year_label"),
                         F.col("h.row_num").alias("header_row"),
                         *[F.col(f"h.y{i + 1}").alias(f"y{i + 1}") for i in range(len(columns))])


def unpivot_cells(df: DataFrame, ids: Sequence[str], columns: Sequence[str] = VALUE_COLUMNS,
                  keep_null: bool = False) -> DataFrame:
    """``(ids..., col_key, value_text)`` rows for the given cell columns.

    Written as ``inline`` over an array of structs (a Generate), which keeps
    the typing expressions that follow inside generated code.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("col_key"), F.col(c).alias("value_text")) for c in columns])
    out = df.select(*ids, F.inline(pairs))
    return out if keep_null else out.filter(F.col("value_text").isNotNull())


def distinct_rows(grid: DataFrame) -> DataFrame:
    """One row per (file, sheet, row number), with the rows of a sheet in one partition.

    Staged rows sharing those keys are copies of one row, so a plain
    ``distinct`` gives the same result as deduplicating on the key, and it
    runs as a hash aggregation (a key-based ``dropDuplicates`` would need a
    sort-based one to carry the 28 text cells). Dealing the rows out by sheet
    first makes this the only shuffle of the cells: whatever groups them by
    sheet, column or value afterwards finds them in place.
    """
    return grid.repartition(*SHEET_KEY).distinct()
