"""Value profiles that a reload updates without reading the other sheets again.

Every column of every sheet has a stored summary: exact counts, a HyperLogLog
sketch of its texts and a KLL sketch of its numbers. A reloaded sheet's
summaries are replaced; the profile merges the summaries of all workbooks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdant.functions.numbers import parse_report_number
from verdant.functions.text import loose_key
from verdant.operators.grid import SHEET_KEY
from verdant.operators.profile import body_cells

HLL_BITS = 12  # distinct counts are within about 2 %
KLL_SIZE = 400  # quantiles are within 1 % of the numbers
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def summarize(grid: DataFrame) -> DataFrame:
    """One summary per sheet and column: ``(source_file, sheet_name, position, cells, numbers, texts, values)``."""
    cells = body_cells(grid).withColumn("number", parse_report_number(F.col("cell"), 4).cast("double"))
    return cells.groupBy(*SHEET_KEY, "position").agg(
        F.count("cell").alias("cells"), F.count("number").alias("numbers"),
        F.hll_sketch_agg("cell", HLL_BITS).alias("texts"), F.kll_sketch_agg_double("number", KLL_SIZE).alias("values"))


def replace_summaries(stored: DataFrame, batch: DataFrame, loaded: DataFrame) -> DataFrame:
    """``stored`` after a reload: only the rows of ``batch`` are read, and emptied sheets lose their summaries."""
    return stored.join(loaded.select(*SHEET_KEY).distinct(), SHEET_KEY, "left_anti").unionByName(summarize(batch))


def merged_profile(summaries: DataFrame) -> DataFrame:
    """Profile of each kind of sheet (its name without case and outer blanks) over all workbooks."""
    merged = summaries.groupBy(loose_key(F.col("sheet_name")).alias("sheet"), "position").agg(
        F.sum("cells").alias("cells"), F.sum("numbers").alias("numbers"),
        F.hll_union_agg("texts").alias("texts"), F.kll_merge_agg_double(F.when(F.col("numbers") > 0, F.col("values"))).alias("values"))
    quantiles = [F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("values", F.lit(q))).alias(name)
                 for name, q in QUANTILES.items()]
    return merged.select("sheet", "position", "cells", "numbers", F.hll_sketch_estimate("texts").alias("distinct_values"), *quantiles)
