"""Top-k with a total order.

``top_k`` is ``orderBy().limit()``, planned as ``TakeOrderedAndProject``:
each task keeps its own k best rows and only those reach the final merge.
``top_k_per_group`` ranks inside groups with ``row_number``; Spark inserts a
partial ``WindowGroupLimit`` before the shuffle, so each task forwards at most
k rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` within each group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")
