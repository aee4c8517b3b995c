"""Keep one row per natural key, chosen by an ordering.

Expressed as a grouped ``max`` over a struct whose leading fields are the
ordering, so Spark aggregates partially on the map side before the shuffle:
a key holding a large share of the rows is reduced in every task rather than
collected into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys`` (NULL keys equal), the one largest in ``order`` (NULL lowest).

    ``order`` fields are compared left to right, all descending. Column order
    and values are kept.
    """
    payload = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          *[F.col(c) for c in payload]))
    return df.groupBy(*keys).agg(best.alias("_best")).select(
        *[F.col(k) if k in keys else F.col(f"_best.{k}") for k in df.columns]
    )
