"""Size checks before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row limit for broadcasting a lookup table.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count is one small aggregation over the lookup itself. Beyond the
    limit the table is returned as it is and Spark plans a shuffled join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
