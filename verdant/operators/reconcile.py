"""Reconcile a stored table with a freshly computed one.

Parquet tables take no row-level MERGE, so a sync is expressed as one full
outer join on the natural key. Each output row carries an ``action``:
``insert`` (source only), ``delete`` (target only), ``update`` (matched and
changed) or ``none``. The caller projects the columns it keeps per action and
writes the next snapshot to a new location. The join shuffles both sides once
on the key; keys are fine-grained, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TARGET = "_t"
SOURCE = "_s"


def reconcile(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    changed: Callable[[Column, Column], Column],
    null_safe: Sequence[str] = (),
) -> DataFrame:
    """Full outer join of ``target`` and ``source`` on ``keys``.

    Returns the key columns, struct columns ``_t`` and ``_s`` holding each
    side's row (NULL when absent) and ``action``. ``changed(t, s)`` decides
    whether a matched pair is an update. Keys listed in ``null_safe`` match
    NULL to NULL.
    """
    t = target.select(*[F.col(k).alias(f"_tk_{k}") for k in keys], F.struct(*target.columns).alias(TARGET))
    s = source.select(*[F.col(k).alias(f"_sk_{k}") for k in keys], F.struct(*source.columns).alias(SOURCE))
    cond = None
    for k in keys:
        left, right = F.col(f"_tk_{k}"), F.col(f"_sk_{k}")
        c = left.eqNullSafe(right) if k in null_safe else left == right
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")
    tcol, scol = F.col(TARGET), F.col(SOURCE)
    action = (
        F.when(tcol.isNull(), F.lit("insert"))
        .when(scol.isNull(), F.lit("delete"))
        .when(changed(tcol, scol), F.lit("update"))
        .otherwise(F.lit("none"))
    )
    return joined.select(
        *[F.coalesce(F.col(f"_tk_{k}"), F.col(f"_sk_{k}")).alias(k) for k in keys],
        tcol,
        scol,
        action.alias("action"),
    )


def differs(a: Column, b: Column, null_as: Column | None = None) -> Column:
    """Inequality with NULL replaced by ``null_as`` (or NULL-safe when ``None``)."""
    if null_as is None:
        return ~a.eqNullSafe(b)
    return F.coalesce(a, null_as) != F.coalesce(b, null_as)


def fail_on_duplicate_keys(df: DataFrame, keys: Sequence[str], what: str) -> DataFrame:
    """Pass rows through, failing the job if a key occurs more than once.

    The count is a window over the key, so its hash partitioning is the one
    the following join on the same key needs; no extra shuffle is added.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    message = F.lit(f"duplicate merge key in {what}")
    return df.withColumn("_dup_n", n).filter(
        F.when(F.col("_dup_n") > 1, F.raise_error(message)).otherwise(F.lit(True))
    ).drop("_dup_n")


def action_counts(changes: DataFrame) -> DataFrame:
    """One row of ``inserted, updated, deleted`` counts; zeros when nothing changed."""
    a = F.col("action")
    return changes.agg(
        F.count_if(a == "insert").alias("inserted"),
        F.count_if(a == "update").alias("updated"),
        F.count_if(a == "delete").alias("deleted"),
    )


def next_ids(base: Column) -> Column:
    """Ids for inserted rows: above every stored id and unique across tasks.

    ``base`` is the largest stored id (a one-row aggregate). The partition id
    and row position inside ``monotonically_increasing_id`` keep ids distinct
    without a global sort.
    """
    return F.coalesce(base, F.lit(0).cast("bigint")) + F.lit(1) + F.monotonically_increasing_id()
