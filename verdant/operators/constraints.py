"""Constraints of stored tables as data, checked together.

A rule is ``(kind, columns, parameter)``: ``not_null``, ``too_long`` (longest
length in characters), ``bad_value`` (allowed values) or ``unique`` (a key of
one or more columns, null equal to empty). Null breaks only ``not_null``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, str, object]


def _broken(kind: str, column: str, parameter: object) -> Column:
    value = F.col(column)
    if kind == "not_null":
        return value.isNull()
    if kind == "too_long":
        return F.coalesce(F.length(value) > parameter, F.lit(False))
    if kind == "bad_value":
        return F.coalesce(~value.isin(list(parameter)), F.lit(False))
    raise ValueError(f"unknown rule: {kind}")


def _key(columns: str) -> list[Column]:
    return [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in columns.split(",")]


def broken_counts(table: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(rule, checked, broken)`` for every rule; one scan checks all that look at single rows."""
    single = [r for r in rules if r[0] != "unique"]
    spark = table.sparkSession
    frames = []
    if single:
        counts = F.array(*[F.struct(F.lit(kind).alias("rule"), F.lit(column).alias("checked"),
                                    F.count_if(_broken(kind, column, parameter)).alias("broken")) for kind, column, parameter in single])
        frames.append(table.agg(counts.alias("counts")).select(F.inline("counts")))
    for _, columns, _ in (r for r in rules if r[0] == "unique"):
        repeated = table.groupBy(*_key(columns)).count().filter("count > 1")
        frames.append(repeated.agg(F.lit("unique").alias("rule"), F.lit(columns).alias("checked"),
                                   F.coalesce(F.sum("count"), F.lit(0)).alias("broken")))
    result = spark.createDataFrame([], "rule string, checked string, broken bigint")
    for frame in frames:
        result = result.unionByName(frame)
    return result


def breaking_rows(table: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rows that break a rule, once for each, with ``rule`` and ``checked`` before their own columns."""
    named = [F.when(_broken(kind, column, parameter), F.struct(F.lit(kind).alias("rule"), F.lit(column).alias("checked")))
             for kind, column, parameter in rules if kind != "unique"]
    found = table.select(F.explode(F.array_compact(F.array(*named))).alias("broken"), *table.columns).select(
        "broken.*", *table.columns) if named else None
    for _, columns, _ in (r for r in rules if r[0] == "unique"):
        repeated = table.groupBy(F.struct(*_key(columns)).alias("repeated")).count().filter("count > 1").select("repeated")
        rows = table.join(repeated, F.struct(*_key(columns)) == F.col("repeated"), "left_semi").select(
            F.lit("unique").alias("rule"), F.lit(columns).alias("checked"), *table.columns)
        found = rows if found is None else found.unionByName(rows)
    return found
