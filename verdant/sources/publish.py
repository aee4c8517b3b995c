"""Publishing: write a layer once, read it back and expose it by name.

Each run writes to a fresh folder under the shared folder, so a stopped run
never touches what an earlier run published, and reading the written files
cuts the lineage of what follows. After the data is written, one row
``(name, path, published_at)`` is appended to a publish log; readers take the
newest logged path, so a run that stopped before logging is never read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.session import run_folder, shared_dir

LOG_SCHEMA = "name string, path string, published_at timestamp"


def publish_log(spark: SparkSession) -> str:
    """Folder of the publish log."""
    return f"{shared_dir(spark)}/verdant/_published"


def _write(df: DataFrame, name: str, partition_by: Sequence[str]) -> str:
    path = run_folder(df.sparkSession, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def _log(spark: SparkSession, entries: list[tuple[str, str]]) -> None:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(n, p, now) for n, p in entries], LOG_SCHEMA).coalesce(1) \
        .write.mode("append").parquet(publish_log(spark))


def _read(df: DataFrame, name: str, path: str, view: bool) -> DataFrame:
    out = df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    if view:
        out.createOrReplaceTempView(name)
    return out


def publish(df: DataFrame, name: str, partition_by: Sequence[str] = (), view: bool = True) -> DataFrame:
    """Write ``df`` as Parquet to a new folder, log it, return it read back (same columns)."""
    path = _write(df, name, partition_by)
    _log(df.sparkSession, [(name, path)])
    return _read(df, name, path, view)


def store(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> tuple[DataFrame, str]:
    """Write ``df`` without logging it: the frame read back and its path, for ``announce`` once all of a set is written."""
    path = _write(df, name, partition_by)
    return _read(df, name, path, view=False), path


def announce(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Log stored outputs under their names, all at once."""
    _log(spark, list(paths.items()))


def publish_many(frames: Mapping[str, DataFrame], partition_by: Mapping[str, Sequence[str]] | None = None,
                 view: bool = True) -> dict[str, DataFrame]:
    """Publish related outputs together: all are written first, then logged in one append.

    Readers of the log see either every output of the set or, if the run
    stopped before logging, the previous set.
    """
    parts = partition_by or {}
    paths = {name: _write(df, name, parts.get(name, ())) for name, df in frames.items()}
    if paths:
        first = next(iter(frames.values()))
        _log(first.sparkSession, list(paths.items()))
    return {name: _read(frames[name], name, path, view) for name, path in paths.items()}


def latest_published(spark: SparkSession, name: str) -> DataFrame:
    """The newest complete publish of ``name``."""
    log = spark.read.schema(LOG_SCHEMA).parquet(publish_log(spark)).filter(F.col("name") == name)
    row = log.agg(F.max_by("path", "published_at")).first()
    if row is None or row[0] is None:
        raise LookupError(f"nothing published under {name!r}")
    return spark.read.parquet(row[0])


