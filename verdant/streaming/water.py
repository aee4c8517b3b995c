"""Streaming collapse of water facts.

Discovered water facts arrive as Parquet files. They are tagged and filtered
row by row and collapsed per (sheet, year, label) in a stateful streaming
aggregation; the state store and the checkpoint carry the running sums across
micro-batches and restarts. Each micro-batch's complete result is written to
its own epoch folder and then recorded in a small commit log, so readers
always find a complete snapshot and a replayed epoch rewrites the same folder.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.plans.water import collapse_water, filter_water, tag_water
from verdant.session import stable_folder
from verdant.sources.tables import schema_of, stream_path

RESULT_COLUMNS = ["sheet_name", "year", "row_label", "category", "subcategory", "value", "derived_unit"]
_COMMITS = "_commits"


def water_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Water facts of every Parquet file in ``source_dir`` (or pattern) as a stream, with the declared schema."""
    reader = spark.readStream.schema(schema_of("water_facts"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _snapshot_writer(sink_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        path = f"{sink_dir}/epoch={epoch_id}"
        batch.select(*RESULT_COLUMNS).write.mode("overwrite").parquet(path)
        commit = batch.sparkSession.createDataFrame([(epoch_id, path)], "epoch long, path string")
        commit.write.mode("append").parquet(f"{sink_dir}/{_COMMITS}")
    return write


def collapse_water_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available now and return the latest complete result."""
    collapsed = collapse_water(filter_water(tag_water(water_stream(spark, source_dir, max_files_per_trigger))))
    query = (collapsed.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(sink_dir))
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_snapshot(spark, sink_dir)


_RESULT_DDL = ("sheet_name string, year int, row_label string, category string, subcategory string, "
               "value decimal(38,6), derived_unit string")


def latest_snapshot(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The result of the newest committed epoch; empty before the first one."""
    try:
        commits = spark.read.schema("epoch long, path string").parquet(f"{sink_dir}/{_COMMITS}")
        latest = commits.agg(F.max_by("path", "epoch")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        latest = None
    if latest is None:
        return spark.createDataFrame([], _RESULT_DDL)
    return spark.read.schema(_RESULT_DDL).parquet(latest).select(*RESULT_COLUMNS)


def water_stream_collapse(spark: SparkSession, base: str) -> DataFrame:
    """Collapse ``water_facts`` files of ``base`` as a stream; state and sink persist per ``base``."""
    tag = hashlib.sha1(base.encode()).hexdigest()[:16]
    sink = stable_folder(spark, "water_stream_collapse", tag, "result")
    ckpt = stable_folder(spark, "water_stream_collapse", tag, "checkpoint")
    return collapse_water_stream(spark, stream_path(base, "water_facts"), sink, ckpt)
