"""Streaming ingest of staged grid rows with their catalog category.

New Parquet files of staged rows are picked up as they land, joined to the
static catalog (a stream-static left join) and appended to a table
partitioned by edition. The Parquet sink and the checkpoint together make
the append exactly-once: after a stop and restart from the checkpoint no row
is lost or written twice, and readers only see committed files.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from verdant.operators.sizing import BROADCAST_ROWS, broadcast_if_small
from verdant.session import stable_folder
from verdant.sources.tables import CELL_COLUMNS, Tables, schema_of, stream_path

OUTPUT_COLUMNS = ["source_file", "sheet_name", "row_num", "year_label", "category", *CELL_COLUMNS]


def grid_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Staged rows of every Parquet file in ``source_dir`` as a stream, with the declared schema.

    ``source_dir`` may be a pattern; files added later are read by the next run.
    """
    reader = spark.readStream.schema(schema_of("sheet_rows"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def with_category(rows: DataFrame, catalog: DataFrame, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Attach the catalog category of the same (edition, sheet name), else NULL.

    The catalog has one row per edition and sheet name, so it stays small as
    the grid grows; it is broadcast after a size check. A shuffled join on
    (edition, sheet name) would send every row of a sheet name that recurs in
    all workbooks of an edition to one task.
    """
    cat = catalog.select("year_label", "sheet_name", "category").dropDuplicates(["year_label", "sheet_name"])
    return rows.join(broadcast_if_small(cat, broadcast_rows), ["year_label", "sheet_name"], "left").select(
        *OUTPUT_COLUMNS)


def ingest_grid_stream(spark: SparkSession, source_dir: str, catalog: DataFrame, sink_dir: str,
                       checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file available now, then return the whole sink table."""
    stream = with_category(grid_stream(spark, source_dir, max_files_per_trigger), catalog)
    query = (stream.writeStream.format("parquet").outputMode("append").partitionBy("year_label")
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(sink_dir))
    query.awaitTermination()
    return read_sink(spark, sink_dir)


def read_sink(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The committed rows of an ingest sink, in output column order; empty before the first batch."""
    schema = with_category(spark.createDataFrame([], schema_of("sheet_rows")),
                           spark.createDataFrame([], schema_of("sheet_catalog"))).schema
    try:
        return spark.read.schema(schema).parquet(sink_dir).select(*OUTPUT_COLUMNS)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).select(*OUTPUT_COLUMNS)


def grid_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Ingest ``sheet_rows`` files of ``base`` as a stream with their catalog category.

    The sink and checkpoint live in the shared folder under a name derived from
    ``base``, so rerunning continues from the checkpoint instead of appending
    the same files again.
    """
    tag = hashlib.sha1(base.encode()).hexdigest()[:16]
    sink = stable_folder(spark, "grid_stream_ingest", tag, "table")
    ckpt = stable_folder(spark, "grid_stream_ingest", tag, "checkpoint")
    return ingest_grid_stream(spark, stream_path(base, "sheet_rows"), Tables(spark, base).sheet_catalog, sink, ckpt)


GRID_STREAM_INGEST_SQL = f"""
SELECT s.source_file, s.sheet_name, s.row_num, s.year_label, c.category, {', '.join('s.' + c for c in CELL_COLUMNS)}
FROM sheet_rows s LEFT JOIN sheet_catalog c ON c.year_label = s.year_label AND c.sheet_name = s.sheet_name
"""
