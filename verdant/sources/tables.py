"""Declared schemas of the input tables and a reader for a folder of them.

Each table is one Parquet dataset named ``<table>.parquet`` under a base
folder. Reading goes through Spark's Parquet scan, so column pruning and
filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRID_WIDTH = 28
CELL_COLUMNS = [f"c{k:02d}" for k in range(1, GRID_WIDTH + 1)]

GRID_DDL = (
    "sheet_name string, row_num int, "
    + ", ".join(f"{c} string" for c in CELL_COLUMNS)
    + ", source_file string, year_label int"
)

SCHEMAS: dict[str, str] = {
    "report_files": "file_id bigint, year_label int, category string, path string, seq bigint",
    "sheet_listing": (
        "file_id bigint, source_file string, year_label int, category string, "
        "sheet_name string, sheet_pos int, seq bigint"
    ),
    "sheet_rows": GRID_DDL,
    "reload_rows": GRID_DDL,
    "reload_sheets": "source_file string, sheet_name string, year_label int, loaded_at timestamp",
    "sheet_catalog": (
        "sheet_id bigint, year_label int, sheet_name string, category string, "
        "source_file string, created_at timestamp, updated_at timestamp"
    ),
    "sheet_units": "sheet_name string, year_label int, unit string",
    "water_facts": (
        "sheet_name string, category string, subcategory string, year int, "
        "row_label string, value decimal(38,6), derived_unit string"
    ),
    "water_yearly": (
        "water_yearly_id bigint, sheet_name string, category string, subcategory string, "
        "year int, row_label string, value decimal(38,6), derived_unit string, load_dts timestamp"
    ),
    "social_facts": (
        "year_guess int, label_raw string, label_norm string, value_pref string, "
        "category_norm string"
    ),
    "governance_facts": (
        "year int, source string, sheet string, row_label string, value_num decimal(38,6), "
        "derived_unit string, label_norm string"
    ),
}


def schema_of(name: str) -> T.StructType:
    """The declared schema of table ``name``."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def stream_path(base: str, name: str) -> str:
    """Table ``name`` as a pattern for file streams, which then read one file or a folder of part files alike."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared column order."""
    df = spark.read.parquet(table_path(base, name))
    if name in SCHEMAS:
        df = df.select(*schema_of(name).fieldNames())
    return df


class Tables:
    """Lazy accessor for the tables under one base folder: ``Tables(spark, base).water_facts``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
