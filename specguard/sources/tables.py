"""Reading the input tables from a folder of parquet files, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from specguard.schema import NEW_ORDER_LINES_SCHEMA, ORDER_LINES_SCHEMA

_DECLARED = {"order_lines": ORDER_LINES_SCHEMA, "new_order_lines": NEW_ORDER_LINES_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; order-line tables are read with their declared schema so a
    drifting file schema fails at the scan instead of deep inside a job."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(table_path(data_dir, name))
