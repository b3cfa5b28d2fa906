"""Loading the input tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` inside a folder
given by the caller.  Only the columns a query uses are read, because
Catalyst prunes the scan to the projected columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
