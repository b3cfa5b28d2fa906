"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path
from ledgerlens.tables import table_path

#: ASCII white space: ``\x20`` and ``\x09`` to ``\x0D``.
ASCII_SPACE = " \t\n\x0b\f\r"
#: A word is a run of anything else.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the shared checkpoint folder and read it back.

    The table cuts the lineage and survives lost executors.  It stays there for
    as long as results may still be read from it; its folder name is unique.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
