"""Named Parquet tables in one folder.

Jobs take the folder holding the tables as an argument.  Each table is
``<folder>/<name>.parquet``; reading goes through ``spark.read.parquet`` so
filters and column selections reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def table_glob(root: str, name: str) -> str:
    """A path pattern matching table ``name`` that a file stream source can list.

    File stream sources watch a folder or pattern, not a single file, so a
    table stored as one file is named by a pattern that only it matches.
    """
    return f"{root.rstrip('/')}/{name}.parq[u]et"
