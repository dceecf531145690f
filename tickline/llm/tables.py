"""Intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickline.session import run_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back, which ends its lineage."""
    folder = run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
