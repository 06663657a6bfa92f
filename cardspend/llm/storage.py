"""Intermediate tables in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardspend.session import scratch_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a new folder under ``spark.checkpoint.dir`` and read it back."""
    path = scratch_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
