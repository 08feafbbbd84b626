"""Plain Parquet outputs written by jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``; by default the path must be new."""
    df.write.mode(mode).parquet(path)
