"""Stored Parquet tables, read with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine import schema


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` for a stream of its files.

    A stream takes a path as it stands for a folder, but a table may also be a
    single file. A pattern, which only the table's own name matches, finds both."""
    return os.path.join(tables_dir, f"{name}.parque[t]")


def read_table(
    spark: SparkSession, tables_dir: str, name: str, table_schema: StructType | None = None
) -> DataFrame:
    """Scan one stored table with its declared schema (no inference)."""
    declared = table_schema or schema.TABLE_SCHEMAS[name]
    return spark.read.schema(declared).parquet(table_path(tables_dir, name))


def landed_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_offers")


def offer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offer_history")


def offer_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offer_pages")


def scrape_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scrape_runs")


def saved_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_selections")
