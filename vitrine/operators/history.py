"""Stored history: serving projection, union, audits and repairs.

A processing is one (batch_id, batch_ts) group of stored rows. Duplicate
detection first groups identical rows, which partial aggregation collapses
map-side, so a large group of copies costs no single task its full size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import schema
from vitrine.functions import format_batch_time
from vitrine.operators.deliveries import latest_per_batch
from vitrine.operators.parallelism import spread


def serving_projection(offers: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The eight serving columns: prices as doubles, time as day-first text."""
    return offers.select(
        "product",
        F.col("price").cast("double").alias("price"),
        F.col("original_price").cast("double").alias("original_price"),
        "discount",
        "discount_pct",
        "price_tier",
        "product_class",
        format_batch_time(F.col("batch_ts")).alias("batch_ts"),
        *keep,
    )


def union_history(history: DataFrame, enriched: DataFrame) -> DataFrame:
    """Stored rows plus enriched rows, matched by column name; nothing is
    removed or merged."""
    cols = schema.HISTORY_COLUMNS
    return history.select(*cols).unionByName(enriched.select(*cols))


def batch_audit(history: DataFrame) -> DataFrame:
    """Per batch: rows, processings, first and last processing time, rows of
    the last processing and verbatim repeated rows (NULLs equal)."""
    copies = spread(history).groupBy(*schema.HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_processing = copies.groupBy("batch_id", "batch_ts").agg(
        F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_distinct")
    )
    return per_processing.groupBy("batch_id").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_processings"),
        F.min("batch_ts").alias("first_ts"),
        F.max("batch_ts").alias("last_ts"),
        F.max_by("_n", "batch_ts").cast("long").alias("latest_rows"),
        (F.sum("_n") - F.sum("_distinct")).cast("long").alias("n_repeated"),
    )


def latest_processing(history: DataFrame) -> DataFrame:
    """Rows of each batch's latest processing, verbatim repeats kept."""
    return latest_per_batch(history, "batch_ts")


def dedupe(history: DataFrame) -> DataFrame:
    """Each batch's latest processing with verbatim copies removed."""
    return latest_processing(history).dropDuplicates()


def batches_needing_repair(history: DataFrame) -> DataFrame:
    """Batch ids whose stored rows hold an earlier processing or copies."""
    audit = batch_audit(history)
    return audit.where((F.col("n_processings") > 1) | (F.col("n_repeated") > 0)).select("batch_id")
