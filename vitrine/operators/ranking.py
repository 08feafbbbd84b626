"""Exact 1-based positions of rows in a total order, without funnelling a
large table through one task.

A window with no partition key sorts everything in one task. That is fine
for tables of a known small size (per-brand or per-tier aggregates), so
``rank_rows`` first checks the size and only then uses such a window. Beyond
the limit it sorts with range partitioning across the cluster, freezes the
sorted rows with a reliable checkpoint (so partition contents cannot change
between the two passes below), counts rows per sorted partition, and adds
each partition's offset to the row's index inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import stored_once

# Largest table ranked inside a single task.
SINGLE_TASK_RANK_LIMIT = 1_000_000


def rank_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str = "rank",
    single_task_limit: int = SINGLE_TASK_RANK_LIMIT,
    known_rows: int | None = None,
) -> DataFrame:
    """Add ``name`` (a ``bigint``): 1, 2, ... over ``order``, which should be a total order.

    Runs one counting job (unless ``known_rows`` gives the size), plus a
    checkpoint when the table is large.
    """
    rows = df.count() if known_rows is None else known_rows
    if rows <= single_task_limit:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("long"))
    return _distributed_rank(df, order, name)


def _distributed_rank(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    tagged = stored_once(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id holds the partition index in its upper
    # 31 bits and the row's index inside the partition in its lower 33 bits.
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    # One row per partition of the sorted table: a bounded broadcast.
    ranked = tagged.join(F.broadcast(offsets), "_part")
    local_index = F.col("_row_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return ranked.withColumn(
        name, F.col("_offset") + local_index + 1
    ).drop("_part", "_row_id", "_offset")
