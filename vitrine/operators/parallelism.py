"""Spreading row-local work over the cluster when the input arrives in too
few partitions.

A small table stored as one row group is scanned by one task, so CPU-heavy
row-local work (regular expressions over page markup, price parsing) would run
on one core. ``spread`` redistributes such rows first. Inputs above
``SMALL_INPUT_BYTES``, by the size that Spark estimates for the plan, are left
as scanned: Spark splits large files itself, and shuffling them would cost more
than it gains. Nothing is executed to decide, and results don't depend on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_BYTES = 256 << 20


def _default_parallelism(spark: SparkSession) -> int:
    """Cores the cluster offers by default; sessions without a local Spark
    context (remote clients) fall back to the shuffle partition count."""
    try:
        return spark.sparkContext.defaultParallelism
    except NotImplementedError:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` redistributed over the default parallelism when it is small: by
    ``keys`` if given (so that later steps clustered on those keys reuse the
    partitioning), otherwise round-robin, which no hot key can skew."""
    if _estimated_bytes(df) > SMALL_INPUT_BYTES:
        return df
    parallelism = _default_parallelism(df.sparkSession)
    return df.repartition(parallelism, *keys) if keys else df.repartition(parallelism)
