"""Batch names: ``offers_<section>_<ddMMyyyy>``, then ``_1``, ``_2``, ... for
later runs of the same section and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BATCH_PREFIX = "offers"


def batch_base(section: Column, started_at: Column, prefix: str = BATCH_PREFIX) -> Column:
    """``<prefix>_<section>_<ddMMyyyy>`` from the run's UTC start time."""
    return F.concat(F.lit(prefix + "_"), section, F.lit("_"), F.date_format(started_at, "ddMMyyyy"))


def _suffixed(base: Column, index: Column) -> Column:
    return F.when(index == 0, base).otherwise(F.concat(base, F.lit("_"), index.cast("string")))


def name_batches(runs: DataFrame) -> DataFrame:
    """Every run named by its order within its section and day (ties by
    run id): the first takes the base, the k-th the base plus ``_<k-1>``.

    The window holds the runs of one section and day.
    """
    base = batch_base(F.col("section"), F.col("started_at"))
    order = Window.partitionBy("_base").orderBy("started_at", "run_id")
    ranked = runs.withColumn("_base", base).withColumn("_k", F.row_number().over(order) - 1)
    return ranked.select("run_id", _suffixed(F.col("_base"), F.col("_k")).alias("batch_id"))


def name_new_batches(runs: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Name runs that must not reuse any batch id in ``used_ids``.

    Runs of one section and day, in start order (ties by run id), take the
    first free names among base, base_1, base_2, ... Used ids are matched to
    a base exactly: an id counts as (base, 0) when equal to it, or as
    (base, n) when it equals ``base_n`` written without leading zeros. Every
    step is an equi-join or a small per-base window.
    """
    based = runs.withColumn("_base", batch_base(F.col("section"), F.col("started_at")))
    bases = based.groupBy("_base").agg(F.count(F.lit(1)).alias("_runs"))
    ids = used_ids.select(F.col("batch_id").alias("_id")).distinct()
    split = F.regexp_extract(F.col("_id"), r"^(.*)_([0-9]{1,9})$", 1)
    digits = F.regexp_extract(F.col("_id"), r"^(.*)_([0-9]{1,9})$", 2)
    parses = ids.select(
        F.explode(
            F.array(
                F.struct(F.col("_id").alias("_base"), F.lit(0).alias("_idx")),
                F.struct(
                    F.when(split != "", split).alias("_base"),
                    digits.try_cast("int").alias("_idx"),
                ),
            )
        ).alias("p"),
        "_id",
    ).select("p._base", "p._idx", "_id")
    used = (
        parses.join(bases.select("_base"), "_base")
        .where(_suffixed(F.col("_base"), F.col("_idx")) == F.col("_id"))
        .select("_base", "_idx")
        .distinct()
    )
    n_used = used.groupBy("_base").agg(F.count(F.lit(1)).alias("_n_used"))
    candidates = bases.join(n_used, "_base", "left").select(
        "_base",
        F.explode(
            F.sequence(F.lit(0), F.col("_runs") + F.coalesce(F.col("_n_used"), F.lit(0)) - 1)
        ).alias("_idx"),
    )
    free = candidates.join(used, ["_base", "_idx"], "left_anti").withColumn(
        "_k", F.row_number().over(Window.partitionBy("_base").orderBy("_idx"))
    )
    order = Window.partitionBy("_base").orderBy("started_at", "run_id")
    ranked = based.withColumn("_k", F.row_number().over(order))
    named = ranked.join(free, ["_base", "_k"])
    return named.select("run_id", _suffixed(F.col("_base"), F.col("_idx")).alias("batch_id"))
