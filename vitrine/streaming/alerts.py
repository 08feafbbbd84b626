"""Price alerts for saved dashboard selections while landed offers stream in.

An offer is worth an alert if it is cheaper than every stored offer of the same
product and brand. Each micro-batch appends its lowest such price per
selection, product and brand; the alerts are the lowest of those. A minimum
doesn't change when it is added again, so neither a restart nor a replay loses
or repeats an alert.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schema
from vitrine.operators import enrich, selections
from vitrine.session import stored_once
from vitrine.streaming.sources import file_stream

_FOUND = "selection_id long, product string, brand string, previous_low long, price long, batch_ts timestamp_ntz"
_KEYS = ["selection_id", "product", "brand"]


def lowest_stored_prices(history: DataFrame) -> DataFrame:
    """Per product and brand (exact text) the lowest price ever stored, as ``previous_low``."""
    priced = history.where("product is not null and brand is not null and price is not null")
    return priced.groupBy("product", "brand").agg(F.min("price").alias("previous_low"))


def alert_price_drops(
    spark: SparkSession,
    landing_dir: str,
    history: DataFrame,
    chosen: DataFrame,
    out: str,
    checkpoint: str,
    pattern: str = "*",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every landed file not yet in the checkpoint, then stop.

    ``chosen`` holds the saved selections; ``history`` is read once, at the start."""
    stream = file_stream(spark, landing_dir, schema.LANDED, pattern, "parquet", max_files_per_trigger)
    lows = stored_once(lowest_stored_prices(history))

    def alert(micro: DataFrame, _epoch: int) -> None:
        cheaper = enrich.label_offers(micro).join(lows, ["product", "brand"]).where(F.col("price") < F.col("previous_low"))
        kept = selections.kept_by_selections(cheaper, chosen)
        _lowest(kept).write.mode("append").parquet(out)

    query = (
        stream.writeStream.foreachBatch(alert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _lowest(found: DataFrame) -> DataFrame:
    """The lowest price of each alert and the earliest time it was seen at."""
    best = F.min(F.struct("price", "batch_ts")).alias("best")
    return found.groupBy(*_KEYS, "previous_low").agg(best).select(*_KEYS, "previous_low", "best.*")


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """The alerts so far, one row per selection, product and brand."""
    try:
        found = spark.read.schema(_FOUND).parquet(out)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        found = spark.createDataFrame([], _FOUND)
    return _lowest(found).select(*_KEYS, "price", "previous_low", "batch_ts")
