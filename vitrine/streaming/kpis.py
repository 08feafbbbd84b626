"""Headline figures kept current while history rows arrive as a stream.

A streaming global aggregation keeps only additive sums in its state (rows,
priced rows, price sum, basis-point sum), partially aggregated in every
task; after each micro-batch the complete figures replace the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine import rules, schema
from vitrine.operators import filters, kpis
from vitrine.streaming.sources import file_stream


def headline_stream(
    spark: SparkSession,
    history_dir: str,
    out: str,
    checkpoint: str,
    pattern: str = "*",
    selection: rules.Selection = rules.HEADLINE_SELECTION,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every history file not yet in the checkpoint, then stop."""
    stream = file_stream(spark, history_dir, schema.HISTORY, pattern, "parquet", max_files_per_trigger)
    sums = kpis.kpi_sums(filters.filter_offers(stream, selection))

    def publish(micro: DataFrame, _epoch: int) -> None:
        kpis.kpis_from_sums(micro).write.mode("overwrite").parquet(out)

    query = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_headline(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("mean_price bigint, mean_discount bigint, offer_count bigint").parquet(out)
