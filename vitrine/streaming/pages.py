"""Incremental extraction of raw offers from page captures.

Captures of one page may arrive in different micro-batches, and the
stability cut needs all of a page's captures. Each micro-batch therefore adds
the field lists of its captures to the arrivals of their runs (see
``arrivals``), reads the runs it touched whole from there and replaces their
partitions (``run_id``) in the output, so markup is parsed once and the output
never holds a row twice, also after a restart or a replay.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from vitrine import schema
from vitrine.operators import captures
from vitrine.session import stored_once
from vitrine.streaming import arrivals
from vitrine.streaming.sources import file_stream

_LISTS = StructType([*schema.EXTRACTED.fields[:3], *[StructField(name, ArrayType(StringType())) for name in captures.FIELD_LISTS]])


def read_extracted(spark: SparkSession, out: str) -> DataFrame:
    cols = [f.name for f in schema.EXTRACTED.fields]
    try:
        return spark.read.schema(schema.EXTRACTED).parquet(out).select(*cols)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema.EXTRACTED)
        raise


def extract_pages(
    spark: SparkSession,
    pages_dir: str,
    out: str,
    checkpoint: str,
    pattern: str = "*",
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every capture file not yet in the checkpoint, then stop.

    The field lists of arrived captures are kept beside ``out``, in
    ``<out>_arrivals``."""
    arrived = f"{out.rstrip('/')}_arrivals"
    stream = file_stream(spark, pages_dir, schema.PAGES, pattern, "parquet", max_files_per_trigger)

    def process(micro: DataFrame, _epoch: int) -> None:
        if micro.isEmpty():
            return
        arrivals.store_arrivals(captures.card_field_lists(micro, "source_file", "arrived_at"), arrived, "run_id")
        runs = micro.select("run_id").distinct()
        lists = stored_once(arrivals.read_arrivals(spark, arrived, _LISTS, "run_id", runs).drop("arrived_at"))
        rows = captures.align_card_fields(captures.lists_until_stable(lists))
        (
            rows.hint("rebalance", "run_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(out)
        )

    query = (
        arrivals.with_source(stream)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
