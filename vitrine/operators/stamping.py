"""Stamping a batch with its processing time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stamp_batch(df: DataFrame, batch_ts: dt.datetime) -> DataFrame:
    """Give every row the same processing time, supplied by the caller (the
    data's own time or the run's start), never read from the clock here."""
    return df.withColumn("batch_ts", F.lit(batch_ts).cast("timestamp_ntz"))
