"""Appending serving rows to an external SQL database over JDBC.

Spark commits each partition separately, so a retried task can write its
rows twice: delivery is at-least-once and there is no upsert. Errors are
raised, never swallowed. Connection settings come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrine import schema


def append_jdbc(
    serving: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int = 8,
) -> None:
    """Append the eight serving columns to ``table``; NULL numbers are
    written as SQL NULL. ``num_partitions`` caps concurrent connections."""
    (
        serving.select(*schema.SERVING_COLUMNS)
        .write.mode("append")
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(num_partitions))
        .jdbc(url, table, properties=properties or {})
    )
