"""Jobs that store enriched offers: the partitioned history, the snapshot,
the cumulative CSV log and the serving table, plus history audits and
repairs. Jobs that write use a fresh folder under the session's checkpoint
folder and return what they wrote, read back with declared schemas.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine import schema
from vitrine.functions import format_batch_time as day_first
from vitrine.functions import parse_batch_time
from vitrine.operators import deliveries, enrich, history
from vitrine.operators.joins import join_per_key
from vitrine.plans.landing import enriched_sql
from vitrine.session import work_area
from vitrine.sources import catalog, csv_outputs, history_store, tables


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored history with its declared schema."""
    return history_store.read_history(spark, tables.table_path(tables_dir, "offer_history"))


def format_batch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    stored = tables.offer_history(spark, tables_dir).select("batch_id", "batch_ts").distinct()
    text = day_first(F.col("batch_ts"))
    return stored.select(
        "batch_id", "batch_ts", text.alias("batch_time_text"),
        parse_batch_time(text).alias("parsed_back"),
    )


def serving_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.serving_projection(tables.offer_history(spark, tables_dir))


def union_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history plus every landed row enriched (mean per delivery)."""
    enriched = enrich.enrich_offers(tables.landed_offers(spark, tables_dir))
    return history.union_history(tables.offer_history(spark, tables_dir), enriched)


def history_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.batch_audit(tables.offer_history(spark, tables_dir))


def write_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the snapshot with the newest stored batch and read it back."""
    stored = tables.offer_history(spark, tables_dir)
    batch_id, batch_ts = deliveries.newest_key(stored, "batch_ts")
    path = work_area(spark, "snapshot")
    csv_outputs.write_snapshot(deliveries.rows_of(stored, batch_id, "batch_ts", batch_ts), path)
    return csv_outputs.read_snapshot(spark, path).select(*schema.HISTORY_COLUMNS)


def append_csv_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every stored row to a new ten-column log and read it back."""
    path = work_area(spark, "csv-log")
    csv_outputs.append_csv_log(tables.offer_history(spark, tables_dir), path)
    return csv_outputs.read_csv_log(spark, path).select(*schema.HISTORY_COLUMNS)


def _serving_table_name() -> str:
    return "serving_offers_" + uuid.uuid4().hex[:12]


def publish_serving_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the serving projection of all stored offers into a catalog table
    (database and table created when absent) and read the table back."""
    serving = history.serving_projection(tables.offer_history(spark, tables_dir))
    location = work_area(spark, "serving-table")
    full = catalog.publish_table(serving, "vitrine", _serving_table_name(), location)
    return spark.table(full).select(*schema.SERVING_COLUMNS)


def replay_history_appends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a store from empty by appending every processing, a batch
    processed again replacing its earlier rows.

    The order matters only within a batch, so round ``k`` appends the ``k``-th
    processing of every batch at once; there are as many rounds as the batch
    processed most often has processings."""
    store = work_area(spark, "history")
    stored = tables.offer_history(spark, tables_dir)
    turn = F.row_number().over(Window.partitionBy("batch_id").orderBy("batch_ts"))
    turns = stored.select("batch_id", "batch_ts").distinct().withColumn("turn", turn)
    ordered = join_per_key(stored, turns, ["batch_id", "batch_ts"], "inner")
    for k in range(1, (turns.agg(F.max("turn")).first()[0] or 0) + 1):
        history_store.replace_batches(ordered.where(F.col("turn") == k), store)
    return history_store.read_history(spark, store)


def dedupe_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the history so each batch holds only its latest processing,
    without copies; only batches that change are rewritten."""
    stored, store = tables.offer_history(spark, tables_dir), work_area(spark, "history")
    changed = history.batches_needing_repair(stored)
    repaired = history.dedupe(join_per_key(stored, changed, ["batch_id"], "left_semi"))
    history_store.replace_batches(repaired, store)
    return history_store.read_history(spark, store, stored)


def rebuild_history_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all landed batches into the history: each landed batch's latest
    delivery, enriched, replaces that batch; other batches stay."""
    landed, store = tables.landed_offers(spark, tables_dir), work_area(spark, "history")
    history_store.replace_batches(enrich.enrich_latest_deliveries(landed), store)
    return history_store.read_history(spark, store, tables.offer_history(spark, tables_dir))


def largest_landed_batch(landed: DataFrame) -> str:
    """The batch id with the most landed rows (ties: smallest id); one small
    row reaches the driver."""
    counts = landed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))
    best = counts.orderBy(F.col("n").desc(), F.col("batch_id").asc()).limit(1).first()
    if best is None:
        raise ValueError("nothing has landed")
    return best["batch_id"]


def reprocess_landed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reprocess the landed batch with the most rows: its latest delivery,
    enriched, replaces its rows in the store."""
    landed = tables.landed_offers(spark, tables_dir)
    batch_id = largest_landed_batch(landed)
    rows = landed.where(F.col("batch_id") == F.lit(batch_id))
    store = work_area(spark, "history")
    history_store.replace_batches(enrich.enrich_latest_deliveries(rows), store)
    return history_store.read_history(spark, store, tables.offer_history(spark, tables_dir))


def publish_newest_delivery(
    landed: DataFrame,
    store: str,
    snapshot_path: str,
    log_path: str,
    database: str,
    table: str,
    table_location: str | None = None,
) -> DataFrame:
    """Enrich the newest landed delivery and publish it: replace its batch in
    the history store, overwrite the snapshot (unless empty), append it to
    the CSV log and to the serving table. Returns the enriched batch, read
    back from the store. The store is written first: it is the source of
    truth when a later sink fails."""
    spark = landed.sparkSession
    batch_id, landed_at = deliveries.newest_key(landed, "landed_at")
    rows = deliveries.rows_of(landed, batch_id, "landed_at", landed_at)
    history_store.replace_batches(enrich.enrich_offers(rows), store)
    published = history_store.read_history(spark, store).where(F.col("batch_id") == F.lit(batch_id))
    csv_outputs.write_snapshot(published, snapshot_path)
    csv_outputs.append_csv_log(published, log_path)
    catalog.publish_table(history.serving_projection(published), database, table, table_location)
    return published


def publish_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the newest landed delivery to all four sinks and return the
    history after publishing."""
    store = work_area(spark, "history")
    publish_newest_delivery(
        tables.landed_offers(spark, tables_dir),
        store,
        work_area(spark, "snapshot"),
        work_area(spark, "csv-log"),
        "vitrine",
        _serving_table_name(),
        work_area(spark, "serving-table"),
    )
    return history_store.read_history(spark, store, tables.offer_history(spark, tables_dir))


LATEST_RUN_COLUMNS = [
    "section", "batch_id", "pos", "product", "brand", "price_text", "original_price_text",
    "price", "original_price", "discount_pct", "price_tier", "product_class",
]


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest landed delivery ('raw') next to the snapshot, the newest
    stored batch ('snapshot'); nothing is joined."""
    landed = tables.landed_offers(spark, tables_dir)
    stored = tables.offer_history(spark, tables_dir)
    raw_id, raw_at = deliveries.newest_key(landed, "landed_at")
    snap_id, snap_ts = deliveries.newest_key(stored, "batch_ts")
    raw = deliveries.rows_of(landed, raw_id, "landed_at", raw_at).select(
        F.lit("raw").alias("section"), "batch_id", "pos", "product", "brand", "price_text",
        "original_price_text",
    )
    snap = deliveries.rows_of(stored, snap_id, "batch_ts", snap_ts).select(
        F.lit("snapshot").alias("section"), "batch_id", "pos", "product", "brand", "price",
        "original_price", "discount_pct", "price_tier", "product_class",
    )
    return raw.unionByName(snap, allowMissingColumns=True).select(*LATEST_RUN_COLUMNS)


_H = ", ".join(schema.HISTORY_COLUMNS)
_H_SECONDS = _H.replace("batch_ts", "date_trunc('second', batch_ts) AS batch_ts")
_LATEST_DELIVERIES = """(SELECT * FROM landed_offers
  WHERE (batch_id, landed_at) IN
    (SELECT (batch_id, max(landed_at)) FROM landed_offers GROUP BY batch_id))"""


def _enriched_history_sql(source: str) -> str:
    return f"SELECT {_H} FROM ({enriched_sql(source)})"


READ_HISTORY_SQL = f"SELECT {_H} FROM offer_history"
FORMAT_BATCH_TIME_SQL = """
SELECT DISTINCT batch_id, batch_ts, strftime(batch_ts, '%d-%m-%Y %H:%M:%S') AS batch_time_text,
       date_trunc('second', batch_ts) AS parsed_back
FROM offer_history"""
SERVING_PROJECTION_SQL = """
SELECT product, CAST(price AS DOUBLE) AS price, CAST(original_price AS DOUBLE) AS original_price,
       discount, discount_pct, price_tier, product_class,
       strftime(batch_ts, '%d-%m-%Y %H:%M:%S') AS batch_ts
FROM offer_history"""
PUBLISH_SERVING_TABLE_SQL = SERVING_PROJECTION_SQL
UNION_HISTORY_SQL = f"""
SELECT {_H} FROM offer_history UNION ALL {_enriched_history_sql('landed_offers')}"""
HISTORY_BATCH_AUDIT_SQL = f"""
WITH d AS (SELECT batch_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM offer_history)
           GROUP BY batch_id),
a AS (SELECT batch_id, count(*) AS n_rows, count(DISTINCT batch_ts) AS n_processings,
             min(batch_ts) AS first_ts, max(batch_ts) AS last_ts FROM offer_history GROUP BY batch_id)
SELECT a.batch_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_processings AS BIGINT) AS n_processings,
       first_ts, last_ts,
       CAST((SELECT count(*) FROM offer_history h WHERE h.batch_id = a.batch_id
                                                    AND h.batch_ts = a.last_ts) AS BIGINT) AS latest_rows,
       CAST(n_rows - n_distinct AS BIGINT) AS n_repeated
FROM a JOIN d ON a.batch_id = d.batch_id"""
WRITE_SNAPSHOT_SQL = f"""
SELECT {_H_SECONDS} FROM offer_history
WHERE (batch_ts, batch_id) = (SELECT max((batch_ts, batch_id)) FROM offer_history)"""
APPEND_CSV_LOG_SQL = f"SELECT {_H_SECONDS} FROM offer_history"
_LATEST_PROCESSING = f"""
SELECT {_H} FROM offer_history
WHERE (batch_id, batch_ts) IN (SELECT (batch_id, max(batch_ts)) FROM offer_history GROUP BY batch_id)"""
REPLAY_HISTORY_APPENDS_SQL = _LATEST_PROCESSING
DEDUPE_HISTORY_SQL = f"SELECT DISTINCT * FROM ({_LATEST_PROCESSING})"
REBUILD_HISTORY_FROM_LANDING_SQL = f"""
{_enriched_history_sql(_LATEST_DELIVERIES)}
UNION ALL
SELECT {_H} FROM offer_history WHERE batch_id NOT IN (SELECT batch_id FROM landed_offers)"""
_LARGEST = """(SELECT batch_id FROM landed_offers GROUP BY batch_id
               ORDER BY count(*) DESC, batch_id LIMIT 1)"""
REPROCESS_LANDED_BATCH_SQL = f"""
{_enriched_history_sql(f"(SELECT * FROM {_LATEST_DELIVERIES} WHERE batch_id = {_LARGEST})")}
UNION ALL
SELECT {_H} FROM offer_history WHERE batch_id <> {_LARGEST}"""
_NEWEST = """(SELECT * FROM landed_offers
  WHERE (landed_at, batch_id) = (SELECT max((landed_at, batch_id)) FROM landed_offers))"""
PUBLISH_BATCH_SQL = f"""
{_enriched_history_sql(_NEWEST)}
UNION ALL
SELECT {_H} FROM offer_history WHERE batch_id <> (SELECT batch_id FROM {_NEWEST} LIMIT 1)"""
LATEST_RUN_SQL = f"""
SELECT 'raw' AS section, batch_id, pos, product, brand, price_text, original_price_text,
       CAST(NULL AS BIGINT) AS price, CAST(NULL AS BIGINT) AS original_price,
       CAST(NULL AS DOUBLE) AS discount_pct, CAST(NULL AS VARCHAR) AS price_tier,
       CAST(NULL AS VARCHAR) AS product_class
FROM {_NEWEST}
UNION ALL
SELECT 'snapshot', batch_id, pos, product, brand, NULL, NULL, price, original_price, discount_pct,
       price_tier, product_class
FROM offer_history
WHERE (batch_ts, batch_id) = (SELECT max((batch_ts, batch_id)) FROM offer_history)"""
INGESTED_LATEST_DELIVERIES_SQL = _enriched_history_sql(_LATEST_DELIVERIES)
