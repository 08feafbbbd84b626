"""Publishing raw offers that arrive as loose CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import schema
from vitrine.operators import enrich, history
from vitrine.operators.stamping import stamp_batch
from vitrine.plans.refresh import Stores
from vitrine.session import stored_once
from vitrine.sources import catalog, csv_outputs, history_store, legacy


def publish_newest_file(spark: SparkSession, folder: str, stores: Stores) -> DataFrame:
    """Stamp the offers of the newest raw file in ``folder`` with the file's
    time in whole seconds, enrich them, and publish them: they become the
    snapshot, replace their batch in the history, and are added to the CSV log
    and the serving table. Returns the enriched offers.

    Processing a file again replaces what it added before, in every store. A
    file without offers changes nothing; a folder without files is an error."""
    path = legacy.newest_file(spark, folder)
    raw = stored_once(legacy.read_newest_raw_file(spark, folder))
    first = raw.select("batch_id", "batch_ts").first()
    if first is None:
        return spark.createDataFrame([], schema.HISTORY)
    stamped = stamp_batch(raw, first["batch_ts"].replace(microsecond=0))
    offers = stored_once(enrich.enrich_offers(stamped, ("batch_id", "batch_ts")).select(*schema.HISTORY_COLUMNS))
    csv_outputs.write_snapshot(offers, stores.path("snapshot"))
    history_store.replace_batches(offers, stores.path("history"))
    csv_outputs.append_csv_log(offers, stores.path("log"), once=True)
    part = "file-" + spark.range(1).select(F.sha2(F.lit(path.rsplit("/", 1)[-1]), 256)).first()[0][:32]
    catalog.publish_part(history.serving_projection(offers), stores.database, stores.table, part, stores.path("serving"))
    return offers
