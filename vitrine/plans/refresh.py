"""The scheduled end-to-end refresh: stored listing captures of each
collection run become landed raw CSV batches, enriched offers, the history
store, the snapshot, the CSV log and the serving table.

Before any store is written, the refresh settles in storage which runs it
takes, their batch names and their rows. Each store is then written so that
writing the same batches again replaces them, and noted as done. A refresh
that breaks off anywhere is finished by the next call, under the same names
and with the same rows. One refresh at a time may work on a set of stores.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitrine import schema
from vitrine.operators import deliveries, enrich, history
from vitrine.operators.joins import join_per_key
from vitrine.plans.captures import landed_batch_rows
from vitrine.session import work_area
from vitrine.sources import catalog, csv_outputs, history_store, landing, tables

WRITE_ORDER = ("landing", "history", "snapshot", "log", "serving")
_BATCH_KEYS = ("batch_id", "batch_ts")


@dataclass(frozen=True)
class Stores:
    """Where a refresh publishes offers, and keeps note of its progress.

    ``earlier`` is a history table that the history store builds on; it is
    read in place, never copied. Landing and log may hold imports of earlier
    rows beside the batches of refreshes, see ``filled_stores``.
    """

    folder: str
    database: str
    table: str
    earlier: DataFrame | None = None

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def history(self, spark: SparkSession) -> DataFrame:
        return history_store.read_history(spark, self.path("history"), self.earlier)

    def landed(self, spark: SparkSession) -> DataFrame:
        """All landed rows, imported ones included."""
        return self._with_imported(spark, "landing", landing.read_raw_batches, schema.RAW_BATCH)

    def log(self, spark: SparkSession) -> DataFrame:
        """All rows of the CSV log, imported ones included."""
        return self._with_imported(spark, "log", csv_outputs.read_csv_log, csv_outputs.LOG_FILE_SCHEMA)

    def _with_imported(self, spark: SparkSession, name: str, read: Callable[[SparkSession, str], DataFrame], declared: StructType) -> DataFrame:
        parts = [_or_empty(spark, lambda path=path: read(spark, path), declared) for path in (self.path(name), self.path(f"imported/{name}"))]
        return parts[0].unionByName(parts[1])


def refresh(
    pages: DataFrame,
    runs: DataFrame,
    stores: Stores,
    also_used: DataFrame | None = None,
    after_store: Callable[[str], None] | None = None,
) -> DataFrame:
    """Finish what an earlier call left undone, then land the offers of runs
    not taken before under new batch names, enrich them, replace them in the
    history, point the snapshot at the newest stored batch and add the new
    batches to the log and the serving table. Returns the enriched new batches.

    Another call without new runs changes nothing. A run without any capture in
    ``pages`` waits for a call that has some; one whose captures show no cards
    is taken and adds nothing. ``also_used`` lists further batch ids that new
    names must avoid, such as batches landed elsewhere. ``after_store`` is told
    the name of each store once it is written and noted as done."""
    spark = pages.sparkSession
    published = [_publish(spark, stores, plan, after_store) for plan in _unfinished(spark, stores)]
    plan = _settle(pages, runs, stores, also_used)
    if plan is not None:
        published.append(_publish(spark, stores, plan, after_store))
    return reduce(DataFrame.unionByName, published, spark.createDataFrame([], schema.HISTORY))


def _settle(pages: DataFrame, runs: DataFrame, stores: Stores, also_used: DataFrame | None) -> str | None:
    """Store the new runs and their named rows as a plan; None if there are no new runs.

    The plan exists once its runs are written, after its rows."""
    spark = pages.sparkSession
    taken = _noted(spark, stores, "runs", "run_id long, plan string")
    waiting = runs.join(taken, "run_id", "left_anti")
    captured = waiting.join(pages.select("run_id").distinct(), "run_id", "left_semi").select("run_id")
    plan = uuid.uuid4().hex
    fresh = stores.path(f"progress/new/{plan}")
    captured.write.parquet(fresh)
    new_runs = spark.read.schema("run_id long").parquet(fresh)
    if new_runs.isEmpty():
        return None
    used = landing.existing_batches(spark, stores.path("landing"))
    used = used.unionByName(history_store.stored_batches(spark, stores.path("history")))
    used = used.unionByName(_noted(spark, stores, "imported", "batch_id string"))
    for others in (stores.earlier, also_used):
        if others is not None:
            used = used.unionByName(others.select("batch_id"))
    new_pages = join_per_key(pages, new_runs, ["run_id"], "left_semi")
    landed_batch_rows(new_pages, runs, used).write.parquet(stores.path(f"progress/rows/{plan}"))
    _note(new_runs.withColumn("plan", F.lit(plan)), stores, "runs")
    return plan


def _publish(
    spark: SparkSession, stores: Stores, plan: str, after_store: Callable[[str], None] | None
) -> DataFrame:
    """Write a plan's batches to every store that lacks them; returns them enriched.

    They are enriched once, into a table that history, log and serving table are
    written from: the history holds a folder per batch, which takes far longer to read."""
    rows = spark.read.schema(schema.RAW_BATCH).parquet(stores.path(f"progress/rows/{plan}"))
    enriched = stores.path(f"progress/enriched/{plan}")
    written = _noted(spark, stores, "written", "plan string, store string").where(F.col("plan") == plan)
    done = {row["store"] for row in written.collect()}
    if _noted(spark, stores, "enriched", "plan string").where(F.col("plan") == plan).isEmpty():
        enrich.enrich_offers(rows, _BATCH_KEYS).write.mode("overwrite").parquet(enriched)
        _note(spark.createDataFrame([(plan,)], "plan string"), stores, "enriched")
    offers = spark.read.schema(schema.HISTORY).parquet(enriched)
    empty = rows.isEmpty()
    for store in WRITE_ORDER:
        if store in done:
            continue
        if not empty:
            _write(spark, stores, store, plan, rows, offers)
        _note(spark.createDataFrame([(plan, store)], "plan string, store string"), stores, "written")
        if after_store is not None and not empty:
            after_store(store)
    return offers


def _write(
    spark: SparkSession, stores: Stores, store: str, plan: str, rows: DataFrame, offers: DataFrame
) -> None:
    """Write a plan's batches to one store, replacing what an interrupted call left of them."""
    path = stores.path(store)
    if store == "landing":
        landing.finish_raw_batches(rows, path)
    elif store == "history":
        history_store.replace_batches(offers, path)
    elif store == "snapshot":
        stored = stores.history(spark)
        batch_id, batch_ts = deliveries.newest_key(stored, "batch_ts")
        csv_outputs.write_snapshot(deliveries.rows_of(stored, batch_id, "batch_ts", batch_ts), path)
    elif store == "log":
        csv_outputs.append_csv_log(offers, path, once=True)
    else:
        catalog.publish_part(history.serving_projection(offers), stores.database, stores.table, plan, path)


def _note(rows: DataFrame, stores: Stores, name: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(stores.path(f"progress/{name}"))


def _noted(spark: SparkSession, stores: Stores, name: str, columns: str) -> DataFrame:
    """Notes of earlier calls; none before the first."""
    return _or_empty(spark, lambda: spark.read.schema(columns).parquet(stores.path(f"progress/{name}")), columns)


def _or_empty(spark: SparkSession, read: Callable[[], DataFrame], declared: str | StructType) -> DataFrame:
    """What ``read`` gives; no rows where nothing has been written yet."""
    try:
        return read()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], declared)
        raise


def _unfinished(spark: SparkSession, stores: Stores) -> list[str]:
    """Plans that some store lacks. Each refresh finishes them first, so there is one at most."""
    plans = _noted(spark, stores, "runs", "run_id long, plan string").select("plan").distinct()
    written = _noted(spark, stores, "written", "plan string, store string").groupBy("plan").agg(
        F.count_distinct("store").alias("n")
    )
    finished = written.where(F.col("n") == len(WRITE_ORDER))
    return sorted(row["plan"] for row in plans.join(finished, "plan", "left_anti").collect())


def new_stores(spark: SparkSession, earlier: DataFrame | None = None) -> Stores:
    """Stores in a new folder and a new serving table, building on an earlier history table."""
    folder = work_area(spark, "refresh")
    return Stores(folder, "vitrine", "serving_refresh_" + folder.split("-")[-1][:12], earlier)


def filled_stores(spark: SparkSession, tables_dir: str) -> Stores:
    """New stores that hold what was landed and stored before: the landing the
    landed offers; history, log and serving table the stored history."""
    stored, landed = tables.offer_history(spark, tables_dir), tables.landed_offers(spark, tables_dir)
    stores = new_stores(spark, stored)
    _note(landed.select("batch_id").distinct(), stores, "imported")
    landing.import_raw_batches(landed, stores.path("imported/landing"))
    csv_outputs.import_csv_log(stored, stores.path("imported/log"))
    catalog.publish_part(
        history.serving_projection(stored), stores.database, stores.table, "earlier", stores.path("serving")
    )
    return stores


def monthly_offer_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the refresh over the stored captures and runs, building on the
    stored history; returns the history afterwards."""
    stores = new_stores(spark, tables.offer_history(spark, tables_dir))
    refresh(
        tables.offer_pages(spark, tables_dir),
        tables.scrape_runs(spark, tables_dir),
        stores,
        also_used=tables.landed_offers(spark, tables_dir),
    )
    return stores.history(spark)


def refresh_new_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up in two refreshes over the same stores: first all runs before
    the latest month, then that month's. The second takes only runs that the
    first didn't. Returns the history afterwards."""
    stores = filled_stores(spark, tables_dir)
    pages, runs = tables.offer_pages(spark, tables_dir), tables.scrape_runs(spark, tables_dir)
    month = runs.agg(F.date_trunc("month", F.max("started_at")).cast("timestamp_ntz")).first()[0]
    refresh(pages, runs.where(F.col("started_at") < F.lit(month)), stores)
    refresh(pages, runs, stores)
    return stores.history(spark)
