"""The scheduled refresh lands every run's offers as new batches and
publishes them next to the stored history."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import normalise, spark_rows
from vitrine import schema
from vitrine.plans import captures, refresh
from vitrine.sources import  tables


def test_refresh_adds_each_run_as_a_new_batch(spark, tables_dir):
    after = refresh.monthly_offer_refresh(spark, tables_dir).cache()
    history = tables.offer_history(spark, tables_dir)
    extracted = captures.extract_offers(spark, tables_dir)
    assert after.count() == history.count() + extracted.count()
    old_ids = {r[0] for r in history.select("batch_id").distinct().collect()}
    landed = tables.landed_offers(spark, tables_dir).select("batch_id").distinct()
    landed_ids = {r[0] for r in landed.collect()}
    new = after.where(~F.col("batch_id").isin(list(old_ids)))
    new_ids = {r[0] for r in new.select("batch_id").distinct().collect()}
    assert not (new_ids & landed_ids)
    yielding = {r[0] for r in extracted.select("run_id").distinct().collect()}
    assert len(new_ids) == len(yielding)
    runs = tables.scrape_runs(spark, tables_dir).select(
        "run_id", F.col("started_at").alias("batch_ts")
    )
    want = extracted.join(runs, "run_id").select(
        "batch_ts", F.trim("product").alias("product"), "brand"
    )
    got = new.select("batch_ts", "product", "brand")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _stores(tmp_path, table, earlier=None):
    return refresh.Stores(str(tmp_path), "vitrine", table, earlier)


def test_a_run_waits_for_its_captures(spark, tables_dir, tmp_path):
    stores = _stores(tmp_path, "serving_late")
    per_run = captures.extract_offers(spark, tables_dir).groupBy("run_id").count().orderBy("run_id").limit(2).collect()
    (early, n_early), (late, n_late) = per_run
    pages = tables.offer_pages(spark, tables_dir).where(F.col("run_id").isin(early, late))
    runs = tables.scrape_runs(spark, tables_dir).where(F.col("run_id").isin(early, late))
    assert refresh.refresh(pages.where(F.col("run_id") == early), runs, stores).count() == n_early
    assert refresh.refresh(pages, runs, stores).count() == n_late
    assert refresh.refresh(pages, runs, stores).count() == 0


def test_two_refreshes_equal_one(spark, tables_dir):
    twice = refresh.refresh_new_runs(spark, tables_dir)
    stores = refresh.filled_stores(spark, tables_dir)
    refresh.refresh(tables.offer_pages(spark, tables_dir), tables.scrape_runs(spark, tables_dir), stores)
    assert spark_rows(twice) == spark_rows(stores.history(spark))


def test_small_batches_taken_over_share_files(spark, tmp_path):
    """Offers are made up for the test."""
    time, folder, n = dt.datetime(2024, 1, 1), str(tmp_path), 300
    landed = [{"batch_id": f"0{k}", "batch_ts": time, "landed_at": time, "pos": 1, "product": f' "{k}', "brand": None} for k in range(n)]
    stored = [{"batch_id": f"0{k}", "batch_ts": time, "pos": 1, "product": "", "price": k} for k in range(n)]
    spark.createDataFrame(landed, schema.LANDED).write.parquet(f"{folder}/landed_offers.parquet")
    spark.createDataFrame(stored, schema.HISTORY).write.parquet(f"{folder}/offer_history.parquet")
    stores = refresh.filled_stores(spark, folder)
    assert len([*Path(stores.folder).rglob("*.csv")]) < 100
    names = ["batch_id", "batch_ts", "pos", "product", "brand"]
    assert spark_rows(stores.landed(spark).select(names)) == normalise(tuple(r[c] for c in names) for r in landed)
    names = ["batch_id", "batch_ts", "pos", "product", "price"]
    assert spark_rows(stores.log(spark).select(names)) == normalise(tuple(r[c] for c in names) for r in stored)
