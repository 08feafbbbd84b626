"""Streaming jobs: split inputs into many files, stream them in small
micro-batches, stop, restart and replay, and compare with the batch result."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same, duck, spark_rows
from vitrine.plans import dashboard, storage
from vitrine.plans import captures as capture_jobs
from pyspark.sql import functions as F

from vitrine import schema
from vitrine.streaming import kpis, pages


def split_table(src: str, folder: str, n_files: int, seed: int) -> None:
    """Write the rows of ``src`` in shuffled order over ``n_files`` files."""
    rows = pq.read_table(src)
    order = list(range(rows.num_rows))
    random.Random(seed).shuffle(order)
    shuffled = rows.take(order)
    os.makedirs(folder, exist_ok=True)
    step = max(1, -(-rows.num_rows // n_files))
    for i in range(0, rows.num_rows, step):
        pq.write_table(shuffled.slice(i, step), os.path.join(folder, f"part-{i:08d}.parquet"))


LATEST_DELIVERIES_ENRICHED = storage.INGESTED_LATEST_DELIVERIES_SQL


def test_extract_pages_stream(spark, tables_dir, tmp_path):
    folder = str(tmp_path / "pages")
    split_table(f"{tables_dir}/offer_pages.parquet", folder, 9, seed=3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    pages.extract_pages(spark, folder, out, ckpt, max_files_per_trigger=2)
    want = spark_rows(capture_jobs.extract_offers(spark, tables_dir))
    assert spark_rows(pages.read_extracted(spark, out)) == want
    pages.extract_pages(spark, folder, out, ckpt, max_files_per_trigger=2)
    pages.extract_pages(spark, folder, out, str(tmp_path / "ckpt2"), max_files_per_trigger=4)
    assert spark_rows(pages.read_extracted(spark, out)) == want


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_headline_stream(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    hist = str(tmp_path / "history")
    split_table(f"{folder}/offer_history.parquet", hist, 7, seed=11)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    kpis.headline_stream(spark, hist, out, ckpt, max_files_per_trigger=3)
    con = duck(folder)
    assert_same(kpis.read_headline(spark, out), con, dashboard.HEADLINE_KPIS_SQL)
    kpis.headline_stream(spark, hist, out, ckpt, max_files_per_trigger=3)
    assert_same(kpis.read_headline(spark, out), con, dashboard.HEADLINE_KPIS_SQL)
