"""Capture jobs against a brute-force extractor built on Python's HTML
tokenizer, and batch naming against SQL."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests import pages_oracle as po
from tests.helpers import assert_same, duck, normalise, spark_rows
from vitrine.plans import captures


@pytest.fixture(scope="module", params=["tables_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def expected(folder):
    table = pq.read_table(f"{folder}/offer_pages.parquet").to_pylist()
    fields = {(r["run_id"], r["page_no"], r["capture_seq"]): po.fields_of(r["html"]) for r in table}
    counts = [(*k, len(f["products"])) for k, f in fields.items()]
    kept = po.kept_captures(counts)
    runs = pq.read_table(f"{folder}/scrape_runs.parquet").to_pylist()
    return fields, counts, kept, runs


def test_extract_card_fields(spark, folder, expected):
    fields, *_ = expected
    want = normalise(
        (*k, tuple(f["products"]), tuple(f["brands"]), tuple(f["prices"]), tuple(f["originals"]))
        for k, f in fields.items()
    )
    assert spark_rows(captures.extract_card_fields(spark, folder)) == want


def test_cards_per_capture(spark, folder, expected):
    _, counts, *_ = expected
    assert spark_rows(captures.cards_per_capture(spark, folder)) == normalise(counts)


def test_captures_until_stable(spark, folder, expected):
    _, counts, kept, _ = expected
    want = normalise(c for c in counts if c[:3] in kept)
    assert spark_rows(captures.captures_until_stable(spark, folder)) == want


def test_align_card_fields(spark, folder, expected):
    fields, *_ = expected
    want = normalise(r for k, f in fields.items() for r in po.aligned_rows(k, f))
    assert spark_rows(captures.align_card_fields(spark, folder)) == want


def test_extract_offers(spark, folder, expected):
    fields, _, kept, _ = expected
    want = normalise(r for k, f in fields.items() if k in kept for r in po.aligned_rows(k, f))
    assert spark_rows(captures.extract_offers(spark, folder)) == want


def test_misaligned_captures(spark, folder, expected):
    fields, _, kept, _ = expected
    want = []
    for k, f in fields.items():
        sizes = [len(f[n]) for n in ("products", "brands", "prices", "originals")]
        if k in kept and len(set(sizes)) > 1:
            want.append((*k, *sizes))
    assert spark_rows(captures.misaligned_captures(spark, folder)) == normalise(want)


def test_drop_empty_runs_and_summary(spark, folder, expected):
    fields, counts, kept, runs = expected
    summary = {}
    for r in runs:
        rid = r["run_id"]
        mine = [c for c in counts if c[0] == rid]
        kept_mine = [c for c in mine if c[:3] in kept]
        mis = sum(
            1 for c in kept_mine
            if len({len(v) for v in fields[c[:3]].values()}) > 1
        )
        summary[rid] = (
            rid, r["section"], r["status"], len({c[1] for c in mine}), len(mine),
            len(kept_mine), sum(c[3] for c in kept_mine), mis,
        )
    assert spark_rows(captures.run_extraction_summary(spark, folder)) == normalise(summary.values())
    want_runs = [(rid, s[6]) for rid, s in summary.items() if s[6] > 0]
    assert spark_rows(captures.drop_empty_runs(spark, folder)) == normalise(want_runs)


def test_name_batches(spark, folder):
    assert_same(captures.name_batches(spark, folder), duck(folder), captures.NAME_BATCHES_SQL)


def test_land_raw_batches(spark, folder, expected):
    fields, _, kept, runs = expected
    out = spark_rows(captures.land_raw_batches(spark, folder))
    landed = {r["batch_id"] for r in pq.read_table(f"{folder}/landed_offers.parquet").to_pylist()}
    by_batch: dict[str, list] = {}
    for row in out:
        by_batch.setdefault(row[0], []).append(row)
    assert not (set(by_batch) & landed)
    # Each yielding run becomes one batch whose rows are its kept cards in
    # page, capture and card order, numbered 1..n.
    start = {r["run_id"]: r["started_at"] for r in runs}
    expect_batches = []
    for rid in start:
        rows = [
            r for k in sorted(k for k in fields if k in kept and k[0] == rid)
            for r in po.aligned_rows(k, fields[k])
        ]
        if rows:
            expect_batches.append((start[rid], [r[4:8] for r in rows]))
    got_batches = sorted(
        (rows[0][1], [r[3:7] for r in sorted(rows, key=lambda r: r[2])])
        for rows in by_batch.values()
    )
    assert got_batches == sorted(expect_batches)
    for rows in by_batch.values():
        assert sorted(r[2] for r in rows) == list(range(1, len(rows) + 1))


def test_write_raw_batch(spark, folder):
    assert_same(captures.write_raw_batch(spark, folder), duck(folder), captures.WRITE_RAW_BATCH_SQL)
