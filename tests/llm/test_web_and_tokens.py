"""URL filters, revisits and token counts on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from vitrine.llm import revisits, token_counts, url_filters


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)


def test_captures_meet_the_entries_of_their_day(spark):
    entries = [
        ("bad.example", "block", day(10)), ("bad.example", "remove", day(20)), ("bad.example", "block", day(30)),
        ("www.bad.example/ok", "allow", day(12)), (None, "block", day(0)), ("x.example", None, day(0)),
    ]
    captures = [
        (1, "http://www.bad.example/a", day(9), None), (2, "http://www.bad.example/a", day(10), "allow"), (3, "https://WWW.bad.example:80/ok/1", day(15), "block"),
        (4, "http://bad.example", day(20), None), (5, "http://bad.example", day(31), "block"), (6, "http://notbad.example/", day(31), None),
        (7, None, day(31), None), (8, "http://bad.example", None, None), (9, "no address", day(31), None), (5, "http://bad.example", day(31), "block"),
    ]
    asked = spark.createDataFrame([(i, u, t, "clash") for i, u, t, _ in captures], "id long, url string, fetched_at timestamp_ntz, action string")
    listed = spark.createDataFrame(entries, "entry string, action string, since timestamp_ntz")
    got = sorted((r["id"], r["action"]) for r in url_filters.judge_captures(asked, listed).collect())
    assert got == sorted([(1, None), (2, "block"), (3, "allow"), (4, None), (5, "block"), (5, "block"), (6, None), (7, None), (8, None), (9, None)])
    assert url_filters.judge_captures(asked, listed.limit(0)).where("action is not null").count() == 0


def test_revisits_meet_the_latest_earlier_response(spark):
    page = "http://www.site.example/p"
    records = [
        (1, page, day(0), 200, {"ETag": "a", "Content-Type": "text/html", "Date": "0"}),
        (2, "https://site.example/p#top", day(0), 304, {"etag": "a", "Date": "2", "Content-Type": "ignored"}),
        (3, page, day(5), 200, {"ETag": "b"}),
        (4, page, day(9), 304, {"ETag": "a"}),
        (5, page, day(9), 304, None),
        (6, "http://other.example/", day(9), 304, {}),
        (7, None, day(9), 304, {}),
        (8, page, None, 304, {}),
        (9, page, day(7), 404, {"ETag": "c"}),
    ]
    table = spark.createDataFrame(records, "record_id long, url string, captured_at timestamp_ntz, status int, headers map<string,string>")
    got = {r["record_id"]: r for r in revisits.resolve_revisits(table).collect()}
    assert {k: (r["response_id"], r["outcome"]) for k, r in got.items()} == {
        2: (1, "resolved"), 4: (None, "changed"), 5: (3, "resolved"), 6: (None, "missing"), 7: (None, "missing"), 8: (None, "missing"),
    }
    assert got[2]["headers"] == {"etag": "a", "date": "2", "content-type": "text/html"}
    assert revisits.resolve_revisits(table.limit(0)).count() == 0


def test_token_counts_equal_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("no tokenizer files")
    texts = [None, "", " ", "\n", "a  b\n\n c ", "▁x ▁▁ y", "<s> and </s>", "tab\tand\r\nline", "naïve café 中文 😀", "x" * 5000, " " * 40 + "end", "the cat the cat"]
    documents = spark.createDataFrame([(k if k else None, t, 1) for k, t in enumerate(texts)] * 2, "doc_id long, text string, token int")
    tokenizer = token_counts.load_tokenizer(path)
    want = sorted((k or -1, len((t or "").encode()), len(tokenizer.encode(t or ""))) for k, t in enumerate(texts)) * 2
    got = [(-1 if r["doc_id"] is None else r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(documents, path).collect()]
    assert sorted(got) == sorted(want)
    assert token_counts.count_tokens(documents.limit(0), path).count() == 0
