"""Disguised personal data, unlabelled toxicity models and weak ETags. All texts and addresses are made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from vitrine.llm import personal_data, revisits, toxicity


@pytest.mark.parametrize(("text", "kind", "found"), [
    ("mail jane@example[.]com now", "email", "jane@example[.]com"),
    ("host 192[.]168[.]1[.]1.", "ip", "192[.]168[.]1[.]1"),
    ("jane at example dot com", "email", "jane at example dot com"),
    ("jan ät beispiel punkt de", "email", "jan ät beispiel punkt de"),
    ("ana arroba exemplo ponto com", "email", "ana arroba exemplo ponto com"),
    ("𝐣𝐚𝐧𝐞@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐜𝐨𝐦", "email", "𝐣𝐚𝐧𝐞@𝐞𝐱𝐚𝐦𝐩𝐥𝐞.𝐜𝐨𝐦"),
    ("+one 5 5 5 0 1 2 3", "phone", "+one 5 5 5 0 1 2 3"),
])
def test_disguises_are_found(text, kind, found):
    assert [(k, text[start:end]) for k, start, end, _ in personal_data.find(text)] == [(kind, found)]


@pytest.mark.parametrize("text", ["look at this dot matrix", "arrive at noon dot then", "le point de vue", "m² at 3.5", "ein Punkt de Gaulle"])
def test_ordinary_words_are_left_alone(text):
    assert personal_data.find(text) == []


def test_quick_test_loses_nothing(monkeypatch):
    rng = random.Random(1)
    pieces = ["jane", "at", "dot", "com", "[.]", "(at)", " ", "@", "1", "one", "two", "5", "punkt", "de", "а", "é", "９", ".", "-", "+"]
    texts = ["".join(rng.choice(pieces) + rng.choice(["", " "]) for _ in range(rng.randint(1, 12))) for _ in range(5000)]
    quick = [personal_data.find(t) for t in texts]
    monkeypatch.setattr(personal_data, "may_be_disguised", lambda text: True)
    assert quick == [personal_data.find(t) for t in texts]


def test_time_grows_with_the_text():
    text = " ".join(f"a{k}@example.com" for k in range(100_000)) + " jane at example dot com" + " dot a" * 100_000
    begun = time.monotonic()
    assert len(personal_data.find(text)) == 100_001
    assert time.monotonic() - begun < 20


def test_labels_of_one_kind_tell_nothing(spark):
    documents = spark.createDataFrame([(k, f"text {k}") for k in range(9)], "doc_id long, text string")
    for toxic in (None, 0, 1):
        labels = spark.createDataFrame([(k, toxic) for k in range(9)], "doc_id long, toxic int")
        assert not toxicity.fit(documents, labels).can_tell


def test_weak_etags_equal_strong_ones(spark):
    rows = [
        (1, "http://a.example/x", "2024-01-01 00:00:00", 200, {"ETag": '"x"'}),
        (2, "http://a.example/x", "2024-01-02 00:00:00", 304, {"etag": 'W/"x"'}),
        (3, "http://a.example/x", "2024-01-03 00:00:00", 304, {"etag": 'W/"y"'}),
    ]
    records = spark.createDataFrame(rows, "record_id long, url string, t string, status int, headers map<string,string>")
    found = revisits.resolve_revisits(records.selectExpr("*", "cast(t as timestamp_ntz) captured_at")).collect()
    assert {r["record_id"]: r["outcome"] for r in found} == {2: "resolved", 3: "changed"}
