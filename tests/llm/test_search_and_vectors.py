"""Ranked search, fill-in-middle and vector links against brute force on small tables. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import fill_in_middle, lexical_search, vector_links
from vitrine.llm.ball_tree import BallTree

SCHEMA = "doc_id long, text string, item string, score string, n string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(documents, text, k):
    counted = [(doc_id, Counter(_terms(t))) for doc_id, t in documents if _terms(t)]
    total, length = len(counted), sum(sum(c.values()) for _, c in counted)
    scores = []
    for doc_id, count in counted:
        norm = 25 + 75 * sum(count.values()) * total // length
        score = 0
        for term in _terms(text):
            if count[term]:
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * sum(term in c for _, c in counted) + 1)))
                score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 8 * norm))
        if score > 0:
            scores.append((-score, math.inf if doc_id is None else doc_id))
    return [(n + 1, None if i == math.inf else i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]


@pytest.mark.parametrize("at_once", [2, 2000])
def test_ranked_search_equals_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "TREE_CELLS", 1)
    rng = random.Random(3)
    words = [f"w{k}" for k in range(60)] + ["Été", "N0", "über-cool", "a_b"]
    documents = [(k, " ".join(rng.choices(words, k=rng.randint(1, 80)))) for k in range(500)]
    documents += [(900, None), (901, ""), (902, " .,\n"), (None, documents[0][1]), (903, documents[0][1]), documents[7], (904, "w1 " * 20000)]
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(5)] + [(5, None), (6, ""), (7, "unknown"), (8, documents[0][1]), (None, "W1 w1 w2")]
    table = spark.createDataFrame([(*d, "x", "x", "x") for d in documents], SCHEMA)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = lexical_search.best_documents(table, asked, k=6).collect()
    for item_id, text in items:
        got = sorted((r["rank"], r["doc_id"], r["score"]) for r in found if r["item_id"] == item_id)
        assert got == _ranked(documents, text, 6)
    assert lexical_search.best_documents(table.limit(0), asked).count() == 0
    assert lexical_search.best_documents(table, asked.limit(0)).count() == 0


def test_ball_bounds_hold_for_every_document_below():
    rng = np.random.default_rng(1)
    vectors = (rng.random((700, 40)) < 0.2) * rng.integers(1, 1_000_000, (700, 40)).astype(np.float32)
    tree, queries = BallTree(vectors.astype(np.float32), np.arange(700)), rng.integers(0, 20_000, (40, 5)).astype(float)
    products = tree.vectors.astype(np.int64) @ queries.astype(np.int64)
    for ball, bound in zip(tree.balls, tree.bounds(queries), strict=True):
        assert (products[ball.start : ball.stop].max(axis=0) <= bound).all()


def _rearranged(doc_id, text):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, used, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or used % 100 >= 90:
        return len(units), "plain", text
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if order % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_are_cut_where_counting_every_unit_cuts_them_and_texts_come_back(spark):
    rng = random.Random(4)
    shared = "".join(rng.choices("abc dé.\n", k=4000))
    texts = ["".join(rng.choices("abXYZ  .,é1\n", k=rng.choice([1, 5, 64, 900]))) + rng.choice(["", shared, "a" * 5000]) for _ in range(150)]
    texts += [None, "", "a <P> b", "<" * 300, " ", "é", "𝒳y" * 700, shared * 40]
    rows = [(k, t, "x", "x", "x") for k, t in enumerate(texts)] + [(None, texts[0], None, None, None), (0, texts[0], "x", "x", "x")]
    made = fill_in_middle.rearrange(spark.createDataFrame(rows, SCHEMA))
    got = made.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    expected = [(r[0], *_rearranged(r[0], r[1] or ""), r[1] or "") for r in rows]
    assert Counter((r["doc_id"], r["n"], r["form"], r["output"], r["restored"]) for r in got) == Counter(expected)
    assert all((r["prefix_chars"] is None) == (r["form"] == "plain") for r in got)


@pytest.mark.parametrize("limit", [10_000, 60])
def test_vector_links_equal_brute_force(spark, limit):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(260, 24))
    near = centres[rng.integers(0, 30, 120)] + rng.normal(size=(120, 24)) * 0.12
    crowd = centres[0] + rng.normal(size=(150, 24)) * 0.02
    vectors = [v.tolist() for v in [*centres, *near, *crowd, *centres[:5], *centres[:5] * 3]]
    rows = [(k, v, k % 2 if k % 50 else None, "x", "x") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, vectors[1][:12]]
    rows += [(900 + k, v, 1, "x", "x") for k, v in enumerate(odd)] + [(None, vectors[3], 7, "x", "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, item string, block string")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vector_links.link_vectors(table, limit=limit).collect()}
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([-1 if r[2] is None else r[2] for r in rows[: len(vectors)]])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels) & (labels >= 0)[:, None]
    np.fill_diagonal(linked, False)
    root = np.arange(len(vectors))
    for _ in vectors:
        root = np.minimum(root, np.where(linked, root, len(root)).min(axis=1))
    expected = {k: (int(linked[k].sum()), int(root[k]), bool(root[k] == k)) for k in range(len(vectors))}
    assert got == expected | {k: (0, k, True) for k in range(900, 907)} | {None: (0, None, True)}
    assert vector_links.link_vectors(table.limit(0)).count() == 0
