"""Corpus operations on small tables against brute force, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine.llm import decontamination, fingerprints, jaccard_join, mixing, personal_data, suffix_dedup, toxicity
from vitrine.llm.components import connected_components
from vitrine.llm.terms import shingle_sets

SCHEMA = "doc_id long, text string, source string, size string, row string, target string"


def table(spark, texts, first=0):
    """Documents with a null id, a repeated row and columns that clash with inner names."""
    rows = [(first + k, t, f"s{k % 3}" if k % 7 else None, "x", "x", "x") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0] if texts else None, None, None, None, None), *rows[:1]], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["the", "of", *(f"w{k}" for k in range(400))]
    base = [" ".join(rng.choices(words, k=rng.randint(40, 160))) for _ in range(12)]
    near = []
    for text in base * 3:
        parts = text.split(" ")
        for _ in range(rng.randint(0, 5)):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        near.append(" ".join(parts))
    return [*base, *near, base[0], None, "", " \n\t ", "one two", "One  TWO", "short text here", "é" * 250, " ".join(base) * 3]


def shingle_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_links_equal_brute_force(spark, texts, n, percent):
    got = {(r["doc_id"], r["text_hash"]): r for r in jaccard_join.link_documents(table(spark, texts), n, percent).collect()}
    sets = [shingle_set(t, n) for t in texts]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= percent * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    by_id = {k[0]: r for k, r in got.items()}
    assert [by_id[k]["component_id"] for k in range(len(texts))] == root
    assert [by_id[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]


def test_one_of_similar_keeps_columns_and_blank_texts(spark, texts):
    documents = table(spark, texts)
    kept = jaccard_join.one_of_similar(documents, 3, 90)
    assert kept.columns == documents.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert 0 in ids and {k for k, t in enumerate(texts) if not shingle_set(t, 3)} <= ids
    assert jaccard_join.one_of_similar(documents.limit(0)).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(99, 98), (7, 7)], "a long, b long")
    assert {r["node"]: r["root"] for r in connected_components(edges).collect()} == dict.fromkeys(range(51), 0) | {98: 98, 99: 98}


def test_benchmark_passages(spark, texts):
    item = " ".join(f"b{k}" for k in range(60))
    edited = item.replace("b30", "other")
    documents = table(spark, [f"start {item} end", f"{edited} more words", item.upper(), item[:100], *texts])
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "b1 b2")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(documents, items).where("doc_id is not null").collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found} == {(0, 1, 1), (1, 1, 0), (2, 1, 0)}
    # one changed word of 60 changes 5 of 56 shingles
    assert {r["doc_id"]: round(r["similarity"], 4) for r in found} == {0: 1.0, 1: round(51 / 61, 4), 2: 1.0}
    clean = decontamination.without_benchmark_passages(documents, items)
    assert clean.columns == documents.columns and {r["doc_id"] for r in clean.collect()} == {None, *range(3, len(texts) + 4)} - {None}
    assert decontamination.find_benchmark_passages(documents.limit(0), items.limit(0)).count() == 0


def test_benchmark_passages_cut_at_either_end(spark):
    rng = random.Random(4)
    items = [[f"w{rng.randrange(3000)}" for _ in range(60)] for _ in range(80)]
    other = [f"x{k}" for k in range(80)]
    cut = [other[:20] + words[:54] + other[20:] if k % 2 else other[:20] + words[6:] + other[20:] for k, words in enumerate(items)]
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(items)], "item_id long, text string")
    found = decontamination.find_benchmark_passages(table(spark, [" ".join(words) for words in cut]), benchmark).where("doc_id is not null")
    # six replaced words at an end change 6 of 56 shingles
    assert {(r["doc_id"], r["item_id"], round(r["similarity"], 4)) for r in found.collect()} == {(k, k, round(50 / 62, 4)) for k in range(80)}


def test_toxicity_learns_pairs_of_terms():
    rng = random.Random(3)
    texts, labels = [], []
    for _ in range(1200):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = rng.choices([f"w{k}" for k in range(50)], k=20) + ["vile"] * insult + ["martians"] * group
        texts.append(" ".join(words))
        labels.append(float(insult and group))
    terms = [toxicity.term_slots(t) for t in texts]
    model = toxicity._train(terms[:900], np.array(labels[:900]), 4, 150)
    right = (model.scores(terms[900:]) >= 0.5) == (np.array(labels[900:]) == 1)
    assert right.mean() > 0.97
    without_pairs = toxicity.FactorizationMachine(model.slots, model.bias, model.linear, model.factors * 0)
    assert ((without_pairs.scores(terms[900:]) >= 0.5) == (np.array(labels[900:]) == 1)).mean() < right.mean()


def test_toxicity_on_held_out_documents(spark, tables_dir):
    documents, labels = (spark.read.parquet(os.path.join(tables_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(documents, labels.where(~held))
    scored = documents.join(labels.where(held), "doc_id").select("toxic", toxicity.toxicity_score(F.col("text"), model).alias("s"))
    assert np.mean([(r["s"] >= 0.5) == (r["toxic"] == 1) for r in scored.collect()]) > 0.9
    unlabelled = toxicity.fit(documents, labels.limit(0))
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.toxicity_score(F.col("text"), unlabelled).alias("s"))
    assert [r["s"] for r in odd.collect()] == [0.5, 0.5]


def test_toxicity_sample_has_one_text_for_each_label(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_train", lambda terms, toxic, *_: [(t.tolist(), y) for t, y in zip(terms, toxic, strict=True)])
    documents = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (1, None), (2, None), (3, "c")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert toxicity.fit(documents, labels) == [(toxicity.term_slots("a").tolist(), 1.0), ([], 0.0)]


def test_repeated_strings_equal_brute_force(spark, texts):
    rows = {(r["doc_id"], r["n_bytes"]): r for r in suffix_dedup.remove_repeats(table(spark, texts)).where("doc_id is not null").collect()}
    seen = set()
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        assert bytes(rows[k, len(data)]["kept"]) == bytes(c for i, c in enumerate(data) if i not in gone)


def test_plain_personal_data_equals_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices("1234567890 -.+@ab()_", k=rng.randint(0, 60)))
        want = [("email", *m.span()) for m in re.finditer(patterns["email"], text)]
        want += [("phone", *m.span()) for m in re.finditer(patterns["phone"], text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
        assert [s for s in personal_data.find_plain(text) if s[0] in patterns] == want


@pytest.mark.parametrize(
    ("text", "part", "kind"),
    [
        ("write to jane dot roe at example dot com today", "jane dot roe at example dot com", "email"),
        ("jane [at] example (dot) com", "jane [at] example (dot) com", "email"),
        ("call +1 five five five 0 1 two three", "+1 five five five 0 1 two three", "phone"),
        ("card ４１１１ １１１１ １１１１ １１１１!", "４１１１ １１１１ １１１１ １１１１", "card"),
        ("mail jane@example dot com", "jane@example dot com", "email"),
        ("+one 5 5 5 0 1 2 3", "+one 5 5 5 0 1 2 3", "phone"),
    ],
)
def test_disguised_personal_data_maps_back(text, part, kind):
    assert personal_data.find(text) == [(kind, text.index(part), text.index(part) + len(part), False)]
    assert personal_data.redact(text, personal_data.find(text)) == text.replace(part, f"[{kind}]")


def test_quick_test_passes_every_disguise():
    rng = random.Random(6)
    pieces = ["jane", "example", "com", "@", "+", ".", "(", " at ", " dot ", " DOT ", "[at]", "( dot }", "<At >", "one", "Five", "ſix", "nıne", "oh", "5", "0", " ", "-", " ", "-", "\n", "а", "é"]
    changed = 0
    for _ in range(60_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 14)))
        if personal_data.normalise(text)[0] != text:
            changed += 1
            assert personal_data.may_be_disguised(text), text
    assert changed > 1000


def test_personal_data_of_odd_texts(spark):
    rows = spark.createDataFrame([(None,), ("",), ("a@b.co",)], "text string")
    got = rows.select(F.size(personal_data.personal_data(F.col("text"))), personal_data.without_personal_data(F.col("text"))).collect()
    assert [tuple(r) for r in got] == [(0, None), (0, ""), (1, "[email]")]


def test_mix_keeps_to_targets_and_repeats(spark, texts):
    documents = table(spark, [t for t in texts * 8])
    size = mixing.word_count(F.col("text"))
    mixed = mixing.mix(documents, size)
    rows = mixed.collect()
    assert set(documents.columns) - {"size", "target"} <= set(mixed.columns)
    assert sorted(map(repr, rows)) == sorted(map(repr, mixing.mix(documents, size).collect()))
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.03 * own[0]["target"] + mixing.BLOCK_WORDS
    assert mixing.mix(documents.limit(0), size).count() == 0


def test_seats_equal_highest_quotients(spark):
    rng = random.Random(2)
    cells = [(shard, f"s{k}", rng.choice([0.0, rng.random() * 3, rng.random() * 90]), 10**6) for shard in range(8) for k in range(9)]
    got = {(r["shard"], r["source"]): r["seats"] for r in mixing.apportion(spark.createDataFrame(cells, "shard long, source string, votes double, most long")).collect()}
    for shard in range(8):
        votes = {s: v for n, s, v, _ in cells if n == shard}
        seats = dict.fromkeys(votes, 0)
        for _ in range(int(np.floor(sum(votes.values()) + 0.5))):
            seats[max(votes, key=lambda s: votes[s] / (2 * seats[s] + 1))] += 1
        assert {s: got[shard, s] for s in votes} == seats


def test_fingerprints_add_up():
    one, two = "first line of a text\nand a second one", "a third line"
    both = fingerprints.fingerprint(f"{two}\n{one}")
    assert fingerprints.add(fingerprints.fingerprint(one), fingerprints.fingerprint(two)) == both == fingerprints.fingerprint(f"{one}\n{two}")
    assert fingerprints.remove(both, fingerprints.fingerprint(two)) == fingerprints.fingerprint(one)
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint("") != fingerprints.fingerprint("\n")
    words = [f"w{k}" for k in range(800)]
    half = fingerprints.likeness(fingerprints.fingerprint(" ".join(words)), fingerprints.fingerprint(" ".join([*words[:400], *words[:0:-2]])))
    assert 0.3 < half < 0.7


def test_likeness_of_texts_with_many_repeats():
    one, two = (fingerprints.fingerprint("ha " * n) for n in (32_760, 32_790))
    assert fingerprints.likeness(one, two) > 0.99
    line = fingerprints.fingerprint("ha " * 20_000)
    both = fingerprints.add(line, line)
    assert both == fingerprints.fingerprint("\n".join(["ha " * 20_000] * 2)) and fingerprints.remove(both, line) == line
    assert fingerprints.likeness(both, one) > 0.9


def test_repeated_passages_reach_the_driver_in_blocks(spark, monkeypatch):
    """Every word of the texts, which are made up for the test, is a passage of its own that repeats."""
    text = " ".join(f"w{k}" for k in range(20_000))
    texts = spark.createDataFrame([(text,)] * 10, "text string").coalesce(1)
    received = []

    def counted(fetch):
        def count(frame):
            rows = fetch(frame)
            received.append(len(rows))
            return rows

        return count

    for name in ("collect", "toPandas"):
        monkeypatch.setattr(type(texts), name, counted(getattr(type(texts), name)))
    levels = jaccard_join._slot_levels(texts, 1)
    slots = np.unique(jaccard_join._slot(next(shingle_sets([text], 1))))
    assert sum(received) <= 1 << jaccard_join.SLOT_BITS - jaccard_join.BLOCK_BITS
    assert np.array_equal(np.flatnonzero(levels), slots) and set(levels[slots]) <= {4, 5, 6}


def test_only_searched_texts_are_picked_and_no_table_of_them_is_broadcast(spark, texts, monkeypatch):
    rows = spark.createDataFrame([(k or None, k * k) for k in range(3000)], "doc_id long, text_hash long")
    picked = {r["text_hash"] for r in rows.where(jaccard_join._marked(rows.where("text_hash < 10000"))(jaccard_join._mark())).collect()}
    assert {k * k for k in range(100)} <= picked and len(picked) < 110
    broadcast = []
    monkeypatch.setattr(jaccard_join.F, "broadcast", lambda frame: broadcast.append(frame) or frame)
    assert jaccard_join.link_documents(table(spark, texts), 3, 90).count() and not broadcast
