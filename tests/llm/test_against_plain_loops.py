"""Corpus operators against plain loops over small made-up inputs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrine.llm import decontamination, mixing, personal_data


def counted_shingles(words: list[str]) -> Counter:
    n = decontamination.SHINGLE
    return Counter(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1)))


def similarity(one: Counter, other: Counter) -> float:
    return (one & other).total() / (one | other).total()


def test_benchmark_passages_equal_every_window(spark):
    """Documents hold items with words replaced, left out or put in; short and repeating items are among them."""
    rng = random.Random(8)
    items = [[f"w{rng.randrange(60)}" for _ in range(rng.choice([3, 5, 9, 30, 50]))] for _ in range(40)] + [["again"] * 20]
    documents = []
    for _ in range(150):
        words = list(rng.choice(items))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            k = rng.randrange(len(words))
            words[k : k + rng.randint(0, 1)] = rng.choice([[], ["new"]])
        around = [[f"x{rng.randrange(9)}" for _ in range(rng.choice([0, 0, 7]))] for _ in range(2)]
        documents.append(around[0] + words + around[1])
    want = {}
    for d, words in enumerate(documents):
        for i, item in enumerate(items):
            windows = [words[s : s + len(item)] for s in range(len(words))]
            if len(item) < decontamination.SHINGLE:  # so short an item counts only as a whole document
                windows = [words] if words == item else []
            best = max((similarity(counted_shingles(w), counted_shingles(item)) for w in windows), default=0)
            if best >= decontamination.SIMILARITY:
                want[d, i] = round(best, 9)
    found = decontamination.find_benchmark_passages(
        spark.createDataFrame([(d, " ".join(w)) for d, w in enumerate(documents)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"),
    )
    assert {(r["doc_id"], r["item_id"]): round(r["similarity"], 9) for r in found.collect()} == want
    assert len(want) > 60


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_plain_addresses_and_cards_equal_their_patterns():
    rng = random.Random(9)
    cards = 0
    for _ in range(20_000):
        text = "".join(rng.choices(["1", "25", "255", "256", "0", ".", ".", " ", "-", "a", "4111 1111 1111 1111", "4111-1111-1111-111"], k=rng.randint(1, 9)))
        want = [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[^0-9]", "", m[0])
            if 16 <= len(digits) <= 19 and luhn(digits):
                want.append(("card", *m.span()))
                cards += 1
        assert [s[:3] for s in personal_data.find_plain(text) if s[0] in ("ip", "card")] == want, text
    assert cards > 100


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_sharing_step_by_step(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{k}": rng.choice([0, 1, 10, 1000, rng.randrange(100_000)]) for k in range(rng.randint(1, 12))} | {None: 500}
    names = sorted(n for n in sizes if n) + [None]
    weight = {name: k % 3 + 1 for k, name in enumerate(names)}
    want, left, sharing = {}, float(sum(sizes.values())), set(names)
    while sharing:
        level = left / sum(weight[n] for n in sharing)
        above = {n for n in sharing if level * weight[n] > 3 * sizes[n]}
        for n in above or sharing:
            want[n] = float(3 * sizes[n]) if above else level * weight[n]
        left -= sum(want[n] for n in above)
        sharing = sharing - above if above else set()
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r["source"]: r["target"] for r in got.collect()} == pytest.approx(want)
    assert got.select(F.sum("target")).first()[0] == pytest.approx(sum(sizes.values()))
