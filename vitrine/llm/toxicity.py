"""Toxicity scores from a factorization machine over hashed terms.

Each distinct word of a text, and the first letters of each longer word, is
hashed into a fixed number of slots. The model adds a weight per slot and, for
every pair of slots present, the product of their factor vectors. The pairs
let it learn that an insult next to the name of a group is worse than either
alone, which a sum of single weights cannot express.

The model is fitted on the driver from a bounded sample of labelled texts, has
a fixed size whatever the corpus, and is applied to whole texts on the
executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.terms import hash_words

SLOT_BITS = 20
STEM_BYTES = 5
MAX_SAMPLE = 12_000
# ASCII letters in lower case; other ASCII signs end a word
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights of the slots that matter; every other slot counts nothing."""

    slots: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    @property
    def can_tell(self) -> bool:
        """Whether the labels told toxic texts from others at all; if not, all texts score alike."""
        return len(self.slots) > 0

    def scores(self, terms: list[np.ndarray]) -> np.ndarray:
        """Probability of toxicity for each set of slots."""
        place = np.full(1 << SLOT_BITS, -1, np.int32)
        place[self.slots] = np.arange(len(self.slots))
        raw = np.full(len(terms), self.bias)
        for k, ids in enumerate(terms):
            at = place[ids]
            at = at[at >= 0]
            if len(at):
                raw[k] += self.linear[at].sum() + _pairs(self.factors[at])
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _pairs(factors: np.ndarray) -> float:
    total = factors.sum(axis=0)
    return float((total @ total - np.square(factors).sum()) / 2)


def term_slots(text: str | None) -> np.ndarray:
    """Distinct slots of a text's words and word beginnings; none for null or empty texts."""
    found = set((text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split())
    found |= {b"^" + w[:STEM_BYTES] for w in found}
    return np.unique(hash_words(sorted(found)) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def fit(
    documents: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE, rank: int = 4, steps: int = 150
) -> FactorizationMachine:
    """Learn from at most ``max_sample`` labelled texts.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1). Of more labels, those
    with the smallest hashed ids are taken, so the sample is the same in every
    run. Null ids and labels are left out; a document with several labels is
    toxic if one says so, and of several texts with one id the first in order
    counts. Without labels of both kinds the model gives every
    text the share of toxic labels (0.5 without any label).
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_sample)
    )
    # packed, because the driver would otherwise hold an object for every slot
    slots = F.pandas_udf(lambda texts: pd.Series([term_slots(t).tobytes() for t in texts]), "binary")
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "toxic", slots("text").alias("slots"))
        .toPandas()
        .sort_values("doc_id", kind="stable")
    )
    terms = [np.frombuffer(s, np.int32) for s in sample["slots"]]
    return _train(terms, sample["toxic"].to_numpy(float), rank, steps)


def _train(terms: list[np.ndarray], toxic: np.ndarray, rank: int, steps: int) -> FactorizationMachine:
    n, positive = len(toxic), toxic.sum()
    none = FactorizationMachine(np.empty(0, np.int32), 0.0, np.empty(0), np.empty((0, rank)))
    if positive in (0, n):
        return none if n == 0 else FactorizationMachine(none.slots, float(np.log((positive + 0.5) / (n - positive + 0.5))), none.linear, none.factors)
    rows = np.repeat(np.arange(n, dtype=np.int32), [len(t) for t in terms])
    ids = np.concatenate(terms)
    # keep terms whose share of documents differs between the classes by four standard errors
    seen = np.bincount(ids, minlength=1 << SLOT_BITS)
    bad = np.bincount(ids, weights=toxic[rows], minlength=1 << SLOT_BITS)
    share = positive / n
    error = np.sqrt(np.maximum(seen, 1) * share * (1 - share))
    slots = np.flatnonzero((seen >= 3) & (np.abs(bad - seen * share) >= 4 * error))
    place = np.full(1 << SLOT_BITS, -1, np.int64)
    place[slots] = np.arange(len(slots))
    keep = place[ids] >= 0
    rows, ids, m = rows[keep], place[ids[keep]], len(slots)
    bias = float(np.log(share / (1 - share)))
    theta = np.zeros((m, rank + 1))
    theta[:, 1:] = np.random.default_rng(0).normal(0, 0.05, (m, rank))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    weight = np.where(toxic > 0, 0.5 / positive, 0.5 / (n - positive))
    for step in range(1, steps + 1):
        sums = np.stack([np.bincount(rows, weights=theta[ids, k], minlength=n) for k in range(rank + 1)], axis=1)
        squares = np.bincount(rows, weights=np.square(theta[:, 1:]).sum(axis=1)[ids], minlength=n)
        raw = bias + sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - squares) / 2
        slope = weight * (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic)
        gradient = np.empty_like(theta)
        own = np.bincount(ids, weights=slope[rows], minlength=m)
        gradient[:, 0] = own
        for k in range(1, rank + 1):
            gradient[:, k] = np.bincount(ids, weights=(slope * sums[:, k])[rows], minlength=m) - own * theta[:, k]
        gradient += 3e-5 * theta
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * np.square(gradient)
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        bias -= 2.0 * slope.sum()
    return FactorizationMachine(slots.astype(np.int32), bias, theta[:, 0], theta[:, 1:])


def toxicity_score(text: Column, model: FactorizationMachine) -> Column:
    """Probability from 0 to 1 that a whole text is toxic; null and empty texts get the model's base rate."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores([term_slots(t) for t in texts]), dtype="float64")

    return F.pandas_udf(score, "double")(text)
