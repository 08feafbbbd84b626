"""Remove long strings that occur earlier in a corpus.

Suffixes that start at content-chosen places (see ``suffixes``) are indexed in
a family of sorted arrays. Each new batch becomes an array of its own, is
looked up in the arrays that exist, and joins them; arrays of about the same
size merge, so their number stays at the logarithm of what they hold. Spark
deals the suffixes out by their anchor, and every task keeps a family for its
share, in the order of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import NO_ID, id_key, keep
from vitrine.llm.suffixes import LENGTH, runs, slices, strings

# a row of starts is packed as its first start and, in the low bits, their number
COUNT_BITS, COUNT_MASK = 7, 127

Columns = tuple[np.ndarray, ...]


def _sorted(keys: np.ndarray, values: Columns) -> tuple[np.ndarray, Columns]:
    order = np.argsort(keys, kind="stable")
    return keys[order], tuple(v[order] for v in values)


class IndexFamily:
    """First occurrences of keys, in sorted arrays of which each is at least twice as long as the next."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, Columns]] = []

    def add(self, keys: np.ndarray, *values: np.ndarray) -> Columns:
        """Index a batch that follows all earlier ones; returns the values of the first occurrence of each key."""
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
        begins = np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(keys)]
        first = np.empty(len(keys), np.int64)
        first[order] = order[np.maximum.accumulate(np.where(begins, np.arange(len(keys)), 0))]
        found = tuple(v[first] for v in values)
        new = first == np.arange(len(keys))
        for known, theirs in self.levels:
            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            hit = known[at] == keys
            for mine, their in zip(found, theirs, strict=True):
                mine[hit] = their[at[hit]]
            new &= ~hit
        if new.any():
            self.levels.append(_sorted(keys[new], tuple(v[new] for v in values)))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, x), (b, y) = self.levels.pop(-2), self.levels.pop()
            self.levels.append(_sorted(np.concatenate([a, b]), tuple(map(np.concatenate, zip(x, y, strict=True)))))
        return found


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte that lies in a string of ``LENGTH`` bytes found earlier in the corpus.

    Documents follow each other by ``doc_id``, null last, then by the hash of
    their text. Texts count as UTF-8; a string never spans two of them, and is
    judged on the texts as they came, not on what is left. Rows with the same
    id and text are one document and all treated alike. Null counts as empty.

    Returns ``doc_id``, ``text_hash``, ``n_bytes``, ``removed`` (start and end
    of each removed stretch of bytes) and ``kept``, the bytes that remain.
    """
    texts = documents.select(id_key().alias("id"), F.xxhash64("text").alias("hash"), F.coalesce(F.encode("text", "UTF-8"), F.lit(b"")).alias("data"))
    places = "id long, hash long, anchor long, content long, starts long"
    found = texts.mapInPandas(_runs_of_texts, places).repartition("anchor").sortWithinPartitions("id", "hash", "starts").mapInPandas(_look_up_runs, places + ", again boolean")
    # runs that are new as a whole may still hold strings that aren't
    marks = keep(
        found.groupBy("id", "hash").agg(
            F.collect_list(F.when(F.col("again"), F.col("starts"))).alias("again"),
            F.collect_list(F.when(~F.col("again"), F.struct("starts", "anchor"))).alias("open"),
        )
    )
    pieces = (
        texts.join(marks.where("size(open) > 0").select("id", "hash", "open"), ["id", "hash"])
        .select("id", "hash", "data", F.inline("open"))
        .select("id", "hash", "starts", "anchor", F.expr(f"substring(data, cast(shiftright(starts, {COUNT_BITS}) as int) + 1, cast(starts & {COUNT_MASK} as int) + {LENGTH - 1})").alias("data"))
        .distinct()
    )
    inside = pieces.repartition("anchor").sortWithinPartitions("id", "hash", "starts").mapInPandas(_look_up_strings, "id long, hash long, starts long")
    repeated = marks.select("id", "hash", F.explode("again").alias("starts")).unionByName(inside).groupBy("id", "hash").agg(F.collect_list("starts").alias("repeated"))
    return (
        texts.join(repeated, ["id", "hash"], "left")
        .withColumn("r", _without(F.col("data"), F.col("repeated")))
        .select(F.expr(f"nullif(id, {NO_ID})").alias("doc_id"), F.col("hash").alias("text_hash"), F.length("data").cast("long").alias("n_bytes"), "r.removed", "r.kept")
    )


def _packed(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A row of ``n`` starts as one number."""
    return (start.astype(np.int64) << COUNT_BITS) | n


def _runs_of_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, hashes = batch["id"].to_numpy(), batch["hash"].to_numpy()
        for data, text, place, ends in slices(batch["data"]):
            start, n, anchor, content = runs(data, ends)
            part = np.searchsorted(ends, start, side="right")
            begins = np.concatenate([[0], ends])[part]
            yield pd.DataFrame({"id": ids[text[part]], "hash": hashes[text[part]], "anchor": anchor.view(np.int64), "content": content.view(np.int64), "starts": _packed(place[part] + start - begins, n)})


def _look_up_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs whose whole content came earlier, and new ones whose anchor others have too."""
    names = ("id", "hash", "starts", "anchor", "content")
    family = IndexFamily()
    for batch in batches:
        own = [batch[c].to_numpy() for c in names]
        first = family.add(own[3] ^ own[4], *own)
        again = (first[0] != own[0]) | (first[1] != own[1]) | (first[2] != own[2])
        if again.any():
            yield batch[again].assign(again=True)
    if family.levels:
        values = [np.concatenate(v) for v in zip(*(values for _, values in family.levels), strict=True)]
        order = np.argsort(values[3], kind="stable")
        anchor = values[3][order]
        same = np.concatenate([[False], anchor[1:] == anchor[:-1], [False]])
        shared = order[same[1:] | same[:-1]]
        yield pd.DataFrame({c: v[shared] for c, v in zip(names, values, strict=True)} | {"again": False})


def _look_up_strings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of starts whose strings came earlier, from the content of runs."""
    family = IndexFamily()
    for batch in batches:
        lengths = batch["data"].map(len).to_numpy()
        n = lengths - LENGTH + 1
        run = np.repeat(np.arange(len(n)), n)
        inner = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
        begins = np.cumsum(lengths) - lengths
        keys = strings(np.frombuffer(b"".join(batch["data"]), np.uint8), begins[run] + inner).view(np.int64)
        own = [batch["id"].to_numpy()[run], batch["hash"].to_numpy()[run], (batch["starts"].to_numpy() >> COUNT_BITS)[run] + inner]
        first = family.add(keys, *own)
        again = np.flatnonzero((first[0] != own[0]) | (first[1] != own[1]) | (first[2] != own[2]))
        if len(again):
            cut = np.concatenate([[True], (np.diff(again) != 1) | (np.diff(run[again]) != 0)])
            at = again[cut]
            count = np.diff(np.append(np.flatnonzero(cut), len(again)))
            yield pd.DataFrame({"id": own[0][at], "hash": own[1][at], "starts": _packed(own[2][at], count)})


def cut_spans(data: bytes, starts: np.ndarray) -> tuple[list[tuple[int, int]], bytes]:
    """Join the strings at the packed starts to stretches, and take those out."""
    starts = np.sort(starts)
    begin, end = starts >> COUNT_BITS, (starts >> COUNT_BITS) + (starts & COUNT_MASK) + LENGTH - 1
    end = np.maximum.accumulate(end)
    apart = np.concatenate([[True], begin[1:] > end[:-1]])
    begin, end = begin[apart].tolist(), end[np.append(np.flatnonzero(apart)[1:] - 1, len(end) - 1)].tolist()
    return list(zip(begin, end, strict=True)), b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)], strict=True))


def _without(data: Column, starts: Column) -> Column:
    def cut(data: pd.Series, starts: pd.Series) -> pd.DataFrame:
        done = [([], d) if s is None else cut_spans(d, s) for d, s in zip(data, starts, strict=True)]
        return pd.DataFrame({"removed": [r for r, _ in done], "kept": [k for _, k in done]})

    return F.pandas_udf(cut, "removed array<struct<start:int,end:int>>, kept binary")(data, starts)
