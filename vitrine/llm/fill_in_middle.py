"""Documents rearranged for learning to fill in a missing middle.

A text is cut in two places between its units (words of ASCII letters, and
single other characters) and written with the middle last. Counting units and
finding the cuts goes by chunks: a rolling hash over the last characters decides
where chunks end, so a passage that many texts share falls into the same chunks
everywhere. Each chunk is counted once for each task; after that its content
finds the stored summary. Summaries combine by their edges, since a word may run
from one chunk into the next.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import OrderedDict
from collections.abc import Iterator
from hashlib import sha256
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
WINDOW, MEAN_CHUNK, SHORTEST, LONGEST = 16, 256, 64, 2048
CACHED_CHUNKS = 50_000


class Summary(NamedTuple):
    """Units of a chunk, and whether its first and last characters are letters."""

    units: int
    opens: bool
    closes: bool


def chunk_ends(text: str) -> list[int]:
    """Where chunks end: after characters whose hash with those before them has a set form, and at the end.

    Chunks shorter than ``SHORTEST`` go on, and those of ``LONGEST`` characters end.
    """
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    rolling, factor, span = code * np.uint64(0x9E3779B97F4A7C15), 0xC2B2AE3D27D4EB4F, 1
    while span < WINDOW:
        # the hash of twice as many characters from two hashes
        rolling[span:] = rolling[span:] + np.uint64(factor) * rolling[:-span]
        factor, span = factor * factor % 2**64, 2 * span
    ends, last = [], 0
    for end in [*(np.flatnonzero(rolling >> np.uint64(32) & np.uint64(MEAN_CHUNK - 1) == 0) + 1).tolist(), len(text)]:
        while end - last > LONGEST:
            last += LONGEST
            ends.append(last)
        if end - last >= SHORTEST or end == len(text) > last:
            ends.append(end)
            last = end
    return ends


class UnitCounter:
    """Counts units through a cache of the most recently used chunks."""

    def __init__(self) -> None:
        self.known: OrderedDict[str, Summary] = OrderedDict()

    def summary(self, chunk: str) -> Summary:
        found = self.known.get(chunk)
        if found is None:
            letters = [c.isascii() and c.isalpha() for c in (chunk[0], chunk[-1])]
            found = self.known[chunk] = Summary(sum(1 for _ in UNIT.finditer(chunk)), *letters)
            if len(self.known) > CACHED_CHUNKS:
                self.known.popitem(last=False)
        else:
            self.known.move_to_end(chunk)
        return found

    def measure(self, text: str) -> Units:
        ends = chunk_ends(text)
        total, counts, joined, closes = 0, [], [], False
        for start, end in zip([0, *ends], ends):
            part = self.summary(text[start:end])
            # a word that runs on from the last chunk is already counted
            joined.append(closes and part.opens)
            total += part.units - joined[-1]
            counts.append(total)
            closes = part.closes
        return Units(text, ends, counts, joined)


class Units(NamedTuple):
    """Chunk ends of a text, the units begun by each end, and whether the chunk's first unit began before it."""

    text: str
    ends: list[int]
    counts: list[int]
    joined: list[bool]

    def total(self) -> int:
        return self.counts[-1] if self.counts else 0

    def place(self, k: int) -> int:
        """Characters in the first ``k`` units."""
        if k >= self.total():
            return len(self.text)
        # where unit k + 1 begins
        chunk = bisect_left(self.counts, k + 1)
        start, before = (self.ends[chunk - 1], self.counts[chunk - 1]) if chunk else (0, 0)
        nth = k - before + self.joined[chunk]
        return next(islice(UNIT.finditer(self.text, start, self.ends[chunk]), nth, None)).start()


def rearrange(documents: DataFrame, seed: str = "1", percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Each document's text in the form from which a model learns to fill in its middle.

    Numbers drawn from ``seed`` and ``doc_id`` pick the two cuts, whether the
    text is rearranged (``percent`` of texts are) and whether the suffix leads
    (``suffix_first`` % of those). Texts that are empty or hold a marker stay
    plain. A null text counts as empty, and a null id draws like an empty one.

    Returns ``doc_id``, ``n`` (units), ``form`` (``plain``, ``psm`` for prefix,
    suffix, middle or ``spm`` for suffix, prefix, middle), ``prefix_chars`` and
    ``middle_chars`` (null if plain) and ``output``. Repeated rows stay
    repeated; other columns aren't read.
    """

    def forms(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        counter = UnitCounter()
        for keys, texts in batches:
            rows = []
            for key, text in zip(keys, texts, strict=True):
                text = text or ""
                units = counter.measure(text)
                n, digest = units.total(), sha256(f"{seed}:{key}".encode()).hexdigest()
                one, two, used, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
                if not text or used % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, "plain", None, None, text))
                    continue
                first, second = (units.place(k) for k in sorted((one % (n + 1), two % (n + 1))))
                prefix, middle, suffix = text[:first], text[first:second], text[second:]
                if order % 100 < suffix_first:
                    rows.append((n, "spm", first, second - first, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"))
                else:
                    rows.append((n, "psm", first, second - first, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"))
            made = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
            yield made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    made = F.pandas_udf(forms, "n long, form string, prefix_chars long, middle_chars long, output string")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return documents.select("doc_id", made(key, F.col("text")).alias("made")).select("doc_id", "made.*")


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` was given, from what it made of it."""
    parts = F.split(F.substr(output, F.lit(len(PREFIX) + 1)), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (
        F.when(form == "psm", F.concat(parts[0], parts[2], parts[1]))
        .when(form == "spm", F.concat(parts[1], parts[2], parts[0]))
        .otherwise(output)
    )
