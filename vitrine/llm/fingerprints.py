"""Fingerprints of texts that add up over paragraphs.

Every paragraph gives a wide vector, and a text's fingerprint is their sum, with
each place taken modulo a power of two. The order of paragraphs doesn't matter,
and adding or removing one changes the fingerprint by its vector alone.

The first places hold a digest of the paragraph and serve for equality. The
others hold its three-word shingles, each as plus or minus one in a hashed
place, so that the distance between two fingerprints estimates how many
shingles the texts don't share.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.llm.terms import hash_words, join_hashes

EXACT, SKETCH, SHINGLE = 4, 256, 3
WIDTH = EXACT * 8 + SKETCH * 4


def fingerprint(text: str | None) -> bytes:
    """Sum of the vectors of a text's lines; all zero for null and empty texts."""
    if not text:
        return bytes(WIDTH)
    lines = text.encode("utf-8", "surrogatepass").split(b"\n")
    digests = np.frombuffer(b"".join(blake2b(line, digest_size=EXACT * 8).digest() for line in lines), np.uint64)
    return _pack(digests.reshape(-1, EXACT).sum(axis=0, dtype=np.uint64), _sketch([line.split() for line in lines]))


def _sketch(lines: list[list[bytes]]) -> np.ndarray:
    words = hash_words([w for line in lines for w in line])
    line = np.repeat(np.arange(len(lines)), [len(w) for w in lines])
    inside = line[SHINGLE - 1 :] == line[: 1 - SHINGLE]
    hashes = join_hashes(words, SHINGLE)[inside] if len(words) >= SHINGLE else words[:0]
    short = [hash_words([b" ".join(w)]) for w in lines if 0 < len(w) < SHINGLE]
    hashes = np.concatenate([hashes, *short])
    sign = ((hashes >> np.uint64(32)) & np.uint64(1)).astype(np.int64) * 2 - 1
    return np.bincount((hashes % np.uint64(SKETCH)).astype(np.int64), weights=sign, minlength=SKETCH).astype(np.int64)


def _pack(exact: np.ndarray, sketch: np.ndarray) -> bytes:
    # the upper halves are all zero unless a counter leaves 16 bits, so they compress to almost nothing
    return exact.astype("<u8").tobytes() + sketch.astype("<i2").tobytes() + ((sketch + (1 << 15)) >> 16).astype("<i2").tobytes()


def _unpack(print_: bytes) -> tuple[np.ndarray, np.ndarray]:
    low, high = np.frombuffer(print_, "<i2", 2 * SKETCH, EXACT * 8).astype(np.int64).reshape(2, SKETCH)
    return np.frombuffer(print_, "<u8", EXACT), low + (high << 16)


def add(one: bytes, other: bytes) -> bytes:
    """Fingerprint of the lines of both texts together."""
    (a, x), (b, y) = _unpack(one), _unpack(other)
    return _pack(a + b, x + y)


def remove(whole: bytes, part: bytes) -> bytes:
    """Fingerprint of a text without some of its lines."""
    (a, x), (b, y) = _unpack(whole), _unpack(part)
    return _pack(a - b, x - y)


def likeness(one: bytes, other: bytes) -> float:
    """Estimated share of common shingles, from 0 to 1; 1 for texts of the same lines."""
    if one == other:
        return 1.0
    x, y = (_unpack(p)[1].astype(float) for p in (one, other))
    return float(np.clip(2 * (x @ y) / max(1.0, x @ x + y @ y), 0, 1))


def text_fingerprint(text: Column) -> Column:
    """``fingerprint`` of a column of texts, as binary."""

    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t) for t in texts], dtype=object)

    return F.pandas_udf(prints, "binary")(text)


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """``likeness`` of two columns of fingerprints."""

    def shares(ones: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([likeness(a, b) for a, b in zip(ones, others, strict=True)], dtype="float64")

    return F.pandas_udf(shares, "double")(one, other)
