"""Words and word shingles of texts as 64-bit hashes, many texts at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(32))) * MIX_A
    h = (h ^ (h >> np.uint64(29))) * MIX_B
    return h ^ (h >> np.uint64(32))


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than space and codes 9 to 13, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hash_words(items: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    if not items:
        return np.empty(0, np.uint64)
    array = np.empty(len(items), object)
    array[:] = items
    return pd.util.hash_array(array, categorize=False)


def join_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` hashes; shorter input counts as one run."""
    n = min(n, len(hashes))
    if n == 0:
        return hashes
    out = mix(hashes[: len(hashes) - n + 1] + np.uint64(n))
    for k in range(1, n):
        out = mix(out ^ (hashes[k : len(hashes) - n + 1 + k] * MIX_B))
    return out


def shingle_sets(texts: Iterable[str | None], n: int) -> Iterator[np.ndarray]:
    """Sorted distinct ``n``-word shingle hashes of each text.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    for text in texts:
        yield np.unique(join_hashes(hash_words(words(text)), n))
