"""Content-chosen starts of a text, for finding long common strings.

Of every string of ``LENGTH`` bytes, the place of its smallest hashed
``ANCHOR``-byte substring is the anchor. Neighbouring strings mostly share
their anchor, and equal strings have it at the same distance. Strings in a row
with one anchor form a run, so only a few suffixes of a text need indexing:
those at which runs start.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from vitrine.llm.terms import MIX_A, mix

LENGTH, ANCHOR = 100, 32
SLICE = 1 << 19
_SPAN = LENGTH - ANCHOR + 1
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_ANCHOR_BITS = np.uint64((1 << 64) - (1 << 21))


def _doubled(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of twice the width from those of ``width`` bytes, by start."""
    out = hashes[: max(0, len(hashes) - width)] * MIX_A
    out ^= out >> np.uint64(31)
    out += hashes[width:]
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def _hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all 32-byte and 64-byte substrings."""
    level, width = _BYTE[data], 1
    while width < ANCHOR:
        level, width = _doubled(level, width), 2 * width
    return level, _doubled(level, width)


def _covering(wide: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hashes of strings of 64 to 192 bytes from those of the 64-byte strings that cover them."""
    end = start + length - 64
    return mix(mix(mix(wide[start] + length.astype(np.uint64)) ^ wide[(start + end) // 2]) ^ wide[end])


def slices(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts one after another in arrays of about ``SLICE`` bytes.

    Gives the bytes, and for each part its text's number, its place in that
    text and where it ends in the array. A longer text comes in parts that
    overlap, so that each string of ``LENGTH`` bytes lies in one part.
    """
    parts, size = [], 0
    for k, text in enumerate(texts):
        for at in range(0, max(1, len(text) - LENGTH + 1), SLICE):
            part = text[at : at + SLICE + LENGTH - 1]
            parts.append((k, at, part))
            size += len(part)
            if size >= SLICE:
                yield _joined(parts)
                parts, size = [], 0
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]):
    texts, places, data = zip(*parts, strict=True)
    return np.frombuffer(b"".join(data), np.uint8), np.array(texts), np.array(places), np.cumsum([len(d) for d in data])


def runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run its start, its number of strings, the hash of its anchor and of all its bytes."""
    none = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    if len(data) < LENGTH:
        return none
    anchors, wide = _hashes(data)
    # the place in the low bits lets the leftmost of equal anchors win
    least = (anchors & _ANCHOR_BITS) | np.arange(len(anchors), dtype=np.uint64)
    width = 1
    while 2 * width <= _SPAN:
        least, width = np.minimum(least[: len(least) - width], least[width:]), 2 * width
    least = np.minimum(least[: len(data) - LENGTH + 1], least[_SPAN - width :][: len(data) - LENGTH + 1])
    at = (least & ~_ANCHOR_BITS).astype(np.int64)
    inside = np.ones(len(at), bool)
    for end in ends[:-1]:
        inside[max(0, end - LENGTH + 1) : end] = False
    first = inside & np.concatenate([[True], (at[1:] != at[:-1]) | ~inside[:-1]])
    last = inside & np.concatenate([(at[1:] != at[:-1]) | ~inside[1:], [True]])
    start, stop = np.flatnonzero(first), np.flatnonzero(last)
    if not len(start):
        return none
    return start, stop - start + 1, anchors[at[start]], _covering(wide, start, stop - start + LENGTH)


def strings(data: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Hashes of the strings of ``LENGTH`` bytes at the given starts."""
    return _covering(_hashes(data)[1], start, np.full(len(start), LENGTH))
