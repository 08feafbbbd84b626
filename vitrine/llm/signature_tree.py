"""Signature tree over sets of 64-bit hashes, for finding similar sets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

LEAF = 64
FAN_OUT = 4


def bitmap(members: np.ndarray, width: int | None = None) -> np.ndarray:
    """A bit for each member's hash, in 64-bit words; by default one to two bits a member."""
    width = width or 1 << max(6, (max(1, len(members)) - 1).bit_length())
    present = np.zeros(width, bool)
    present[(members & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(present).view(np.uint64)


def same_width(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Bitmaps as rows, the wider ones folded onto the width of the narrowest."""
    width = min(len(b) for b in bitmaps)
    return np.array([np.bitwise_or.reduce(b.reshape(-1, width), axis=0) for b in bitmaps])


@dataclass(eq=False)
class Node:
    """Sets ``start`` to ``stop``: the bits that any of them has, and their smallest and largest size.

    ``hidden`` is the most members by which a set exceeds its own bits, since
    two members may share a bit.
    """

    start: int
    stop: int
    bits: np.ndarray
    least: int
    most: int
    hidden: int
    parts: tuple[Node, ...] = ()


class SignatureTree:
    """Sets in order of size under nodes of OR-combined bitmaps and size ranges.

    A search visits pairs of nodes from the top. Two sets below a pair of nodes
    share at most the bits common to both nodes plus the hidden members; when
    even that overlap is too small for the wanted similarity, the pair is left
    with everything below it.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, percent: int) -> None:
        """``sizes`` ascend; ``bits`` holds a bitmap row for each set."""
        self.sizes, self.bits, self.percent = np.asarray(sizes, np.int64), bits, percent
        self.hidden = self.sizes - np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        level = [self._leaf(i, min(i + LEAF, len(sizes))) for i in range(0, len(sizes), LEAF)]
        while len(level) > 1:
            level = [self._above(tuple(level[i : i + FAN_OUT])) for i in range(0, len(level), FAN_OUT)]
        self.top = level[0]

    def _leaf(self, start: int, stop: int) -> Node:
        bits = np.bitwise_or.reduce(self.bits[start:stop], axis=0)
        return Node(start, stop, bits, int(self.sizes[start]), int(self.sizes[stop - 1]), int(self.hidden[start:stop].max()))

    @staticmethod
    def _above(parts: tuple[Node, ...]) -> Node:
        bits = np.bitwise_or.reduce([p.bits for p in parts], axis=0)
        return Node(parts[0].start, parts[-1].stop, bits, parts[0].least, parts[-1].most, max(p.hidden for p in parts), parts)

    def with_partners(self) -> np.ndarray:
        """Which sets the bitmaps allow a similar partner."""
        paired = np.zeros(len(self.sizes), bool)
        for i, first, last in self._rows():
            others = np.arange(first, last)
            if paired[i]:
                others = others[~paired[others]]
            if len(others) and len(near := others[self._allowed(i, others)]):
                paired[i] = paired[near] = True
        return paired

    def link_similar(self, sets: list[np.ndarray]) -> np.ndarray:
        """For each set the index of the first set that links lead to, itself included.

        Sets that are already in one group aren't compared again; all others
        that the bitmaps allow are compared exactly.
        """
        groups = np.arange(len(sets))
        for i, first, last in self._rows():
            others = np.arange(first, last)
            others = others[groups[others] != groups[i]]
            for j in others[self._allowed(i, others)] if len(others) else ():
                if groups[i] != groups[j]:
                    one, two = sets[i], sets[j]
                    shared = int(np.isin(one, two, assume_unique=True, kind="sort").sum())
                    if self._similar(shared, len(one), len(two)):
                        low, high = sorted((groups[i], groups[j]))
                        groups[groups == high] = low
        return groups

    def _rows(self) -> Iterator[tuple[int, int, int]]:
        """Each set with a range of later ones, for the pairs of lowest nodes that may hold similar sets."""
        waiting = [(self.top, self.top)]
        while waiting:
            a, b = waiting.pop()
            if not self._possible(a, b):
                continue
            if a.parts or b.parts:
                waiting += [(x, y) for x in a.parts or (a,) for y in b.parts or (b,) if x.start <= y.start]
            else:
                yield from ((i, max(b.start, i + 1), b.stop) for i in range(a.start, a.stop) if i + 1 < b.stop)

    def _similar(self, shared, a, b):
        return 100 * shared >= self.percent * (a + b - shared)

    def _possible(self, a: Node, b: Node) -> bool:
        if a is b:
            return True
        common = int(np.bitwise_count(a.bits & b.bits).sum()) + min(a.hidden, b.hidden)
        shared = min(common, a.most, b.most)
        return self._similar(shared, max(a.least, shared), max(b.least, shared))

    def _allowed(self, i: int, others: np.ndarray) -> np.ndarray:
        common = np.bitwise_count(self.bits[others] & self.bits[i]).sum(axis=1, dtype=np.int64)
        shared = np.minimum(common + np.minimum(self.hidden[others], self.hidden[i]), self.sizes[i])
        return self._similar(shared, self.sizes[i], self.sizes[others])
