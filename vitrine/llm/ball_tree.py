"""Ball tree over document vectors, for finding the largest inner products exactly."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF = 48


@dataclass(eq=False)
class Ball:
    """Documents ``start`` to ``stop`` in the tree's order, with the two balls that make it up unless it is a leaf."""

    start: int
    stop: int
    parts: tuple[int, ...] = ()


class BallTree:
    """Vectors of whole numbers under nested balls, each with its centre and radius.

    No vector in a ball has a larger inner product with a query than the centre
    has, plus the radius times the query's length. Bounds are rounded up by more
    than floating point can lose, so a search skips only what can't matter.
    """

    def __init__(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        """``vectors`` has a row for each document, of whole numbers that its type holds exactly."""
        self.order, self.balls, self.vectors = np.arange(len(vectors)), [], vectors
        centres, radii = [], []
        waiting = [(0, len(vectors), None)]
        while waiting:
            start, stop, above = waiting.pop()
            rows = vectors[self.order[start:stop]]
            centre = rows.mean(axis=0, dtype=np.float64).astype(vectors.dtype)
            away = rows - centre
            squares = np.einsum("ij,ij->i", away, away)
            centres.append(centre)
            radii.append(float(np.sqrt(squares.max(), dtype=np.float64)))
            self.balls.append(Ball(start, stop))
            if above is not None:
                self.balls[above].parts += (len(self.balls) - 1,)
            if stop - start > LEAF:
                # split half way between two vectors far from each other
                one = rows[squares.argmax()]
                other = rows[np.square(rows - one).sum(axis=1).argmax()]
                self.order[start:stop] = self.order[start:stop][np.argsort(rows @ (other - one), kind="stable")]
                middle = (start + stop) // 2
                waiting += [(start, middle, len(self.balls) - 1), (middle, stop, len(self.balls) - 1)]
        self.vectors, self.ids = vectors[self.order], ids[self.order]
        self.centres = np.array(centres, np.float64)
        # sums of n rounded terms are off by less than n roundings
        self.slack = 1 + 4 * (vectors.shape[1] + 8) * float(np.finfo(vectors.dtype).eps)
        self.radii = np.array(radii) * self.slack

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product possible in each ball (rows) for each query (columns)."""
        lengths = np.linalg.norm(queries, axis=0)
        return (self.centres @ queries + self.radii[:, None] * lengths) * (1 + 1e-9) + 1

    def search(self, terms: np.ndarray, weights: np.ndarray, bounds: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Put the ``k`` best documents for one query into ``best``, a heap of (score, -id) that may hold others already.

        ``terms`` and whole ``weights`` are the query's places and values there;
        ``bounds`` its column of ``bounds``. The most promising ball comes first,
        until none can hold a better document. Scores are whole 64-bit numbers.
        """
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, ball = heapq.heappop(waiting)
            if len(best) == k and -bound < best[0][0]:
                return
            if self.balls[ball].parts:
                for part in self.balls[ball].parts:
                    heapq.heappush(waiting, (-bounds[part], part))
                continue
            rows = slice(self.balls[ball].start, self.balls[ball].stop)
            scores = self.vectors[rows, terms].astype(np.int64) @ weights
            least = best[0][0] if len(best) == k else 1
            for row in np.flatnonzero(scores >= max(1, least)).tolist():
                found = (int(scores[row]), -int(self.ids[rows.start + row]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
