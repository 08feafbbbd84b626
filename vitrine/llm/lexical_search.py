"""Exact ranked search: the best documents for each of many short texts.

Documents and items are sparse vectors over terms, and a score is their inner
product. Documents are packed into ball trees, block by block where they lie;
each item searches a tree from the most promising ball on and skips those that
can't hold a better document. Only the best of every task are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.ball_tree import BallTree
from vitrine.llm.storage import NO_ID, id_key, keep
from vitrine.operators.ranking import rank_rows

# numbers in one tree's vectors, which bounds a task's memory
TREE_CELLS = 8_000_000
ITEMS_AT_ONCE = 2_000

# ASCII letters in lower case, digits and everything beyond ASCII make terms; the rest parts them
_FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split() if text else []


def term_weight(documents: int, holding: int) -> int:
    """Thousandths of the logarithm of how rare a term is."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def best_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each item.

    Scores add up, over the terms of an item with repeats, the weight of the
    term times its saturated frequency in the document, which counts for less in
    longer documents. Equal scores rank by ascending ``doc_id``.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Null, empty
    and termless texts find nothing and are never found. Of repeated rows in
    ``items`` one counts; different texts with the same id are searched one by
    one. Repeated documents are found as often as they occur, and a null
    ``doc_id`` ranks last among equals. Other columns aren't read.

    Items are taken ``ITEMS_AT_ONCE`` at a time, so the terms that tasks look
    for stay bounded; each such block reads the documents once.
    """
    asked = keep(rank_rows(items.select("item_id", "text").where("text is not null").distinct(), [F.col("item_id"), F.col("text")], "item"))
    count = asked.count()
    blocks = [_search(documents, asked.where(F.col("item").between(first, first + ITEMS_AT_ONCE - 1)), k) for first in range(1, max(count, 1) + 1, ITEMS_AT_ONCE)]
    found = blocks[0]
    for block in blocks[1:]:
        found = found.unionByName(block)
    return found


def _search(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    rows = [(row["item"], Counter(terms(row["text"]))) for row in items.collect()]
    place = {term: n for n, term in enumerate(sorted({term for _, counted in rows for term in counted}))}
    index = keep(_index(documents, place))
    total = index.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = {row["place"]: row["count"] for row in index.select(F.explode("places").alias("place")).groupBy("place").count().collect()}
    weights = {place_: term_weight(total[0], n) for place_, n in holding.items()}
    queries = []
    for item, counted in rows:
        used = sorted((place[term], n) for term, n in counted.items() if place[term] in weights)
        if used:
            queries.append((item, np.array([p for p, _ in used]), np.array([n * weights[p] for p, n in used], np.int64)))
    found = _search_trees(index.where(F.size("places") > 0), queries, len(place), total[0], total[1], k)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    return ranked.join(items, "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _index(documents: DataFrame, place: dict[bytes, int]) -> DataFrame:
    """How many terms each document has, and how often it has each of those asked for."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sizes, places, times = [], [], []
            for text in texts:
                found = terms(text)
                counted = [(place[term], n) for term, n in Counter(found).items() if term in place]
                sizes.append(len(found))
                places.append([p for p, _ in counted])
                times.append([n for _, n in counted])
            yield pd.DataFrame({"n": sizes, "places": places, "times": times})

    counted = F.pandas_udf(count, "n long, places array<int>, times array<int>")
    return documents.select(id_key().alias("doc_id"), counted("text").alias("counted")).select("doc_id", "counted.*")


def _search_trees(index: DataFrame, queries: list, width: int, documents: int, length: int, k: int) -> DataFrame:
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: dict[int, list[tuple[int, int]]] = {item: [] for item, _, _ in queries}
        at_once = max(64, TREE_CELLS // max(1, width))
        for batch in batches:
            for start in range(0, len(batch), at_once):
                rows = batch.iloc[start : start + at_once]
                sizes = np.array([len(p) for p in rows["places"]])
                times = np.concatenate(rows["times"].to_numpy()).astype(np.int64)
                norm = 25 + 75 * rows["n"].to_numpy() * documents // length
                # at most a million, which a short float holds exactly
                vectors = np.zeros((len(rows), width), np.float32)
                vectors[np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows["places"].to_numpy())] = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(norm, sizes))
                tree = BallTree(vectors, rows["doc_id"].to_numpy())
                asked = np.zeros((width, len(queries)))
                for column, (_, places, weights) in enumerate(queries):
                    asked[places, column] = weights
                bounds = tree.bounds(asked)
                for column, (item, places, weights) in enumerate(queries):
                    tree.search(places, weights, bounds[:, column], best[item], k)
        found = [(item, -doc, score) for item, heap in best.items() for score, doc in heap]
        yield pd.DataFrame(found, columns=["item", "doc_id", "score"]).astype("int64")

    return index.mapInPandas(search, "item long, doc_id long, score long")
