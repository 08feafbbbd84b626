"""Near-duplicate vectors found by counting collisions of their projections.

Two unit vectors close to each other are close on every line. In a block of
vectors, each of many random lines is sorted; around every vector a window on
each line catches those near it there. Pairs caught by enough windows are
compared exactly. How many are enough is read off simulated pairs that are just
similar enough, so that almost none of them is missed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.storage import keep

LINES, SEED = 16, 7
BLOCK = 10_000
# widths in standard deviations of the distance on a line between two vectors just similar enough
WINDOW, MARGIN = 2.0, 3.5
MISSED, SIMULATED = 1e-4, 50_000


@lru_cache(maxsize=8)
def lines(dimensions: int) -> np.ndarray:
    """Random directions, one in each column."""
    drawn = np.random.default_rng([SEED, dimensions]).normal(size=(dimensions, LINES))
    return drawn / np.linalg.norm(drawn, axis=0)


def spread(dimensions: int, cosine: float) -> float:
    """Standard deviation of the distance on a line between two unit vectors with this cosine."""
    return float(np.sqrt((2 - 2 * cosine) / dimensions))


@lru_cache(maxsize=8)
def enough_collisions(dimensions: int, cosine: float) -> int:
    """The most windows that all but ``MISSED`` of the pairs with this cosine fall into."""
    apart = np.random.default_rng([SEED, dimensions, 1]).normal(size=(SIMULATED, dimensions))
    apart *= np.sqrt(2 - 2 * cosine) / np.linalg.norm(apart, axis=1, keepdims=True)
    caught = (np.abs(apart @ lines(dimensions)) <= WINDOW * spread(dimensions, cosine)).sum(axis=1)
    return int(np.sort(caught)[int(MISSED * SIMULATED)])


def unit_vectors(embeddings: pd.Series) -> np.ndarray:
    """Vectors of one length as rows scaled to length 1, in double precision."""
    rows = np.stack(embeddings.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def link_block(block: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links within one block: for every member that has any, the linked vectors and the first member they lead to.

    Members of two different parts are compared if the block has two parts.
    Pairs whose members share a bit of ``elsewhere`` belong to another block.
    """
    vectors, copies = unit_vectors(block["embedding"]), block["copies"].to_numpy()
    part, elsewhere = block["part"].to_numpy(), block["elsewhere"].to_numpy()
    size, dimensions = vectors.shape
    two_parts = part.min() != part.max()
    places = vectors @ lines(dimensions)
    order = np.argsort(places, axis=0)
    width, enough = WINDOW * spread(dimensions, cosine), enough_collisions(dimensions, cosine)
    windows = []
    for line in range(LINES):
        at = places[order[:, line], line]
        windows.append((order[:, line], np.searchsorted(at, places[:, line] - width), np.searchsorted(at, places[:, line] + width, "right")))
    links, groups = np.zeros(size, np.int64), np.arange(size)
    for i in range(size):
        caught = np.bincount(np.concatenate([ranked[low[i] : high[i]] for ranked, low, high in windows]), minlength=size)
        near = i + 1 + np.flatnonzero(caught[i + 1 :] >= enough)
        near = near[(elsewhere[near] & elsewhere[i]) == 0]
        if two_parts:
            near = near[part[near] != part[i]]
        near = near[vectors[near] @ vectors[i] >= cosine]
        if len(near):
            links[i] += copies[near].sum()
            links[near] += copies[i]
            joined = np.unique(np.append(groups[near], groups[i]))
            if len(joined) > 1:
                groups[np.isin(groups, joined)] = joined[0]
    found, items = links > 0, block["item"].to_numpy()
    return pd.DataFrame({"item": items[found], "links": links[found], "first": items[groups[found]]})


def place_on_line(embedding: Column, line: int) -> Column:
    """Where each vector lies on one of the lines."""

    def places(embeddings: pd.Series) -> pd.Series:
        out = np.zeros(len(embeddings))
        lengths = embeddings.map(len).to_numpy()
        for n in np.unique(lengths):
            out[lengths == n] = unit_vectors(embeddings[lengths == n]) @ lines(int(n))[:, line]
        return pd.Series(out)

    return F.pandas_udf(places, "double")(embedding)


def split_blocks(items: DataFrame, cosine: float, limit: int) -> DataFrame:
    """Split blocks with more than ``limit`` vectors at the middle of one line after another.

    Vectors near the cut go to both sides, so that close pairs stay together;
    ``elsewhere`` marks those on the right that the left side has too. A block
    that a cut hardly made smaller, such as a crowd of near copies, stays as it
    is. Adds ``size``, the vectors of the block.
    """
    placed, depth = items.withColumns({"elsewhere": F.lit(0).cast("long"), "before": F.lit(None).cast("long")}), 0
    while True:
        placed = placed.withColumn("at", place_on_line(F.col("embedding"), depth % LINES)) if depth else placed.withColumn("at", F.lit(0.0))
        blocks = keep(placed.groupBy("block").agg(F.count("*").alias("size"), F.percentile_approx("at", 0.5).alias("middle"), F.max("before").alias("before")))
        split = (F.col("size") > limit) & (F.col("before").isNull() | (F.col("size") < 0.9 * F.col("before"))) & (depth < 62)
        sized = placed.drop("before").join(blocks.withColumn("split", split), "block")
        if blocks.where(split).isEmpty():
            return sized.drop("at", "middle", "before", "split")
        if depth == 0:
            # the first look only measures the blocks
            depth = 1
            continue
        margin = F.lit(MARGIN / 2) * F.sqrt(F.lit(2 - 2 * cosine) / F.size("embedding"))
        left, right = F.col("at") <= F.col("middle") + margin, F.col("at") > F.col("middle") - margin
        sides = F.array_compact(F.array(
            F.when(~F.col("split") | left, F.struct(F.when(F.col("split"), F.xxhash64("block", F.lit(0))).otherwise(F.col("block")).alias("block"), F.col("elsewhere"))),
            F.when(F.col("split") & right, F.struct(F.xxhash64("block", F.lit(1)).alias("block"), F.when(left, F.col("elsewhere").bitwiseOR(F.lit(1 << depth))).otherwise(F.col("elsewhere")).alias("elsewhere"))),
        ))
        before = F.when(F.col("split"), F.col("size")).otherwise(F.lit(0)).alias("before")
        placed = keep(sized.select(*items.drop("block").columns, before, F.explode(sides).alias("side")).select("*", "side.*").drop("side"))
        depth += 1


def link_vectors(vectors: DataFrame, cosine: float = 0.98, limit: int = BLOCK) -> DataFrame:
    """One row per vector with its links to vectors of the same label and at least this cosine.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Vectors that are
    null, empty, all zero or hold a null or non-finite number link with
    nothing, nor do those with a null label; vectors of different lengths never
    link. Returns ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest ``vec_id`` that links lead to, itself
    included) and ``kept`` (whether that is its own). Repeated rows stay
    repeated and link with each other. Other columns aren't read.

    Equal vectors are compared once, however many there are. Blocks hold at most
    ``limit`` vectors; what can't be split further is compared part by part.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    keys = [F.when(F.col("label").isNotNull() & sound, F.xxhash64(F.lit(k), "label", "embedding")).alias(f"key{k}") for k in (0, 1)]
    keyed = vectors.select("vec_id", "label", "embedding", *keys)
    items = keep(
        keyed.where("key0 is not null")
        .groupBy("key0", "key1")
        .agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"), F.min("vec_id").alias("smallest"))
        .withColumn("item", F.monotonically_increasing_id())
    )
    blocks = split_blocks(items.select("item", "copies", "embedding", F.xxhash64("label", F.size("embedding")).alias("block")), cosine, limit)
    parts = F.ceil(F.col("size") / limit).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    tiles = blocks.withColumn("parts", parts).withColumn("part", F.pmod(F.hash("item"), "parts")).select("*", F.explode(pairs).alias("pair"))
    found = keep(
        tiles.select("item", "copies", "embedding", "part", "elsewhere", "block", "pair.low", "pair.high")
        .groupBy("block", "low", "high")
        .applyInPandas(lambda block: link_block(block, cosine), "item long, links long, first long")
    )
    roots = connected_components(found.select("item", "first")).withColumnsRenamed({"node": "item"})
    linked = (
        items.select("key0", "key1", "item", "copies", "smallest")
        .join(found.groupBy("item").agg(F.sum("links").alias("links")), "item", "left")
        .join(roots, "item", "left")
        .withColumn("root", F.coalesce("root", "item"))
    )
    smallest = linked.groupBy("root").agg(F.min("smallest").alias("component_id"))
    known = linked.join(smallest, "root").select("key0", "key1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    component = F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (
        keyed.select("vec_id", "key0", "key1")
        .join(known, ["key0", "key1"], "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
