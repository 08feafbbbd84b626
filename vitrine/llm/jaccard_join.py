"""Documents linked by the Jaccard similarity of their word n-grams.

Similar sets share at least one of their rarest n-grams, as many as the
similarity leaves room to miss. Documents that share one of them form a group,
and every pair that may be similar meets in some group. Each group is searched
with a signature tree, which compares sets exactly where bitmaps and sizes
don't rule them out. Documents with equal sets count as one throughout, so a
text copied a million times costs no more than its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.signature_tree import SignatureTree, bitmap, same_width
from vitrine.llm.storage import ID_KEY, TEXT_KEY, id_key, keep
from vitrine.llm.terms import hash_words, join_hashes, mix, shingle_sets, words

SLOT_BITS = 24
BLOCK_BITS = 12
SELDOM = 3
COUNTED_AT_ONCE = 4_000_000
BLOCK_SHINGLES = 1_500_000
MARK_BITS = 25


def link_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document with the component that its links lead to.

    Two documents link when the shared part of their sets of distinct
    ``n``-word shingles is at least ``percent`` % of the union. A text of fewer
    than ``n`` words has its whole word sequence as its one shingle; null,
    empty and blank texts have no shingles and link with nothing.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text, which tells
    rows with the same id apart), ``n_shingles``, ``component`` (the same for
    all linked documents; null without shingles) and ``component_id``, the
    smallest ``doc_id`` of the component. Repeated rows stay repeated; a null
    id is the smallest only where no other is. Other columns aren't read.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = texts.withColumn("s", _signature(_slot_levels(texts, n), n, percent)("text"))
    sets = keep(signed.select("doc_id", "text_hash", "s.*"))
    # one document stands for all with the same set
    models = (
        sets.where("n_shingles > 0")
        .groupBy("set_hash")
        .agg(F.min(F.struct("doc_id", "text_hash", "n_shingles", "bits")).alias("m"))
        .select("set_hash", "m.*")
    )
    groups = keep(_search_groups(sets, models, percent))
    roots = connected_components(_search(groups, texts, n, percent)).withColumnsRenamed({"node": "set_hash"})
    placed = (
        sets.drop("bits", "rare")
        .join(roots, "set_hash", "left")
        .withColumn("component", F.when(F.col("n_shingles") > 0, F.coalesce("root", "set_hash")))
    )
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return placed.join(smallest, "component", "left").select(
        "doc_id",
        "text_hash",
        F.col("n_shingles").cast("long").alias("n_shingles"),
        "component",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
    )


def one_of_similar(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group that ``link_documents`` ties together: the one with the smallest id.

    Null ids come last, and of several texts with that id the one with the
    smallest hash stays. Documents without shingles are all kept. Rows repeated
    with the same id and text count as one document. All columns are returned.
    """
    linked = link_documents(documents, n, percent).withColumn(ID_KEY, id_key())
    alone = F.when(F.col("component").isNull(), F.struct(ID_KEY, "text_hash"))
    first = linked.groupBy("component", alone.alias("alone")).agg(F.min(F.struct(ID_KEY, "text_hash")).alias("first"))
    keyed = documents.withColumns({ID_KEY: id_key(), TEXT_KEY: F.xxhash64("text")})
    chosen = first.select(F.col("first")[ID_KEY].alias(ID_KEY), F.col("first")["text_hash"].alias(TEXT_KEY))
    return keyed.join(chosen, [ID_KEY, TEXT_KEY], "left_semi").dropDuplicates([ID_KEY, TEXT_KEY]).select(*documents.columns)


def _slot(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _slot_levels(texts: DataFrame, n: int) -> np.ndarray:
    """How often the n-grams of each hash slot occur, in powers of two; 0 for most.

    A task reports only slots that it met more than ``SELDOM`` times, and begins
    anew after ``COUNTED_AT_ONCE`` n-grams. So there are far more slots than
    n-grams that would meet in one by chance, however large the corpus and its
    files, and what it reports are repeated passages. The table has a fixed
    size, a byte for each slot, and reaches the driver in blocks of that form,
    never as rows. It only decides which n-grams count as rare, so that a passage
    of many documents doesn't put them in one group; what links doesn't depend on it.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, counted = np.zeros(1 << SLOT_BITS, np.int32), 0

        def repeated() -> pd.DataFrame:
            slots = np.flatnonzero(counts > SELDOM)
            return pd.DataFrame({"slot": slots, "n": counts[slots]})

        for batch in batches:
            for text in batch["text"]:
                slots = _slot(join_hashes(hash_words(words(text)), n))
                np.add.at(counts, slots, 1)
                counted += len(slots)
                if counted >= COUNTED_AT_ONCE:
                    yield repeated()
                    counts[:], counted = 0, 0
        yield repeated()

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = np.zeros(1 << BLOCK_BITS, np.uint8)
        block[rows["slot"].to_numpy() % len(block)] = rows["level"]
        return pd.DataFrame({"block": [key[0]], "levels": [block.tobytes()]})

    found = texts.select("text").mapInPandas(count, "slot int, n long").withColumn("block", F.expr(f"slot >> {BLOCK_BITS}"))
    slots = found.repartition("block").groupBy("block", "slot").agg(F.ceil(F.log2(F.sum("n"))).cast("byte").alias("level"))
    levels = np.zeros((1 << SLOT_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.uint8)
    for row in slots.groupBy("block").applyInPandas(pack, "block int, levels binary").collect():
        levels[row["block"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def _signature(levels: np.ndarray, n: int, percent: int):
    """Size, hash, bitmap and rarest members of a text's shingle set: one member more than a similar set may lack."""

    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            sizes, hashes, bits, rare = [], [], [], []
            for shingles in shingle_sets(texts, n):
                size = len(shingles)
                sizes.append(size)
                hashes.append(int(mix(shingles + np.uint64(size)).sum(dtype=np.uint64).view(np.int64)))
                bits.append(bitmap(shingles).tobytes())
                order = np.lexsort((shingles, levels[_slot(shingles)]))
                rare.append(shingles[order[: size - -(-percent * size // 100) + 1]].view(np.int64))
            yield pd.DataFrame({"n_shingles": sizes, "set_hash": hashes, "bits": bits, "rare": rare})

    return F.pandas_udf(sign, "n_shingles int, set_hash long, bits binary, rare array<long>")


def _search_groups(sets: DataFrame, models: DataFrame, percent: int) -> DataFrame:
    """For each model with possible partners, the groups to search it in.

    The group of a rare shingle goes by its smallest set, which makes one group
    of many shingles that the same sets share. A gap in the sizes that no
    similar pair can span begins another group, and so does each doubling of the
    size; sets just above it are in both groups. Large groups are split into
    blocks; each pair of blocks with fitting sizes is a search of its own. What
    the bitmaps leave without a possible partner is not searched.
    """
    by_size = Window.partitionBy("gram").orderBy("n_shingles", "set_hash")
    before = F.lag("n_shingles").over(by_size)
    begins = F.when(before.isNull() | (100 * before < percent * F.col("n_shingles")), F.col("set_hash"))
    members = (
        sets.select("set_hash", "n_shingles", F.explode("rare").alias("gram"))
        .repartition("gram")
        .distinct()
        .withColumn("begins", begins)
        .withColumn("leader", F.last("begins", ignorenulls=True).over(by_size))
        .where("leader != set_hash")
        .select("leader", "set_hash", "n_shingles")
        .distinct()
    )
    sizes = models.select(F.col("set_hash").alias("leader"), "n_shingles")
    leaders = members.select("leader").distinct().join(sizes, "leader").withColumn("set_hash", F.col("leader"))
    doubling = F.ceil(F.log2("n_shingles"))
    below = F.when(100 * F.pow(F.lit(2.0), doubling - 1) >= percent * F.col("n_shingles"), doubling - 1)
    in_order = Window.partitionBy("leader", "doubling").orderBy("n_shingles", "set_hash")
    placed = (
        members.unionByName(leaders)
        .select("*", F.explode(F.array_compact(F.array(doubling, below))).alias("doubling"))
        .withColumn("block", F.floor(F.sum(F.col("n_shingles").cast("long")).over(in_order) / BLOCK_SHINGLES))
    )
    group = ["leader", "doubling"]
    blocks = placed.groupBy(*group, "block").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    low, high = blocks.select(*group, F.col("block").alias("low"), "most"), blocks.select(*group, F.col("block").alias("high"), "least")
    pairs = low.join(high, group).where(f"low = high or low < high and 100 * most >= {percent} * least").drop("most", "least")
    searches = (
        placed.join(pairs, group)
        .where("block in (low, high)")
        .select("set_hash", F.xxhash64(*group, "low", "high").alias("group"))
        .join(models.select("set_hash", "doc_id", "text_hash", "n_shingles", "bits"), "set_hash")
    )

    def possible(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, edges in _whole_groups(batches):
            sizes, bits, keys = rows["n_shingles"].to_numpy(), [np.frombuffer(b, np.uint64) for b in rows["bits"]], rows["set_hash"].to_numpy()
            place, group = [], []
            for start, stop in edges:
                if stop - start > 1:
                    tree = SignatureTree(sizes[start:stop], same_width(bits[start:stop]), percent)
                    if len(found := start + np.flatnonzero(tree.with_partners())):
                        place.append(found)
                        # the same sets found in several groups are one group
                        group += [int(mix(np.unique(keys[found]).view(np.uint64)).sum(dtype=np.uint64).view(np.int64))] * len(found)
            if place:
                yield rows.iloc[np.concatenate(place)][["set_hash", "doc_id", "text_hash"]].assign(group=group)

    # ids travel as text, since pandas has no whole numbers beside nulls
    return (
        searches.withColumn("doc_id", F.col("doc_id").cast("string"))
        .repartition("group")
        .sortWithinPartitions("group", "n_shingles")
        .mapInPandas(possible, "set_hash long, doc_id string, text_hash long, group long")
        .groupBy("set_hash", F.col("doc_id").cast("long").alias("doc_id"), "text_hash")
        .agg(F.collect_set("group").alias("groups"))
    )


def _mark() -> Column:
    """The bit that stands for a row's id and text."""
    return F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("long"), "text_hash"), 64 - MARK_BITS)


def _marked(groups: DataFrame):
    """Whether a bit is that of a row in ``groups``; most other rows have bits that aren't.

    This keeps texts that aren't searched from being shuffled. The bits take
    4 MB of the driver's memory, however many rows there are; with very many,
    more of the other rows pass, which the join then drops.
    """
    in_part = 15  # a bitmap of Spark has 2 ** 15 bits
    parts = groups.select(_mark().alias("mark")).groupBy(F.shiftright("mark", in_part).alias("part"))
    bits = np.zeros((1 << MARK_BITS - in_part, 1 << in_part - 3), np.uint8)
    for row in parts.agg(F.bitmap_construct_agg(F.col("mark").bitwiseAND((1 << in_part) - 1)).alias("bits")).collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    bits = bits.ravel()

    def marked(marks: pd.Series) -> pd.Series:
        places = marks.to_numpy()
        return pd.Series(bits[places >> 3] >> (places & 7) & 1 == 1)

    return F.pandas_udf(marked, "boolean")


def _search(groups: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Pairs of set hashes that tie together what links within each group."""
    same_row = texts["doc_id"].eqNullSafe(groups["doc_id"]) & (texts["text_hash"] == groups["text_hash"])
    members = texts.where(_marked(groups)(_mark())).join(groups, same_row).select("text", "set_hash", F.explode("groups").alias("group"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, edges in _whole_groups(batches):
            for start, stop in edges:
                sets, keys = list(shingle_sets(rows["text"].iloc[start:stop], n)), rows["set_hash"].to_numpy()[start:stop]
                order = np.argsort([len(s) for s in sets], kind="stable")
                sets, keys = [sets[k] for k in order], keys[order]
                width = 1 << min(16, max(9, (8 * len(sets[-1])).bit_length()))
                tree = SignatureTree([len(s) for s in sets], np.array([bitmap(s, width) for s in sets]), percent)
                first = tree.link_similar(sets)
                linked = keys != keys[first]
                if linked.any():
                    yield pd.DataFrame({"a": keys[linked], "b": keys[first][linked]})

    return members.repartition("group").sortWithinPartitions("group").mapInPandas(search, "a long, b long")


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list[tuple[int, int]]]]:
    """Rows in order of group, cut only between groups, with where each group starts and stops."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        keys = batch["group"].to_numpy()
        if not len(keys):
            continue
        last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if last or waiting and waiting[-1]["group"].iat[-1] != keys[0]:
            yield _with_edges([*waiting, batch.iloc[:last]])
            waiting = []
        waiting.append(batch.iloc[last:])
    if waiting:
        yield _with_edges(waiting)


def _with_edges(parts: list[pd.DataFrame]) -> tuple[pd.DataFrame, list[tuple[int, int]]]:
    rows = pd.concat(parts, ignore_index=True)
    inner = (np.flatnonzero(np.diff(rows["group"].to_numpy())) + 1).tolist()
    return rows, list(zip([0, *inner], [*inner, len(rows)], strict=True))
