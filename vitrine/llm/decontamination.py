"""Benchmark passages inside documents, found with built-in Spark functions only.

Windows of a document as long as a benchmark item are compared with it by the
word shingles that both have. The shingles themselves lead from a window to the
items, so every item that shares one is compared exactly and no other can be
similar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.storage import ID_KEY, TEXT_KEY, id_key

SHINGLE = 5
SIMILARITY = 0.8
# a table of shingle rows below this many is small enough for every executor
BROADCAST_SHINGLES = 2_000_000


def word_list(text: Column) -> Column:
    """Lower-case words of a text; none for null, empty and blank texts."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def shingles(words: Column) -> Column:
    """Hashes of the word shingles by position; a shorter list is one shingle, an empty one has none."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))
    hashes = F.transform(starts, lambda k: F.xxhash64(*[F.get(words, k + i) for i in range(SHINGLE)]))
    return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<long>"))


def with_shingles(documents: DataFrame) -> DataFrame:
    """A row for each of the ``shingles`` of ``words``, with its ``place`` and ``shingle``.

    The words are set beside themselves, each time one further along, so that a
    row has all words of its shingle and generated code reads them from there.
    """
    shifted = [F.slice("words", k + 1, F.size("words")).alias(f"w{k}") for k in range(SHINGLE)]
    last = f"w{SHINGLE - 1}"
    return (
        documents.where("size(words) > 0")
        .select("*", F.posexplode(F.arrays_zip(*shifted)).alias("place", "near"))
        .where(F.col("near")[last].isNotNull() | (F.col("place") == 0))
        .withColumn("shingle", F.xxhash64(*[F.col("near")[f"w{k}"] for k in range(SHINGLE)]))
        .drop("near")
    )


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Each benchmark item found in a document, at its best matching place.

    A document holds an item if a window of as many words shares enough
    five-word shingles with it: the sum of the smaller counts of each shingle
    is at least ``similarity`` times the sum of the larger ones. Windows begin
    where a shared shingle would put the item's first word, but not before the
    document's. Case doesn't matter. Null, empty and blank texts match nothing;
    an item of fewer than five words matches the same words alone in a
    document of no other text.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text, which tells
    rows with the same id apart), ``item_id``, ``first_word`` (from 0) and
    ``similarity``. Repeated rows and items count once.
    """
    items = benchmark.select("item_id", word_list(F.col("text")).alias("item_words")).where("size(item_words) > 0").distinct()
    items = items.withColumn("length", F.size("item_words"))
    item = ["item_id", F.xxhash64("item_words").alias("item_hash"), "length"]
    parts = items.select(*item, F.posexplode(shingles(F.col("item_words"))).alias("offset", "shingle"))
    places = parts.select("length", "offset", "shingle").distinct()
    sought = parts.groupBy("item_id", "item_hash", "length", "shingle").agg(F.count("*").alias("there"))
    if parts.limit(BROADCAST_SHINGLES).count() < BROADCAST_SHINGLES:
        places, sought = F.broadcast(places), F.broadcast(sought)
    # a generator keeps the words from being split again for every use
    words = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.array(word_list(F.col("text")))).alias("words"))
    start = F.greatest(F.col("place") - F.col("offset"), F.lit(0))
    windows = (
        with_shingles(words)
        .join(places, "shingle")
        .select("doc_id", "text_hash", "length", start.alias("first_word"), F.expr("slice(words, greatest(place - offset, 0) + 1, length)").alias("window"))
        .distinct()
    )
    shared = _shingle_similarity(windows, sought)
    best = F.max(F.struct("similarity", -F.col("first_word"))).alias("best")
    return (
        shared.where(F.col("similarity") >= similarity)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(best)
        .select("doc_id", "text_hash", "item_id", (-F.col("best")["col2"]).alias("first_word"), F.col("best")["similarity"].alias("similarity"))
    )


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents in which ``find_benchmark_passages`` finds nothing, with all their columns."""
    found = find_benchmark_passages(documents, benchmark, similarity)
    marked = found.select(id_key().alias(ID_KEY), F.col("text_hash").alias(TEXT_KEY)).distinct()
    keyed = documents.withColumns({ID_KEY: id_key(), TEXT_KEY: F.xxhash64("text")})
    return keyed.join(marked, [ID_KEY, TEXT_KEY], "left_anti").select(*documents.columns)


def _shingle_similarity(windows: DataFrame, sought: DataFrame) -> DataFrame:
    """Windows with the items of their length that share a shingle, and the shared part of their counted shingles."""
    key = ["doc_id", "text_hash", "first_word", "item_id", "item_hash", "both"]
    # a list shorter than a shingle counts as one
    both = F.greatest(F.size("window") - SHINGLE + 1, F.lit(1)) + F.greatest(F.col("length") - SHINGLE + 1, F.lit(1))
    return (
        windows.select("doc_id", "text_hash", "first_word", "length", both.alias("both"), F.explode(shingles(F.col("window"))).alias("shingle"))
        .join(sought, ["length", "shingle"])
        .groupBy(*key, "shingle", "there")
        .agg(F.count("*").alias("here"))
        .groupBy(*key)
        .agg(F.sum(F.least("here", "there")).alias("common"))
        .withColumn("similarity", F.col("common") / (F.col("both") - F.col("common")))
    )
