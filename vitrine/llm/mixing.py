"""Mix the sources of a corpus to target weights by Sainte-Laguë apportionment.

Documents fall into shards by a hash of their id. Within a shard the words of
each source are cut into blocks of about equal length. The seats of a shard,
each worth one block, go to the sources with the highest quotients of target
over 1, 3, 5 and so on, which gives every source a whole number of blocks per
shard. Which of its blocks are read once more than others is decided by a
seeded hash, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.storage import keep

BLOCK_WORDS = 64
SHARD_WORDS = 1 << 19
MOST_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and codes 9 to 13; 0 for null."""
    from_first_word = F.ltrim(text, F.lit(" \t\n\x0b\x0c\r"))
    marks = F.regexp_replace(from_first_word, r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Column | None = None, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Words that each source should give, sharing the total by weight.

    ``sizes`` holds one row per source: ``source`` and ``source_size``. By
    default the sources, in order of their code points with null last, weigh 1,
    2, 3, 1, 2, 3 and so on. No target exceeds ``most_repeats`` times the
    source's size: what is above is shared among the others by weight, again
    and again until none is above. Adds ``weight`` and ``target``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", weights if weights is not None else (F.row_number().over(by_name) - 1) % 3 + 1)
    weighed = weighed.withColumn("most", most_repeats * F.col("source_size")).where("weight > 0")
    # sources reach their limit in order of limit per weight: those before the first that doesn't are full
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    ranked = weighed.withColumn("level", F.when(F.col("most") >= level * F.col("weight"), level))
    level = F.max("level").over(everything)
    target = F.least(F.col("most").cast("double"), level * F.col("weight"))
    return ranked.withColumn("target", F.coalesce(target, F.lit(0.0))).drop("level", "most")


def apportion(cells: DataFrame) -> DataFrame:
    """Seats of each shard for its sources by highest quotients.

    ``cells`` has ``shard``, ``source``, ``votes`` (the seats it should have, a
    fraction) and ``most`` (the seats it can take). A shard has as many seats
    as its votes add up to, rounded. The seats go to the highest quotients
    votes / (2k + 1), k being the seats that a source already has. Rounding
    every source by itself misses the number of seats by at most half a seat
    per source, so only quotients within that distance are compared. Equal
    quotients go by source, null first. Adds ``seats``.
    """
    shard = Window.partitionBy("shard")
    near = cells.withColumn("slack", F.floor(F.count("*").over(shard) / 2) + 1)
    near = near.withColumn("sure", F.greatest(F.lit(0), F.round("votes").cast("long") - F.col("slack")))
    near = near.withColumn("sure", F.least("sure", "most"))
    near = near.withColumn("open", F.round(F.sum("votes").over(shard)).cast("long") - F.sum("sure").over(shard))
    upto = F.least(F.col("most"), F.round("votes").cast("long") + F.col("slack"))
    offers = near.select("*", F.explode_outer(F.when(upto > F.col("sure"), F.sequence("sure", upto - 1))).alias("k"))
    highest = Window.partitionBy("shard").orderBy(F.desc_nulls_last(F.col("votes") / (2 * F.col("k") + 1)), "source", "k")
    won = F.col("k").isNotNull() & (F.col("place") <= F.col("open"))
    return (
        offers.withColumn("place", F.row_number().over(highest))
        .groupBy(*cells.columns, "sure")
        .agg(F.count_if(won).alias("won"))
        .select(*cells.columns, (F.col("sure") + F.col("won")).alias("seats"))
    )


def mix(documents: DataFrame, size: Column, seed: int = 0) -> DataFrame:
    """How many words of each document the mix takes.

    ``documents`` needs ``doc_id`` and ``source``; ``size`` gives the words of
    a document. Returns its columns with ``size``, ``source_size``, ``target``
    (see ``source_targets``) and ``taken``, which is the document's words in
    the chosen blocks, counted as often as they are read: 0 to three times its
    size. Input columns with these names are replaced. A null source is a
    source of its own, documents without words take nothing, and repeated rows
    are documents of their own.
    """
    added = ("size", "source_size", "target", "taken")
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in added]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"), "doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    shard = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(total // SHARD_WORDS + 1))
    cells = keep(rows.groupBy("source", shard.alias("shard")).agg(F.sum("size").alias("cell_size")))
    targets = source_targets(cells.groupBy("source").agg(F.sum("cell_size").alias("source_size")))
    blocks = F.greatest(F.lit(1), F.round(F.col("cell_size") / BLOCK_WORDS).cast("long"))
    plan = keep(
        apportion(
            cells.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .withColumn("blocks", blocks)
            .withColumn("votes", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size") * F.col("blocks")).otherwise(0.0))
            .withColumn("most", MOST_REPEATS * F.col("blocks"))
            .select("source", "shard", "source_size", "target", "cell_size", "blocks", "votes", "most")
        ).select(F.col("source").alias("s"), F.col("shard").alias("n"), "source_size", "target", "cell_size", "blocks", "seats")
    )
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = (
        rows.withColumn("shard", shard)
        .withColumn("stop", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("start", F.col("stop") - F.col("size"))
        .join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("n")))
    )
    return placed.withColumn("taken", F.expr(_TAKEN.format(seed=seed))).select(*kept, *added)


# A cell's words are numbered 0 to cell_size - 1 and block b begins at
# ceil(b * cell_size / blocks). Every block is read seats div blocks times, and
# seats % blocks of them, evenly spaced from a seeded start, once more.
_TAKEN = """
case when size = 0 or seats = 0 then 0L else aggregate(
  sequence(start * blocks div cell_size, (stop - 1) * blocks div cell_size), 0L,
  (sum, b) -> sum
    + (seats div blocks
       + (b + 1 + pmod(xxhash64(source, shard, {seed}), blocks)) * (seats % blocks) div blocks
       - (b + pmod(xxhash64(source, shard, {seed}), blocks)) * (seats % blocks) div blocks)
    * (least(stop, ((b + 1) * cell_size + blocks - 1) div blocks) - greatest(start, (b * cell_size + blocks - 1) div blocks)))
end"""
