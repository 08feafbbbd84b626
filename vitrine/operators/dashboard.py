"""Dashboard figures over a filtered selection of stored offers: tier
shares, brand counts and totals with their rankings, the largest savings,
and the facet values offered as filter choices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine import rules
from vitrine.functions import saving
from vitrine.operators.ranking import rank_rows
from vitrine.session import stored_once

# Order of "arrival": earlier processing first, then batch and card position.
ARRIVAL_ORDER = ("batch_ts", "batch_id", "pos")


def with_saving(df: DataFrame) -> DataFrame:
    """Add ``saving = original_price - price`` in currency units."""
    return df.withColumn("saving", saving(F.col("price"), F.col("original_price")))


def tier_share(selected: DataFrame) -> DataFrame:
    """Rows and share of rows per price tier present in the selection.

    The total comes from a window over the per-tier counts, a table with one
    row per tier.
    """
    counts = selected.groupBy("price_tier").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def brand_figures(selected: DataFrame) -> DataFrame:
    """Per non-NULL brand text: rows ``n`` and price sum ``total``; one
    aggregation serves both brand charts. The sum is exact; a total beyond
    the 64-bit range is NULL rather than a failed job."""
    return (
        selected.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("price").cast("decimal(38,0)")).try_cast("long").alias("total"),
        )
    )


def brands_by_count(figures: DataFrame) -> DataFrame:
    """Brands ranked by rows, most first; ties by brand text."""
    ranked = rank_rows(figures, [F.col("n").desc(), F.col("brand").asc()])
    return ranked.select(F.col("rank").cast("int"), "brand", "n")


def brands_by_total(figures: DataFrame) -> DataFrame:
    """Brands ranked by price sum, smallest first; ties by brand text."""
    ranked = rank_rows(figures, [F.col("total").asc_nulls_first(), F.col("brand").asc()])
    return ranked.select(F.col("rank").cast("int"), "brand", "total")


def top_savings(selected: DataFrame, k: int = rules.TOP_SAVINGS_K) -> DataFrame:
    """The ``k`` rows with the largest saving; earlier rows win ties.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of ``k`` rows per partition, never a full sort.
    """
    order = [F.col("saving").desc_nulls_last()] + [F.col(c).asc() for c in ARRIVAL_ORDER]
    top = with_saving(selected).orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_savings_by_product(top: DataFrame) -> DataFrame:
    """Mean saving per exact product text among the top rows."""
    return top.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("saving").alias("mean_saving"),
        F.min("rank").cast("int").alias("best_rank"),
    )


FACETS = ("brand", "product_class", "price_tier")


def facet_values(history: DataFrame) -> DataFrame:
    """Distinct values of each facet (NULL included) with ``first_rank``,
    their order of first appearance in arrival order.

    The first appearance is a partial ``min`` per (facet, value); each
    facet's distinct values are then ranked with a size-checked ranking.
    """
    first = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    # Each combination's first appearance is all that the facets need.
    combined = history.groupBy(*FACETS).agg(F.min(first).alias("first_seen"))
    stacked = combined.select(
        "first_seen",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("facet"), F.col(name).cast("string").alias("value"))
                    for name in FACETS
                ]
            )
        ).alias("fv"),
    ).select("fv.facet", "fv.value", "first_seen")
    firsts = stacked.groupBy("facet", "value").agg(F.min("first_seen").alias("first_seen"))
    firsts = stored_once(firsts)  # so that history is read once
    order = [F.col("first_seen").asc(), F.col("value").asc_nulls_first()]
    # One small job sizes all facets (three rows reach the driver).
    per_facet = firsts.groupBy("facet").agg(F.count(F.lit(1)).alias("n"))
    sizes = {r["facet"]: r["n"] for r in per_facet.collect()}
    ranked = None
    for name in FACETS:
        part = rank_rows(
            firsts.where(F.col("facet") == name), order, "first_rank", known_rows=sizes.get(name, 0)
        )
        ranked = part if ranked is None else ranked.unionByName(part)
    return ranked.select("facet", "value", F.col("first_rank").cast("int"))
