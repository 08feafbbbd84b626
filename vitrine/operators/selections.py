"""Dashboard figures of many filter selections at once.

History is read twice, however many selections there are. The first reading
reduces it to counts of equal offers (class, tier, brand, price and percent),
from which all sums, shares, rankings and box statistics follow. The second
finds each selection's largest savings, of which every task hands on only the
best. Rows reach the selections that keep them by equality joins on the filter
values, where a switched-off filter is a value of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine import rules
from vitrine.functions import pct_to_bp
from vitrine.operators import boxplot, dashboard, kpis
from vitrine.operators.joins import join_per_key
from vitrine.session import stored_once

_FILTERS = {"class": "product_class", "tier": "price_tier", "brand": "brand"}


def count_offers(history: DataFrame) -> DataFrame:
    """Equal offers as one row with their number ``n`` and the arrival
    (``batch_ts``, ``batch_id``, ``pos``) of the first of them."""
    first = F.min(F.struct(*dashboard.ARRIVAL_ORDER)).alias("first")
    keys = [*_FILTERS.values(), "price", "discount_pct"]
    return history.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), first).select(*keys, "n", "first.*")


def kept_by_selections(rows: DataFrame, selections: DataFrame) -> DataFrame:
    """Each row once for every selection that keeps it, with ``selection_id``
    and ``any_brand``: whether the selection keeps all brands."""
    wanted = stored_once(kpis.wanted_values(selections))
    flags = [f"want_any_{name}" for name in _FILTERS]
    # at most eight combinations of switched-off filters
    combinations = wanted.select(*flags).distinct().collect()
    if not combinations:
        return rows.limit(0).select(F.lit(None).cast("long").alias("selection_id"), F.lit(True).alias("any_brand"), "*")
    values = [
        F.struct(
            *[F.lit(off).alias(flag) for flag, off in zip(flags, combination, strict=True)],
            *[
                (F.lit(None) if off else F.col(column)).cast("string").alias(f"want_{name}")
                for (name, column), off in zip(_FILTERS.items(), combination, strict=True)
            ],
        )
        for combination in combinations
    ]
    offered = rows.where("discount_pct is not null").select("*", F.explode(F.array(*values)).alias("v"))
    matches = [F.col(f"v.{flag}") == F.col(f"w.{flag}") for flag in flags]
    for name in _FILTERS:
        given, want = F.col(f"v.want_{name}"), F.col(f"w.want_{name}")
        # a missing value matches only where any will do
        matches.append(given.eqNullSafe(want) & (given.isNotNull() | F.col(f"w.want_any_{name}")))
    in_range = F.col("discount_pct").between(F.col("w.pct_lo"), F.col("w.pct_hi"))
    joined = join_per_key(offered, wanted.alias("w"), reduce(lambda a, b: a & b, [*matches, in_range]), limit=kpis.SELECTION_BROADCAST_LIMIT)
    return joined.select("w.selection_id", F.col("w.want_any_brand").alias("any_brand"), *[offered[c] for c in rows.columns])


def selection_figures(history: DataFrame, counts: DataFrame, selections: DataFrame) -> dict[str, DataFrame]:
    """The parts of the dashboard report, each keyed by ``selection_id``.

    ``counts`` is ``count_offers(history)``. Brand rankings and prices by brand
    appear for selections of all brands."""
    kept = stored_once(kept_by_selections(counts, selections))
    n, whole = F.col("n"), "decimal(38,0)"
    priced = F.when(F.col("price").isNotNull(), n)
    total = F.sum((F.col("price").cast(whole) * n.cast("decimal(20,0)")).cast(whole))
    bp = pct_to_bp(F.col("discount_pct"))
    sums = kept.groupBy("selection_id").agg(
        F.sum("n").alias("n"),
        F.sum(priced).alias("n_priced"),
        total.alias("price_sum"),
        F.sum(F.when(bp.isNotNull(), n)).alias("n_pct"),
        F.sum((bp.cast(whole) * n.cast("decimal(20,0)")).cast(whole)).alias("bp_sum"),
    )
    tiers = kept.groupBy("selection_id", "price_tier").agg(F.sum("n").alias("n"))
    brands = stored_once(
        kept.where("any_brand and brand is not null")
        .groupBy("selection_id", "brand")
        .agg(F.sum("n").alias("n"), F.coalesce(total, F.lit(0)).alias("total"))
    )
    own = Window.partitionBy("selection_id")
    order = [F.col("saving").desc_nulls_last(), *dashboard.ARRIVAL_ORDER]
    savings = dashboard.with_saving(kept_by_selections(history, selections))
    top = stored_once(
        savings.withColumn("rank", F.row_number().over(own.orderBy(*order))).where(F.col("rank") <= rules.TOP_SAVINGS_K)
    )
    return {
        "kpis": kpis.kpis_from_sums(selections.select("selection_id").join(sums, "selection_id", "left"), "selection_id"),
        "tier_share": tiers.withColumn("share", F.col("n") / F.sum("n").over(own)),
        "top_savings": top.drop("any_brand"),
        "top_savings_by_product": top.groupBy("selection_id", "product").agg(
            F.count(F.lit(1)).alias("n"), F.avg("saving").alias("mean_saving"), F.min("rank").alias("best_rank")
        ),
        "discount_box": boxplot.box_stats(kept, ["selection_id", "product_class"], bp, "linear", 100, n),
        "price_box": boxplot.box_stats(kept.where("any_brand"), ["selection_id", "brand"], F.col("price"), "midpoint", 1, n),
        "brands_by_count": brands.withColumn("rank", F.row_number().over(own.orderBy(F.desc("n"), "brand"))).select(
            "selection_id", "rank", "brand", "n"
        ),
        "brands_by_total": brands.withColumn("rank", F.row_number().over(own.orderBy("total", "brand"))).select(
            "selection_id", "rank", "brand", F.col("total").try_cast("long").alias("total")
        ),
    }


# Section of the stacked report: part, label, value, and whether it has rank and box columns of its own.
_BOX = ["q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]
_SECTIONS = {
    "tier_share": ("tier_share", "price_tier", "share"),
    "top_savings": ("top_savings", "product", "saving"),
    "top_savings_by_product": ("top_savings_by_product", "product", "mean_saving"),
    "brands_by_count": ("brands_by_count", "brand", None),
    "brands_by_total": ("brands_by_total", "brand", "total"),
    "discount_box_by_class": ("discount_box", "product_class", None),
    "price_box_by_brand": ("price_box", "brand", None),
}


def report_for_selections(history: DataFrame, selections: DataFrame) -> DataFrame:
    """The dashboard report of every selection in one table: ``selection_id``,
    ``section``, ``label`` (tier, class, brand, product or headline figure),
    ``rank``, ``n``, ``value`` and the box statistics, NULL where a section has
    none. Empty selections have their headline figures only."""
    parts = selection_figures(history, stored_once(count_offers(history)), selections)
    headline = parts["kpis"].select(
        "selection_id", *[F.col(c).cast("double").alias(c) for c in ("mean_price", "mean_discount", "offer_count")]
    ).unpivot(["selection_id"], ["mean_price", "mean_discount", "offer_count"], "label", "value")
    pieces = [headline.withColumn("section", F.lit("kpi"))]
    for section, (part, label, value) in _SECTIONS.items():
        found = parts[part].withColumnsRenamed({"best_rank": "rank"})
        columns = [c for c in ("rank", "n", *_BOX) if c in found.columns]
        values = [F.col(value).cast("double").alias("value")] if value else []
        pieces.append(found.select("selection_id", F.lit(section).alias("section"), F.col(label).alias("label"), *columns, *values))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), pieces)
    return stacked.select(
        "selection_id", "section", "label", F.col("rank").cast("int").alias("rank"), F.col("n").cast("long").alias("n"), "value", *_BOX
    )
