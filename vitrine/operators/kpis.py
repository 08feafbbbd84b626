"""Headline dashboard figures: mean price, mean discount and offer count.

Means are truncated toward zero. The mean discount is computed from whole
basis points with integer arithmetic, so the order in which partial sums are
combined across the cluster can never move it across an integer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine import rules
from vitrine.functions import group_thousands, pct_to_bp


def _div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero; NULL when ``b`` is 0 or NULL
    or the quotient does not fit a 64-bit integer."""
    return F.call_function("div", a, F.when(b != 0, b).cast("decimal(38,0)")).try_cast("long")


def kpi_sums(df: DataFrame, *group_cols: str) -> DataFrame:
    """Additive partial figures per group: rows, priced rows, price sum,
    percent-carrying rows and basis-point sum. Sums are wide decimals, exact
    and safe from overflow whatever the number of rows."""
    bp = pct_to_bp(F.col("discount_pct"))
    return (df.groupBy(*group_cols) if group_cols else df.groupBy()).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("price").alias("n_priced"),
        F.sum(F.col("price").cast("decimal(38,0)")).alias("price_sum"),
        F.count(bp).alias("n_pct"),
        F.sum(bp.cast("decimal(38,0)")).alias("bp_sum"),
    )


def kpis_from_sums(sums: DataFrame, *keep: str) -> DataFrame:
    """Final figures from additive sums (of one group or many)."""
    return sums.select(
        *keep,
        _div(F.col("price_sum"), F.col("n_priced")).alias("mean_price"),
        _div(F.col("bp_sum"), F.col("n_pct") * 100).alias("mean_discount"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("offer_count"),
    )


def headline_kpis(selected: DataFrame) -> DataFrame:
    """One row: ``mean_price``, ``mean_discount``, ``offer_count`` over the
    already filtered rows; count 0 and NULL means when there are none."""
    return kpis_from_sums(kpi_sums(selected))


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Dashboard text: ``R$ 4,925``, ``41%`` and a plain count."""
    return kpis.select(
        F.concat(F.lit("R$ "), group_thousands(F.col("mean_price"))).alias("price_text"),
        F.concat(group_thousands(F.col("mean_discount")), F.lit("%")).alias("discount_text"),
        F.col("offer_count").cast("string").alias("count_text"),
    )


_CLASS, _TIER, _BRAND = "product_class", "price_tier", "brand"


# Saved selections joined to the rolled-up sums are broadcast up to this
# many selection rows (one row per listed class).
SELECTION_BROADCAST_LIMIT = 100_000


def wanted_values(selections: DataFrame) -> DataFrame:
    """One row per selection and class that it lists: the values it wants, NULL
    where any will do, and which those are."""
    return selections.select(
        "selection_id",
        F.explode_outer(F.when(F.size("classes") > 0, F.array_distinct("classes"))).alias(
            "want_class"
        ),
        F.when(F.col("tier") != rules.ALL_TIERS, F.col("tier")).alias("want_tier"),
        F.when(F.col("brand") != rules.ALL_BRANDS, F.col("brand")).alias("want_brand"),
        (F.coalesce(F.size("classes"), F.lit(0)) <= 0).alias("want_any_class"),
        (F.col("tier") == rules.ALL_TIERS).alias("want_any_tier"),
        (F.col("brand") == rules.ALL_BRANDS).alias("want_any_brand"),
        F.col("pct_lo").alias("pct_lo"),
        F.col("pct_hi").alias("pct_hi"),
    )


def kpis_per_selection(history: DataFrame, selections: DataFrame) -> DataFrame:
    """Headline figures for many saved selections in one pass over history.

    History is first reduced to additive sums per (class, tier, brand,
    percent bucket), then rolled up with grouping sets so that every
    combination of "this value" and "any value" exists once. Selection
    bounds are whole percents, so a bucket is the whole part of the percent
    plus a flag for percents that are whole: ``lo <= pct`` holds exactly when
    ``floor(pct) >= lo``, and ``pct <= hi`` when ``floor(pct) < hi`` or
    ``pct`` equals ``hi``. That keeps at most a few hundred buckets per key
    instead of every distinct percent. Each selection becomes one row per
    listed class (or a single "any class" row) and is matched by equality on
    the three keys; only the bucket range remains a join condition. No
    selection is compared with raw history rows and there is no cross
    product. Runs one small counting job to size the selections.
    """
    pct = F.col("discount_pct")
    # NULL, NaN and infinite percents lie in no whole-number range.
    finite = pct.isNotNull() & ~F.isnan(pct) & (F.abs(pct) < float("inf"))
    bucketed = history.where(finite).withColumns(
        {"pct_floor": F.floor(pct).cast("long"), "pct_whole": pct == F.floor(pct)}
    )
    keys = [_CLASS, _TIER, _BRAND, "pct_floor", "pct_whole"]
    sums = ["n", "n_priced", "price_sum", "n_pct", "bp_sum"]
    base = kpi_sums(bucketed, *keys)
    sets = [
        [k for k, keep in ((_CLASS, c), (_TIER, t), (_BRAND, b)) if keep] + ["pct_floor", "pct_whole"]
        for c in (True, False)
        for t in (True, False)
        for b in (True, False)
    ]
    rolled = base.groupingSets(sets, *keys).agg(
        *[F.sum(x).alias(x) for x in sums],
        (F.grouping(_CLASS) == 1).alias("any_class"),
        (F.grouping(_TIER) == 1).alias("any_tier"),
        (F.grouping(_BRAND) == 1).alias("any_brand"),
    )
    wanted = wanted_values(selections)
    small = wanted.count() <= SELECTION_BROADCAST_LIMIT
    side = F.broadcast(wanted) if small else wanted
    cond = [
        rolled["any_class"] == side["want_any_class"],
        rolled["any_tier"] == side["want_any_tier"],
        rolled["any_brand"] == side["want_any_brand"],
        rolled[_CLASS].eqNullSafe(side["want_class"]),
        rolled[_TIER].eqNullSafe(side["want_tier"]),
        rolled[_BRAND].eqNullSafe(side["want_brand"]),
        rolled["pct_floor"] >= side["pct_lo"],
        (rolled["pct_floor"] < side["pct_hi"])
        | ((rolled["pct_floor"] == side["pct_hi"]) & rolled["pct_whole"]),
    ]
    # Inner join (either side can be broadcast), then the per-selection sums
    # are attached to every selection, so empty selections get zero rows.
    per_selection = (
        rolled.join(side, cond, "inner")
        .groupBy(side["selection_id"])
        .agg(*[F.sum(rolled[x]).alias(x) for x in sums])
    )
    matched = selections.select("selection_id").join(per_selection, "selection_id", "left")
    return kpis_from_sums(matched, "selection_id")
