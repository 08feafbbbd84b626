"""The dashboard report for one filter selection, as named DataFrames or
stacked into one long table (``section``, ``item``, ``rank``, ``metric``,
``value``) for storage or transport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import rules
from vitrine.operators import dashboard, selections
from vitrine.rules import Selection
from vitrine.session import stored_once


def offer_report(
    history: DataFrame, selection: Selection = rules.DEFAULT_SELECTION
) -> dict[str, DataFrame]:
    """Facets over all history, then the figures of the selection. Brand
    charts appear only when no single brand is selected.

    History is read twice: once for counts of equal offers, which give all but
    the largest savings, and once for those."""
    counts = stored_once(selections.count_offers(history))
    chosen = history.sparkSession.createDataFrame(
        [(1, list(selection.classes), selection.tier or rules.ALL_TIERS, selection.brand or rules.ALL_BRANDS,
          float(selection.pct_lo), float(selection.pct_hi))],
        "selection_id long, classes array<string>, tier string, brand string, pct_lo double, pct_hi double",
    )
    figures = selections.selection_figures(history, counts, chosen)
    parts = {name: part.drop("selection_id") for name, part in figures.items()}
    if chosen.first()["brand"] != rules.ALL_BRANDS:
        del parts["brands_by_count"], parts["brands_by_total"], parts["price_box"]
    return {"facets": dashboard.facet_values(counts), **parts}


_BOX_METRICS = ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]


def _long(df: DataFrame, section: str, item, rank, metrics: list[str]) -> DataFrame:
    base = df.select(
        F.lit(section).alias("section"),
        (item if item is not None else F.lit(None)).cast("string").alias("item"),
        (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
        *[F.col(m).cast("double").alias(m) for m in metrics],
    )
    return base.unpivot(["section", "item", "rank"], metrics, "metric", "value")


def stack_report(parts: dict[str, DataFrame]) -> DataFrame:
    """One long table holding every part of the report."""
    pieces = [
        _long(
            parts["facets"], "facets", F.concat_ws("=", "facet", "value"), F.col("first_rank"),
            ["first_rank"],
        ),
        _long(parts["kpis"], "kpis", None, None, ["mean_price", "mean_discount", "offer_count"]),
        _long(parts["tier_share"], "tier_share", F.col("price_tier"), None, ["n", "share"]),
        _long(parts["top_savings"], "top_savings", F.col("product"), F.col("rank"), ["saving"]),
        _long(
            parts["top_savings_by_product"], "top_savings_by_product", F.col("product"),
            F.col("best_rank"), ["n", "mean_saving"],
        ),
        _long(parts["discount_box"], "discount_box", F.col("product_class"), None, _BOX_METRICS),
    ]
    if "brands_by_count" in parts:
        pieces.append(_long(parts["price_box"], "price_box", F.col("brand"), None, _BOX_METRICS))
        for name, metric in (("brands_by_count", "n"), ("brands_by_total", "total")):
            pieces.append(_long(parts[name], name, F.col("brand"), F.col("rank"), [metric]))
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return out
