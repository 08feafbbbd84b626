"""Dashboard filters over stored offers.

Each filter builds one predicate; ``filter_offers`` ANDs only the active
ones, so a switched-off filter adds nothing to the plan. On a Parquet scan
the predicates are pushed down to the reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine import rules
from vitrine.rules import Selection


def classes_predicate(classes: Sequence[str]) -> Column | None:
    """Class is one of ``classes`` (exact); an empty list filters nothing."""
    return F.col("product_class").isin(list(classes)) if classes else None


def tier_predicate(tier: str | None) -> Column | None:
    """Tier equals ``tier``; ``Todos`` or None filters nothing."""
    if tier is None or tier == rules.ALL_TIERS:
        return None
    return F.col("price_tier") == F.lit(tier)


def brand_predicate(brand: str | None) -> Column | None:
    """Brand equals ``brand`` exactly; ``Todas`` or None filters nothing.
    A NULL brand never equals a value."""
    if brand is None or brand == rules.ALL_BRANDS:
        return None
    return F.col("brand") == F.lit(brand)


def discount_predicate(lo: float = 0, hi: float = 100) -> Column:
    """Inclusive discount-percent range; NULL never passes and ``lo > hi``
    keeps nothing. Always applied by the dashboard."""
    return (F.col("discount_pct") >= F.lit(lo)) & (F.col("discount_pct") <= F.lit(hi))


def _apply(df: DataFrame, predicates: Sequence[Column | None]) -> DataFrame:
    active = [p for p in predicates if p is not None]
    if not active:
        return df
    cond = active[0]
    for p in active[1:]:
        cond = cond & p
    return df.where(cond)


def filter_classes(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    return _apply(df, [classes_predicate(classes)])


def filter_tier(df: DataFrame, tier: str | None) -> DataFrame:
    return _apply(df, [tier_predicate(tier)])


def filter_brand(df: DataFrame, brand: str | None) -> DataFrame:
    return _apply(df, [brand_predicate(brand)])


def filter_discount(df: DataFrame, lo: float = 0, hi: float = 100) -> DataFrame:
    return _apply(df, [discount_predicate(lo, hi)])


def filter_offers(df: DataFrame, selection: Selection = rules.DEFAULT_SELECTION) -> DataFrame:
    """All four dashboard filters combined with AND; rows unchanged."""
    return _apply(
        df,
        [
            classes_predicate(selection.classes),
            tier_predicate(selection.tier),
            brand_predicate(selection.brand),
            discount_predicate(selection.pct_lo, selection.pct_hi),
        ],
    )
