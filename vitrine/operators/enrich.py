"""Enrichment of raw offers: parsed prices, discounts, tier, class and the
comparison with the mean price of the offer's delivery.

A delivery is one landed file of a batch, keyed ``(batch_id, landed_at)``.
The mean belongs to the delivery: it is aggregated per delivery (partial
aggregation before the shuffle, so a delivery holding a large share of all
rows costs no single task more than its partial sums) and joined back with
a size-checked broadcast (``operators.joins.join_per_key``), so the offer
rows themselves are never shuffled by delivery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine import rules, schema
from vitrine.functions import (
    classify_product,
    clean_product,
    discount_bp,
    discount_pct_from_bp,
    discount_ratio_from_bp,
    parse_price,
    price_tier,
)
from vitrine.operators.joins import join_per_key
from vitrine.operators.parallelism import spread

DELIVERY_KEYS = ("batch_id", "landed_at")


def parse_prices(raw: DataFrame) -> DataFrame:
    """Add ``price`` and ``original_price`` parsed from their texts."""
    return raw.withColumns(
        {
            "price": parse_price(F.col("price_text")),
            "original_price": parse_price(F.col("original_price_text")),
        }
    )


def with_discounts(df: DataFrame) -> DataFrame:
    """Add ``discount`` (4 places) and ``discount_pct`` (2 places) from the
    parsed prices, both from one exact basis-point value."""
    bp = discount_bp(F.col("price"), F.col("original_price"))
    return df.withColumn("_bp", bp).withColumns(
        {
            "discount": discount_ratio_from_bp(F.col("_bp")),
            "discount_pct": discount_pct_from_bp(F.col("_bp")),
        }
    ).drop("_bp")


def batch_mean_price(parsed: DataFrame, keys: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Per delivery: rows, non-null prices, their exact sum (a wide decimal,
    which cannot overflow) and unrounded mean."""
    return parsed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("price").alias("n_priced"),
        F.sum(F.col("price").cast("decimal(38,0)")).alias("price_sum"),
        F.avg("price").alias("mean_price"),
    )


def flag_with_means(
    labelled: DataFrame, means: DataFrame, keys: Sequence[str] = DELIVERY_KEYS, how: str = "left"
) -> DataFrame:
    """Add ``vs_mean`` from per-delivery sums (``n_priced``, ``price_sum``).

    The comparison is exact (``price * n_priced > price_sum`` in decimal), so
    a price equal to the mean is never flagged by a rounding error. The
    per-delivery table is joined with a size-checked broadcast.
    """
    sums = means.select(*keys, "n_priced", "price_sum")
    joined = join_per_key(labelled, sums, list(keys), how)
    above = F.col("price").cast("decimal(38,0)") * F.col("n_priced") > F.col("price_sum")
    flag = F.when(above, rules.ABOVE_MEAN).otherwise(rules.NOT_ABOVE_MEAN)
    return joined.withColumn("vs_mean", flag).drop("n_priced", "price_sum")


def flag_above_batch_mean(parsed: DataFrame, keys: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Add ``vs_mean``: ``Alta`` when the price exceeds its delivery's mean."""
    return flag_with_means(parsed, batch_mean_price(parsed, keys), keys)


def label_offers(raw: DataFrame) -> DataFrame:
    """Row-local enrichment: trimmed product, parsed prices, discounts, tier
    and class. Needs no shuffle."""
    parsed = parse_prices(spread(raw).withColumn("product", clean_product(F.col("product"))))
    return with_discounts(parsed).withColumns(
        {
            "price_tier": price_tier(F.col("price")),
            "product_class": classify_product(F.col("product")),
        }
    )


def _history_order(flagged: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    extra = [
        c for c in raw_columns
        if c not in schema.HISTORY_COLUMNS and c not in ("price_text", "original_price_text")
    ]
    return flagged.select(*schema.HISTORY_COLUMNS, *extra)


def enrich_offers(raw: DataFrame, keys: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Raw offers to enriched offers, one output row per input row.

    Output: the ``offer_history`` columns, plus every extra input column
    (such as ``landed_at``) kept after them.
    """
    # The per-delivery sums need only the parsed sale price, read straight
    # from the scan; the full row-local labelling runs on the spread rows.
    means = batch_mean_price(parse_prices(raw), keys)
    return enrich_with_means(raw, means, keys)


def enrich_with_means(
    raw: DataFrame, means: DataFrame, keys: Sequence[str] = DELIVERY_KEYS
) -> DataFrame:
    """Enrich ``raw`` using per-delivery sums computed elsewhere (for example
    over whole deliveries when ``raw`` holds only some of their rows)."""
    return _history_order(flag_with_means(label_offers(raw), means, keys), raw.columns)


def enrich_latest_deliveries(raw: DataFrame, keys: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Enrich only the latest delivery of every batch, in one pass.

    Per-delivery sums are aggregated once; a window over each batch's
    deliveries (one row per delivery, never per offer) keeps the latest, and
    a single size-checked join both selects that delivery's rows and
    attaches its sums. Equal to ``enrich_offers`` over the rows of each
    batch's latest delivery.
    """
    batch, time = keys
    labelled = label_offers(raw)
    per_delivery = batch_mean_price(parse_prices(raw), keys)
    latest = per_delivery.withColumn(
        "_latest", F.max(time).over(Window.partitionBy(batch))
    ).where(F.col(time) == F.col("_latest"))
    flagged = flag_with_means(labelled, latest, keys, "inner")
    return _history_order(flagged, raw.columns)
