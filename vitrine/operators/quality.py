"""Checks on landed raw offers: per-delivery quality counts and the
quarantine of price texts that are present but do not parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine import rules, schema
from vitrine.operators.enrich import DELIVERY_KEYS, parse_prices
from vitrine.operators.parallelism import spread

_RAW_COLUMNS = [f.name for f in schema.LANDED.fields]


def _bad_text(text: str, value: str, placeholder: str):
    """Text that is not the placeholder (NULL included) yet gives no value."""
    return (F.col(text).isNull() | (F.col(text) != placeholder)) & F.col(value).isNull()


def raw_batch_quality(raw: DataFrame, late_after_hours: int = rules.LATE_AFTER_HOURS) -> DataFrame:
    """One row per delivery with counts of placeholders, missing and
    unparseable fields, zero originals, repeated lines and a lateness flag.

    Repeated lines are counted by first grouping identical rows (partial
    aggregation collapses copies before the shuffle), then summing per
    delivery, so no delivery's rows are ever gathered in one place.
    """
    parsed = parse_prices(spread(raw))
    flags = {
        "n_price_placeholder": F.col("price_text") == rules.PRICE_PLACEHOLDER,
        "n_price_bad": _bad_text("price_text", "price", rules.PRICE_PLACEHOLDER),
        "n_original_placeholder": F.col("original_price_text") == rules.ORIGINAL_PLACEHOLDER,
        "n_original_bad": _bad_text(
            "original_price_text", "original_price", rules.ORIGINAL_PLACEHOLDER
        ),
        "n_original_zero": F.col("original_price") == 0,
        "n_brand_missing": F.col("brand").isNull() | (F.col("brand") == rules.BRAND_PLACEHOLDER),
        "n_product_missing": F.col("product").isNull()
        | (F.trim(F.col("product")) == "")
        | (F.col("product") == rules.PRODUCT_PLACEHOLDER),
    }
    distinct_rows = parsed.groupBy(*_RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.max(F.coalesce(cond, F.lit(False)).cast("int")).alias(name) for name, cond in flags.items()],
    )
    per_delivery = distinct_rows.groupBy(*DELIVERY_KEYS).agg(
        F.sum("_copies").alias("n_rows"),
        *[F.sum(F.col(name) * F.col("_copies")).alias(name) for name in flags],
        (F.sum("_copies") - F.count(F.lit(1))).alias("n_repeated"),
        F.max("batch_ts").alias("_batch_ts"),
    )
    allowed = F.make_dt_interval(F.lit(0), F.lit(late_after_hours))
    late = F.col("landed_at") > F.col("_batch_ts") + allowed
    return per_delivery.select(
        *DELIVERY_KEYS,
        *[F.col(c).cast("long").alias(c) for c in ["n_rows", *flags, "n_repeated"]],
        late.alias("late"),
    )


def quarantine_reason(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` ('price', 'original', 'both' or NULL) for rows whose
    price texts are present, not placeholders, and do not parse."""
    bad_price = (
        F.col("price_text").isNotNull()
        & (F.col("price_text") != rules.PRICE_PLACEHOLDER)
        & F.col("price").isNull()
    )
    bad_original = (
        F.col("original_price_text").isNotNull()
        & (F.col("original_price_text") != rules.ORIGINAL_PLACEHOLDER)
        & F.col("original_price").isNull()
    )
    reason = (
        F.when(bad_price & bad_original, "both")
        .when(bad_price, "price")
        .when(bad_original, "original")
    )
    return parsed.withColumn("reason", reason)


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with ``reason``, the other rows unchanged)."""
    marked = quarantine_reason(parse_prices(raw))
    bad = marked.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")
    good = marked.where(F.col("reason").isNull()).select(*raw.columns)
    return bad, good
