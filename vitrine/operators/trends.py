"""Following offers over time: brand prices by month, changes from one batch
of a sale section to the next, claimed original prices that were raised, and a
catalogue of all products however their names were spelled.

A batch's stored rows are its latest processing; groups are reduced to one row
per batch or processing time before any window, so a product or brand holding
a large share of all offers never fills a task with its rows.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions import discount_bp, discount_pct_from_bp
from vitrine.operators.history import dedupe, latest_processing

# offers_<section>_<ddMMyyyy>, then _<number> for later runs of a day
_BATCH_ID = r"(?s)^offers_(.*)_[0-9]{8}(_[0-9]+)?$"
# characters with the Unicode property White_Space
_SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def brand_price_trend(history: DataFrame) -> DataFrame:
    """Per brand (exact text) and month of processing: offers, mean price and mean discount percent."""
    month = F.trunc("batch_ts", "month").alias("month")
    return history.where("brand is not null").groupBy("brand", month).agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.avg("price").alias("mean_price"),
        F.avg("discount_pct").alias("mean_discount"),
    )


def batch_order(history: DataFrame) -> DataFrame:
    """Every batch of a sale section with the one before it, by first processing time, then id."""
    batches = history.groupBy("batch_id").agg(F.min("batch_ts").alias("first_ts")).where(F.col("batch_id").rlike(_BATCH_ID))
    in_section = Window.partitionBy(F.regexp_extract("batch_id", _BATCH_ID, 1)).orderBy("first_ts", "batch_id")
    return batches.select("batch_id", F.lag("batch_id").over(in_section).alias("previous_batch_id"))


def offer_changes(history: DataFrame) -> DataFrame:
    """What became of each offer (product and brand, exact text) from a batch to the next of its section.

    Its price is the lowest in a batch. ``change`` is ``new``, ``gone``,
    ``unpriced`` (no price in one of the two), ``cheaper``, ``dearer`` or
    ``same``. A section's first batch has nothing to compare with."""
    pairs = batch_order(history).where("previous_batch_id is not null")
    offers = latest_processing(history).groupBy("batch_id", "product", "brand").agg(F.min("price").alias("price"))
    # each offer counts for its own batch and for the one that follows
    sides = pairs.select(
        F.explode(F.array(F.struct("batch_id", F.lit(True).alias("later")), F.struct(F.col("previous_batch_id").alias("batch_id"), F.lit(False).alias("later")))).alias("side"),
        F.col("batch_id").alias("into"), "previous_batch_id",
    ).select("side.*", "into", "previous_batch_id")
    later = F.col("later")
    both = offers.join(sides, "batch_id").groupBy("into", "previous_batch_id", "product", "brand").agg(
        F.max(F.when(later, F.col("price"))).alias("price"),
        F.max(F.when(~later, F.col("price"))).alias("previous_price"),
        F.bool_or(later).alias("now"),
        F.bool_or(~later).alias("before"),
    )
    price, previous = F.col("price"), F.col("previous_price")
    change = (
        F.when(~F.col("before"), "new").when(~F.col("now"), "gone").when(price.isNull() | previous.isNull(), "unpriced")
        .when(price < previous, "cheaper").when(price > previous, "dearer").otherwise("same")
    )
    return both.select(F.col("into").alias("batch_id"), "previous_batch_id", "product", "brand", "price", "previous_price", change.alias("change"))


def check_claimed_discounts(history: DataFrame) -> DataFrame:
    """Each stored offer with the original prices that earlier batches claimed for the same product and brand.

    ``raised`` tells whether the original price now exceeds the lowest earlier
    claim, and ``real_discount_pct`` is the discount from the lower of the two."""
    offers = dedupe(history)
    same = ["product", "brand", "batch_ts"]
    claim = F.when(F.col("original_price") > 0, F.col("original_price"))
    times = offers.where("product is not null and brand is not null").groupBy(*same).agg(F.count(claim).alias("n"), F.min(claim).alias("low"))
    earlier = Window.partitionBy("product", "brand").orderBy("batch_ts").rowsBetween(Window.unboundedPreceding, -1)
    claims = times.select(*same, F.sum("n").over(earlier).alias("n_claims"), F.min("low").over(earlier).alias("lowest_claim"))
    lower = F.when(F.col("lowest_claim").isNotNull() & F.col("original_price").isNotNull(), F.least("original_price", "lowest_claim"))
    return offers.join(claims, same, "left").select(
        "batch_id", "pos", "product", "brand", "price", "original_price", "discount_pct",
        F.coalesce("n_claims", F.lit(0)).alias("n_claims"),
        "lowest_claim",
        (F.col("original_price") > F.col("lowest_claim")).alias("raised"),
        discount_pct_from_bp(discount_bp(F.col("price"), lower)).alias("real_discount_pct"),
    )


def plain_spelling(text: Column) -> Column:
    """Text without accents and in lower case, with every run of white space as one space and none at the ends."""

    def plain(texts: pd.Series) -> pd.Series:
        def one(text: str) -> str:
            letters = "".join(c for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")
            return _SPACES.sub(" ", letters.lower()).strip(" ")

        return texts.map(one)

    return F.pandas_udf(plain, "string")(text)


def product_catalog(history: DataFrame) -> DataFrame:
    """One row per product and brand, spelling aside: the commonest spelling, when it was seen, and its prices."""
    known = dedupe(history).where("product is not null and brand is not null")
    seen = known.groupBy("product", "brand", "batch_id", "batch_ts").agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("low"), F.max("price").alias("high")
    )
    spelled = seen.withColumns({"product_key": plain_spelling(F.col("product")), "brand_key": plain_spelling(F.col("brand"))})
    keys = ["product_key", "brand_key"]
    names = spelled.groupBy(*keys, "product", "brand").agg(F.sum("n").alias("n")).groupBy(*keys).agg(
        F.min(F.struct(-F.col("n"), "product", "brand")).alias("name"), F.count(F.lit(1)).alias("n_spellings")
    )
    batches = spelled.groupBy(*keys, "batch_id", "batch_ts").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    prices = batches.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.min("batch_ts").alias("first_seen"),
        F.max("batch_ts").alias("last_seen"),
        F.min("low").alias("lowest_price"),
        F.max("high").alias("highest_price"),
        # of the latest batches the lowest price: the greatest when its sign is turned, with NULL below all
        (-F.max(F.struct("batch_ts", (-F.col("low")).alias("turned")))["turned"]).alias("last_price"),
    )
    return names.join(prices, keys).select("name.product", "name.brand", "n_spellings", *prices.columns[2:])
