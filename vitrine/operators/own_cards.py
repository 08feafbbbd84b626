"""Offers that show another card's values, and the values of their own card.

Extraction pairs the fields of a capture by position, so one card without a
brand or price shifts those of all later cards. Here every field is found
inside the list item that holds the product instead.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine import rules
from vitrine.functions.html import card_parts, plain_markup
from vitrine.operators.captures import CAPTURE_KEYS, FIELD_LISTS, align_card_fields, stable_capture_keys
from vitrine.operators.joins import join_per_key
from vitrine.operators.parallelism import spread
from vitrine.session import stored_once

# output column and placeholder of each field that a card may lack
_VALUES = {
    "brands": ("brand", rules.BRAND_PLACEHOLDER),
    "prices": ("price_text", rules.PRICE_PLACEHOLDER),
    "originals": ("original_price_text", rules.ORIGINAL_PLACEHOLDER),
}


# one character for each kind of part
_LETTERS = {"open": "<", "close": ">", "products": "p", "brands": "0", "prices": "1", "originals": "2"}


def own_parts(parts: str) -> list[list[int | None] | None]:
    """For every product of a capture, where the innermost list item around it
    has its first brand, price and original price; None outside any item.

    ``parts`` has a letter for each part. Fields of nested items count for the
    outer ones too. An end without a start closes nothing."""
    around, items = [], []
    for at, part in enumerate(parts):
        if part == "<":
            items.append([None] * len(_VALUES))
        elif part == ">":
            if items:
                items.pop()
        elif part == "p":
            around.append(items[-1] if items else None)
        else:
            # an item that has the field already lies in items that have it too
            for item in reversed(items):
                if item[int(part)] is not None:
                    break
                item[int(part)] = at
    return around


def own_card_values(parts: Column) -> Column:
    """Brand and prices of every product from the innermost list item around it.

    ``parts`` is the array of ``card_parts``. A field's first element inside the
    item counts, nested items included; a field that the item lacks gets its
    placeholder. A product outside any item has null instead. A capture is
    worked on as one row, so nothing is sorted or shuffled."""
    letter_of = F.create_map(*[F.lit(x) for pair in _LETTERS.items() for x in pair])
    letters = F.transform(parts, lambda p: F.element_at(letter_of, p["part"]))

    def places(captures: pd.Series) -> pd.Series:
        return captures.map(own_parts)

    def values(places: Column) -> Column:
        own = [
            F.coalesce(F.get(parts, places[k])["text"], F.lit(placeholder)).alias(column)
            for k, (column, placeholder) in enumerate(_VALUES.values())
        ]
        return F.when(places.isNotNull(), F.struct(*own))

    return F.transform(F.pandas_udf(places, "array<array<int>>")(F.array_join(letters, "")), values)


def repair_shifted_offers(pages: DataFrame) -> DataFrame:
    """Offers of kept captures whose extracted brand or prices aren't those of
    their own card: the card's values, and as ``extracted_*`` those extracted."""
    parts = spread(pages).select(*CAPTURE_KEYS, plain_markup(F.col("html")).alias("content"))
    parts = stored_once(parts.select(*CAPTURE_KEYS, card_parts(F.col("content"), rules.CARD_FIELD_COMPONENTS).alias("parts")))
    counts = parts.select(*CAPTURE_KEYS, F.expr("size(filter(parts, p -> p.part = 'products'))").alias("n_cards"))
    kept = join_per_key(parts, stable_capture_keys(counts), CAPTURE_KEYS, "left_semi")
    fields = [F.expr(f"transform(filter(parts, p -> p.part = '{name}'), p -> p.text)").alias(name) for name in FIELD_LISTS]
    lists = kept.select(*CAPTURE_KEYS, *fields, own_card_values(F.col("parts")).alias("own"))
    columns = [column for column, _ in _VALUES.values()]
    extracted = align_card_fields(lists, "own").withColumnsRenamed({c: f"extracted_{c}" for c in columns})
    both = extracted.withColumn("own", F.get("own", F.col("card_no") - 1)).where("own is not null").select("*", "own.*")
    differs = " or ".join(f"{c} != extracted_{c}" for c in columns)
    return both.where(differs).select(*CAPTURE_KEYS, "card_no", "product", *columns, *[f"extracted_{c}" for c in columns])
