"""Price parsing, discounts and savings.

Prices are whole currency units stored as ``bigint``. Discounts are kept as
whole basis points internally, so that rounding is exact rational rounding
(half away from zero) and sums of percents are exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_price(text: Column) -> Column:
    """Parse a price text such as ``R$ 1.426`` into a whole number.

    Every ``R$`` and every ``.`` is removed; what is left must be an optional
    sign and decimal digits, surrounded only by characters of code 32 or
    below. Anything else (placeholders, a decimal comma, a non-breaking space,
    words, another currency, NULL) gives NULL. ``try_cast`` keeps the
    NULL-on-failure behaviour under ANSI mode. The form is tested first,
    because a cast by itself ignores some further control characters.
    """
    digits = F.regexp_replace(text, r"R\$|\.", "")
    return F.when(digits.rlike(r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"), digits).try_cast("long")


def discount_bp(price: Column, original: Column) -> Column:
    """Discount ``(original - price) / original`` in whole basis points.

    Rounded half away from zero on the exact rational value. NULL when either
    price is NULL or the original is zero; negative when the sale price is
    higher. Decimal arithmetic keeps it exact for every 64-bit price.
    """
    price, original = price.cast("decimal(38,0)"), original.cast("decimal(38,0)")
    # (original - price) * sign(original), over |original|.
    numerator = F.when(original > 0, original - price).otherwise(price - original)
    twice = 2 * F.when(original != 0, F.abs(original))
    # Rounding half away from zero: the whole part of magnitude plus a half.
    halves = (F.abs(numerator) * 20000 + F.abs(original)).cast("decimal(38,0)")
    magnitude = ((halves - halves % twice) / twice).cast("decimal(38,0)")
    return F.when(numerator < 0, -magnitude).otherwise(magnitude)


def discount_ratio_from_bp(bp: Column) -> Column:
    """Discount ratio to four places: the nearest double to ``bp / 10000``."""
    return bp.cast("double") / 10000


def discount_pct_from_bp(bp: Column) -> Column:
    """Discount percent to two places: the nearest double to ``bp / 100``."""
    return bp.cast("double") / 100


def pct_to_bp(discount_pct: Column) -> Column:
    """Recover whole basis points from a stored two-place percent."""
    return F.round(discount_pct * 100).try_cast("long")


def saving(price: Column, original: Column) -> Column:
    """Absolute saving ``original - price``; NULL when either is NULL."""
    return F.try_subtract(original, price)
