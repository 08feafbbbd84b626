"""Column rules: each function maps Columns to a Column using built-in
Spark expressions only, so they run inside whole-stage code generation."""
from vitrine.functions.html import card_field_texts, element_text, plain_markup
from vitrine.functions.prices import (
    discount_bp,
    discount_pct_from_bp,
    discount_ratio_from_bp,
    parse_price,
    pct_to_bp,
    saving,
)

__all__ = [
    "card_field_texts",
    "discount_bp",
    "discount_pct_from_bp",
    "discount_ratio_from_bp",
    "element_text",
    "parse_price",
    "pct_to_bp",
    "saving",
    "plain_markup",
]
