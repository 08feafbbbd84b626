"""Card field extraction from stored listing-page markup.

A listing card is an element holding ``<p>`` elements whose
``data-component`` attribute names the field. Extraction works on the stored
markup with Spark's regular-expression functions, so it runs on the JVM next
to the data. One left-to-right pass first reduces the markup, reading it as an
HTML tokenizer would: scripts, styles and comments go, and every tag keeps only
its name and ``data-component``, so that look-alike elements inside any of them
don't count.
"""

from __future__ import annotations

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine import rules

# Scripts, styles and comments: whichever starts first is consumed whole, to
# the end of the markup when it is never closed.
_NON_CONTENT = (
    r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))"
    r"|<script(?=[\s/>]).*?(?:</script\s*>|\z)"
    r"|<style(?=[\s/>]).*?(?:</style\s*>|\z)"
)

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+"
_TAG = rf"</?+[a-zA-Z][^\s/>]*+(?:{_ATTRIBUTE})*+[\s/]*+>"
# A tag's name, its first data-component attribute and its end, around all else.
_COMPONENT = r"(?:[\s/]*+data-component(?=[\s/>=]))"
_TAG_PARTS = (
    rf"(</?+[a-z][^\s/>]*+)(?:(?!{_COMPONENT}){_ATTRIBUTE})*+"
    rf"(?:[\s/]*+(data-component\s*+=\s*+{_VALUE}))?+(?:{_ATTRIBUTE})*+[\s/]*+(>)"
)

# A paragraph without an end tag ends where one of these elements starts or ends.
_PARAGRAPH_ENDS = (
    "address|article|aside|blockquote|body|dd|details|dialog|div|dl|dt|fieldset|figcaption|figure"
    "|footer|form|h[1-6]|header|hgroup|hr|html|li|main|menu|nav|ol|p|pre|search|section|table"
    "|tbody|td|tfoot|th|thead|tr|ul"
)
_CONTENT = rf"(?:[^<]++|(?!</?(?i:{_PARAGRAPH_ENDS})[\s/>])(?:{_TAG}|<))*+"

_REFERENCE = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[a-zA-Z][a-zA-Z0-9]*);?"


def field_pattern(component: str) -> str:
    """Regex capturing the inner markup of each ``<p>`` element whose
    ``data-component`` attribute is exactly ``component``, in markup that
    ``plain_markup`` has reduced."""
    name = re.escape(component)
    value = rf"""(?:"{name}"|'{name}'|{name}(?=>))"""
    return rf"<[pP] (?i:data-component)\s*+=\s*+{value}>({_CONTENT})"


def card_parts(content: Column, components: dict[str, str]) -> Column:
    """The field elements of a capture and the starts and ends of its list
    items, in document order, as ``part`` and ``text``.

    ``components`` names the fields' ``data-component`` values. ``part`` is the
    field's name, ``open`` or ``close``; ``content`` is markup reduced by
    ``plain_markup``."""
    item = rf"</?+[lL][iI] (?:(?i:data-component)\s*+=\s*+{_VALUE})?+>"
    found = F.regexp_extract_all(content, F.lit("|".join([item, *map(field_pattern, components.values())])), 0)

    def part(piece: Column) -> Column:
        name = F.when(piece.startswith("</"), F.lit("close"))
        for field, component in components.items():
            name = name.when(piece.rlike(f"^{field_pattern(component)}"), F.lit(field))
        return F.struct(name.otherwise("open").alias("part"), element_text(piece).alias("text"))

    return F.transform(found, part)


def plain_markup(html: Column) -> Column:
    """Markup without scripts, styles and comments, and with every tag reduced
    to its name and its ``data-component`` attribute."""
    return F.regexp_replace(html, f"{_NON_CONTENT}|{_TAG_PARTS}", "$1 $2$3")


def _char_of(code_point: Column) -> Column:
    """The character of a code point; U+FFFD for NULL, zero, surrogates and
    values beyond Unicode, as HTML parsers do."""
    valid = (
        (code_point > 0)
        & (code_point <= 0x10FFFF)
        & ~code_point.between(0xD800, 0xDFFF)
    )
    return F.when(
        valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    ).otherwise("\ufffd")


def _decode_reference(piece: Column) -> Column:
    """The character that a reference stands for; other text unchanged."""
    digits = F.regexp_extract(piece, "^&#[xX]?0*([0-9a-fA-F]*)", 1)
    # eight digits hold every code point and never overflow
    hexadecimal = F.when(F.length(digits) <= 8, F.conv(digits, 16, 10).try_cast("int"))
    names = F.from_json(F.lit(json.dumps(html5)), "map<string,string>")
    return (
        F.when(piece.rlike("^&#[xX]"), _char_of(hexadecimal))
        .when(piece.startswith("&#"), _char_of(digits.try_cast("int")))
        .when(piece.startswith("&"), F.coalesce(F.try_element_at(names, F.substring(piece, 2, 64)), piece))
        .otherwise(piece)
    )


def decode_entities(text: Column) -> Column:
    """Decode numeric and named character references, each once: ``&amp;lt;``
    becomes the text ``&lt;``. Unknown names stay as written."""
    pieces = F.regexp_extract_all(text, F.lit(rf"{_REFERENCE}|[^&]+|&"), 0)
    decoded = F.array_join(F.transform(pieces, _decode_reference), "")
    return F.when(text.contains("&"), decoded).otherwise(text)


def element_text(inner: Column) -> Column:
    """Visible text of an element's inner markup: inner tags removed,
    character references decoded, non-breaking spaces made spaces, runs of
    whitespace collapsed to one space and the ends trimmed. Empty markup
    gives an empty string."""
    no_tags = F.regexp_replace(inner, rf"{_TAG}|<[!?/][^>]*+>", "")
    decoded = decode_entities(no_tags)
    spaced = F.replace(decoded, F.lit("\u00a0"), F.lit(" "))
    return F.trim(F.regexp_replace(spaced, r"\s+", " "))


def card_field_texts(content: Column, component: str) -> Column:
    """Array of the texts of every ``component`` field element in document
    order; ``content`` is markup reduced by ``plain_markup``."""
    items = F.regexp_extract_all(content, F.lit(field_pattern(component)), 1)
    return F.transform(items, element_text)


def card_fields(content: Column) -> dict[str, Column]:
    """The four field lists of a capture, keyed products, brands, prices and
    originals; ``content`` is markup reduced by ``plain_markup``."""
    return {
        name: card_field_texts(content, component)
        for name, component in rules.CARD_FIELD_COMPONENTS.items()
    }
