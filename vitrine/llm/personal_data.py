"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Plain forms are found as written. Disguised ones are found in a normalised copy
of the text, in which lookalike characters, spelled digits and "at"/"dot"
disguises are replaced. Every piece of the copy remembers where it came from,
so each finding is reported as a span of the original text.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_AT = re.compile("@")
_BEFORE_AT = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# a run of digits is always taken whole, so a match can only begin where one does
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Greek and Cyrillic letters that look like the ASCII ones below them, and dashes
_ALIKE = str.maketrans(
    "аеорсухіјѕԁһոАВЕКМНОРСТУХІЈЅοινρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−",
    "aeopcyxijsdhnABEKMHOPCTYXIJSoivpABEZHIKMNOPTYX------",
)


def _lookalikes() -> dict[int, str]:
    """Characters that stand for one of ASCII: letters and digits in other styles or scripts, and wide signs."""
    table = {code: chr(alike) for code, alike in _ALIKE.items()}
    for code in range(128, sys.maxunicode + 1):
        if (kind := unicodedata.category(chr(code))) == "Nd":
            table[code] = str(unicodedata.digit(chr(code)))
        elif kind in ("Lu", "Ll") or 0xFF00 < code < 0xFF5F:
            alike = unicodedata.normalize("NFKC", chr(code))
            if len(alike) == 1 and alike.isascii():
                table[code] = alike
    return table


_LOOKALIKES = _lookalikes()
_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "|".join(_DIGITS)
# "at" and "dot" as English, German, French, Spanish and Portuguese texts spell them
_AT_WORD, _DOT_WORD = "at|ät|arobase|arroba", "dot|punkt|point|punto|ponto"
# ends of host names that aren't words likely to follow "dot" by chance
_END = "com|org|net|edu|gov|info|io|co|eu|uk|de|fr|es|pt|br|ch|nl|ca|au|example|test|invalid"
_HOST = r"[A-Za-z0-9-]++"
_DISGUISE = re.compile(
    # at least four spelled digits in a row, told apart by spaces or hyphens
    rf"(?P<digits>\b(?:{_DIGIT})(?:[ -](?:{_DIGIT}|[0-9])){{3,}}+\b)"
    # bracketed at and dot, as a word or a sign
    rf"|(?P<at> ?[\[({{<] ?(?:{_AT_WORD}|@) ?[\])}}>] ?)|(?P<dot> ?[\[({{<] ?(?:{_DOT_WORD}|\.) ?[\])}}>] ?)"
    # name at host dot end, without brackets
    rf"|(?P<words>(?<=[A-Za-z0-9]) (?:{_AT_WORD}) (?={_HOST}(?:(?: (?:{_DOT_WORD}) |\.){_HOST})*? (?:{_DOT_WORD}) (?:{_END})\b))"
    rf"|(?P<dots>(?<=[A-Za-z0-9]) (?:{_DOT_WORD}) (?={_HOST} (?:{_DOT_WORD}|{_AT_WORD}) |(?:{_END})\b))",
    re.IGNORECASE,
)
_SIGNS = re.compile(rf" (?:{_DOT_WORD}) |[\[({{<] ?(?:{_AT_WORD}|{_DOT_WORD}|@|\.) ?[\])}}>]", re.IGNORECASE)
# what follows the first of the spelled digits
_MORE_DIGITS = re.compile(rf"(?:[ -](?:{_DIGIT}|[0-9])){{3}}", re.IGNORECASE)

Span = tuple[str, int, int]


def find_plain(text: str) -> list[Span]:
    """Kind, start and end of every plainly written finding, by kind, then by start.

    Matches of a kind are taken from the left and don't overlap. A match whose
    numbers don't hold is dropped whole.
    """
    found: list[Span] = []
    last = 0
    for at in _AT.finditer(text) if "@" in text else ():
        start = at.start()
        while start > last and text[start - 1] in _BEFORE_AT:
            start -= 1
        if start < at.start() and (domain := _DOMAIN.match(text, at.end())):
            last = domain.end()
            found.append(("email", start, last))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_at_most_255(part) for part in m.groups())]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 16 and _is_card(m.group())]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m.group()) <= 15]
    return found


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def _is_card(written: str) -> bool:
    digits = [ord(c) - 48 for c in reversed(written) if c not in " -"]
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def may_be_disguised(text: str) -> bool:
    """Whether a text may have anything that ``normalise`` replaces; a quick test that most texts fail.

    It holds for every text that ``normalise`` would change, and for some others.
    """
    return not text.isascii() and text.translate(_LOOKALIKES) != text or bool(_MORE_DIGITS.search(text) or _SIGNS.search(text))


def normalise(text: str) -> tuple[str, list[int], list[tuple[int, int]]]:
    """The text without disguises, where each of its pieces begins, and the part of the original it stands for.

    A piece is either a stretch of the same length as its original or one
    character that replaces a longer part.
    """
    plain = text.translate(_LOOKALIKES)
    parts: list[str] = []
    begins, origins, at, length = [], [], 0, 0

    def add(piece: str, start: int, stop: int) -> None:
        nonlocal length
        if piece:
            parts.append(piece)
            begins.append(length)
            origins.append((start, stop))
            length += len(piece)

    for m in _DISGUISE.finditer(plain):
        add(plain[at : m.start()], at, m.start())
        if m["digits"]:
            for word in re.finditer(r"[^ -]+", m.group()):
                start, stop = m.start() + word.start(), m.start() + word.end()
                add(_DIGITS.get(word.group().lower(), word.group()), start, stop)
        else:
            add("@" if m["at"] or m["words"] else ".", *m.span())
        at = m.end()
    add(plain[at:], at, len(plain))
    return "".join(parts), begins, origins


def find(text: str | None) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it is plainly written, of every finding.

    Ordered by kind, then by start; null and empty texts have none. A disguised
    finding that overlaps a plain one of any kind is left out.
    """
    plain = find_plain(text) if text else []
    found = [(*span, True) for span in plain]
    if text and may_be_disguised(text):
        copy, begins, origins = normalise(text)

        def origin(at: int) -> tuple[int, int]:
            k = bisect_right(begins, at) - 1
            start, stop = origins[k]
            width = (begins[k + 1] if k + 1 < len(begins) else len(copy)) - begins[k]
            return (start + at - begins[k], start + at - begins[k] + 1) if width == stop - start else (start, stop)

        taken = _merged(plain)
        for kind, first, end in find_plain(copy):
            start, stop = origin(first)[0], origin(end - 1)[1]
            # the last plain part that begins before this finding ends
            k = bisect_left(taken, (stop,)) - 1
            if k < 0 or taken[k][1] <= start:
                found.append((kind, start, stop, False))
        found.sort(key=lambda f: (KINDS.index(f[0]), f[1]))
    return found


def _merged(spans: list[Span]) -> list[tuple[int, int]]:
    """The parts of the text that the spans cover, in order and apart from each other."""
    parts: list[tuple[int, int]] = []
    for start, end in sorted((start, end) for _, start, end in spans):
        if parts and start <= parts[-1][1]:
            parts[-1] = (parts[-1][0], max(parts[-1][1], end))
        else:
            parts.append((start, end))
    return parts


def redact(text: str, spans: Iterable[tuple[str, int, int, bool]]) -> str:
    """The text with each finding replaced by its kind in brackets; of overlapping ones, the first names the part."""
    out, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data(text: Column) -> Column:
    """All findings in a text as an array of kind, start, end (code points, end exclusive) and plain."""

    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([find(t) for t in texts], dtype=object)

    return F.pandas_udf(spans, "array<struct<kind:string,start:int,end:int,plain:boolean>>")(text)


def without_personal_data(text: Column) -> Column:
    """The text with all findings replaced by their kind in brackets; null stays null."""

    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([t and redact(t, find(t)) for t in texts], dtype=object)

    return F.pandas_udf(redacted, "string")(text)
