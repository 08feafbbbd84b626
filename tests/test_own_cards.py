"""Offers with another card's values, against a parser that walks the list items."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from tests import pages_oracle as po
from tests.helpers import normalise, spark_rows
from vitrine import schema
from vitrine.operators import own_cards
from vitrine.plans import captures

REST = ("brands", "prices", "originals")


class _Items(po._Cards):
    """Keeps, for each product, the first fields of the innermost item around it."""

    def __init__(self):
        super().__init__()
        self.open: list[dict] = []
        self.around: list[dict | None] = []

    def handle_starttag(self, tag, attrs):
        super().handle_starttag(tag, attrs)
        if tag == "li":
            self.open.append({})

    def handle_endtag(self, tag):
        name = self.current if tag == "p" else None
        super().handle_endtag(tag)
        if name == "products":
            self.around.append(self.open[-1] if self.open else None)
        elif name:
            for item in self.open:
                item.setdefault(name, self.fields[name][-1])
        if tag == "li" and self.open:
            self.open.pop()


def shifted(key, html: str) -> list[tuple]:
    parser = _Items()
    parser.feed(html)
    parser.close()
    out = []
    for row, item in zip(po.aligned_rows(key, parser.fields), parser.around, strict=True):
        if item is not None:
            own = tuple(item.get(name, po.PLACEHOLDERS[name]) for name in REST)
            if own != row[5:8]:
                out.append((*row[:5], *own, *row[5:8]))
    return out


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_stored_pages(spark, request, which):
    folder = request.getfixturevalue(which)
    pages = pq.read_table(f"{folder}/offer_pages.parquet").to_pylist()
    fields = {(r["run_id"], r["page_no"], r["capture_seq"]): r["html"] for r in pages}
    kept = po.kept_captures([(*k, len(po.fields_of(h)["products"])) for k, h in fields.items()])
    want = normalise(r for k in kept for r in shifted(k, fields[k]))
    assert spark_rows(captures.repair_shifted_offers(spark, folder)) == want


def _p(component: str, text: str) -> str:
    return f'<p class="x" data-component="{component}">{text}</p>'


NAME, BRAND, PRICE, ORIGINAL = "ProductCardDescription", "ProductCardBrandName", "PriceFinal", "PriceOriginal"
WHOLE = _p(BRAND, "B &amp; C") + _p(NAME, "Blazer") + _p(PRICE, "R$ 1") + _p(ORIGINAL, "R$ 2")

# markup made up for the test
PAGES = [
    f"<ul><li>{WHOLE}</li><li>{WHOLE}</li></ul>",
    f"<ul><li>{_p(NAME, 'no brand')}{_p(PRICE, 'R$ 3')}</li><li>{WHOLE}</li></ul>",
    f"</li>{_p(NAME, 'outside')}<li>{WHOLE}</li>{_p(NAME, 'outside again')}{_p(BRAND, 'nobody')}",
    f"<LI>{_p(NAME, 'outer')}<ul><li >{_p(NAME, 'inner')}{_p(BRAND, 'first')}</li></ul>{_p(BRAND, 'second')}{_p(PRICE, '')}</LI><li>{WHOLE}",
    f"<li><img alt='<li>'><!-- </li> -->{_p(NAME, 'never closed')}<link><li>{_p(NAME, 'deeper')}{_p(PRICE, '<b>R$</b>&nbsp;4')}",
    "",
]


def test_nested_stray_and_open_items(spark):
    rows = [(run, 1, 1, dt.datetime(2024, 1, 1), "u", html) for run, html in enumerate(PAGES)]
    got = own_cards.repair_shifted_offers(spark.createDataFrame(rows, schema.PAGES))
    want = normalise(r for run, html in enumerate(PAGES) for r in shifted((run, 1, 1), html))
    assert spark_rows(got) == want
    assert {r[0] for r in want} == {1, 2, 3, 4}
    assert own_cards.repair_shifted_offers(spark.createDataFrame([], schema.PAGES)).isEmpty()


def test_offers_are_never_sorted(spark, tables_dir):
    """What a task holds doesn't grow with the number of captures."""
    repaired = captures.repair_shifted_offers(spark, tables_dir)
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Window" not in plan
