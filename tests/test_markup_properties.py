"""Card extraction on generated listing markup, compared with Python's own
HTML tokenizer. All generated names, brands and prices are made up."""

from __future__ import annotations

import datetime as dt
import html

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import pages_oracle as po
from vitrine import schema
from vitrine.operators import captures

TS = dt.datetime(2024, 1, 2, 3, 4, 5)
COMPONENTS = ["ProductCardDescription", "ProductCardBrandName", "PriceOriginal", "PriceFinal"]

texts = st.lists(
    st.sampled_from(list("abcXYZ éÇ®&<>\"'\n\t") + ["\u00a0", "🧥", "R$ ", "1.234"]),
    max_size=12,
).map("".join)


@st.composite
def element(draw, component):
    quote = draw(st.sampled_from(['"', "'"]))
    attr = f"data-component={quote}{component}{quote}"
    extra = draw(st.sampled_from(["", ' class="c"', " id='x'"]))
    attrs = draw(st.sampled_from([f"{attr}{extra}", f"{extra.strip()} {attr}".strip()]))
    text = html.escape(draw(texts), quote=draw(st.booleans()))
    inner = draw(st.sampled_from(["{t}", "<b>{t}</b>", "<span>{t}</span>", "\n  {t}\n"])).format(t=text)
    return f"<p {attrs}>{inner}</p>"


@st.composite
def page(draw):
    cards = []
    for _ in range(draw(st.integers(0, 6))):
        present = [c for c in COMPONENTS if draw(st.booleans()) or c == "ProductCardDescription"]
        cards.append("<li>" + "".join([draw(element(c)) for c in present]) + "</li>")
    decoy = draw(st.sampled_from([
        "",
        '<script>var s = "<p data-component=\\"PriceFinal\\">R$ 1</p>";</script>',
        '<!-- <p data-component="ProductCardBrandName">old</p> -->',
        '<style>p[data-component="PriceFinal"]{color:red}</style>',
    ]))
    return f"<html><body>{decoy}<ul>{''.join(cards)}</ul></body></html>"


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(page(), min_size=1, max_size=6))
def test_extraction_matches_html_tokenizer(spark, pages):
    rows = [(1, 1, i + 1, TS, "https://example.com/", markup) for i, markup in enumerate(pages)]
    got = {
        r["capture_seq"]: r
        for r in captures.card_field_lists(spark.createDataFrame(rows, schema.PAGES)).collect()
    }
    for i, markup in enumerate(pages):
        want = po.fields_of(markup)
        row = got[i + 1]
        for name in ("products", "brands", "prices", "originals"):
            assert list(row[name]) == want[name], (name, markup)


NAME = "ProductCardDescription"


@pytest.mark.parametrize(
    ("markup", "products"),
    [
        ('<p data-component="productcarddescription">a</p>', []),
        (f"<p title=\" data-component='{NAME}'\">a</p>", []),
        (f'<p data-component="{NAME}">cal&ccedil;a &eacute; 5&euro; AT&T &nosuch;</p>', ["calça é 5€ AT&T &nosuch;"]),
        (f'<p data-component="{NAME}">&#38;lt; &amp;lt; &#0; &#x1F9E5; &#99999999999;</p>', ["&lt; &lt; \ufffd 🧥 \ufffd"]),
        (f'<p title="a>b" data-component="{NAME}" alt="a>b">x<b title="c>d">y</b></p>', ["xy"]),
        (f'<li><p data-component="{NAME}">one<p data-component="{NAME}">two</li><li><p data-component={NAME}>three', ["one", "two", "three"]),
        (f'<p data-component="{NAME}">kept</p><!-- <p data-component="{NAME}">hidden</p>', ["kept"]),
        (None, None),
    ],
)
def test_loose_markup(spark, markup, products):
    page = spark.createDataFrame([(1, 1, 1, TS, "https://example.com/", markup)], schema.PAGES)
    assert captures.card_field_lists(page).first()["products"] == products
    if products is not None:
        assert captures.cards_per_capture(page).first()["n_cards"] == len(products)


def test_cards_quoted_inside_attributes_scripts_and_comments_do_not_count(spark):
    """All markup here is made up for the test."""
    card = '<p data-component="PriceFinal">R$ 1</p><p data-component="ProductCardDescription">Fake</p>'
    markup = (
        f"<ul><li><img alt='{card}' src=x><!-- {card} --><script>let a = '{card}'</script>"
        f"<p title='a > b {card}' data-component='ProductCardDescription' class=\"<p>\">Coat <b title='</p>'>red</b></p>"
        f"<P class=x data-component=PriceFinal>R$ 2</P></li></ul>"
    )
    page = spark.createDataFrame([(1, 1, 1, TS, "u", markup)], schema.PAGES)
    row = captures.card_field_lists(page).first()
    assert (row["products"], row["prices"]) == (["Coat red"], ["R$ 2"])
    assert captures.cards_per_capture(page).first()["n_cards"] == 1
