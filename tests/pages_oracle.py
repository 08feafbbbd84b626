"""A brute-force extractor built on Python's own HTML tokenizer, used to
check the Spark extraction of card fields from stored pages."""

from __future__ import annotations

import re
from html.parser import HTMLParser

COMPONENTS = {
    "ProductCardDescription": "products",
    "ProductCardBrandName": "brands",
    "PriceFinal": "prices",
    "PriceOriginal": "originals",
}
PLACEHOLDERS = {
    "brands": "Marca não encontrada",
    "prices": "Preço indisponível",
    "originals": "Original não disponível",
}
_WS = re.compile(r"[ \t\n\r\f\v]+")


class _Cards(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.fields = {name: [] for name in COMPONENTS.values()}
        self.current = None
        self.buf: list[str] = []

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            comp = dict(attrs).get("data-component")
            if comp in COMPONENTS:
                self.current = COMPONENTS[comp]
                self.buf = []

    def handle_endtag(self, tag):
        if tag == "p" and self.current:
            text = "".join(self.buf).replace("\xa0", " ")
            self.fields[self.current].append(_WS.sub(" ", text).strip(" "))
            self.current = None

    def handle_data(self, data):
        if self.current:
            self.buf.append(data)


def fields_of(html: str) -> dict[str, list[str]]:
    parser = _Cards()
    parser.feed(html)
    parser.close()
    return parser.fields


def kept_captures(captures: list[tuple[int, int, int, int]]) -> set[tuple[int, int, int]]:
    """captures: (run_id, page_no, capture_seq, n_cards)."""
    pages: dict[tuple[int, int], list[tuple[int, int]]] = {}
    for run, page, seq, n in captures:
        pages.setdefault((run, page), []).append((seq, n))
    kept = set()
    for (run, page), items in pages.items():
        prev = 0
        for seq, n in sorted(items):
            if n == prev:
                break
            kept.add((run, page, seq))
            prev = n
    return kept


def aligned_rows(key, f):
    sizes = {len(v) for v in f.values()}
    aligned = len(sizes) == 1
    out = []
    for i, product in enumerate(f["products"]):
        def pick(name):
            return f[name][i] if i < len(f[name]) else PLACEHOLDERS[name]
        out.append((*key, i + 1, product, pick("brands"), pick("prices"), pick("originals"), aligned))
    return out
