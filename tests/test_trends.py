"""Jobs that follow offers over time against SQL and a hand-made catalogue."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import assert_same, duck
from vitrine import schema
from vitrine.operators.trends import product_catalog
from vitrine.plans import trends


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("name", ["brand_price_trend", "offer_changes_between_runs", "check_claimed_discounts"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(trends, name)(spark, folder), duck(folder), getattr(trends, name.upper() + "_SQL"))


def test_catalogue_merges_spellings(spark):
    """Products, brands and prices are made up for the test."""
    early, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        ("a", early, "Camisa  Azul", "É Moda", 10), ("a", early, "camisa azul", "e moda", 30), ("b", late, "CAMISA AZUL ", "é MODA", None),
        ("b", late, "camisa azul", "e moda", 50), ("c", late, "camisa azul", "e moda", 40), ("c", late, "camisa-azul", "e moda", None),
        ("c", early, "camisa azul", "e moda", 1), ("c", late, None, "e moda", 5), ("c", late, "camisa azul", None, 5),
    ]
    offers = [(b, k, p, m, price, None, t, None, "x", "Baixa", None, "Camisa") for k, (b, t, p, m, price) in enumerate(rows)]
    got = {tuple(r) for r in product_catalog(spark.createDataFrame(offers, schema.HISTORY)).collect()}
    assert got == {
        ("camisa azul", "e moda", 3, 3, early, late, 10, 50, 40),
        ("camisa-azul", "e moda", 1, 1, late, late, None, None, None),
    }
