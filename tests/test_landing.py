"""Landed-offer jobs against their SQL statements."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same, duck
from vitrine.plans import landing

CASES = [
    "read_raw_offers",
    "clean_product",
    "parse_prices",
    "discount_from_prices",
    "price_tier",
    "classify_product",
    "batch_mean_price",
    "flag_above_batch_mean",
    "enrich_offers",
    "preview_offers",
    "raw_batch_quality",
    "quarantine_unparsed_prices",
    "latest_raw_batch",
]


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job = getattr(landing, name)
    sql = getattr(landing, name.upper() + "_SQL")
    assert_same(job(spark, folder), duck(folder), sql)
