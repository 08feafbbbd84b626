"""Dashboard jobs against their SQL statements over the stored tables."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same, duck
from vitrine.plans import dashboard

CASES = [
    "filter_offers",
    "filter_classes",
    "filter_tier",
    "filter_brand",
    "filter_discount_range",
    "headline_kpis",
    "kpi_mean_price",
    "kpi_mean_discount",
    "kpi_offer_count",
    "format_kpis",
    "kpis_per_saved_selection",
    "tier_share",
    "brand_offer_count",
    "brand_price_total",
    "brands_by_count",
    "brands_by_total",
    "top_savings",
    "top_savings_by_product",
    "offer_saving",
    "facet_values",
    "discount_box_by_class",
    "price_box_by_brand",
    "discount_outlier_rows",
    "price_outlier_rows",
]


@pytest.fixture(scope="module")
def con(tables_dir):
    return duck(tables_dir)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql(spark, tables_dir, con, name):
    job = getattr(dashboard, name)
    sql = getattr(dashboard, name.upper() + "_SQL")
    assert_same(job(spark, tables_dir), con, sql)


@pytest.mark.parametrize("name", CASES)
def test_matches_sql_on_odd_rows(spark, odd_dir, name):
    job = getattr(dashboard, name)
    sql = getattr(dashboard, name.upper() + "_SQL")
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)
