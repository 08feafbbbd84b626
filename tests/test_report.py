"""The stacked dashboard report holds the same figures as the single jobs."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from vitrine.plans import dashboard
from vitrine.sources import tables


def test_report_matches_single_jobs(spark, tables_dir):
    report = dashboard.offer_report(spark, tables_dir).cache()
    figures = {
        r["metric"]: r["value"]
        for r in report.where(F.col("section") == "kpis").collect()
    }
    single = dashboard.kpi_mean_price(spark, tables_dir).first()[0]
    assert figures["mean_price"] == single
    assert figures["offer_count"] == dashboard.kpi_offer_count(spark, tables_dir).first()[0]
    brands = {
        r["item"]: (r["rank"], r["value"])
        for r in report.where(F.col("section") == "brands_by_count").collect()
    }
    want = {
        r["brand"]: (r["rank"], float(r["n"]))
        for r in dashboard.brands_by_count(spark, tables_dir).collect()
    }
    assert brands == want
    top = report.where(F.col("section") == "top_savings").count()
    assert top == dashboard.top_savings(spark, tables_dir).count()
    box = {
        (r["item"], r["metric"]): r["value"]
        for r in report.where(F.col("section") == "price_box").collect()
    }
    for row in dashboard.price_box_by_brand(spark, tables_dir).collect():
        assert box[(row["brand"], "q3")] == row["q3"]
        assert box[(row["brand"], "n_outliers")] == float(row["n_outliers"])


def _single_reports(con, chosen):
    """The sections of one selection, from the SQL of the single jobs over the rows that it keeps."""
    keep = "discount_pct BETWEEN ? AND ? AND (len(?) = 0 OR list_contains(?, product_class)) AND (? = 'Todos' OR price_tier = ?) AND (? = 'Todas' OR brand = ?)"
    values = [chosen["pct_lo"], chosen["pct_hi"], *[list(chosen["classes"])] * 2, *[chosen["tier"]] * 2, *[chosen["brand"]] * 2]
    con.execute(f"CREATE OR REPLACE TEMP TABLE offer_history AS SELECT * FROM stored_history WHERE {keep}", values)

    def rows(sql):
        found = con.execute(sql)
        return [dict(zip([d[0] for d in found.description], r, strict=True)) for r in found.fetchall()]

    kpi = rows("SELECT trunc(avg(price)) AS mean_price, trunc(sum(round(discount_pct * 100)) / count(discount_pct) / 100) AS mean_discount, count(*) AS offer_count FROM offer_history")[0]
    out = {("kpi", k, None, None, v) for k, v in kpi.items()}
    out |= {("tier_share", r["price_tier"], None, r["n"], r["share"]) for r in rows(dashboard.TIER_SHARE_SQL)}
    out |= {("top_savings", r["product"], r["rank"], None, r["saving"]) for r in rows(dashboard.TOP_SAVINGS_SQL)}
    out |= {("top_savings_by_product", r["product"], r["best_rank"], r["n"], r["mean_saving"]) for r in rows(dashboard.TOP_SAVINGS_BY_PRODUCT_SQL)}
    box = ("q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")
    out |= {("discount_box_by_class", r["product_class"], None, r["n"], None, *(r[c] for c in box)) for r in rows(dashboard.DISCOUNT_BOX_BY_CLASS_SQL)}
    if chosen["brand"] == "Todas":
        out |= {("brands_by_count", r["brand"], r["rank"], r["n"], None) for r in rows(dashboard.BRANDS_BY_COUNT_SQL)}
        totals = sorted((r["total"] or 0, r["brand"]) for r in rows(dashboard.BRAND_PRICE_TOTAL_SQL))
        out |= {("brands_by_total", brand, k + 1, None, total) for k, (total, brand) in enumerate(totals)}
        out |= {("price_box_by_brand", r["brand"], None, r["n"], None, *(r[c] for c in box)) for r in rows(dashboard.PRICE_BOX_BY_BRAND_SQL)}
    return {tuple(v if not isinstance(v, float) else round(v, 6) for v in (*r, *[None] * (11 - len(r)))) for r in out}


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_report_of_every_selection_equals_the_single_jobs(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW stored_history AS SELECT * FROM '{folder}/offer_history.parquet'")
    got = {}
    for r in dashboard.offer_report_for_selections(spark, folder).collect():
        got.setdefault(r["selection_id"], []).append(tuple(round(v, 6) if isinstance(v, float) else v for v in r[1:]))
    selections = tables.saved_selections(spark, folder).collect()
    assert len(selections) == len(got)
    for chosen in selections:
        rows = got[chosen["selection_id"]]
        assert len(rows) == len(set(rows)) and set(rows) == _single_reports(con, chosen)
