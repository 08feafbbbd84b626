"""Physical plans: filters reach the Parquet scan, only needed columns are
read, no Python runs per row, and no window sorts offer rows in one task."""

from __future__ import annotations

import pytest

from vitrine.plans import captures, dashboard, landing, storage


@pytest.fixture
def plan_of(spark, capsys):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def text(df) -> str:
        capsys.readouterr()
        df.explain(mode="formatted")
        return capsys.readouterr().out

    return text


def test_selection_is_pushed_down(spark, tables_dir, plan_of):
    text = plan_of(dashboard.headline_kpis(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(discount_pct), In(product_class" in text or (
        "GreaterThanOrEqual(discount_pct,30.0)" in text
    )
    assert "ReadSchema: struct<price:bigint,discount_pct:double,product_class:string>" in text


def test_newest_delivery_is_pushed_down(spark, tables_dir, plan_of):
    text = plan_of(landing.latest_raw_batch(spark, tables_dir))
    assert "EqualTo(batch_id" in text and "EqualTo(landed_at" in text


@pytest.mark.parametrize(
    "job",
    [dashboard.price_box_by_brand, dashboard.kpis_per_saved_selection, landing.enrich_offers,
     captures.extract_offers, storage.history_batch_audit],
)
def test_no_python_and_no_global_window_over_rows(spark, tables_dir, job, plan_of):
    text = plan_of(job(spark, tables_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "SinglePartition" not in text


def test_facet_ranking_window_is_over_values_only(spark, tables_dir, plan_of):
    """The facet ranking sorts one facet's distinct values (a size-checked
    table) in one task; the offer rows themselves are only aggregated."""
    text = plan_of(dashboard.facet_values(spark, tables_dir))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # the values' first appearances are stored, so the ranking reads no history row
    assert "Window" in text and "Scan parquet" not in text
