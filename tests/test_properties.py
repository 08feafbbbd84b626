"""Properties of enrichment and the dashboard figures on generated rows.
All generated names and prices are made up for the tests."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vitrine import rules, schema
from vitrine.operators import dashboard, enrich, filters, kpis

TS = dt.datetime(2024, 5, 6, 7, 8, 9)

price_texts = st.one_of(
    st.none(),
    st.sampled_from([rules.PRICE_PLACEHOLDER, "R$ 1.234,50", "", "R$ 0", "USD 9"]),
    st.integers(min_value=0, max_value=60_000).map(lambda v: f"R$ {v:,}".replace(",", ".")),
)
products = st.one_of(st.none(), st.sampled_from(["Jaqueta A", " Blazer B ", "Camisa", "Colete Jaqueta", "jaqueta", "Parka"]))
rows = st.lists(
    st.tuples(st.sampled_from(["b1", "b2", "b3"]), st.integers(0, 2), products,
              st.sampled_from(["M1", "M2", None]), price_texts, price_texts),
    min_size=0, max_size=40,
)


def _raw(spark, data):
    return spark.createDataFrame(
        [(b, TS, TS + dt.timedelta(hours=d), i + 1, p, m, pt, ot) for i, (b, d, p, m, pt, ot) in enumerate(data)],
        schema.LANDED,
    )


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_enrichment_properties(spark, data):
    raw = _raw(spark, data)
    enriched = enrich.enrich_offers(raw)
    assert enriched.count() == len(data)
    # Enriching deliveries one by one equals enriching them together.
    keys = {(b, d) for b, d, *_ in data}
    parts = None
    for b, d in keys:
        part = enrich.enrich_offers(
            raw.where((F.col("batch_id") == b) & (F.col("landed_at") == TS + dt.timedelta(hours=d)))
        )
        parts = part if parts is None else parts.unionByName(part)
    if parts is not None:
        assert _sorted(parts) == _sorted(enriched)
    # Repartitioning the input changes nothing.
    assert _sorted(enrich.enrich_offers(raw.repartition(7))) == _sorted(enriched)
    # Tier counts add up to the offer count of the default selection.
    selected = filters.filter_offers(enriched.drop("landed_at"))
    total = kpis.headline_kpis(selected).first()["offer_count"]
    assert sum(r["n"] for r in dashboard.tier_share(selected).collect()) == total
