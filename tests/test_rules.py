"""Column rules and operators on small hand-made rows, odd cases included.
All names, brands and prices below are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine import rules, schema
from vitrine.functions import (
    discount_bp,
    parse_price,
)
from vitrine.operators import boxplot, captures, dashboard, enrich, filters, kpis, naming
from vitrine.operators.joins import join_per_key
from vitrine.operators.ranking import rank_rows

TS = dt.datetime(2024, 2, 1, 10, 30, 15, 123456)
LANDED_AT = dt.datetime(2024, 2, 1, 11, 0, 0)

# pos, product, price_text, original_text, then expected price, discount,
# discount_pct, tier, vs_mean, class. The nine valid prices average 4000.
ENRICH_CASES = [
    (1, "  Jaqueta Alfa ", "R$ 1.999", "R$ 4.000", 1999, 0.5003, 50.03, "Pouco Luxoso", "Baixa", "Jaqueta"),
    (2, "Blazer Beta", "R$ 2.000", "R$ 2.000", 2000, 0.0, 0.0, "Luxoso", "Baixa", "Blazer"),
    (3, "Camisa Gama", "R$ 9.999", "R$ 12.000", 9999, 0.1668, 16.68, "Luxoso", "Alta", "Camisa"),
    (4, "Colete Delta", "R$ 10.000", rules.ORIGINAL_PLACEHOLDER, 10000, None, None, "Muito Luxuoso", "Alta", "Colete"),
    (5, "Colete Jaqueta", rules.PRICE_PLACEHOLDER, "R$ 3.000", None, None, None, "Muito Luxuoso", "Baixa", "Jaqueta"),
    (6, "jaqueta leve", "R$ 169", "R$ 800", 169, 0.7888, 78.88, "Pouco Luxoso", "Baixa", "Diferentes"),
    (7, None, "R$ 4.000", "R$ 0", 4000, None, None, "Luxoso", "Baixa", "Diferentes"),
    (8, "Parka Eta", "R$ 6.000", "R$ 5.000", 6000, -0.2, -20.0, "Luxoso", "Alta", "Diferentes"),
    (9, "Jaqueta Teta", "R$ 1.234,50", "R$ 2.000", None, None, None, "Muito Luxuoso", "Baixa", "Jaqueta"),
    (10, "Kit Camisas", "R$ 0", "R$ 500", 0, 1.0, 100.0, "Pouco Luxoso", "Baixa", "Camisa"),
    (11, "Blazer Beta", "R$ 1.833", "R$ 2.333", 1833, 0.2143, 21.43, "Pouco Luxoso", "Baixa", "Blazer"),
]


@pytest.fixture(scope="module")
def enriched(spark):
    raw = spark.createDataFrame(
        [("b1", TS, LANDED_AT, pos, prod, "Marca", p, o) for pos, prod, p, o, *_ in ENRICH_CASES],
        schema.LANDED,
    )
    return enrich.enrich_offers(raw)


def test_enrichment_cases(enriched):
    got = {r["pos"]: r for r in enriched.collect()}
    assert len(got) == len(ENRICH_CASES)
    for pos, product, _, _, price, disc, pct, tier, flag, cls in ENRICH_CASES:
        row = got[pos]
        assert row["product"] == (product.strip(" ") if product else None)
        assert (row["price"], row["discount"], row["discount_pct"]) == (price, disc, pct), pos
        assert (row["price_tier"], row["vs_mean"], row["product_class"]) == (tier, flag, cls), pos


def test_default_selection_figures(enriched):
    selected = filters.filter_offers(enriched)
    assert sorted(r["pos"] for r in selected.collect()) == [1, 2, 3, 6, 10, 11]
    figures = kpis.headline_kpis(selected).first()
    assert (figures["mean_price"], figures["mean_discount"], figures["offer_count"]) == (2666, 44, 6)
    top = dashboard.top_savings(selected)
    assert [r["pos"] for r in top.orderBy("rank").collect()] == [1, 3, 6, 10, 11, 2]
    by_product = {r["product"]: r for r in dashboard.top_savings_by_product(top).collect()}
    assert by_product["Blazer Beta"]["mean_saving"] == 250.0


def test_empty_selection_figures(enriched):
    none = filters.filter_offers(enriched, rules.Selection(pct_lo=200, pct_hi=300))
    row = kpis.headline_kpis(none).first()
    assert (row["mean_price"], row["mean_discount"], row["offer_count"]) == (None, None, 0)
    assert kpis.format_kpis(kpis.headline_kpis(none)).first()["price_text"] is None


def test_empty_class_list_keeps_everything(enriched):
    assert filters.filter_classes(enriched, []).count() == enriched.count()


@pytest.mark.parametrize(
    "text,value",
    [
        ("R$ 1.426", 1426), ("R$ 12.50", 1250), ("R$ 1.234,50", None), ("R$ 100", None),
        ("R$100", 100), (" R$ 5 \t", 5), ("USD 5", None), ("", None), (None, None),
        ("R$ -5", -5), ("R$ 1e3", None), ("R$ 0", 0), ("12 reais", None), ("R$ 99999999999999999999", None),
    ],
)
def test_parse_price(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_price(F.col("t")).alias("v")).first()["v"] == value


def test_extreme_prices_do_not_fail(spark):
    df = spark.createDataFrame([(9_000_000_000_000_000_000, 1), (1, -9_000_000_000_000_000_000)], "p long, o long")
    rows = enrich.with_discounts(df.withColumnsRenamed({"p": "price", "o": "original_price"})).collect()
    assert len(rows) == 2


def test_box_rules(spark):
    df = spark.createDataFrame([("k", v) for v in (1, 2, 3, 4, 5, 100)], "g string, v long")
    lin = boxplot.box_stats(df, "g", F.col("v"), "linear").first()
    assert (lin["q1"], lin["median"], lin["q3"]) == (2.25, 3.5, 4.75)
    assert (lin["whisker_lo"], lin["whisker_hi"], lin["n_outliers"]) == (1.0, 5.0, 1)
    mid = boxplot.box_stats(df, "g", F.col("v"), "midpoint").first()
    assert (mid["q1"], mid["median"], mid["q3"]) == (2.0, 3.5, 5.0)
    assert (mid["whisker_lo"], mid["whisker_hi"], mid["n_outliers"]) == (1.0, 5.0, 1)
    out = boxplot.outlier_rows(df, "g", F.col("v"), "midpoint").collect()
    assert [(r["v"], r["side"]) for r in out] == [(100, "high")]


def test_box_rules_match_numpy(spark):
    np = pytest.importorskip("numpy")
    import random

    rnd = random.Random(5)
    data = [(f"g{g}", rnd.randint(0, 50)) for g in range(30) for _ in range(rnd.randint(1, 40))]
    df = spark.createDataFrame(data, "g string, v long")
    for method, np_method in (("linear", "linear"), ("midpoint", "hazen")):
        got = {r["g"]: r for r in boxplot.box_stats(df, "g", F.col("v"), method).collect()}
        for g in got:
            vals = [v for k, v in data if k == g]
            want = np.percentile(vals, [25, 50, 75], method=np_method)
            assert [got[g]["q1"], got[g]["median"], got[g]["q3"]] == pytest.approx(list(want))


def _counts(spark, counts):
    return spark.createDataFrame(
        [(1, 1, seq, n) for seq, n in enumerate(counts, start=1)],
        "run_id long, page_no int, capture_seq int, n_cards int",
    )


@pytest.mark.parametrize(
    "counts,kept",
    [([2, 3, 3, 5], [1, 2]), ([3, 2, 2], [1, 2]), ([0, 4], []), ([1, 1], [1]), ([4], [1])],
)
def test_stability_cut(spark, counts, kept):
    out = captures.captures_until_stable(_counts(spark, counts))
    assert sorted(r["capture_seq"] for r in out.collect()) == kept


def test_stability_cut_with_gaps_and_late_start(spark):
    rows = [
        # page 1: numbered with a gap; 4 follows 2 and repeats its count
        (1, 1, 1, 2), (1, 1, 2, 3), (1, 1, 4, 3), (1, 1, 5, 5),
        # page 2: numbering starts at 3; the count before the first is 0
        (1, 2, 3, 2), (1, 2, 4, 2), (1, 2, 5, 7),
        # page 3: first capture has no cards
        (2, 1, 1, 0), (2, 1, 2, 4),
        # page 4: a shrinking count does not stop the page
        (2, 2, 1, 3), (2, 2, 2, 1), (2, 2, 3, 2),
    ]
    counts = spark.createDataFrame(rows, "run_id long, page_no int, capture_seq int, n_cards int")
    kept = sorted(tuple(r)[:3] for r in captures.captures_until_stable(counts).collect())
    assert kept == [(1, 1, 1), (1, 1, 2), (1, 2, 3), (2, 2, 1), (2, 2, 2), (2, 2, 3)]


def test_alignment_shifts_values(spark):
    lists = spark.createDataFrame(
        [(1, 1, 1, ["a", "b", "c"], ["x", "y", "z"], ["1", "2", "3"], ["o1", "o3"]),
         (1, 1, 2, ["a", "b"], ["x", "y", "z"], ["1", "2"], ["o1", "o2"])],
        "run_id long, page_no int, capture_seq int, products array<string>, brands array<string>, "
        "prices array<string>, originals array<string>",
    )
    rows = {(r["capture_seq"], r["card_no"]): r for r in captures.align_card_fields(lists).collect()}
    assert rows[(1, 2)]["original_price_text"] == "o3"
    assert rows[(1, 3)]["original_price_text"] == rules.ORIGINAL_PLACEHOLDER
    assert not rows[(1, 1)]["aligned"]
    assert len([k for k in rows if k[0] == 2]) == 2


# A made-up listing page: look-alike elements in a script and a comment,
# entities, inner tags, single quotes and attribute order.
PAGE = """<html><head><script>var s = '<p data-component="ProductCardDescription">fake</p>';</script>
<style>p[data-component="PriceFinal"]{}</style></head><body><!-- <p data-component="PriceFinal">R$ 1</p> -->
<li><p class="x" data-component='ProductCardDescription'>Jaqueta <b>Alfa</b> &amp;lt; &#233;t&#xE9; &#x1F9E5;</p>
<p data-component="ProductCardBrandName">Norte &amp; Sul&nbsp;</p>
<p data-component="PriceOriginal">R$ 4.000</p><p data-component="PriceFinal"><span>R$ 1.999</span></p></li>
<li><p data-component="ProductCardDescription">
   Blazer    Beta
</p><p data-component="ProductCardDescriptionX">no</p><p data-component="ProductCardBrandName"></p></li>
</body></html>"""


def test_field_extraction(spark):
    pages = spark.createDataFrame([(1, 1, 1, TS, "https://example.com/", PAGE)], schema.PAGES)
    row = captures.card_field_lists(pages).first()
    assert row["products"] == ["Jaqueta Alfa &lt; été 🧥", "Blazer Beta"]
    assert row["brands"] == ["Norte & Sul", ""]
    assert row["prices"] == ["R$ 1.999"]
    assert row["originals"] == ["R$ 4.000"]


def test_batch_names(spark):
    runs = spark.createDataFrame(
        [(3, "jaquetas", dt.datetime(2024, 2, 1, 15), None, "manual", "ok"),
         (1, "jaquetas", dt.datetime(2024, 2, 1, 9), None, "schedule", "ok"),
         (2, "jaquetas", dt.datetime(2024, 2, 1, 12), None, "manual", "failed"),
         (4, "blazers", dt.datetime(2024, 2, 1, 9), None, "manual", "ok")],
        schema.SCRAPE_RUNS,
    )
    names = {r["run_id"]: r["batch_id"] for r in naming.name_batches(runs).collect()}
    assert names == {
        1: "offers_jaquetas_01022024", 2: "offers_jaquetas_01022024_1",
        3: "offers_jaquetas_01022024_2", 4: "offers_blazers_01022024",
    }
    used = spark.createDataFrame(
        [("offers_jaquetas_01022024",), ("offers_jaquetas_01022024_2",), ("offers_jaquetas_01022024_01",)],
        "batch_id string",
    )
    fresh = {r["run_id"]: r["batch_id"] for r in naming.name_new_batches(runs, used).collect()}
    assert fresh == {
        1: "offers_jaquetas_01022024_1", 2: "offers_jaquetas_01022024_3",
        3: "offers_jaquetas_01022024_4", 4: "offers_blazers_01022024",
    }


def test_distributed_rank_matches_window(spark):
    df = spark.range(0, 500).select(
        (F.col("id") % 37).alias("n"), F.concat(F.lit("b"), F.col("id").cast("string")).alias("brand")
    ).repartition(5)
    order = [F.col("n").desc(), F.col("brand").asc()]
    small = {r["brand"]: r["rank"] for r in rank_rows(df, order).collect()}
    large = {r["brand"]: r["rank"] for r in rank_rows(df, order, single_task_limit=0).collect()}
    assert small == large
    assert sorted(small.values()) == list(range(1, 501))


def test_join_per_key_paths_agree(spark):
    rows = spark.range(0, 1000).select((F.col("id") % 7).alias("k"), "id")
    keys = spark.range(0, 5).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    a = sorted(tuple(r) for r in join_per_key(rows, keys, ["k"], "left").collect())
    b = sorted(tuple(r) for r in join_per_key(rows, keys, ["k"], "left", limit=0).collect())
    assert a == b and len(a) == 1000


def test_saved_selections_match_brute_force(spark, enriched):
    selections = spark.createDataFrame(
        [(1, [], "Todos", "Todas", 0, 100), (2, ["Jaqueta", "Jaqueta", "Blazer"], "Todos", "Todas", 0, 60),
         (3, [], "Luxoso", "Marca", 0, 100), (4, ["Camisa"], "Todos", "marca", 0, 100),
         (5, [], "Todos", "Todas", 80, 20), (6, ["jaqueta"], "Todos", "Todas", 0, 100)],
        schema.SAVED_SELECTIONS,
    )
    got = {r["selection_id"]: tuple(r)[1:] for r in kpis.kpis_per_selection(enriched, selections).collect()}
    for sel in selections.collect():
        chosen = rules.Selection(tuple(sel["classes"]), sel["tier"], sel["brand"], sel["pct_lo"], sel["pct_hi"])
        want = tuple(kpis.headline_kpis(filters.filter_offers(enriched, chosen)).first())
        assert got[sel["selection_id"]] == want, sel["selection_id"]


def test_huge_prices_never_fail_a_job(spark):
    # Made-up rows whose price texts parse to values near the 64-bit limit.
    big = "R$ 9.000.000.000.000.000.000"
    raw = spark.createDataFrame(
        [("b", TS, LANDED_AT, i, "Jaqueta X", "Marca", big, big) for i in range(1, 5)]
        + [("b", TS, LANDED_AT, 5, "Jaqueta Y", "Marca", "R$ 1", big)],
        schema.LANDED,
    )
    enriched = enrich.enrich_offers(raw)
    rows = {r["pos"]: r for r in enriched.collect()}
    assert rows[1]["price"] == 9_000_000_000_000_000_000
    assert rows[1]["vs_mean"] == "Alta" and rows[5]["vs_mean"] == "Baixa"
    assert kpis.headline_kpis(enriched).first()["offer_count"] == 5
    figures = dashboard.brand_figures(enriched).first()
    assert figures["n"] == 5 and figures["total"] is None
    stats = boxplot.box_stats(enriched, "brand", F.col("price"), "midpoint").first()
    assert stats["n"] == 5 and stats["q3"] == 9.0e18


def test_spread_only_small_inputs(spark, tmp_path, monkeypatch):
    from vitrine.operators import parallelism

    one = str(tmp_path / "one")
    spark.range(0, 100).coalesce(1).write.parquet(one)
    small = spark.read.parquet(one)
    assert parallelism.spread(small).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    # few large, splittable files: as if the small limit were below this table
    monkeypatch.setattr(parallelism, "SMALL_INPUT_BYTES", 10)
    assert parallelism.spread(small) is small


def test_discounts_are_exact_for_every_price(spark):
    pairs = [(168999999999999999, 800000000000000000), (2**63 - 1, 1), (1, 2**63 - 1), (-5, -8), (10**14 + 7, 3 * 10**14), (5, 0)]
    df = spark.createDataFrame(pairs, "price long, original long")
    got = [r[0] for r in df.select(discount_bp(F.col("price"), F.col("original"))).collect()]
    for (price, original), bp in zip(pairs, got, strict=True):
        if original == 0:
            assert bp is None
            continue
        top = (original - price) * (1 if original > 0 else -1)
        want = (abs(top) * 20000 + abs(original)) // (2 * abs(original))
        assert int(bp) == (want if top >= 0 else -want)


def test_price_text_with_other_control_characters_is_no_price(spark):
    df = spark.createDataFrame([("R$ 12\x7f",), ("\t R$ 1.200 \n",), ("+7",)], "t string")
    assert [r[0] for r in df.select(parse_price(F.col("t"))).collect()] == [None, 1200, 7]
