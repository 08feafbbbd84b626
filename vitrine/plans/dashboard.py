"""Dashboard jobs over the stored offer history.

Each job reads ``offer_history`` from a folder of tables, applies a filter
selection (pushed down to the Parquet scan) and computes one dashboard
figure. The ``*_SQL`` constants state the same results in plain SQL over
tables registered under their names; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine import rules
from vitrine.functions import pct_to_bp
from vitrine.operators import boxplot, dashboard, filters, kpis, report, selections
from vitrine.sources import tables

DEFAULT = rules.DEFAULT_SELECTION
HEADLINE = rules.HEADLINE_SELECTION


def _selected(spark: SparkSession, tables_dir: str, selection=DEFAULT) -> DataFrame:
    return filters.filter_offers(tables.offer_history(spark, tables_dir), selection)


# ---------------------------------------------------------------- filters

def filter_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows of the default selection (every class, tier and brand,
    percent 0 to 100)."""
    return _selected(spark, tables_dir)


def filter_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers whose class is Jaqueta or Camisa."""
    df = filters.filter_classes(tables.offer_history(spark, tables_dir), ["Jaqueta", "Camisa"])
    return df.select("batch_id", "pos", "batch_ts", "product", "product_class")


def filter_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers of the Luxoso tier."""
    df = filters.filter_tier(tables.offer_history(spark, tables_dir), "Luxoso")
    return df.select("batch_id", "pos", "batch_ts", "price", "price_tier")


def filter_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers of one brand, by exact text."""
    df = filters.filter_brand(tables.offer_history(spark, tables_dir), "Orvalen & Tasso")
    return df.select("batch_id", "pos", "batch_ts", "product", "brand")


def filter_discount_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers at 30% to 70% off, both ends included."""
    df = filters.filter_discount(tables.offer_history(spark, tables_dir), 30, 70)
    return df.select("batch_id", "pos", "batch_ts", "discount_pct")


FILTER_OFFERS_SQL = "SELECT * FROM offer_history WHERE discount_pct BETWEEN 0 AND 100"
FILTER_CLASSES_SQL = """
SELECT batch_id, pos, batch_ts, product, product_class FROM offer_history
WHERE product_class IN ('Jaqueta', 'Camisa')"""
FILTER_TIER_SQL = """
SELECT batch_id, pos, batch_ts, price, price_tier FROM offer_history WHERE price_tier = 'Luxoso'"""
FILTER_BRAND_SQL = """
SELECT batch_id, pos, batch_ts, product, brand FROM offer_history WHERE brand = 'Orvalen & Tasso'"""
FILTER_DISCOUNT_RANGE_SQL = """
SELECT batch_id, pos, batch_ts, discount_pct FROM offer_history WHERE discount_pct BETWEEN 30 AND 70"""


# ---------------------------------------------------------------- KPIs

def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price, mean percent and count for jackets and blazers at 30% to
    70% off."""
    return kpis.headline_kpis(_selected(spark, tables_dir, HEADLINE))


def kpi_mean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.headline_kpis(_selected(spark, tables_dir)).select("mean_price")


def kpi_mean_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.headline_kpis(_selected(spark, tables_dir)).select("mean_discount")


def kpi_offer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.headline_kpis(_selected(spark, tables_dir)).select("offer_count")


def format_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline figures as dashboard text."""
    return kpis.format_kpis(headline_kpis(spark, tables_dir))


def kpis_per_saved_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures of every saved selection, in one pass over history."""
    return kpis.kpis_per_selection(
        tables.offer_history(spark, tables_dir), tables.saved_selections(spark, tables_dir)
    )


def _kpi_sql(where: str) -> str:
    return f"""
SELECT CAST(trunc(sum(price) / count(price)) AS BIGINT) AS mean_price,
       CAST(trunc(sum(CAST(round(discount_pct * 100) AS BIGINT)) / (100 * count(discount_pct)))
            AS BIGINT) AS mean_discount,
       CAST(count(*) AS BIGINT) AS offer_count
FROM offer_history WHERE {where}"""


HEADLINE_KPIS_SQL = _kpi_sql(
    "product_class IN ('Jaqueta', 'Blazer') AND discount_pct BETWEEN 30 AND 70"
)
KPI_MEAN_PRICE_SQL = f"SELECT mean_price FROM ({_kpi_sql('discount_pct BETWEEN 0 AND 100')})"
KPI_MEAN_DISCOUNT_SQL = f"SELECT mean_discount FROM ({_kpi_sql('discount_pct BETWEEN 0 AND 100')})"
KPI_OFFER_COUNT_SQL = f"SELECT offer_count FROM ({_kpi_sql('discount_pct BETWEEN 0 AND 100')})"
FORMAT_KPIS_SQL = f"""
SELECT 'R$ ' || format('{{:,}}', mean_price) AS price_text,
       format('{{:,}}', mean_discount) || '%' AS discount_text,
       CAST(offer_count AS VARCHAR) AS count_text
FROM ({HEADLINE_KPIS_SQL})"""
KPIS_PER_SAVED_SELECTION_SQL = """
SELECT s.selection_id,
       CAST(trunc(sum(h.price) / count(h.price)) AS BIGINT) AS mean_price,
       CAST(trunc(sum(CAST(round(h.discount_pct * 100) AS BIGINT)) / (100 * count(h.discount_pct)))
            AS BIGINT) AS mean_discount,
       CAST(count(h.pos) AS BIGINT) AS offer_count
FROM saved_selections s
LEFT JOIN offer_history h
  ON (len(s.classes) = 0 OR list_contains(s.classes, h.product_class))
 AND (s.tier = 'Todos' OR s.tier = h.price_tier)
 AND (s.brand = 'Todas' OR s.brand = h.brand)
 AND h.discount_pct BETWEEN s.pct_lo AND s.pct_hi
GROUP BY s.selection_id"""


# ---------------------------------------------------------------- brands, tiers, savings

def tier_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.tier_share(_selected(spark, tables_dir))


def brand_offer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.brand_figures(_selected(spark, tables_dir)).select("brand", "n")


def brand_price_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    figures = dashboard.brand_figures(_selected(spark, tables_dir))
    return figures.select("brand", F.col("total").cast("long").alias("total"))


def brands_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.brands_by_count(dashboard.brand_figures(_selected(spark, tables_dir)))


def brands_by_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.brands_by_total(dashboard.brand_figures(_selected(spark, tables_dir)))


def top_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty largest savings of the default selection."""
    top = dashboard.top_savings(_selected(spark, tables_dir))
    return top.select(
        F.col("rank").cast("int"), "batch_id", "pos", "batch_ts", "product", "brand",
        "price", "original_price", "saving",
    )


def top_savings_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.top_savings_by_product(dashboard.top_savings(_selected(spark, tables_dir)))


def offer_saving(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saving of every stored offer."""
    history = dashboard.with_saving(tables.offer_history(spark, tables_dir))
    return history.select("batch_id", "pos", "batch_ts", "saving")


def facet_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filter choices in order of first appearance over the whole history."""
    return dashboard.facet_values(tables.offer_history(spark, tables_dir))


_SEL = "SELECT * FROM offer_history WHERE discount_pct BETWEEN 0 AND 100"
TIER_SHARE_SQL = f"""
SELECT price_tier, CAST(count(*) AS BIGINT) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({_SEL}) GROUP BY price_tier"""
BRAND_OFFER_COUNT_SQL = f"""
SELECT brand, CAST(count(*) AS BIGINT) AS n FROM ({_SEL}) WHERE brand IS NOT NULL GROUP BY brand"""
BRAND_PRICE_TOTAL_SQL = f"""
SELECT brand, CAST(sum(price) AS BIGINT) AS total FROM ({_SEL}) WHERE brand IS NOT NULL GROUP BY brand"""
BRANDS_BY_COUNT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, brand) AS INTEGER) AS rank, brand, n
FROM ({BRAND_OFFER_COUNT_SQL})"""
BRANDS_BY_TOTAL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total NULLS FIRST, brand) AS INTEGER) AS rank, brand, total
FROM ({BRAND_PRICE_TOTAL_SQL})"""
TOP_SAVINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY saving DESC NULLS LAST, batch_ts, batch_id, pos) AS INTEGER)
         AS rank, batch_id, pos, batch_ts, product, brand, price, original_price, saving
FROM (SELECT *, original_price - price AS saving FROM ({_SEL})
      ORDER BY saving DESC NULLS LAST, batch_ts, batch_id, pos LIMIT 50)"""
TOP_SAVINGS_BY_PRODUCT_SQL = f"""
SELECT product, CAST(count(*) AS BIGINT) AS n, avg(saving) AS mean_saving,
       CAST(min(rank) AS INTEGER) AS best_rank
FROM ({TOP_SAVINGS_SQL}) GROUP BY product"""
OFFER_SAVING_SQL = """
SELECT batch_id, pos, batch_ts, original_price - price AS saving FROM offer_history"""
FACET_VALUES_SQL = """
WITH stacked AS (
  SELECT 'brand' AS facet, brand AS value, batch_ts, batch_id, pos FROM offer_history
  UNION ALL SELECT 'product_class', product_class, batch_ts, batch_id, pos FROM offer_history
  UNION ALL SELECT 'price_tier', price_tier, batch_ts, batch_id, pos FROM offer_history
), firsts AS (
  SELECT facet, value, min((batch_ts, batch_id, pos)) AS first_seen FROM stacked GROUP BY facet, value
)
SELECT facet, value,
       CAST(row_number() OVER (PARTITION BY facet ORDER BY first_seen, value NULLS FIRST) AS INTEGER)
         AS first_rank
FROM firsts"""


# ---------------------------------------------------------------- box plots

def discount_box_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent box statistics per class, linear quartiles."""
    return boxplot.box_stats(
        _selected(spark, tables_dir), "product_class", pct_to_bp(F.col("discount_pct")),
        method="linear", scale=100,
    )


def price_box_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price box statistics per brand, midpoint quartiles."""
    return boxplot.box_stats(
        _selected(spark, tables_dir), "brand", F.col("price"), method="midpoint", scale=1
    )


def discount_outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = boxplot.outlier_rows(
        _selected(spark, tables_dir), "product_class", pct_to_bp(F.col("discount_pct")), "linear"
    )
    return rows.select("batch_id", "pos", "batch_ts", "product_class", "discount_pct", "side")


def price_outlier_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = boxplot.outlier_rows(_selected(spark, tables_dir), "brand", F.col("price"), "midpoint")
    return rows.select("batch_id", "pos", "batch_ts", "brand", "price", "side")


def approx_discount_box_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percent quartiles per class from mergeable sketches."""
    return boxplot.approx_quartiles(_selected(spark, tables_dir), "product_class", "discount_pct")


def approx_price_box_by_brand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate price quartiles per brand from mergeable sketches."""
    return boxplot.approx_quartiles(_selected(spark, tables_dir), "brand", "price")


def _fence_ctes(by: str, value: str, linear: bool) -> str:
    """CTEs s (selected values), g (sorted lists), q (quartiles) and f
    (fences), computed by sorting each group's values into a list."""
    if linear:
        pos = "(n - 1) * {p}"
    else:
        pos = "greatest(0, least(n - 1, n * {p} - 0.5))"

    def q(p: str) -> str:
        x = pos.format(p=p)
        lo = f"CAST(floor({x}) AS INTEGER)"
        return f"(v[{lo} + 1] + ({x} - {lo}) * (v[least({lo} + 2, n)] - v[{lo} + 1]))"

    return f"""
WITH s AS (SELECT *, {by} AS k, {value} AS x FROM offer_history
           WHERE discount_pct BETWEEN 0 AND 100 AND {by} IS NOT NULL AND {value} IS NOT NULL),
g AS (SELECT k, CAST(count(*) AS INTEGER) AS n, list_sort(list(x)) AS v FROM s GROUP BY k),
q AS (SELECT k, n, {q('0.25')} AS q1, {q('0.5')} AS median, {q('0.75')} AS q3 FROM g),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)"""


def _box_sql(by: str, value: str, scale: int, linear: bool) -> str:
    return _fence_ctes(by, value, linear) + f"""
SELECT f.k AS {by}, CAST(f.n AS BIGINT) AS n, f.q1 / {scale} AS q1, f.median / {scale} AS median,
       f.q3 / {scale} AS q3,
       least(min(s.x) FILTER (WHERE s.x >= f.lf), f.q1) / {scale} AS whisker_lo,
       greatest(max(s.x) FILTER (WHERE s.x <= f.uf), f.q3) / {scale} AS whisker_hi,
       CAST(count(*) FILTER (WHERE s.x < f.lf OR s.x > f.uf) AS BIGINT) AS n_outliers
FROM f JOIN s ON s.k = f.k
GROUP BY f.k, f.n, f.q1, f.median, f.q3"""


def _outlier_sql(by: str, value: str, linear: bool, cols: str) -> str:
    return _fence_ctes(by, value, linear) + f"""
SELECT {cols}, CASE WHEN s.x < f.lf THEN 'low' ELSE 'high' END AS side
FROM s JOIN f ON s.k = f.k
WHERE s.x < f.lf OR s.x > f.uf"""


_BP = "CAST(round(discount_pct * 100) AS BIGINT)"
DISCOUNT_BOX_BY_CLASS_SQL = _box_sql("product_class", _BP, 100, linear=True)
PRICE_BOX_BY_BRAND_SQL = _box_sql("brand", "price", 1, linear=False)
DISCOUNT_OUTLIER_ROWS_SQL = _outlier_sql(
    "product_class", _BP, True, "s.batch_id, s.pos, s.batch_ts, s.product_class, s.discount_pct"
)
PRICE_OUTLIER_ROWS_SQL = _outlier_sql(
    "brand", "price", False, "s.batch_id, s.pos, s.batch_ts, s.brand, s.price"
)


def offer_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole dashboard report for the default selection, stacked."""
    return report.stack_report(report.offer_report(tables.offer_history(spark, tables_dir)))


def offer_report_for_selections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report of every saved selection at once."""
    return selections.report_for_selections(
        tables.offer_history(spark, tables_dir), tables.saved_selections(spark, tables_dir)
    )
