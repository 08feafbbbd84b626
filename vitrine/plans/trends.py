"""Jobs that follow stored offers over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrine.operators import trends
from vitrine.sources import tables


def brand_price_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.brand_price_trend(tables.offer_history(spark, tables_dir))


def offer_changes_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.offer_changes(tables.offer_history(spark, tables_dir))


def check_claimed_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.check_claimed_discounts(tables.offer_history(spark, tables_dir))


def build_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.product_catalog(tables.offer_history(spark, tables_dir))


_DEDUPED = """(SELECT DISTINCT * FROM offer_history
  WHERE (batch_id, batch_ts) IN (SELECT (batch_id, max(batch_ts)) FROM offer_history GROUP BY batch_id))"""

BRAND_PRICE_TREND_SQL = """
SELECT brand, CAST(date_trunc('month', batch_ts) AS DATE) AS month, count(*) AS n_offers,
       avg(price) AS mean_price, avg(discount_pct) AS mean_discount
FROM offer_history WHERE brand IS NOT NULL GROUP BY ALL"""

OFFER_CHANGES_BETWEEN_RUNS_SQL = f"""
WITH batches AS (
  SELECT batch_id, regexp_extract(batch_id, '^offers_(.*)_[0-9]{{8}}(_[0-9]+)?$', 1) AS section, min(batch_ts) AS first_ts
  FROM offer_history WHERE regexp_matches(batch_id, '^offers_(.*)_[0-9]{{8}}(_[0-9]+)?$') GROUP BY batch_id),
pairs AS (
  SELECT * FROM (SELECT batch_id, lag(batch_id) OVER (PARTITION BY section ORDER BY first_ts, batch_id) AS previous_batch_id FROM batches)
  WHERE previous_batch_id IS NOT NULL),
offers AS (SELECT batch_id, product, brand, min(price) AS price FROM {_DEDUPED} GROUP BY ALL),
found AS (
  SELECT p.batch_id, p.previous_batch_id, o.product, o.brand FROM pairs p JOIN offers o ON o.batch_id = p.batch_id
  UNION
  SELECT p.batch_id, p.previous_batch_id, o.product, o.brand FROM pairs p JOIN offers o ON o.batch_id = p.previous_batch_id)
SELECT f.batch_id, f.previous_batch_id, f.product, f.brand, a.price, b.price AS previous_price,
  CASE WHEN b.batch_id IS NULL THEN 'new' WHEN a.batch_id IS NULL THEN 'gone'
       WHEN a.price IS NULL OR b.price IS NULL THEN 'unpriced'
       WHEN a.price < b.price THEN 'cheaper' WHEN a.price > b.price THEN 'dearer' ELSE 'same' END AS change
FROM found f
LEFT JOIN offers a ON a.batch_id = f.batch_id AND a.product IS NOT DISTINCT FROM f.product AND a.brand IS NOT DISTINCT FROM f.brand
LEFT JOIN offers b ON b.batch_id = f.previous_batch_id AND b.product IS NOT DISTINCT FROM f.product AND b.brand IS NOT DISTINCT FROM f.brand"""

CHECK_CLAIMED_DISCOUNTS_SQL = f"""
WITH d AS {_DEDUPED},
c AS (SELECT d.*, (SELECT count(*) FROM d e WHERE e.product = d.product AND e.brand = d.brand AND e.batch_ts < d.batch_ts AND e.original_price > 0) AS n_claims,
       (SELECT min(original_price) FROM d e WHERE e.product = d.product AND e.brand = d.brand AND e.batch_ts < d.batch_ts AND e.original_price > 0) AS lowest_claim
     FROM d),
l AS (SELECT *, CASE WHEN original_price IS NOT NULL AND lowest_claim IS NOT NULL THEN least(original_price, lowest_claim) END AS low FROM c)
SELECT batch_id, pos, product, brand, price, original_price, discount_pct, n_claims, lowest_claim,
       original_price > lowest_claim AS raised,
       CASE WHEN low <> 0 THEN sign((low - price) * sign(low)) * ((abs(low - price) * 20000 + abs(low)) // (2 * abs(low))) / 100 END AS real_discount_pct
FROM l"""
