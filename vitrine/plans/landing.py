"""Jobs over landed raw offers: parsing, enrichment, quality checks and the
choice of the newest delivery.

A delivery is one landed file of a batch, ``(batch_id, landed_at)``; the
batch mean and every per-batch figure belong to the delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine import rules
from vitrine.functions import classify_product as class_of
from vitrine.functions import clean_product as trimmed
from vitrine.functions import price_tier as tier_of
from vitrine.operators import deliveries, enrich, quality
from vitrine.sources import tables
from vitrine.sources.files import write_table
from vitrine.session import work_area

_ROW_KEYS = ["batch_id", "landed_at", "pos"]


def read_raw_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with its eight text-preserving columns."""
    return tables.landed_offers(spark, tables_dir)


def clean_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.landed_offers(spark, tables_dir)
    return raw.select(*_ROW_KEYS, trimmed(F.col("product")).alias("product"), "brand")


def parse_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = enrich.parse_prices(tables.landed_offers(spark, tables_dir))
    return parsed.select(
        *_ROW_KEYS, "price_text", "original_price_text", "price", "original_price"
    )


def discount_from_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = enrich.with_discounts(enrich.parse_prices(tables.landed_offers(spark, tables_dir)))
    return parsed.select(*_ROW_KEYS, "price", "original_price", "discount", "discount_pct")


def price_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = enrich.parse_prices(tables.landed_offers(spark, tables_dir))
    return parsed.select(*_ROW_KEYS, "price", tier_of(F.col("price")).alias("price_tier"))


def classify_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = tables.landed_offers(spark, tables_dir)
    product = trimmed(F.col("product"))
    return raw.select(
        *_ROW_KEYS, product.alias("product"), class_of(product).alias("product_class")
    )


def batch_mean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = enrich.parse_prices(tables.landed_offers(spark, tables_dir))
    return enrich.batch_mean_price(parsed).select(
        "batch_id", "landed_at", "n_rows", "n_priced", "mean_price"
    )


def flag_above_batch_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = enrich.parse_prices(tables.landed_offers(spark, tables_dir))
    return enrich.flag_above_batch_mean(parsed).select(*_ROW_KEYS, "price", "vs_mean")


ENRICHED_LANDED_COLUMNS = [
    "batch_id", "landed_at", "pos", "product", "brand", "price", "original_price",
    "batch_ts", "discount", "price_tier", "vs_mean", "discount_pct", "product_class",
]


def enrich_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row enriched, with its delivery's mean."""
    return enrich.enrich_offers(tables.landed_offers(spark, tables_dir)).select(
        *ENRICHED_LANDED_COLUMNS
    )


def preview_offers(spark: SparkSession, tables_dir: str, n: int = rules.PREVIEW_ROWS) -> DataFrame:
    """First ``n`` enriched rows in arrival order.

    The first ``n`` raw rows are taken first (a per-partition top-k), and
    means are computed only for their deliveries: at most ``n`` delivery keys
    are broadcast into a semi-join, so no other row is shuffled.
    """
    raw = tables.landed_offers(spark, tables_dir)
    order = [F.col(c).asc() for c in ("batch_ts", "batch_id", "pos", "landed_at")]
    first = raw.orderBy(*order).limit(n)
    wanted = first.select(*enrich.DELIVERY_KEYS).distinct()
    theirs = raw.join(F.broadcast(wanted), list(enrich.DELIVERY_KEYS), "left_semi")
    means = enrich.batch_mean_price(enrich.parse_prices(theirs))
    enriched = enrich.enrich_with_means(first, means)
    ranked = enriched.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"), "batch_id", "pos", "product", "brand", "price",
        "original_price", "discount_pct", "price_tier", "vs_mean", "product_class",
    )


def raw_batch_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.raw_batch_quality(tables.landed_offers(spark, tables_dir))


def quarantine_unparsed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside rows with present, non-placeholder price texts that do not
    parse; they are written to their own table, which is read back."""
    bad, _ = quality.split_quarantine(tables.landed_offers(spark, tables_dir))
    path = work_area(spark, "quarantine")
    write_table(bad, path)
    out = spark.read.schema(bad.schema).parquet(path)
    return out.select(
        "batch_id", "landed_at", "pos", "product", "brand", "price_text",
        "original_price_text", "reason",
    )


def latest_raw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the newest delivery; an empty landing raises."""
    raw = tables.landed_offers(spark, tables_dir)
    batch_id, landed_at = deliveries.newest_key(raw, "landed_at")
    return deliveries.rows_of(raw, batch_id, "landed_at", landed_at)


def _parse_sql(col: str) -> str:
    s = f"replace(replace({col}, 'R$', ''), '.', '')"
    return (
        f"CASE WHEN regexp_matches({s}, '^[\\x01-\\x20]*[+-]?[0-9]+[\\x01-\\x20]*$') "
        f"THEN TRY_CAST(regexp_replace({s}, '[\\x01-\\x20]', '', 'g') AS BIGINT) END"
    )


def _parsed_sql(source: str = "landed_offers") -> str:
    return f"""SELECT *, {_parse_sql('price_text')} AS price,
       {_parse_sql('original_price_text')} AS original_price FROM {source}"""


_PARSED = _parsed_sql()
_BP = """CASE WHEN original_price <> 0 THEN
  sign((original_price - price) * sign(original_price))
  * ((abs(original_price - price) * 20000 + abs(original_price)) // (2 * abs(original_price))) END"""
_DISCOUNTED = f"SELECT *, {_BP} AS bp FROM ({_PARSED})"
_TIER = """CASE WHEN price < 2000 THEN 'Pouco Luxoso' WHEN price < 10000 THEN 'Luxoso'
                ELSE 'Muito Luxuoso' END"""
_CLASS = """CASE WHEN contains(trim(product, ' '), 'Jaqueta') THEN 'Jaqueta'
                 WHEN contains(trim(product, ' '), 'Blazer') THEN 'Blazer'
                 WHEN contains(trim(product, ' '), 'Camisa') THEN 'Camisa'
                 WHEN contains(trim(product, ' '), 'Colete') THEN 'Colete' ELSE 'Diferentes' END"""

READ_RAW_OFFERS_SQL = "SELECT * FROM landed_offers"
CLEAN_PRODUCT_SQL = """
SELECT batch_id, landed_at, pos, trim(product, ' ') AS product, brand FROM landed_offers"""
PARSE_PRICES_SQL = f"""
SELECT batch_id, landed_at, pos, price_text, original_price_text, price, original_price
FROM ({_PARSED})"""
DISCOUNT_FROM_PRICES_SQL = f"""
SELECT batch_id, landed_at, pos, price, original_price, bp / 10000 AS discount,
       bp / 100 AS discount_pct FROM ({_DISCOUNTED})"""
PRICE_TIER_SQL = f"SELECT batch_id, landed_at, pos, price, {_TIER} AS price_tier FROM ({_PARSED})"
CLASSIFY_PRODUCT_SQL = f"""
SELECT batch_id, landed_at, pos, trim(product, ' ') AS product, {_CLASS} AS product_class
FROM landed_offers"""
BATCH_MEAN_PRICE_SQL = f"""
SELECT batch_id, landed_at, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(price) AS BIGINT) AS n_priced, avg(price) AS mean_price
FROM ({_PARSED}) GROUP BY batch_id, landed_at"""
_FLAG = """CASE WHEN price > avg(price) OVER (PARTITION BY batch_id, landed_at)
                THEN 'Alta' ELSE 'Baixa' END"""
FLAG_ABOVE_BATCH_MEAN_SQL = f"""
SELECT batch_id, landed_at, pos, price, {_FLAG} AS vs_mean FROM ({_PARSED})"""


def enriched_sql(source: str = "landed_offers") -> str:
    """Enrichment stated in SQL over a landed-rows relation."""
    return f"""
SELECT batch_id, landed_at, pos, trim(product, ' ') AS product, brand, price, original_price,
       batch_ts, bp / 10000 AS discount, {_TIER} AS price_tier, {_FLAG} AS vs_mean,
       bp / 100 AS discount_pct, {_CLASS} AS product_class
FROM (SELECT *, {_BP} AS bp FROM ({_parsed_sql(source)}))"""


_ENRICHED = enriched_sql()
ENRICH_OFFERS_SQL = _ENRICHED
PREVIEW_OFFERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY batch_ts, batch_id, pos, landed_at) AS INTEGER) AS rank,
       batch_id, pos, product, brand, price, original_price, discount_pct, price_tier, vs_mean,
       product_class
FROM ({_ENRICHED}) ORDER BY batch_ts, batch_id, pos, landed_at LIMIT 20"""
RAW_BATCH_QUALITY_SQL = f"""
WITH p AS ({_PARSED}),
d AS (SELECT batch_id, landed_at, CAST(count(*) AS BIGINT) AS n_distinct
      FROM (SELECT DISTINCT batch_id, batch_ts, landed_at, pos, product, brand, price_text,
                            original_price_text FROM landed_offers)
      GROUP BY batch_id, landed_at)
SELECT p.batch_id, p.landed_at, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(*) FILTER (WHERE price_text = 'Preço indisponível') AS BIGINT) AS n_price_placeholder,
  CAST(count(*) FILTER (WHERE (price_text IS NULL OR price_text <> 'Preço indisponível')
                         AND price IS NULL) AS BIGINT) AS n_price_bad,
  CAST(count(*) FILTER (WHERE original_price_text = 'Original não disponível') AS BIGINT)
    AS n_original_placeholder,
  CAST(count(*) FILTER (WHERE (original_price_text IS NULL
                               OR original_price_text <> 'Original não disponível')
                         AND original_price IS NULL) AS BIGINT) AS n_original_bad,
  CAST(count(*) FILTER (WHERE original_price = 0) AS BIGINT) AS n_original_zero,
  CAST(count(*) FILTER (WHERE brand IS NULL OR brand = 'Marca não encontrada') AS BIGINT)
    AS n_brand_missing,
  CAST(count(*) FILTER (WHERE product IS NULL OR trim(product, ' ') = ''
                         OR product = 'Nome não encontrado') AS BIGINT) AS n_product_missing,
  CAST(count(*) - any_value(d.n_distinct) AS BIGINT) AS n_repeated,
  p.landed_at > max(p.batch_ts) + INTERVAL 24 HOUR AS late
FROM p JOIN d ON p.batch_id = d.batch_id AND p.landed_at = d.landed_at
GROUP BY p.batch_id, p.landed_at"""
QUARANTINE_UNPARSED_PRICES_SQL = f"""
WITH p AS ({_PARSED}),
m AS (SELECT *, price_text IS NOT NULL AND price_text <> 'Preço indisponível' AND price IS NULL AS bp_,
             original_price_text IS NOT NULL AND original_price_text <> 'Original não disponível'
               AND original_price IS NULL AS bo_ FROM p)
SELECT batch_id, landed_at, pos, product, brand, price_text, original_price_text,
       CASE WHEN bp_ AND bo_ THEN 'both' WHEN bp_ THEN 'price' ELSE 'original' END AS reason
FROM m WHERE bp_ OR bo_"""
LATEST_RAW_BATCH_SQL = """
SELECT * FROM landed_offers WHERE (landed_at, batch_id) =
  (SELECT max((landed_at, batch_id)) FROM landed_offers)"""
