"""Jobs over stored listing-page captures and collection runs: field
extraction, the stability cut, alignment, run summaries, batch names and
landing of extracted raw offers as CSV batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators import captures, deliveries, naming, own_cards
from vitrine.operators.joins import join_per_key
from vitrine.session import work_area
from vitrine.sources import landing, tables


def extract_card_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.card_field_lists(tables.offer_pages(spark, tables_dir))


def cards_per_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.cards_per_capture(tables.offer_pages(spark, tables_dir))


def captures_until_stable(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = captures.cards_per_capture(tables.offer_pages(spark, tables_dir))
    return captures.captures_until_stable(counts)


def align_card_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of every capture, with no stability cut."""
    return captures.align_card_fields(captures.card_field_lists(tables.offer_pages(spark, tables_dir)))


def extract_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.extract_offers(tables.offer_pages(spark, tables_dir))


def misaligned_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.misaligned_captures(tables.offer_pages(spark, tables_dir))


def repair_shifted_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offers that were given another card's brand or prices, with those of their own."""
    return own_cards.repair_shifted_offers(tables.offer_pages(spark, tables_dir))


def drop_empty_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.drop_empty_runs(
        tables.offer_pages(spark, tables_dir), tables.scrape_runs(spark, tables_dir)
    )


def run_extraction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return captures.run_extraction_summary(
        tables.offer_pages(spark, tables_dir), tables.scrape_runs(spark, tables_dir)
    )


def name_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return naming.name_batches(tables.scrape_runs(spark, tables_dir))


NAME_BATCHES_SQL = """
SELECT run_id,
  'offers_' || section || '_' || strftime(started_at, '%d%m%Y')
  || CASE WHEN k = 0 THEN '' ELSE '_' || CAST(k AS VARCHAR) END AS batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY section, CAST(started_at AS DATE)
                                   ORDER BY started_at, run_id) - 1 AS k FROM scrape_runs)"""


def landed_batch_rows(pages: DataFrame, runs: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Raw batch rows of every run that yields offers, named so that no id in
    ``used_ids`` is reused, with ``pos`` numbering a batch's rows 1..n by
    page, capture and card, and ``batch_ts`` the run's start."""
    rows = captures.numbered_offers(pages)
    yielding = runs.join(rows.select("run_id").distinct(), "run_id", "left_semi")
    names = naming.name_new_batches(yielding, used_ids).join(
        runs.select("run_id", F.col("started_at").alias("batch_ts")), "run_id"
    )
    named = join_per_key(rows, names, ["run_id"], "inner")
    return named.select(
        "batch_id", "batch_ts", "pos", "product", "brand", "price_text", "original_price_text"
    )


def land_raw_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each run's offers, land them as one CSV batch per run under a
    name not used in ``landed_offers``, and read the landed files back."""
    rows = landed_batch_rows(
        tables.offer_pages(spark, tables_dir),
        tables.scrape_runs(spark, tables_dir),
        tables.landed_offers(spark, tables_dir).select("batch_id"),
    )
    landing_dir = work_area(spark, "landing")
    landing.write_raw_batches(rows, landing_dir)
    return landing.read_raw_batches(spark, landing_dir).select(
        "batch_id", "batch_ts", "pos", "product", "brand", "price_text", "original_price_text"
    )


def write_raw_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest delivery of every landed batch as CSV, one folder per
    batch, and read the files back."""
    raw = tables.landed_offers(spark, tables_dir)
    latest = deliveries.latest_per_batch(raw, "landed_at")
    landing_dir = work_area(spark, "landing")
    landing.write_raw_batches(latest, landing_dir)
    return landing.read_raw_batches(spark, landing_dir).select(
        "batch_id", "batch_ts", "pos", "product", "brand", "price_text", "original_price_text"
    )


WRITE_RAW_BATCH_SQL = """
SELECT batch_id, batch_ts, pos, product, brand, price_text, original_price_text FROM landed_offers
WHERE (batch_id, landed_at) IN
  (SELECT (batch_id, max(landed_at)) FROM landed_offers GROUP BY batch_id)"""
