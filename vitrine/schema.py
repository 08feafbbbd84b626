"""Declared schemas of every table the package reads or writes.

Schemas are always declared, never inferred: inference costs an extra pass
over the data and turns text keys such as ``01082025`` into numbers.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw offers as landed: every value still text, plus the batch bookkeeping.
LANDED = _struct(
    ("batch_id", StringType()),
    ("batch_ts", TimestampNTZType()),
    ("landed_at", TimestampNTZType()),
    ("pos", LongType()),
    ("product", StringType()),
    ("brand", StringType()),
    ("price_text", StringType()),
    ("original_price_text", StringType()),
)

# Raw offers of one batch as written to a landing CSV file (no landed_at:
# the file's own modification time plays that part).
RAW_BATCH = _struct(
    ("batch_id", StringType()),
    ("batch_ts", TimestampNTZType()),
    ("pos", LongType()),
    ("product", StringType()),
    ("brand", StringType()),
    ("price_text", StringType()),
    ("original_price_text", StringType()),
)

# Enriched offers in stored order.
HISTORY = _struct(
    ("batch_id", StringType()),
    ("pos", LongType()),
    ("product", StringType()),
    ("brand", StringType()),
    ("price", LongType()),
    ("original_price", LongType()),
    ("batch_ts", TimestampNTZType()),
    ("discount", DoubleType()),
    ("price_tier", StringType()),
    ("vs_mean", StringType()),
    ("discount_pct", DoubleType()),
    ("product_class", StringType()),
)
HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

# The ten enriched columns of the snapshot and the cumulative log, in the
# order the files store them.
ENRICHED_TEN = [
    "product",
    "brand",
    "price",
    "original_price",
    "batch_ts",
    "discount",
    "price_tier",
    "vs_mean",
    "discount_pct",
    "product_class",
]

# Serving rows for SQL tables: prices as doubles and the time as text.
SERVING = _struct(
    ("product", StringType()),
    ("price", DoubleType()),
    ("original_price", DoubleType()),
    ("discount", DoubleType()),
    ("discount_pct", DoubleType()),
    ("price_tier", StringType()),
    ("product_class", StringType()),
    ("batch_ts", StringType()),
)
SERVING_COLUMNS = [f.name for f in SERVING.fields]

# Stored captures of sale listing pages.
PAGES = _struct(
    ("run_id", LongType()),
    ("page_no", IntegerType()),
    ("capture_seq", IntegerType()),
    ("captured_at", TimestampNTZType()),
    ("url", StringType()),
    ("html", StringType()),
)

SCRAPE_RUNS = _struct(
    ("run_id", LongType()),
    ("section", StringType()),
    ("started_at", TimestampNTZType()),
    ("finished_at", TimestampNTZType()),
    ("trigger", StringType()),
    ("status", StringType()),
)

SAVED_SELECTIONS = _struct(
    ("selection_id", LongType()),
    ("classes", ArrayType(StringType(), True)),
    ("tier", StringType()),
    ("brand", StringType()),
    ("pct_lo", IntegerType()),
    ("pct_hi", IntegerType()),
)

# Raw offers extracted from captures, one row per card of a kept capture.
EXTRACTED = _struct(
    ("run_id", LongType()),
    ("page_no", IntegerType()),
    ("capture_seq", IntegerType()),
    ("card_no", IntegerType()),
    ("product", StringType()),
    ("brand", StringType()),
    ("price_text", StringType()),
    ("original_price_text", StringType()),
    ("aligned", BooleanType()),
)

TABLE_SCHEMAS = {
    "landed_offers": LANDED,
    "offer_history": HISTORY,
    "offer_pages": PAGES,
    "scrape_runs": SCRAPE_RUNS,
    "saved_selections": SAVED_SELECTIONS,
}
