"""Files in the Portuguese-header CSV layout of earlier offer exports, so
that existing raw captures and enriched exports can be read and written.

Raw files hold four text columns under Portuguese headers and are named by
batch (``<batch>.csv``); enriched files hold ten columns with the processing
time as day-first text; serving exports hold eight columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrine.functions.formatting import in_utc
from vitrine import rules, schema
from vitrine.sources.landing import CSV_OPTIONS, READ_OPTIONS

# Column headers of the Portuguese-header files, in file order, each with our name.
RAW_HEADERS = (
    ("Produto", "product"),
    ("Marca", "brand"),
    ("Preço", "price_text"),
    ("Preço Original", "original_price_text"),
)
ENRICHED_HEADERS = (
    ("Produto", "product"),
    ("Marca", "brand"),
    ("Preço", "price"),
    ("Preço Original", "original_price"),
    ("Data", "batch_ts"),
    ("Desconto", "discount"),
    ("Categoria Luxo", "price_tier"),
    ("Media", "vs_mean"),
    ("Desconto Percentual", "discount_pct"),
    ("Classificação", "product_class"),
)
SERVING_HEADERS = (
    ("Produto", "product"),
    ("Preço", "price"),
    ("Preço Original", "original_price"),
    ("Desconto", "discount"),
    ("Desconto Percentual", "discount_pct"),
    ("Categoria Luxo", "price_tier"),
    ("Classificação", "product_class"),
    ("Data", "batch_ts"),
)


def _text_schema(headers) -> StructType:
    return StructType([StructField(h, StringType(), True) for h, _ in headers])


def read_raw_files(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Raw offers from Portuguese-header files, as landed offers: ``batch_id``
    is the file name without ``.csv``, ``batch_ts`` and ``landed_at`` the
    file's modification time, ``pos`` the row's line order in its file.

    A file is parsed by one task (records may span lines), so numbering its
    rows by a window per file adds no skew beyond the read itself.
    """
    rows = (
        spark.read.options(**READ_OPTIONS)
        .option("pathGlobFilter", pattern)
        .schema(_text_schema(RAW_HEADERS))
        .csv(folder)
        .select(
            *[F.col(f"`{h}`").alias(name) for h, name in RAW_HEADERS],
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_name").alias("_name"),
            in_utc(F.col("_metadata.file_modification_time")).alias("_mtime"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    in_file = Window.partitionBy("_file").orderBy("_seq")
    return rows.select(
        F.regexp_replace("_name", r"\.csv$", "").alias("batch_id"),
        F.col("_mtime").alias("batch_ts"),
        F.col("_mtime").alias("landed_at"),
        F.row_number().over(in_file).cast("long").alias("pos"),
        *[name for _, name in RAW_HEADERS],
    )


def write_enriched_files(offers: DataFrame, path: str, mode: str = "append") -> None:
    """Enriched offers in the Portuguese-header ten-column layout."""
    out = offers.select(*[F.col(name).alias(h) for h, name in ENRICHED_HEADERS])
    out.write.mode(mode).options(
        **{**CSV_OPTIONS, "timestampNTZFormat": rules.BATCH_TIME_FORMAT}
    ).csv(path)


def read_enriched_files(spark: SparkSession, path: str) -> DataFrame:
    """Enriched offers from Portuguese-header ten-column files. Whole prices written
    as floats (``5130.0``) are read back as integers."""
    raw = spark.read.options(**READ_OPTIONS).schema(_text_schema(ENRICHED_HEADERS)).csv(path)
    typed = {f.name: f.dataType for f in schema.HISTORY.fields}

    def convert(header: str, name: str):
        col = F.col(f"`{header}`")
        if name in ("price", "original_price"):
            return col.try_cast("double").try_cast("long").alias(name)
        if name == "batch_ts":
            return F.to_timestamp_ntz(col, F.lit(rules.BATCH_TIME_FORMAT)).alias(name)
        return col.try_cast(typed[name]).alias(name)

    return raw.select(*[convert(h, name) for h, name in ENRICHED_HEADERS])


def write_serving_files(serving: DataFrame, path: str, mode: str = "append") -> None:
    """Serving rows (see ``operators.history.serving_projection``) in the
    Portuguese-header eight-column layout."""
    out = serving.select(*[F.col(name).alias(h) for h, name in SERVING_HEADERS])
    out.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def newest_file(spark: SparkSession, folder: str, pattern: str = "*.csv") -> str:
    """Path of the most recently modified file matching ``pattern`` (ties to
    the greatest path), from the file listing alone. Raises when none."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    row = files.agg(F.max(F.struct("modificationTime", "path")).alias("k")).first()
    if row is None or row["k"] is None:
        raise FileNotFoundError(f"no file matching {pattern} in {folder}")
    return row["k"]["path"]


def read_newest_raw_file(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Raw offers of the newest Portuguese-header file in ``folder``."""
    path = newest_file(spark, folder, pattern)
    directory, name = path.rsplit("/", 1)
    return read_raw_files(spark, directory, name)
