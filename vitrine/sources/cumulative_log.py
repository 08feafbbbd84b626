"""The old cumulative CSV log of enriched offers.

Every run appended a header line and its rows, in one of two column layouts,
so a row's layout is that of the last header before it. Fields may hold line
breaks, so a record may span lines, and a large file is still read in parallel:
each block of it is looked at on its own, and what a block needs to know of the
ones before it (whether a quoted field is open, where the current record began
and under which header) is carried over from one small row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine import rules, schema
from vitrine.session import stored_once
from vitrine.sources.legacy import ENRICHED_HEADERS, SERVING_HEADERS

LAYOUTS = (ENRICHED_HEADERS, SERVING_HEADERS)
_BLOCK = ["file", "block"]


def _header_line(layout: tuple) -> str:
    return ",".join(header for header, _ in layout)


def _carried(lines: DataFrame, value: str, combine) -> DataFrame:
    """Per block: ``combine`` of ``value`` over all blocks before it, in the order of the log."""
    before = Window.orderBy(*_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return lines.select(*_BLOCK, combine(value).over(before).alias("carried"))


def _last(value: str) -> Column:
    return F.last(value, ignorenulls=True)


def numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """Records of the log as text, each with the number of its ``layout``.

    Headers themselves are left out, as are rows before the first header.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"')))).alias("quotes"),
    )
    lines = stored_once(lines)
    so_far = Window.partitionBy(*_BLOCK).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy(*_BLOCK).orderBy("line")

    # a line begins a record where all quotes before it are closed
    quotes = lines.groupBy(*_BLOCK).agg(F.sum("quotes").alias("quotes"))
    opened = F.coalesce(F.sum("quotes").over(so_far), F.lit(0)) + F.coalesce("carried", F.lit(0))
    begun = lines.join(F.broadcast(_carried(quotes, "quotes", F.sum)), _BLOCK).withColumn("begins", opened % 2 == 0).drop("carried")

    layout = F.lit(None).cast("int")
    for number, columns in enumerate(LAYOUTS):
        layout = F.when(F.col("value") == _header_line(columns), number).otherwise(layout)
    place = F.struct(*_BLOCK, "line")
    marked = begun.withColumns({
        "header": F.when(F.col("begins"), layout),
        "start": F.when(F.col("begins"), place),
    })
    ends = marked.groupBy(*_BLOCK).agg(
        F.max_by("header", F.when(F.col("header").isNotNull(), F.col("line"))).alias("header"),
        F.max("start").alias("start"),
    )
    ends = stored_once(ends)
    for value in ("header", "start"):
        carried = F.broadcast(_carried(ends, value, _last))
        marked = marked.join(carried, _BLOCK).withColumn(
            "layout" if value == "header" else "record", F.coalesce(_last(value).over(here), "carried")
        ).drop("carried")
    rows = marked.where(F.col("header").isNull() & F.col("layout").isNotNull())
    # most records are one line; only the others have to be put together
    whole = F.col("begins") & (F.col("quotes") % 2 == 0)
    parts = rows.where(~whole).groupBy("record", "layout").agg(
        F.array_sort(F.collect_list(F.struct(place.alias("place"), "value"))).alias("lines")
    )
    joined = parts.select(F.array_join(F.col("lines.value"), "\n").alias("text"), "layout")
    return rows.where(whole).select(F.col("value").alias("text"), "layout").unionByName(joined)


def read_cumulative_log(spark: SparkSession, path: str) -> DataFrame:
    """Enriched offers of the log, one row per record, each value under its own name.

    Columns that a record's layout lacks are NULL, and so are empty fields.
    Prices written with a closing ``.0`` become whole numbers again. A log in
    several files is read in the order of their names.
    """
    names = [c for c in schema.HISTORY_COLUMNS if c in {name for _, name in ENRICHED_HEADERS}]
    options = {"quote": '"', "escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": "", "maxCharsPerColumn": "-1"}
    records, read = numbered_records(spark, path), None
    for number, layout in enumerate(LAYOUTS):
        fields = ", ".join(f"{name} string" for _, name in layout)
        part = records.where(F.col("layout") == number).select(F.from_csv("text", fields, options).alias("r")).select("r.*")
        part = part.select(*[_typed(name) if name in part.columns else F.lit(None).cast(schema.HISTORY[name].dataType).alias(name) for name in names])
        read = part if read is None else read.unionByName(part)
    return read


def _typed(name: str) -> Column:
    text = F.nullif(F.col(name), F.lit(""))
    if name in ("price", "original_price"):
        value = F.regexp_replace(text, r"\.0$", "").try_cast("long")
    elif name == "batch_ts":
        value = F.to_timestamp_ntz(text, F.lit(rules.BATCH_TIME_FORMAT))
    else:
        value = text.try_cast(schema.HISTORY[name].dataType)
    return value.alias(name)
