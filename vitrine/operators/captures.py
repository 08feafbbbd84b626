"""From stored listing-page captures to raw offers.

A page is captured again after each scroll, and every capture repeats the
cards of the earlier ones. Field lists are extracted per capture with
regular expressions on the JVM. Captures are kept while the card count keeps
changing: the first capture whose count equals the previous one (the count
before the first capture is 0) ends the page. Each kept capture emits all its
cards again, one row per product item, the other fields taken by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine import rules
from vitrine.functions.html import card_fields, field_pattern, plain_markup
from vitrine.operators.joins import join_per_key
from vitrine.operators.parallelism import spread
from vitrine.session import stored_once

CAPTURE_KEYS = ["run_id", "page_no", "capture_seq"]
PAGE_KEYS = ["run_id", "page_no"]
FIELD_LISTS = list(rules.CARD_FIELD_COMPONENTS)  # products, brands, prices, originals


def card_field_lists(pages: DataFrame, *keep: str) -> DataFrame:
    """Per capture: the four ordered field lists (markup is dropped) and the
    columns named in ``keep``."""
    # its own step, so that the markup is reduced once for all four lists
    stripped = pages.select(*CAPTURE_KEYS, *keep, plain_markup(F.col("html")).alias("content"))
    fields = card_fields(F.col("content"))
    return stripped.select(*CAPTURE_KEYS, *keep, *[fields[name].alias(name) for name in FIELD_LISTS])


def cards_per_capture(pages: DataFrame) -> DataFrame:
    """Per capture: ``n_cards``, the number of product description elements
    (counted from the matches alone; their text is not cleaned)."""
    pattern = field_pattern(rules.CARD_FIELD_COMPONENTS["products"])
    matches = F.regexp_extract_all(plain_markup(F.col("html")), F.lit(pattern), 1)
    return pages.select(*CAPTURE_KEYS, F.size(matches).cast("int").alias("n_cards"))


def _cut_by_window(counts: DataFrame) -> DataFrame:
    """The stability cut with a window per page, for pages whose capture
    numbers have gaps (the window finds each capture's predecessor)."""
    page = Window.partitionBy(*PAGE_KEYS).orderBy("capture_seq")
    previous = F.lag("n_cards", 1, 0).over(page)
    stopped = F.max(F.when(F.col("n_cards") == previous, 1).otherwise(0)).over(
        page.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumn("_stopped", stopped).where(F.col("_stopped") == 0).drop("_stopped")


def stable_capture_keys(counts: DataFrame) -> DataFrame:
    """Keys of the captures kept by the stability cut.

    For a page numbered without gaps, the previous capture of ``seq`` is
    ``seq - 1``: it is found by an equi-join on the unique capture key, so a
    page with very many captures is spread over the whole cluster like any
    other. The first unchanged count of each page is a partial ``min``, and
    the per-page table (first capture, stop) is joined back with a
    size-checked broadcast. Pages with gaps in their numbering, if any, use
    a window over that page's captures instead.
    """
    # Four integers per capture, reused by every step below: kept once.
    narrow = stored_once(counts.select(*CAPTURE_KEYS, "n_cards"))
    first = F.min("capture_seq")
    pages = narrow.groupBy(*PAGE_KEYS).agg(
        first.alias("_first"),
        (F.max("capture_seq") - first + 1 == F.count(F.lit(1))).alias("_dense"),
    )
    paged = join_per_key(narrow, pages, PAGE_KEYS, "inner")
    dense = paged.where(F.col("_dense")).withColumn("_seq", F.col("capture_seq").cast("long"))
    previous = dense.select(
        *PAGE_KEYS, (F.col("_seq") + 1).alias("_seq"), F.col("n_cards").alias("_prev")
    )
    linked = dense.join(previous, [*PAGE_KEYS, "_seq"], "left")
    prev_cards = F.when(F.col("capture_seq") == F.col("_first"), F.lit(0)).otherwise(F.col("_prev"))
    stops = (
        linked.where(F.col("n_cards") == prev_cards)
        .groupBy(*PAGE_KEYS)
        .agg(F.min("capture_seq").alias("_stop"))
    )
    kept_dense = join_per_key(dense, stops, PAGE_KEYS, "left").where(
        F.col("_stop").isNull() | (F.col("capture_seq") < F.col("_stop"))
    )
    gappy = paged.where(~F.col("_dense")).select(*CAPTURE_KEYS, "n_cards")
    kept_gappy = _cut_by_window(gappy)
    return kept_dense.select(*CAPTURE_KEYS).unionByName(kept_gappy.select(*CAPTURE_KEYS))


def captures_until_stable(counts: DataFrame) -> DataFrame:
    """Keep each page's captures before its first unchanged card count.

    ``counts`` holds ``run_id, page_no, capture_seq, n_cards`` and any other
    columns, which are kept. Rows are matched to the kept keys by a
    semi-join on the unique capture key.
    """
    return counts.join(stable_capture_keys(counts), CAPTURE_KEYS, "left_semi")


def page_field_lists(pages: DataFrame) -> DataFrame:
    """Field lists of every capture; when the scan arrives in too few
    partitions to parse in parallel, the markup is spread first."""
    return card_field_lists(spread(pages))


def kept_field_lists(pages: DataFrame) -> DataFrame:
    """Field lists of the kept captures only. Every capture is parsed once:
    its lists are stored, the cut runs on their lengths, and a size-checked
    semi-join on the unique capture key picks the lists of kept captures."""
    return lists_until_stable(stored_once(page_field_lists(pages)))


def lists_until_stable(lists: DataFrame) -> DataFrame:
    """The field lists of kept captures among those of all captures."""
    counts = lists.select(*CAPTURE_KEYS, F.size("products").cast("int").alias("n_cards"))
    return join_per_key(lists, stable_capture_keys(counts), CAPTURE_KEYS, "left_semi")


def with_lengths(lists: DataFrame) -> DataFrame:
    """Add ``n_products``, ``n_brands``, ``n_prices``, ``n_originals`` and
    ``aligned`` (all four lists of equal length)."""
    sizes = {f"n_{name}": F.size(name).cast("int") for name in FIELD_LISTS}
    aligned = (
        (F.col("n_products") == F.col("n_brands"))
        & (F.col("n_products") == F.col("n_prices"))
        & (F.col("n_products") == F.col("n_originals"))
    )
    return lists.withColumns(sizes).withColumn("aligned", aligned)


def align_card_fields(lists: DataFrame, *keep: str) -> DataFrame:
    """One row per product item of each capture; item ``i`` of the other
    lists, or its placeholder when that list is shorter. Surplus items of
    longer lists are dropped, so a missing element shifts later values.
    Columns named in ``keep`` are copied to every row."""
    sized = with_lengths(lists)
    exploded = sized.select(
        *CAPTURE_KEYS, "brands", "prices", "originals", "aligned", *keep,
        F.posexplode("products").alias("_i", "product"),
    )
    return exploded.select(
        *CAPTURE_KEYS,
        (F.col("_i") + 1).cast("int").alias("card_no"),
        "product",
        F.coalesce(F.get("brands", F.col("_i")), F.lit(rules.BRAND_PLACEHOLDER)).alias("brand"),
        F.coalesce(F.get("prices", F.col("_i")), F.lit(rules.PRICE_PLACEHOLDER)).alias(
            "price_text"
        ),
        F.coalesce(F.get("originals", F.col("_i")), F.lit(rules.ORIGINAL_PLACEHOLDER)).alias(
            "original_price_text"
        ),
        "aligned",
        *keep,
    )


def extract_offers(pages: DataFrame) -> DataFrame:
    """Raw offers of every kept capture; runs without cards yield nothing."""
    return align_card_fields(kept_field_lists(pages))


def numbered_offers(pages: DataFrame) -> DataFrame:
    """The rows of ``extract_offers`` with ``pos``, which numbers a run's rows
    from 1 by page, capture and card.

    A row's number is its card's plus the cards of the run's earlier pages and
    of the page's earlier captures: running sums over one row per page of a run
    and one per capture of a page. Offers themselves are never sorted."""
    lists = kept_field_lists(pages)
    cards = lists.select(*CAPTURE_KEYS, F.size("products").cast("long").alias("_n"))

    def earlier(keys: str | list[str], order: str):
        rows = Window.partitionBy(keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(rows), F.lit(0))

    per_page = cards.groupBy(*PAGE_KEYS).agg(F.sum("_n").alias("_n")).select(
        *PAGE_KEYS, earlier("run_id", "page_no").alias("_pages")
    )
    offsets = cards.withColumn("_captures", earlier(PAGE_KEYS, "capture_seq")).join(per_page, PAGE_KEYS).select(
        *CAPTURE_KEYS, (F.col("_captures") + F.col("_pages")).alias("_before")
    )
    rows = align_card_fields(lists.join(offsets, CAPTURE_KEYS), "_before")
    return rows.withColumn("pos", F.col("_before") + F.col("card_no")).drop("_before")


def misaligned_captures(pages: DataFrame) -> DataFrame:
    """Kept captures whose four field lists differ in length."""
    sized = with_lengths(kept_field_lists(pages))
    return sized.where(~F.col("aligned")).select(
        *CAPTURE_KEYS, "n_products", "n_brands", "n_prices", "n_originals"
    )


def run_rows(pages: DataFrame) -> DataFrame:
    """Per run with pages: offer rows yielded by its kept captures."""
    kept = captures_until_stable(cards_per_capture(spread(pages)))
    return kept.groupBy("run_id").agg(F.sum("n_cards").cast("long").alias("n_rows"))


def drop_empty_runs(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs whose kept captures hold at least one card, with ``n_rows``."""
    rows = run_rows(pages).where(F.col("n_rows") > 0)
    return rows.join(runs.select("run_id"), "run_id", "left_semi")


def run_extraction_summary(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: pages and captures stored, captures kept, rows yielded and
    misaligned kept captures; zeros for runs without pages."""
    lists = with_lengths(page_field_lists(pages))
    # A few integers per capture, used by the cut and the sums: stored once so
    # that the markup is parsed once.
    counts = stored_once(lists.select(*CAPTURE_KEYS, F.col("n_products").alias("n_cards"), "aligned"))
    kept = captures_until_stable(counts)
    stored = pages.groupBy("run_id").agg(
        F.countDistinct("page_no").alias("n_pages"), F.count(F.lit(1)).alias("n_captures")
    )
    kept_stats = kept.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_kept"),
        F.sum("n_cards").alias("n_rows"),
        F.sum(F.when(~F.col("aligned"), 1).otherwise(0)).alias("n_misaligned"),
    )
    out = runs.select("run_id", "section", "status").join(stored, "run_id", "left").join(
        kept_stats, "run_id", "left"
    )
    return out.select(
        "run_id", "section", "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_pages", "n_captures", "n_kept", "n_rows", "n_misaligned")],
    )
