"""Not-modified records of a web archive, resolved to the responses they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.urls import canonical

# headers by which a not-modified answer may update the stored response
UPDATED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
VALIDATORS = ("etag", "last-modified")


def _names_in_lower_case(headers: Column) -> Column:
    pairs = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))), lambda e: F.struct(F.lower(e["key"]), e["value"]))
    # of names that differ only in case the last one counts
    return F.aggregate(pairs, F.create_map().cast("map<string,string>"), lambda m, e: F.map_concat(F.map_filter(m, lambda k, _: k != e["col1"]), F.map_from_arrays(F.array(e["col1"]), F.array(e["value"]))))


def _strong(validator: Column) -> Column:
    return F.regexp_replace(validator, r"^\s*W/", "")


def resolve_revisits(records: DataFrame, period: str = "day") -> DataFrame:
    """Every not-modified record with the latest earlier full response for its address.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``status`` and
    ``headers``. Status 200 is a full response and 304 a revisit; others don't
    count. Addresses are compared in canonical form. Of responses at one time,
    the greatest id is the latest, and a revisit follows the responses of its
    own time.

    Returns the revisits' ``record_id``, ``url`` and ``captured_at`` with
    ``response_id``, ``outcome`` and ``headers``. The outcome is ``resolved``;
    ``changed`` if an ETag or Last-Modified that both have differs, so that the
    response can't be the one meant; or ``missing`` if there is no earlier
    response or the address or time is null. Resolved headers are the
    response's with those updated that a 304 may update; otherwise they are the
    revisit's own. Names come in lower case.

    Records are put in order within a ``period`` of each address, and only the
    last response of a period is handed on to later ones, so an address with a
    large share of all records is spread over many tasks.
    """
    rows = records.select(
        "record_id", "url", "captured_at", "status", _names_in_lower_case(F.col("headers")).alias("headers"),
        canonical(F.col("url")).alias("page"), F.date_trunc(period, "captured_at").alias("period"),
    ).where("status in (200, 304)")
    response = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", "headers"))
    usable = rows.withColumn("response", response)
    so_far = Window.partitionBy("page", "period").orderBy("captured_at", "status", "record_id")
    in_period = usable.withColumn("latest", F.last("response", ignorenulls=True).over(so_far)).where("status = 304")
    last = F.max_by("response", F.when(F.col("status") == 200, F.struct("captured_at", "record_id")))
    periods = usable.where("page is not null").groupBy("page", "period").agg(last.alias("response")).withColumn(
        "before", F.last("response", ignorenulls=True).over(Window.partitionBy("page").orderBy("period").rowsBetween(Window.unboundedPreceding, -1))
    )
    found = in_period.join(periods.select("page", "period", "before"), ["page", "period"], "left")
    known = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    found = found.withColumn("found", F.when(known, F.coalesce("latest", "before")))
    theirs = F.col("found")["headers"]
    # a 304 answer compares ETags weakly, so a leading W/ makes no difference
    differs = [F.coalesce(_strong(F.col("headers")[v]) != _strong(theirs[v]), F.lit(False)) for v in VALIDATORS]
    outcome = F.when(F.col("found").isNull(), "missing").when(differs[0] | differs[1], "changed").otherwise("resolved")
    updates = F.map_filter("headers", lambda name, _: name.isin(*UPDATED))
    merged = F.map_concat(F.map_filter(theirs, lambda name, _: ~F.map_contains_key(updates, name)), updates)
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at",
        F.when(F.col("outcome") == "resolved", F.col("found")["record_id"]).alias("response_id"),
        "outcome",
        F.when(F.col("outcome") == "resolved", merged).otherwise(F.col("headers")).alias("headers"),
    )
