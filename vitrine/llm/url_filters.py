"""Web captures judged by the filter lists that held when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.urls import host, path


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated list entries into intervals.

    ``entries`` has ``entry`` (a domain, or a domain with the beginning of a
    path), ``action`` and ``since``. An entry holds from its date until the
    next one for the same domain or path; ``remove`` ends one without another.
    Entries of the same date are settled by the greatest action. Rows with a
    null entry, action or date are left out. Adds ``until``, null where it
    still holds.
    """
    dated = entries.where("entry is not null and action is not null and since is not null")
    settled = dated.groupBy(F.lower(F.rtrim("entry", F.lit("/"))).alias("entry"), "since").agg(F.max("action").alias("action"))
    until = F.lead("since").over(Window.partitionBy("entry").orderBy("since"))
    return settled.withColumn("until", until).where("action != 'remove'")


def covering_entries(url: Column) -> Column:
    """What could be listed for an address: its host, the domains above it, and the host with each beginning of the path."""
    labels, steps = F.split(host(url), r"\."), F.filter(F.split(F.lower(path(url)), "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, k: F.concat_ws("/", host(url), F.array_join(F.slice(steps, F.lit(1), k + 1), "/")))
    return F.concat(domains, paths)


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add to each capture the list entry that applied at its fetch time.

    ``captures`` needs ``url`` and ``fetched_at``. Of several entries in force
    the longest decides, since it is the most specific. Adds ``entry``,
    ``since`` and ``action``, all null if nothing applied, the address has no
    host or a value is null; input columns with these names are replaced.
    Repeated rows stay repeated. Addresses are matched once for each fetch time,
    so a page fetched often at one time costs no more than its rows.
    """
    listed = validity(entries)
    asked = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    active = (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    judged = (
        asked.select("*", F.explode(covering_entries(F.col("url"))).alias("entry"))
        .join(listed, "entry")
        .where(active)
        .groupBy("url", "fetched_at")
        .agg(F.max(F.struct(F.length("entry").alias("n"), "entry", "since", "action")).alias("__judged"))
    )
    kept = [c for c in captures.columns if c not in ("entry", "since", "action")]
    return captures.select(*kept).join(judged, ["url", "fetched_at"], "left").select(*kept, "__judged.entry", "__judged.since", "__judged.action")
