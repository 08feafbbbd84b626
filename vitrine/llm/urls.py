"""Parts of web addresses as Spark columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Lower-case host without user, port and closing dot; null without one."""
    authority = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)
    name = F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r"\.?(?::\d*)?$", ""))
    return F.nullif(name, F.lit(""))


def path(url: Column) -> Column:
    """Path from its first slash, which an address without one has too."""
    found = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)", 1)
    return F.when(found == "", F.lit("/")).otherwise(found)


def canonical(url: Column) -> Column:
    """Address by which captures of one page meet: host without www, path and query; no scheme, port or fragment."""
    query = F.regexp_extract(F.trim(url), r"^[^?#]*(\?[^#]*)", 1)
    return F.concat(F.regexp_replace(host(url), r"^www\d*\.", ""), path(url), F.when(query == "?", F.lit("")).otherwise(query))
