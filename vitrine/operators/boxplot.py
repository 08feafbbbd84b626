"""Box-plot statistics per group, exact at any scale.

Values are whole numbers (prices, or percents as basis points). Each group is
first reduced to counts per distinct value (partial aggregation, so a group
holding a large share of all rows is combined map-side). A running sum over
the sorted distinct values of a group gives each value's range of ranks; the
value at 0-based index ``i`` is the smallest value whose running count
exceeds ``i``. The windows hold a group's distinct values, never its rows.

Two quantile rules are offered, both interpolating between neighbours:

- ``linear``: position ``(n - 1) p`` (Hyndman and Fan type 7).
- ``midpoint``: position ``n p - 0.5`` clamped to ``[0, n - 1]`` (type 5).

At p = 1/4, 1/2 and 3/4 both positions are whole quarters, so quartiles are
kept as exact integers in quarter units and fences in eighths, as wide
decimals that cannot overflow; floating point appears only in the final
division.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine import rules
from vitrine.operators.joins import join_per_key

_QUARTILES = (("q1", 1), ("median", 2), ("q3", 3))
_WIDE = "decimal(38,0)"


def _position4(n: Column, k: int, method: str) -> Column:
    """Four times the 0-based quantile position for p = k/4."""
    if method == "linear":
        return (n - 1) * k
    if method == "midpoint":
        return F.least(F.greatest(n * k - 2, F.lit(0)), (n - 1) * 4)
    raise ValueError(f"unknown quantile method: {method}")


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def value_counts(
    df: DataFrame, by: str | Sequence[str], value: Column, copies: Column | None = None
) -> DataFrame:
    """Per group and distinct value: its count, running count and the
    group's size. NULL keys and values are skipped. A row counts ``copies``
    times, by default once."""
    by = _keys(by)
    known = [F.col(k).isNotNull() for k in by]
    counted = (
        df.select(*by, value.cast(_WIDE).alias("v"), (F.lit(1) if copies is None else copies).alias("c"))
        .where(reduce(Column.__and__, known, F.col("v").isNotNull()))
        .groupBy(*by, "v")
        .agg(F.sum("c").alias("c"))
    )
    running = Window.partitionBy(by).orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counted.withColumns(
        {
            "cum": F.sum("c").over(running),
            "n": F.sum("c").over(Window.partitionBy(by)),
        }
    )


def quartiles4(counts: DataFrame, by: str | Sequence[str], method: str) -> DataFrame:
    """Per group: ``n`` and each quartile times four, as exact integers."""
    aggs = [F.first("n").alias("n")]
    for name, k in _QUARTILES:
        pos4 = _position4(F.col("n"), k, method)
        lo = F.call_function("div", pos4, F.lit(4))
        frac = pos4 % 4
        aggs.append(F.min(F.when(F.col("cum") > lo, F.col("v"))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("cum") > lo + 1, F.col("v"))).alias(f"_{name}_hi"))
        aggs.append(F.first(frac).alias(f"_{name}_frac"))
    grouped = counts.groupBy(*_keys(by)).agg(*aggs)
    out = [*_keys(by), "n"]
    for name, _ in _QUARTILES:
        lo, hi, frac = (F.col(f"_{name}_{x}") for x in ("lo", "hi", "frac"))
        interp = F.when(frac == 0, lo * 4).otherwise(lo * 4 + frac * (hi - lo))
        out.append(interp.alias(f"{name}4"))
    return grouped.select(*out)


def _fences8(q: DataFrame) -> DataFrame:
    """Add fences in eighths: q1 - 1.5 IQR and q3 + 1.5 IQR, times eight."""
    iqr4 = F.col("q34") - F.col("q14")
    reach = int(rules.WHISKER_IQR * 2)  # 1.5 IQR in eighths per quarter unit
    return q.withColumns(
        {
            "lower8": F.col("q14") * 2 - iqr4 * reach,
            "upper8": F.col("q34") * 2 + iqr4 * reach,
        }
    )


def box_stats(
    df: DataFrame,
    by: str | Sequence[str],
    value: Column,
    method: str = "linear",
    scale: int = 1,
    copies: Column | None = None,
) -> DataFrame:
    """Per group: ``n``, ``q1``, ``median``, ``q3``, ``whisker_lo``,
    ``whisker_hi`` and ``n_outliers`` of an integral ``value``; statistics
    are divided by ``scale`` (100 turns basis points into percents).

    Whiskers are the most extreme values within the fences, never inside the
    box; outliers lie strictly beyond a fence. A row counts ``copies`` times.
    """
    by = _keys(by)
    counts = value_counts(df, by, value, copies)
    fences = _fences8(quartiles4(counts, by, method))
    # Both sides are per-group value tables, far smaller than the rows.
    joined = counts.join(fences.drop("n"), by)
    inside = (F.col("v") * 8 >= F.col("lower8")) & (F.col("v") * 8 <= F.col("upper8"))
    stats = joined.groupBy(*by).agg(
        F.first("n").alias("n"),
        F.first("q14").alias("q14"),
        F.first("median4").alias("median4"),
        F.first("q34").alias("q34"),
        F.min(F.when(inside, F.col("v"))).alias("lo_in"),
        F.max(F.when(inside, F.col("v"))).alias("hi_in"),
        F.sum(F.when(~inside, F.col("c")).otherwise(0)).alias("n_outliers"),
    )
    def scaled(col: str, by_quarters: bool) -> Column:
        return (F.col(col) / F.lit(4 * scale if by_quarters else scale)).cast("double")

    q1, q3 = scaled("q14", True), scaled("q34", True)
    return stats.select(
        *by,
        F.col("n").cast("long").alias("n"),
        q1.alias("q1"),
        scaled("median4", True).alias("median"),
        q3.alias("q3"),
        F.least(scaled("lo_in", False), q1).alias("whisker_lo"),
        F.greatest(scaled("hi_in", False), q3).alias("whisker_hi"),
        F.col("n_outliers").cast("long").alias("n_outliers"),
    )


def outlier_rows(
    df: DataFrame, by: str, value: Column, method: str = "linear"
) -> DataFrame:
    """The rows of ``df`` whose value lies strictly beyond its group's fences,
    with ``side`` 'low' or 'high'. Rows with a NULL key or value never are.

    The per-group fences are joined back with a size check (one row per
    group), so a hot group is never shuffled into one task when the fences
    can be broadcast.
    """
    counts = value_counts(df, by, value)
    fences = _fences8(quartiles4(counts, by, method)).select(by, "lower8", "upper8")
    rows = df.withColumn("_v8", value.cast(_WIDE) * 8).where(
        F.col(by).isNotNull() & F.col("_v8").isNotNull()
    )
    joined = join_per_key(rows, fences, [by], "inner")
    side = F.when(F.col("_v8") < F.col("lower8"), "low").when(F.col("_v8") > F.col("upper8"), "high")
    return joined.withColumn("side", side).where(F.col("side").isNotNull()).drop(
        "_v8", "lower8", "upper8"
    )


def approx_quartiles(df: DataFrame, by: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per group: exact ``n`` and approximate ``q1``, ``median``, ``q3``.

    Uses mergeable quantile sketches (partial aggregation, bounded memory per
    group). Each result is an input value whose rank is within ``n /
    accuracy`` of the exact rank.
    """
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return (
        df.where(F.col(by).isNotNull() & F.col(value).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            by,
            "n",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("median"),
            F.col("_q")[2].alias("q3"),
        )
    )
