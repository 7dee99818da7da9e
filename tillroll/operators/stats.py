"""Exact statistics that stay distributed.

Quantiles follow one definition everywhere: with the ``n`` values sorted, the
``q``-quantile sits at zero-based position ``p = (n - 1) q``; with
``lo = floor(p)`` and ``hi = ceil(p)`` it is ``(hi - p) * x[lo] + (p - lo) * x[hi]``
(just ``x[lo]`` when ``lo == hi`` or the two neighbours are equal).  This is
the interpolation of Spark's ``percentile``.

Values are first reduced to ``(value, count)`` pairs by a shuffle aggregate
with map-side combining.  When the number of distinct values is within
``buffer_limit`` (measured, not assumed), one task may hold them all and
``percentile`` with a frequency runs directly.  Beyond that, the pairs are
range-partitioned, each range is counted, and only the ranges that contain a
wanted position are scanned in order - no task ever holds more than one range.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint

DEFAULT_BUFFER_LIMIT = 1_000_000
_PART_SHIFT = 33


def interpolate(p: float, lo_value: float, hi_value: float) -> float:
    lo, hi = math.floor(p), math.ceil(p)
    if lo == hi or lo_value == hi_value:
        return lo_value
    return (hi - p) * lo_value + (p - lo) * hi_value


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """``(v, c)``: distinct non-null, non-NaN values of ``column`` with counts."""
    v = F.col(column).cast("double")
    return (
        df.select(v.alias("v"))
        .where(F.col("v").isNotNull() & ~F.isnan("v"))
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("c"))
    )


def exact_quantiles(
    df: DataFrame, column: str, probabilities, buffer_limit: int | None = None
) -> tuple[int, list]:
    """``(n, [quantile per probability])`` of ``column``; ``None`` values when empty."""
    probs = [float(p) for p in probabilities]
    limit = DEFAULT_BUFFER_LIMIT if buffer_limit is None else buffer_limit
    counts = checkpoint(value_counts(df, column))
    summary = counts.agg(F.count(F.lit(1)).alias("d"), F.sum("c").alias("n")).first()
    n = int(summary["n"] or 0)
    if n == 0:
        return 0, [None] * len(probs)
    if summary["d"] <= limit:
        row = counts.agg(F.percentile("v", probs, F.col("c")).alias("q")).first()
        return n, [float(x) for x in row["q"]]
    return n, _ranged_quantiles(counts, n, probs)


def _ranged_quantiles(counts: DataFrame, n: int, probs: list[float]) -> list[float]:
    spark = counts.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpoint(
        counts.repartitionByRange(parts, "v")
        .sortWithinPartitions("v")
        .withColumn("_part", F.shiftright(F.monotonically_increasing_id(), _PART_SHIFT))
    )
    sizes = sorted(
        (r["_part"], r["size"])
        for r in ranged.groupBy("_part").agg(F.sum("c").alias("size")).collect()
    )
    offsets, start = {}, 0
    bounds = []
    for part, size in sizes:
        offsets[part] = start
        bounds.append((part, start, start + size))
        start += size

    positions = {}
    for p in probs:
        pos = (n - 1) * p
        for t in {math.floor(pos), math.ceil(pos)}:
            positions[t] = None
    by_part: dict[int, list[int]] = {}
    for t in positions:
        for part, lo, hi in bounds:
            if lo <= t < hi:
                by_part.setdefault(part, []).append(t)
                break
    for part, wanted in by_part.items():
        # One range partition, ordered: bounded by the range size, not by n.
        w = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = ranged.where(F.col("_part") == part).withColumn("_cum", F.sum("c").over(w))
        before = F.lit(offsets[part]) + F.col("_cum") - F.col("c")
        hit = None
        for t in wanted:
            cond = (before <= t) & (F.lit(t) < before + F.col("c"))
            hit = cond if hit is None else hit | cond
        rows = local.where(hit).select("v", before.alias("b"), "c").collect()
        for t in wanted:
            for r in rows:
                if r["b"] <= t < r["b"] + r["c"]:
                    positions[t] = float(r["v"])
                    break
    out = []
    for p in probs:
        pos = (n - 1) * p
        out.append(interpolate(pos, positions[math.floor(pos)], positions[math.ceil(pos)]))
    return out


def group_medians(df: DataFrame, key: str, value: str, alias: str = "median_price") -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middles when even).

    ``median`` aggregates partially on the map side; its buffer per key holds
    the key's distinct values with counts, so a key with a huge number of rows
    but few distinct prices stays cheap.
    """
    return df.groupBy(key).agg(F.median(F.col(value).cast("double")).alias(alias))


def summary_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with count, mean, sample std, min and max of each column."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    return df.agg(*aggs)


# Money is summed as DECIMAL(18,4): the sum is exact at four decimal places and
# does not depend on the order in which partitions are combined.
MONEY_TYPE = "decimal(18,4)"


def money(c):
    return c.cast(MONEY_TYPE)


def money_sum(c):
    """Exact sum of amounts at four decimal places, returned as a double."""
    return F.sum(c.cast(MONEY_TYPE)).cast("double")


def column_quantiles(
    df: DataFrame, columns: list[str], probabilities, buffer_limit: int | None = None
) -> dict[str, tuple[int, list]]:
    """Exact quantiles of several columns with one shuffle of ``(column, value)`` pairs.

    Returns ``{column: (n, [quantiles])}``.  A column whose distinct values
    exceed ``buffer_limit`` falls back to the range-partitioned search.
    """
    probs = [float(p) for p in probabilities]
    limit = DEFAULT_BUFFER_LIMIT if buffer_limit is None else buffer_limit
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v"))
                    for c in columns
                ]
            )
        ).alias("p")
    ).select("p.column", "p.v")
    counts = checkpoint(
        pairs.where(F.col("v").isNotNull() & ~F.isnan("v"))
        .groupBy("column", "v")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    # One row per column: bounded by the number of columns asked for.
    sizes = {
        r["column"]: (int(r["n"]), int(r["d"]))
        for r in counts.groupBy("column")
        .agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d"))
        .collect()
    }
    out = {c: (0, [None] * len(probs)) for c in columns}
    fast = [c for c, (_, d) in sizes.items() if d <= limit]
    if fast:
        for r in (
            counts.where(F.col("column").isin(fast))
            .groupBy("column")
            .agg(F.percentile("v", probs, F.col("c")).alias("q"))
            .collect()
        ):
            out[r["column"]] = (sizes[r["column"]][0], [float(x) for x in r["q"]])
    for c, (n, d) in sizes.items():
        if d > limit:
            out[c] = (n, _ranged_quantiles(counts.where(F.col("column") == c).select("v", "c"), n, probs))
    return out
