"""Global ranking without a single-partition window.

``ntile`` over ``Window.orderBy(...)`` moves every row into one task.  Here the
rows are range-partitioned on the full sort key (so one hot metric value is
still split by the tie-breaker), sorted within each range, and numbered with
``monotonically_increasing_id`` (which encodes the range and the position in
it).  The numbered table is checkpointed so that the ranges are fixed once and
a recomputed task sees the same numbering.  Each range's size is counted, the
offsets (one per range, a bounded table) are broadcast, and the global
position is offset plus local position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint

_PART_SHIFT = 33
_LOCAL_MASK = (1 << _PART_SHIFT) - 1

# Rows per range partition when the number of ranges is chosen from the data.
ROWS_PER_RANGE = 1_000_000


def global_positions(
    df: DataFrame, order_cols: list[str], pos_col: str = "_pos", partitions: int | None = None
) -> tuple[DataFrame, int]:
    """``(df + pos_col, n)``: zero-based position of each row in ``order_cols`` order.

    The order must be total (include a unique tie-breaker) for positions to be
    reproducible.
    """
    spark = df.sparkSession
    if partitions is None:
        cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
        partitions = max(1, min(cap, -(-df.count() // ROWS_PER_RANGE)))
    parts = partitions
    numbered = checkpoint(
        df.repartitionByRange(parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    part = F.shiftright("_rid", _PART_SHIFT)
    # One row per range partition: a table bounded by the partition count.
    sizes = sorted(
        (r["_part"], r["_size"])
        for r in numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size")).collect()
    )
    rows, n = [], 0
    for p, size in sizes:
        rows.append((p, n))
        n += size
    offsets = spark.createDataFrame(rows or [(0, 0)], "_part bigint, _offset bigint")
    ranked = (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + F.col("_rid").bitwiseAND(F.lit(_LOCAL_MASK)))
        .drop("_part", "_offset", "_rid")
    )
    return ranked, int(n)


def ntile_from_position(pos: Column, n: int, tiles: int = 4) -> Column:
    """The tile of zero-based position ``pos`` among ``n`` rows, as ``ntile`` gives.

    With ``b = n div tiles`` and ``m = n mod tiles`` the first ``m`` tiles hold
    ``b + 1`` rows and the rest ``b``.
    """
    b, m = divmod(n, tiles)
    big = m * (b + 1)
    first = F.call_function("div", pos, F.lit(b + 1)) + 1
    if b == 0:
        return first.cast("int")
    rest = F.lit(m) + F.call_function("div", pos - F.lit(big), F.lit(b)) + 1
    return F.when(pos < big, first).otherwise(rest).cast("int")


def add_ntile(
    df: DataFrame, order_cols: list[str], out_col: str, tiles: int = 4
) -> tuple[DataFrame, int]:
    """Add ``out_col``: the ``ntile(tiles)`` of each row over ``order_cols``."""
    ranked, n = global_positions(df, order_cols, "_tile_pos")
    return ranked.withColumn(out_col, ntile_from_position(F.col("_tile_pos"), n, tiles)).drop(
        "_tile_pos"
    ), n
