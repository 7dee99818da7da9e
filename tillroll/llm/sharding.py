"""Contiguous shards of nearly equal bytes from global prefix sums.

Rows are dealt into ranges of ``doc_id``; each range's total is summed, the
totals (one per range) give every range its global offset, and a running sum
inside a range completes the prefix sum.  A row goes to the shard whose equal
share of all bytes holds the row's midpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint
from tillroll.sources.tables import read_table

ROW_OVERHEAD_BYTES = 16


def balanced_shards(sized: DataFrame, order: list[str], shards: int, size: str = "size") -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 inside a shard).

    Shards follow ``order``, nulls first; rows equal in all of ``order`` take
    neighbouring slots.  Shard sizes differ from an equal share by at most one
    row's size at either end.  An empty table gives an empty result.  Columns
    whose names begin with ``_shard_`` are reserved.
    """
    ranges = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = checkpoint(
        sized.repartitionByRange(ranges, *order).withColumn("_shard_range", F.spark_partition_id())
    )
    # One row per range, so these two windows see no more rows than there are ranges.
    earlier = Window.orderBy("_shard_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("_shard_range").agg(
        F.sum(size).alias("_shard_bytes"), F.count(F.lit(1)).alias("_shard_rows")
    )
    offsets = totals.select(
        "_shard_range",
        F.coalesce(F.sum("_shard_bytes").over(earlier), F.lit(0)).alias("_shard_bytes_before"),
        F.coalesce(F.sum("_shard_rows").over(earlier), F.lit(0)).alias("_shard_rows_before"),
        F.sum("_shard_bytes").over(Window.partitionBy(F.lit(0))).alias("_shard_total"),
    )
    inside = Window.partitionBy("_shard_range").orderBy(*order)
    middle = (
        2 * (F.col("_shard_bytes_before") + F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        - F.col(size)
    )
    placed = (
        dealt.join(F.broadcast(offsets), "_shard_range")
        .withColumn("_shard_row", F.col("_shard_rows_before") + F.row_number().over(inside))
        .withColumn("_shard_middle", middle)
        .withColumn(
            "shard",
            F.least(F.expr(f"_shard_middle * {shards} div (2 * _shard_total)"), F.lit(shards - 1)).cast("int"),
        )
    )
    starts = placed.groupBy("shard").agg(F.min("_shard_row").alias("_shard_first"))
    return (
        placed.join(F.broadcast(starts), "shard")
        .withColumn("slot", F.col("_shard_row") - F.col("_shard_first"))
        .select(*sized.columns, "shard", "slot")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot; sizes are UTF-8 bytes plus a fixed row overhead."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return balanced_shards(sized, ["doc_id", "text_crc32", "size"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
