"""Turning counted rows back into rows, without one task emitting a hot group.

A row with count ``c`` becomes ``ceil(c / chunk)`` chunk rows first; the chunks
are hash-partitioned by the row and chunk number, and only then exploded into
single rows.  A row repeated a billion times is therefore emitted by many
tasks, ``chunk`` rows at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 100_000


def expand_counts(df: DataFrame, count_col: str, chunk: int = DEFAULT_CHUNK, partitions: int | None = None) -> DataFrame:
    """One row per unit of ``count_col`` (rows with a count of 0 vanish)."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [c for c in df.columns if c != count_col]
    c = F.col(count_col)
    chunks = (
        df.where(c > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.call_function("div", c - 1, F.lit(chunk)))))
        .withColumn("_n", F.least(F.lit(chunk).cast("bigint"), c - F.col("_chunk") * chunk))
    )
    spread = chunks.repartition(parts, *cols, "_chunk")
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n")))).select(*cols)
