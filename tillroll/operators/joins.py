"""Joins that put per-key or whole-table figures on every row.

A lookup table is broadcast only after its row count has been measured and
found within the session's broadcast budget; otherwise the join is left to a
sort-merge join, where adaptive execution splits partitions skewed by a hot
key (one customer or product may hold a large share of all lines).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def broadcast_budget_bytes(spark: SparkSession) -> int:
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b") or "10485760b"
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", raw)
    if not m:
        return 10 << 20
    value = int(m.group(1))
    if value < 0:
        return 0
    return value * _UNITS.get(m.group(2).lower(), 1)


def fits_broadcast(spark: SparkSession, rows: int, row_bytes: int) -> bool:
    return rows * max(row_bytes, 1) <= broadcast_budget_bytes(spark)


def materialize_lookup(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a lookup table and return it with its exact row count."""
    stored = checkpoint(table)
    return stored, stored.count()


def hot_keys(counts: DataFrame, key: str, count_col: str, partitions: int | None = None) -> list:
    """Keys holding more than one partition's share of all rows.

    At most ``partitions`` keys can qualify, so the list is bounded by the
    partition count, never by the data.
    """
    spark = counts.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = counts.agg(F.sum(count_col)).first()[0] or 0
    if total == 0:
        return []
    return [r[0] for r in counts.where(F.col(count_col) > total / parts).select(key).collect()]


def salted_join(rows: DataFrame, table: DataFrame, key: str, how: str, hot: list, salts: int) -> DataFrame:
    """Equi-join on ``key`` where each hot key's rows are spread over ``salts``
    buckets (by a hash of the whole row, so a recomputed task salts alike) and
    its table row is repeated once per bucket."""
    is_hot = F.col(key).isin(hot)
    salted_rows = rows.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(salts))).otherwise(F.lit(0))
    )
    salted_table = table.withColumn(
        "_salt",
        F.explode(F.when(is_hot, F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))).otherwise(F.array(F.lit(0).cast("bigint")))),
    )
    return salted_rows.join(salted_table, on=[key, "_salt"], how=how).drop("_salt")


def attach(
    rows: DataFrame,
    table: DataFrame,
    on,
    how: str = "left",
    table_rows: int | None = None,
    row_bytes: int | None = None,
    hot: list | None = None,
) -> DataFrame:
    """Join ``table`` onto ``rows``; broadcast it only when its size is known to fit.

    Otherwise a sort-merge join: with ``hot`` keys given (see ``hot_keys``)
    their rows are salted over the shuffle partitions; in any case adaptive
    execution splits partitions that still come out skewed.
    """
    spark = rows.sparkSession
    if table_rows is None:
        table, table_rows = materialize_lookup(table)
    width = row_bytes or 16 * len(table.columns)
    if fits_broadcast(spark, table_rows, width):
        return rows.join(F.broadcast(table), on=on, how=how)
    if hot and isinstance(on, str):
        salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return salted_join(rows, table, on, how, hot, salts)
    return rows.join(table, on=on, how=how)


def attach_scalars(rows: DataFrame, one_row: DataFrame) -> DataFrame:
    """Make a one-row table of whole-table figures available on every row."""
    return rows.crossJoin(F.broadcast(one_row))
