"""Counting how often items share a basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import joins

# Items of one basket that a task pairs with each other or with as many more.
PART_ITEMS = 256


def shared_baskets(items: DataFrame, basket: str, item: str, part_items: int = PART_ITEMS) -> DataFrame:
    """``a``, ``b`` (a before b) and ``shared``: the baskets that hold both items.

    ``items`` has every item of a basket once.  A basket with more than
    ``part_items`` items is dealt into parts, and each two parts meet on their
    own, so its pairs come from many tasks; all of them count.
    """
    large = items.groupBy(basket).agg(F.count(F.lit(1)).alias("_items")).where(F.col("_items") > part_items)
    parts = F.coalesce(F.ceil(F.col("_items") / part_items), F.lit(1))
    dealt = (
        joins.attach(items, large, basket, "left").withColumn("_part", F.pmod(F.xxhash64(item), parts))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    )
    low, high = F.least("_part", "_other"), F.greatest("_part", "_other")
    met = dealt.withColumns({"_low": low, "_high": high}).groupBy(basket, "_low", "_high").agg(
        *[
            F.sort_array(F.collect_list(F.when(F.col("_part") == F.col(part), F.col(item)))).alias(f"_in{part}")
            for part in ("_low", "_high")
        ]
    )
    same = F.col("_low") == F.col("_high")
    after = F.when(same, F.slice("_in_high", F.col("_at") + 2, F.size("_in_high"))).otherwise(F.col("_in_high"))
    pairs = (
        met.select("_low", "_high", "_in_high", F.posexplode("_in_low").alias("_at", "_one"))
        .select("_one", F.explode(after).alias("_two"))
        .select(F.least("_one", "_two").alias("a"), F.greatest("_one", "_two").alias("b"))
    )
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
