"""Finding the latest earlier row that is large enough.

An as-of join with a second inequality: for each request, among the offers with
the same keys that are not later and hold at least the amount asked for, the
latest one.  Amounts are cut into ranges that halve from level to level.  An
offer of 12 serves the amounts 0 to 12, which are a few such ranges; a request
lies in one range of every level.  Both then meet by equal ranges, where the
latest offer so far is a running maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_sufficient(
    requests: DataFrame, offers: DataFrame, keys: list[str], time: str, amount: str, prefer: list[str], out: str = "match"
) -> DataFrame:
    """The distinct ``keys``, ``time`` and ``amount`` of ``requests`` with the best offer as struct ``out``.

    The struct has an offer's ``time`` and ``prefer`` columns; of equally late
    offers the one with the highest ``prefer`` values wins.  It is null where
    nothing qualifies.  Keys, times and amounts must not be null, and amounts
    not be negative.

    Offers are reduced to one per range and moment before they are ordered, so
    no task orders more rows than there are moments, however many rows share
    their keys.  Offers whose keys nobody asks for are dropped first.
    """
    asked = requests.select(*keys, time, amount).distinct()
    largest = asked.agg(F.max(amount)).first()[0] or 0
    levels = int(largest).bit_length()
    wanted = [
        F.struct(F.lit(level).alias("level"), F.shiftright(amount, level).alias("range")) for level in range(levels + 1)
    ]
    served = F.least(F.col(amount), F.lit((1 << levels) - 1).cast("long")) + 1
    covered = [
        F.when(
            F.shiftright(served, level).bitwiseAND(F.lit(1)) == 1,
            F.struct(F.lit(level).alias("level"), (F.shiftright(served, level) - 1).alias("range")),
        )
        for level in range(levels + 1)
    ]
    best = F.max(F.struct(time, *prefer)).alias("_offer")
    ranges = (
        offers.join(asked.select(*keys).distinct(), keys, "left_semi")
        .withColumn("_in", F.explode(F.array_compact(F.array(*covered))))
        .groupBy(*keys, "_in", time).agg(best)
    )
    both = asked.withColumn("_in", F.explode(F.array(*wanted))).unionByName(ranges, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_in").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        both.withColumn("_offer", F.max("_offer").over(so_far)).where(F.col(amount).isNotNull())
        .groupBy(*keys, time, amount).agg(F.max("_offer").alias(out))
    )
