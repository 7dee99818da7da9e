"""Connected components of a link table, entirely as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint

LINKS_PER_TASK = 100_000


def _directed(*pairs: tuple[Column | str, Column | str]) -> Column:
    """A row for each of the ``pairs``, as ``a`` and ``b``."""
    return F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in pairs]))


def _with_least(links: DataFrame, tasks: int) -> DataFrame:
    """Each link with the ``least`` of node ``a`` and its neighbours.

    The minima are grouped on the map side and joined back, so a node with very
    many links is split like any skewed join key.
    """
    least = checkpoint(links.groupBy("a").agg(F.min("b").alias("least"))).coalesce(tasks)
    return links.join(least.select("a", F.least("a", "least").alias("least")), "a")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014)
    until every node points straight at its component's smallest node.  Each
    round stores small tables, which are read by as many tasks as their rows
    call for: Spark's driver keeps a record of every task.
    """
    now = checkpoint(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, state = None, _state(now)
    while state != before:
        before = state
        # No step makes more links than twice those it reads.
        tasks = max(links.sparkSession.sparkContext.defaultParallelism, state[0] // LINKS_PER_TASK)
        both = now.coalesce(tasks).select(_directed(("a", "b"), ("b", "a")))
        larger = _with_least(both, tasks).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = checkpoint(larger).coalesce(tasks)
        now = checkpoint(
            _with_least(larger, tasks).select(_directed(("b", "least"), ("a", "least"))).where("a != b").distinct()
        )
        state = _state(now)
    now = now.coalesce(max(links.sparkSession.sparkContext.defaultParallelism, state[0] // LINKS_PER_TASK))
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
