"""Customer segments in z-score space.

Customers' Recency, Frequency and Monetary are standardised with the mean and
population standard deviation over all customers (a constant metric uses
scale 1).  A point belongs to the nearest centre by squared Euclidean
distance, ties going to the lowest centre id.

Centres are a handful of rows (``k``), so they travel to the executors as
literals inside the assignment expression; the customers never leave the
cluster.  K-means is started with MLlib (``k-means||``, a seeded parallel
k-means++), then refined with exact Lloyd steps computed by aggregates until
no assignment changes, so that at the end every centre is exactly the mean
of its members and every customer is nearest its own centre.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint

METRICS = ("Recency", "Frequency", "Monetary")

# Segment names and colours by segment id.
SEGMENT_NAMES = {0: "High Value", 1: "Loyal Customers", 2: "Potential Loyalists", 3: "At Risk"}
SEGMENT_COLORS = {
    "High Value": "red",
    "Loyal Customers": "blue",
    "Potential Loyalists": "green",
    "At Risk": "orange",
}


@dataclass
class ZStats:
    means: dict
    stds: dict  # population deviation, 0 replaced by 1


def zscore_stats(rfm: DataFrame, metrics=METRICS) -> ZStats:
    aggs = []
    for m in metrics:
        x = F.col(m).cast("double")
        aggs += [F.avg(x).alias(f"{m}_mean"), F.stddev_pop(x).alias(f"{m}_std")]
    row = rfm.agg(*aggs).first()
    means = {m: row[f"{m}_mean"] for m in metrics}
    stds = {}
    for m in metrics:
        s = row[f"{m}_std"]
        stds[m] = 1.0 if (s is None or s == 0) else float(s)
    return ZStats(means, stds)


def zscore_columns(stats: ZStats, metrics=METRICS, suffix: str = "_z") -> dict[str, Column]:
    return {
        f"{m}{suffix}": (F.col(m).cast("double") - F.lit(stats.means[m])) / F.lit(stats.stds[m])
        for m in metrics
    }


def add_zscores(rfm: DataFrame, stats: ZStats, suffix: str = "_z") -> DataFrame:
    return rfm.withColumns(zscore_columns(stats, METRICS, suffix))


def squared_distance(coords: list[str], centre) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(coords, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest_centre(coords: list[str], centres: dict[int, tuple]) -> Column:
    """Id of the nearest centre; ties go to the lowest id."""
    ids = sorted(centres)
    dist = {i: squared_distance(coords, centres[i]) for i in ids}
    expr = None
    for pos, i in enumerate(ids[:-1]):
        cond = None
        for j in ids[pos + 1:]:
            c = dist[i] <= dist[j]
            cond = c if cond is None else cond & c
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = F.lit(ids[-1])
    return (expr.otherwise(last) if expr is not None else last).cast("bigint")


def centres_from_table(df: DataFrame, id_col: str = "segment_id", coords=METRICS) -> dict[int, tuple]:
    """Collect a centre table; only for tables of k rows."""
    return {int(r[id_col]): tuple(float(r[c]) for c in coords) for r in df.collect()}


@dataclass
class LloydResult:
    centres: dict
    iterations: int
    assigned: DataFrame  # points with the final assignment in ``cluster``


def lloyd(points: DataFrame, coords: list[str], centres: dict[int, tuple], max_iter: int = 300) -> LloydResult:
    """Exact k-means iterations from ``centres`` over ``points``.

    Each iteration assigns every point to its nearest centre and moves each
    centre to the mean of its points; a centre without points stays.  Stops
    after the first iteration that changes no assignment.
    """
    stored = checkpoint(points)
    current = dict(centres)
    previous = None
    iterations = 0
    while iterations < max_iter:
        iterations += 1
        assign = nearest_centre(coords, current)
        moved = F.lit(1) if previous is None else (assign != nearest_centre(coords, previous)).cast("int")
        aggs = [F.count(F.lit(1)).alias("n"), F.sum("_moved").alias("_moved")]
        aggs += [F.avg(c).alias(c) for c in coords]
        grouped = (
            stored.select(assign.alias("cluster"), moved.alias("_moved"), *coords)
            .groupBy("cluster")
            .agg(*aggs)
        )
        # k rows: one per non-empty cluster.
        rows = grouped.collect()
        changed = sum(int(r["_moved"]) for r in rows)
        means = {int(r["cluster"]): tuple(float(r[c]) for c in coords) for r in rows}
        previous = current
        current = {i: means.get(i, current[i]) for i in current}
        if changed == 0:
            break
    assigned = stored.withColumn("cluster", nearest_centre(coords, current))
    return LloydResult(current, iterations, assigned)


def mllib_kmeans_centres(points: DataFrame, coords: list[str], k: int, seed: int, max_iter: int) -> dict[int, tuple]:
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = VectorAssembler(inputCols=coords, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, initMode="k-means||").fit(vec)
    return {i: tuple(float(x) for x in c) for i, c in enumerate(model.clusterCenters())}


def rank_names(centres: dict[int, tuple]) -> dict[int, str]:
    """Name centres by their values rather than their ids.

    Coordinates are (Recency, Frequency, Monetary) in that order.  Highest
    Monetary is High Value; of the rest, highest Recency is At Risk; then
    highest Frequency is Loyal Customers; the last is Potential Loyalists.
    """
    idx = {c: i for i, c in enumerate(METRICS)}
    left = sorted(centres)
    names = {}
    for metric, name in (("Monetary", "High Value"), ("Recency", "At Risk"), ("Frequency", "Loyal Customers")):
        if not left:
            break
        best = max(left, key=lambda i: (centres[i][idx[metric]], -i))
        names[best] = name
        left.remove(best)
    for i in left:
        names[i] = "Potential Loyalists"
    return names


def name_column(id_col: Column, names: dict[int, str]) -> Column:
    expr = None
    for i, n in sorted(names.items()):
        expr = F.when(id_col == i, n) if expr is None else expr.when(id_col == i, n)
    return expr


def color_column(segment: Column) -> Column:
    expr = None
    for n, c in SEGMENT_COLORS.items():
        expr = F.when(segment == n, c) if expr is None else expr.when(segment == n, c)
    return expr
