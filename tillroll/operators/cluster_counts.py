"""Clusterings with several numbers of clusters, fitted and scored in shared scans.

Each k-means iteration reads the points once and serves every number of clusters
that hasn't settled yet.  Only centres and sums per cluster, a few dozen rows,
leave the cluster of machines.
"""

from __future__ import annotations

from math import dist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.segments import mllib_kmeans_centres

Centres = dict[int, tuple]


def _once(value: Column) -> Column:
    """A column computed once per row, however often later columns read its fields."""
    return F.explode(F.array(value))


def _table(centres: Centres, coords: list[str]) -> Column:
    """Centres as one constant, so that every iteration runs the same compiled code."""
    rows = [F.struct(F.lit(i).alias("cluster"), *[F.lit(float(v)).alias(c) for c, v in zip(coords, centres[i])]) for i in sorted(centres)]
    return F.array(*rows)


def _nearest(coords: list[str], centres: Column) -> Column:
    """Squared distance ``d`` and number of the nearest centre; ties go to the lowest number."""

    def away(centre: Column) -> Column:
        d = sum(((F.col(c) - centre[c]) * (F.col(c) - centre[c]) for c in coords[1:]), (F.col(coords[0]) - centre[coords[0]]) ** 2)
        return F.struct(d.alias("d"), centre["cluster"].alias("cluster"))

    return F.array_min(F.transform(centres, away))


def _by_cluster(points: DataFrame, coords: list[str], fits: dict[int, Centres], previous: dict[int, Centres] | None = None) -> DataFrame:
    """A row per point and number of clusters: ``k``, ``cluster``, the squared distance ``d`` and whether it ``moved``."""
    before = previous or fits
    tables = [
        F.struct(F.lit(k).alias("k"), _table(fits[k], coords).alias("now"), _table(before[k], coords).alias("before")) for k in fits
    ]
    return (
        points.select(*coords, F.explode(F.array(*tables)).alias("_fit"))
        .select(*coords, "_fit", _once(_nearest(coords, F.col("_fit.now"))).alias("_own"))
        .select(
            *coords, "_fit.k", "_own.cluster", "_own.d",
            (F.col("_own.cluster") != _nearest(coords, F.col("_fit.before"))["cluster"]).alias("moved"),
        )
    )


def fit_all(points: DataFrame, coords: list[str], starts: dict[int, Centres], max_iter: int = 300) -> dict[int, Centres]:
    """Move all centres to the means of their points until no point changes its cluster.

    A cluster left without points starts again at the point farthest from its centre.
    """
    fits, previous, moving = dict(starts), {}, set(starts)
    for _ in range(max_iter):
        if not moving:
            break
        now = {k: fits[k] for k in sorted(moving)}
        found = _by_cluster(points, coords, now, {k: previous.get(k, c) for k, c in now.items()}).groupBy("k", "cluster").agg(
            F.max("moved").alias("moved"), *[F.avg(c).alias(c) for c in coords], F.max(F.struct("d", *coords)).alias("far"),
        ).collect()
        for k, centres in now.items():
            own = [r for r in found if r["k"] == k]
            means = {int(r["cluster"]): tuple(r[c] for c in coords) for r in own}
            farthest = sorted((tuple(r["far"]) for r in own), reverse=True)
            empty = [i for i in centres if i not in means]
            fits[k] = means | {i: point[1:] for i, point in zip(empty, farthest)}
            if k in previous and not empty and not any(r["moved"] for r in own):
                moving.discard(k)
            previous[k] = centres
    return fits


def score_all(points: DataFrame, coords: list[str], fits: dict[int, Centres]) -> list[tuple]:
    """``(k, points, cost, silhouette, Calinski-Harabasz, Davies-Bouldin)`` of every clustering.

    Silhouettes use squared Euclidean distance, for which a point's mean
    distance to a cluster follows from the cluster's mean and mean square.
    """
    square = sum((F.col(c) * F.col(c) for c in coords), F.lit(0.0))
    found = _by_cluster(points, coords, fits).groupBy("k", "cluster").agg(
        F.count(F.lit(1)).alias("n"), F.sum("d").alias("cost"), F.avg(F.sqrt("d")).alias("spread"), F.avg(square).alias("square"),
        *[F.avg(c).alias(c) for c in coords],
    ).collect()
    clusters = {k: sorted((r for r in found if r["k"] == k), key=lambda r: r["cluster"]) for k in fits}
    means = {k: [tuple(r[c] for c in coords) for r in rows] for k, rows in clusters.items()}

    sums = [
        F.struct(F.lit(k).alias("k"), F.array(*[
            F.struct(*[F.lit(r[c]).alias(c) for c in ("cluster", "n", "square", *coords)]) for r in rows
        ]).alias("clusters"))
        for k, rows in clusters.items()
    ]
    own = F.col("cluster")

    def away(c: Column) -> Column:
        """Mean squared distance to a cluster's points, leaving out the point itself."""
        d = square + c["square"] - 2 * sum((F.col(x) * c[x] for x in coords), F.lit(0.0))
        return F.greatest(F.when(c["cluster"] == own, d * c["n"] / F.greatest(c["n"] - 1, F.lit(1))).otherwise(d), F.lit(0.0))

    inside = F.transform(F.filter("clusters", lambda c: c["cluster"] == own), lambda c: F.struct(away(c).alias("d"), c["n"].alias("n")))[0]
    outside = F.array_min(F.transform(F.filter("clusters", lambda c: c["cluster"] != own), away))
    a, b = F.col("_to.inside.d"), F.col("_to.outside")
    value = F.when((F.col("_to.inside.n") > 1) & (F.greatest(a, b) > 0), (b - a) / F.greatest(a, b)).otherwise(0.0)
    mean = {
        r["k"]: r["silhouette"]
        for r in _by_cluster(points, coords, fits)
        .withColumn("clusters", F.filter(F.array(*sums), lambda s: s["k"] == F.col("k"))[0]["clusters"])
        .select("k", _once(F.struct(inside.alias("inside"), outside.alias("outside"))).alias("_to"))
        .groupBy("k").agg(F.avg(value).alias("silhouette")).collect()
    }
    out = []
    for k, rows in clusters.items():
        n, cost = sum(r["n"] for r in rows), sum(r["cost"] for r in rows)
        centre = [sum(r["n"] * r[c] for r in rows) / n for c in coords]
        between = sum(r["n"] * dist(m, centre) ** 2 for r, m in zip(rows, means[k]))
        worst = [
            max((a["spread"] + b["spread"]) / dist(x, y) for b, y in zip(rows, means[k]) if b is not a)
            for a, x in zip(rows, means[k])
        ]
        out.append((k, n, cost, mean[k], (between / (k - 1)) / (cost / (n - k)) if cost else None, sum(worst) / k))
    return out


def compare_counts(points: DataFrame, coords: list[str], counts: range, seed: int = 42) -> list[tuple]:
    """Fit and score k-means for every number of clusters below the number of distinct points."""
    different = points.select(*coords).distinct().limit(counts.stop).count()
    starts = {k: mllib_kmeans_centres(points, coords, k, seed, 1) for k in counts if k < different}
    return score_all(points, coords, fit_all(points, coords, starts)) if starts else []
