"""Scores of several clusterings against their definitions, on points made up for the test."""

import random
from math import dist

import pytest

from tillroll.operators import cluster_counts

XY = ["x", "y"]


@pytest.fixture(scope="module")
def blobs():
    pick = random.Random(12)
    return [(a + pick.random(), b + pick.random()) for a, b in ((0, 0), (9, 0), (0, 9)) for _ in range(20)] + [(30.0, 30.0)]


def square(a, b):
    return dist(a, b) ** 2


def scores(points, centres):
    groups = {}
    for p in points:
        groups.setdefault(min(centres, key=lambda i: (square(p, centres[i]), i)), []).append(p)
    middle = {i: tuple(sum(v) / len(own) for v in zip(*own)) for i, own in groups.items()}
    cost = sum(square(p, middle[i]) for i, own in groups.items() for p in own)
    silhouettes = []
    for i, own in groups.items():
        for p in own:
            a = sum(square(p, q) for q in own) / max(len(own) - 1, 1)
            b = min(sum(square(p, q) for q in other) / len(other) for j, other in groups.items() if j != i)
            silhouettes.append((b - a) / max(a, b) if len(own) > 1 else 0)
    whole, k, n = tuple(sum(v) / len(points) for v in zip(*points)), len(groups), len(points)
    total = sum(square(p, whole) for p in points)
    spread = {i: sum(dist(p, middle[i]) for p in own) / len(own) for i, own in groups.items()}
    worst = [max((spread[i] + spread[j]) / dist(middle[i], middle[j]) for j in groups if j != i) for i in groups]
    return middle, (k, n, cost, sum(silhouettes) / n, (total - cost) / (k - 1) / (cost / (n - k)), sum(worst) / k)


def test_fits_settle_and_scores_follow_their_definitions(spark, blobs):
    points = spark.createDataFrame(blobs, "x double, y double").repartition(3).cache()
    starts = {k: {i: blobs[7 * i] for i in range(k)} for k in (2, 3, 4)}
    starts[4][3] = (500.0, 500.0)  # begins without points
    fits = cluster_counts.fit_all(points, XY, starts)
    for row in cluster_counts.score_all(points, XY, fits):
        middle, expected = scores(blobs, fits[row[0]])
        assert row == pytest.approx(expected)
        assert all(fits[row[0]][i] == pytest.approx(m) for i, m in middle.items())


def test_counts_stop_below_the_number_of_points(spark):
    points = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (5.0, 5.0), (5.0, 5.0)], "x double, y double")
    assert [row[:2] for row in cluster_counts.compare_counts(points, XY, range(2, 9))] == [(2, 4)]
    assert cluster_counts.compare_counts(points.limit(0), XY, range(2, 9)) == []
