"""Distributed ranking and exact quantiles against brute-force answers."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators import ranking, rfm, stats


def brute_ntile(n, tiles=4):
    b, m = divmod(n, tiles)
    out = []
    for t in range(tiles):
        out += [t + 1] * (b + (1 if t < m else 0))
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 7, 13, 101, 1000])
def test_ntile_matches_builtin(spark, n, monkeypatch):
    # Small ranges, so that every size spans several range partitions.
    monkeypatch.setattr(ranking, "ROWS_PER_RANGE", 7)
    rnd = random.Random(n)
    rows = [(i, rnd.randint(0, 3)) for i in range(n)]  # heavy ties in the metric
    df = spark.createDataFrame(rows, "id bigint, v bigint").repartition(3)
    got, count = ranking.add_ntile(df, ["v", "id"], "t")
    assert count == n
    builtin = df.withColumn("b", F.ntile(4).over(Window.orderBy("v", "id")))
    mine = {r.id: r.t for r in got.collect()}
    assert all(mine[r.id] == r.b for r in builtin.collect())
    assert sorted(mine.values()) == brute_ntile(n)


def test_six_equal_customers_split_by_id(spark):
    df = spark.createDataFrame([(i, 5, 5, 5.0) for i in range(6)], "CustomerID bigint, Recency bigint, Frequency bigint, Monetary double")
    got = rfm.score_quartiles(df).orderBy("CustomerID").collect()
    assert [r.R for r in got] == [1, 1, 2, 2, 3, 4]
    assert got[0].RFM_Score == "111"


def brute_quantile(values, q):
    xs = sorted(values)
    p = (len(xs) - 1) * q
    lo, hi = math.floor(p), math.ceil(p)
    return stats.interpolate(p, xs[lo], xs[hi])


@pytest.mark.parametrize("limit", [None, 0])
def test_exact_quantiles_both_paths(spark, limit):
    rnd = random.Random(7)
    values = [round(rnd.uniform(-5, 50), 2) for _ in range(3000)] + [3.0] * 1000 + [float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.333]
    n, got = stats.exact_quantiles(df, "x", probs, buffer_limit=limit)
    clean = [v for v in values if not math.isnan(v)]
    assert n == len(clean)
    assert got == [brute_quantile(clean, q) for q in probs]


def test_column_quantiles_match_single_column(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 9), rnd.random() * 100) for _ in range(2000)]
    df = spark.createDataFrame(rows, "a bigint, b double")
    many = stats.column_quantiles(df, ["a", "b"], [0.25, 0.5, 0.75], buffer_limit=5)
    for c in ["a", "b"]:
        assert many[c] == stats.exact_quantiles(df, c, [0.25, 0.5, 0.75])


def test_group_medians_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 1.0), ("b", 2.0), ("b", 10.0)], "k string, v double")
    got = {r.k: r.m for r in stats.group_medians(df, "k", "v", "m").collect()}
    assert got == {"a": 2.0, "b": 2.0}


def test_salted_join_equals_plain_join(spark):
    from tillroll.operators import joins

    # One made-up hot key holding most rows.
    rows = spark.createDataFrame([(1 if i % 5 else i, i) for i in range(500)], "k bigint, v bigint")
    table = spark.createDataFrame([(k, f"t{k}") for k in range(0, 500, 5)] + [(1, "hot")], "k bigint, name string")
    counts = rows.groupBy("k").count()
    hot = joins.hot_keys(counts, "k", "count", partitions=4)
    assert hot == [1]
    for how in ("inner", "left"):
        salted = joins.salted_join(rows, table, "k", how, hot, 4)
        plain = rows.join(table, "k", how)
        assert sorted(map(tuple, salted.select("k", "v", "name").collect())) == sorted(
            map(tuple, plain.select("k", "v", "name").collect())
        )
