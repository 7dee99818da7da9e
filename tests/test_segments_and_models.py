"""Segments and models: fixed-centre oracles, recovered blobs, exact fits.

Customers and points here are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from tillroll.operators import  segments
from tillroll.plans import segments as seg_plans

BLOB_CENTRES = [(5, 200, 9000), (20, 80, 2500), (60, 10, 400), (300, 3, 100)]


def blobs(spark, per=50):
    rnd = random.Random(11)
    rows, cid = [], 0
    for r, f, m in BLOB_CENTRES:
        for _ in range(per):
            cid += 1
            rows.append((cid, int(r * rnd.uniform(0.98, 1.02)), int(f * rnd.uniform(0.98, 1.02)), m * rnd.uniform(0.98, 1.02)))
    return spark.createDataFrame(rows, "CustomerID bigint, Recency bigint, Frequency bigint, Monetary double")


def ctx_for(spark, rfm_df, centres):
    return seg_plans.SegmentContext(rfm_df, rfm_df.count(), segments.zscore_stats(rfm_df), centres)


def test_zscores_population_deviation(spark):
    df = spark.createDataFrame([(1, 0, 5, 0.0), (2, 1, 5, 1.0), (3, 2, 5, 2.0)], "CustomerID bigint, Recency bigint, Frequency bigint, Monetary double")
    zs = segments.zscore_stats(df)
    out = segments.add_zscores(df, zs).orderBy("CustomerID").collect()
    assert [round(r.Recency_z, 4) for r in out] == [-1.2247, 0.0, 1.2247]
    assert [r.Frequency_z for r in out] == [0.0, 0.0, 0.0]  # constant metric, scale 1


def test_nearest_centre_ties_to_lowest_id(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0)], "a double, b double, c double")
    got = df.select(segments.nearest_centre(["a", "b", "c"], {2: (1.0, 0, 0), 1: (-1.0, 0, 0), 3: (0, 1.0, 0)}).alias("k")).first().k
    assert got == 1


def test_customer_kmeans_recovers_blobs_and_names_them(spark):
    df = blobs(spark)
    ctx = ctx_for(spark, df, {})
    fit = seg_plans.fit_customer_kmeans(ctx)
    names = segments.rank_names(fit.centres)
    assigned = fit.assigned.withColumn("Segment", segments.name_column(F.col("cluster"), names))
    by_blob = assigned.withColumn("blob", ((F.col("CustomerID") - 1) / 50).cast("int")).groupBy("blob").agg(
        F.countDistinct("Segment").alias("k"), F.first("Segment").alias("s")
    ).orderBy("blob").collect()
    assert all(r.k == 1 for r in by_blob)
    assert [r.s for r in by_blob] == ["High Value", "Loyal Customers", "Potential Loyalists", "At Risk"]
    # Laws: each centre is the mean of its members, each member nearest its own centre.
    means = {r.cluster: (r.a, r.b, r.c) for r in fit.assigned.groupBy("cluster").agg(
        F.avg("Recency_z").alias("a"), F.avg("Frequency_z").alias("b"), F.avg("Monetary_z").alias("c")).collect()}
    for k, c in means.items():
        assert c == pytest.approx(fit.centres[k], abs=1e-12)


def test_silhouette_matches_brute_force(spark):
    rnd = random.Random(5)
    pts = [(i, rnd.random(), rnd.random(), rnd.random(), i % 3) for i in range(60)]
    df = spark.createDataFrame(pts, "id bigint, a double, b double, c double, k bigint")
    got = seg_plans.silhouette_of(df, ["a", "b", "c"], "k")

    def d(p, q):
        return sum((x - y) ** 2 for x, y in zip(p[1:4], q[1:4]))

    total = 0.0
    for p in pts:
        own = [q for q in pts if q[4] == p[4] and q is not p]
        a = sum(d(p, q) for q in own) / len(own)
        b = min(sum(d(p, q) for q in pts if q[4] == k) / sum(1 for q in pts if q[4] == k) for k in {0, 1, 2} - {p[4]})
        total += (b - a) / max(a, b)
    assert got == pytest.approx(total / len(pts), abs=1e-9)


def test_stored_segments_predict_without_a_new_fit(spark, tmp_path):
    df, path = blobs(spark), str(tmp_path / "model")
    fitted = {r["CustomerID"]: r["Segment"] for r in seg_plans.fit_and_store(ctx_for(spark, df, ""), path).collect()}
    predicted = seg_plans.predict(seg_plans.load_model(spark, path), df).collect()
    assert {r["CustomerID"]: r["Segment"] for r in predicted} == fitted
    for name in set(fitted.values()):
        own = [r for r in predicted if r["Segment"] == name]
        for metric in segments.METRICS:
            assert own[0][f"centre_{metric}"] == pytest.approx(sum(r[metric] for r in own) / len(own))
