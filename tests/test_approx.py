"""Approximate queries stay within their stated error bounds of the exact ones."""

import random

from pyspark.sql import functions as F

from tillroll.plans import approx, batch, cleaning_steps


def test_rfm_cuts_close_to_exact_tiles(spark, small_dir):
    exact = batch.batch_customer_scores(spark, small_dir).toPandas()
    est = approx.approx_rfm_score_cuts(spark, small_dir).toPandas()
    merged = exact.merge(est, on="CustomerID", suffixes=("", "_a"))
    n = len(exact)
    for metric, tile in (("Recency", "R"), ("Frequency", "F"), ("Monetary", "M")):
        ordered = merged.sort_values([metric, "CustomerID"]).reset_index(drop=True)
        assert list(ordered[tile + "_a"]) == sorted(ordered[tile + "_a"])  # never decreases
        bounds = [i for i in range(1, n) if ordered[tile][i] != ordered[tile][i - 1]]
        for i, row in ordered.iterrows():
            if row[tile] != row[tile + "_a"]:
                assert min(abs(i - b) for b in bounds) <= 0.005 * n + 1


def test_misra_gries_within_bound(spark):
    rnd = random.Random(1)
    rows = [(f"p{int(rnd.paretovariate(1.2)) % 500}", rnd.uniform(1, 20)) for _ in range(20000)]
    lines = spark.createDataFrame(rows, "Description string, Total_Price double").repartition(4)
    total = sum(v for _, v in rows)
    exact = {}
    for d, v in rows:
        exact[d] = exact.get(d, 0.0) + v
    got = approx.approx_top_descriptions(lines, k=10, capacity=100).collect()
    for r in got:
        assert -1e-6 <= exact[r.Description] - r.Total_Price <= total / 101 + 1e-6
    tenth = sorted(exact.values(), reverse=True)[9]
    must = {d for d, v in exact.items() if v > tenth + 2 * total / 101}
    assert must <= {r.Description for r in got}


def test_approx_quartiles_rank_error(spark, small_dir):
    sales = cleaning_steps.sales_with_totals(spark.read.parquet(f"{small_dir}/invoice_lines.parquet"))
    row = approx.approx_quartiles(sales, "Total_Price").first()
    values = sorted(r.Total_Price for r in sales.select("Total_Price").collect())
    n = len(values)
    assert row.n == n
    for q, v in ((0.25, row.q1), (0.75, row.q3)):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1


def test_monthly_distinct_customers_close(spark, small_dir):
    est = {r.Year_Month: r.customers for r in approx.approx_monthly_distinct_customers(spark, small_dir).collect()}
    lines = batch.batch_lines(spark.read.parquet(f"{small_dir}/invoice_lines.parquet"))
    exact = lines.groupBy(F.date_format("InvoiceDate", "yyyy-MM").alias("m")).agg(F.countDistinct("CustomerID").alias("c"))
    for r in exact.collect():
        assert abs(est[r.m] - r.c) <= 0.05 * r.c


def test_cut_after_a_tie_that_ends_before_the_tile(spark):
    customers = spark.range(1000).select(
        F.col("id").alias("CustomerID"), F.when(F.col("id") < 249, 0).otherwise(F.col("id")).alias("m")
    )
    cuts = approx.tile_cuts(customers, "m", "CustomerID", 1000)
    tiles = {r["t"]: r["count"] for r in customers.groupBy(approx.tile_from_cuts("m", "CustomerID", cuts).alias("t")).count().collect()}
    assert all(abs(tiles[t] - 250) <= 10 for t in (1, 2, 3, 4))
    assert approx.tile_cuts(customers.limit(0), "m", "CustomerID", 0) == []
