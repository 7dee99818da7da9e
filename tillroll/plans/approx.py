"""Estimates for very large inputs, each with a stated error bound.

* quartiles and medians: Spark's ``percentile_approx`` (a mergeable quantile
  summary), whose rank error is at most ``n / accuracy``;
* distinct customers: ``approx_count_distinct`` (HyperLogLog++);
* quartile tiles: cut points estimated per metric, ties at a cut split by an
  estimated customer-id cut, so no global sort is needed;
* top products: a weighted Misra-Gries summary of at most ``capacity``
  descriptions per partition, merged across partitions; every reported
  revenue is low by at most ``T / (capacity + 1)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import year_month
from tillroll.operators import rfm
from tillroll.plans import batch, cleaning_steps, dashboard
from tillroll.sources.tables import invoice_lines

ACCURACY = 10_000

# Marks a cut that lies after all customers with the cut's value.
AFTER = "after"


def approx_quartiles(df: DataFrame, column: str, k: float = 1.5, accuracy: int = ACCURACY) -> DataFrame:
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(column), [0.25, 0.75], accuracy).alias("q"),
    )
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return row.select(
        F.col("n").cast("bigint").alias("n"), q1.alias("q1"), q3.alias("q3"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower_fence"), (q3 + F.lit(k) * (q3 - q1)).alias("upper_fence"),
    )


def tile_cuts(customers: DataFrame, metric: str, key: str, n: int, tiles: int = 4, accuracy: int = ACCURACY):
    """Estimated ``(value, key)`` cuts where tiles 2..tiles start along (metric, key).

    Exact tile starts are known from ``n`` alone; each is located by an
    estimated quantile of the metric and, when that value is tied, by an
    estimated quantile of the key among the tied customers.
    """
    b, m = divmod(n, tiles)
    starts = []
    pos = 0
    for t in range(tiles - 1):
        pos += b + (1 if t < m else 0)
        starts.append(pos)
    # percentile_approx(p) is the smallest value with at least p*n values at
    # or below it; (s + 1) / n aims at the first customer of the next tile.
    fracs = [min(1.0, max(0.0, (s + 1) / max(n, 1))) for s in starts]
    values = customers.agg(F.percentile_approx(F.col(metric), fracs, accuracy).alias("v")).first()["v"]
    if values is None:
        return []
    counts = customers.agg(
        *[F.sum(F.when(F.col(metric) < v, 1).otherwise(0)).alias(f"b{i}") for i, v in enumerate(values)],
        *[F.sum(F.when(F.col(metric) == v, 1).otherwise(0)).alias(f"e{i}") for i, v in enumerate(values)],
    ).first()
    key_aggs, plan = [], []
    for i, (v, s) in enumerate(zip(values, starts)):
        below, equal = counts[f"b{i}"] or 0, counts[f"e{i}"] or 0
        if equal and below <= s < below + equal:
            frac = min(1.0, (s - below + 1) / equal)
            key_aggs.append(F.percentile_approx(F.when(F.col(metric) == v, F.col(key)), frac, accuracy).alias(f"k{i}"))
            plan.append((v, f"k{i}"))
        else:
            # Equal values that all lie before the tile's start belong to the tile before it.
            plan.append((v, AFTER if below + equal <= s else None))
    keys = customers.agg(*key_aggs).first() if key_aggs else {}
    cuts = []
    for v, name in plan:
        # A customer is at or past the cut when (metric, key) >= (v, key_cut).
        cuts.append((v, keys[name] if name and name != AFTER else name))
    return cuts


def tile_from_cuts(metric: str, key: str, cuts) -> F.Column:
    tile = F.lit(1)
    for v, k in cuts:
        if k is None:
            past = F.col(metric) >= F.lit(v)
        elif k == AFTER:
            past = F.col(metric) > F.lit(v)
        else:
            past = (F.col(metric) > F.lit(v)) | ((F.col(metric) == F.lit(v)) & (F.col(key) >= F.lit(k)))
        tile = tile + past.cast("int")
    return tile.cast("int")


def misra_gries(capacity: int):
    """Per-partition weighted Misra-Gries summary of (Description, revenue)."""

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters: dict = {}
        for pdf in batches:
            grouped = pdf.groupby("Description", sort=False, dropna=False)["Total_Price"].sum()
            for desc, value in grouped.items():
                counters[desc] = counters.get(desc, 0.0) + float(value)
            if len(counters) > capacity:
                ordered = sorted(counters.values(), reverse=True)
                cut = ordered[capacity]
                counters = {d: c - cut for d, c in counters.items() if c - cut > 0}
        yield pd.DataFrame({"Description": list(counters.keys()), "Total_Price": list(counters.values())})

    return summarise


def approx_top_descriptions(lines: DataFrame, k: int = 10, capacity: int = 4000) -> DataFrame:
    summaries = lines.select("Description", F.col("Total_Price").cast("double")).mapInPandas(
        misra_gries(capacity), "Description string, Total_Price double"
    )
    merged = summaries.groupBy("Description").agg(F.sum("Total_Price").alias("Total_Price"))
    top = merged.orderBy(F.desc("Total_Price"), F.asc("Description")).limit(k)
    w = Window.orderBy(F.desc("Total_Price"), F.asc("Description"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Description", "Total_Price")


# ---------------------------------------------------------------------------
# Named queries.

def approx_total_price_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = cleaning_steps.sales_with_totals(invoice_lines(spark, source_dir))
    return approx_quartiles(sales, "Total_Price")


def approx_monthly_distinct_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = batch.batch_lines(invoice_lines(spark, source_dir), [])
    return lines.groupBy(year_month(F.col("InvoiceDate")).alias("Year_Month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.approx_count_distinct("CustomerID", 0.01).cast("bigint").alias("customers"),
    )


def approx_product_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = cleaning_steps.complete_sales(invoice_lines(spark, source_dir))
    return sales.groupBy("StockCode").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.percentile_approx(F.col("UnitPrice"), 0.5, ACCURACY).alias("median_price"),
    )


def approx_rfm_score_cuts(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = rfm.rfm_batch(batch.batch_lines(invoice_lines(spark, source_dir), [])).persist()
    n = customers.count()
    cols = {}
    for metric, tile in (("Recency", "R"), ("Frequency", "F"), ("Monetary", "M")):
        cols[tile] = tile_from_cuts(metric, "CustomerID", tile_cuts(customers, metric, "CustomerID", n))
    out = customers.select("CustomerID", *[c.alias(t) for t, c in cols.items()])
    return out.withColumn("RFM_Score", rfm.rfm_score(out))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = dashboard.clean_dashboard(invoice_lines(spark, source_dir)).lines
    return approx_top_descriptions(lines)

