"""What sells together: the companions of every product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators import joins
from tillroll.operators.baskets import shared_baskets
from tillroll.plans import batch
from tillroll.session import checkpoint
from tillroll.sources.tables import invoice_lines


def companions_of(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products that share most invoices with each product, ties by product code.

    ``confidence`` is the share of the product's invoices that hold the
    companion too; ``lift`` compares it with the companion's share of all invoices.
    """
    items = checkpoint(lines.select("InvoiceNo", "StockCode").distinct())
    invoices = items.select("InvoiceNo").distinct().count()
    sold = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("_baskets"))
    pairs = shared_baskets(items, "InvoiceNo", "StockCode")
    both_ways = pairs.select(
        "shared", F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y")))).alias("p")
    ).select(F.col("p.x").alias("StockCode"), F.col("p.y").alias("companion"), "shared")
    best = Window.partitionBy("StockCode").orderBy(F.desc("shared"), "companion")
    top = both_ways.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    sold, products = joins.materialize_lookup(sold)
    for column in ("StockCode", "companion"):
        counts = sold.select(F.col("StockCode").alias(column), F.col("_baskets").alias(f"_{column}_baskets"))
        top = joins.attach(top, counts, column, "inner", table_rows=products, row_bytes=40)
    confidence = F.col("shared") / F.col("_StockCode_baskets")
    return top.select(
        "StockCode", "rank", "companion", F.col("shared").alias("shared_baskets"), confidence.alias("confidence"),
        (confidence / (F.col("_companion_baskets") / F.lit(invoices))).alias("lift"),
    )


def cross_sell_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return companions_of(batch.batch_lines(invoice_lines(spark, source_dir), ["StockCode"]))


# ---------------------------------------------------------------------------
# DuckDB statement of what the query returns, used by the tests.

CROSS_SELL_PRODUCTS_SQL = f"""
WITH i AS MATERIALIZED (SELECT DISTINCT InvoiceNo, StockCode FROM ({batch.BATCH_CLEAN_LINES_SQL}) l),
n AS (SELECT StockCode, count(*) AS baskets FROM i GROUP BY StockCode),
p AS (
  SELECT a.StockCode, b.StockCode AS companion, count(*) AS shared_baskets
  FROM i a JOIN i b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY ALL
),
r AS (SELECT *, row_number() OVER (PARTITION BY StockCode ORDER BY shared_baskets DESC, companion) AS rank FROM p)
SELECT r.StockCode, CAST(rank AS INTEGER) AS rank, companion, shared_baskets, shared_baskets / x.baskets AS confidence,
       (shared_baskets / x.baskets) / (y.baskets / (SELECT count(DISTINCT InvoiceNo) FROM i)) AS lift
FROM r JOIN n x ON x.StockCode = r.StockCode JOIN n y ON y.StockCode = companion WHERE rank <= 5
"""
