"""Per-customer Recency / Frequency / Monetary metrics and scores.

The two profiles measure differently:

=========  ===================================  ==================================
metric     dashboard                            batch
=========  ===================================  ==================================
Recency    whole 24-hour periods to the anchor  calendar days between the dates
Frequency  number of lines                      distinct invoices
Monetary   sum of ``Total_Price``               sum of ``Total_Price``
=========  ===================================  ==================================

The anchor is the latest ``InvoiceDate`` among the lines given, with no day
added, so the most recent customer has Recency 0.  It is taken from the
customer aggregate (the latest of the per-customer latest dates), so the lines
are scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import ranking
from tillroll.operators.joins import attach_scalars
from tillroll.operators.stats import money_sum
from tillroll.session import checkpoint

SPEND_CUTS = (100.0, 1000.0)
SPEND_TIERS = ("Low", "Medium", "High")


def customer_aggregate(lines: DataFrame, key: str = "CustomerID") -> DataFrame:
    """One row per customer with every per-customer figure the jobs use."""
    return lines.groupBy(key).agg(
        F.min("InvoiceDate").alias("first_purchase"),
        F.max("InvoiceDate").alias("last_purchase"),
        F.count_distinct("InvoiceNo").alias("invoice_count"),
        F.count(F.lit(1)).alias("line_count"),
        money_sum(F.col("Total_Price")).alias("Monetary"),
    )


def with_anchor(customers: DataFrame) -> DataFrame:
    """Customers with the anchor time as a column.

    The customer table is stored first: the anchor is read from it, so the
    lines behind it are cleaned and aggregated once, not once per branch.
    """
    stored = checkpoint(customers)
    anchor = stored.agg(F.max("last_purchase").alias("_anchor"))
    return attach_scalars(stored, anchor)


def rfm_batch(lines: DataFrame, key: str = "CustomerID", keep_history: bool = False) -> DataFrame:
    """Batch metrics: calendar-day Recency, distinct-invoice Frequency."""
    customers = with_anchor(customer_aggregate(lines, key))
    out = customers.select(
        key,
        F.datediff(F.to_date("_anchor"), F.to_date("last_purchase")).cast("bigint").alias("Recency"),
        F.col("invoice_count").cast("bigint").alias("Frequency"),
        F.col("Monetary"),
        *(["first_purchase", "last_purchase", "invoice_count", "line_count"] if keep_history else []),
    )
    return out


def rfm_dashboard(lines: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Dashboard metrics: whole 24-hour periods, line-count Frequency."""
    customers = with_anchor(customer_aggregate(lines, key))
    return customers.select(
        key,
        F.timestamp_diff("DAY", F.col("last_purchase"), F.col("_anchor")).cast("bigint").alias("Recency"),
        F.col("line_count").cast("bigint").alias("Frequency"),
        F.col("Monetary"),
    )


def score_quartiles(rfm: DataFrame, key: str = "CustomerID", tiles: int = 4) -> DataFrame:
    """Add R, F, M tiles (all ascending, ties by ``key``) and ``RFM_Score``.

    R = 1 is the most recent customer; F = 4 and M = 4 are the highest.  Each
    tile is computed by a distributed global ranking, never in one task.
    """
    # Fixed once, so the range sampling and the numbering read stored rows
    # instead of recomputing the customer table.
    scored = checkpoint(rfm)
    for metric, tile in (("Recency", "R"), ("Frequency", "F"), ("Monetary", "M")):
        scored, _ = ranking.add_ntile(scored, [metric, key], tile, tiles)
    return scored.withColumn("RFM_Score", rfm_score(scored))


def rfm_score(df: DataFrame):
    return F.concat(
        F.col("R").cast("string"), F.col("F").cast("string"), F.col("M").cast("string")
    )


def spend_tier(spend, cuts=SPEND_CUTS):
    low, high = cuts
    return (
        F.when(spend < low, SPEND_TIERS[0])
        .when(spend < high, SPEND_TIERS[1])
        .when(spend.isNotNull(), SPEND_TIERS[2])
    )


def customer_spend_tiers(lines: DataFrame, key: str = "CustomerID", cuts=SPEND_CUTS) -> DataFrame:
    spend = lines.groupBy(key).agg(money_sum(F.col("Total_Price")).alias("spend"))
    return spend.withColumn("CustomerSegment", spend_tier(F.col("spend"), cuts))


def customer_invoice_counts(lines: DataFrame, key: str = "CustomerID") -> DataFrame:
    return lines.groupBy(key).agg(
        F.count_distinct("InvoiceNo").cast("bigint").alias("PurchaseFrequency"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
