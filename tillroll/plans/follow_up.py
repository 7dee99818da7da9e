"""Whom to win back, and what products are really called."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import WHITE_SPACE_CLASS
from tillroll.operators.joins import attach_scalars
from tillroll.operators.stats import money_sum
from tillroll.plans import batch
from tillroll.session import checkpoint
from tillroll.sources.tables import invoice_lines


def overdue_of(lines: DataFrame) -> DataFrame:
    """Customers silent for longer than between any two of their earlier purchases.

    ``lines`` are batch-cleaned.  Several invoices on one day are one purchase.
    """
    # A customer has at most as many entries as there are calendar days.
    customers = checkpoint(
        lines.groupBy("CustomerID").agg(
            F.sort_array(F.collect_set(F.to_date("InvoiceDate"))).alias("days"),
            money_sum(F.col("Total_Price")).alias("Monetary"),
        )
    )
    today = customers.agg(F.max(F.element_at("days", -1)).alias("today"))
    n = F.size("days")
    gaps = F.zip_with(F.slice("days", 2, n - 1), F.slice("days", 1, n - 1), lambda later, day: F.datediff(later, day))
    first, last = F.element_at("days", 1), F.element_at("days", -1)
    return (
        attach_scalars(customers.where(n > 1), today)
        .select(
            "CustomerID",
            n.cast("bigint").alias("purchase_days"),
            (F.datediff(last, first) / (n - 1)).alias("mean_gap"),
            F.array_max(gaps).cast("bigint").alias("longest_gap"),
            F.datediff("today", last).cast("bigint").alias("days_since_last"),
            "Monetary",
        )
        .where("days_since_last > longest_gap")
    )


def _as_one_spelling(text: Column) -> Column:
    return F.upper(F.regexp_replace(text, f"[{WHITE_SPACE_CLASS}]+", " "))


def catalogue_of(lines: DataFrame) -> DataFrame:
    """One row per product, under the name that most of its lines carry.

    ``lines`` are batch-cleaned.  Codes and names that differ only in case or in
    the amount of white space are the same.
    """
    spellings = lines.groupBy(
        _as_one_spelling(F.col("StockCode")).alias("StockCode"), _as_one_spelling(F.col("Description")).alias("name"), "Description"
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum(F.col("Total_Price").cast("decimal(18,4)")).alias("revenue"))
    names = spellings.groupBy("StockCode", "name").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
    return names.groupBy("StockCode").agg(
        F.min(F.struct(-F.col("lines"), "name"))["name"].alias("Description"),
        F.count(F.lit(1)).alias("names"),
        F.sum("spellings").alias("spellings"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def overdue_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return overdue_of(batch.batch_lines(invoice_lines(spark, source_dir), []))


def product_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalogue_of(batch.batch_lines(invoice_lines(spark, source_dir), ["StockCode", "Description"]))
