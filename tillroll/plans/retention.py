"""Who comes back, and what comes back: repeat customers and cancelled goods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.joins import attach_scalars
from tillroll.operators.matching import latest_sufficient
from tillroll.plans import batch
from tillroll.plans.sql_fragments import cleaned_lines_sql
from tillroll.session import checkpoint
from tillroll.sources.tables import invoice_lines


def _month_text(month: Column) -> Column:
    """Months counted from year 0, as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)


def retention_of(lines: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy in each later month.

    ``lines`` are batch-cleaned.  Months without any purchase have rows too.
    """
    # A customer has at most as many entries as there are months.
    active = lines.groupBy("CustomerID").agg(F.collect_set(F.col("Year") * 12 + F.col("Month") - 1).alias("months"))
    counts = (
        active.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
        .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    )
    cohorts = checkpoint(
        counts.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("month", "customers"))).alias("buying"))
    )
    latest = cohorts.agg(F.max(F.array_max(F.map_keys("buying"))).alias("latest"))
    later = F.when(F.col("cohort") < F.col("latest"), F.sequence(F.col("cohort") + 1, F.col("latest")))
    size, retained = F.col("buying")[F.col("cohort")], F.coalesce(F.try_element_at("buying", F.col("month")), F.lit(0))
    return attach_scalars(cohorts, latest).select("cohort", "buying", F.explode(later).alias("month")).select(
        _month_text(F.col("cohort")).alias("cohort"),
        _month_text(F.col("month")).alias("Year_Month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"),
        size.alias("cohort_size"),
        retained.cast("bigint").alias("retained"),
        (retained / size).alias("retention"),
    )


def is_cancellation() -> Column:
    return (F.col("Quantity") < 0) & F.col("InvoiceNo").startswith("C")


def return_rates_of(lines: DataFrame) -> DataFrame:
    """Cancelled against sold quantity of each product.

    ``lines`` are batch-cleaned but of any quantity.  A cancellation has a
    negative quantity and an invoice number that begins with C.
    """
    quantity = F.col("Quantity")
    return (
        lines.where((quantity > 0) | is_cancellation()).groupBy("StockCode").agg(
            F.sum(F.greatest(quantity, F.lit(0))).cast("bigint").alias("sold_quantity"),
            F.sum(F.greatest(-quantity, F.lit(0))).cast("bigint").alias("cancelled_quantity"),
        )
        .withColumn("return_rate", F.when(F.col("sold_quantity") > 0, F.col("cancelled_quantity") / F.col("sold_quantity")))
    )


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Each cancelled line with the sale that it most likely undoes.

    That is the customer's latest earlier sale of the product with at least the
    cancelled quantity.  ``lines`` are batch-cleaned but of any quantity.  One
    sale can answer several cancellations; where none does, its columns are null.
    """
    columns = ["InvoiceNo", "InvoiceDate", "CustomerID", "StockCode", "UnitPrice"]
    kept = checkpoint(lines.where((F.col("Quantity") > 0) | is_cancellation()).select(*columns, "Quantity"))
    cancelled = kept.where("Quantity < 0").select(*columns, (-F.col("Quantity")).alias("quantity"))
    sold = kept.where("Quantity > 0").select(*columns, F.col("Quantity").alias("quantity"))
    keys = ["CustomerID", "StockCode"]
    found = latest_sufficient(cancelled, sold, keys, "InvoiceDate", "quantity", ["InvoiceNo", "UnitPrice"], "sale")
    return cancelled.join(found, [*keys, "InvoiceDate", "quantity"]).select(
        "InvoiceNo", "InvoiceDate", "CustomerID", "StockCode", "quantity", "UnitPrice",
        *[F.col(f"sale.{c}").alias(f"sale_{c}") for c in ("InvoiceNo", "InvoiceDate", "UnitPrice")],
        F.datediff(F.to_date("InvoiceDate"), F.to_date("sale.InvoiceDate")).cast("bigint").alias("days_to_cancel"),
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_of(batch.batch_lines(invoice_lines(spark, source_dir), []))


def product_return_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return return_rates_of(
        batch.clean_batch(invoice_lines(spark, source_dir), sales_only=False, columns=["StockCode"]).lines
    )


def matched_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    return match_cancellations(
        batch.clean_batch(invoice_lines(spark, source_dir), sales_only=False, columns=["StockCode"]).lines
    )


# ---------------------------------------------------------------------------
# DuckDB statement of the matched cancellations, used by the tests.

MATCHED_CANCELLATIONS_SQL = f"""
WITH l AS MATERIALIZED ({cleaned_lines_sql("batch", sales_only=False)}),
c AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM l WHERE Quantity < 0 AND starts_with(InvoiceNo, 'C')),
ranked AS (
  SELECT c.n, s.InvoiceNo, s.InvoiceDate, s.UnitPrice,
         row_number() OVER (PARTITION BY c.n ORDER BY s.InvoiceDate DESC, s.InvoiceNo DESC, s.UnitPrice DESC) AS place
  FROM c JOIN l s ON s.CustomerID = c.CustomerID AND s.StockCode = c.StockCode
    AND s.Quantity >= -c.Quantity AND s.InvoiceDate <= c.InvoiceDate
)
SELECT c.InvoiceNo, c.InvoiceDate, c.CustomerID, c.StockCode, -c.Quantity AS quantity, c.UnitPrice,
       r.InvoiceNo AS sale_InvoiceNo, r.InvoiceDate AS sale_InvoiceDate, r.UnitPrice AS sale_UnitPrice,
       date_diff('day', CAST(r.InvoiceDate AS DATE), CAST(c.InvoiceDate AS DATE)) AS days_to_cancel
FROM c LEFT JOIN ranked r ON r.n = c.n AND r.place = 1
"""
