"""Forecasting what customers will spend, checked against what they then spent."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import models
from tillroll.operators.joins import attach_scalars
from tillroll.operators.stats import money_sum
from tillroll.plans import batch
from tillroll.session import checkpoint
from tillroll.sources.tables import invoice_lines

MONTHS = 6
METRICS = ["Recency", "Frequency", "Monetary"]


def snapshot(lines: DataFrame, cut: datetime, months: int = MONTHS) -> DataFrame:
    """Customers as they stood just before ``cut``, with what they spent in the months after it.

    Only lines before ``cut`` count towards the metrics and their anchor.
    """
    at = F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz")
    until = F.lit(months) * F.expr("interval 1 month") + at
    before = F.col("InvoiceDate") < at
    customers = checkpoint(
        lines.where(F.col("InvoiceDate") < until).groupBy("CustomerID").agg(
            F.max(F.when(before, F.col("InvoiceDate"))).alias("_last"),
            F.count_distinct(F.when(before, F.col("InvoiceNo"))).alias("Frequency"),
            money_sum(F.when(before, F.col("Total_Price"))).alias("Monetary"),
            money_sum(F.when(~before, F.col("Total_Price"))).alias("next_spend"),
        ).where("_last is not null")
    )
    return attach_scalars(customers, customers.agg(F.max("_last").alias("_anchor"))).select(
        "CustomerID",
        F.datediff(F.to_date("_anchor"), F.to_date("_last")).cast("bigint").alias("Recency"),
        "Frequency", "Monetary", F.coalesce("next_spend", F.lit(0.0)).alias("next_spend"),
    )


def backtest(lines: DataFrame, fit_at: datetime, forecast_at: datetime, months: int = MONTHS) -> DataFrame:
    """Fit spend on the metrics at one date and apply the fit at a later one.

    ``lines`` are batch-cleaned.  The fit sees nothing from ``forecast_at`` on if
    the two dates lie at least ``months`` apart.  ``predicted_spend`` is null when no
    customer had bought anything before ``fit_at``.
    """
    used = checkpoint(lines.select("CustomerID", "InvoiceNo", "InvoiceDate", "Total_Price"))
    past, now = snapshot(used, fit_at, months), snapshot(used, forecast_at, months)
    predicted = F.lit(None).cast("double")
    if not past.isEmpty():
        fit = models.fit_ols(past, "next_spend", METRICS)
        predicted = F.lit(fit.intercept)
        for metric, weight in zip(METRICS, fit.coefficients):
            predicted = predicted + F.lit(weight) * F.col(metric)
    return now.select("CustomerID", *METRICS, predicted.alias("predicted_spend"), F.col("next_spend").alias("actual_spend"))


def spend_forecast_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = batch.batch_lines(invoice_lines(spark, source_dir), [])
    return backtest(lines, datetime(2026, 1, 1), datetime(2026, 7, 1))
