"""Each cleaning step run on its own over the raw invoice lines.

These are the building blocks of the two profiles, exposed separately so a
user can inspect what one rule does to the whole table.  Steps that the
profiles run after the sale filter take the complete sales lines as input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar, text
from tillroll.operators import cleaning, rfm
from tillroll.plans.batch import write_table
from tillroll.plans.sql_fragments import (
    COMPLETE_SQL,
    PARSE_DATE_SQL,
    clean_sql,
    median_sql,
    money_sum_sql,
    quartiles_sql,
)
from tillroll.sources.tables import invoice_lines

TEXT_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Country"]


def complete_sales(raw: DataFrame) -> DataFrame:
    """Complete lines (no null, no NaN) that are sales."""
    return cleaning.filter_valid_sales(cleaning.drop_incomplete(raw))


def sales_with_totals(raw: DataFrame) -> DataFrame:
    return cleaning.add_line_total(complete_sales(raw))


def dedup_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.dedup_rows(invoice_lines(spark, source_dir))


def drop_incomplete_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.drop_incomplete(invoice_lines(spark, source_dir))


def cast_customer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cast_customer_id(invoice_lines(spark, source_dir))


def parse_invoice_dates(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Parsable lines with a timestamp; unparseable ones are written to a
    quarantine table with their original text."""
    good, bad = cleaning.split_unparseable_dates(invoice_lines(spark, source_dir))
    write_table(bad, "unparseable_invoice_dates", root)
    return good


def line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.add_line_total(invoice_lines(spark, source_dir))


def valid_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return complete_sales(invoice_lines(spark, source_dir))


def iqr_outlier_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.filter_iqr_outliers(sales_with_totals(invoice_lines(spark, source_dir)))


def non_product_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.filter_non_products(invoice_lines(spark, source_dir))


def decimal_price_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.repair_decimal_prices(sales_with_totals(invoice_lines(spark, source_dir)))


def text_cleaning(spark: SparkSession, source_dir: str, profile: str = "dashboard") -> DataFrame:
    return text.clean_text(invoice_lines(spark, source_dir), profile, TEXT_COLUMNS)


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    good, _ = cleaning.split_unparseable_dates(invoice_lines(spark, source_dir))
    ts = F.col("InvoiceDate")
    month = F.month(ts)
    return good.select(
        "InvoiceNo", "StockCode", "InvoiceDate",
        F.year(ts).alias("Year"), month.alias("Month"),
        calendar.day_of_week(ts, "dashboard").alias("DayOfWeek_dashboard"),
        calendar.day_of_week(ts, "batch").alias("DayOfWeek_batch"),
        calendar.season(month).alias("Season"),
        calendar.year_month(ts).alias("Year_Month"),
    )


def product_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.add_product_category(invoice_lines(spark, source_dir)).select(
        "InvoiceNo", "StockCode", "Description", "ProductCategory"
    )


def total_price_quartiles(spark: SparkSession, source_dir: str, k: float = 1.5) -> DataFrame:
    n, q1, q3, lower, upper = cleaning.iqr_fences(sales_with_totals(invoice_lines(spark, source_dir)), "Total_Price", k)
    return spark.createDataFrame(
        [(n, q1, q3, lower, upper)],
        "n bigint, q1 double, q3 double, lower_fence double, upper_fence double",
    )


def product_median_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = complete_sales(invoice_lines(spark, source_dir))
    return sales.groupBy("StockCode").agg(
        F.median(F.col("UnitPrice")).alias("median_price"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def customer_spend_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = cleaning.cast_customer_id(sales_with_totals(invoice_lines(spark, source_dir)))
    return rfm.customer_spend_tiers(sales)


def customer_invoice_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    sales = cleaning.cast_customer_id(complete_sales(invoice_lines(spark, source_dir)))
    return rfm.customer_invoice_counts(sales)


# ---------------------------------------------------------------------------
# DuckDB statements of what the steps above return, used by the tests.

INVOICE_SELECT = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"

DISTINCT_LINES_SQL = "SELECT DISTINCT * FROM invoice_lines"

COMPLETE_LINES_SQL = f"SELECT * FROM invoice_lines WHERE {COMPLETE_SQL}"

WHOLE_CUSTOMER_IDS_SQL = f"""
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
       CASE WHEN CAST(CustomerID AS VARCHAR) IN ('nan', '-nan') THEN NULL
            ELSE CAST(trunc(CustomerID) AS BIGINT) END AS CustomerID, Country
FROM invoice_lines
"""

PARSED_DATES_SQL = f"""
SELECT * FROM (
  SELECT InvoiceNo, StockCode, Description, Quantity, {PARSE_DATE_SQL} AS InvoiceDate,
         UnitPrice, CustomerID, Country
  FROM invoice_lines
) p WHERE InvoiceDate IS NOT NULL
"""

LINE_TOTALS_SQL = f"SELECT {INVOICE_SELECT}, CAST(Quantity AS DOUBLE) * UnitPrice AS Total_Price FROM invoice_lines"

SALES_LINES_SQL = f"SELECT * FROM invoice_lines WHERE {COMPLETE_SQL} AND Quantity > 0 AND UnitPrice > 0"

NON_PRODUCT_FREE_SQL = (
    "SELECT * FROM invoice_lines WHERE Description IS NULL OR NOT ("
    + " OR ".join(f"contains(lower(Description), '{w}')" for w in ("damaged", "sample", "postage", "lost", "found", "check", "adjustment"))
    + ")"
)

DASHBOARD_TEXT_CLEANING_SQL = f"""
SELECT {clean_sql('InvoiceNo', 'dashboard')} AS InvoiceNo, {clean_sql('StockCode', 'dashboard')} AS StockCode,
       {clean_sql('Description', 'dashboard')} AS Description, Quantity, InvoiceDate, UnitPrice, CustomerID,
       {clean_sql('Country', 'dashboard')} AS Country
FROM invoice_lines
"""

PRODUCT_CATEGORIES_SQL = """
SELECT InvoiceNo, StockCode, Description,
       CASE WHEN Description IS NULL THEN NULL
            WHEN contains(upper(Description), 'GIFT') THEN 'Gift'
            WHEN contains(upper(Description), 'SET') THEN 'Set'
            ELSE 'Regular' END AS ProductCategory
FROM invoice_lines
"""

CALENDAR_FEATURES_SQL = f"""
SELECT InvoiceNo, StockCode, InvoiceDate,
       CAST(year(InvoiceDate) AS INTEGER) AS Year, CAST(month(InvoiceDate) AS INTEGER) AS Month,
       CAST(isodow(InvoiceDate) - 1 AS INTEGER) AS DayOfWeek_dashboard,
       CAST(dayofweek(InvoiceDate) + 1 AS INTEGER) AS DayOfWeek_batch,
       CASE WHEN month(InvoiceDate) IN (12, 1, 2) THEN 'Winter'
            WHEN month(InvoiceDate) IN (3, 4, 5) THEN 'Spring'
            WHEN month(InvoiceDate) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS Season,
       strftime(InvoiceDate, '%Y-%m') AS Year_Month
FROM ({PARSED_DATES_SQL}) d
"""

CUSTOMER_SPEND_TIERS_SQL = f"""
SELECT CAST(trunc(CustomerID) AS BIGINT) AS CustomerID, {money_sum_sql('CAST(Quantity AS DOUBLE) * UnitPrice')} AS spend,
       CASE WHEN {money_sum_sql('CAST(Quantity AS DOUBLE) * UnitPrice')} < 100 THEN 'Low'
            WHEN {money_sum_sql('CAST(Quantity AS DOUBLE) * UnitPrice')} < 1000 THEN 'Medium' ELSE 'High' END AS CustomerSegment
FROM ({SALES_LINES_SQL}) s GROUP BY 1
"""

CUSTOMER_INVOICE_COUNTS_SQL = f"""
SELECT CAST(trunc(CustomerID) AS BIGINT) AS CustomerID,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS PurchaseFrequency, CAST(count(*) AS BIGINT) AS lines
FROM ({SALES_LINES_SQL}) s GROUP BY 1
"""

SALES_WITH_TOTALS_SQL = f"SELECT *, CAST(Quantity AS DOUBLE) * UnitPrice AS Total_Price FROM ({SALES_LINES_SQL}) s"

TOTAL_PRICE_QUARTILES_SQL = quartiles_sql(SALES_WITH_TOTALS_SQL, "Total_Price")

IQR_OUTLIER_FILTER_SQL = f"""
SELECT s.* FROM ({SALES_WITH_TOTALS_SQL}) s, ({TOTAL_PRICE_QUARTILES_SQL}) f
WHERE s.Total_Price BETWEEN f.lower_fence AND f.upper_fence
"""

PRODUCT_MEDIAN_PRICES_SQL = median_sql(SALES_LINES_SQL, "StockCode", "UnitPrice")

DECIMAL_PRICE_REPAIR_SQL = f"""
SELECT s.InvoiceNo, s.StockCode, s.Description, s.Quantity, s.InvoiceDate,
       CASE WHEN s.UnitPrice > m.median_price * 100 THEN s.UnitPrice / 100
            WHEN s.UnitPrice < m.median_price / 100 THEN s.UnitPrice * 100
            ELSE s.UnitPrice END AS UnitPrice,
       s.CustomerID, s.Country, s.Total_Price
FROM ({SALES_WITH_TOTALS_SQL}) s JOIN ({PRODUCT_MEDIAN_PRICES_SQL}) m USING (StockCode)
"""
