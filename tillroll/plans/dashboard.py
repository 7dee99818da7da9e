"""The dashboard profile: clean invoice lines and derive customer RFM.

Steps, in order, each statistic over the rows still present:

1. drop rows repeated in all columns; 2. drop rows with a null or NaN
anywhere; 3. truncate ``CustomerID``; 4. parse ``InvoiceDate``, dropping text
that fits neither form; 5. ``Total_Price``, ``Year``, ``Month``,
``DayOfWeek`` (Monday 0 .. Sunday 6), ``Season``; 6. keep sales; 7. strip,
then delete symbols, in every string column; 8. ``ProductCategory``;
9. keep ``Total_Price`` within the interquartile fences; 10. drop non-product
descriptions; 11. repair prices a hundred times off their product's median
(``Total_Price`` keeps the original price); 12. ``CustomerSegment`` from the
customer's total spend and ``PurchaseFrequency`` from their distinct invoices.

Spend tier, purchase frequency and RFM all come from one customer aggregate
over the final lines, which is joined back onto the lines once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import products as product_rules
from tillroll.functions import text
from tillroll.functions.calendar import parse_invoice_date
from tillroll.operators import cleaning, joins, rfm, stats
from tillroll.operators.joins import attach_scalars
from tillroll.plans.batch import write_table
from tillroll.plans.sql_fragments import cleaned_lines_sql, median_sql, money_sum_sql
from tillroll.sources.tables import invoice_lines, require_columns

# What the cleaning adds to the columns of the raw lines, all of which are kept.
DERIVED_COLUMNS = [
    "Total_Price", "Year", "Month", "DayOfWeek", "Season", "ProductCategory", "CustomerSegment", "PurchaseFrequency",
]


@dataclass
class DashboardCleaning:
    lines: DataFrame          # the cleaned lines with every derived column
    customers: DataFrame      # one row per customer: spend, invoices, lines, dates
    customer_count: int
    fences: tuple             # (n, q1, q3, lower, upper) of Total_Price at step 9
    sales: DataFrame          # lines after step 8 (stored)
    products: DataFrame       # lines after step 10
    repairs: DataFrame        # step-10 lines with median, original and repaired price


def _sales_stage(raw: DataFrame) -> DataFrame:
    require_columns(raw)
    df = cleaning.dedup_rows(raw)
    df = cleaning.drop_incomplete(df)
    df = cleaning.cast_customer_id(df)
    df = cleaning.parse_invoice_dates(df).where(F.col("InvoiceDate").isNotNull())
    df = cleaning.add_line_total(df)
    df = cleaning.add_calendar_parts(df, "dashboard")
    df = cleaning.filter_valid_sales(df)
    df = text.clean_text(df, "dashboard")
    return cleaning.add_product_category(df)


def clean_dashboard(raw: DataFrame) -> DashboardCleaning:
    sales = write_table(_sales_stage(raw), "dashboard_sales")
    fences = cleaning.iqr_fences(sales, "Total_Price", 1.5)
    if fences[0] > 0:
        inliers = sales.where(F.col("Total_Price").between(F.lit(fences[3]), F.lit(fences[4])))
    else:
        inliers = sales
    products = cleaning.filter_non_products(inliers)

    medians, n_products = joins.materialize_lookup(
        stats.group_medians(products, "StockCode", "UnitPrice", "_median_price")
    )
    priced = joins.attach(products, medians, "StockCode", "left", table_rows=n_products, row_bytes=48)
    repaired, direction = cleaning.price_repair_columns(F.col("UnitPrice"), F.col("_median_price"))
    repairs = priced.withColumns(
        {"_original_price": F.col("UnitPrice"), "_repaired_price": repaired, "_direction": direction}
    )

    customers, n_customers = joins.materialize_lookup(
        products.groupBy("CustomerID").agg(
            stats.money_sum(F.col("Total_Price")).alias("spend"),
            F.count_distinct("InvoiceNo").cast("bigint").alias("PurchaseFrequency"),
            F.count(F.lit(1)).cast("bigint").alias("line_count"),
            F.max("InvoiceDate").alias("last_purchase"),
        )
    )
    tiers = customers.select(
        "CustomerID",
        rfm.spend_tier(F.col("spend")).alias("CustomerSegment"),
        "PurchaseFrequency",
    )
    hot = None
    if not joins.fits_broadcast(raw.sparkSession, n_customers, 40):
        hot = joins.hot_keys(customers, "CustomerID", "line_count")
    lines = joins.attach(
        repairs.withColumn("UnitPrice", F.col("_repaired_price")),
        tiers, "CustomerID", "left", table_rows=n_customers, row_bytes=40, hot=hot,
    ).select(*raw.columns, *DERIVED_COLUMNS)
    return DashboardCleaning(lines, customers, n_customers, fences, sales, products, repairs)


def customer_rfm(cleaned: DashboardCleaning) -> DataFrame:
    """Dashboard RFM from the customer aggregate: 24-hour-period Recency,
    line-count Frequency, Monetary on the original prices."""
    anchor = cleaned.customers.agg(F.max("last_purchase").alias("_anchor"))
    return attach_scalars(cleaned.customers, anchor).select(
        "CustomerID",
        F.timestamp_diff("DAY", F.col("last_purchase"), F.col("_anchor")).cast("bigint").alias("Recency"),
        F.col("line_count").alias("Frequency"),
        F.col("spend").alias("Monetary"),
    )


def dashboard_rfm(raw: DataFrame) -> DataFrame:
    return customer_rfm(clean_dashboard(raw))


# ---------------------------------------------------------------------------
# Named queries.

def dashboard_clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned lines table, written and read back."""
    cleaned = clean_dashboard(invoice_lines(spark, source_dir))
    return write_table(cleaned.lines, "dashboard_clean_lines")


def dashboard_customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard_rfm(invoice_lines(spark, source_dir))


def rfm_quartile_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartile tiles and score over the dashboard's customer table."""
    return rfm.score_quartiles(dashboard_rfm(invoice_lines(spark, source_dir))).select(
        "CustomerID", "Recency", "Frequency", "Monetary", "R", "F", "M", "RFM_Score"
    )


AUDIT_STAGES = [
    "input", "after_dedup", "after_incomplete", "after_date_parse",
    "after_valid_sales", "after_outliers", "after_non_products",
    "prices_divided", "prices_multiplied",
]


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows left after each dashboard step, and how many prices the repair changed."""
    raw = invoice_lines(spark, source_dir)
    cleaned = clean_dashboard(raw)
    distinct = cleaning.dedup_rows(raw)
    incomplete = cleaning.incomplete_condition(raw)
    parsed = parse_invoice_date(F.col("InvoiceDate"))
    sale = cleaning.sale_condition()
    flags = distinct.agg(
        F.count(F.lit(1)).alias("after_dedup"),
        F.sum(F.when(~incomplete, 1).otherwise(0)).alias("after_incomplete"),
        F.sum(F.when(~incomplete & parsed.isNotNull(), 1).otherwise(0)).alias("after_date_parse"),
        F.sum(F.when(~incomplete & parsed.isNotNull() & sale, 1).otherwise(0)).alias("after_valid_sales"),
    ).first()
    _, _, _, lower, upper = cleaned.fences
    in_fence = F.col("Total_Price").between(F.lit(lower), F.lit(upper)) if lower is not None else F.lit(True)
    keep = ~F.coalesce(
        product_rules.is_non_product(F.col("Description")), F.lit(False)
    )
    late = cleaned.sales.agg(
        F.sum(F.when(in_fence, 1).otherwise(0)).alias("after_outliers"),
        F.sum(F.when(in_fence & keep, 1).otherwise(0)).alias("after_non_products"),
    ).first()
    repairs = cleaned.repairs.agg(
        F.sum(F.when(F.col("_direction") == "divided", 1).otherwise(0)).alias("d"),
        F.sum(F.when(F.col("_direction") == "multiplied", 1).otherwise(0)).alias("m"),
    ).first()
    values = [
        raw.count(), flags["after_dedup"], flags["after_incomplete"], flags["after_date_parse"],
        flags["after_valid_sales"], late["after_outliers"], late["after_non_products"],
        repairs["d"], repairs["m"],
    ]
    rows = [(i + 1, s, int(v or 0)) for i, (s, v) in enumerate(zip(AUDIT_STAGES, values))]
    return spark.createDataFrame(rows, "step int, stage string, rows bigint")


def price_repair_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose price the repair changed, with the median that triggered it."""
    cleaned = clean_dashboard(invoice_lines(spark, source_dir))
    return cleaned.repairs.where(F.col("_direction").isNotNull()).select(
        "InvoiceNo", "StockCode", "Description", "CustomerID",
        F.col("_original_price").alias("original_price"),
        F.col("_repaired_price").alias("repaired_price"),
        F.col("_median_price").alias("median_price"),
        F.col("_direction").alias("direction"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what the queries above return, used by the tests.

NON_PRODUCT_SQL = " OR ".join(
    f"contains(lower(Description), '{w}')" for w in product_rules.NON_PRODUCT_WORDS
)

# Stage of step 10 (after fences and keywords), with ProductCategory.
DASHBOARD_PRODUCT_LINES_SQL = f"""
WITH a AS (
  SELECT *, CASE WHEN contains(upper(Description), 'GIFT') THEN 'Gift'
                 WHEN contains(upper(Description), 'SET') THEN 'Set'
                 ELSE 'Regular' END AS ProductCategory
  FROM ({cleaned_lines_sql("dashboard")}) s
),
n AS (SELECT count(*) AS n FROM a),
r AS (SELECT Total_Price AS v, row_number() OVER (ORDER BY Total_Price) - 1 AS i FROM a),
q AS (
  SELECT p, pos, lo, hi,
         (SELECT v FROM r WHERE i = lo) AS xlo, (SELECT v FROM r WHERE i = hi) AS xhi
  FROM (SELECT p, (n - 1) * p AS pos, floor((n - 1) * p) AS lo, ceil((n - 1) * p) AS hi
        FROM n, (VALUES (CAST(0.25 AS DOUBLE)), (CAST(0.75 AS DOUBLE))) t(p)) z
),
qv AS (SELECT p, CASE WHEN lo = hi OR xlo = xhi THEN xlo
                      ELSE (hi - pos) * xlo + (pos - lo) * xhi END AS v FROM q),
f AS (
  SELECT q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM (SELECT max(v) FILTER (WHERE p = 0.25) AS q1, max(v) FILTER (WHERE p = 0.75) AS q3 FROM qv) g
)
SELECT a.* FROM a, f
WHERE a.Total_Price BETWEEN f.lower_fence AND f.upper_fence AND NOT ({NON_PRODUCT_SQL})
"""

DASHBOARD_CLEAN_LINES_SQL = f"""
WITH p AS ({DASHBOARD_PRODUCT_LINES_SQL}),
m AS ({median_sql("SELECT * FROM p", "StockCode", "UnitPrice")}),
cu AS (
  SELECT CustomerID, {money_sum_sql("Total_Price")} AS spend,
         CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS PurchaseFrequency
  FROM p GROUP BY CustomerID
)
SELECT p.InvoiceNo, p.StockCode, p.Description, p.Quantity, p.InvoiceDate,
  CASE WHEN p.UnitPrice > m.median_price * 100 THEN p.UnitPrice / 100
       WHEN p.UnitPrice < m.median_price / 100 THEN p.UnitPrice * 100
       ELSE p.UnitPrice END AS UnitPrice,
  p.CustomerID, p.Country, p.Total_Price, p.Year, p.Month, p.DayOfWeek, p.Season, p.ProductCategory,
  CASE WHEN cu.spend < 100 THEN 'Low' WHEN cu.spend < 1000 THEN 'Medium' ELSE 'High' END AS CustomerSegment,
  cu.PurchaseFrequency
FROM p JOIN m USING (StockCode) JOIN cu USING (CustomerID)
"""

DASHBOARD_CUSTOMER_RFM_SQL = f"""
WITH l AS ({DASHBOARD_CLEAN_LINES_SQL}),
g AS (SELECT CustomerID, max(InvoiceDate) AS last_purchase, count(*) AS Frequency,
             {money_sum_sql("Total_Price")} AS Monetary FROM l GROUP BY CustomerID)
SELECT CustomerID,
       CAST(date_sub('day', last_purchase, max(last_purchase) OVER ()) AS BIGINT) AS Recency,
       CAST(Frequency AS BIGINT) AS Frequency, Monetary
FROM g
"""

RFM_QUARTILE_SCORES_SQL = f"""
WITH r AS ({DASHBOARD_CUSTOMER_RFM_SQL}),
t AS (
  SELECT *,
    CAST(ntile(4) OVER (ORDER BY Recency, CustomerID) AS INTEGER) AS R,
    CAST(ntile(4) OVER (ORDER BY Frequency, CustomerID) AS INTEGER) AS F,
    CAST(ntile(4) OVER (ORDER BY Monetary, CustomerID) AS INTEGER) AS M
  FROM r
)
SELECT CustomerID, Recency, Frequency, Monetary, R, F, M,
       CAST(R AS VARCHAR) || CAST(F AS VARCHAR) || CAST(M AS VARCHAR) AS RFM_Score
FROM t
"""
