"""Sales reports over the dashboard-cleaned lines.

Every report is an aggregate over the cleaned lines; results are small
tables (one row per month, weekday, tier, season and category, or the top
``k`` products), so ordering and numbering them is cheap.  Money is summed
exactly at four decimal places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions import formatting
from tillroll.functions.calendar import year_month
from tillroll.operators import stats
from tillroll.operators.joins import attach_scalars
from tillroll.plans import batch, dashboard
from tillroll.plans.sql_fragments import money_sum_sql
from tillroll.session import checkpoint
from tillroll.sources.tables import invoice_lines

NUMERIC_COLUMNS = [
    "Quantity", "UnitPrice", "CustomerID", "Total_Price", "Year", "Month", "DayOfWeek",
    "PurchaseFrequency",
]


def dashboard_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard.clean_dashboard(invoice_lines(spark, source_dir)).lines


def describe_numeric(lines: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each numeric column."""
    spark = lines.sparkSession
    stored = checkpoint(lines.select(*columns))
    moments = stats.summary_moments(stored, columns).first()
    quantiles = stats.column_quantiles(stored, columns, [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        q = quantiles[c][1]
        rows.append(
            (c, int(moments[f"{c}__count"]), moments[f"{c}__mean"], moments[f"{c}__std"],
             moments[f"{c}__min"], q[0], q[1], q[2], moments[f"{c}__max"])
        )
    schema = ("column string, count bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")
    return spark.createDataFrame(rows, schema)


def key_metrics_of(lines: DataFrame) -> DataFrame:
    return lines.agg(
        F.count_distinct("CustomerID").cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        stats.money_sum(F.col("Total_Price")).alias("revenue"),
    )


def format_key_metrics(kpis: DataFrame) -> DataFrame:
    return kpis.select(
        formatting.thousands(F.col("customers")).alias("customers"),
        formatting.thousands(F.col("transactions")).alias("transactions"),
        formatting.money(F.coalesce(F.col("revenue"), F.lit(0.0))).alias("revenue"),
    )


def monthly_sales_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy(year_month(F.col("InvoiceDate")).alias("Year_Month")).agg(
        stats.money_sum(F.col("Total_Price")).alias("Total_Price")
    )


def monthly_growth_of(monthly: DataFrame) -> DataFrame:
    """Growth in percent against the previous month present; the first month is 0.

    The input has one row per calendar month, a table bounded by the time
    span, so one ordered window over it is cheap.
    """
    w = Window.orderBy("Year_Month")
    prev = F.lag("Total_Price").over(w)
    growth = F.coalesce((F.try_divide(F.col("Total_Price"), prev) - 1) * 100, F.lit(0.0))
    return monthly.withColumn("Growth", growth)


def top_descriptions(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` descriptions with the highest revenue; ties by description."""
    revenue = lines.groupBy("Description").agg(stats.money_sum(F.col("Total_Price")).alias("Total_Price"))
    top = revenue.orderBy(F.desc("Total_Price"), F.asc("Description")).limit(k)
    w = Window.orderBy(F.desc("Total_Price"), F.asc("Description"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "Description", "Total_Price")


def top_descriptions_by(lines: DataFrame, group: str, k: int) -> DataFrame:
    """Top ``k`` descriptions by revenue within each value of ``group``.

    Rows are first reduced to one per (group, description), so each window
    partition holds a group's distinct descriptions, not its lines.
    """
    revenue = lines.groupBy(group, "Description").agg(
        stats.money_sum(F.col("Total_Price")).alias("revenue")
    )
    w = Window.partitionBy(group).orderBy(F.desc("revenue"), F.asc("Description"))
    ranked = revenue.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "Description", "revenue")


def share_of_total(grouped: DataFrame, revenue_dec: str = "_revenue") -> DataFrame:
    """Add ``share``: each group's revenue over the total of all groups."""
    total = grouped.agg(F.sum(revenue_dec).alias("_total"))
    out = attach_scalars(grouped, total)
    return out.withColumn(
        "share", F.try_divide(F.col(revenue_dec).cast("double"), F.col("_total").cast("double"))
    ).drop("_total")


# ---------------------------------------------------------------------------
# Named queries.

def describe_numeric_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return describe_numeric(dashboard_lines(spark, source_dir))


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_metrics_of(dashboard_lines(spark, source_dir))


def formatted_key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return format_key_metrics(key_metrics_of(dashboard_lines(spark, source_dir)))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales_of(dashboard_lines(spark, source_dir))


def monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_growth_of(monthly_sales_of(dashboard_lines(spark, source_dir)))


def top_products(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return top_descriptions(dashboard_lines(spark, source_dir), k)


def top_products_by_month(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    lines = dashboard_lines(spark, source_dir).withColumn("Year_Month", year_month(F.col("InvoiceDate")))
    return top_descriptions_by(lines, "Year_Month", k)


def season_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    grouped = dashboard_lines(spark, source_dir).groupBy("Season", "ProductCategory").agg(
        F.sum(stats.money(F.col("Total_Price"))).alias("_revenue"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )
    return share_of_total(grouped).select(
        "Season", "ProductCategory", F.col("_revenue").cast("double").alias("revenue"), "lines", "share"
    )


def weekday_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard_lines(spark, source_dir).groupBy("DayOfWeek").agg(
        stats.money_sum(F.col("Total_Price")).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_distinct("InvoiceNo").cast("bigint").alias("invoices"),
    )


def spend_tier_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tier: customers, lines, revenue and the mean of customers' invoice counts."""
    per_customer = dashboard_lines(spark, source_dir).groupBy("CustomerSegment", "CustomerID").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(stats.money(F.col("Total_Price"))).alias("_revenue"),
        F.max("PurchaseFrequency").alias("_pf"),
    )
    return per_customer.groupBy("CustomerSegment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_revenue").cast("double").alias("revenue"),
        F.avg("_pf").alias("mean_purchase_frequency"),
    )


def tier_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = dashboard_lines(spark, source_dir)
    return lines.groupBy("CustomerSegment", year_month(F.col("InvoiceDate")).alias("Year_Month")).agg(
        stats.money_sum(F.col("Total_Price")).alias("revenue"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def latest_invoice_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The recency anchor of each profile: the latest cleaned InvoiceDate."""
    raw = invoice_lines(spark, source_dir)
    b = batch.batch_lines(raw, []).agg(F.max("InvoiceDate").alias("batch_anchor"))
    d = dashboard.clean_dashboard(raw).lines.agg(F.max("InvoiceDate").alias("dashboard_anchor"))
    return b.crossJoin(d)


def profile_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard and batch RFM side by side, flagging customers where they differ."""
    raw = invoice_lines(spark, source_dir)
    d = dashboard.dashboard_rfm(raw).select(
        "CustomerID",
        F.col("Recency").alias("Recency_dashboard"),
        F.col("Frequency").alias("Frequency_dashboard"),
        F.col("Monetary").alias("Monetary_dashboard"),
    )
    b = batch.score_customers(batch.batch_lines(raw, [])).select(
        "CustomerID",
        F.col("Recency").alias("Recency_batch"),
        F.col("Frequency").alias("Frequency_batch"),
        F.col("Monetary").alias("Monetary_batch"),
    )
    j = d.join(b, "CustomerID", "full_outer")
    absent = F.col("Recency_dashboard").isNull() | F.col("Recency_batch").isNull()
    differs = (
        absent
        | (F.col("Recency_dashboard") != F.col("Recency_batch"))
        | (F.col("Frequency_dashboard") != F.col("Frequency_batch"))
        | (stats.money(F.col("Monetary_dashboard")) != stats.money(F.col("Monetary_batch")))
    )
    return j.select(
        "CustomerID", "Recency_dashboard", "Recency_batch", "Frequency_dashboard", "Frequency_batch",
        "Monetary_dashboard", "Monetary_batch", F.coalesce(differs, F.lit(True)).alias("differs"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what the reports above return, over the dashboard-cleaned lines.

def _over_clean_lines(body: str) -> str:
    return f"WITH l AS ({dashboard.DASHBOARD_CLEAN_LINES_SQL})\n{body}"


KEY_METRICS_SQL = _over_clean_lines(f"""
SELECT CAST(count(DISTINCT CustomerID) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS transactions,
       {money_sum_sql('Total_Price')} AS revenue
FROM l
""")

MONTHLY_SALES_SQL = _over_clean_lines(f"""
SELECT strftime(InvoiceDate, '%Y-%m') AS Year_Month, {money_sum_sql('Total_Price')} AS Total_Price
FROM l GROUP BY 1
""")

MONTHLY_GROWTH_SQL = f"""
WITH m AS ({MONTHLY_SALES_SQL})
SELECT Year_Month, Total_Price,
       coalesce((Total_Price / lag(Total_Price) OVER (ORDER BY Year_Month) - 1) * 100, 0.0) AS Growth
FROM m
"""

TOP_PRODUCTS_SQL = _over_clean_lines(f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY Total_Price DESC, Description) AS INTEGER) AS rank, Description, Total_Price
  FROM (SELECT Description, {money_sum_sql('Total_Price')} AS Total_Price FROM l GROUP BY 1) g
) r WHERE rank <= 10
""")

WEEKDAY_REVENUE_SQL = _over_clean_lines(f"""
SELECT DayOfWeek, {money_sum_sql('Total_Price')} AS revenue, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS invoices
FROM l GROUP BY 1
""")

SEASON_CATEGORY_REVENUE_SQL = _over_clean_lines("""
SELECT Season, ProductCategory, CAST(revenue AS DOUBLE) AS revenue, lines,
       CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS share
FROM (SELECT Season, ProductCategory, sum(CAST(Total_Price AS DECIMAL(18,4))) AS revenue,
             CAST(count(*) AS BIGINT) AS lines FROM l GROUP BY 1, 2) g
""")

TIER_MONTHLY_SALES_SQL = _over_clean_lines(f"""
SELECT CustomerSegment, strftime(InvoiceDate, '%Y-%m') AS Year_Month, {money_sum_sql('Total_Price')} AS revenue,
       CAST(count(*) AS BIGINT) AS lines
FROM l GROUP BY 1, 2
""")

SPEND_TIER_SUMMARY_SQL = _over_clean_lines("""
SELECT CustomerSegment, CAST(count(*) AS BIGINT) AS customers, CAST(sum(n) AS BIGINT) AS lines,
       CAST(sum(rev) AS DOUBLE) AS revenue, avg(pf) AS mean_purchase_frequency
FROM (SELECT CustomerSegment, CustomerID, count(*) AS n, sum(CAST(Total_Price AS DECIMAL(18,4))) AS rev,
             max(PurchaseFrequency) AS pf FROM l GROUP BY 1, 2) c
GROUP BY 1
""")

TOP_PRODUCTS_BY_MONTH_SQL = _over_clean_lines(f"""
SELECT * FROM (
  SELECT Year_Month, CAST(row_number() OVER (PARTITION BY Year_Month ORDER BY revenue DESC, Description) AS INTEGER) AS rank,
         Description, revenue
  FROM (SELECT strftime(InvoiceDate, '%Y-%m') AS Year_Month, Description, {money_sum_sql('Total_Price')} AS revenue
        FROM l GROUP BY 1, 2) g
) r WHERE rank <= 3
""")

LATEST_INVOICE_TIME_SQL = f"""
SELECT (SELECT max(InvoiceDate) FROM ({batch.BATCH_CLEAN_LINES_SQL}) b) AS batch_anchor,
       (SELECT max(InvoiceDate) FROM ({dashboard.DASHBOARD_CLEAN_LINES_SQL}) d) AS dashboard_anchor
"""

PROFILE_COMPARISON_SQL = f"""
WITH d AS ({dashboard.DASHBOARD_CUSTOMER_RFM_SQL}), b AS ({batch.BATCH_CUSTOMER_SCORES_SQL})
SELECT coalesce(d.CustomerID, b.CustomerID) AS CustomerID,
       d.Recency AS Recency_dashboard, b.Recency AS Recency_batch,
       d.Frequency AS Frequency_dashboard, b.Frequency AS Frequency_batch,
       d.Monetary AS Monetary_dashboard, b.Monetary AS Monetary_batch,
       coalesce(d.CustomerID IS NULL OR b.CustomerID IS NULL OR d.Recency <> b.Recency OR d.Frequency <> b.Frequency
                OR CAST(d.Monetary AS DECIMAL(18,4)) <> CAST(b.Monetary AS DECIMAL(18,4)), true) AS differs
FROM d FULL OUTER JOIN b ON d.CustomerID = b.CustomerID
"""
