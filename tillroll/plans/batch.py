"""The batch job: clean invoice lines, score customers, enrich every line.

Steps, in order (each statistic over the rows still present):

1. drop rows repeated in all columns;
2. drop rows with a null or NaN anywhere;
3. truncate ``CustomerID`` to a whole number;
4. parse ``InvoiceDate`` (rows fitting neither form are quarantined);
5. ``Total_Price``, ``Year``, ``Month``, ``DayOfWeek`` (Sunday 1 .. Saturday 7),
   ``Season``;
6. keep sales (positive quantity and price);
7. text cleaning in the batch order (delete symbols, then strip).

Customers are then scored (calendar-day Recency, distinct-invoice Frequency,
exact Monetary, distributed quartile tiles) and the scores are joined back
onto every cleaned line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import text
from tillroll.operators import cleaning, joins, rfm
from tillroll.plans import incremental
from tillroll.plans.sql_fragments import (
    COMPLETE_SQL,
    PARSE_DATE_SQL,
    cleaned_lines_sql,
    money_sum_sql,
    not_nan_sql,
)
from tillroll.session import checkpoint, new_table_path
from tillroll.sources.tables import INVOICE_COLUMNS, invoice_lines, read_table, require_columns

# What the job adds to the columns of the raw lines, all of which are kept.
DERIVED_COLUMNS = ["Total_Price", "Year", "Month", "DayOfWeek", "Season"]
# The raw columns that every cleaned line needs.
MEASURES = ["InvoiceNo", "CustomerID", "InvoiceDate", "Quantity", "UnitPrice"]
SCORE_COLUMNS = ["CustomerID", "Recency", "Frequency", "Monetary", "R", "F", "M", "RFM_Score"]


@dataclass
class BatchCleaning:
    lines: DataFrame          # cleaned lines
    unparseable: DataFrame    # distinct complete rows whose date fits neither form


def clean_batch(raw: DataFrame, sales_only: bool = True, columns: list[str] | None = None) -> BatchCleaning:
    """Batch cleaning of raw invoice lines, up to and including text cleaning.

    Without ``sales_only``, priced lines of any quantity stay.  With ``columns``,
    the cleaned lines have these and ``MEASURES`` of the raw columns only, and no
    other column is shuffled.
    """
    require_columns(raw)
    complete = cleaning.drop_incomplete(raw)
    _, unparseable = cleaning.split_unparseable_dates(cleaning.cast_customer_id(cleaning.dedup_rows(complete)))
    kept = None if columns is None else [c for c in raw.columns if c in columns or c in MEASURES]
    df = cleaning.cast_customer_id(cleaning.dedup_rows(complete, kept))
    df, _ = cleaning.split_unparseable_dates(df)
    df = cleaning.add_line_total(df)
    df = cleaning.add_calendar_parts(df, "batch")
    df = cleaning.filter_valid_sales(df) if sales_only else df.where(F.col("UnitPrice") > 0)
    df = text.clean_text(df, "batch")
    return BatchCleaning(df, unparseable)


def batch_lines(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return clean_batch(raw, columns=columns).lines


def score_customers(lines: DataFrame) -> DataFrame:
    """The batch customer table: metrics, R/F/M tiles and ``RFM_Score``."""
    return rfm.score_quartiles(rfm.rfm_batch(lines)).select(*SCORE_COLUMNS)


@dataclass
class BatchJob:
    lines: DataFrame
    customers: DataFrame
    customer_count: int
    enriched: DataFrame
    unparseable: DataFrame


def prepare_batch(raw: DataFrame) -> BatchJob:
    """Clean, score and enrich; the cleaned lines are stored before they fan out.

    When the customer table is too large to broadcast, customers holding more
    than a partition's share of lines are salted in the join back onto lines.
    """
    cleaned = clean_batch(raw)
    lines = write_table(cleaned.lines, "clean_lines")
    history = rfm.rfm_batch(lines, keep_history=True)
    customers, n = joins.materialize_lookup(rfm.score_quartiles(history))
    hot = None
    if not joins.fits_broadcast(raw.sparkSession, n, 64):
        hot = joins.hot_keys(customers, "CustomerID", "line_count")
    enriched = joins.attach(
        lines, customers.select(*SCORE_COLUMNS), "CustomerID", "inner", table_rows=n, row_bytes=64, hot=hot
    )
    customers = customers.select(*SCORE_COLUMNS)
    return BatchJob(lines, customers, n, enriched.select(*raw.columns, *DERIVED_COLUMNS, *SCORE_COLUMNS[1:]), cleaned.unparseable)


def write_table(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Write ``df`` as a fresh Parquet table and return the table read back."""
    spark = df.sparkSession
    path = new_table_path(spark, name, root)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)


@dataclass
class BatchRun:
    enriched: DataFrame
    customers: DataFrame
    quarantined: DataFrame
    quarantined_count: int


def run_batch_job(raw: DataFrame, root: str | None = None) -> BatchRun:
    """The batch job with its side effects: the quarantine of unparseable dates
    (with its count) and the enriched lines table the model job reads."""
    job = prepare_batch(raw)
    quarantined = write_table(job.unparseable, "unparseable_invoice_dates", root)
    enriched = write_table(job.enriched, "batch_enriched_lines", root)
    return BatchRun(enriched, job.customers, quarantined, quarantined.count())


# ---------------------------------------------------------------------------
# Named queries over a folder of tables.

def batch_enriched_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every batch-cleaned line with its customer's metrics, tiles and score."""
    return run_batch_job(invoice_lines(spark, source_dir)).enriched


def shop_lines_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch job over the shops' export, whose further columns are cleaned and kept."""
    return run_batch_job(read_table(spark, source_dir, "shop_lines")).enriched


def batch_customer_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch customer table."""
    return score_customers(batch_lines(invoice_lines(spark, source_dir), []))


def enrich_lines_with_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw line, unchanged, with its customer's batch scores (null if none)."""
    raw = invoice_lines(spark, source_dir)
    scored, n = joins.materialize_lookup(
        rfm.score_quartiles(rfm.rfm_batch(batch_lines(raw, []), keep_history=True))
    )
    hot = None
    if not joins.fits_broadcast(spark, n, 48):
        hot = joins.hot_keys(scored.withColumnRenamed("CustomerID", "_customer"), "_customer", "line_count")
    customers = scored.select(
        F.col("CustomerID").alias("_customer"), "Recency", "Frequency", "Monetary", "RFM_Score"
    )
    keyed = raw.withColumn("_customer", cleaning.customer_id_as_long(F.col("CustomerID")))
    joined = joins.attach(keyed, customers, "_customer", "left", table_rows=n, row_bytes=48, hot=hot)
    return joined.select(*INVOICE_COLUMNS, "Recency", "Frequency", "Monetary", "RFM_Score")


def rfm_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per RFM score with their unrounded mean metrics."""
    scores = score_customers(batch_lines(invoice_lines(spark, source_dir), []))
    return scores.groupBy("RFM_Score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("Recency").alias("mean_recency"),
        F.avg("Frequency").alias("mean_frequency"),
        F.avg("Monetary").alias("mean_monetary"),
    )


def lines_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` enriched lines in a stated order (a top-n report)."""
    enriched = prepare_batch(invoice_lines(spark, source_dir)).enriched
    order = ["CustomerID", "InvoiceDate", "InvoiceNo", "StockCode", "Description", "Quantity", "UnitPrice"]
    top = enriched.orderBy(*order).limit(n).select(*order, "Recency", "Frequency", "Monetary", "RFM_Score")
    # At most n rows: numbering them in one task is bounded by n.
    from pyspark.sql import Window

    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "rank", "CustomerID", "Recency", "Frequency", "Monetary", "RFM_Score"
    )


# ---------------------------------------------------------------------------
# DuckDB statements of what the queries above return, used by the tests.

BATCH_CLEAN_LINES_SQL = cleaned_lines_sql("batch")

def scores_sql(lines_sql: str) -> str:
    """DuckDB statement of the batch customer table over the lines of ``lines_sql``."""
    return f"""
WITH lines AS ({lines_sql}),
agg AS (
  SELECT CustomerID, max(InvoiceDate) AS last_purchase, count(DISTINCT InvoiceNo) AS Frequency,
         {money_sum_sql("Total_Price")} AS Monetary
  FROM lines GROUP BY CustomerID
),
rfm AS (
  SELECT CustomerID,
         CAST(date_diff('day', CAST(last_purchase AS DATE), CAST(max(last_purchase) OVER () AS DATE)) AS BIGINT) AS Recency,
         CAST(Frequency AS BIGINT) AS Frequency, Monetary
  FROM agg
),
tiles AS (
  SELECT *,
    CAST(ntile(4) OVER (ORDER BY Recency, CustomerID) AS INTEGER) AS R,
    CAST(ntile(4) OVER (ORDER BY Frequency, CustomerID) AS INTEGER) AS F,
    CAST(ntile(4) OVER (ORDER BY Monetary, CustomerID) AS INTEGER) AS M
  FROM rfm
)
SELECT CustomerID, Recency, Frequency, Monetary, R, F, M,
       CAST(R AS VARCHAR) || CAST(F AS VARCHAR) || CAST(M AS VARCHAR) AS RFM_Score
FROM tiles
"""


BATCH_CUSTOMER_SCORES_SQL = scores_sql(BATCH_CLEAN_LINES_SQL)

BATCH_ENRICHED_LINES_SQL = f"""
SELECT l.InvoiceNo, l.StockCode, l.Description, l.Quantity, l.InvoiceDate, l.UnitPrice, l.CustomerID, l.Country,
       l.Total_Price, l.Year, l.Month, l.DayOfWeek, l.Season, s.Recency, s.Frequency, s.Monetary, s.R, s.F, s.M, s.RFM_Score
FROM ({BATCH_CLEAN_LINES_SQL}) l JOIN ({BATCH_CUSTOMER_SCORES_SQL}) s USING (CustomerID)
"""

ENRICH_LINES_WITH_RFM_SQL = f"""
SELECT i.*, s.Recency, s.Frequency, s.Monetary, s.RFM_Score
FROM invoice_lines i
LEFT JOIN ({BATCH_CUSTOMER_SCORES_SQL}) s
  ON s.CustomerID = CASE WHEN {not_nan_sql('i.CustomerID')} THEN CAST(trunc(i.CustomerID) AS BIGINT) END
"""

RFM_SCORE_DISTRIBUTION_SQL = f"""
SELECT RFM_Score, CAST(count(*) AS BIGINT) AS customers, avg(Recency) AS mean_recency,
       avg(Frequency) AS mean_frequency, avg(Monetary) AS mean_monetary
FROM ({BATCH_CUSTOMER_SCORES_SQL}) s GROUP BY RFM_Score
"""

REJECTED_LINES_SQL = f"""
WITH c AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, count(*) AS n
  FROM invoice_lines GROUP BY ALL
)
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, 'repeat' AS reason
FROM (SELECT *, unnest(range(n - 1)) AS k FROM c WHERE n > 1) r
UNION ALL
SELECT * FROM (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
         CASE WHEN NOT ({COMPLETE_SQL}) THEN 'incomplete'
              WHEN ({PARSE_DATE_SQL}) IS NULL THEN 'unparseable_date'
              WHEN NOT (Quantity > 0 AND UnitPrice > 0) THEN 'not_a_sale' END AS reason
  FROM c
) x WHERE reason IS NOT NULL
"""

LINES_PREVIEW_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY CustomerID, InvoiceDate, InvoiceNo, StockCode, Description, Quantity, UnitPrice) AS INTEGER) AS rank,
         CustomerID, Recency, Frequency, Monetary, RFM_Score
  FROM ({BATCH_ENRICHED_LINES_SQL}) e
) r WHERE rank <= 5
"""

RFM_MONTH_END_SNAPSHOTS_SQL = f"""
WITH l AS ({BATCH_CLEAN_LINES_SQL}),
months AS (
  SELECT unnest(generate_series(date_trunc('month', min(InvoiceDate)), date_trunc('month', max(InvoiceDate)), INTERVAL 1 MONTH)) AS ms
  FROM l
),
snap AS (SELECT months.ms, l.* FROM months JOIN l ON l.InvoiceDate < months.ms + INTERVAL 1 MONTH),
anchors AS (SELECT ms, max(InvoiceDate) AS anchor FROM snap GROUP BY ms),
per AS (
  SELECT ms, CustomerID, max(InvoiceDate) AS last_purchase, count(DISTINCT InvoiceNo) AS f,
         {money_sum_sql("Total_Price")} AS m
  FROM snap GROUP BY ms, CustomerID
)
SELECT strftime(per.ms, '%Y-%m') AS Year_Month, CustomerID,
       CAST(date_diff('day', CAST(last_purchase AS DATE), CAST(anchor AS DATE)) AS BIGINT) AS Recency,
       CAST(f AS BIGINT) AS Frequency, m AS Monetary
FROM per JOIN anchors USING (ms)
"""

SCORE_MIGRATION_SQL = f"""
WITH a AS ({scores_sql(f"SELECT * FROM ({BATCH_CLEAN_LINES_SQL}) y WHERE Year = 2025")}),
b AS ({scores_sql(f"SELECT * FROM ({BATCH_CLEAN_LINES_SQL}) y WHERE Year = 2026")})
SELECT coalesce(a.CustomerID, b.CustomerID) AS CustomerID, a.RFM_Score AS score_2025, b.RFM_Score AS score_2026,
       CASE WHEN a.RFM_Score IS NOT NULL AND b.RFM_Score IS NOT NULL THEN a.RFM_Score <> b.RFM_Score END AS moved
FROM a FULL OUTER JOIN b ON a.CustomerID = b.CustomerID
"""


# ---------------------------------------------------------------------------
# Quarantine, snapshots and year-over-year scores.

REJECT_REASONS = ("repeat", "incomplete", "unparseable_date", "not_a_sale")


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Every raw row the batch cleaning removes, with the first rule that removed it.

    A row occurring ``c`` times gives ``c - 1`` rows with reason ``repeat``;
    its remaining copy goes through the other rules in order.
    """
    from tillroll.functions.calendar import parse_invoice_date
    from tillroll.operators.expand import expand_counts

    counted = raw.groupBy(*INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
    repeats = expand_counts(
        counted.select(*INVOICE_COLUMNS, (F.col("_copies") - 1).alias("_extra")), "_extra"
    ).withColumn("reason", F.lit("repeat"))
    incomplete = cleaning.incomplete_condition(raw)
    parsed = parse_invoice_date(F.col("InvoiceDate"))
    reason = (
        F.when(incomplete, "incomplete")
        .when(parsed.isNull(), "unparseable_date")
        .when(~cleaning.sale_condition(), "not_a_sale")
    )
    ruled = counted.select(*INVOICE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())
    return repeats.unionByName(ruled)


def rejected_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The batch cleaning's quarantine, written as a table and read back."""
    return write_table(rejected_rows(invoice_lines(spark, source_dir)), "rejected_lines", root)


def month_end_snapshots(lines: DataFrame) -> DataFrame:
    """Each customer's batch RFM as it stood at the end of every month.

    Lines are read once and reduced to one row per (customer, invoice, month).
    Running windows over the months in which a customer bought accumulate the
    metrics, and each such month's figures hold until the customer's next one.
    """
    m = (F.year("InvoiceDate") * 12 + F.month("InvoiceDate") - 1).cast("bigint").alias("_m")
    invoices = checkpoint(
        lines.select("CustomerID", "InvoiceNo", "InvoiceDate", "Total_Price", m).groupBy("CustomerID", "InvoiceNo", "_m").agg(
            F.max("InvoiceDate").alias("_last"), F.sum(F.col("Total_Price").cast("decimal(18,4)")).alias("_money")
        )
    )
    per_month = invoices.groupBy("CustomerID", "_m").agg(F.max("_last").alias("_last"), F.sum("_money").alias("_money"))
    first_seen = invoices.groupBy("CustomerID", "InvoiceNo").agg(F.min("_m").alias("_m")).groupBy(
        "CustomerID", "_m"
    ).agg(F.count(F.lit(1)).alias("_new_invoices"))
    months = invoices.groupBy("_m").agg(F.max("_last").alias("_month_max"))
    span = months.agg(F.min("_m"), F.max("_m")).first()
    if span[0] is None:
        return lines.sparkSession.createDataFrame(
            [], "Year_Month string, CustomerID bigint, Recency bigint, Frequency bigint, Monetary double"
        )
    lo, hi = int(span[0]), int(span[1])
    # One row per month of the span: a table bounded by the span.
    calendar = lines.sparkSession.range(lo, hi + 1).select(F.col("id").alias("_m")).join(months, "_m", "left")
    from pyspark.sql import Window

    running = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    anchors = calendar.select("_m", F.max("_month_max").over(running).alias("_anchor"))
    by_month = Window.partitionBy("CustomerID").orderBy("_m")
    w = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = per_month.join(first_seen, ["CustomerID", "_m"], "left").select(
        "CustomerID", "_m",
        F.coalesce(F.lead("_m").over(by_month) - 1, F.lit(hi).cast("bigint")).alias("_until"),
        F.max("_last").over(w).alias("_last"),
        F.sum(F.coalesce("_new_invoices", F.lit(0))).over(w).alias("Frequency"),
        F.sum("_money").over(w).alias("_money"),
    )
    acc = held.withColumn("_m", F.explode(F.sequence("_m", "_until")))
    out = acc.join(F.broadcast(anchors), "_m")
    return out.select(
        F.format_string("%04d-%02d", F.call_function("div", F.col("_m"), F.lit(12)), F.col("_m") % 12 + 1).alias("Year_Month"),
        "CustomerID",
        F.datediff(F.to_date("_anchor"), F.to_date("_last")).cast("bigint").alias("Recency"),
        F.col("Frequency").cast("bigint"),
        F.col("_money").cast("double").alias("Monetary"),
    )


def rfm_month_end_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    # Repeats are told by their keys, so that only these columns are shuffled.
    columns = ["CustomerID", "InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice"]
    return month_end_snapshots(incremental.new_sales(invoice_lines(spark, source_dir), None, columns))


def score_migration(spark: SparkSession, source_dir: str, years=(2025, 2026)) -> DataFrame:
    """Each customer's RFM score on one year's lines against the next year's."""
    lines = batch_lines(invoice_lines(spark, source_dir), []).persist(StorageLevel.MEMORY_AND_DISK)
    first, second = years
    a = score_customers(lines.where(F.col("Year") == first)).select(
        "CustomerID", F.col("RFM_Score").alias(f"score_{first}")
    )
    b = score_customers(lines.where(F.col("Year") == second)).select(
        "CustomerID", F.col("RFM_Score").alias(f"score_{second}")
    )
    j = a.join(b, "CustomerID", "full_outer")
    sa, sb = F.col(f"score_{first}"), F.col(f"score_{second}")
    return j.select(
        "CustomerID", sa, sb, F.when(sa.isNotNull() & sb.isNotNull(), sa != sb).alias("moved")
    )
