"""Every sales and segment report of the dashboard from one cleaning run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.calendar import year_month
from tillroll.operators import rfm, stats
from tillroll.plans import dashboard, reports, segments
from tillroll.session import checkpoint, new_table_path
from tillroll.sources.csv_io import write_single_csv
from tillroll.sources.tables import invoice_lines

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
REPORTS = [
    "monthly_sales", "monthly_growth", "weekday_revenue", "spend_tier_summary", "segment_distribution",
    "segment_recency", "segment_frequency", "segment_monetary", "top_products",
]


def _place(names, name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(n) for n in names]), name)


def _report(rows: DataFrame, name: str, label: Column, value: Column, order: Column | None = None) -> DataFrame:
    """Lines of one report; without ``order`` they follow their labels."""
    place = F.lit(0) if order is None else order
    return rows.select(
        F.lit(name).alias("report"), place.cast("long").alias("_place"), label.alias("label"), value.cast("double").alias("value")
    )


def line_reports(lines: DataFrame, top: int = 10) -> list[DataFrame]:
    """The reports of revenue by month, weekday, spend tier and product, from one pass over the lines."""
    labels = {
        "month": year_month(F.col("InvoiceDate")),
        "weekday": F.element_at(F.array(*map(F.lit, WEEKDAYS)), F.col("DayOfWeek") + 1),
        "tier": F.col("CustomerSegment"),
        "product": F.col("Description"),
    }
    grouped = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), label.alias("label")) for kind, label in labels.items()]))
    revenue = checkpoint(
        lines.select("Total_Price", grouped.alias("_by")).groupBy("_by.kind", "_by.label")
        .agg(stats.money_sum(F.col("Total_Price")).alias("Total_Price"))
    )
    by = {kind: revenue.where(F.col("kind") == kind).drop("kind") for kind in labels}
    label, value = F.col("label"), F.col("Total_Price")
    growth = reports.monthly_growth_of(by["month"].withColumnRenamed("label", "Year_Month"))
    # At most ``top`` rows, numbered below with the other reports.
    best = by["product"].orderBy(F.desc("Total_Price"), "label").limit(top)
    return [
        _report(by["month"], "monthly_sales", label, value),
        _report(growth, "monthly_growth", F.col("Year_Month"), F.col("Growth")),
        _report(by["weekday"], "weekday_revenue", label, value, _place(WEEKDAYS, label)),
        _report(by["tier"], "spend_tier_summary", label, value, _place(rfm.SPEND_TIERS, label)),
        _report(best, "top_products", label, value, F.row_number().over(Window.orderBy(F.desc("Total_Price"), "label"))),
    ]


def segment_reports(assigned: DataFrame) -> list[DataFrame]:
    """Size and average metrics of every segment."""
    profile = checkpoint(segments.segment_profile_of(assigned))
    largest = F.row_number().over(Window.orderBy(F.desc("customers"), "Segment"))
    return [
        _report(profile, "segment_distribution", F.col("Segment"), F.col("customers"), largest),
        *[_report(profile, f"segment_{m.lower()}", F.col("Segment"), F.col(m)) for m in ("Recency", "Frequency", "Monetary")],
    ]


def pack_reports(parts: list[DataFrame]) -> DataFrame:
    """One table of all reports with gapless positions; every report is small."""
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    order = Window.partitionBy("report").orderBy("_place", "label")
    return whole.select("report", F.row_number().over(order).cast("int").alias("position"), "label", "value")


def write_reports(pack: DataFrame, folder: str) -> list[str]:
    """Write each report as ``<folder>/<report>.csv`` with a header, its lines in order."""
    return [
        write_single_csv(
            pack.where(F.col("report") == name).select("position", "label", "value").coalesce(1).sortWithinPartitions("position"),
            f"{folder}/{name}.csv",
        )
        for name in REPORTS
    ]


def dashboard_report_pack(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """All reports as one table and, in ``folder`` or a new one among the job's tables, as CSV files."""
    cleaned = dashboard.clean_dashboard(invoice_lines(spark, source_dir))
    _, assigned = segments.assigned_customers(spark, source_dir, cleaned)
    pack = checkpoint(pack_reports(line_reports(cleaned.lines) + segment_reports(assigned)))
    write_reports(pack, folder or new_table_path(spark, "dashboard_report_pack"))
    return pack


# ---------------------------------------------------------------------------
# DuckDB statement of what the query returns, used by the tests.

def _report_sql(name: str, source: str, label: str, value: str, order: str) -> str:
    return f"""SELECT '{name}' AS report, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position,
       {label} AS label, CAST({value} AS DOUBLE) AS value FROM ({source}) s"""


DASHBOARD_REPORT_PACK_SQL = "\nUNION ALL\n".join([
    _report_sql("monthly_sales", reports.MONTHLY_SALES_SQL, "Year_Month", "Total_Price", "Year_Month"),
    _report_sql("monthly_growth", reports.MONTHLY_GROWTH_SQL, "Year_Month", "Growth", "Year_Month"),
    _report_sql("weekday_revenue", reports.WEEKDAY_REVENUE_SQL, f"list_extract({WEEKDAYS}, DayOfWeek + 1)", "revenue", "DayOfWeek"),
    _report_sql("spend_tier_summary", reports.SPEND_TIER_SUMMARY_SQL, "CustomerSegment", "revenue",
                f"list_position({list(rfm.SPEND_TIERS)}, CustomerSegment)"),
    _report_sql("segment_distribution", segments.SEGMENT_DISTRIBUTION_SQL, "Segment", "customers", "rank"),
    *[_report_sql(f"segment_{m.lower()}", segments.SEGMENT_PROFILE_SQL, "Segment", m, "Segment") for m in ("Recency", "Frequency", "Monetary")],
    _report_sql("top_products", reports.TOP_PRODUCTS_SQL, "Description", "Total_Price", "rank"),
])
