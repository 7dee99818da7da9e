"""Cleaning steps for invoice lines.

Each step is a ``DataFrame -> DataFrame`` function.  The order in which the
profiles chain them is part of their meaning (every statistic is taken over
the rows still present), so the steps never reorder themselves; see
``tillroll.plans.dashboard`` and ``tillroll.plans.batch``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillroll.functions import calendar, products
from tillroll.operators import stats


def row_hash(columns: list[str]) -> Column:
    """64-bit hash of a row: equal for rows equal in every one of ``columns``.

    The hash skips nulls, so it also takes which columns are null.
    """
    values = [F.col(c) for c in columns]
    return F.xxhash64(*values, *[c.isNull() for c in values])


def dedup_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows equal in every column (null equals null, NaN equals NaN).

    With ``columns``, which must include ``InvoiceNo``, only these are kept of
    each distinct row.  Rows are then told apart by these values and the hash of
    the whole row.

    Few invoice lines repeat, so combining copies before the shuffle would only
    fill memory with a scan task's lines.  Equal rows belong to one invoice: whole
    invoices are dealt out, whose lines also compress well side by side.
    """
    if columns is None:
        return df.repartition("InvoiceNo").distinct()
    return df.select(row_hash(df.columns).alias("_row"), *columns).repartition("InvoiceNo").distinct().drop("_row")


def incomplete_condition(df: DataFrame) -> Column:
    """True for a row with a null in any column or a NaN in a floating column."""
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            parts.append(c.isNull() | F.isnan(c))
        else:
            parts.append(c.isNull())
    return reduce(lambda a, b: a | b, parts)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN anywhere; empty strings count as present."""
    return df.na.drop(how="any")


def customer_id_as_long(c: Column) -> Column:
    """Whole-number customer id: truncated toward zero; null and NaN give null."""
    return F.when(~F.isnan(c), c.try_cast("bigint"))


def cast_customer_id(df: DataFrame, column: str = "CustomerID") -> DataFrame:
    return df.withColumn(column, customer_id_as_long(F.col(column).cast("double")))


def parse_invoice_dates(df: DataFrame, column: str = "InvoiceDate") -> DataFrame:
    """Replace the date text by a ``timestamp_ntz`` (null where unparseable)."""
    return df.withColumn(column, calendar.parse_invoice_date(F.col(column)))


def split_unparseable_dates(df: DataFrame, column: str = "InvoiceDate"):
    """``(parsed, quarantined)``: parsable rows with a timestamp, and the rest
    with their original text."""
    parsed = df.withColumn("_parsed_date", calendar.parse_invoice_date(F.col(column)))
    good = parsed.where(F.col("_parsed_date").isNotNull()).withColumn(
        column, F.col("_parsed_date")
    ).drop("_parsed_date")
    bad = parsed.where(F.col("_parsed_date").isNull()).drop("_parsed_date")
    return good, bad


def add_line_total(df: DataFrame) -> DataFrame:
    """``Total_Price = Quantity * UnitPrice`` as a double."""
    return df.withColumn(
        "Total_Price", F.col("Quantity").cast("double") * F.col("UnitPrice").cast("double")
    )


def add_calendar_parts(df: DataFrame, profile: str, column: str = "InvoiceDate") -> DataFrame:
    ts = F.col(column)
    month = F.month(ts)
    return df.withColumns(
        {
            "Year": F.year(ts),
            "Month": month,
            "DayOfWeek": calendar.day_of_week(ts, profile),
            "Season": calendar.season(month),
        }
    )


def sale_condition() -> Column:
    return (F.col("Quantity") > 0) & (F.col("UnitPrice") > 0)


def filter_valid_sales(df: DataFrame) -> DataFrame:
    """Keep positive quantity and positive price; returns are dropped, not netted.

    Run after ``drop_incomplete``: ``NaN > 0`` is true in Spark.
    """
    return df.where(sale_condition())


def add_product_category(df: DataFrame) -> DataFrame:
    return df.withColumn("ProductCategory", products.product_category(F.col("Description")))


def filter_non_products(df: DataFrame, words=products.NON_PRODUCT_WORDS) -> DataFrame:
    """Drop lines whose description contains a non-product keyword; null descriptions stay."""
    return df.where(~F.coalesce(products.is_non_product(F.col("Description"), words), F.lit(False)))


def iqr_fences(df: DataFrame, column: str = "Total_Price", k: float = 1.5):
    """``(n, q1, q3, lower, upper)`` of ``column`` over all rows, exactly."""
    n, (q1, q3) = stats.exact_quantiles(df, column, [0.25, 0.75])
    if n == 0:
        return 0, None, None, None, None
    iqr = q3 - q1
    return n, q1, q3, q1 - k * iqr, q3 + k * iqr


def filter_iqr_outliers(df: DataFrame, column: str = "Total_Price", k: float = 1.5) -> DataFrame:
    """Keep rows within ``[Q1 - k*IQR, Q3 + k*IQR]``, both ends included, in one pass."""
    n, _, _, lower, upper = iqr_fences(df, column, k)
    if n == 0:
        return df
    return df.where(F.col(column).between(F.lit(lower), F.lit(upper)))


def price_repair_columns(price: Column, median: Column, factor: float = 100.0):
    """``(repaired_price, direction)`` against a product's median price."""
    divided = price > median * factor
    multiplied = price < median / factor
    direction = F.when(divided, "divided").when(multiplied, "multiplied")
    repaired = F.when(divided, price / factor).when(multiplied, price * factor).otherwise(price)
    return repaired, direction


def with_product_medians(df: DataFrame, key: str = "StockCode", price: str = "UnitPrice") -> DataFrame:
    """Attach each product's exact median price as ``_median_price``."""
    medians = stats.group_medians(df, key, price, "_median_price")
    return df.join(medians, on=key, how="left")


def repair_decimal_prices(
    df: DataFrame,
    key: str = "StockCode",
    price: str = "UnitPrice",
    factor: float = 100.0,
    recompute_total: bool = False,
) -> DataFrame:
    """Fix prices entered ``factor`` times too high or too low, once, strictly.

    ``Total_Price`` keeps the original price unless ``recompute_total``.
    """
    joined = with_product_medians(df, key, price)
    repaired, _ = price_repair_columns(F.col(price), F.col("_median_price"), factor)
    out = joined.withColumn(price, repaired).drop("_median_price")
    if recompute_total:
        out = add_line_total(out)
    return out.select(*df.columns)
