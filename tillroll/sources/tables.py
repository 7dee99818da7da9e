"""Reading the Parquet tables the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of one exported invoice line, in export order.
INVOICE_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

# Columns the cleaning needs; Country is an extra column that is passed through.
REQUIRED_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
]


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "invoice_lines")


def require_columns(df: DataFrame, names=REQUIRED_COLUMNS) -> DataFrame:
    """Reject input lacking any required column, naming every missing one."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError("Missing required columns: " + ", ".join(missing))
    return df
