"""Queries that have a DuckDB statement of their result, compared on the sample tables."""

import math

import pytest

from tillroll.plans import batch, dashboard


def cell(v):
    """Comparable form of a cell: nulls and NaN alike, numbers as floats."""
    import numbers

    import numpy as np
    import pandas as pd

    if v is None or (not isinstance(v, (str, bytes, list)) and pd.isna(v)):
        return ("null", None)
    if isinstance(v, (bool, np.bool_)):
        return ("bool", bool(v))
    if isinstance(v, numbers.Number):
        return ("num", float(v))
    return ("text", str(v))


def compare(spark_df, duck_df, keys):
    a = spark_df.toPandas()
    cols = list(a.columns)
    left = sorted(tuple(map(cell, r)) for r in a[cols].itertuples(index=False))
    right = sorted(tuple(map(cell, r)) for r in duck_df[cols].itertuples(index=False))
    assert len(left) == len(right)
    for x_row, y_row in zip(left, right):
        for c, x, y in zip(cols, x_row, y_row):
            if x[0] == "num" and y[0] == "num":
                assert math.isclose(x[1], y[1], rel_tol=1e-12, abs_tol=1e-9), (c, x_row, y_row)
            else:
                assert x == y, (c, x_row, y_row)


@pytest.mark.parametrize(
    "query,sql,keys",
    [
        (batch.batch_customer_scores, batch.BATCH_CUSTOMER_SCORES_SQL, ["CustomerID"]),
        (dashboard.dashboard_customer_rfm, dashboard.DASHBOARD_CUSTOMER_RFM_SQL, ["CustomerID"]),
        (dashboard.dashboard_clean_lines, dashboard.DASHBOARD_CLEAN_LINES_SQL,
         ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"]),
    ],
)
def test_query_matches_duckdb_statement(spark, duck, small_dir, query, sql, keys):
    compare(query(spark, small_dir), duck.execute(sql).df(), keys)


def test_enriched_lines_without_broadcast(spark, duck, small_dir):
    """Forces the sort-merge path, where the busiest customers are salted."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    # With 64 partitions a customer holding over 1/64 of the lines counts as hot.
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        raw = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
        enriched = batch.prepare_batch(raw).enriched
        plan = spark._jvm.PythonSQLUtils.explainString(enriched._jdf.queryExecution(), "formatted")
        assert "xxhash64" in plan
        compare(enriched, duck.execute(batch.BATCH_ENRICHED_LINES_SQL).df(),
                ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)


@pytest.mark.parametrize(
    "query,sql",
    [
        ("enrich", batch.ENRICH_LINES_WITH_RFM_SQL),
        ("dashboard", dashboard.DASHBOARD_CLEAN_LINES_SQL),
    ],
)
def test_line_joins_without_broadcast(spark, duck, small_dir, query, sql):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        got = batch.enrich_lines_with_rfm(spark, small_dir) if query == "enrich" else dashboard.dashboard_clean_lines(spark, small_dir)
        compare(got, duck.execute(sql).df(), ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice"])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
