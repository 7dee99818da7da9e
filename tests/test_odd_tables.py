"""The jobs on the small tables with nulls, repeated rows and repeated keys."""

import math
import os

import duckdb
import pytest

from tillroll.plans import batch, cleaning_steps, cross_selling, dashboard, reports, retention


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for name in ("invoice_lines", "upload_text", "column_mappings", "rfm_points", "segment_centres"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{odd_dir}/{name}.parquet')")
    return con


def row_key(row):
    return tuple("" if v is None else str(v) for v in row)


def same_rows(got, ref):
    cols = list(got.columns)
    a = got[cols].astype(object).where(got[cols].notna(), None).values.tolist()
    b = ref[cols].astype(object).where(ref[cols].notna(), None).values.tolist()
    a, b = sorted(a, key=row_key), sorted(b, key=row_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)
            else:
                assert (u is None and v is None) or str(u) == str(v) or float(u) == float(v)


@pytest.mark.parametrize(
    "query,sql",
    [
        (batch.batch_customer_scores, batch.BATCH_CUSTOMER_SCORES_SQL),
        (dashboard.dashboard_customer_rfm, dashboard.DASHBOARD_CUSTOMER_RFM_SQL),
        (cleaning_steps.dedup_lines, cleaning_steps.DISTINCT_LINES_SQL),
        (cleaning_steps.customer_invoice_counts, cleaning_steps.CUSTOMER_INVOICE_COUNTS_SQL),
        (reports.top_products, reports.TOP_PRODUCTS_SQL),
        (retention.matched_cancellations, retention.MATCHED_CANCELLATIONS_SQL),
        (cross_selling.cross_sell_products, cross_selling.CROSS_SELL_PRODUCTS_SQL),
    ],
)
def test_odd_tables_match_duckdb_statements(spark, odd_dir, odd_duck, query, sql):
    same_rows(query(spark, odd_dir).toPandas(), odd_duck.execute(sql).df())


def test_odd_quarantine_accounts_for_every_row(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/invoice_lines.parquet")
    assert batch.rejected_rows(raw).count() + batch.batch_lines(raw).count() == raw.count()
