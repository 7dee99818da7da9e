import os
import tempfile

import duckdb
import pytest

from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tillroll-tests-")
    session = build_session(
        "local[4]", app_name="tillroll-tests", shuffle_partitions=4,
        checkpoint_dir=os.path.join(scratch, "checkpoints"), driver_memory="4g",
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(small_dir):
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for name in ("invoice_lines", "upload_text", "column_mappings", "rfm_points", "segment_centres"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')")
    return con


def invoice_frame(spark, rows):
    """Invoice lines built by a test; all values are made up for the test."""
    schema = (
        "InvoiceNo string, StockCode string, Description string, Quantity bigint, "
        "InvoiceDate string, UnitPrice double, CustomerID double, Country string"
    )
    return spark.createDataFrame(rows, schema)
