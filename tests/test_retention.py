"""Repeat purchases and cancellations, on invoice lines made up for the test."""

import pytest
from conftest import invoice_frame

from tillroll.plans import batch, retention, segments


@pytest.fixture(scope="module")
def raw(spark):
    def line(invoice, code, quantity, date, customer, price=2.0):
        return (invoice, code, "MUG", quantity, date, price, customer, "France")

    sold_twice = line("1", "A", 10, "2010-11-03 10:00:00", 1.0)
    return invoice_frame(spark, [
        sold_twice, sold_twice,
        line("2", "A", 5, "2011-01-09 10:00:00", 1.0),
        line("3", "B", 4, "2010-11-30 10:00:00", 2.0),
        line("4", "B", 4, "2011-02-01 10:00:00", 3.0),
        line("C5", "A", -3, "2011-03-01 10:00:00", 1.0),
        line("C6", "D", -2, "2011-03-01 10:00:00", 1.0),
        line("7", "B", -9, "2011-03-01 10:00:00", 1.0),
        line("8", "B", 9, "2011-03-01 10:00:00", 1.0, 0.0),
        line("9", "B", 9, "2011-03-01 10:00:00", None),
    ])


def test_cohorts_have_a_row_for_every_later_month(raw):
    rows = sorted(tuple(r) for r in retention.retention_of(batch.batch_lines(raw)).collect())
    assert rows == [
        ("2010-11", "2010-12", 1, 2, 0, 0.0),
        ("2010-11", "2011-01", 2, 2, 1, 0.5),
        ("2010-11", "2011-02", 3, 2, 0, 0.0),
    ]
    assert retention.retention_of(batch.batch_lines(raw.limit(0))).count() == 0


def test_returns_count_cancellation_invoices_only(raw):
    lines = batch.clean_batch(raw, sales_only=False).lines
    assert sorted(tuple(r) for r in retention.return_rates_of(lines).collect()) == [
        ("A", 15, 3, 0.2), ("B", 8, 0, 0.0), ("D", 0, 2, None),
    ]


def test_fitting_segments_needs_invoice_lines_only(spark, small_dir, tmp_path):
    (tmp_path / "invoice_lines.parquet").symlink_to(f"{small_dir}/invoice_lines.parquet")
    clusters = segments.customer_kmeans(spark, str(tmp_path)).collect()
    assert len(clusters) == 4 and all(c["customers"] > 0 for c in clusters)
