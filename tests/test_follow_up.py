"""Overdue customers, the product catalogue and further columns, on lines made up for the test."""

from conftest import invoice_frame
from pyspark.sql import functions as F

from tillroll.plans import batch, dashboard, follow_up


def line(invoice, code, name, date, customer, price=2.0):
    return (invoice, code, name, 1, f"{date} 10:00:00", price, customer, "France")


def test_overdue_needs_a_longer_silence_than_any_before(spark):
    raw = invoice_frame(spark, [
        # Gaps of 4 and 6 days, then 19 days of silence.
        line("1", "A", "MUG", "2011-01-01", 1.0), line("2", "A", "MUG", "2011-01-05", 1.0),
        line("3", "A", "MUG", "2011-01-05", 1.0), line("4", "A", "MUG", "2011-01-11", 1.0),
        # The silence equals the longest gap.
        line("5", "A", "MUG", "2011-01-10", 2.0), line("6", "A", "MUG", "2011-01-20", 2.0),
        # One purchase day only.
        line("7", "A", "MUG", "2011-01-02", 3.0),
        line("8", "A", "MUG", "2011-01-30", 4.0),
    ])
    lines = batch.batch_lines(raw)
    assert [tuple(r) for r in follow_up.overdue_of(lines).collect()] == [(1, 3, 5.0, 6, 19, 8.0)]
    assert follow_up.overdue_of(lines.limit(0)).count() == 0


def test_catalogue_unites_spellings(spark):
    raw = invoice_frame(spark, [
        line("1", "a1", "Red  mug", "2011-01-01", 1.0), line("2", "A1", "RED MUG", "2011-01-01", 1.0),
        line("3", "A1", "BLUE MUG", "2011-01-01", 1.0, 0.1), line("4", "B", "Z", "2011-01-01", 1.0),
        line("5", "B", "Y", "2011-01-01", 1.0),
    ])
    rows = sorted(tuple(r) for r in follow_up.catalogue_of(batch.batch_lines(raw)).collect())
    assert rows == [("A1", "RED MUG", 2, 3, 3, 4.1), ("B", "Y", 2, 2, 2, 4.0)]


def test_further_columns_are_cleaned_and_kept(spark):
    raw = invoice_frame(spark, [line(str(k), "A", "MUG", "2011-01-01", 1.0) for k in range(3)]).drop("Country")
    shop = F.when(F.col("InvoiceNo") == "0", F.lit(None)).otherwise(F.lit(" Unit 4/5"))
    raw = raw.withColumns({"Shop": shop, "Discount": F.lit(0.5)})
    enriched = batch.prepare_batch(raw).enriched
    assert enriched.columns[:9] == [*raw.columns]
    assert [(r["Shop"], r["Discount"]) for r in enriched.collect()] == [("Unit 45", 0.5)] * 2
    cleaned = dashboard.clean_dashboard(raw).lines
    assert [(r["Shop"], r["Discount"]) for r in cleaned.collect()] == [("Unit 45", 0.5)] * 2
