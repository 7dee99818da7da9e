"""Jobs given no usable rows return empty (or null-valued) results instead of failing."""

from conftest import invoice_frame
from tillroll.operators import cleaning, rfm, stats
from tillroll.plans import batch, dashboard, reports


def only_returns(spark):
    # A made-up table whose only lines are cancellations.
    return invoice_frame(spark, [("C1", "A", "MUG", -1, "1/2/2026 10:00", 1.0, 5.0, "UK")])


def test_batch_scores_of_no_lines(spark):
    raw = only_returns(spark)
    assert batch.score_customers(batch.batch_lines(raw)).count() == 0
    assert batch.rejected_rows(raw).count() == 1


def test_dashboard_of_no_lines(spark):
    cleaned = dashboard.clean_dashboard(only_returns(spark))
    assert cleaned.lines.count() == 0
    assert dashboard.customer_rfm(cleaned).count() == 0
    assert reports.key_metrics_of(cleaned.lines).first().transactions == 0


def test_quantiles_and_ranking_of_nothing(spark):
    empty = spark.createDataFrame([], "x double, CustomerID bigint, Recency bigint, Frequency bigint, Monetary double")
    assert stats.exact_quantiles(empty, "x", [0.25]) == (0, [None])
    assert cleaning.iqr_fences(empty, "x")[0] == 0
    assert rfm.score_quartiles(empty.drop("x")).count() == 0
