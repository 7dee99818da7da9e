"""Plan shape: no Python evaluation in the cleaning, no single-partition window
over customers, filters and columns pushed to the scan."""

from tillroll.operators import rfm
from tillroll.plans import batch, dashboard, segments


def plan_text(df):
    """The formatted physical plan, as ``DataFrame.explain`` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_runs_without_python(spark, small_dir):
    lines = batch.batch_lines(spark.read.parquet(f"{small_dir}/invoice_lines.parquet"))
    text = plan_text(lines)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_quartile_scores_avoid_single_partition_windows(spark, small_dir):
    lines = batch.batch_lines(spark.read.parquet(f"{small_dir}/invoice_lines.parquet"))
    scored = rfm.score_quartiles(rfm.rfm_batch(lines))
    text = plan_text(scored)
    assert "SinglePartition" not in text
    assert "ntile" not in text.lower()


def test_scan_prunes_columns(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/invoice_lines.parquet")
    report = raw.where("Quantity > 0").select("StockCode")
    text = plan_text(report)
    assert "ReadSchema: struct<StockCode:string,Quantity:bigint>" in text
    assert "PushedFilters: [IsNotNull(Quantity), GreaterThan(Quantity,0)]" in text


def test_dashboard_keeps_lineage_free_of_python(spark, small_dir):
    cleaned = dashboard.clean_dashboard(spark.read.parquet(f"{small_dir}/invoice_lines.parquet"))
    text = plan_text(cleaned.lines)
    assert "EvalPython" not in text


def test_customer_360_aggregates_the_batch_lines_once(spark, small_dir, monkeypatch):
    calls, aggregate = [], rfm.customer_aggregate
    monkeypatch.setattr(rfm, "customer_aggregate", lambda *args: calls.append(args) or aggregate(*args))
    customers = segments.customer_360(spark, small_dir)
    assert len(calls) == 1
    assert customers.count() == customers.select("CustomerID").distinct().count() > 0
