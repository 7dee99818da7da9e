"""Incremental merges and streams equal the one-shot batch results."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import invoice_frame
from tillroll.operators import rfm
from tillroll.plans import batch
from tillroll.streaming import jobs


def lines(spark):
    # Invoice lines made up for the test: repeats, a cleaned-text twin, a
    # late line, a return and an incomplete row.
    rows = [
        ("1", "A", "MUG", 2, "1/2/2026 10:00", 1.5, 10.0, "UK"),
        ("1", "A", "MUG", 2, "1/2/2026 10:00", 1.5, 10.0, "UK"),
        ("2", "B", "CUP", 1, "2026-01-03 09:00:00", 4.0, 10.0, "UK"),
        ("3", "C", "BOWL!", 5, "1/20/2026 23:00", 2.0, 11.0, "FR"),
        ("3", "C", "BOWL", 5, "1/20/2026 23:00", 2.0, 11.0, "FR"),
        ("4", "D", "LATE", 1, "12/30/2025 8:00", 9.0, 12.0, "UK"),
        ("5", "E", "VOID", -1, "1/5/2026 8:00", 9.0, 12.0, "UK"),
        ("6", "F", None, 1, "1/5/2026 8:00", 9.0, 12.0, "UK"),
        ("1", "A", "MUG", 2, "1/2/2026 10:00", 1.5, 10.0, "UK"),
    ]
    return invoice_frame(spark, rows)


def test_rejected_plus_clean_equals_input(spark):
    raw = lines(spark)
    rejected = batch.rejected_rows(raw)
    assert rejected.count() + batch.batch_lines(raw).count() == raw.count()
    reasons = sorted(r.reason for r in rejected.collect())
    assert reasons == ["incomplete", "not_a_sale", "repeat", "repeat"]


@pytest.mark.parametrize("chunk", [1, 2, 1000])
def test_expand_counts_spreads_hot_rows(spark, chunk):
    from tillroll.operators.expand import expand_counts

    df = spark.createDataFrame([("hot", 7), ("cold", 1), ("none", 0)], "k string, c bigint")
    got = expand_counts(df, "c", chunk=chunk).groupBy("k").count().collect()
    assert {r.k: r["count"] for r in got} == {"hot": 7, "cold": 1}


def test_month_end_snapshot_last_equals_scores(spark):
    raw = lines(spark)
    clean = batch.batch_lines(raw)
    snaps = batch.month_end_snapshots(clean)
    last = snaps.where(F.col("Year_Month") == snaps.agg(F.max("Year_Month")).first()[0]).drop("Year_Month")
    ref = batch.score_customers(clean).select("CustomerID", "Recency", "Frequency", "Monetary")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, ref.collect()))


def files_below(folder):
    return {str(p) for p in Path(folder.removeprefix("file:")).rglob("*.parquet")} | {
        str(p) for p in Path(folder.removeprefix("file:")).rglob("part-*")
    }


def test_a_stream_takes_few_steps_however_many_files_the_table_has(spark, tmp_path):
    path = str(tmp_path / "in" / "invoice_lines.parquet")
    lines(spark).repartition(8).write.parquet(path)
    stream, _ = jobs.staged_stream(spark, str(tmp_path / "in"), batches=2)
    store = jobs.dedup_stream(spark, stream, str(tmp_path / "rows"), str(tmp_path / "ck"))
    assert len(store.commits()) <= 2
    assert store.read("rows").count() == lines(spark).distinct().count()
