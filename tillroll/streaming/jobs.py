"""Structured Streaming versions of the running figures.

Invoice lines are read as a stream of Parquet files in arrival order.  To run
a stream over a stored table, ``stage_arrivals`` writes the table as a
sequence of files, one arrival batch after another, and the stream reads about
a batch's number of files per trigger, however many files the table takes; late
lines (invoiced weeks before they arrive) simply land in a later file.  No watermark is used: late lines must count, so state is
kept for every key.

Exactly-once:

every stream applies each micro-batch with ``foreachBatch`` to versioned
tables whose commit record names the epoch, so an epoch replayed after a
restart is skipped and a half-written one is ignored.  Repeats are removed
across the whole stream by a ``distinct`` per batch and a comparison of the
batch's keys with the stored keys of the rows already applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.calendar import year_month
from tillroll.operators import segments
from tillroll.operators.stats import MONEY_TYPE
from tillroll.plans import incremental
from tillroll.session import new_table_path
from tillroll.sources.tables import INVOICE_COLUMNS, invoice_lines, read_table


def stage_arrivals(lines: DataFrame, folder: str, batches: int = 4) -> str:
    """Write ``lines`` as ``batches`` successive file sets in stored row order."""
    arrivals = incremental.arrival_batches(lines, batches)
    for b in range(batches):
        arrivals.table.where(F.col("_batch") == b).drop("_batch").write.mode("errorifexists").option(
            "compression", "zstd"
        ).parquet(f"{folder}/arrival-{b:05d}")
    return folder


def line_stream(spark: SparkSession, folder: str, schema, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(folder)
    )


def staged_stream(spark: SparkSession, source_dir: str, batches: int = 4) -> tuple[DataFrame, str]:
    lines = invoice_lines(spark, source_dir)
    folder = stage_arrivals(lines, new_table_path(spark, "arrivals"), batches)
    files = spark.read.schema(lines.schema).option("recursiveFileLookup", "true").parquet(folder).inputFiles()
    return line_stream(spark, folder, lines.schema, max(1, -(-len(files) // batches))), folder


def run_available(query_builder, checkpoint_location: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint_location).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def dedup_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint_location: str):
    """Emit each distinct row the first time it is seen, once.

    Each micro-batch is made distinct without the rows whose keys are stored with
    those already emitted; the new rows and their keys are committed together
    under the epoch id.
    """
    store = incremental.VersionedTables(spark, root)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        if f"epoch-{epoch_id}" in store.applied():
            return
        fresh = incremental.new_rows(incremental.keyed_rows(batch), store.keys("rows"))
        store.commit(f"epoch-{epoch_id}", append={"rows": fresh})

    run_available(stream.writeStream.foreachBatch(apply), checkpoint_location)
    return store


def customer_state_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint_location: str):
    """Keep the stored customer state current, one micro-batch at a time."""
    store = incremental.VersionedTables(spark, root)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        incremental.apply_customer_batch(store, f"epoch-{epoch_id}", batch)

    run_available(stream.writeStream.foreachBatch(apply), checkpoint_location)
    return store


def rfm_from_state(state: DataFrame) -> DataFrame:
    anchor = state.agg(F.max("last_purchase").alias("_anchor"))
    return state.crossJoin(F.broadcast(anchor)).select(
        "CustomerID",
        F.datediff(F.to_date("_anchor"), F.to_date("last_purchase")).cast("bigint").alias("Recency"),
        F.col("invoice_count").alias("Frequency"),
        F.col("Monetary"),
    )


def monthly_stream(spark: SparkSession, stream: DataFrame, root: str, checkpoint_location: str):
    """Running month totals of batch-cleaned lines, repeats removed across the stream.

    Each micro-batch's new distinct rows are cleaned and summed per month;
    the sums are added to the stored month table, so a late line updates the
    month it was invoiced in.  The month table has one row per month.
    """
    store = incremental.VersionedTables(spark, root)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        if f"epoch-{epoch_id}" in store.applied():
            return
        sales = incremental.new_sales(
            batch, store.keys("applied_lines"), ["CustomerID", "InvoiceNo", "InvoiceDate", "Quantity", "UnitPrice"]
        )
        applied = store.write(
            "applied_lines", sales.select("_key", year_month(F.col("InvoiceDate")).alias("Year_Month"), "Total_Price")
        )
        delta = spark.read.parquet(applied).groupBy("Year_Month").agg(
            F.sum(F.col("Total_Price").cast(MONEY_TYPE)).alias("Total_Price"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
        current = store.read("months")
        if current is not None:
            delta = current.unionByName(delta).groupBy("Year_Month").agg(
                F.sum("Total_Price").cast(incremental.TOTAL_TYPE).alias("Total_Price"),
                F.sum("lines").cast("bigint").alias("lines"),
            )
        store.commit(f"epoch-{epoch_id}", replace={"months": delta}, append={"applied_lines": applied})

    run_available(stream.writeStream.foreachBatch(apply), checkpoint_location)
    return store


# ---------------------------------------------------------------------------
# Named queries.

def line_dedup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    stream, _ = staged_stream(spark, source_dir)
    store = dedup_stream(spark, stream, new_table_path(spark, "dedup_state"), new_table_path(spark, "dedup_checkpoint"))
    rows = store.read("rows")
    if rows is None:
        return invoice_lines(spark, source_dir).limit(0)
    return rows.select(*INVOICE_COLUMNS)


def rfm_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    stream, _ = staged_stream(spark, source_dir)
    store = customer_state_stream(
        spark, stream, new_table_path(spark, "rfm_state"), new_table_path(spark, "rfm_checkpoint")
    )
    return rfm_from_state(incremental.customer_state(store))


def key_metrics_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    stream, _ = staged_stream(spark, source_dir)
    store = customer_state_stream(
        spark, stream, new_table_path(spark, "kpi_state"), new_table_path(spark, "kpi_checkpoint")
    )
    state = store.read("customers")
    if state is None:
        return spark.createDataFrame([(0, 0, 0.0)], "customers bigint, transactions bigint, revenue double")
    return state.agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.coalesce(F.sum("line_count"), F.lit(0)).cast("bigint").alias("transactions"),
        F.sum("Monetary").cast("double").alias("revenue"),
    )


def monthly_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    stream, _ = staged_stream(spark, source_dir)
    store = monthly_stream(
        spark, stream, new_table_path(spark, "month_state"), new_table_path(spark, "month_checkpoint")
    )
    months = store.read("months")
    if months is None:
        return spark.createDataFrame([], "Year_Month string, Total_Price double, lines bigint")
    return months.select("Year_Month", F.col("Total_Price").cast("double").alias("Total_Price"), "lines")


def segments_stream_refit(spark: SparkSession, source_dir: str, max_iter: int = 20) -> DataFrame:
    """Segment centres refitted after every micro-batch.

    Each micro-batch updates the stored customer state; the customers' batch
    RFM is z-scored afresh and the previous centres (first the stored
    segment centres) are refined by Lloyd iterations.  Returns the history:
    one row per epoch and segment with its centre, customers and iterations.
    """
    stream, _ = staged_stream(spark, source_dir)
    root = new_table_path(spark, "refit_state")
    store = incremental.VersionedTables(spark, root)
    history = incremental.VersionedTables(spark, root + "/history")
    start = segments.centres_from_table(read_table(spark, source_dir, "segment_centres"))
    z_cols = ["Recency_z", "Frequency_z", "Monetary_z"]

    def apply(batch: DataFrame, epoch_id: int) -> None:
        incremental.apply_customer_batch(store, f"epoch-{epoch_id}", batch)
        if f"epoch-{epoch_id}" in history.applied():
            return
        rfm = rfm_from_state(incremental.customer_state(store))
        zs = segments.zscore_stats(rfm)
        previous = history.read("latest")
        centres = start if previous is None else {
            int(r["segment_id"]): (r["Recency_z"], r["Frequency_z"], r["Monetary_z"]) for r in previous.collect()
        }
        fit = segments.lloyd(segments.add_zscores(rfm, zs), z_cols, centres, max_iter)
        counts = {int(r["cluster"]): r["n"] for r in fit.assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()}
        rows = [
            (int(epoch_id), i, segments.SEGMENT_NAMES.get(i), *map(float, c), int(counts.get(i, 0)), fit.iterations)
            for i, c in sorted(fit.centres.items())
        ]
        frame = spark.createDataFrame(
            rows,
            "epoch bigint, segment_id bigint, Segment string, Recency_z double, Frequency_z double, "
            "Monetary_z double, customers bigint, iterations int",
        )
        history.commit(f"epoch-{epoch_id}", replace={"latest": frame}, append={"all": frame})

    run_available(stream.writeStream.foreachBatch(apply), new_table_path(spark, "refit_checkpoint"))
    return history.read("all")
