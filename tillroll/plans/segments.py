"""Customer segments: stored centres, k-means fits, prediction and reports.

The customer table is the dashboard's RFM table.  Segment reports (profile,
distribution, advice, descriptions) aggregate the assigned customers into one
row per segment; line-level segment reports join the segment of each
customer onto the dashboard-cleaned lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.functions import formatting
from tillroll.functions.calendar import year_month
from tillroll.operators import cluster_counts, joins, segments, stats
from tillroll.operators.joins import attach_scalars
from tillroll.plans import batch, dashboard, reports
from tillroll.plans.batch import write_table
from tillroll.session import checkpoint, new_table_path
from tillroll.sources.tables import invoice_lines, read_table

Z = ["Recency_z", "Frequency_z", "Monetary_z"]

ACTIVE_ADVICE = "These are active customers. Consider cross-selling and loyalty programs."
REACTIVATE_ADVICE = "These customers need reactivation. Consider special promotions."
VIP_ADVICE = "High-value customers. Provide VIP treatment and personalized service."

# Ranges the prediction form accepts, ends included.
POINT_RANGES = {"Recency": (0, 365), "Frequency": (0, 8000), "Monetary": (0.0, 80000.0)}


@dataclass
class SegmentContext:
    rfm: DataFrame            # dashboard customer table, checkpointed
    customers: int
    zstats: segments.ZStats
    source_dir: str

    @cached_property
    def centres(self) -> dict:
        """Stored centres by segment id, read when a job first asks for them."""
        return segments.centres_from_table(read_table(self.rfm.sparkSession, self.source_dir, "segment_centres"))


def segment_context(
    spark: SparkSession, source_dir: str, cleaned: dashboard.DashboardCleaning | None = None
) -> SegmentContext:
    if cleaned is None:
        cleaned = dashboard.clean_dashboard(invoice_lines(spark, source_dir))
    rfm = checkpoint(dashboard.customer_rfm(cleaned))
    n = rfm.count()
    zs = segments.zscore_stats(rfm)
    return SegmentContext(rfm, n, zs, source_dir)


def assign_to_centres(ctx: SegmentContext) -> DataFrame:
    z = segments.add_zscores(ctx.rfm, ctx.zstats)
    seg_id = segments.nearest_centre(Z, ctx.centres)
    out = z.withColumn("segment_id", seg_id)
    names = {i: segments.SEGMENT_NAMES.get(i, f"Segment {i}") for i in ctx.centres}
    out = out.withColumn("Segment", segments.name_column(F.col("segment_id"), names))
    return out.withColumn("SegmentColor", segments.color_column(F.col("Segment")))


def assigned_customers(
    spark: SparkSession, source_dir: str, cleaned: dashboard.DashboardCleaning | None = None
) -> tuple[SegmentContext, DataFrame]:
    ctx = segment_context(spark, source_dir, cleaned)
    return ctx, checkpoint(assign_to_centres(ctx))


def segment_profile_of(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("Segment").agg(
        formatting.round2(F.avg(F.col("Recency").cast("double"))).alias("Recency"),
        formatting.round2(F.avg(F.col("Frequency").cast("double"))).alias("Frequency"),
        formatting.round2(F.avg("Monetary")).alias("Monetary"),
        F.count(F.lit(1)).cast("bigint").alias("customers"),
    )


def valid_point_condition():
    cond = None
    for m, (lo, hi) in POINT_RANGES.items():
        c = F.col(m).isNotNull() & (F.col(m) >= lo) & (F.col(m) <= hi)
        cond = c if cond is None else cond & c
    return cond


def failed_range_column():
    """Text naming every range a point fails, for the rejected-points report."""
    parts = [
        F.when(F.col(m).isNull() | (F.col(m) < lo) | (F.col(m) > hi), F.lit(f"{m} not in {lo}..{hi}"))
        for m, (lo, hi) in POINT_RANGES.items()
    ]
    return F.concat_ws("; ", *parts)


def report_rejected_points(points: DataFrame, root: str | None = None) -> None:
    """Write the points outside the form's ranges as a table that names the failed ranges."""
    bad = points.where(~F.coalesce(valid_point_condition(), F.lit(False)))
    write_table(bad.withColumn("failed_range", failed_range_column()), "rejected_rfm_points", root)


def predict_points(ctx: SegmentContext, points: DataFrame, root: str | None = None) -> DataFrame:
    """Segment of each valid point; invalid points go to a rejected-points table."""
    report_rejected_points(points, root)
    good = points.where(valid_point_condition())
    z = good.withColumns(segments.zscore_columns(ctx.zstats))
    out = z.withColumn("segment_id", segments.nearest_centre(Z, ctx.centres))
    names = {i: segments.SEGMENT_NAMES.get(i, f"Segment {i}") for i in ctx.centres}
    return out.withColumn("Segment", segments.name_column(F.col("segment_id"), names)).select(
        "point_id", "Recency", "Frequency", "Monetary", "segment_id", "Segment"
    )


def centroids_original(spark: SparkSession, ctx: SegmentContext) -> DataFrame:
    rows = []
    for i in sorted(ctx.centres):
        vals = [z * ctx.zstats.stds[m] + ctx.zstats.means[m] for z, m in zip(ctx.centres[i], segments.METRICS)]
        rows.append((i, segments.SEGMENT_NAMES.get(i, f"Segment {i}"), *vals))
    return spark.createDataFrame(
        rows, "segment_id bigint, Segment string, Recency double, Frequency double, Monetary double"
    )


def lines_with_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dashboard-cleaned lines, each with its customer's stored-centre segment."""
    cleaned = dashboard.clean_dashboard(invoice_lines(spark, source_dir))
    ctx, assigned = assigned_customers(spark, source_dir, cleaned)
    seg = assigned.select("CustomerID", "Segment")
    return joins.attach(cleaned.lines, seg, "CustomerID", "left", table_rows=ctx.customers, row_bytes=32)


# ---------------------------------------------------------------------------
# Named queries.

def assign_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    _, assigned = assigned_customers(spark, source_dir)
    return assigned.select("CustomerID", "Recency", "Frequency", "Monetary", "segment_id", "Segment", "SegmentColor")


def rfm_zscores(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = segment_context(spark, source_dir)
    return segments.add_zscores(ctx.rfm, ctx.zstats).select("CustomerID", *Z)


def segment_centroids_original(spark: SparkSession, source_dir: str) -> DataFrame:
    return centroids_original(spark, segment_context(spark, source_dir))


def predict_point_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = segment_context(spark, source_dir)
    return predict_points(ctx, read_table(spark, source_dir, "rfm_points"))


def dbl(c: str):
    return F.col(c).cast("double").alias(c)


def segment_scatter_points(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = segment_context(spark, source_dir)
    assigned = assign_to_centres(ctx)
    customers = assigned.select(
        F.lit("customer").alias("kind"), F.col("CustomerID").alias("id"), "Segment",
        F.col("SegmentColor").alias("color"), dbl("Recency"), dbl("Frequency"), dbl("Monetary"),
    )
    inputs = predict_points(ctx, read_table(spark, source_dir, "rfm_points")).select(
        F.lit("input").alias("kind"), F.col("point_id").alias("id"), "Segment",
        F.lit("purple").alias("color"), dbl("Recency"), dbl("Frequency"), dbl("Monetary"),
    )
    centres = centroids_original(spark, ctx).select(
        F.lit("centroid").alias("kind"), F.col("segment_id").alias("id"), "Segment",
        F.lit("black").alias("color"), "Recency", "Frequency", "Monetary",
    )
    return customers.unionByName(inputs).unionByName(centres)


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    _, assigned = assigned_customers(spark, source_dir)
    return segment_profile_of(assigned)


def segment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    _, assigned = assigned_customers(spark, source_dir)
    counts = assigned.groupBy("Segment").agg(F.count(F.lit(1)).cast("bigint").alias("customers"))
    total = counts.agg(F.sum("customers").alias("_total"))
    # One row per segment: a k-row table.
    w = Window.orderBy(F.desc("customers"), F.asc("Segment"))
    return attach_scalars(counts, total).select(
        "Segment", "customers", (F.col("customers") / F.col("_total")).alias("share"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def segment_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    _, assigned = assigned_customers(spark, source_dir)
    profile = segment_profile_of(assigned)
    overall = assigned.agg(
        F.avg(F.col("Recency").cast("double")).alias("_mean_recency"),
        F.avg("Monetary").alias("_mean_monetary"),
    )
    j = attach_scalars(profile, overall)
    return j.select(
        "Segment",
        F.when(F.col("Recency") < F.col("_mean_recency"), ACTIVE_ADVICE).otherwise(REACTIVATE_ADVICE).alias("action"),
        F.when(F.col("Monetary") > F.col("_mean_monetary"), VIP_ADVICE).alias("vip_advice"),
    )


def segment_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    _, assigned = assigned_customers(spark, source_dir)
    profile = segment_profile_of(assigned)
    return profile.select(
        "Segment",
        formatting.segment_sentence(F.col("Monetary"), F.col("Frequency"), F.col("Recency")).alias("Description"),
    )


def silhouette_of(points: DataFrame, coords: list[str], label: str) -> float:
    """Mean silhouette with squared Euclidean distance (MLlib's evaluator)."""
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import VectorAssembler

    if points.select(label).distinct().limit(2).count() < 2:
        return 0.0
    vec = VectorAssembler(inputCols=coords, outputCol="_features").transform(
        points.withColumn("_label", F.col(label).cast("double"))
    )
    ev = ClusteringEvaluator(
        featuresCol="_features", predictionCol="_label", metricName="silhouette",
        distanceMeasure="squaredEuclidean",
    )
    return float(ev.evaluate(vec))


def silhouette_score(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx, assigned = assigned_customers(spark, source_dir)
    s = silhouette_of(assigned, Z, "segment_id")
    return spark.createDataFrame([(s, ctx.customers)], "silhouette double, customers bigint")


def fit_customer_kmeans(ctx: SegmentContext, k: int = 4, seed: int = 42, max_iter: int = 300):
    points = segments.add_zscores(ctx.rfm, ctx.zstats)
    start = segments.mllib_kmeans_centres(points.select(*Z), Z, k, seed, max_iter)
    return segments.lloyd(points, Z, start, max_iter)


def cluster_summary(assigned: DataFrame, coords: list[str], centres: dict, count_name: str) -> DataFrame:
    dist = None
    for i, c in centres.items():
        d = F.when(F.col("cluster") == i, segments.squared_distance(coords, c))
        dist = d if dist is None else F.coalesce(dist, d)
    grouped = assigned.withColumn("_d", dist).groupBy("cluster").agg(
        F.count(F.lit(1)).cast("bigint").alias(count_name), F.sum("_d").alias("cost")
    )
    spark = assigned.sparkSession
    centre_rows = spark.createDataFrame(
        [(int(i), *map(float, c)) for i, c in sorted(centres.items())],
        "cluster bigint, " + ", ".join(f"{c} double" for c in coords),
    )
    out = centre_rows.join(grouped, "cluster", "left")
    return out.select(
        F.col("cluster").cast("int").alias("cluster"), *coords,
        F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"),
    )


@dataclass
class SegmentModel:
    """Fitted centres in z units with their names, and the statistics behind the z-scores."""

    centres: dict
    names: dict
    zstats: segments.ZStats


def store_model(spark: SparkSession, model: SegmentModel, path: str) -> None:
    """Write the model as a table with one row per segment and metric."""
    rows = [
        (i, model.names[i], metric, float(z), float(model.zstats.means[metric]), float(model.zstats.stds[metric]))
        for i, centre in model.centres.items()
        for metric, z in zip(segments.METRICS, centre)
    ]
    schema = "cluster int, Segment string, metric string, centre_z double, mean double, deviation double"
    spark.createDataFrame(rows, schema).write.parquet(path)


def load_model(spark: SparkSession, path: str) -> SegmentModel:
    rows = {(r["cluster"], r["metric"]): r for r in spark.read.parquet(path).collect()}
    names = {i: r["Segment"] for (i, _), r in rows.items()}
    by_metric = {metric: r for (_, metric), r in rows.items()}
    return SegmentModel(
        {i: tuple(rows[i, m]["centre_z"] for m in segments.METRICS) for i in sorted(names)},
        names,
        segments.ZStats({m: r["mean"] for m, r in by_metric.items()}, {m: r["deviation"] for m, r in by_metric.items()}),
    )


def predict(model: SegmentModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the nearest ``Segment`` and its centre in original units."""
    z = rows.withColumns(segments.zscore_columns(model.zstats)).withColumn("_cluster", segments.nearest_centre(Z, model.centres))

    def centre(k: int, metric: str):
        value = {i: c[k] * model.zstats.stds[metric] + model.zstats.means[metric] for i, c in model.centres.items()}
        return F.coalesce(*[F.when(F.col("_cluster") == i, F.lit(v)) for i, v in value.items()])

    return z.withColumn("Segment", segments.name_column(F.col("_cluster"), model.names)).withColumns(
        {f"centre_{m}": centre(k, m) for k, m in enumerate(segments.METRICS)}
    ).drop("_cluster", *Z)


def fit_and_store(ctx: SegmentContext, path: str) -> DataFrame:
    """Fit the customers' segments, store the model at ``path`` and return the named customers."""
    fit = fit_customer_kmeans(ctx)
    names = segments.rank_names(fit.centres)
    store_model(ctx.rfm.sparkSession, SegmentModel(fit.centres, names, ctx.zstats), path)
    return fit.assigned.withColumn("Segment", segments.name_column(F.col("cluster"), names))


def dashboard_segments(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """K-means segments of customers, named by their centres; ``load_model`` reads the stored model."""
    out = fit_and_store(segment_context(spark, source_dir), model_path or new_table_path(spark, "segment_model"))
    return out.withColumn("SegmentColor", segments.color_column(F.col("Segment"))).select(
        "CustomerID", "Recency", "Frequency", "Monetary", "Segment", "SegmentColor"
    )


def predict_with_fitted_segments(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Segment of every customer and every valid point by the stored model; other points are reported."""
    ctx = segment_context(spark, source_dir)
    path = model_path or new_table_path(spark, "segment_model")
    fit_and_store(ctx, path)
    points = read_table(spark, source_dir, "rfm_points")
    report_rejected_points(points)

    def rows(kind: str, key: str, table: DataFrame) -> DataFrame:
        return table.select(
            F.lit(kind).alias("kind"), F.col(key).cast("bigint").alias("id"),
            F.col("Recency").cast("bigint"), F.col("Frequency").cast("bigint"), F.col("Monetary").cast("double"),
        )

    valid = points.where(valid_point_condition())
    return predict(load_model(spark, path), rows("customer", "CustomerID", ctx.rfm).unionByName(rows("point", "point_id", valid)))


def customer_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = segment_context(spark, source_dir)
    fit = fit_customer_kmeans(ctx)
    return cluster_summary(fit.assigned, Z, fit.centres, "customers")


def segment_count_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of two to eight customer segments, to choose how many to use."""
    ctx = segment_context(spark, source_dir)
    points = checkpoint(segments.add_zscores(ctx.rfm, ctx.zstats).select(*Z))
    return spark.createDataFrame(
        cluster_counts.compare_counts(points, Z, range(2, 9)),
        "k int, customers bigint, cost double, silhouette double, calinski_harabasz double, davies_bouldin double",
    )


def kmeans_from_given_centres(spark: SparkSession, source_dir: str) -> DataFrame:
    ctx = segment_context(spark, source_dir)
    points = segments.add_zscores(ctx.rfm, ctx.zstats)
    fit = segments.lloyd(points, Z, ctx.centres, 300)
    summary = cluster_summary(fit.assigned, Z, fit.centres, "customers")
    return summary.select(
        F.col("cluster").cast("bigint").alias("segment_id"), *Z, "customers",
        F.lit(fit.iterations).cast("int").alias("iterations"),
    )


def segment_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = lines_with_segment(spark, source_dir)
    return lines.groupBy("Segment", year_month(F.col("InvoiceDate")).alias("Year_Month")).agg(
        stats.money_sum(F.col("Total_Price")).alias("revenue"),
        F.count_distinct("CustomerID").cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
    )


def segment_top_products(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return reports.top_descriptions_by(lines_with_segment(spark, source_dir), "Segment", k)


def customer_360(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per batch customer: history, scores, spend tier, segment."""
    from tillroll.operators import rfm

    raw = invoice_lines(spark, source_dir)
    # Scores and history come from one aggregate, so the lines are cleaned once.
    scored = rfm.score_quartiles(rfm.rfm_batch(batch.batch_lines(raw, []), keep_history=True))
    _, assigned = assigned_customers(spark, source_dir)
    out = scored.where(F.col("CustomerID").isNotNull()).join(assigned.select("CustomerID", "Segment"), "CustomerID", "left")
    return out.select(
        "CustomerID", "first_purchase", "last_purchase", "invoice_count", "line_count",
        "Recency", "Frequency", "Monetary", "RFM_Score",
        rfm.spend_tier(F.col("Monetary")).alias("CustomerSegment"), "Segment",
    )


EXPORT_SCHEMA = (
    "CustomerID bigint, Recency bigint, Frequency bigint, Monetary double, Segment string, SegmentColor string"
)


def segment_export_csv(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Export the assigned customers as one CSV with a header; return the file read back."""
    from tillroll.sources.csv_io import csv_scan, write_single_csv

    _, assigned = assigned_customers(spark, source_dir)
    rows = assigned.select("CustomerID", "Recency", "Frequency", "Monetary", "Segment", "SegmentColor")
    target = (folder or new_table_path(spark, "segment_export")) + "/customer_segments.csv"
    write_single_csv(rows, target)
    return csv_scan(spark, target, EXPORT_SCHEMA)


# ---------------------------------------------------------------------------
# DuckDB statements: customers assigned to the stored centres, and their distribution.

ASSIGN_SEGMENTS_SQL = f"""
WITH r AS ({dashboard.DASHBOARD_CUSTOMER_RFM_SQL}),
s AS (
  SELECT avg(Recency) AS mr, coalesce(nullif(stddev_pop(Recency), 0), 1) AS sr,
         avg(Frequency) AS mf, coalesce(nullif(stddev_pop(Frequency), 0), 1) AS sf,
         avg(Monetary) AS mm, coalesce(nullif(stddev_pop(Monetary), 0), 1) AS sm
  FROM r
),
d AS (
  SELECT r.*, c.segment_id,
         ((r.Recency - s.mr) / s.sr - c.Recency) ** 2 + ((r.Frequency - s.mf) / s.sf - c.Frequency) ** 2
           + ((r.Monetary - s.mm) / s.sm - c.Monetary) ** 2 AS dist
  FROM r, s, segment_centres c
),
best AS (
  SELECT CustomerID, Recency, Frequency, Monetary, CAST(arg_min(segment_id, [dist, segment_id]) AS BIGINT) AS segment_id
  FROM d GROUP BY 1, 2, 3, 4
)
SELECT CustomerID, Recency, Frequency, Monetary, segment_id,
       CASE segment_id WHEN 0 THEN 'High Value' WHEN 1 THEN 'Loyal Customers'
                       WHEN 2 THEN 'Potential Loyalists' WHEN 3 THEN 'At Risk' END AS Segment,
       CASE segment_id WHEN 0 THEN 'red' WHEN 1 THEN 'blue' WHEN 2 THEN 'green' WHEN 3 THEN 'orange' END AS SegmentColor
FROM best
"""

SEGMENT_DISTRIBUTION_SQL = f"""
SELECT Segment, CAST(count(*) AS BIGINT) AS customers, count(*) / sum(count(*)) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count(*) DESC, Segment) AS INTEGER) AS rank
FROM ({ASSIGN_SEGMENTS_SQL}) a GROUP BY Segment
"""

SEGMENT_PROFILE_SQL = f"""
SELECT Segment, round_even(avg(Recency) * 100, 0) / 100 AS Recency, round_even(avg(Frequency) * 100, 0) / 100 AS Frequency,
       round_even(avg(Monetary) * 100, 0) / 100 AS Monetary, CAST(count(*) AS BIGINT) AS customers
FROM ({ASSIGN_SEGMENTS_SQL}) a GROUP BY Segment
"""

SEGMENT_MONTHLY_REVENUE_SQL = f"""
WITH l AS ({dashboard.DASHBOARD_CLEAN_LINES_SQL}), a AS ({ASSIGN_SEGMENTS_SQL})
SELECT a.Segment, strftime(l.InvoiceDate, '%Y-%m') AS Year_Month,
       CAST(sum(CAST(l.Total_Price AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
       CAST(count(DISTINCT l.CustomerID) AS BIGINT) AS customers, CAST(count(*) AS BIGINT) AS lines
FROM l LEFT JOIN a USING (CustomerID) GROUP BY 1, 2
"""

SEGMENT_TOP_PRODUCTS_SQL = f"""
WITH l AS ({dashboard.DASHBOARD_CLEAN_LINES_SQL}), a AS ({ASSIGN_SEGMENTS_SQL})
SELECT * FROM (
  SELECT Segment, CAST(row_number() OVER (PARTITION BY Segment ORDER BY revenue DESC, Description) AS INTEGER) AS rank,
         Description, revenue
  FROM (SELECT a.Segment, l.Description, CAST(sum(CAST(l.Total_Price AS DECIMAL(18,4))) AS DOUBLE) AS revenue
        FROM l LEFT JOIN a USING (CustomerID) GROUP BY 1, 2) g
) r WHERE rank <= 5
"""

PREDICT_POINT_SEGMENTS_SQL = f"""
WITH r AS ({dashboard.DASHBOARD_CUSTOMER_RFM_SQL}),
s AS (
  SELECT avg(Recency) AS mr, coalesce(nullif(stddev_pop(Recency), 0), 1) AS sr,
         avg(Frequency) AS mf, coalesce(nullif(stddev_pop(Frequency), 0), 1) AS sf,
         avg(Monetary) AS mm, coalesce(nullif(stddev_pop(Monetary), 0), 1) AS sm
  FROM r
),
p AS (
  SELECT * FROM rfm_points
  WHERE Recency BETWEEN 0 AND 365 AND Frequency BETWEEN 0 AND 8000 AND Monetary BETWEEN 0 AND 80000
),
d AS (
  SELECT p.point_id, p.Recency, p.Frequency, p.Monetary, c.segment_id,
         ((p.Recency - s.mr) / s.sr - c.Recency) ** 2 + ((p.Frequency - s.mf) / s.sf - c.Frequency) ** 2
           + ((p.Monetary - s.mm) / s.sm - c.Monetary) ** 2 AS dist
  FROM p, s, segment_centres c
),
best AS (
  SELECT point_id, Recency, Frequency, Monetary, CAST(arg_min(segment_id, [dist, segment_id]) AS BIGINT) AS segment_id
  FROM d GROUP BY 1, 2, 3, 4
)
SELECT point_id, Recency, Frequency, Monetary, segment_id,
       CASE segment_id WHEN 0 THEN 'High Value' WHEN 1 THEN 'Loyal Customers'
                       WHEN 2 THEN 'Potential Loyalists' WHEN 3 THEN 'At Risk' END AS Segment
FROM best
"""

CUSTOMER_360_SQL = f"""
WITH l AS ({batch.BATCH_CLEAN_LINES_SQL}),
h AS (SELECT CustomerID, min(InvoiceDate) AS first_purchase, max(InvoiceDate) AS last_purchase,
             CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS invoice_count, CAST(count(*) AS BIGINT) AS line_count
      FROM l GROUP BY 1),
s AS ({batch.BATCH_CUSTOMER_SCORES_SQL}),
a AS ({ASSIGN_SEGMENTS_SQL})
SELECT s.CustomerID, h.first_purchase, h.last_purchase, h.invoice_count, h.line_count,
       s.Recency, s.Frequency, s.Monetary, s.RFM_Score,
       CASE WHEN s.Monetary < 100 THEN 'Low' WHEN s.Monetary < 1000 THEN 'Medium' ELSE 'High' END AS CustomerSegment,
       a.Segment
FROM s JOIN h USING (CustomerID) LEFT JOIN a USING (CustomerID)
"""
