"""Retail customer analytics on Spark.

The package turns raw invoice lines into cleaned sales, per-customer Recency /
Frequency / Monetary (RFM) metrics and quartile scores, customer segments,
MLlib model comparisons and sales reports.  Every operator is a function from
DataFrames to DataFrames, so the work is planned by Catalyst and runs on the
cluster; the driver only ever sees scalars and tables whose size is bounded.

Sub-packages:

* ``sources``   - reading the invoice tables, CSV uploads and CSV export.
* ``functions`` - column expressions: text cleaning, calendar parts, categories,
  display formatting.
* ``operators`` - DataFrame operators: cleaning steps, exact and approximate
  statistics, distributed ranking, RFM, segments, models, reports.
* ``plans``     - the end-to-end jobs (dashboard profile, batch profile, model
  job, incremental upserts) and the named queries built on them.
* ``streaming`` - Structured Streaming versions of the running figures.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
