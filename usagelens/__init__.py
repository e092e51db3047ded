"""usagelens: product-usage analytics on Spark.

Turns raw, nested product telemetry delivered in daily batches into daily core
tables and monthly marts: day-7 feature retention, feature adoption among new
users and upgrade uptake after a release, plus activity and data-quality
reports over the same event log.  Every job is a lazy DataFrame plan driven by
an explicit run date, so a run can be repeated with the same result.
"""

DEFAULT_RUN_DATE = "2024-06-01"
