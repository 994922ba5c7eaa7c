"""Point-in-time customer features, profiling and next-month forecasts on Spark.

The library turns lender event logs (a user register, a loan log, a page-click
log, a purchase log and a table of monthly loan totals) into one feature row per
user as of a snapshot cutoff, profiles those logs, and cross-validates a
boosted-tree regressor that forecasts next month's borrowing.

Everything is expressed with DataFrame operations so that Catalyst can push
filters into the scans, prune columns and plan the shuffles:

* ``lendsight.functions`` -- column expressions (amount decoding, dayparts,
  ages in days and weeks, recency weights, net payments).
* ``lendsight.operators`` -- generic DataFrame operators (history tagging,
  keyed aggregates, one-hot columns, joins, ranks, quantiles, histograms).
* ``lendsight.sources`` -- table schemas, readers, validated ingestion and sinks.
* ``lendsight.plans`` -- the feature blocks, the training and scoring tables,
  profiling reports and the model.
* ``lendsight.streaming`` -- restart-safe streaming ingestion and running totals.
* ``lendsight.jobs`` -- ready-made jobs taking ``(spark, data_dir)``.
"""

from lendsight.snapshot import Snapshot

__all__ = ["Snapshot"]
