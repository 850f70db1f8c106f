"""gaugeflow: river-gauge discharge analytics on Spark.

The library answers, for every stream gauge of a state network, two
questions: how fast is the river changing, and is it unusually high for
this day of the year?  It ingests the gauge service's JSON responses in
batch or as a stream, keeps a rolling readings store, builds seasonal
90th-percentile baselines from decades of daily history, and derives the
per-gauge snapshot, map and detail tables, audits and exports.

Layout:

* ``gaugeflow.functions`` - Column -> Column expressions (flow cleaning,
  rates of change, thresholds, labels, time handling).
* ``gaugeflow.operators`` - DataFrame -> DataFrame building blocks
  (de-duplication, skew-safe ordered lags, baselines, audits, exports).
* ``gaugeflow.sources`` - payload flattening, CSV files, the remote
  service as a Spark data source.
* ``gaugeflow.plans`` - the jobs: snapshot, regional reports, store
  refresh, baseline build, and one ``*_job(spark, root)`` per job that
  reads the tables under ``root``.
* ``gaugeflow.streaming`` - Structured Streaming ingest, rolling store and
  snapshot republishing.
"""

__version__ = "0.1.0"
