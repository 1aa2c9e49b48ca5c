"""meridian: batch and streaming analytics jobs for an online shop's data team, built on Spark.

The package is organised by layer:

* ``sources``   - readers and writers (Parquet tables, text lines, CSV, keyed text, workbooks).
* ``functions`` - column expressions (text normalisation, time parsing, hashing, percentages).
* ``operators`` - reusable DataFrame -> DataFrame building blocks (aggregates, top-k, quantiles,
  profiling, cleaning, splitting, feature engineering, models, metrics, joins, ordering).
* ``plans``     - the end-to-end jobs for each data domain (sales, text, access logs, movies,
  seeds, gems); every job is a function ``(spark, data_dir) -> DataFrame``.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
