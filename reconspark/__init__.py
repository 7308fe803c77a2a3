"""reconspark: reconcile a published dataset against its source database on Spark.

The library answers three questions for daily regulatory reports of trust
businesses, each as DataFrame operators that run unchanged on one laptop or a
large cluster:

* Do the two sides agree?  Row counts per (cut-off day, business) are compared
  and every key gets one of four statuses.
* Which rows are behind each disagreement?  Detail tables hold every row of a
  flagged key.
* Which days did a business fail to report?  Holes in each daily series.

Sub-packages:

``functions``  column expressions (value parsing, serial day numbers, labels)
``sources``    table, portal-page, delimited-folder and database readers
``operators``  DataFrame-to-DataFrame building blocks
``sinks``      delimited finding files, staging and findings history writers
``plans``      whole runs composed from operators (validation, backfill)
``streaming``  Structured Streaming versions of the running counts
``jobs``       ready-made jobs of ``(spark, data_dir)`` over the standard tables
"""

__version__ = "0.1.0"
