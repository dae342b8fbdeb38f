"""Runnable jobs over a folder of Parquet tables.

Each public function takes ``(spark, folder)``: ``folder`` holds the input
tables as ``<name>.parquet``.  Jobs that write create a new store under the
session's shared checkpoint folder and return what they wrote, read back.
Where a job's result can be stated in plain SQL, the SQL sits beside it as
a constant, so tests can check the Spark plan against an independent engine.
"""
