"""reqflow: account-request processing on Spark.

Landed JSON worklists and account documents are shredded into typed tables,
triaged by ordered business rules, matched against facility lookups, moved
through a resumable set of fulfilment stages and exported as index lines,
delivery manifests, outcome reports and a status feed.

Every operator is a function from DataFrames to DataFrames; the jobs in
``reqflow.jobs`` wire them to tables stored as Parquet.
"""

__version__ = "0.1.0"
