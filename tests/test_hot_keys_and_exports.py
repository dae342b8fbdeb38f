"""Hot keys and awkward values, on rows built here; every name and account is made up."""

import csv
import datetime as dt
import io
import json

from pyspark.sql import functions as F

from reqflow.context import RunContext
from reqflow.plans.ingest import ingest_accounts

CTX = RunContext()
T0 = dt.datetime(2024, 1, 1)


def _doc(i):
    return json.dumps({
        "Patient": {"mrn": f"M{i}", "name": [{"given": ["Ann"], "family": f"Lee{i}"}],
                    "address": [{"line": ["1 Main"], "city": "Town", "state": "ST", "postalCode": "00001"}]},
        "Account": {"accountNumber": f"A{i}", "facilityCode": "F001", "meta": {"tag": [{"code": "CHRTY"}]},
                    "charge": [{"date": "2024-01-02", "amount": {"value": 1}}]}})


def test_one_document_delivered_many_times(spark):
    hot = spark.range(20000).select(F.lit("hot-doc").alias("doc_id"), (F.col("id") % 60).alias("s"))
    rest = spark.range(50).select(F.format_string("doc-%03d", "id").alias("doc_id"), F.col("id").alias("s"))
    rows = hot.unionByName(rest).withColumn("body", F.lit(None).cast("string"))
    bodies = spark.createDataFrame([("hot-doc", _doc(0))] + [(f"doc-{i:03d}", _doc(i)) for i in range(50)],
                                   "doc_id string, text string")
    docs = rows.join(F.broadcast(bodies), "doc_id").select(
        "doc_id", (F.lit(T0) + F.make_interval(secs=F.col("s"))).alias("received_at"),
        F.lit(200).alias("http_status"), F.col("text").alias("body"), F.lit(None).cast("string").alias("error"))
    batch = ingest_accounts(docs.repartition(16), CTX)
    requests = batch.documents.collect()
    assert len(requests) == 51
    assert sum(1 for r in requests if r.doc_id == "hot-doc") == 1
    assert batch.charges.count() == 51


def _req(i, facility="F001", name="Ann Lee"):
    return (i, dt.date(2024, 1, 31), f"A{i}", facility, "CHRTY", name, f"M{i}", None, "G", "1 Main", None, "Town",
            "ST", "00001", 1, 0, 0, None, "worker", None)
