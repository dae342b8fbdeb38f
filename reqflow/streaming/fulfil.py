"""Streaming fulfilment of requests as they arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqflow.context import RunContext
from reqflow.operators.ids import assign_ids
from reqflow.plans.versions import fulfil_pending, with_bucket
from reqflow.schemas import REQUEST_COLUMNS, REQUESTS
from reqflow.session import bounded_broadcast
from reqflow.sources.store import Conflict, Store
from reqflow.streaming.ingest import batch_key, next_free_id, unseen


# What tells whether two requests with one id are the same request.
IDENTITY = ("account_number", "facility_code", "request_type", "mrn")


def add_requests(store: Store, batch: str, rows: DataFrame) -> None:
    """Add the requests in ``rows`` that have not arrived before, each under an id that no other request has."""
    while True:
        arrived = unseen(rows, store, "arrived_req_ids", "req_id").checkpoint(eager=True)
        stored = (store.read("request_store", REQUESTS).select("req_id", F.struct(*IDENTITY).alias("_stored"))
                  .join(bounded_broadcast(arrived.select("req_id")), "req_id", "left_semi"))
        judged = arrived.join(stored, "req_id", "left").checkpoint(eager=True)
        other = judged.where(F.col("_stored").isNotNull() & ~F.col("_stored").eqNullSafe(F.struct(*IDENTITY)))
        first = max(next_free_id(store, "next_req_id", "request_store", REQUESTS, "req_id"),
                    (arrived.agg(F.max("req_id")).first()[0] or 0) + 1)
        moved = assign_ids(other.withColumnRenamed("req_id", "_arrived_id"), ["_arrived_id"], "req_id", first)
        added = judged.where(F.col("_stored").isNull()).select(*REQUEST_COLUMNS).unionByName(moved.select(*REQUEST_COLUMNS))
        try:
            store.commit(batch, appends={"arrived_req_ids": arrived.select("req_id")},
                         bucketed={"request_store": ("append", with_bucket(added))}, meta={"next_req_id": first + other.count()})
            return
        except Conflict:  # ingestion has given out ids meanwhile
            continue


def stream_fulfil(spark: SparkSession, landing: str, store: Store, checkpoint: str, facility_map: DataFrame,
                  templates: DataFrame, step_failures: DataFrame, ctx: RunContext, name: str = "fulfil",
                  max_files_per_trigger: int = 1) -> None:
    """Add request rows landed as Parquet files in ``landing`` to the store, and fulfil until no claimable request is left.

    The store is the queue: requests that ingestion or an earlier run left
    there are fulfilled too, from their saved stage.  A request that arrived
    before is not added again, so a restart neither claims twice nor writes a
    second index line.  One whose id ingestion has given to another request gets
    a new id, and ingestion goes on above the ids that have arrived.
    """
    rows = (spark.readStream.schema(REQUESTS).option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(landing))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(name, checkpoint, batch_id)
        if not store.has_batch(f"{key}-arrivals"):
            add_requests(store, f"{key}-arrivals", batch)
        fulfil_pending(store, key, ctx, facility_map, templates, step_failures)

    query = (rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    fulfil_pending(store, f"{name}-{uuid.uuid4().hex[:12]}", ctx, facility_map, templates, step_failures)
