"""Loading of fetched worklists, with an account of every call."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqflow.context import RunContext
from reqflow.plans.ingest import ingest_worklist
from reqflow.schemas import WORKLIST
from reqflow.sources.store import Store
from reqflow.streaming.ingest import next_free_id, unseen

NO_CONTENT = 204


def refresh_worklists(replies: DataFrame, store: Store, ctx: RunContext) -> DataFrame:
    """Save the replies of worklist calls, load the tasks in them and say what became of each call.

    ``replies`` has one row per call: call_id, request_type, http_status, doc_id,
    body and error.  They are saved before anything reads them.  A document
    that several calls returned, in this run or an earlier one, is loaded once.
    Returns call_id, request_type, ``outcome`` (loaded, rejected, empty or
    failed), the number of ``tasks`` and the error.  The store keeps the calls
    that failed in ``failed_worklist_calls``, for a retry.
    """
    run = uuid.uuid4().hex[:12]
    store.commit(f"replies-{run}", replaces={"last_replies": replies})
    saved = store.read("last_replies")
    docs = unseen(saved.where(F.col("body").isNotNull()).select("doc_id", "body"), store, "worklist_results", "doc_id")
    first = next_free_id(store, "next_worklist_id", "task_store", WORKLIST, "worklist_id")
    batch = ingest_worklist(docs, ctx, first)
    # Documents without tasks have no row in the batch.
    results = (docs.select("doc_id").join(batch.results, "doc_id", "left")
               .select("doc_id", "reject_reason", F.coalesce("tasks", F.lit(0)).cast("long").alias("tasks")))
    store.commit(f"worklists-{run}", appends={
        "task_store": batch.tasks, "rejects": batch.rejects, "worklist_doc_ids": batch.doc_ids, "worklist_results": results},
        meta={"next_worklist_id": first + batch.tasks.count()})
    judged = saved.drop("body").join(store.read("worklist_results").withColumn("_judged", F.lit(True)), "doc_id", "left")
    outcome = (F.when(F.col("_judged") & F.col("reject_reason").isNotNull(), "rejected").when(F.col("_judged"), "loaded")
               .when(F.col("http_status") == NO_CONTENT, "empty").otherwise("failed"))
    calls = judged.select("call_id", "request_type", outcome.alias("outcome"), F.coalesce("tasks", F.lit(0)).cast("long").alias("tasks"), "error")
    store.commit(f"calls-{run}", replaces={"last_calls": calls, "failed_worklist_calls": calls.where("outcome = 'failed'")})
    return store.read("last_calls")
