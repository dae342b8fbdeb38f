"""One full day: ingest worklists and checkouts, fulfil, then the status feed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reqflow.context import DEFAULT_CONTEXT, RunContext
from reqflow.jobs.common import seeded_store
from reqflow.operators import lookups
from reqflow.plans.ingest import answered, ingest_accounts, ingest_worklist
from reqflow.plans.versions import fulfil_pending, with_bucket
from reqflow.schemas import FACILITY_MAP, REQUESTS, STEP_FAILURES, TEMPLATE_FILES, WORKLIST
from reqflow.sources.store import Store
from reqflow.sources.tables import read_table
from reqflow.streaming.ingest import next_free_id, unseen

STORE_TABLES = ("task_store", "request_store", "facility_map", "template_files", "step_failures")


def run_day(store: Store, worklist_docs: DataFrame, account_docs: DataFrame, ctx: RunContext) -> DataFrame:
    """Run the four steps of a delivery against ``store``; each step commits its own batch.

    Documents that the store has are not ingested again and finished requests
    are not claimed again.  So a day may have several deliveries, and a run
    that was stopped resumes where it stopped.  Returns the status feed.
    """
    run = f"{ctx.run_date.isoformat()}-{uuid.uuid4().hex[:8]}"
    new_worklists = unseen(worklist_docs, store, "worklist_doc_ids", "doc_id")
    if not new_worklists.isEmpty():
        first = next_free_id(store, "next_worklist_id", "task_store", WORKLIST, "worklist_id")
        wl = ingest_worklist(new_worklists, ctx, first)
        store.commit(f"worklist-{run}", appends={
            "task_store": wl.tasks, "rejects": wl.rejects, "worklist_doc_ids": wl.doc_ids},
            meta={"next_worklist_id": first + wl.tasks.count()})
    new_accounts = unseen(answered(account_docs), store, "account_doc_ids", "doc_id")
    if not new_accounts.isEmpty():
        first = next_free_id(store, "next_req_id", "request_store", REQUESTS, "req_id")
        acc = ingest_accounts(new_accounts, ctx, first)
        store.commit(f"accounts-{run}", appends={
            "summary": acc.summary, "charges": acc.charges,
            "payments": acc.payments, "adjustments": acc.adjustments, "rejects": acc.rejects,
            "account_doc_ids": acc.doc_ids}, bucketed={"request_store": ("append", with_bucket(acc.requests))},
            meta={"next_req_id": first + acc.requests.count()})
    fulfil_pending(store, f"fulfil-{run}", ctx, store.read("facility_map", FACILITY_MAP),
                   store.read("template_files", TEMPLATE_FILES), store.read("step_failures", STEP_FAILURES))
    return lookups.status_feed(store.read("request_store", REQUESTS), store.read("task_store", WORKLIST))


def _daily_cycle_sql() -> str:
    from reqflow.jobs.accounts import ingest_accounts_sql
    from reqflow.jobs.fulfilment import ATTEMPTS_SQL, OUTCOMES_SQL
    from reqflow.jobs.worklist import STATUS_FEED_SQL, ingest_worklist_sql

    outcomes = OUTCOMES_SQL.replace("FROM request_store r", "FROM extended_requests r")
    feed = (STATUS_FEED_SQL.replace("FROM request_store r", "FROM updated_requests r")
            .replace("FROM request_store WHERE", "FROM updated_requests WHERE")
            .replace("FROM task_store t", "FROM extended_tasks t"))
    assert ATTEMPTS_SQL in OUTCOMES_SQL
    return f"""
WITH new_tasks AS ({ingest_worklist_sql("(SELECT coalesce(max(worklist_id), 0) + 1 FROM task_store)")}),
extended_tasks AS (SELECT * FROM task_store UNION ALL SELECT * FROM new_tasks),
new_requests AS ({ingest_accounts_sql("(SELECT coalesce(max(req_id), 0) + 1 FROM request_store)")}),
extended_requests AS (SELECT * FROM request_store UNION ALL SELECT * FROM new_requests),
outcomes AS ({outcomes}),
updated_requests AS (
  SELECT r.* REPLACE (coalesce(o.stage_code, r.stage_code) AS stage_code,
                      CASE WHEN o.req_id IS NULL THEN r.status_code ELSE o.status_code END AS status_code,
                      CASE WHEN o.req_id IS NULL THEN r.lock_flag ELSE o.lock_flag END AS lock_flag)
  FROM extended_requests r LEFT JOIN outcomes o ON o.req_id = r.req_id)
{feed}
"""


DAILY_CYCLE_SQL = _daily_cycle_sql()


def daily_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """The status feed after one day over the tables in ``folder``, with every step's outputs written."""
    store = seeded_store(spark, "daily-cycle", folder, *STORE_TABLES)
    return run_day(store, read_table(spark, folder, "worklist_docs"), read_table(spark, folder, "account_docs"),
                   DEFAULT_CONTEXT)
