"""Jobs that merge new documents into stored records, and jobs that look across those records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqflow.context import DEFAULT_CONTEXT as CTX
from reqflow.jobs.common import load, seeded_store
from reqflow.operators import records
from reqflow.plans import ingest, merge
from reqflow.schemas import REQUESTS, WORKLIST
from reqflow.sources.tables import saved


def merge_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Merge served tasks into the task store; returns the new store."""
    store = seeded_store(spark, "merge-worklist", folder, "task_store")
    merge.merge_worklist(load(spark, folder, "worklist_docs")[0], store, CTX)
    return store.read("task_store", WORKLIST)


def revive_dismissed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Reopen dismissed requests whose missing details have arrived; returns the reopened ones."""
    docs = load(spark, folder, "account_docs")[0]
    store = seeded_store(spark, "revive-requests", folder, "request_store")
    accounts = ingest.ingest_accounts(docs, CTX)
    revived = saved(merge.revived_requests(store.read("request_store", REQUESTS), accounts, docs), "revived")
    merge.revive_requests(store, revived, accounts)
    return revived.drop("new_id")


def link_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The patient of every stored request, with the number of the patient's requests and facilities."""
    return records.link_patients(load(spark, folder, "request_store")[0])


def trace_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """How far every worklist task has come, and what holds it up."""
    tasks, requests, calls, docs, failures = load(spark, folder, "task_store", "request_store", "checkout_calls", "account_docs", "step_failures")
    verdicts = saved(ingest.read_accounts(docs).select("doc_id", "reject_reason"), "verdicts")
    # As tables of their own, both can be split where many tasks share a key.
    by_key = saved(records.request_per_task_key(requests, failures), "request-per-key")
    checkouts = saved(records.checkout_per_request(tasks, calls, docs, verdicts), "checkout-per-request")
    return records.trace_tasks(tasks, by_key, checkouts)


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """A dated statement of every loaded account, with the balance after each line."""
    return records.account_statements(saved(ingest.read_accounts(load(spark, folder, "account_docs")[0]), "read-accounts"))
