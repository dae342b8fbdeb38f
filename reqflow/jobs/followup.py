"""Jobs between two runs: fetch and call again, close, release, reconcile and combine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqflow.context import DEFAULT_CONTEXT as CTX
from reqflow.functions import code_key
from reqflow.jobs.common import load, seeded_store
from reqflow.operators import export, followup, queue
from reqflow.operators.lookups import checkout_payloads
from reqflow.plans.ingest import read_accounts
from reqflow.plans.refresh import refresh_worklists as refresh_plan
from reqflow.plans.versions import commit_request_version
from reqflow.schemas import WORKLIST
from reqflow.sources.tables import saved


def refresh_worklists(spark: SparkSession, folder: str) -> DataFrame:
    """Load the replies to the calls for every configured request type; returns what became of each call."""
    calls, docs = load(spark, folder, "worklist_calls", "worklist_docs")
    types = [t.rstrip(" ").upper() for t in CTX.worklist_types]
    replies = (calls.where(code_key(F.col("request_type")).isin(types)).join(docs.select("doc_id", "body"), "doc_id", "left")
               .select("call_id", "request_type", "http_status", "doc_id", "body", "error"))
    return refresh_plan(replies, seeded_store(spark, "refresh-worklists", folder, "task_store"), CTX)


def resubmit_failed_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    """Call again for every pending task whose checkout failed; returns the landed checkouts with the answers merged in.

    ``checkout_answers`` holds the account service's answers.
    """
    docs, calls, tasks, answers = load(spark, folder, "account_docs", "checkout_calls", "task_store", "checkout_answers")
    store = seeded_store(spark, "resubmit-checkouts", folder)
    store.commit("calls", appends={"payloads": checkout_payloads(followup.failed_tasks(docs, calls, tasks), CTX.performer_code)})
    store.commit("answers", appends={"answers": answers.join(store.read("payloads"), "worklist_id", "left_semi")})
    store.commit("merge", appends={"account_docs": followup.merge_answers(docs, calls, store.read("answers"))})
    return store.read("account_docs").select("doc_id", "worklist_id", "received_at", "http_status", "body", "error")


def close_checked_out_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Lock pending tasks whose account has been checked out and loaded; returns every pending task with its new lock."""
    tasks, calls, docs = load(spark, folder, "task_store", "checkout_calls", "account_docs")
    loaded = saved(read_accounts(docs).select("doc_id", "reject_reason"), "verdicts").where(F.col("reject_reason").isNull())
    good = calls.join(loaded, "doc_id", "left_semi").select("worklist_id").distinct().checkpoint(eager=True)
    pending = followup.close_checked_out(tasks, good).checkpoint(eager=True)
    store = seeded_store(spark, "close-tasks", folder, "task_store")
    store.commit("close", replaces={"task_store": followup.set_locks(store.read("task_store", WORKLIST), pending, "worklist_id")})
    return pending


def release_stuck_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Unlock requests that a failed attempt left locked; returns every stuck request and what still blocks it."""
    requests, fmap, templates = load(spark, folder, "request_store", "facility_map", "template_files")
    stuck = followup.release_stuck(requests, fmap, templates).checkpoint(eager=True)
    released = stuck.where(F.col("blocked_by").isNull())
    store = seeded_store(spark, "release-requests", folder, "request_store")
    commit_request_version(store, "release", lambda old: followup.set_locks(old, released, "req_id"), released.select("req_id"))
    return stuck


def reconcile_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Summary totals of loaded accounts that disagree with their ledger lines."""
    return followup.account_differences(saved(read_accounts(load(spark, folder, "account_docs")[0]), "read-accounts"))


def combine_letters(spark: SparkSession, folder: str) -> DataFrame:
    """The letter of every claimable request; writes one index line per letter."""
    requests, fmap = load(spark, folder, "request_store", "facility_map")
    attached = queue.attach_templates(queue.claim_requests(requests)[0], fmap)
    store = seeded_store(spark, "combine-letters", folder)
    store.commit("letters", appends={"letters": followup.combine_letters(attached)})
    letters = store.read("letters")
    first = attached.join(letters.where("req_id = letter_id").select("req_id"), "req_id", "left_semi")
    store.commit("lines", appends={"letter_lines": export.index_lines(first, CTX.shipping_method)})
    return letters
