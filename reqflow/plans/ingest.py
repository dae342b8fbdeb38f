"""Ingestion of landed worklist and account documents.

Both ingests parse each document once, decide about the whole document
(keep or reject) from per-document arrays, and then write one
range-partitioned, sorted pass to the shared checkpoint folder.  Ids,
rejects and every output table are narrow projections of that pass, so the
JSON is never parsed twice and the ids are stable under retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqflow.context import RunContext
from reqflow.operators import rules
from reqflow.operators.ids import materialize_sorted, number_sorted, number_table
from reqflow.operators.shred import (
    ADJUSTMENT_FIELDS,
    CHARGE_FIELDS,
    PAYMENT_FIELDS,
    SUMMARY_FIELDS,
    account_documents,
    explode_rows,
    parsed_documents,
    worklist_documents,
)
from reqflow.schemas import ADJUSTMENTS, CHARGES, PAYMENTS, REQUEST_COLUMNS, SUMMARY, WORKLIST_COLUMNS
from reqflow.sources.tables import saved

TASK_ORDER = ["doc_id", "group_pos", "task_pos"]


@dataclass
class WorklistBatch:
    tasks: DataFrame
    rejects: DataFrame
    doc_ids: DataFrame
    results: DataFrame


@dataclass
class AccountBatch:
    requests: DataFrame
    summary: DataFrame
    charges: DataFrame
    payments: DataFrame
    adjustments: DataFrame
    rejects: DataFrame
    doc_ids: DataFrame
    documents: DataFrame


def worklist_rows(docs: DataFrame) -> DataFrame:
    """One row per task of a kept document, or one placeholder row per rejected document."""
    wd = worklist_documents(docs.select("doc_id", "body"))
    element = wd.schema["tasks"].dataType.elementType
    placeholder = F.array(F.lit(None).cast(element))
    chosen = F.when(F.col("reject_reason").isNull(), F.col("tasks")).otherwise(placeholder)
    return wd.select("doc_id", "reject_reason", F.inline(chosen))


def ingest_worklist(docs: DataFrame, ctx: RunContext, first_id: int | None = None) -> WorklistBatch:
    """Landed worklist documents to triaged tasks and whole-document rejects.

    ``docs`` has ``doc_id`` and ``body``.  Tasks get ids ``first_id`` plus their
    rank by (doc_id, group_pos, task_pos), the run's defaults, then the
    bad-debt rule.  Texts are kept as read.
    """
    start = ctx.first_id if first_id is None else first_id
    # Sorting reads its input twice, so the parsed tasks are saved first.
    staged = materialize_sorted(saved(worklist_rows(docs), "worklist-rows"), TASK_ORDER)
    kept = staged.where(F.col("reject_reason").isNull())
    numbered = number_sorted(kept, "worklist_id", start)
    tasks = rules.dismiss_bad_debt(rules.apply_defaults(numbered, ctx.run_date, ctx.user))
    results = staged.groupBy("doc_id").agg(F.first("reject_reason").alias("reject_reason"),
                                           F.count_if(F.col("reject_reason").isNull()).alias("tasks"))
    return WorklistBatch(tasks.select(*WORKLIST_COLUMNS), _rejects(staged, "worklist"), staged.select("doc_id").distinct(), results)


def answered(account_docs: DataFrame) -> DataFrame:
    """Checkout responses with a body: failed calls and empty responses are skipped."""
    return account_docs.where(F.col("body").isNotNull() & (F.rtrim(F.col("body")) != ""))


def unique_documents(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``; copies of one id are identical, so any one is kept.

    The aggregation combines copies inside each task before the shuffle, so
    even a document delivered millions of times sends at most one copy per
    task across the network.
    """
    return docs.dropDuplicates(["doc_id"])


def answers(account_docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``body`` of every answered account document, each once."""
    return unique_documents(answered(account_docs).select("doc_id", "body"))


def read_accounts(account_docs: DataFrame) -> DataFrame:
    """What ingestion needs of every answered account document, each once."""
    return account_documents(parsed_documents(answers(account_docs)))


def account_documents_rejects(account_docs: DataFrame) -> DataFrame:
    """Account documents rejected whole, with the reason; no ids are assigned."""
    return _judged(read_accounts(account_docs), "account")


def _judged(docs: DataFrame, source: str) -> DataFrame:
    """The rejects of documents that are only judged; saving the verdicts keeps the filter from reading bodies again."""
    return _rejects(docs.select("doc_id", "reject_reason").checkpoint(eager=True), source)


def _rejects(docs: DataFrame, source: str) -> DataFrame:
    return docs.where(F.col("reject_reason").isNotNull()).select(
        "doc_id", F.lit(source).alias("source"), F.col("reject_reason").alias("reason"))


def ingest_accounts(account_docs: DataFrame, ctx: RunContext, first_id: int | None = None) -> AccountBatch:
    """Landed account documents to validated requests, four child tables and rejects.

    A rejected document leaves no row in any output.  Each kept document gives
    one request with id ``first_id`` plus the rank of its doc_id; the address,
    name and charges rules run in that order; only requests that pass the
    first two get child rows.
    """
    start = ctx.first_id if first_id is None else first_id
    # Spark reads its input twice to split it into ranges, so bodies are parsed only after that.
    ranged = answers(account_docs).repartitionByRange("doc_id")
    staged = number_table(account_documents(parsed_documents(ranged)), "doc_id", F.col("reject_reason").isNull(), "req_id", start)
    kept = staged.where(F.col("reject_reason").isNull())
    headers = rules.apply_defaults(kept, ctx.run_date, ctx.host)
    checked = rules.dismiss_missing_name(rules.dismiss_incomplete_address(headers))
    has_charges = F.col("gated") & (F.coalesce(F.size("charges"), F.lit(0)) > 0)
    requests = rules.dismiss_without_charges(checked, has_charges)
    gated = kept.where("gated")

    def children(col: str, fields: list[str], schema) -> DataFrame:
        rows = explode_rows(gated, col, fields, ["req_id"])
        return rows.select(*schema.fieldNames())

    return AccountBatch(
        requests=requests.select(*REQUEST_COLUMNS),
        summary=children("summary", SUMMARY_FIELDS, SUMMARY),
        charges=children("charges", CHARGE_FIELDS, CHARGES),
        payments=children("payments", PAYMENT_FIELDS, PAYMENTS),
        adjustments=children("adjustments", ADJUSTMENT_FIELDS, ADJUSTMENTS),
        rejects=_rejects(staged, "account"),
        doc_ids=staged.select("doc_id"),
        documents=requests.select("doc_id", *REQUEST_COLUMNS),
    )


def worklist_documents_rejects(docs: DataFrame) -> DataFrame:
    """Worklist documents rejected whole, with the reason; no ids are assigned."""
    return _judged(worklist_documents(docs.select("doc_id", "body")), "worklist")
