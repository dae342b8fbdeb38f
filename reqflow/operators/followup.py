"""What is left over after a run: tasks still open, requests still locked, checkouts that failed, totals that disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqflow import messages as M
from reqflow.functions import code_key
from reqflow.operators.lookups import pending_worklist
from reqflow.operators.queue import template_names
from reqflow.session import bounded_broadcast

SAME_REQUEST = ["request_no", "facility_code", "account_no"]


def close_checked_out(tasks: DataFrame, good_ids: DataFrame) -> DataFrame:
    """Every pending task with its new lock: 1 if it, or a task for the same request, has a good checkout.

    ``good_ids`` has the ``worklist_id`` of tasks whose checkout was loaded.  Tasks
    are for the same request if number, facility and account agree, none of them null.
    """
    keyed = lambda df: df.select("worklist_id", *[code_key(F.col(c)).alias(c) for c in SAME_REQUEST])
    same = keyed(tasks.join(good_ids, "worklist_id", "left_semi")).select(*SAME_REQUEST).dropna().distinct()
    pending = keyed(pending_worklist(tasks))
    closed = (pending.join(good_ids, "worklist_id", "left_semi").select("worklist_id")
              .unionByName(pending.join(same, SAME_REQUEST, "left_semi").select("worklist_id")).distinct())
    return (pending.join(closed.withColumn("_closed", F.lit(True)), "worklist_id", "left")
            .select("worklist_id", F.when(F.col("_closed"), M.LOCKED).otherwise(M.UNLOCKED).cast("smallint").alias("lock_flag")))


def release_stuck(requests: DataFrame, facility_map: DataFrame, templates: DataFrame) -> DataFrame:
    """Locked pending requests with their new lock, and what still blocks those that stay locked.

    ``blocked_by`` is the first obstacle to another attempt: a ``stage`` that
    fulfilment doesn't know, no usable ``map`` row, or no ``template`` file for
    any usable map row of the facility.
    """
    usable = facility_map.where(F.col("application_name").isNotNull() & F.col("num_of_pages").isNotNull())
    named = usable.select(code_key(F.col("facility_code")).alias("_fk"), F.lower(F.concat("application_name", F.lit(".pdf"))).alias("_tname"))
    present = bounded_broadcast(template_names(templates)).withColumn("_found", F.lit(True))
    facilities = bounded_broadcast(named.join(present, "_tname", "left").groupBy("_fk")
                                   .agg(F.max(F.coalesce("_found", F.lit(False))).alias("_present")))
    stuck = requests.where((F.col("status_code") == M.STATUS_PENDING) & (F.col("lock_flag") == M.LOCKED))
    blocked = (F.when(F.col("stage_code").isNull() | (F.col("stage_code") > M.STAGE_INDEXED), "stage")
               .when(F.col("_present").isNull(), "map").when(~F.col("_present"), "template"))
    return (stuck.withColumn("_fk", code_key(F.col("facility_code"))).join(facilities, "_fk", "left")
            .select("req_id", "stage_code", F.when(blocked.isNull(), M.UNLOCKED).otherwise(M.LOCKED).cast("smallint").alias("lock_flag"),
                    blocked.alias("blocked_by")))


def set_locks(rows: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``rows`` with the lock that ``changes`` has for their ``key``; nothing else changes."""
    new = changes.select(key, F.col("lock_flag").alias("_lock"))
    return rows.join(new, key, "left").withColumn("lock_flag", F.coalesce("_lock", "lock_flag")).select(*rows.columns)


# Per kind of ledger: its total in the summary, its lines and their amount.
_LEDGERS = {"charges": ("charge_amt", "charge_amt"), "payments": ("paid_amt", "payment_amt"), "adjustments": ("adjustment_amt", "adjustment_amt")}


def account_differences(documents: DataFrame) -> DataFrame:
    """Totals that differ from the sum of their ledger lines, one row per document and kind.

    ``documents`` are those that :func:`reqflow.operators.shred.account_documents`
    returns.  Only documents whose ledgers are loaded are compared.  A total counts
    once, however many parts the summary has; lines without an amount count as 0.
    """
    def compare(kind: str, total: str, amount: str) -> Column:
        money = lambda c: c.cast("decimal(20,2)")
        lines = F.aggregate(kind, money(F.lit(0)), lambda held, line: money(held + F.coalesce(line[amount], F.lit(0))))
        stated = money(F.get("summary", F.lit(0))[total])
        return F.struct(F.lit(kind).alias("kind"), stated.alias("summary_amt"), lines.alias("ledger_amt"))

    loaded = documents.where(F.col("gated") & F.col("reject_reason").isNull())
    kinds = F.array(*[compare(kind, *columns) for kind, columns in _LEDGERS.items()])
    return (loaded.select("doc_id", "account_number", "facility_code", F.inline(kinds))
            .withColumn("difference", (F.col("summary_amt") - F.col("ledger_amt")).cast("decimal(20,2)")).where("difference <> 0")
            .select("doc_id", "kind", "account_number", "facility_code", "summary_amt", "ledger_amt", "difference"))


def combine_letters(attached: DataFrame) -> DataFrame:
    """The letter that each request goes into: one for each patient (by MRN) and facility.

    A letter has the id and the account number of its lowest request.  A request
    without a facility or an MRN is a letter of its own.
    """
    keys = ["_facility", "_mrn"]
    rows = attached.select("req_id", "account_number", code_key(F.col("facility_code")).alias("_facility"), code_key(F.col("mrn")).alias("_mrn"))
    known = reduce(lambda a, b: a & b, [F.coalesce(F.col(k) != "", F.lit(False)) for k in keys])
    letters = rows.where(known).groupBy(*keys).agg(F.min(F.struct("req_id", "account_number")).alias("_first"), F.count("*").alias("requests"))
    shared = rows.where(known).select("req_id", *keys).join(letters, keys).select(
        "req_id", F.col("_first.req_id").alias("letter_id"), F.col("_first.account_number").alias("account_number"), "requests")
    alone = rows.where(~known).select("req_id", F.col("req_id").alias("letter_id"), "account_number", F.lit(1).cast("long").alias("requests"))
    return shared.unionByName(alone)


def failed_tasks(docs: DataFrame, calls: DataFrame, tasks: DataFrame) -> DataFrame:
    """Pending tasks with a checkout that failed, each once; ``calls`` names the task of each document."""
    failed = docs.where(F.col("body").isNull()).select("doc_id").join(calls, "doc_id").select("worklist_id")
    return pending_worklist(tasks).join(failed, "worklist_id", "left_semi")


def merge_answers(docs: DataFrame, calls: DataFrame, answers: DataFrame) -> DataFrame:
    """Landed checkouts, each once, with the answers to repeated calls in place of the failures.

    A checkout that has a body, even an empty one, stays as it landed.
    """
    fields = ["received_at", "http_status", "body", "error"]
    landed = docs.dropDuplicates(["doc_id"]).join(calls.select("doc_id", "worklist_id"), "doc_id", "left")
    again = answers.select("worklist_id", F.struct(*fields).alias("_answer"))
    failed = landed.where(F.col("body").isNull()).join(again, "worklist_id", "left").select(
        "doc_id", "worklist_id", *[F.when(F.col("_answer").isNotNull(), F.col("_answer")[f]).otherwise(F.col(f)).alias(f) for f in fields])
    return landed.where(F.col("body").isNotNull()).select("doc_id", "worklist_id", *fields).unionByName(failed)
