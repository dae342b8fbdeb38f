"""Merging of newly served documents into what is stored already."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqflow import messages as M
from reqflow.context import RunContext
from reqflow.functions import code_key
from reqflow.operators import rules
from reqflow.operators.followup import SAME_REQUEST
from reqflow.operators.ids import assign_ids
from reqflow.operators.lookups import pending_worklist
from reqflow.operators.shred import HEADER_COLUMNS
from reqflow.plans.ingest import TASK_ORDER, AccountBatch, worklist_rows
from reqflow.plans.versions import commit_request_version
from reqflow.schemas import WORKLIST, WORKLIST_COLUMNS
from reqflow.sources.store import Store
from reqflow.sources.tables import saved

_KEYS = [f"_k_{c}" for c in SAME_REQUEST]
REFRESHED = ["request_type", "mrn", "account_type"]


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumns({k: code_key(F.col(c)) for k, c in zip(_KEYS, SAME_REQUEST)})


def merge_worklist(docs: DataFrame, store: Store, ctx: RunContext, batch: str = "merge") -> None:
    """Merge the tasks in worklist documents into the store's ``task_store``, as a new version of it.

    Only the latest task of a request counts.  It refreshes the type, MRN and
    account type of the request's pending tasks; if none is stored, it is
    added.  A task with a null among the three codes of a request is always new.
    """
    stored = store.read("task_store", WORKLIST)
    read = saved(worklist_rows(docs), "served-tasks")
    served = _keyed(read.where(F.col("reject_reason").isNull()).join(docs.select("doc_id", "fetched_at"), "doc_id"))
    task = F.struct("fetched_at", *TASK_ORDER, *SAME_REQUEST, *REFRESHED)
    latest = saved(served.dropna(subset=_KEYS).groupBy(*_KEYS).agg(F.max(task).alias("task")), "latest-tasks")

    pending = pending_worklist(stored.where(F.concat(*SAME_REQUEST).isNotNull()))
    fresh = _keyed(pending.select("worklist_id", *SAME_REQUEST)).join(latest, _KEYS).select("worklist_id", "task")
    rows = stored.join(fresh, "worklist_id", "left")
    again = rows.where(F.col("task").isNotNull()).withColumns({c: F.col("task")[c] for c in REFRESHED})
    kept = rows.where(F.col("task").isNull()).select(*WORKLIST_COLUMNS)

    new = latest.join(_keyed(stored).select(*_KEYS).dropna().distinct(), _KEYS, "left_anti").select("task.*")
    nameless = served.where(F.concat(*_KEYS).isNull()).select(*new.columns)
    top = stored.agg(F.max("worklist_id")).first()[0]
    added = assign_ids(new.unionByName(nameless), TASK_ORDER, "worklist_id", 1 if top is None else top + 1)
    changed = [rules.dismiss_bad_debt(df).select(*WORKLIST_COLUMNS) for df in (again, rules.apply_defaults(added, ctx.run_date, ctx.user))]
    rejects = read.where(F.col("reject_reason").isNotNull()).select("doc_id", F.lit("worklist").alias("source"), F.col("reject_reason").alias("reason"))
    store.commit(batch, replaces={"task_store": kept.unionByName(changed[0]).unionByName(changed[1])}, appends={"rejects": rejects})


# Rules whose reason for a dismissal a later document can remove.
CURABLE = (M.INCOMPLETE_ADDRESS, M.MISSING_NAME, M.NO_CHARGES)


def revived_requests(requests: DataFrame, accounts: AccountBatch, received: DataFrame) -> DataFrame:
    """Dismissed requests for which a document now has all that was missing, with that document's values.

    ``received`` has the ``received_at`` of each ``doc_id``; of several documents
    for an account the latest counts.  ``new_id`` is the id that ``accounts`` gives it.
    """
    keys = ["_account", "_facility"]
    keyed = lambda df: df.withColumns({k: code_key(F.col(c)) for k, c in zip(keys, ("account_number", "facility_code"))})
    found = F.struct("received_at", "doc_id", F.col("req_id").alias("new_id"), *HEADER_COLUMNS)
    good = (keyed(accounts.documents.where(F.col("status_code") == M.STATUS_PENDING)).dropna(subset=keys)
            .join(received.groupBy("doc_id").agg(F.max("received_at").alias("received_at")), "doc_id")
            .groupBy(*keys).agg(F.max(found).alias("found")))
    curable = F.lit(False)
    for validation, _ in CURABLE:
        curable = curable | F.contains("validation_msg", F.lit(validation))
    dismissed = keyed(requests.where((F.col("status_code") == M.STATUS_DISMISSED) & curable)).select("req_id", *keys)
    code = lambda value, name: F.lit(value).cast("smallint").alias(name)
    return dismissed.join(good, keys).select(
        "req_id", "found.doc_id", *[f"found.{c}" for c in HEADER_COLUMNS], code(M.STATUS_PENDING, "status_code"),
        code(M.STAGE_NEW, "stage_code"), code(M.UNLOCKED, "lock_flag"), "found.new_id")


def revive_requests(store: Store, revived: DataFrame, accounts: AccountBatch, batch: str = "revive") -> None:
    """Commit the requests of :func:`revived_requests` to the store, with the summary and ledger lines of their documents."""
    changed = [*HEADER_COLUMNS, "status_code", "stage_code", "lock_flag"]
    new = revived.select("req_id", F.struct(*changed).alias("_new"))

    def reopen(old: DataFrame) -> DataFrame:
        hit = F.col("_new").isNotNull()
        values = {c: F.when(hit, F.col("_new")[c]).otherwise(F.col(c)) for c in changed}
        return old.join(new, "req_id", "left").withColumns(values | {c: F.when(~hit, F.col(c)) for c in ("validation_msg", "exception_msg")})

    ids = revived.select(F.col("new_id").alias("_id"), F.col("req_id").alias("_stored"))
    details = {name: getattr(accounts, name) for name in ("summary", "charges", "payments", "adjustments")}
    commit_request_version(store, batch, reopen, revived.select("req_id"), appends={
        name: df.join(ids, F.col("req_id") == F.col("_id")).withColumn("req_id", F.col("_stored")).select(*df.columns)
        for name, df in details.items()})
