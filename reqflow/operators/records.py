"""Views over the stored records: how far tasks have come, account statements and requests of one patient."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqflow import messages as M
from reqflow.functions import code_key
from reqflow.operators.followup import SAME_REQUEST
from reqflow.sources.tables import saved

# What a task and its request have in common besides the date: names in the task, names in the request.
_SHARED = {"facility_code": "facility_code", "account_no": "account_number", "mrn": "mrn"}
_MATCH = [*(f"_m_{c}" for c in _SHARED), "_m_date"]


def _match_columns(names) -> list[Column]:
    return [*(code_key(F.col(c)).alias(k) for c, k in zip(names, _MATCH)), F.col("req_date").alias(_MATCH[-1])]


def _same_request() -> list[Column]:
    """Columns that are equal for tasks of one request; a task with a null among its codes is alone."""
    codes = [code_key(F.col(c)) for c in SAME_REQUEST]
    alone = F.concat(*codes).isNull()
    return [*(F.when(alone, "").otherwise(code).alias(f"_s_{c}") for c, code in zip(SAME_REQUEST, codes)),
            F.when(alone, F.col("worklist_id")).otherwise(0).alias("_s_id"), alone.alias("_s_alone")]


_SAME = [*(f"_s_{c}" for c in SAME_REQUEST), "_s_id", "_s_alone"]


def request_per_task_key(requests: DataFrame, failures: DataFrame) -> DataFrame:
    """The ``request`` that stands for the tasks with its facility, account, MRN and date, and its last ``failure``.

    A completed request comes before others, then the one with the highest id.
    """
    done = F.coalesce(F.col("status_code") == M.STATUS_COMPLETED, F.lit(False))
    best = (requests.select(*_match_columns(_SHARED.values()), F.struct(
                done.alias("done"), "req_id", "status_code", "lock_flag", "validation_msg").alias("request"))
            .dropna(subset=_MATCH).groupBy(*_MATCH).agg(F.max("request").alias("request")))
    latest = F.min(F.struct(-F.unix_micros("logged_at"), F.col("error").isNull(), "error"))["error"]
    last = failures.groupBy(F.col("req_id").alias("_req")).agg(latest.alias("failure"))
    return best.join(last, F.col("request.req_id") == F.col("_req"), "left").drop("_req")


def checkout_per_request(tasks: DataFrame, calls: DataFrame, docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The latest ``checkout`` of each request that tasks are for: its document, what became of it and its error.

    ``verdicts`` has the ``doc_id`` and ``reject_reason`` of the documents with a body.
    """
    state = F.when(F.col("body").isNull(), "failed").when(F.rtrim("body") == "", "empty").otherwise("landed")
    landed = docs.select("doc_id", "received_at", state.alias("state"), "error").dropDuplicates(["doc_id"])
    rejected = verdicts.where(F.col("reject_reason").isNotNull()).select("doc_id", F.lit("rejected").alias("_rejected"))
    checkout = F.struct("received_at", "doc_id", F.coalesce("_rejected", "state").alias("state"), "error")
    return (calls.join(landed, "doc_id").join(rejected, "doc_id", "left")
            .join(tasks.select("worklist_id", *_same_request()), "worklist_id")
            .groupBy(*_SAME).agg(F.max(checkout).alias("checkout")))


def trace_tasks(tasks: DataFrame, by_task_key: DataFrame, checkouts: DataFrame) -> DataFrame:
    """How far each task has come (``position``) and the ``reason`` why it goes no further.

    The other tables are those of :func:`request_per_task_key` and
    :func:`checkout_per_request`.  A task with a request is completed,
    dismissed, stuck (locked while pending) or waiting.  One without is
    unchecked, failed, empty or rejected by its checkout, or landed.
    """
    rows = tasks.select("worklist_id", "status_code", "validation_msg", *_match_columns(_SHARED), *_same_request())
    known = F.lit(True)
    for key in _MATCH:
        known = known & F.col(key).isNotNull()
    # Tasks with a null in their key match nothing; a number of their own spreads them over all tasks of the join.
    apart = F.when(known, 0).otherwise(F.col("worklist_id") * 2 + 1)
    rows = (rows.withColumn("_apart", apart).join(by_task_key.withColumn("_apart", F.lit(0).cast("long")), [*_MATCH, "_apart"], "left")
            .join(checkouts, _SAME, "left"))
    asked = F.col("request").isNotNull()
    beside = lambda c: F.when(asked, F.col("request")[c]).otherwise(F.col(c))
    status, state = beside("status_code"), F.col("checkout.state")
    position = (F.when(status == M.STATUS_COMPLETED, "completed").when(status == M.STATUS_DISMISSED, "dismissed")
                .when(asked & (status == M.STATUS_PENDING) & (F.col("request.lock_flag") == M.LOCKED), "stuck")
                .when(asked, "waiting").otherwise(F.coalesce(state, F.lit("unchecked"))))
    reason = (F.when(F.col("position") == "dismissed", beside("validation_msg")).when(F.col("position") == "stuck", F.col("failure"))
              .when(F.col("position") == "failed", F.col("checkout.error")))
    return rows.withColumn("position", position).select(
        "worklist_id", F.col("request.req_id").alias("req_id"), F.col("checkout.doc_id").alias("doc_id"), "position", reason.alias("reason"))


# Per kind of ledger line: its column in the documents, the names of its description and amount, and its sign.
_LINES = {"charge": ("charges", "charge_desc", "charge_amt", 1), "payment": ("payments", "payment_desc", "payment_amt", -1),
          "adjustment": ("adjustments", "adjustment_desc", "adjustment_amt", -1)}


def account_statements(documents: DataFrame) -> DataFrame:
    """Every ledger line of the loaded accounts by date, with the ``balance`` after it.

    ``documents`` are those that :func:`reqflow.operators.shred.account_documents`
    returns.  Undated lines come last; on one date, charges come before
    payments and these before adjustments.  A line without an amount changes nothing.
    """
    def lines(kind: str, place: int) -> Column:
        column, text, amount, sign = _LINES[kind]
        return F.transform(column, lambda r: F.struct(
            r["posted_date"].isNull().alias("undated"), r["posted_date"].alias("posted_date"), F.lit(place).alias("place"), r["pos"].alias("pos"),
            F.lit(kind).alias("kind"), r[text].alias("description"), r[amount].alias("amount"),
            (F.coalesce(r[amount], F.lit(0)) * sign).cast("decimal(10,2)").alias("change")))

    loaded = documents.where(F.col("gated") & F.col("reject_reason").isNull())
    every = F.concat(*[F.coalesce(lines(kind, i), F.array()) for i, kind in enumerate(_LINES)])
    rows = loaded.select("doc_id", "account_number", F.posexplode(F.array_sort(every)).alias("place", "line"))
    so_far = Window.partitionBy("doc_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("doc_id", (F.col("place") + 1).cast("int").alias("line_no"), "account_number", "line.kind", "line.pos", "line.posted_date",
                       "line.description", "line.amount", F.sum("line.change").over(so_far).cast("decimal(20,2)").alias("balance"))


def _stars(edges: DataFrame) -> DataFrame:
    """Turn edges (``a``, ``b``) into stars: each node but the smallest of its component has one edge, to the smallest.

    Each step links the larger neighbours of a node, then its smaller ones, to
    the smallest node near it, until no edge changes.
    """
    def relink(edges: DataFrame, larger: bool) -> DataFrame:
        ends = edges.union(edges.select("b", "a")) if larger else edges
        nearest = saved(ends.groupBy("a").agg(F.least("a", F.min("b")).alias("nearest")), "nearest")
        linked = ends.join(nearest, "a")
        moved = linked.where("b > a").select(F.col("b").alias("a"), F.col("nearest").alias("b"))
        if not larger:
            moved = linked.select(F.col("b").alias("a"), F.col("nearest").alias("b")).union(nearest.select("a", "nearest"))
        return saved(moved.where("a <> b").distinct(), "edges")

    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    edges, before = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges"), None
    while (now := mark(edges)) != before:
        before, edges = now, relink(relink(edges, larger=True), larger=False)
    return edges


def link_patients(requests: DataFrame) -> DataFrame:
    """The patient of each request: the lowest id among the requests that belong together.

    Requests belong together if facility and MRN agree, or name and birth date,
    or if a chain of such requests joins them.  Blank values agree with nothing.
    """
    code = lambda c: F.when(code_key(F.col(c)) != "", code_key(F.col(c)))
    rows = requests.select("req_id", code("facility_code").alias("facility"), code("mrn").alias("mrn"), code("patient_name").alias("name"), "dob")

    def links(*keys: str) -> DataFrame:
        known = rows.select("req_id", *keys).dropna()
        first = saved(known.groupBy(*keys).agg(F.min("req_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "first-requests")
        return known.join(first, [*keys]).select(F.col("req_id").alias("a"), F.col("first").alias("b"))

    stars = _stars(links("facility", "mrn").union(links("name", "dob")))
    owned = saved(rows.select("req_id", "facility").join(stars, F.col("req_id") == F.col("a"), "left")
                  .select("req_id", F.coalesce("b", "req_id").alias("patient_id"), "facility"), "patients")
    totals = saved(owned.groupBy("patient_id", "facility").agg(F.count("*").alias("n")).groupBy("patient_id")
                   .agg(F.sum("n").alias("requests"), F.count("facility").alias("facilities")), "patient-totals")
    return owned.join(totals, "patient_id").select("req_id", "patient_id", "requests", "facilities")
