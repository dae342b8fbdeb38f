"""The fulfilment queue: claims, template lookups, stage and status changes.

The request store is the queue.  A claim sets the lock flag; fulfilment
then derives, for every claimed request in one pass, its template lookup,
the outcome of each I/O step and its next stage and status.  Keyed updates
are left joins on ``req_id`` that keep the old value where there is no
valid new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqflow import messages as M
from reqflow.functions import code_key
from reqflow.operators.ids import materialize_sorted, number_sorted
from reqflow.schemas import REQUEST_COLUMNS
from reqflow.session import bounded_broadcast

CLAIMED_COLUMNS = [c for c in REQUEST_COLUMNS if c != "exception_msg"]
OUTCOME_COLUMNS = ["req_id", "stage_code", "status_code", "lock_flag", "process_status", "status_description"]


def _short(value: int) -> Column:
    return F.lit(value).cast("smallint")


def claimable(status: Column, lock: Column) -> Column:
    """Pending and unlocked, as a filter: null where a code is null, so never claimed."""
    return (status == M.STATUS_PENDING) & (lock == M.UNLOCKED)


def claim_mark(requests: DataFrame, n: int | None = None) -> Column:
    """A boolean column that is true on the rows a claim of ``n`` (or all) takes."""
    ready = claimable(F.col("status_code"), F.col("lock_flag"))
    if n is None:
        return ready
    if n <= 0:
        return F.lit(False)
    ids = requests.where(ready).select("req_id")
    ranked = number_sorted(materialize_sorted(ids, ["req_id"]), "_rank", 0)
    last = ranked.where(F.col("_rank") < n).agg(F.max("req_id")).first()[0]
    if last is None:
        return F.lit(False)
    return ready & (F.col("req_id") <= F.lit(last))


def claim_requests(requests: DataFrame, n: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Claim unlocked pending requests: all of them, or the ``n`` with the lowest ids.

    Returns ``(claimed, new_store)``: the claimed rows with lock 1, and the
    whole store in which exactly those rows changed, only in ``lock_flag``.
    """
    mark = claim_mark(requests, n)
    store = lock_claimed(requests, mark)
    claimed = requests.where(mark).withColumn("lock_flag", _short(M.LOCKED))
    return claimed, store


def lock_claimed(rows: DataFrame, mark: Column) -> DataFrame:
    """``rows`` with the lock set where the claim ``mark`` holds; nothing else changes."""
    hit = F.coalesce(mark, F.lit(False))
    return rows.withColumn("lock_flag", F.when(hit, _short(M.LOCKED)).otherwise(F.col("lock_flag")))


def usable_map(facility_map: DataFrame) -> DataFrame:
    """One usable map row per facility key: template name and page count both present."""
    usable = facility_map.where(F.col("application_name").isNotNull() & F.col("num_of_pages").isNotNull())
    best = usable.groupBy(code_key(F.col("facility_code")).alias("_fk")).agg(
        F.min(F.struct("map_id", "application_name", "num_of_pages")).alias("_m"))
    return best.select("_fk", F.col("_m.application_name").alias("doc_file_name"),
                       F.col("_m.num_of_pages").alias("num_of_pages"))


def template_names(templates: DataFrame) -> DataFrame:
    """Distinct lower-case file names present in the template folder listing."""
    name = F.regexp_extract(F.col("path"), r"([^/\\]+)$", 1)
    return templates.select(F.lower(name).alias("_tname")).distinct()


def attach_templates(claimed: DataFrame, facility_map: DataFrame) -> DataFrame:
    """Claimed requests with their facility's template name and page count (inner join)."""
    m = bounded_broadcast(usable_map(facility_map))
    joined = claimed.withColumn("_fk", code_key(F.col("facility_code"))).join(m, "_fk", "inner")
    return joined.select(*CLAIMED_COLUMNS, "doc_file_name", "num_of_pages")


def unmapped_claims(claimed: DataFrame, facility_map: DataFrame) -> DataFrame:
    """Claimed requests whose facility has no usable template mapping."""
    m = bounded_broadcast(usable_map(facility_map))
    missing = claimed.withColumn("_fk", code_key(F.col("facility_code"))).join(m, "_fk", "left_anti")
    return missing.select("req_id", "facility_code", "account_number", "stage_code")


def check_templates(attached: DataFrame, templates: DataFrame) -> DataFrame:
    """Flag whether ``<doc_file_name>.pdf`` is in the template folder, ignoring case."""
    names = bounded_broadcast(template_names(templates)).withColumn("_found", F.lit(True))
    keyed = attached.withColumn("_tname", F.lower(F.concat(F.col("doc_file_name"), F.lit(".pdf"))))
    joined = keyed.join(names, "_tname", "left")
    return joined.select("req_id", "doc_file_name",
                         F.coalesce(F.col("_found"), F.lit(False)).alias("template_exists"))


def step_errors(step_failures: DataFrame) -> DataFrame:
    """Per request, for each fulfilment step that failed, the error of its earliest row.

    Ties on time take the smallest text.  Columns: req_id, then for each step
    ``<step>_failed`` (boolean) and ``<step>_error``.  One map-side-combined
    aggregation; repeated rows collapse.
    """
    step = F.col("failed_step")
    aggs = []
    for s in M.STEPS:
        aggs.append(F.min(F.when(step == s, F.struct(F.col("logged_at"), F.col("error")))).alias(s))
    agg = step_failures.groupBy("req_id").agg(*aggs)
    cols = [F.col("req_id")]
    for s in M.STEPS:
        cols += [F.col(s).isNotNull().alias(f"{s}_failed"), F.col(s)["error"].alias(f"{s}_error")]
    return agg.select(*cols)


def annotate_attempts(claimed: DataFrame, facility_map: DataFrame, templates: DataFrame,
                      step_failures: DataFrame) -> DataFrame:
    """Claimed requests with their template lookup, step results and next state.

    ``claimed`` holds the rows a claim took, as they were in the store.  Added
    columns: ``claimed`` (true), ``mapped``, ``doc_file_name``, ``num_of_pages``,
    ``template_exists``, the step columns of :func:`step_errors`,
    ``new_stage``, ``new_status``, ``new_lock``, ``process_status``,
    ``status_description``, ``writes_index`` and ``delivered``.
    """
    m = bounded_broadcast(usable_map(facility_map))
    names = bounded_broadcast(template_names(templates)).withColumn("_found", F.lit(True))
    errors = step_errors(step_failures)
    rows = (claimed.withColumn("claimed", F.lit(True))
            .withColumn("_fk", code_key(F.col("facility_code")))
            .join(m, "_fk", "left")
            .withColumn("_tname", F.lower(F.concat(F.col("doc_file_name"), F.lit(".pdf"))))
            .join(names, "_tname", "left")
            .join(errors, "req_id", "left"))
    return advance_requests(rows.drop("_fk", "_tname"))


def advance_requests(rows: DataFrame) -> DataFrame:
    """Derive next stage, status, lock and outcome of claimed requests.

    Input columns: the request columns, ``claimed``, ``doc_file_name`` (null
    when there is no usable map row), ``_found`` (template present) and the
    step columns of :func:`step_errors` (null when no failure row).  The first
    matching case wins; a claimed request is locked in every case.
    """
    stage = F.col("stage_code")
    claimed = F.col("claimed")
    mapped = F.col("doc_file_name").isNotNull()
    present = F.coalesce(F.col("_found"), F.lit(False))

    def failed(s: str) -> Column:
        return F.coalesce(F.col(f"{s}_failed"), F.lit(False))

    def err(s: str) -> Column:
        return F.col(f"{s}_error")

    at0 = F.coalesce(stage == M.STAGE_NEW, F.lit(False))
    at1 = F.coalesce(stage == M.STAGE_INDEXED, F.lit(False))
    active = claimed & mapped & (at0 | at1)
    no_template = active & ~present
    # Outcome cases in the order a request meets them.
    fail_text = (
        F.when(at0 & no_template, F.lit(M.TEMPLATE_MISSING))
        .when(at0 & failed("index_write"), err("index_write"))
        .when(at0 & failed("stage_update"), err("stage_update"))
        .when(at1 & no_template, F.lit(M.TEMPLATE_MISSING))
        .when(failed("delivery"), err("delivery"))
        .when(failed("status_update"), err("status_update"))
    )
    fails_before_index = at0 & (no_template | failed("index_write") | failed("stage_update"))
    fails = no_template | failed("index_write") & at0 | failed("stage_update") & at0 \
        | failed("delivery") | failed("status_update")
    passed = active & ~fails
    process_status = F.when(active, F.when(passed, F.lit(M.PASS)).otherwise(F.lit(M.FAIL)))
    new_stage = F.when(active & ~fails_before_index, _short(M.STAGE_INDEXED)).otherwise(stage)
    new_status = F.when(passed, _short(M.STATUS_COMPLETED)).otherwise(F.col("status_code"))
    new_lock = F.when(claimed, _short(M.LOCKED)).otherwise(F.col("lock_flag"))
    writes_index = active & at0 & present & ~failed("index_write")
    delivered = active & present & ~fails_before_index & ~failed("delivery")
    return rows.select(
        "*",
        mapped.alias("mapped"),
        present.alias("template_exists"),
        new_stage.alias("new_stage"),
        new_status.alias("new_status"),
        new_lock.alias("new_lock"),
        process_status.alias("process_status"),
        F.when(active & ~passed, fail_text).alias("status_description"),
        writes_index.alias("writes_index"),
        delivered.alias("delivered"),
    ).drop("_found")


def outcomes(annotated: DataFrame) -> DataFrame:
    """One row per claimed request: next stage, status, lock and outcome."""
    return annotated.where("claimed").select(
        "req_id",
        F.col("new_stage").alias("stage_code"),
        F.col("new_status").alias("status_code"),
        F.col("new_lock").alias("lock_flag"),
        "process_status", "status_description")


def next_store(annotated: DataFrame) -> DataFrame:
    """The whole request store after the attempt, with the declared 20 columns."""
    cols = []
    for c in REQUEST_COLUMNS:
        if c == "stage_code":
            cols.append(F.col("new_stage").alias(c))
        elif c == "status_code":
            cols.append(F.col("new_status").alias(c))
        elif c == "lock_flag":
            cols.append(F.col("new_lock").alias(c))
        else:
            cols.append(F.col(c))
    return annotated.select(*cols)


def merge_code_updates(requests: DataFrame, code_updates: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Apply stage and/or status update calls to the store by ``req_id``, as one merge.

    Each field is decided on its own, so a conflict in one leaves a valid
    update of the other in force.  Unknown ids add nothing.
    """
    rows = code_updates.where(F.col("field").isin(list(fields))
                              & F.col("new_value").isNotNull() & F.col("req_id").isNotNull())
    field = F.col("field")
    aggs = []
    for f in fields:
        v = F.when(field == f, F.col("new_value"))
        aggs += [F.min(v).alias(f"_{f}_lo"), F.max(v).alias(f"_{f}_hi")]
    changes = rows.groupBy("req_id").agg(*aggs)
    merged = requests.join(changes, "req_id", "left")
    updates = {}
    for f in fields:
        column = f"{f}_code"
        lo, hi = F.col(f"_{f}_lo"), F.col(f"_{f}_hi")
        updates[column] = F.when(lo.isNotNull() & (lo == hi), lo).otherwise(F.col(column)).cast("smallint")
    return merged.withColumns(updates).select(*requests.columns)


def set_stage(requests: DataFrame, code_updates: DataFrame) -> DataFrame:
    """Set stage codes from update calls; null values, unknown ids and conflicts change nothing."""
    return merge_code_updates(requests, code_updates, ("stage",))


def set_status(requests: DataFrame, code_updates: DataFrame) -> DataFrame:
    """Set status codes from update calls, with no range or transition check."""
    return merge_code_updates(requests, code_updates, ("status",))


def apply_code_updates(requests: DataFrame, code_updates: DataFrame) -> DataFrame:
    """Merge stage and status update calls into the store in one pass."""
    return merge_code_updates(requests, code_updates, ("stage", "status"))
