"""Worklist filters, lookups against the exception list and the status feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqflow import messages as M
from reqflow.functions import code_key
from reqflow.operators.shred import explode_exception_types
from reqflow.session import bounded_broadcast

PENDING_COLUMNS = ["worklist_id", "req_date", "request_type", "request_no", "facility_code", "mrn",
                   "account_no", "account_type", "status_code", "lock_flag", "validation_msg"]
FEED_COLUMNS = ["facility_code", "request_type", "account_number", "user_name", "status_code", "notes"]


def finished(status: Column) -> Column:
    """Status neither pending (1) nor null, as a filter.

    Plain comparisons (a null drops the row in a filter) so that the
    predicate reaches the Parquet scan.
    """
    return status != 1


def pending_worklist(worklist: DataFrame) -> DataFrame:
    """Tasks waiting for checkout: status 1 and unlocked; takes no lock."""
    return worklist.where((F.col("status_code") == 1) & (F.col("lock_flag") == 0)).select(*PENDING_COLUMNS)


def flagged_worklist(worklist: DataFrame, request_types: list[str] | tuple[str, ...]) -> DataFrame:
    """Tasks of the given request types that carry a validation message."""
    keys = [t.rstrip(" ").upper() for t in request_types]
    return worklist.where(code_key(F.col("request_type")).isin(keys) & F.col("validation_msg").isNotNull())


def distinct_request_types(worklist: DataFrame) -> DataFrame:
    """Distinct request types, compared and shown upper case without trailing spaces."""
    return worklist.select(code_key(F.col("request_type")).alias("request_type")).distinct()


def exception_keys(exceptions: DataFrame) -> DataFrame:
    """Distinct (facility key, request type key) pairs that the exception lists name."""
    tokens = explode_exception_types(exceptions)
    return tokens.select(code_key(F.col("facility_code")).alias("_fk"),
                         code_key(F.col("request_type")).alias("_tk")).distinct()


def match_exceptions(worklist: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Tasks whose facility lists their request type as an exception, each once."""
    keys = bounded_broadcast(exception_keys(exceptions))
    tasks = worklist.withColumns({"_fk": code_key(F.col("facility_code")), "_tk": code_key(F.col("request_type"))})
    return tasks.join(keys, ["_fk", "_tk"], "left_semi").select(*worklist.columns)


def join_exception_facilities(worklist: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Tasks paired with their facility's exception row, with the columns of both sides."""
    ex = exceptions.select(
        "exception_id",
        F.col("facility_code").alias("ex_facility_code"),
        "facility_name",
        F.col("request_type").alias("exception_types"),
        code_key(F.col("facility_code")).alias("_fk"),
    )
    tasks = worklist.withColumn("_fk", code_key(F.col("facility_code")))
    joined = tasks.join(bounded_broadcast(ex), "_fk", "inner")
    return joined.select(*worklist.columns, "exception_id", "ex_facility_code", "facility_name", "exception_types")


_TASK_KEY = [("facility_code", "facility_code"), ("account_no", "account_number"), ("mrn", "mrn")]


# Tasks with one key beyond which that key is looked up apart from the join.
HOT_KEY_TASKS = 100_000


def unmatched_worklist(worklist: DataFrame, requests: DataFrame, hot_tasks: int = HOT_KEY_TASKS) -> DataFrame:
    """Finished tasks with no request on facility, account, MRN and request date.

    Strings compare ignoring case and trailing spaces; a null key matches
    nothing.  Keys that very many tasks share, such as a blank account, are
    looked up once each.  Tasks with such a key or a null in it are dealt to
    all tasks of the join, where they match nothing.
    """
    keys = ["_k0", "_k1", "_k2", "_k3"]

    def keyed(df: DataFrame, side: int) -> DataFrame:
        return df.withColumns({f"_k{i}": code_key(F.col(pair[side])) for i, pair in enumerate(_TASK_KEY)} | {"_k3": F.col("req_date")})

    done = keyed(worklist.where(finished(F.col("status_code"))), 0)
    asked = keyed(requests.select("facility_code", "account_number", "mrn", "req_date"), 1).select(*keys).dropna()
    # Of any number of tasks, only one in ``hot_tasks`` can bring a hot key, so these fit a broadcast.
    hot = F.broadcast(done.groupBy(*keys).count().where(F.col("count") > hot_tasks).select(*keys).dropna())
    found = asked.join(hot, keys, "left_semi").distinct().withColumn("_found", F.lit(True))
    hot = hot.withColumn("_hot", F.lit(True)).join(found, keys, "left")
    marked = done.join(F.broadcast(hot), keys, "left").where(F.col("_found").isNull())
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    apart = F.when(has_key & F.col("_hot").isNull(), 0).otherwise(1 + F.pmod(F.xxhash64("worklist_id"), F.lit(10_000)))
    return (marked.withColumn("_apart", apart.cast("int")).join(asked.withColumn("_apart", F.lit(0)), [*keys, "_apart"], "left_anti")
            .select(*worklist.columns))


def status_feed(requests: DataFrame, worklist: DataFrame) -> DataFrame:
    """Finished or dismissed requests, plus finished tasks with no matching request."""
    part_one = requests.where(finished(F.col("status_code"))).select(
        "facility_code", "request_type", "account_number", "user_name", "status_code",
        F.col("validation_msg").alias("notes"))
    part_two = unmatched_worklist(worklist, requests).select(
        "facility_code", "request_type", F.col("account_no").alias("account_number"), "user_name",
        "status_code", F.col("validation_msg").alias("notes"))
    return part_one.unionByName(part_two)


def facility_progress(worklist: DataFrame, requests: DataFrame) -> DataFrame:
    """Per facility and month: tasks, how many are pending or dismissed, became requests, and were completed.

    Tasks and requests match as in :func:`unmatched_worklist`.  Both sides are
    counted per key before the join, so a task counts once however many
    requests it has, and keys that repeat often (nulls included) join as one row.
    """
    keys = ["_k0", "_k1", "_k2", "_k3"]

    def keyed(df: DataFrame, side: int) -> DataFrame:
        codes = {f"_k{i}": code_key(F.col(pair[side])) for i, pair in enumerate(_TASK_KEY)}
        return df.select("status_code", *[c.alias(k) for k, c in codes.items()], F.col("req_date").alias("_k3"))

    tasks = keyed(worklist, 0).groupBy(*keys).agg(
        F.count("*").alias("tasks"), F.count_if(F.col("status_code") == M.STATUS_PENDING).alias("pending"),
        F.count_if(F.col("status_code") == M.STATUS_DISMISSED).alias("dismissed"))
    found = keyed(requests, 1).dropna(subset=keys).groupBy(*keys).agg(
        F.count_if(F.col("status_code") == M.STATUS_COMPLETED).alias("_completed"))
    total = lambda hit: F.sum(F.when(hit, F.col("tasks")).otherwise(0))
    return (tasks.join(found, keys, "left")
            .groupBy(F.col("_k0").alias("facility_code"), F.trunc("_k3", "month").alias("month"))
            .agg(F.sum("tasks").alias("tasks"), F.sum("pending").alias("pending"), F.sum("dismissed").alias("dismissed"),
                 total(F.col("_completed").isNotNull()).alias("requested"), total(F.col("_completed") > 0).alias("completed")))


def checkout_payloads(pending: DataFrame, performer_code: str) -> DataFrame:
    """The nested checkout request body for each pending task, with its facility code."""
    body = F.struct(
        F.struct(
            F.lit("Account").alias("type"),
            F.col("request_type").alias("display"),
            F.struct(F.lit("AccountNumber").alias("type"), F.col("account_no").alias("value")).alias("identifier"),
        ).alias("focus"),
        F.struct(F.lit("user").alias("type"), F.lit(performer_code).alias("code")).alias("performer"),
    )
    return pending.select("worklist_id", "facility_code",
                          F.to_json(body, {"ignoreNullFields": "false"}).alias("body"))


__all__ = [
    "checkout_payloads", "distinct_request_types", "exception_keys", "facility_progress", "finished",
    "flagged_worklist", "join_exception_facilities", "match_exceptions", "pending_worklist", "status_feed",
    "unmatched_worklist",
]
