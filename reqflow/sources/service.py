"""Calls to the worklist and account services, made from the executors.

The caller supplies the call as a plain Python function; Spark ships it to
the executors and runs it over Arrow batches with ``mapInPandas``.  A call
that raises is recorded with its error and the others continue.  Spark may
run a task twice, so the function must be idempotent, and its results are
persisted at once by the jobs that use it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# fetch(body) -> (http_status, response_text, error)
AccountFetch = Callable[[str], tuple[int | None, str | None, str | None]]
# fetch(request_type, page) -> (http_status, response_text, page_count, error)
WorklistFetch = Callable[[str, int], tuple[int | None, str | None, int | None, str | None]]

FETCH_SCHEMA = "worklist_id long, facility_code string, http_status int, body string, error string"
PAGE_SCHEMA = "request_type string, page int, http_status int, body string, pages int, error string"


def fetch_accounts(payloads: DataFrame, fetch: AccountFetch, skip_empty: bool = True) -> DataFrame:
    """Call ``fetch`` with each payload body; one row per call with its response or failure.

    ``payloads`` has worklist_id, facility_code and body.  Empty responses
    (a blank or missing body and no error) are skipped when ``skip_empty`` is true.
    """
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            status, bodies, errors = [], [], []
            for body in pdf["body"]:
                try:
                    s, text, err = fetch(body)
                except Exception as exc:  # a failed call is data, not a job failure
                    s, text, err = None, None, f"{type(exc).__name__}: {exc}"
                status.append(s)
                bodies.append(text)
                errors.append(err)
            yield pd.DataFrame({
                "worklist_id": pdf["worklist_id"], "facility_code": pdf["facility_code"],
                "http_status": pd.array(status, dtype="Int32"), "body": bodies, "error": errors,
            })

    out = payloads.select("worklist_id", "facility_code", "body").mapInPandas(call, FETCH_SCHEMA)
    if skip_empty:
        empty = F.col("error").isNull() & (F.rtrim(F.coalesce("body", F.lit(""))) == "")
        out = out.where(~empty)
    return out


def _page_caller(fetch: WorklistFetch):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for request_type, page in zip(pdf["request_type"], pdf["page"]):
                try:
                    s, text, pages, err = fetch(request_type, int(page))
                except Exception as exc:  # a failed call is data, not a job failure
                    s, text, pages, err = None, None, None, f"{type(exc).__name__}: {exc}"
                rows.append((request_type, int(page), s, text, pages, err))
            out = pd.DataFrame(rows, columns=["request_type", "page", "http_status", "body", "pages", "error"])
            out["http_status"] = out["http_status"].astype("Int32")
            out["pages"] = out["pages"].astype("Int32")
            out["page"] = out["page"].astype("int32")
            yield out
    return call


def fetch_worklist_pages(request_types: DataFrame, fetch: WorklistFetch, attempts: int = 3) -> DataFrame:
    """Fetch every page of the worklist of each request type.

    The first page of each type says how many pages there are; the other
    pages are then fanned out as rows and fetched in parallel, so a type with
    many pages never sits in one task.  Without its first page a type would
    look complete, so a failed one is asked for up to ``attempts`` times.  Calls
    that still fail are rows without a body.
    """
    def ask(calls: DataFrame) -> DataFrame:
        return calls.select("request_type", "page").mapInPandas(_page_caller(fetch), PAGE_SCHEMA).checkpoint(eager=True)

    first = ask(request_types.withColumn("page", F.lit(0)))
    for _ in range(attempts - 1):
        failed = first.where(F.col("pages").isNull())
        if failed.isEmpty():
            break
        first = first.where(F.col("pages").isNotNull()).unionByName(ask(failed))
    rest = first.where(F.col("pages") > 1).select(
        "request_type", F.explode(F.sequence(F.lit(1), F.col("pages") - 1)).alias("page"))
    return first.unionByName(ask(rest.repartition("request_type", "page")))
