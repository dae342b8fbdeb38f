"""New versions of the request store that rewrite only the buckets they change.

The request store is kept in ranges of ``req_id`` (buckets).  A job that
changes some requests (a claim, a batch of code updates, a fulfilment run)
finds the buckets of the changed ids (one small distinct list), reads only
those buckets, applies its change to them and commits them as replacements.
Every other bucket of the new version is the old folder, used in place.
Pending requests are the newest ids, so fulfilment touches the last buckets
only, however large the store grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqflow.context import RunContext
from reqflow.operators import export
from reqflow.plans.fulfil import fulfil_requests
from reqflow.schemas import REQUESTS
from reqflow.sources.store import BUCKET, Conflict, Store

# Ids per bucket of the request store.
REQUEST_BUCKET_IDS = 1_000_000


def bucket_of(key: Column, size: int = REQUEST_BUCKET_IDS) -> Column:
    return F.floor(key / F.lit(size)).cast("long")


def with_bucket(df: DataFrame, key: str = "req_id", size: int = REQUEST_BUCKET_IDS) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(F.col(key), size))


def buckets_of(ids: DataFrame, key: str = "req_id", size: int = REQUEST_BUCKET_IDS) -> list[int]:
    """The distinct buckets of the ids in ``ids``: at most one value per bucket reaches the driver."""
    rows = ids.select(bucket_of(F.col(key), size).alias("_b")).where(F.col("_b").isNotNull()).distinct()
    return sorted(int(r["_b"]) for r in rows.collect())


def commit_request_version(store: Store, batch: str, change, changed_ids: DataFrame,
                           size: int = REQUEST_BUCKET_IDS, **commit_args) -> bool:
    """Commit a new request store version that rewrites only the buckets of ``changed_ids``.

    ``change`` maps the old rows of those buckets to their new rows.  Other
    tables of the same batch can be passed on in ``commit_args``.
    """
    known = store.buckets("request_store")
    touched = buckets_of(changed_ids.where(bucket_of(F.col("req_id"), size).isin(known)), size=size)
    old = store.read_buckets("request_store", touched, REQUESTS)
    new_rows = with_bucket(change(old).select(*REQUESTS.fieldNames()), size=size)
    meta = dict(commit_args.pop("meta", None) or {})
    meta["touched"] = {"request_store": touched}
    return store.commit(batch, bucketed={"request_store": ("replace", new_rows)}, meta=meta, **commit_args)


def fulfil_pending(store: Store, batch: str, ctx: RunContext, facility_map: DataFrame, templates: DataFrame,
                   step_failures: DataFrame) -> bool:
    """Fulfil every claimable request of ``store`` in one commit; false if there is none.

    If another writer adds requests to the same buckets meanwhile, the claim is made again.
    """
    while True:
        done = fulfil_requests(store.read("request_store", REQUESTS), facility_map, templates, step_failures, ctx)
        if done.attempts.isEmpty():
            return False
        try:
            return commit_request_version(store, batch, done.apply_to, done.attempts.select("req_id"), appends={
                "outcomes": done.outcomes, "index_lines": done.index_lines, "index_text": done.index_lines.select("line"),
                "manifest": done.manifest, "reports": done.reports, "report_records": export.report_records(done.reports),
                "unmapped": done.unmapped,
            }, formats={"index_text": "text", "report_records": "json"})
        except Conflict:
            continue
