"""Checkout of pending tasks against the account service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reqflow.context import RunContext
from reqflow.operators.lookups import checkout_payloads, pending_worklist
from reqflow.sources.service import AccountFetch, fetch_accounts


def checkout_accounts(tasks: DataFrame, fetch: AccountFetch, ctx: RunContext) -> DataFrame:
    """One checkout call per pending task, landed in the shape of ``account_docs``.

    ``doc_id`` names the call (``checkout/<worklist_id>``); a failed call
    keeps a null body and its error, an empty response keeps its empty body
    so that ingestion can skip it.  The responses are materialised at once,
    so a later action never calls the service a second time.
    """
    payloads = checkout_payloads(pending_worklist(tasks), ctx.performer_code)
    responses = fetch_accounts(payloads, fetch, skip_empty=False).checkpoint(eager=True)
    return responses.select(
        F.concat(F.lit("checkout/"), F.col("worklist_id").cast("string")).alias("doc_id"),
        F.lit(ctx.run_start).cast("timestamp").alias("received_at"),
        "http_status",
        F.when(F.col("error").isNull(), F.col("body")).alias("body"),
        "error",
    )
