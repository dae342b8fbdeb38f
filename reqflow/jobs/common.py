"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reqflow.plans.versions import with_bucket
from reqflow.session import work_folder
from reqflow.sources.store import Store
from reqflow.sources.tables import read_table, table_path


def load(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def seeded_store(spark: SparkSession, run_name: str, folder: str, *names: str) -> Store:
    """A new store whose first version of each named table is the input table.

    Tables are used in place, except the request store, which is copied
    once into id buckets so that later versions rewrite only the buckets
    they change.
    """
    store = Store(spark, work_folder(spark, run_name))
    flat = {n: table_path(folder, n) for n in names if n != "request_store"}
    bucketed = {}
    if "request_store" in names:
        bucketed["request_store"] = ("rewrite", with_bucket(read_table(spark, folder, "request_store")))
    store.commit("seed", replaces=flat, bucketed=bucketed)
    return store
