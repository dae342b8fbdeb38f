"""Parquet tables read under their declared schemas."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqflow.schemas import TABLES
from reqflow.session import work_folder


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to exactly the declared columns, order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in schema.fields])


def scan_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table under its declared schema: every row, nulls kept, nothing reordered."""
    df = spark.read.parquet(path)
    return conform(df, schema) if schema is not None else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder/name.parquet`` under its declared schema when it has one."""
    return scan_table(spark, table_path(folder, name), TABLES.get(name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table and read back, so that later steps don't compute it again."""
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write rows to the table at ``path``: ``append`` adds rows (creating the table when
    absent), ``overwrite`` makes the given rows the whole table.

    The table is a batch-committed folder (see :class:`reqflow.sources.store.Store`):
    an overwrite writes a new version and switches to it in one marker, so no
    existing file is deleted and readers of the old version are undisturbed.
    Read it back with :func:`read_written_table`.
    """
    from reqflow.sources.store import Store

    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown write mode {mode!r}")
    store = Store(df.sparkSession, path)
    batch = f"{mode}-{uuid.uuid4().hex}"
    if mode == "append":
        store.commit(batch, appends={"rows": df})
    else:
        store.commit(batch, replaces={"rows": df})


def read_written_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The current rows of a table written by :func:`write_table`."""
    from reqflow.sources.store import Store

    return Store(spark, path).read("rows", schema)
