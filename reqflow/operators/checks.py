"""Key and required-column checks of stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reqflow.functions import code_key


def constraint_violations(table_name: str, df: DataFrame, keys: list[str], required: list[str]) -> DataFrame:
    """Duplicate key values and nulls in required columns of one table.

    String keys compare ignoring letter case and trailing spaces.  A duplicate
    gives kind ``duplicate``, the smallest stored spelling as ``value`` and
    the number of rows holding it; nulls give kind ``null`` and their count.
    """
    parts = []
    for k in keys:
        is_string = isinstance(df.schema[k].dataType, T.StringType)
        key = code_key(F.col(k)) if is_string else F.col(k)
        dup = (df.where(F.col(k).isNotNull())
               .groupBy(key.alias("_key"))
               .agg(F.count(F.lit(1)).alias("rows"), F.min(F.col(k).cast("string")).alias("value"))
               .where(F.col("rows") > 1))
        parts.append(dup.select(F.lit(table_name).alias("table_name"), F.lit(k).alias("column_name"),
                                F.lit("duplicate").alias("kind"), "value", "rows"))
    if required:
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in required])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in required])).alias("_n"))
        parts.append(stacked.where(F.col("_n.rows") > 0).select(
            F.lit(table_name).alias("table_name"), F.col("_n.column_name").alias("column_name"),
            F.lit("null").alias("kind"), F.lit(None).cast("string").alias("value"),
            F.col("_n.rows").cast("long").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def check_constraints(tables: dict[str, tuple[DataFrame, list[str], list[str]]]) -> DataFrame:
    """Violations of every table in ``{name: (df, keys, required)}``, as one DataFrame."""
    return reduce(DataFrame.unionByName,
                  [constraint_violations(name, df, keys, req) for name, (df, keys, req) in tables.items()])
