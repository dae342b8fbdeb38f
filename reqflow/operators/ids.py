"""Stable, consecutive ids that do not depend on partitioning.

The rows are range-partitioned on the order key, sorted within partitions
and written to the shared checkpoint folder, so every later read sees the
same partitions in the same order, even after a lost executor.  Each row's
rank is then its partition's offset (a running sum over one count per
partition, a table as small as the partition count) plus its position inside
the partition.  No step gathers the rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reqflow.session import work_folder


def materialize_sorted(df: DataFrame, order_by: list[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` on ``order_by`` and cut its lineage with a checkpoint."""
    ranged = (df.repartitionByRange(num_partitions, *order_by) if num_partitions
              else df.repartitionByRange(*order_by))
    return ranged.sortWithinPartitions(*order_by).checkpoint(eager=True)


def number_sorted(sorted_df: DataFrame, id_col: str, start: int | str = 1) -> DataFrame:
    """Add ``id_col`` = ``start`` + 0-based position of each row in partition order.

    ``sorted_df`` must come from :func:`materialize_sorted` (optionally with
    narrow filters applied after it), so its partitions are ordered ranges.
    ``start`` may be a number or the name of a column holding it.
    """
    pid = F.spark_partition_id()
    counts = sorted_df.select(pid.alias("_pid")).groupBy("_pid").count()
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    marked = sorted_df.withColumn("_pid", pid).withColumn("_mono", F.monotonically_increasing_id())
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    first = F.col(start) if isinstance(start, str) else F.lit(start)
    numbered = marked.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(id_col, (first.cast("long") + F.col("_offset") + local).cast("long")) \
                   .drop("_pid", "_mono", "_offset")


def number_table(df: DataFrame, order_by: str, numbered: Column, id_col: str, start: int = 1) -> DataFrame:
    """Write ``df`` once as a Parquet table in which the rows where ``numbered`` holds get ids in ``order_by`` order.

    ``df`` must be range-partitioned on ``order_by`` already, before its costly columns are
    made: finding the ranges takes a pass of its own.  Readers then scan only the columns they use.  In each range of the order
    key the numbered rows come first, so a row's place in its range and one
    count per range give the id.  Other rows have a null id.
    """
    path = work_folder(df.sparkSession, "numbered")
    pid = F.spark_partition_id()
    place = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    marked = df.withColumn("_counts", F.coalesce(numbered, F.lit(False)))
    (marked.sortWithinPartitions(F.desc("_counts"), order_by)
     .withColumns({"_range": pid, "_place": place}).write.parquet(path))
    rows = df.sparkSession.read.parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("_range").agg(F.count_if("_counts").alias("_n"))
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    number = F.when(F.col("_counts"), F.lit(start).cast("long") + F.col("_offset") + F.col("_place"))
    return rows.join(F.broadcast(offsets), "_range").withColumn(id_col, number).drop("_range", "_place", "_counts", "_offset")


def assign_ids(df: DataFrame, order_by: list[str], id_col: str, start: int = 1) -> DataFrame:
    """Give each row ``start`` + its 0-based rank in ``order_by`` order.

    Ranks are consecutive and unique when the order key is unique, and the
    same on every run and under any partitioning.
    """
    return number_sorted(materialize_sorted(df, order_by), id_col, start)
