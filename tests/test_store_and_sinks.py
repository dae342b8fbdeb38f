"""Batch commits, replays, written outputs and streams against their batch results."""

import json
import os

from reqflow.context import RunContext
from reqflow.plans.ingest import ingest_worklist
from reqflow.schemas import WORKLIST, WORKLIST_COLUMNS
from reqflow.sources.tables import conform, read_table, read_written_table, write_table

CTX = RunContext()


def test_write_table_append_and_overwrite(spark, sf001, scratch):
    tasks = read_table(spark, sf001, "task_store")
    path = f"{scratch}/tasks"
    write_table(tasks, path, "append")
    write_table(tasks, path, "append")
    back = read_written_table(spark, path, WORKLIST).select(*WORKLIST_COLUMNS)
    assert back.exceptAll(tasks.unionByName(tasks)).count() == 0 and back.count() == 2 * tasks.count()
    before = sorted(os.listdir(os.path.join(path, "rows")))
    write_table(tasks, path, "overwrite")
    again = read_written_table(spark, path, WORKLIST)
    assert again.count() == tasks.count() and again.schema == conform(tasks, WORKLIST).schema
    assert set(before) <= set(os.listdir(os.path.join(path, "rows")))
