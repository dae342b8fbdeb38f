"""Worklist filters, checkout bodies, key checks and table scans on small tables; every task and account is made up."""

import datetime as dt
import json

import pytest

from reqflow.operators import checks, lookups
from reqflow.schemas import FACILITY_MAP
from reqflow.sources.tables import read_table

DAY = dt.date(2024, 1, 31)
TASK = ("worklist_id long, req_date date, request_type string, request_no string, facility_code string, mrn string, "
        "account_no string, account_type string, status_code int, lock_flag int, validation_msg string, user_name string")


@pytest.fixture(scope="module")
def tasks(spark):
    def task(i, kind, status, lock, message=None, account="A1"):
        return (i, DAY, kind, f"N{i}", "F001", "M1", account, "G", status, lock, message, "worker")

    return spark.createDataFrame([
        task(1, "CHRTY", 1, 0), task(2, "chrty  ", 1, 1), task(3, "CHRTY", 3, 0, "In bad debt"), task(4, "Appeal", None, 0, ""),
        task(5, "APPEAL ", 1, None, "Held"), task(6, None, 1, 0, "No type"), task(7, " CHRTY", 1, 0, "Leading space", None),
        task(8, "chrty", 2, 1, "Done")], TASK)


def ids(df):
    return sorted(r["worklist_id"] for r in df.collect())


def test_pending_tasks_are_unlocked_and_at_status_one(tasks):
    pending = lookups.pending_worklist(tasks)
    assert ids(pending) == [1, 6, 7]
    assert "user_name" not in pending.columns


def test_flagged_tasks_have_a_message_and_a_wanted_type(tasks):
    assert ids(lookups.flagged_worklist(tasks, ["Chrty "])) == [3, 8]
    assert ids(lookups.flagged_worklist(tasks, ["appeal", "CHRTY"])) == [3, 4, 5, 8]
    assert ids(lookups.flagged_worklist(tasks, [])) == []


def test_request_types_ignore_case_and_trailing_spaces(tasks):
    types = [r["request_type"] for r in lookups.distinct_request_types(tasks).collect()]
    assert sorted(types, key=str) == [" CHRTY", "APPEAL", "CHRTY", None]


def test_checkout_bodies_keep_nulls_and_quotes(spark):
    pending = spark.createDataFrame([(1, "F001", 'A "big" one', "A1"), (2, None, None, None)],
                                    "worklist_id long, facility_code string, request_type string, account_no string")
    got = {r["worklist_id"]: (r["facility_code"], json.loads(r["body"])) for r in lookups.checkout_payloads(pending, "P9").collect()}
    performer = {"type": "user", "code": "P9"}
    assert got == {
        1: ("F001", {"focus": {"type": "Account", "display": 'A "big" one', "identifier": {"type": "AccountNumber", "value": "A1"}},
                     "performer": performer}),
        2: (None, {"focus": {"type": "Account", "display": None, "identifier": {"type": "AccountNumber", "value": None}},
                   "performer": performer})}


def test_key_checks_name_duplicates_and_nulls(spark):
    rows = spark.createDataFrame([(1, "f001 ", "a"), (2, "F001", None), (2, "F002", None), (None, None, "b"), (None, None, "c")],
                                 "id int, code string, name string")
    got = checks.check_constraints({"codes": (rows, ["id", "code"], ["id", "name"]), "whole": (rows.limit(1), ["id"], ["id"])})
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("codes", "id", "duplicate", "2", 2), ("codes", "code", "duplicate", "F001", 2),
        ("codes", "id", "null", None, 2), ("codes", "name", "null", None, 2)], key=str)


def test_scans_keep_declared_types_and_every_row(spark, scratch):
    rows = [(1, "F001", "Hospital", "Form_A", 2), (2, "F002", "Clinic", None, None), (2, "F002", "Clinic", None, None)]
    declared = [(f.name, f.dataType) for f in FACILITY_MAP]
    names = [name for name, _ in declared]
    # Stored with wide numbers, another column order and a column that is not declared.
    spark.createDataFrame(rows, names).selectExpr("'x' AS more", *reversed(names)).write.parquet(f"{scratch}/facility_map.parquet")
    got = read_table(spark, scratch, "facility_map")
    assert [(f.name, f.dataType) for f in got.schema] == declared
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)
