"""Jobs between two runs, with expected rows written by hand.  All people, accounts and amounts are made up."""

import datetime as dt
import json
import os
import time
from decimal import Decimal

import pytest

from reqflow.context import RunContext
from reqflow.operators import followup, shred
from reqflow.operators.lookups import facility_progress, status_feed, unmatched_worklist
from reqflow.plans.ingest import read_accounts
from reqflow.plans.refresh import refresh_worklists
from reqflow.schemas import (ACCOUNT_DOCS, CHECKOUT_ANSWERS, CHECKOUT_CALLS, FACILITY_MAP, REQUESTS, STEP_FAILURES, TEMPLATE_FILES,
                             WORKLIST)

CTX = RunContext(run_date=dt.date(2024, 1, 31))
DAY, T0, T1 = dt.date(2024, 1, 2), dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 2)


def task(i, number="R1", facility="F001", account="A1", mrn="M1", status=1, lock=0, day=DAY):
    return (i, day, "CHRTY", number, facility, mrn, account, "OP", status, 0, lock, None, "w", None)


def request(i, facility="F001", account="A1", mrn="M1", status=1, stage=0, lock=0, day=DAY):
    return (i, day, account, facility, "CHRTY", "Ann Lee", mrn, None, "G", "1 Main", None, "Town", "ST", "00001", status, stage, lock, None, "w", None)


def rows(df, *by):
    return [tuple(r) for r in df.orderBy(*by).collect()]


def account_body(i, facility="F001"):
    return json.dumps({
        "Patient": {"mrn": f"M{i}", "name": [{"given": ["Ann"], "family": "Lee"}],
                    "address": [{"line": ["1 Main"], "city": "Town", "state": "ST", "postalCode": "00001"}]},
        "Account": {"accountNumber": f"A{i}", "facilityCode": facility, "meta": {"tag": [{"code": "CHRTY"}]}, "charge": [{"amount": {"value": 1}}]}})


def test_tasks_with_a_good_checkout_are_closed(spark):
    tasks = spark.createDataFrame([
        task(1), task(2, "r1 ", "f001"), task(3, "R3"), task(4, "R4", account=None), task(5, "R4", account=None), task(6, "R1", lock=1),
        task(7, "R7", status=3), task(8, "R7"), task(9, "R9")], WORKLIST)
    good = spark.createDataFrame([(1,), (4,), (7,), (99,)], "worklist_id long")
    closed = followup.close_checked_out(tasks, good)
    assert rows(closed, "worklist_id") == [(1, 1), (2, 1), (3, 0), (4, 1), (5, 0), (8, 1), (9, 0)]
    new = followup.set_locks(tasks, closed, "worklist_id")
    assert [r[10] for r in rows(new, "worklist_id")] == [1, 1, 0, 1, 0, 1, 0, 1, 0]
    assert new.drop("lock_flag").exceptAll(tasks.drop("lock_flag")).isEmpty()
    assert {r["lock_flag"] for r in followup.close_checked_out(new, good).collect()} == {0}


def test_stuck_requests_are_released_unless_blocked(spark):
    requests = spark.createDataFrame([
        request(1, lock=1), request(2, lock=1, stage=1, facility="f001 "), request(3, lock=1, stage=2), request(4, lock=1, stage=None),
        request(5, lock=1, facility="F002"), request(6, lock=1, facility="F003"), request(7, lock=1, facility=None), request(8),
        request(9, status=4, lock=1), request(10, lock=1, facility="F004")], REQUESTS)
    fmap = spark.createDataFrame([(1, "F001", "H", "One", 2), (2, "F002", "H", None, 2), (3, "F003", "H", "Three", 1), (4, "F004", "H", "Gone", 1),
                                  (5, "f004", "H", "One", 1)], FACILITY_MAP)
    templates = spark.createDataFrame([("/t/ONE.PDF", T0, 1), ("/t/Three.docx", T0, 1)], TEMPLATE_FILES)
    stuck = followup.release_stuck(requests, fmap, templates)
    assert rows(stuck, "req_id") == [
        (1, 0, 0, None), (2, 1, 0, None), (3, 2, 1, "stage"), (4, None, 1, "stage"), (5, 0, 1, "map"), (6, 0, 1, "template"), (7, 0, 1, "map"),
        (10, 0, 0, None)]
    new = followup.set_locks(requests, stuck.where("blocked_by is null"), "req_id")
    assert followup.release_stuck(new, fmap, templates).where("blocked_by is null").isEmpty()


def test_totals_are_compared_with_their_lines(spark):
    def document(summary, charges=(), payments=(), adjustments=(), name="Lee"):
        body = json.loads(account_body(1))
        body["Patient"]["name"][0]["family"] = name
        body["Account"] |= {"summary": summary, "charge": [{"amount": {"value": v}} for v in charges],
                            "payment": [{"paymentPlan": {"amount": {"value": v}}} for v in payments],
                            "adjustment": [{"amount": {"value": v}} for v in adjustments]}
        return json.dumps(body)

    totals = lambda charged, paid, adjusted: {"charged": {"value": charged}, "paid": {"value": paid}, "contractualAdjustment": {"value": adjusted}}
    several = totals(5, 0, 0) | {"patientSummary": [{"paid": {"value": 1}}] * 3, "payerSummary": [{"paid": {"value": 2}}] * 2}
    docs = [("equal", document(totals(3.5, 2, -1), [1.5, 1.5, "0.50"], [2, None], [-1])), ("off", document(totals(3, 2, 1), [1, 1], [2.01])),
            ("several", document(several, [1, 1])), ("no total", document({}, [7])), ("rejected", document(totals(9, 9, 9), ["x"])),
            ("no name", document(totals(9, 9, 9), [1], name=None)), ("off", document(totals(3, 2, 1), [1, 1], [2.01]))]
    landed = spark.createDataFrame([(i, T0, 200, body, None) for i, body in docs], ACCOUNT_DOCS)
    found = followup.account_differences(read_accounts(landed).checkpoint())
    money = lambda *values: tuple(Decimal(v) for v in values)
    assert rows(found, "doc_id", "kind") == [
        ("off", "adjustments", "A1", "F001", *money("1.00", "0.00", "1.00")), ("off", "charges", "A1", "F001", *money("3.00", "2.00", "1.00")),
        ("off", "payments", "A1", "F001", *money("2.00", "2.01", "-0.01")), ("several", "charges", "A1", "F001", *money("5.00", "2.00", "3.00"))]


def test_a_patient_gets_one_letter_per_facility(spark):
    requests = spark.createDataFrame([
        request(3, account="A3"), request(1, "f001", None, "m1 "), request(7, account="A7"), request(4, "F002"), request(5, mrn=None, account="A5"),
        request(6, mrn=" ", account="A6"), request(8, mrn=" ", account="A8")], REQUESTS)
    assert rows(followup.combine_letters(requests), "req_id") == [
        (1, 1, None, 3), (3, 1, None, 3), (4, 4, "A1", 1), (5, 5, "A5", 1), (6, 6, "A6", 1), (7, 1, None, 3), (8, 8, "A8", 1)]


def test_failed_checkouts_take_the_new_answer(spark):
    docs = spark.createDataFrame([
        ("ok", T0, 200, "{}", None), ("empty", T0, 200, "", None), ("bad", T0, 500, None, "boom"), ("bad", T0, 500, None, "boom"),
        ("again", T0, 500, None, "boom"), ("silent", T0, 404, None, "gone"), ("done", T0, 500, None, "boom"), ("unknown", T0, 500, None, "boom")],
        ACCOUNT_DOCS)
    calls = spark.createDataFrame([("ok", 1), ("empty", 2), ("bad", 3), ("again", 4), ("silent", 5), ("done", 6)], CHECKOUT_CALLS)
    tasks = spark.createDataFrame([*(task(i) for i in range(1, 6)), task(6, lock=1)], WORKLIST)
    failed = followup.failed_tasks(docs, calls, tasks)
    assert [r[0] for r in rows(failed, "worklist_id")] == [3, 4, 5]
    answers = spark.createDataFrame([(i, T1, 200 if i != 4 else 503, "{}" if i != 4 else None, None if i != 4 else "busy") for i in (1, 2, 3, 4, 6)],
                                    CHECKOUT_ANSWERS).join(failed, "worklist_id", "left_semi")
    assert rows(followup.merge_answers(docs, calls, answers), "doc_id") == [
        ("again", 4, T1, 503, None, "busy"), ("bad", 3, T1, 200, "{}", None), ("done", 6, T0, 500, None, "boom"), ("empty", 2, T0, 200, "", None),
        ("ok", 1, T0, 200, "{}", None), ("silent", 5, T0, 404, None, "gone"), ("unknown", None, T0, 500, None, "boom")]


def test_a_failed_first_page_is_asked_for_again(spark, scratch):
    from reqflow.sources.service import fetch_worklist_pages

    def fetch(kind, page):
        if kind == "down" or (kind == "late" and not os.path.exists(f"{scratch}/asked")):
            open(f"{scratch}/asked", "a").close()
            raise OSError("no reply")
        return 200, f"{kind}-{page}", 3, None

    pages = fetch_worklist_pages(spark.createDataFrame([("late",)], "request_type string"), fetch)
    assert rows(pages.select("page", "body", "error"), "page") == [(i, f"late-{i}", None) for i in range(3)]
    pages = fetch_worklist_pages(spark.createDataFrame([("down",), ("up",)], "request_type string"), fetch)
    assert rows(pages.select("request_type", "page", "body", "error"), "request_type", "page") == [
        ("down", 0, None, "OSError: no reply"), *(("up", i, f"up-{i}", None) for i in range(3))]


def test_unmatched_tasks_and_the_feed(spark):
    tasks = spark.createDataFrame([
        task(1, status=3), task(2, status=4, facility="f001 ", account="a1"), task(3, status=3, account="A9"), task(4, status=1, account="A9"),
        task(5, status=3, mrn=None), task(6, status=None, account="A9"), task(7, status=3, day=T1.date()), *(task(i, status=3, account="", mrn="") for i in range(10, 40)),
        *(task(i, status=3, account=" ", mrn="X") for i in range(40, 60))], WORKLIST)
    requests = spark.createDataFrame([request(1), request(1), request(2, status=3, account="", mrn="  "), request(3, mrn=None, status=4)], REQUESTS)
    for hot in (5, 25, 100):
        assert [r[0] for r in rows(unmatched_worklist(tasks, requests, hot).select("worklist_id"), "worklist_id")] == [3, 5, 7, *range(40, 60)]
    feed = status_feed(requests, tasks).groupBy("account_number", "status_code").count()
    assert set(rows(feed, "account_number")) == {("", 3, 1), (" ", 3, 20), ("A1", 3, 2), ("A1", 4, 1), ("A9", 3, 1)}


def test_progress_per_facility_and_month(spark):
    tasks = spark.createDataFrame([task(1), task(2, status=3), task(3, status=3, mrn=None), task(4, account="A2"), task(5, facility="f001", status=4),
                                   task(6, day=T1.date()), task(7, facility="F002")], WORKLIST)
    requests = spark.createDataFrame([request(1, status=4), request(2), request(3, account="A2")], REQUESTS)
    got = facility_progress(tasks, requests)
    assert rows(got.select("facility_code", "month", "tasks", "pending", "dismissed", "requested", "completed"), "facility_code", "month") == [
        ("F001", dt.date(2024, 1, 1), 5, 2, 2, 4, 3), ("F001", dt.date(2024, 2, 1), 1, 1, 0, 0, 0), ("F002", dt.date(2024, 1, 1), 1, 1, 0, 0, 0)]


@pytest.fixture()
def queue_tables(spark):
    return (spark.createDataFrame([(1, "F001", "H", "One", 2)], FACILITY_MAP), spark.createDataFrame([("/t/One.pdf", T0, 1)], TEMPLATE_FILES),
            spark.createDataFrame([(2, "delivery", "disk full", T0)], STEP_FAILURES))


def test_exception_lists_and_constraints(spark):
    from reqflow.operators.checks import constraint_violations
    from reqflow.operators.lookups import join_exception_facilities, match_exceptions

    listed = spark.createDataFrame([(1, "F001", "One", " chrty,,FINAS "), (2, "f002", None, ""), (3, "F003", "Three", None)],
                                   "exception_id long, facility_code string, facility_name string, request_type string")
    assert rows(shred.explode_exception_types(listed).select("exception_id", "token", "request_type"), "exception_id", "token") == [
        (1, "", ""), (1, " chrty", "chrty"), (1, "FINAS ", "FINAS"), (2, "", "")]
    tasks = spark.createDataFrame([task(1), task(2, facility="f001"), task(3, facility="F002"), task(4, facility=None)], WORKLIST)
    assert [r[0] for r in rows(match_exceptions(tasks, listed), "worklist_id")] == [1, 2]
    assert [(r["worklist_id"], r["exception_id"]) for r in join_exception_facilities(tasks, listed).orderBy("worklist_id").collect()] == [(1, 1), (2, 1), (3, 2)]
    odd = spark.createDataFrame([(1, "a"), (1, None), (2, "A "), (None, "b"), (3, None)], "id long, code string")
    assert rows(constraint_violations("t", odd, ["id", "code"], ["id", "code"]), "column_name", "kind") == [
        ("t", "code", "duplicate", "A ", 2), ("t", "code", "null", None, 2), ("t", "id", "duplicate", "1", 2), ("t", "id", "null", None, 1)]
