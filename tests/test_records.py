"""Merging into stored records and views across them, with expected rows written by hand.  All people and accounts are made up."""

import datetime as dt
import json
import random
from decimal import Decimal

from reqflow.operators import records
from reqflow.plans import ingest
from reqflow.schemas import ACCOUNT_DOCS, CHECKOUT_CALLS, REQUESTS, STEP_FAILURES, WORKLIST
from tests.test_followup import DAY, T0, T1, account_body, request, rows, task


def served(number, mrn=None, facility="F001", account="A1", kind="Account-OP"):
    return {"focus": {"reference": number, "display": facility, "type": kind, "identifier": {"value": account}, "supplement": {"value": mrn}}}


def test_requests_of_one_patient(spark):
    rng = random.Random(1)
    pick = lambda *values: rng.choice(values)
    made = []
    for i in rng.sample(range(1000), 300):
        row = list(request(i, facility=pick("F1", "f1 ", "F2", "", None), mrn=pick(None, " ", *(f"m{n}" for n in range(150)))))
        row[5], row[7] = pick(None, "", *(f"Name {n}" for n in range(120))), pick(None, DAY, T1.date())
        made.append(tuple(row))
    # A long chain in which each request shares something only with its neighbours.
    for i in range(40):
        row = list(request(2000 + (i * 7) % 40, facility="F3", mrn=f"c{i // 2}"))
        row[5], row[7] = f"chain {(i + 1) // 2}", DAY
        made.append(tuple(row))
    code = lambda text: (text or "").rstrip(" ").upper() or None
    keys = {r[0]: [k for k in ((code(r[3]), code(r[6])), (code(r[5]), r[7], "")) if None not in k] for r in made}
    patient = {i: i for i in keys}
    for _ in keys:
        least = {}
        for i, own in keys.items():
            for k in own:
                least[k] = min(least.get(k, i), patient[i])
        patient = {i: min([patient[i], *(least[k] for k in own)]) for i, own in keys.items()}
    groups = {p: [r for r in made if patient[r[0]] == p] for p in patient.values()}
    want = sorted((i, p, len(groups[p]), len({code(r[3]) for r in groups[p]} - {None})) for i, p in patient.items())
    assert rows(records.link_patients(spark.createDataFrame(made, REQUESTS)), "req_id") == want
    assert records.link_patients(spark.createDataFrame([], REQUESTS)).isEmpty()


def test_how_far_tasks_have_come(spark):
    tasks = spark.createDataFrame([
        task(1, account="A1"), task(2, account="A2", status=3), task(3, account="A3"), task(4, account="A4"), task(5, "R5", account="A5"), task(6, "r5", account="a5"),
        task(7, "R7", account="A7"), task(8, "R8", account="A8"), task(9, "R9", account="A9"), task(10, "R10", account=None), task(11, "R10", account=None),
        task(12, "R12", account="A12", status=3), task(13, account="A13", status=4), task(14, "R14", account="A14")], WORKLIST)
    note = lambda row, text: (*row[:-3], text, "w", None)
    requests = spark.createDataFrame([
        request(1, account="a1", status=4), request(2, account="A1"), note(request(3, account="A2", status=3), "no name"), request(4, account="A3", lock=1),
        request(5, account="A4"), request(6, account=None)], REQUESTS)
    calls = spark.createDataFrame([("d1", 1), ("d5", 5), ("e5", 6), ("d7", 7), ("d8", 8), ("d10", 10), ("d9", 9), ("gone", 14)], CHECKOUT_CALLS)
    docs = spark.createDataFrame([
        ("d1", T0, 200, "{}", None), ("d5", T0, 200, "{}", None), ("e5", T1, 500, None, "boom"), ("e5", T1, 500, None, "boom"), ("d7", T0, 200, " ", None),
        ("d8", T0, 200, "{", None), ("d10", T0, 200, "{}", None), ("d9", T0, 200, "{}", None)], ACCOUNT_DOCS)
    failures = spark.createDataFrame([(4, "delivery", "old", T0), (4, "delivery", "b", T1), (4, "delivery", "a", T1), (4, "delivery", None, T1), (5, "delivery", "x", T1)],
                                     STEP_FAILURES)
    verdicts = ingest.read_accounts(docs).select("doc_id", "reject_reason")
    traced = records.trace_tasks(tasks, records.request_per_task_key(requests, failures), records.checkout_per_request(tasks, calls, docs, verdicts))
    assert rows(traced, "worklist_id") == [
        (1, 1, "d1", "completed", None), (2, 3, None, "dismissed", "no name"), (3, 4, None, "stuck", "a"), (4, 5, None, "waiting", None),
        (5, None, "e5", "failed", "boom"), (6, None, "e5", "failed", "boom"), (7, None, "d7", "empty", None), (8, None, "d8", "rejected", None),
        (9, None, "d9", "landed", None), (10, None, "d10", "landed", None), (11, None, None, "unchecked", None), (12, None, None, "dismissed", None),
        (13, None, None, "completed", None), (14, None, None, "unchecked", None)]


def test_statements_keep_a_balance(spark):
    body = json.loads(account_body(1))
    line = lambda value, day=None, **more: {"date": day, "amount": {"value": value}, **more}
    body["Account"] |= {"charge": [line(5, chargeDesc="bed"), line(10.5, "2024-01-03"), line(None, "2024-01-02"), line(1, "2024-01-02"), line(1, "2024-01-02")],
                        "payment": {"date": "2024-01-03", "type": "card", "paymentPlan": {"amount": {"value": -2}}}, "adjustment": [line(3, "2024-01-03")]}
    docs = [("d", json.dumps(body)), ("d", json.dumps(body)), ("bad", json.dumps(body).replace("10.5", '"x"')), ("none", account_body(2).replace('"charge"', '"no"'))]
    landed = spark.createDataFrame([(i, T0, 200, text, None) for i, text in docs], ACCOUNT_DOCS)
    got = rows(records.account_statements(ingest.read_accounts(landed)), "line_no")
    two, three = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    number = lambda value: None if value is None else Decimal(value)
    assert got == [("d", n, "A1", kind, pos, day, text, number(amount), number(balance)) for n, (kind, pos, day, text, amount, balance) in enumerate([
        ("charge", 2, two, None, None, "0"), ("charge", 3, two, None, "1", "1"), ("charge", 4, two, None, "1", "2"), ("charge", 1, three, None, "10.5", "12.5"),
        ("payment", 0, three, "card", "-2", "14.5"), ("adjustment", 0, three, None, "3", "11.5"), ("charge", 0, None, "bed", "5", "16.5")], 1)]
