"""Claims, the fulfilment case table and keyed updates on small rows built here (made up)."""

import datetime as dt


from reqflow import messages as M
from reqflow.context import RunContext
from reqflow.operators import queue
from reqflow.schemas import CODE_UPDATES, FACILITY_MAP, REQUESTS, STEP_FAILURES, TEMPLATE_FILES

CTX = RunContext()
T0 = dt.datetime(2024, 1, 1)


def req(req_id, stage=0, status=1, lock=0, facility="F001", name="Ann Lee"):
    return (req_id, dt.date(2024, 1, 31), f"A{req_id}", facility, "CHRTY", name, f"M{req_id}", None, "G",
            "1 Main", None, "Town", "ST", "00001", status, stage, lock, None, "worker", None)


def build(spark, rows, failures=()):
    requests = spark.createDataFrame(rows, REQUESTS)
    fmap = spark.createDataFrame([
        (1, "f001", "Hosp", "Form_A", 2), (2, "F002", "Hosp2", None, 1), (3, "F003", "Hosp3", "Form_C", None),
        (4, "F004", "Hosp4", "Form_D", 3)], FACILITY_MAP)
    templates = spark.createDataFrame([
        ("/t/FORM_A.PDF", T0, 1), ("/t/Form_D.docx", T0, 1), ("/t/Form_D_old.pdf", T0, 1)], TEMPLATE_FILES)
    fails = spark.createDataFrame([(r, s, e, T0 + dt.timedelta(minutes=m)) for r, s, e, m in failures],
                                  STEP_FAILURES)
    return requests, fmap, templates, fails


def test_claim_lowest_n(spark):
    rows = [req(i) for i in (5, 3, 9, 1)] + [req(2, lock=1)]
    requests = spark.createDataFrame(rows, REQUESTS)
    claimed, store = queue.claim_requests(requests, n=2)
    assert sorted(r.req_id for r in claimed.collect()) == [1, 3]
    assert all(r.lock_flag == 1 for r in claimed.collect())
    changed = store.exceptAll(requests)
    assert sorted(r.req_id for r in changed.collect()) == [1, 3]
    claimed_all, _ = queue.claim_requests(requests)
    assert claimed_all.count() == 4


def test_claim_lowest_n_of_unordered_rows(spark):
    requests = spark.createDataFrame([req(i) for i in (8, 6, 4, 2)], REQUESTS)
    claimed, _ = queue.claim_requests(requests, n=3)
    assert sorted(r.req_id for r in claimed.collect()) == [2, 4, 6]


def test_code_updates(spark):
    requests = spark.createDataFrame([req(1), req(2), req(3), req(4, stage=1)], REQUESTS)
    updates = spark.createDataFrame([
        (1, "stage", 1, T0, "s"), (1, "stage", 1, T0, "s"),
        (2, "stage", 1, T0, "s"), (2, "stage", 0, T0, "s"), (2, "status", 4, T0, "s"),
        (3, "stage", None, T0, "s"), (3, "status", 200, T0, "s"),
        (4, "status", 9, T0, "s"), (77, "stage", 1, T0, "s"),
    ], CODE_UPDATES)
    merged = {r.req_id: (r.stage_code, r.status_code) for r in queue.apply_code_updates(requests, updates).collect()}
    assert merged == {1: (1, 1), 2: (0, 4), 3: (0, 200), 4: (1, 9)}
    stage_only = {r.req_id: (r.stage_code, r.status_code) for r in queue.set_stage(requests, updates).collect()}
    assert stage_only == {1: (1, 1), 2: (0, 1), 3: (0, 1), 4: (1, 1)}


def test_template_check_ignores_other_files(spark):
    requests, fmap, templates, _ = build(spark, [req(1), req(2, facility="F004")])
    claimed, _ = queue.claim_requests(requests)
    flags = {r.req_id: r.template_exists
             for r in queue.check_templates(queue.attach_templates(claimed, fmap), templates).collect()}
    assert flags == {1: True, 2: False}
