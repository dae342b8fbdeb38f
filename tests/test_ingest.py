"""Edge cases of worklist and account ingestion on small documents built here.

All people, accounts and amounts below are invented for the tests.
"""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from reqflow.jobs import accounts
from reqflow.plans import ingest
from reqflow import messages as M
from reqflow.context import RunContext
from reqflow.plans.ingest import ingest_accounts, ingest_worklist
from reqflow.operators import shred
from reqflow.schemas import ACCOUNT_DOCS

CTX = RunContext(run_date=dt.date(2024, 1, 31), user="tester", host="tester-host")


def task(ref="R1", facility="F002", acct_type="Account-OP", account="A1", mrn="M7"):
    return {"focus": {"reference": ref, "display": facility, "type": acct_type,
                      "identifier": {"value": account}, "supplement": {"value": mrn}}}


def group(tasks, request_type="CHRTY"):
    g = {"partOf": {"identifier": {"value": request_type}}}
    if tasks is not None:
        g["task"] = tasks
    return g


def worklist_df(spark, docs):
    rows = [(doc_id, body if isinstance(body, str) else json.dumps(body)) for doc_id, body in docs]
    return spark.createDataFrame(rows, "doc_id string, body string")


def test_worklist_shapes(spark):
    docs = worklist_df(spark, [
        ("d1", [group([]), group(None), group([task("R1"), task("R1")])]),
        ("d2", group(task("R2", acct_type="account-bd "))),
        ("d3", [group([task("R3", account="A" * 45)])]),
        ("d4", '[{"partOf": '),
        ("d5", group([task("R5", acct_type="Account-Account-BD"), task("R6", mrn=None)], "chrty")),
    ])
    batch = ingest_worklist(docs, CTX, first_id=10)
    rows = batch.tasks.orderBy("worklist_id").collect()
    assert [r.request_no for r in rows] == ["R1", "R1", "R2", "R5", "R6"]
    assert [r.worklist_id for r in rows] == [10, 11, 12, 13, 14]
    by_no = {r.request_no: r for r in rows}
    assert by_no["R2"].status_code == 3 and by_no["R2"].lock_flag == 1
    assert by_no["R2"].validation_msg == M.BAD_DEBT[0] and by_no["R2"].exception_msg == M.BAD_DEBT[1]
    assert by_no["R5"].account_type == "BD" and by_no["R5"].status_code == 3
    assert by_no["R6"].mrn is None and by_no["R6"].status_code == 1 and by_no["R6"].request_type == "chrty"
    assert by_no["R1"].user_name == "tester" and by_no["R1"].req_date == dt.date(2024, 1, 31)
    rejects = {r.doc_id: r.reason for r in batch.rejects.collect()}
    assert set(rejects) == {"d3", "d4"}


def test_only_one_json_value_is_a_document(spark):
    good = json.dumps(group(task("R1")))
    bodies = [good, f" {good}\n", f"{good} xyz", good + "}", f"{good} {good}", f"{good},{good}", f'{good}, "end-of-document"',
              f"{good},{good}]", f"{good}]", "", " "]
    batch = ingest_worklist(worklist_df(spark, [(f"d{i}", b) for i, b in enumerate(bodies)]), CTX)
    assert batch.tasks.count() == 2
    assert {r.doc_id for r in batch.rejects.collect()} == {f"d{i}" for i in range(2, len(bodies))}


def test_worklist_values_are_cut_and_typed(spark):
    docs = worklist_df(spark, [("d1", group([task(facility="F0021", mrn=1104)], "CHARITY"))])
    row = shred.shred_worklist(docs).first()
    assert row.facility_code == "F002" and row.mrn == "1104" and row.request_type == "CHARI"
    assert (row.group_pos, row.task_pos) == (0, 0)


def account(address=..., name=..., charges=..., payments=None, summary=..., dob="1980-02-03", **extra):
    patient = {"mrn": "M7", "dateOfBirth": dob, "identifier": [{"value": "Pat Example"}]}
    if name is ...:
        name = [{"given": ["Sam"], "family": "Example"}]
    if name is not None:
        patient["name"] = name
    if address is ...:
        address = [{"line": ["7 Main St", "Unit 2"], "city": "Town", "state": "ST", "postalCode": "00007"}]
    if address is not None:
        patient["address"] = address
    acct = {"accountNumber": "A1", "facilityCode": "F002", "meta": {"tag": [{"code": "CHRTY"}]}}
    if summary is ...:
        summary = {"charged": {"value": 100.0}, "paid": {"value": 60.0}, "contractualAdjustment": {"value": 15},
                   "patientSummary": {"paid": {"value": 10}}, "payerSummary": {"paid": {"value": 50}}}
    if summary is not None:
        acct["summary"] = summary
    if charges is ...:
        charges = [{"chargeDesc": "Visit", "chargeItemCode": "C1", "date": "2024-01-02", "glCode": "G1",
                    "service": {"supplement": {"value": 1}}, "amount": {"value": 100.0}}]
    if charges is not None:
        acct["charge"] = charges
    if payments is not None:
        acct["payment"] = payments
    acct.update(extra)
    return {"Patient": patient, "Account": acct}


def account_df(spark, docs):
    rows = []
    for i, (doc_id, body) in enumerate(docs):
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        rows.append((doc_id, dt.datetime(2024, 1, 1, 0, 0, i), 200 if text is not None else 500, text,
                     None if text is not None else "boom"))
    return spark.createDataFrame(rows, ACCOUNT_DOCS)


def charge(amount=100.0, units=1, date="2024-01-02"):
    return {"chargeDesc": "Visit", "chargeItemCode": "C1", "date": date, "glCode": "G1",
            "service": {"supplement": {"value": units}}, "amount": {"value": amount}}


def test_account_edge_cases(spark):
    two_addresses = [{"line": ["1 A St"], "city": "X", "state": "S", "postalCode": "1"}] * 2
    docs = account_df(spark, [
        ("a01", account()),
        ("a02", account(address=two_addresses)),
        ("a03", account(address=None)),
        ("a04", account(address=[{"line": ["1 A"], "city": "   ", "state": "S", "postalCode": "1"}])),
        ("a05", account(name=[{"given": ["Sam"]}])),
        ("a06", account(address=None, name=None)),
        ("a07", account(charges=None, payments=[{"type": "Payment", "date": "2024-01-09",
                                                  "paymentPlan": {"amount": {"value": 5}}}])),
        ("a08", account(address={"line": ["1 A"], "city": "C" * 25, "state": "S", "postalCode": "1"})),
        ("a09", account(charges=[charge(amount="1.005")])),
        ("a10", account(charges=[charge(amount=100000000)])),
        ("a11", account(address=None, charges=[charge(amount=100000000)])),
        ("a12", account(summary={"charged": {"value": 1}, "patientSummary": [{"paid": {"value": 1}}] * 2,
                                 "payerSummary": [{"paid": {"value": 2}}, {"paid": {"value": 3}}]})),
        ("a13", "{'Patient': {}}"),
        ("a14", None),
        ("a15", "   "),
        ("a01", account()),
        ("a16", account(charges=[charge(units=40000)])),
        ("a17", account(dob="1980-13-01")),
        ("a18", account(dob="1980-02-03T04:05:06")),
    ])
    batch = ingest_accounts(docs, CTX, first_id=100)
    reqs = {r.doc_id: r for r in batch.documents.collect()}
    rejects = {r.doc_id: r.reason for r in batch.rejects.collect()}
    assert set(rejects) == {"a02", "a10", "a13", "a16", "a17"}
    assert rejects["a02"] == "multiple_rows" and rejects["a13"] == "malformed_json"
    assert not set(rejects) & set(reqs)
    assert sorted(reqs) == ["a01", "a03", "a04", "a05", "a06", "a07", "a08", "a09", "a11", "a12", "a18"]
    ids = sorted(r.req_id for r in reqs.values())
    assert ids == list(range(100, 111))
    assert reqs["a01"].status_code == 1 and reqs["a01"].lock_flag == 0 and reqs["a01"].validation_msg is None
    assert reqs["a03"].validation_msg == f"{M.INCOMPLETE_ADDRESS[0]}; {M.NO_CHARGES[0]}"
    assert reqs["a03"].status_code == 3 and reqs["a03"].lock_flag == 1
    assert reqs["a04"].address_city is None and reqs["a04"].status_code == 3
    assert reqs["a05"].patient_name is None and reqs["a05"].status_code == 3
    assert reqs["a06"].validation_msg == "; ".join([M.INCOMPLETE_ADDRESS[0], M.MISSING_NAME[0], M.NO_CHARGES[0]])
    assert reqs["a06"].exception_msg == "; ".join([M.INCOMPLETE_ADDRESS[1], M.MISSING_NAME[1], M.NO_CHARGES[1]])
    assert (reqs["a07"].status_code, reqs["a07"].lock_flag) == (3, 0)
    assert reqs["a08"].address_city == "C" * 20
    assert reqs["a11"].status_code == 3
    assert reqs["a18"].dob == dt.date(1980, 2, 3)
    by_id = {r.req_id: r.doc_id for r in reqs.values()}
    charges = [(by_id[r.req_id], r.charge_amt) for r in batch.charges.collect()]
    assert ("a09", Decimal("1.01")) in charges
    assert all(doc not in ("a03", "a04", "a05", "a06", "a11") for doc, _ in charges)
    payments = [by_id[r.req_id] for r in batch.payments.collect()]
    assert payments == ["a07"]
    summaries = [by_id[r.req_id] for r in batch.summary.collect()]
    assert summaries.count("a12") == 4 and summaries.count("a01") == 1


def test_every_document_loads_or_is_rejected_once(spark, sf001):
    from reqflow.sources.tables import read_table
    docs = read_table(spark, sf001, "account_docs")
    batch = ingest_accounts(docs, CTX)
    answered = docs.where(F.col("body").isNotNull() & (F.rtrim("body") != "")).select("doc_id").distinct()
    kept = batch.documents.select("doc_id")
    rejected = batch.rejects.select("doc_id")
    assert kept.join(rejected, "doc_id").count() == 0
    assert kept.unionByName(rejected).exceptAll(answered).count() == 0
    assert answered.exceptAll(kept.unionByName(rejected)).count() == 0
    for child in (batch.summary, batch.charges, batch.payments, batch.adjustments):
        assert child.join(batch.requests, "req_id", "left_anti").count() == 0
    ids = batch.requests.select("req_id")
    assert ids.distinct().count() == ids.count() == kept.count()
    assert batch.requests.agg(F.min("req_id"), F.max("req_id")).first()[:] == (1, kept.count())


def test_ids_do_not_depend_on_partitioning(spark, sf001):
    from reqflow.sources.tables import read_table
    docs = read_table(spark, sf001, "worklist_docs")
    one = ingest_worklist(docs.coalesce(1), CTX).tasks
    many = ingest_worklist(docs.repartition(7), CTX).tasks
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_worklist_documents_of_any_size_load(spark):
    """One document above 128 MiB, made up of tasks with long notes, and the same document with short ones."""
    task = '{"focus": {"reference": "R1", "display": "F001", "identifier": {"value": "A1"}}, "note": "%s"}'
    sizes = spark.createDataFrame([("large", 1_000_000), ("small", 1)], "doc_id string, size int")
    note = F.format_string(task.replace('"%s"', '"%%s"').replace("%%", "%"), F.repeat(F.lit("x"), F.col("size")))
    body = F.concat(F.lit('[{"partOf": {"identifier": {"value": "CHRTY"}}, "task": ['),
                    F.array_join(F.array_repeat(note, 140), ","), F.lit("]}]"))
    docs = shred.worklist_documents(sizes.select("doc_id", body.alias("body")))
    got = {r["doc_id"]: r for r in docs.select("doc_id", "reject_reason", F.size("tasks").alias("n"),
                                               F.col("tasks")[139].alias("last")).collect()}
    assert got["large"]["reject_reason"] is None and got["large"]["n"] == 140
    assert got["large"]["last"] == got["small"]["last"] and got["small"]["last"]["request_type"] == "CHRTY"


def test_account_documents_of_any_size_load(spark):
    """One document above 128 MiB, made up of charges with long notes, and the same document with short ones."""
    line = json.dumps(charge(amount="@", units=2)).replace('"@"', "1.50")[:-1] + ', "note": "'
    whole = json.dumps(account(charges="@", payments=[], adjustment={"type": "A", "amount": {"value": 2}}))
    start, end = whole.split('"@"')
    sizes = spark.createDataFrame([("large", 1_000_000), ("small", 1)], "doc_id string, size int")
    lines = F.array_join(F.array_repeat(F.concat(F.lit(line), F.repeat(F.lit("x"), F.col("size")), F.lit('"}')), 140), ",")
    docs = sizes.select("doc_id", F.concat(F.lit(start + "["), lines, F.lit("]" + end)).alias("body"))
    read = shred.account_documents(shred.parsed_documents(docs)).select("*", F.size("charges").alias("n")).drop("doc_id").collect()
    assert read[0] == read[1] and read[0]["n"] == 140 and read[0]["reject_reason"] is None
    assert read[0]["charges"][139]["charge_amt"] == Decimal("1.50") and read[0]["n_adjustments"] == 1


def test_account_bodies_that_are_not_one_json_value_are_rejected(spark):
    good = json.dumps(account())
    bodies = {"plain": good, "scalars": '{"Patient": 5, "Account": 7}', "array": "[1]", "null": "null", "lone": '{"Account": {"charge": {"a": 1}}}',
              "two": f"{good},{good}]", "bracket": f"{good}]", "cut": good[:-1], "text": f"{good} x",
              "twice": '{"Account": {"summary": {"paid": 1, "paid": 2}}, "Patient": {"mrn": 1}}', "lone twice": '{"Patient": {"a": 1, "a": 2}, "Account": {"charge": {}}}'}
    parsed = shred.parsed_documents(spark.createDataFrame(list(bodies.items()), "doc_id string, body string"))
    got = {r["doc_id"]: tuple(r)[1:] for r in parsed.select("doc_id", F.col("v").isNotNull(), F.size("charge")).collect()}
    assert {k for k, (valid, _) in got.items() if valid} == {"plain", "scalars", "array", "null", "lone"}
    assert got["lone"][1] == 1 and got["scalars"][1] == 0


def test_worklist_bodies_that_are_not_one_json_value_are_rejected(spark):
    task = '{"task": {"focus": {"reference": "R1"}}}'
    bodies = {"plain": task, "spaced": f"\n {task} \n", "text after": task + " xyz", "brace after": task + "}",
              "two": task + task, "comma": f"{task},{task}", "quotes": task.replace('"', "'"), "cut": task[:-2],
              "empty": "", "mixed": f"[7, {task}]", "null": "null", "number": "7", "twice": '{"task": {"focus": 1, "focus": 2}}'}
    docs = spark.createDataFrame(list(bodies.items()), "doc_id string, body string")
    got = {r["doc_id"]: (r["reject_reason"], r["n"]) for r in
           shred.worklist_documents(docs).select("doc_id", "reject_reason", F.size("tasks").alias("n")).collect()}
    assert {k for k, (reason, _) in got.items() if reason is None} == {"plain", "spaced", "mixed", "null", "number"}
    assert got["plain"][1] == got["spaced"][1] == got["mixed"][1] == 1 and got["null"][1] == got["number"][1] == 0


def test_selecting_documents_does_not_read_their_bodies_again(spark, sf001):
    for job in (accounts.gate_details, accounts.multi_row_documents):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
        assert filters and not [f for f in filters if "from_json" in f or "try_variant_get" in f]


def test_accounts_are_parsed_once(spark, monkeypatch):
    # Invented documents without patients or ledgers.
    docs = spark.createDataFrame([(f"d{i:03d}", "{}") for i in range(200)], "doc_id string, body string").repartition(4)
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        read.add(1)
        return body

    parse = ingest.parsed_documents
    monkeypatch.setattr(ingest, "parsed_documents", lambda d: parse(d.withColumn("body", counted("body"))))
    assert ingest.ingest_accounts(docs, CTX).requests.count() == 200
    assert read.value == 200
