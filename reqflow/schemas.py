"""Declared schemas of the stored tables.

Widths of the source database's ``varchar(n)`` columns are kept in field
metadata under ``max_length``; the shredders cut values to them where the
source cut silently, and the reject checks use them where it raised.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _s(name: str, width: int | None = None, nullable: bool = True) -> T.StructField:
    meta = {"max_length": width} if width else {}
    return T.StructField(name, T.StringType(), nullable, meta)


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


SHORT = T.ShortType()
LONG = T.LongType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 2)

WORKLIST = T.StructType([
    _f("worklist_id", LONG, False),
    _f("req_date", DATE),
    _s("request_type", 5),
    _s("request_no", 40),
    _s("facility_code", 4),
    _s("mrn", 40),
    _s("account_no", 40),
    _s("account_type", 10),
    _f("status_code", SHORT),
    _f("stage_code", SHORT),
    _f("lock_flag", SHORT),
    _s("validation_msg"),
    _s("user_name", 40),
    _s("exception_msg"),
])

REQUESTS = T.StructType([
    _f("req_id", LONG, False),
    _f("req_date", DATE),
    _s("account_number", 40),
    _s("facility_code", 4),
    _s("request_type", 5),
    _s("patient_name", 100),
    _s("mrn", 40),
    _f("dob", DATE),
    _s("guarantor_name", 100),
    _s("address_line1", 100),
    _s("address_line2", 100),
    _s("address_city", 20),
    _s("address_state", 20),
    _s("zip_code", 20),
    _f("status_code", SHORT),
    _f("stage_code", SHORT),
    _f("lock_flag", SHORT),
    _s("validation_msg"),
    _s("user_name", 40),
    _s("exception_msg"),
])

FACILITY_MAP = T.StructType([
    _f("map_id", LONG, False),
    _s("facility_code", 4, False),
    _s("hospital_name", 120, False),
    _s("application_name", 60),
    _f("num_of_pages", T.IntegerType()),
])

EXCEPTION_LIST = T.StructType([
    _f("exception_id", LONG, False),
    _s("facility_code", 4, False),
    _s("facility_name", 100),
    _s("request_type"),
])

TEMPLATE_FILES = T.StructType([
    _s("path", nullable=False),
    _f("modification_time", T.TimestampType()),
    _f("length", LONG),
])

WORKLIST_DOCS = T.StructType([
    _s("doc_id", nullable=False),
    _s("request_type"),
    _f("fetched_at", T.TimestampType()),
    _f("landed_at", T.TimestampType()),
    _s("body"),
])

ACCOUNT_DOCS = T.StructType([
    _s("doc_id", nullable=False),
    _f("received_at", T.TimestampType()),
    _f("http_status", T.IntegerType()),
    _s("body"),
    _s("error"),
])

# Calls of the two services with their replies.
WORKLIST_CALLS = T.StructType([
    _f("call_id", LONG, False),
    _s("request_type"),
    _f("called_at", T.TimestampType()),
    _f("http_status", T.IntegerType()),
    _s("doc_id"),
    _s("error"),
])

CHECKOUT_CALLS = T.StructType([
    _s("doc_id", nullable=False),
    _f("worklist_id", LONG),
])

CHECKOUT_ANSWERS = T.StructType([
    _f("worklist_id", LONG, False),
    _f("received_at", T.TimestampType()),
    _f("http_status", T.IntegerType()),
    _s("body"),
    _s("error"),
])

STEP_FAILURES = T.StructType([
    _f("req_id", LONG),
    _s("failed_step"),
    _s("error"),
    _f("logged_at", T.TimestampType()),
])

CODE_UPDATES = T.StructType([
    _f("req_id", LONG),
    _s("field"),
    _f("new_value", SHORT),
    _f("sent_at", T.TimestampType()),
    _s("sender"),
])

SUMMARY = T.StructType([
    _f("req_id", LONG, False),
    _f("charge_amt", MONEY),
    _f("paid_amt", MONEY),
    _f("adjustment_amt", MONEY),
    _f("patient_paid_amt", MONEY),
    _f("payer_paid_amt", MONEY),
])

CHARGES = T.StructType([
    _f("req_id", LONG, False),
    _s("charge_desc", 2000),
    _f("posted_date", DATE),
    _s("charge_code", 20),
    _s("gl_code", 20),
    _f("units", SHORT),
    _f("charge_amt", MONEY),
])

PAYMENTS = T.StructType([
    _f("req_id", LONG, False),
    _s("payment_desc", 2000),
    _f("posted_date", DATE),
    _s("remittance_code", 20),
    _s("payment_type", 10),
    _s("payer_plan_name", 2000),
    _f("payment_amt", MONEY),
])

ADJUSTMENTS = T.StructType([
    _f("req_id", LONG, False),
    _s("adjustment_desc", 2000),
    _f("posted_date", DATE),
    _s("payer_plan_name", 2000),
    _f("adjustment_amt", MONEY),
])

REJECTS = T.StructType([
    _s("doc_id", nullable=False),
    _s("source"),
    _s("reason"),
])

TABLES = {
    "task_store": WORKLIST,
    "request_store": REQUESTS,
    "facility_map": FACILITY_MAP,
    "exception_list": EXCEPTION_LIST,
    "template_files": TEMPLATE_FILES,
    "worklist_docs": WORKLIST_DOCS,
    "account_docs": ACCOUNT_DOCS,
    "worklist_calls": WORKLIST_CALLS,
    "checkout_calls": CHECKOUT_CALLS,
    "checkout_answers": CHECKOUT_ANSWERS,
    "step_failures": STEP_FAILURES,
    "code_updates": CODE_UPDATES,
    "summary": SUMMARY,
    "charges": CHARGES,
    "payments": PAYMENTS,
    "adjustments": ADJUSTMENTS,
    "rejects": REJECTS,
}

WORKLIST_COLUMNS = WORKLIST.fieldNames()
REQUEST_COLUMNS = REQUESTS.fieldNames()


def width(schema: T.StructType, column: str) -> int | None:
    return schema[column].metadata.get("max_length")
