"""Jobs over landed account documents: shredding, gating, rejects and ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqflow.context import DEFAULT_CONTEXT as CTX
from reqflow.functions import elements, json_fragment, where_once
from reqflow.jobs.common import seeded_store
from reqflow.jobs.worklist import WORKLIST_REJECTS_SQL
from reqflow import messages as M
from reqflow.context import DEFAULT_CONTEXT
from reqflow.jobs.json_sql import (
    ACCOUNT_DOCUMENTS, any_element, bad_amount, bad_date, count_elements, element, header_columns, iso_date,
    ledger_sql, money, nonblank, positions, scalar, short_int,
)
from reqflow.operators import rules, shred
from reqflow.plans import ingest
from reqflow.schemas import REJECTS, REQUEST_COLUMNS, REQUESTS
from reqflow.sources.tables import read_table


def _parsed_accounts(spark: SparkSession, folder: str, *ledgers: str) -> DataFrame:
    """Distinct account documents whose body is valid JSON, parsed (``doc_id``, ``v`` and the named ledgers)."""
    parsed = shred.parsed_documents(ingest.answers(read_table(spark, folder, "account_docs")))
    return where_once(parsed.select("doc_id", "v", *ledgers), F.col("v").isNotNull())


SHRED_JSON_SQL = f"""
WITH {ACCOUNT_DOCUMENTS},
a AS (SELECT doc_id, json_extract(j, '$.Patient.address') AS a FROM d),
u AS (SELECT doc_id, a, unnest({positions('a', outer=True)}) AS pos FROM a),
x AS (SELECT doc_id, pos, CASE WHEN pos IS NOT NULL THEN {element('a', 'pos')} END AS el FROM u)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, {scalar('el', '$.line[0]')} AS line1, {scalar('el', '$.line[1]')} AS line2,
  {scalar('el', '$.city')} AS city, {scalar('el', '$.state')} AS state,
  {scalar('el', '$.postalCode')} AS postal_code
FROM x
"""


def shred_json(spark: SparkSession, folder: str) -> DataFrame:
    """Patient addresses of every account document, one row per element, kept outer."""
    rows = shred.shred_addresses(_parsed_accounts(spark, folder))
    return rows.select("doc_id", F.col("pos").cast("int").alias("pos"), "line1", "line2", "city", "state",
                       "postal_code")


SHRED_ACCOUNT_SQL = f"""
WITH {ACCOUNT_DOCUMENTS},
a AS (SELECT doc_id, j, json_extract(j, '$.Patient.address') AS a FROM d),
u AS (SELECT doc_id, j, a, unnest({positions('a', outer=True)}) AS pos FROM a),
x AS (SELECT doc_id, j, pos, CASE WHEN pos IS NOT NULL THEN {element('a', 'pos')} END AS el FROM u)
SELECT doc_id, CAST(pos AS INTEGER) AS addr_pos,
  {header_columns('j', 'el')}
FROM x
"""


def shred_account(spark: SparkSession, folder: str) -> DataFrame:
    """Request header rows of every account document."""
    return shred.shred_account(_parsed_accounts(spark, folder))


SHRED_SUMMARY_SQL = f"""
WITH {ACCOUNT_DOCUMENTS},
s0 AS (SELECT doc_id, json_extract(j, '$.Account.summary') AS sn FROM d),
s1 AS (SELECT doc_id, sn, unnest({positions('sn')}) AS si FROM s0),
s AS (SELECT doc_id, {element('sn', 'si')} AS s FROM s1),
p0 AS (SELECT doc_id, s, json_extract(s, '$.patientSummary') AS pn, json_extract(s, '$.payerSummary') AS qn FROM s),
p1 AS (SELECT doc_id, s, pn, qn, unnest({positions('pn', outer=True)}) AS pi FROM p0),
p2 AS (SELECT doc_id, s, qn, CASE WHEN pi IS NOT NULL THEN {element('pn', 'pi')} END AS p FROM p1),
q1 AS (SELECT doc_id, s, p, qn, unnest({positions('qn', outer=True)}) AS qi FROM p2),
q2 AS (SELECT doc_id, s, p, CASE WHEN qi IS NOT NULL THEN {element('qn', 'qi')} END AS q FROM q1)
SELECT doc_id, {money(scalar('s', '$.charged.value'))} AS charge_amt, {money(scalar('s', '$.paid.value'))} AS paid_amt,
  {money(scalar('s', '$.contractualAdjustment.value'))} AS adjustment_amt,
  {money(scalar('p', '$.paid.value'))} AS patient_paid_amt, {money(scalar('q', '$.paid.value'))} AS payer_paid_amt
FROM q2
"""


def _exploded(df: DataFrame, column, fields: list[str]) -> DataFrame:
    rows = df.select("doc_id", F.explode(column).alias("_r"))
    return rows.select("doc_id", *[F.col("_r")[f].alias(f) for f in fields])


def shred_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The five account totals of each document's summary, as read."""
    return _exploded(_parsed_accounts(spark, folder), shred.summary_rows(F.col("v")), shred.SUMMARY_FIELDS)


SHRED_CHARGES_SQL = ledger_sql("$.Account.charge", [
    ("charge_desc", f"left({scalar('el', '$.chargeDesc')}, 2000)"),
    ("posted_date", iso_date(scalar("el", "$.date"))),
    ("charge_code", f"left({scalar('el', '$.chargeItemCode')}, 20)"),
    ("gl_code", f"left({scalar('el', '$.glCode')}, 20)"),
    ("units", short_int(scalar("el", "$.service.supplement.value"))),
    ("charge_amt", money(scalar("el", "$.amount.value"))),
])


def shred_charges(spark: SparkSession, folder: str) -> DataFrame:
    """One row per charge line of each account document."""
    return _exploded(_parsed_accounts(spark, folder, "charge"), shred.charge_rows(F.col("charge")), shred.CHARGE_FIELDS)


SHRED_PAYMENTS_SQL = ledger_sql("$.Account.payment", [
    ("payment_desc", f"left({scalar('el', '$.type')}, 2000)"),
    ("posted_date", iso_date(scalar("el", "$.date"))),
    ("remittance_code", f"left({scalar('el', '$.remittanceCode')}, 20)"),
    ("payment_type", f"left({scalar('el', '$.paymentMode.type')}, 10)"),
    ("payer_plan_name", f"left({scalar('el', '$.payerPlan.display')}, 2000)"),
    ("payment_amt", money(scalar("el", "$.paymentPlan.amount.value"))),
])


def shred_payments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per payment line of each account document."""
    return _exploded(_parsed_accounts(spark, folder, "payment"), shred.payment_rows(F.col("payment")), shred.PAYMENT_FIELDS)


SHRED_ADJUSTMENTS_SQL = ledger_sql("$.Account.adjustment", [
    ("adjustment_desc", f"left({scalar('el', '$.type')}, 2000)"),
    ("posted_date", iso_date(scalar("el", "$.date"))),
    ("payer_plan_name", f"left({scalar('el', '$.payerPlan.display')}, 2000)"),
    ("adjustment_amt", money(scalar("el", "$.amount.value"))),
])


def shred_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """One row per adjustment line of each account document."""
    return _exploded(_parsed_accounts(spark, folder, "adjustment"), shred.adjustment_rows(F.col("adjustment")),
                     shred.ADJUSTMENT_FIELDS)


MULTI_ROW_DOCUMENTS_SQL = f"""
WITH {ACCOUNT_DOCUMENTS},
a AS (SELECT doc_id, json_extract(j, '$.Patient.address') AS a FROM d)
SELECT doc_id, CAST(json_array_length(a) AS BIGINT) AS header_rows FROM a
WHERE json_type(a) = 'ARRAY' AND json_array_length(a) > 1
"""


def multi_row_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Account documents that would give more than one request header."""
    docs = _parsed_accounts(spark, folder)
    n = F.size(elements(json_fragment(F.col("v"), "$.Patient.address")))
    return where_once(docs.select("doc_id", n.cast("long").alias("header_rows")), F.col("header_rows") > 1)


def _bad_summary(s: str) -> str:
    """A summary element with an amount that is neither blank nor a valid decimal(10,2)."""
    own = " OR ".join(bad_amount(scalar(s, p)) for p in ("$.charged.value", "$.paid.value",
                                                          "$.contractualAdjustment.value"))
    parts = " OR ".join(any_element(f"json_extract({s}, '$.{part}')", lambda x: bad_amount(scalar(x, "$.paid.value")))
                        for part in ("patientSummary", "payerSummary"))
    return f"{own} OR {parts}"


def _bad_charge(e: str) -> str:
    units = scalar(e, "$.service.supplement.value")
    return (f"{bad_date(scalar(e, '$.date'))} OR {bad_amount(scalar(e, '$.amount.value'))} "
            f"OR ({nonblank(units)} AND {short_int(units)} IS NULL)")


def _bad_payment(e: str) -> str:
    return f"{bad_date(scalar(e, '$.date'))} OR {bad_amount(scalar(e, '$.paymentPlan.amount.value'))}"


def _bad_adjustment(e: str) -> str:
    return f"{bad_date(scalar(e, '$.date'))} OR {bad_amount(scalar(e, '$.amount.value'))}"


# The first address element: the array's first item, or the object itself.
_FIRST_ADDRESS = "(CASE WHEN json_type(a) = 'ARRAY' THEN json_extract(a, '$[0]') WHEN json_type(a) = 'OBJECT' THEN a END)"

_any_bad_summary = any_element("json_extract(j, '$.Account.summary')", _bad_summary)
_any_bad_charge = any_element("json_extract(j, '$.Account.charge')", _bad_charge)
_any_bad_payment = any_element("json_extract(j, '$.Account.payment')", _bad_payment)
_any_bad_adjustment = any_element("json_extract(j, '$.Account.adjustment')", _bad_adjustment)

# Per account document: the header of its first address, the header reject
# test, the gate of the address and name rules and the ledger checks.
_STAGED_SQL = f"""
WITH {ACCOUNT_DOCUMENTS},
a AS (SELECT doc_id, j, json_extract(j, '$.Patient.address') AS a FROM d),
h AS (SELECT doc_id, j, {count_elements('a')} AS n_addr,
        {scalar('j', '$.Patient.dateOfBirth')} AS dob_text,
        {header_columns('j', _FIRST_ADDRESS)}
      FROM a),
g AS (SELECT *,
        n_addr > 1 OR coalesce(length(request_type) > 5, false) OR coalesce(length(patient_name) > 100, false)
          OR {bad_date('dob_text')} AS header_reject FROM h),
k AS (SELECT *, NOT header_reject AND address_line1 IS NOT NULL AND address_city IS NOT NULL
        AND address_state IS NOT NULL AND zip_code IS NOT NULL AND patient_name IS NOT NULL AS gated,
        {count_elements("json_extract(j, '$.Account.charge')")} AS n_charges,
        {count_elements("json_extract(j, '$.Account.payment')")} AS n_payments,
        {count_elements("json_extract(j, '$.Account.adjustment')")} AS n_adjustments FROM g),
c AS (SELECT *,
        gated AND {_any_bad_summary} AS bad_summary,
        gated AND {_any_bad_charge} AS bad_charge,
        gated AND {_any_bad_payment} AS bad_payment,
        gated AND {_any_bad_adjustment} AS bad_adjustment
      FROM k),
b AS (SELECT *, bad_summary OR bad_charge OR bad_payment OR bad_adjustment AS ledger_reject FROM c)
"""

GATE_DETAILS_SQL = _STAGED_SQL + """
SELECT doc_id, CAST(n_charges AS INTEGER) AS charges, CAST(n_payments AS INTEGER) AS payments,
       CAST(n_adjustments AS INTEGER) AS adjustments
FROM b WHERE gated
"""

_ADDRESS_MISSING = "(address_line1 IS NULL OR address_city IS NULL OR address_state IS NULL OR zip_code IS NULL)"
_R2 = _ADDRESS_MISSING
_R4 = "NOT (gated AND n_charges > 0)"


def _rules_sql(msg: int) -> str:
    """validation_msg (0) or exception_msg (1) after the address, name and charges rules."""
    address, name, charges = M.INCOMPLETE_ADDRESS[msg], M.MISSING_NAME[msg], M.NO_CHARGES[msg]
    first = f"CASE WHEN {_R2} THEN '{address}' END"
    second = f"CASE WHEN patient_name IS NULL THEN coalesce(({first}) || '; ', '') || '{name}' ELSE ({first}) END"
    return f"CASE WHEN {_R4} THEN coalesce(({second}) || '; ', '') || '{charges}' ELSE ({second}) END"


def ingest_accounts_sql(first_id: str) -> str:
    """Reference SQL of the account ingest with ids from the SQL expression ``first_id``."""
    return _STAGED_SQL + f"""
SELECT CAST(row_number() OVER (ORDER BY doc_id) - 1 + ({first_id}) AS BIGINT) AS req_id,
  DATE '{DEFAULT_CONTEXT.run_date.isoformat()}' AS req_date, account_number, facility_code, request_type,
  patient_name, mrn, dob, guarantor_name, address_line1, address_line2, address_city, address_state, zip_code,
  CAST(CASE WHEN {_R2} OR patient_name IS NULL OR {_R4} THEN 3 ELSE 1 END AS SMALLINT) AS status_code,
  CAST(0 AS SMALLINT) AS stage_code,
  CAST(CASE WHEN {_R2} OR patient_name IS NULL THEN 1 ELSE 0 END AS SMALLINT) AS lock_flag,
  {_rules_sql(0)} AS validation_msg,
  '{DEFAULT_CONTEXT.host}' AS user_name,
  {_rules_sql(1)} AS exception_msg
FROM b WHERE NOT header_reject AND NOT ledger_reject
"""


INGEST_ACCOUNTS_SQL = ingest_accounts_sql(str(DEFAULT_CONTEXT.first_id))

DISMISS_WITHOUT_CHARGES_SQL = _STAGED_SQL + f"""
SELECT doc_id,
  CAST(CASE WHEN {_R2} OR patient_name IS NULL OR {_R4} THEN 3 ELSE 1 END AS SMALLINT) AS status_code,
  CAST(CASE WHEN {_R2} OR patient_name IS NULL THEN 1 ELSE 0 END AS SMALLINT) AS lock_flag,
  {_rules_sql(0)} AS validation_msg,
  {_rules_sql(1)} AS exception_msg
FROM b WHERE NOT header_reject AND NOT ledger_reject
"""


SPLIT_REJECTS_SQL = _STAGED_SQL.replace(
    "WITH \n", "WITH answered AS (SELECT DISTINCT doc_id, body FROM account_docs "
    "WHERE body IS NOT NULL AND rtrim(body) <> ''),\n", 1) + f""",
account_rejects AS (
  SELECT doc_id, 'account' AS source,
    CASE WHEN n_addr > 1 THEN 'multiple_rows'
         WHEN coalesce(length(request_type) > 5, false) THEN 'request_type_too_long'
         WHEN coalesce(length(patient_name) > 100, false) THEN 'patient_name_too_long'
         WHEN header_reject THEN 'invalid_dob'
         WHEN bad_summary THEN 'invalid_summary_amount'
         WHEN bad_charge THEN 'invalid_charge'
         WHEN bad_payment THEN 'invalid_payment'
         ELSE 'invalid_adjustment' END AS reason
  FROM b WHERE header_reject OR ledger_reject
  UNION ALL
  SELECT doc_id, 'account', 'malformed_json' FROM answered WHERE NOT json_valid(body))
SELECT * FROM ({WORKLIST_REJECTS_SQL}) UNION ALL SELECT * FROM account_rejects
"""


def gate_details(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose request survives the address and name rules, with their ledger sizes."""
    staged = shred.account_documents(_parsed_accounts(spark, folder, *shred.LEDGERS))
    sizes = staged.select("doc_id", F.col("n_charges").alias("charges"), F.col("n_payments").alias("payments"),
                          F.col("n_adjustments").alias("adjustments"), "gated")
    return where_once(sizes, F.col("gated")).drop("gated")


def split_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of both sources that are rejected whole, with the reason."""
    worklists = ingest.worklist_documents_rejects(read_table(spark, folder, "worklist_docs"))
    accounts = ingest.account_documents_rejects(read_table(spark, folder, "account_docs"))
    return worklists.unionByName(accounts).select(*REJECTS.fieldNames())


DISMISS_INCOMPLETE_ADDRESS_SQL = """
SELECT req_id,
  CAST(CASE WHEN address_line1 IS NULL OR address_city IS NULL OR address_state IS NULL OR zip_code IS NULL
            THEN 3 ELSE status_code END AS SMALLINT) AS status_code,
  CAST(CASE WHEN address_line1 IS NULL OR address_city IS NULL OR address_state IS NULL OR zip_code IS NULL
            THEN 1 ELSE lock_flag END AS SMALLINT) AS lock_flag,
  CASE WHEN address_line1 IS NULL OR address_city IS NULL OR address_state IS NULL OR zip_code IS NULL
       THEN 'Unable to process. Incomplete address fields' ELSE validation_msg END AS validation_msg,
  CASE WHEN address_line1 IS NULL OR address_city IS NULL OR address_state IS NULL OR zip_code IS NULL
       THEN 'Business rule - Dismissed request - incomplete address fields' ELSE exception_msg END AS exception_msg
FROM request_store
"""


def dismiss_incomplete_address(spark: SparkSession, folder: str) -> DataFrame:
    """The address rule applied to the request store as a batch of new headers."""
    r = rules.dismiss_incomplete_address(read_table(spark, folder, "request_store"))
    return r.select("req_id", "status_code", "lock_flag", "validation_msg", "exception_msg")


DISMISS_MISSING_NAME_SQL = """
SELECT req_id,
  CAST(CASE WHEN patient_name IS NULL THEN 3 ELSE status_code END AS SMALLINT) AS status_code,
  CAST(CASE WHEN patient_name IS NULL THEN 1 ELSE lock_flag END AS SMALLINT) AS lock_flag,
  CASE WHEN patient_name IS NULL
       THEN coalesce(validation_msg || '; ', '') || 'Patient Name is missing.' ELSE validation_msg END
       AS validation_msg,
  CASE WHEN patient_name IS NULL
       THEN coalesce(exception_msg || '; ', '') || 'Business rule - Dismissed request - Patient Name is missing'
       ELSE exception_msg END AS exception_msg
FROM request_store
"""


def dismiss_missing_name(spark: SparkSession, folder: str) -> DataFrame:
    """The name rule applied to the request store as headers past the address rule."""
    r = rules.dismiss_missing_name(read_table(spark, folder, "request_store"))
    return r.select("req_id", "status_code", "lock_flag", "validation_msg", "exception_msg")


def dismiss_without_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Requests ingestion builds, after all three rules, keyed by document."""
    batch = ingest.ingest_accounts(read_table(spark, folder, "account_docs"), CTX)
    return batch.documents.select("doc_id", "status_code", "lock_flag", "validation_msg", "exception_msg")


FAILED_CHECKOUTS_SQL = """
SELECT DISTINCT doc_id, received_at, http_status, error FROM account_docs WHERE body IS NULL
"""


def failed_checkouts(spark: SparkSession, folder: str) -> DataFrame:
    """Checkout calls that failed, once per doc_id, for a retry."""
    docs = read_table(spark, folder, "account_docs")
    return docs.where(F.col("body").isNull()).select("doc_id", "received_at", "http_status", "error") \
               .dropDuplicates(["doc_id"])


def ingest_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest landed account documents into a new request store; returns the requests."""
    store = seeded_store(spark, "ingest-accounts", folder)
    batch = ingest.ingest_accounts(read_table(spark, folder, "account_docs"), CTX)
    store.commit("accounts-" + CTX.run_date.isoformat(), appends={
        "request_store": batch.requests, "summary": batch.summary, "charges": batch.charges,
        "payments": batch.payments, "adjustments": batch.adjustments, "rejects": batch.rejects,
        "account_doc_ids": batch.doc_ids,
    })
    return store.read("request_store", REQUESTS).select(*REQUEST_COLUMNS)
