"""Jobs over the worklist: shredding, triage, lookups and the status feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqflow.context import DEFAULT_CONTEXT as CTX
from reqflow.functions import append_message, blank_to_null, format_date, full_name, index_file_name
from reqflow.jobs.common import load, seeded_store
from reqflow.jobs.json_sql import element, positions, scalar
from reqflow.operators import checks, lookups, rules, shred
from reqflow.operators.ids import assign_ids as rank_ids
from reqflow.plans.ingest import ingest_worklist as ingest_worklist_plan
from reqflow.schemas import WORKLIST, WORKLIST_COLUMNS
from reqflow.session import work_folder
from reqflow.sources.tables import read_table, read_written_table, write_table as write_parquet_table

_KEY = "upper(rtrim({}))"

PENDING_WORKLIST_SQL = """
SELECT worklist_id, req_date, request_type, request_no, facility_code, mrn, account_no, account_type,
       status_code, lock_flag, validation_msg
FROM task_store WHERE status_code = 1 AND lock_flag = 0
"""


def pending_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks waiting for checkout, without taking a lock."""
    return lookups.pending_worklist(read_table(spark, folder, "task_store"))


FLAGGED_WORKLIST_SQL = f"""
SELECT * FROM task_store
WHERE upper(rtrim(request_type)) IN ({', '.join(repr(t) for t in CTX.exception_types)})
  AND validation_msg IS NOT NULL
"""


def flagged_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks of the configured request types that carry a validation message."""
    return lookups.flagged_worklist(read_table(spark, folder, "task_store"), CTX.exception_types)


DISTINCT_REQUEST_TYPES_SQL = "SELECT DISTINCT upper(rtrim(request_type)) AS request_type FROM task_store"


def distinct_request_types(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct request types of the worklist."""
    return lookups.distinct_request_types(read_table(spark, folder, "task_store"))


EXPLODE_EXCEPTION_TYPES_SQL = """
SELECT exception_id, facility_code, token, trim(token) AS request_type
FROM exception_list, unnest(string_split(request_type, ',')) AS s(token)
WHERE request_type IS NOT NULL
"""


def explode_exception_types(spark: SparkSession, folder: str) -> DataFrame:
    """One row per comma-separated piece of each exception list."""
    return shred.explode_exception_types(read_table(spark, folder, "exception_list"))


MATCH_EXCEPTIONS_SQL = """
SELECT t.* FROM task_store t
WHERE EXISTS (
  SELECT 1 FROM exception_list e, unnest(string_split(e.request_type, ',')) AS s(token)
  WHERE upper(rtrim(e.facility_code)) = upper(rtrim(t.facility_code))
    AND upper(rtrim(trim(s.token))) = upper(rtrim(t.request_type)))
"""


def match_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks whose facility lists their request type as an exception."""
    tasks, exceptions = load(spark, folder, "task_store", "exception_list")
    return lookups.match_exceptions(tasks, exceptions)


JOIN_EXCEPTION_FACILITIES_SQL = """
SELECT t.*, e.exception_id, e.facility_code AS ex_facility_code, e.facility_name,
       e.request_type AS exception_types
FROM task_store t JOIN exception_list e ON upper(rtrim(t.facility_code)) = upper(rtrim(e.facility_code))
"""


def join_exception_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks paired with their facility's exception entry."""
    tasks, exceptions = load(spark, folder, "task_store", "exception_list")
    return lookups.join_exception_facilities(tasks, exceptions)


_UNMATCHED_WHERE = """
t.status_code <> 1 AND NOT EXISTS (
  SELECT 1 FROM request_store r
  WHERE upper(rtrim(r.facility_code)) = upper(rtrim(t.facility_code))
    AND upper(rtrim(r.account_number)) = upper(rtrim(t.account_no))
    AND upper(rtrim(r.mrn)) = upper(rtrim(t.mrn))
    AND r.req_date = t.req_date)
"""

UNMATCHED_WORKLIST_SQL = f"""
SELECT worklist_id, facility_code, request_type, account_no, user_name, status_code, validation_msg
FROM task_store t WHERE {_UNMATCHED_WHERE}
"""


def unmatched_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Finished tasks with no request on facility, account, MRN and date."""
    tasks, requests = load(spark, folder, "task_store", "request_store")
    return lookups.unmatched_worklist(tasks, requests).select(
        "worklist_id", "facility_code", "request_type", "account_no", "user_name", "status_code", "validation_msg")


STATUS_FEED_SQL = f"""
SELECT facility_code, request_type, account_number, user_name, status_code, validation_msg AS notes
FROM request_store WHERE status_code <> 1
UNION ALL
SELECT facility_code, request_type, account_no AS account_number, user_name, status_code,
       validation_msg AS notes
FROM task_store t WHERE {_UNMATCHED_WHERE}
"""


def status_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Finished or dismissed requests plus finished tasks that no request matches."""
    requests, tasks = load(spark, folder, "request_store", "task_store")
    return lookups.status_feed(requests, tasks)


FACILITY_PROGRESS_SQL = """
WITH t AS (
  SELECT t.status_code, upper(rtrim(t.facility_code)) AS facility_code, CAST(date_trunc('month', t.req_date) AS DATE) AS month,
    (SELECT max(CASE WHEN r.status_code = 4 THEN 2 ELSE 1 END) FROM request_store r
     WHERE upper(rtrim(r.facility_code)) = upper(rtrim(t.facility_code)) AND upper(rtrim(r.mrn)) = upper(rtrim(t.mrn))
       AND upper(rtrim(r.account_number)) = upper(rtrim(t.account_no)) AND r.req_date = t.req_date) AS found
  FROM task_store t)
SELECT facility_code, month, count(*) AS tasks, count(*) FILTER (WHERE status_code = 1) AS pending,
  count(*) FILTER (WHERE status_code = 3) AS dismissed, count(found) AS requested,
  count(*) FILTER (WHERE found = 2) AS completed
FROM t GROUP BY ALL
"""


def facility_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far the worklist tasks of each facility and month have come."""
    tasks, requests = load(spark, folder, "task_store", "request_store")
    return lookups.facility_progress(tasks, requests)


CHECKOUT_PAYLOADS_SQL = f"""
SELECT worklist_id, facility_code,
       json_object('focus', json_object('type', 'Account', 'display', request_type,
                                        'identifier', json_object('type', 'AccountNumber', 'value', account_no)),
                   'performer', json_object('type', 'user', 'code', '{CTX.performer_code}'))::VARCHAR AS body
FROM task_store WHERE status_code = 1 AND lock_flag = 0
"""


def checkout_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """The checkout request body of every pending task."""
    pending = lookups.pending_worklist(read_table(spark, folder, "task_store"))
    return lookups.checkout_payloads(pending, CTX.performer_code)


DISMISS_BAD_DEBT_SQL = f"""
SELECT worklist_id, account_type,
  CAST(CASE WHEN {_KEY.format('account_type')} = 'BD' THEN 3 ELSE status_code END AS SMALLINT) AS status_code,
  CAST(CASE WHEN {_KEY.format('account_type')} = 'BD' THEN 1 ELSE lock_flag END AS SMALLINT) AS lock_flag,
  CASE WHEN {_KEY.format('account_type')} = 'BD' THEN 'Unable to process. Account in bad debt'
       ELSE validation_msg END AS validation_msg,
  CASE WHEN {_KEY.format('account_type')} = 'BD' THEN 'Business rule - Dismissed request - account in bad debt'
       ELSE exception_msg END AS exception_msg
FROM task_store
"""


def dismiss_bad_debt(spark: SparkSession, folder: str) -> DataFrame:
    """The bad-debt rule applied to the task store as a batch of new tasks."""
    tasks = rules.dismiss_bad_debt(read_table(spark, folder, "task_store"))
    return tasks.select("worklist_id", "account_type", "status_code", "lock_flag", "validation_msg", "exception_msg")


# Worklist tasks of every valid document, as the CTE ``tasks``.
_TASKS_CTE = f"""
d AS (SELECT doc_id, CAST(body AS JSON) AS j FROM worklist_docs WHERE json_valid(body)),
g0 AS (SELECT doc_id, j, unnest({positions('j')}) AS gi FROM d),
g AS (SELECT doc_id, gi, {element('j', 'gi')} AS g, json_extract({element('j', 'gi')}, '$.task') AS tk FROM g0),
t0 AS (SELECT doc_id, gi, g, tk, unnest({positions('tk')}) AS ti FROM g),
t AS (SELECT doc_id, gi, g, {element('tk', 'ti')} AS t, ti FROM t0),
tasks AS (
  SELECT doc_id, CAST(gi AS INTEGER) AS group_pos, CAST(ti AS INTEGER) AS task_pos,
    left({scalar('g', '$.partOf.identifier.value')}, 5) AS request_type,
    left({scalar('t', '$.focus.reference')}, 50) AS request_no,
    left({scalar('t', '$.focus.display')}, 4) AS facility_code,
    left({scalar('t', '$.focus.identifier.value')}, 50) AS account_no,
    regexp_replace(left({scalar('t', '$.focus.type')}, 50), '(?i)Account-', '', 'g') AS account_type,
    left({scalar('t', '$.focus.supplement.value')}, 50) AS mrn
  FROM t),
too_long AS (
  SELECT DISTINCT doc_id FROM tasks
  WHERE length(request_no) > 40 OR length(account_no) > 40 OR length(mrn) > 40 OR length(account_type) > 10)
"""

SHRED_WORKLIST_SQL = f"WITH {_TASKS_CTE} SELECT * FROM tasks"

_BAD_DEBT = "upper(rtrim(account_type)) = 'BD'"

def ingest_worklist_sql(first_id: str) -> str:
    """Reference SQL of the worklist ingest with ids from the SQL expression ``first_id``."""
    return f"""
WITH {_TASKS_CTE}
SELECT CAST(row_number() OVER (ORDER BY doc_id, group_pos, task_pos) - 1 + ({first_id}) AS BIGINT) AS worklist_id,
  DATE '{CTX.run_date.isoformat()}' AS req_date, request_type, request_no, facility_code, mrn, account_no,
  account_type,
  CAST(CASE WHEN {_BAD_DEBT} THEN 3 ELSE 1 END AS SMALLINT) AS status_code,
  CAST(0 AS SMALLINT) AS stage_code,
  CAST(CASE WHEN {_BAD_DEBT} THEN 1 ELSE 0 END AS SMALLINT) AS lock_flag,
  CASE WHEN {_BAD_DEBT} THEN 'Unable to process. Account in bad debt' END AS validation_msg,
  '{CTX.user}' AS user_name,
  CASE WHEN {_BAD_DEBT} THEN 'Business rule - Dismissed request - account in bad debt' END AS exception_msg
FROM tasks WHERE doc_id NOT IN (SELECT doc_id FROM too_long)
"""


INGEST_WORKLIST_SQL = ingest_worklist_sql(str(CTX.first_id))

# Worklist documents rejected whole, in the form of the reject table.
WORKLIST_REJECTS_SQL = f"""
SELECT doc_id, 'worklist' AS source, 'malformed_json' AS reason FROM worklist_docs WHERE NOT json_valid(body)
UNION ALL
SELECT doc_id, 'worklist', 'value_too_long' FROM (WITH {_TASKS_CTE} SELECT doc_id FROM too_long)
"""


def shred_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """One row per task of every landed worklist document."""
    return shred.shred_worklist(read_table(spark, folder, "worklist_docs"))


APPLY_DEFAULTS_SQL = f"""
WITH {_TASKS_CTE}
SELECT doc_id, group_pos, task_pos, request_type, request_no, facility_code, account_no, account_type, mrn,
  DATE '{CTX.run_date.isoformat()}' AS req_date, CAST(1 AS SMALLINT) AS status_code,
  CAST(0 AS SMALLINT) AS stage_code, CAST(0 AS SMALLINT) AS lock_flag, '{CTX.user}' AS user_name,
  CAST(NULL AS VARCHAR) AS validation_msg, CAST(NULL AS VARCHAR) AS exception_msg
FROM tasks
"""


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Shredded tasks with the columns a new worklist row omits filled in."""
    rows = shred.shred_worklist(read_table(spark, folder, "worklist_docs"))
    return rules.apply_defaults(rows, CTX.run_date, CTX.user).select(
        "doc_id", "group_pos", "task_pos", "request_type", "request_no", "facility_code", "account_no",
        "account_type", "mrn", "req_date", "status_code", "stage_code", "lock_flag", "user_name",
        "validation_msg", "exception_msg")


ASSIGN_IDS_SQL = f"""
WITH {_TASKS_CTE}
SELECT doc_id, group_pos, task_pos,
  CAST(row_number() OVER (ORDER BY doc_id, group_pos, task_pos) - 1 + {CTX.first_id} AS BIGINT) AS worklist_id
FROM tasks
"""


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stable, consecutive ids for shredded tasks in document order."""
    rows = shred.shred_worklist(read_table(spark, folder, "worklist_docs"))
    return rank_ids(rows.select("doc_id", "group_pos", "task_pos"), ["doc_id", "group_pos", "task_pos"],
                    "worklist_id", CTX.first_id)


def ingest_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed worklist documents into a new task store; returns the appended tasks."""
    store = seeded_store(spark, "ingest-worklist", folder)
    batch = ingest_worklist_plan(read_table(spark, folder, "worklist_docs"), CTX)
    store.commit("worklist-" + CTX.run_date.isoformat(),
                 appends={"task_store": batch.tasks, "rejects": batch.rejects, "worklist_doc_ids": batch.doc_ids})
    return store.read("task_store", WORKLIST)


SCAN_TABLE_SQL = "SELECT * FROM request_store"


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """The request store read under its declared schema."""
    return read_table(spark, folder, "request_store")


WRITE_TABLE_SQL = "SELECT * FROM task_store UNION ALL SELECT * FROM task_store"


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """Create a table by overwrite, append the same rows again, and read it back."""
    tasks = read_table(spark, folder, "task_store")
    path = work_folder(spark, "write-table") + "/task_store"
    write_parquet_table(tasks, path, "overwrite")
    write_parquet_table(tasks, path, "append")
    return read_written_table(spark, path, WORKLIST).select(*WORKLIST_COLUMNS)


def _violations(table: str, column: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, 'duplicate' AS kind,
       min(CAST({column} AS VARCHAR)) AS value, count(*) AS rows
FROM {table} WHERE {column} IS NOT NULL GROUP BY {key} HAVING count(*) > 1
UNION ALL
SELECT '{table}', '{column}', 'null', NULL, count(*) FROM {table} WHERE {column} IS NULL HAVING count(*) > 0
"""


CHECK_CONSTRAINTS_SQL = " UNION ALL ".join([
    _violations("request_store", "req_id", "req_id"),
    _violations("facility_map", "map_id", "map_id"),
    _violations("facility_map", "facility_code", _KEY.format("facility_code")),
    _violations("exception_list", "exception_id", "exception_id"),
    _violations("exception_list", "facility_code", _KEY.format("facility_code")),
    """SELECT 'facility_map', 'hospital_name', 'null', NULL, count(*) FROM facility_map
       WHERE hospital_name IS NULL HAVING count(*) > 0""",
])


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate keys and nulls in required columns of the stores and lookups."""
    requests, fmap, exceptions = load(spark, folder, "request_store", "facility_map", "exception_list")
    return checks.check_constraints({
        "request_store": (requests, ["req_id"], ["req_id"]),
        "facility_map": (fmap, ["map_id", "facility_code"], ["map_id", "facility_code", "hospital_name"]),
        "exception_list": (exceptions, ["exception_id", "facility_code"], ["exception_id", "facility_code"]),
    })


SCALAR_FUNCTIONS_SQL = r"""
SELECT req_id,
       strftime(req_date, '%m/%d/%Y') AS req_date_text,
       regexp_replace(coalesce(patient_name, '') || '_' || coalesce(account_number, '') || '_'
                      || coalesce(mrn, '') || '.DAT', '[/\\]', '_', 'g') AS file_name,
       CASE WHEN rtrim(address_city) = '' THEN NULL ELSE address_city END AS city,
       CASE WHEN validation_msg IS NULL THEN 'Checked' ELSE validation_msg || '; Checked' END AS notes,
       guarantor_name || ' ' || patient_name AS full_name
FROM request_store
"""


def scalar_functions(spark: SparkSession, folder: str) -> DataFrame:
    """The column functions applied to every stored request."""
    r = read_table(spark, folder, "request_store")
    return r.select(
        "req_id",
        format_date(F.col("req_date")).alias("req_date_text"),
        index_file_name(F.col("patient_name"), F.col("account_number"), F.col("mrn")).alias("file_name"),
        blank_to_null(F.col("address_city")).alias("city"),
        append_message(F.col("validation_msg"), "Checked").alias("notes"),
        full_name(F.col("guarantor_name"), F.col("patient_name")).alias("full_name"),
    )
