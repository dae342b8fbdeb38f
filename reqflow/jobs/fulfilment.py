"""Jobs over the request store: claims, template checks, outcomes, exports and code updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reqflow import messages as M
from reqflow.context import DEFAULT_CONTEXT as CTX
from reqflow.jobs.common import load, seeded_store
from reqflow.operators import export, queue
from reqflow.plans.fulfil import fulfil_requests as fulfil_plan
from reqflow.plans.versions import commit_request_version
from reqflow.schemas import REQUEST_COLUMNS, REQUESTS

_FULFIL_TABLES = ("request_store", "facility_map", "template_files", "step_failures")

# Claimed requests joined to the usable map row, the template check and the
# earliest failure of each step; the base of the fulfilment reference queries.
ATTEMPTS_SQL = r"""
WITH m AS (
  SELECT upper(rtrim(facility_code)) AS fk,
         arg_min(application_name, map_id) AS doc_file_name, arg_min(num_of_pages, map_id) AS num_of_pages
  FROM facility_map WHERE application_name IS NOT NULL AND num_of_pages IS NOT NULL GROUP BY 1),
names AS (SELECT DISTINCT lower(regexp_extract(path, '([^/\\]+)$', 1)) AS tname FROM template_files),
f AS (
  SELECT req_id,
    bool_or(failed_step = 'index_write') AS iw, bool_or(failed_step = 'stage_update') AS su,
    bool_or(failed_step = 'delivery') AS dl, bool_or(failed_step = 'status_update') AS st,
    arg_min(error, (logged_at, error)) FILTER (WHERE failed_step = 'index_write') AS iw_e,
    arg_min(error, (logged_at, error)) FILTER (WHERE failed_step = 'stage_update') AS su_e,
    arg_min(error, (logged_at, error)) FILTER (WHERE failed_step = 'delivery') AS dl_e,
    arg_min(error, (logged_at, error)) FILTER (WHERE failed_step = 'status_update') AS st_e
  FROM step_failures GROUP BY req_id),
a0 AS (
  SELECT r.*, m.doc_file_name, m.num_of_pages, m.fk IS NOT NULL AS mapped,
         EXISTS (SELECT 1 FROM names WHERE names.tname = lower(m.doc_file_name || '.pdf')) AS present,
         coalesce(f.iw, false) AS iw, coalesce(f.su, false) AS su,
         coalesce(f.dl, false) AS dl, coalesce(f.st, false) AS st, f.iw_e, f.su_e, f.dl_e, f.st_e
  FROM request_store r
  LEFT JOIN m ON upper(rtrim(r.facility_code)) = m.fk
  LEFT JOIN f ON f.req_id = r.req_id
  WHERE r.status_code = 1 AND r.lock_flag = 0),
a1 AS (SELECT *, mapped AND coalesce(stage_code IN (0, 1), false) AS active,
              coalesce(stage_code = 0, false) AND (NOT present OR iw OR su) AS early_fail FROM a0),
a AS (SELECT *, active AND NOT early_fail AND present AND NOT dl AND NOT st AS passed FROM a1)
"""

_OUTCOME_EXPRESSIONS = f"""
  CAST(CASE WHEN NOT active THEN stage_code WHEN early_fail THEN 0 ELSE 1 END AS SMALLINT) AS stage_code,
  CAST(CASE WHEN passed THEN 4 ELSE status_code END AS SMALLINT) AS status_code,
  CAST(1 AS SMALLINT) AS lock_flag,
  CASE WHEN NOT active THEN NULL WHEN passed THEN 'Pass' ELSE 'Fail' END AS process_status,
  CASE WHEN NOT active OR passed THEN NULL
       WHEN stage_code = 0 AND NOT present THEN '{M.TEMPLATE_MISSING}'
       WHEN stage_code = 0 AND iw THEN iw_e
       WHEN stage_code = 0 AND su THEN su_e
       WHEN stage_code = 1 AND NOT present THEN '{M.TEMPLATE_MISSING}'
       WHEN dl THEN dl_e
       WHEN st THEN st_e END AS status_description
"""

OUTCOMES_SQL = ATTEMPTS_SQL + "SELECT req_id," + _OUTCOME_EXPRESSIONS + "FROM a"

ADVANCE_REQUESTS_SQL = OUTCOMES_SQL
FULFIL_REQUESTS_SQL = OUTCOMES_SQL


def _inputs(spark: SparkSession, folder: str):
    return load(spark, folder, *_FULFIL_TABLES)


def advance_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Next stage, status and outcome of every claimed request."""
    requests, fmap, templates, failures = _inputs(spark, folder)
    ready = requests.where(queue.claimable(F.col("status_code"), F.col("lock_flag")))
    return queue.outcomes(queue.annotate_attempts(ready, fmap, templates, failures))


CLAIM_REQUESTS_SQL = """
SELECT * REPLACE (CAST(1 AS SMALLINT) AS lock_flag) FROM request_store WHERE status_code = 1 AND lock_flag = 0
"""


def claim_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Claim every claimable request; writes the store with the locks set and returns the claimed rows."""
    store = seeded_store(spark, "claim", folder, "request_store")
    requests = store.read("request_store", REQUESTS)
    mark = queue.claim_mark(requests)
    claimed = requests.where(mark).withColumn("lock_flag", F.lit(1).cast("smallint")).checkpoint(eager=True)
    commit_request_version(store, "claim", lambda old: queue.lock_claimed(old, mark), claimed.select("req_id"),
                           appends={"claimed": claimed})
    return store.read("claimed", REQUESTS).select(*REQUEST_COLUMNS)


_CLAIMED_SELECT = ", ".join(f"r.{c}" if c != "lock_flag" else "CAST(1 AS SMALLINT) AS lock_flag"
                            for c in queue.CLAIMED_COLUMNS)

ATTACH_TEMPLATES_SQL = ATTEMPTS_SQL + f"""
SELECT {_CLAIMED_SELECT.replace('r.', '')}, doc_file_name, num_of_pages FROM a WHERE mapped
"""


def attach_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed requests with their facility's template name and page count."""
    requests, fmap = load(spark, folder, "request_store", "facility_map")
    claimed, _ = queue.claim_requests(requests)
    return queue.attach_templates(claimed, fmap)


UNMAPPED_CLAIMS_SQL = ATTEMPTS_SQL + """
SELECT req_id, facility_code, account_number, stage_code FROM a WHERE NOT mapped
"""


def unmapped_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claimed requests without a usable template mapping."""
    requests, fmap = load(spark, folder, "request_store", "facility_map")
    claimed, _ = queue.claim_requests(requests)
    return queue.unmapped_claims(claimed, fmap)


CHECK_TEMPLATES_SQL = ATTEMPTS_SQL + """
SELECT req_id, doc_file_name, present AS template_exists FROM a WHERE mapped
"""


def check_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each mapped claimed request's template file is in the folder."""
    requests, fmap, templates = load(spark, folder, "request_store", "facility_map", "template_files")
    claimed, _ = queue.claim_requests(requests)
    return queue.check_templates(queue.attach_templates(claimed, fmap), templates)


def _quoted(c: str) -> str:
    return f"""'"' || replace(coalesce(CAST({c} AS VARCHAR), ''), '"', '""') || '"'"""


EXPORT_INDEX_FILES_SQL = ATTEMPTS_SQL + r"""
SELECT req_id,
  regexp_replace(coalesce(patient_name, '') || '_' || coalesce(account_number, '') || '_' || coalesce(mrn, '')
                 || '.DAT', '[/\\]', '_', 'g') AS file_name,
  concat_ws(',', """ + ", ".join(
    [_quoted("strftime(req_date, '%m/%d/%Y')")]
    + [_quoted(c) for c in ("account_number", "facility_code", "request_type", "patient_name", "address_line1",
                            "address_line2", "address_city", "address_state", "zip_code", "doc_file_name",
                            "num_of_pages")]
    + [_quoted(f"'{CTX.shipping_method}'"), _quoted("user_name")]) + r""") AS line
FROM a WHERE active AND stage_code = 0 AND present AND NOT iw
"""


def export_index_files(spark: SparkSession, folder: str) -> DataFrame:
    """Index lines of the requests that enter fulfilment; written as text and returned with their names."""
    store = seeded_store(spark, "export", folder)
    batch = fulfil_plan(*_inputs(spark, folder), CTX)
    store.commit("export", appends={"index_lines": batch.index_lines, "index_text": batch.index_lines.select("line")},
                 formats={"index_text": "text"})
    return store.read("index_lines")


DELIVERY_MANIFEST_SQL = ATTEMPTS_SQL + r"""
, d AS (SELECT * FROM a WHERE active AND NOT early_fail AND present AND NOT dl),
pairs AS (
  SELECT req_id, 'index' AS kind,
    regexp_replace(coalesce(patient_name, '') || '_' || coalesce(account_number, '') || '_' || coalesce(mrn, '')
                   || '.DAT', '[/\\]', '_', 'g') AS name FROM d
  UNION ALL
  SELECT req_id, 'template', doc_file_name || '.pdf' FROM d)
SELECT req_id, kind, name, '""" + CTX.target_folder.rstrip("/") + """/' || name AS target FROM pairs
"""


def delivery_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The index file and template each delivered request copies to the target folder."""
    store = seeded_store(spark, "manifest", folder)
    batch = fulfil_plan(*_inputs(spark, folder), CTX)
    store.commit("manifest", appends={"manifest": batch.manifest})
    return store.read("manifest")


_START_TEXT = CTX.run_start.strftime('%Y-%m-%d %H:%M:%S:') + f'{CTX.run_start.microsecond // 1000:03d}'

OUTCOME_REPORTS_SQL = f"""
SELECT req_id, '{CTX.user}' AS user_id, '{CTX.bot_name}' AS bot_name, facility_code, account_number,
       '{CTX.process_name}' AS process_name, process_status, '{CTX.log_path}' AS log_file_path,
       '{_START_TEXT}' AS start_process, status_description, request_type, mrn
FROM ({ATTEMPTS_SQL} SELECT req_id, facility_code, account_number, request_type, mrn,{_OUTCOME_EXPRESSIONS}
      FROM a)
WHERE process_status IS NOT NULL
"""


def outcome_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One outcome record per attempt; written as JSON lines keeping nulls, returned as columns."""
    store = seeded_store(spark, "reports", folder)
    batch = fulfil_plan(*_inputs(spark, folder), CTX)
    store.commit("reports", appends={"reports": batch.reports,
                                     "report_records": export.report_records(batch.reports)},
                 formats={"report_records": "json"})
    return store.read("reports").select(*export.REPORT_COLUMNS)


def fulfil_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Claim and fulfil every pending request; writes all outputs and the new store version."""
    store = seeded_store(spark, "fulfil", folder, "request_store")
    _, fmap, templates, failures = _inputs(spark, folder)
    batch = fulfil_plan(store.read("request_store", REQUESTS), fmap, templates, failures, CTX)
    commit_request_version(store, "fulfil-" + CTX.run_date.isoformat(), batch.apply_to,
                           batch.attempts.select("req_id"), appends={
        "outcomes": batch.outcomes, "index_lines": batch.index_lines,
        "index_text": batch.index_lines.select("line"), "manifest": batch.manifest, "reports": batch.reports,
        "report_records": export.report_records(batch.reports), "unmapped": batch.unmapped,
    }, formats={"index_text": "text", "report_records": "json"})
    return store.read("outcomes")


def _code_update_sql(fields: tuple[str, ...], columns: str) -> str:
    aggs = ", ".join(f"min(new_value) FILTER (WHERE field = '{f}') AS {f}_lo, "
                     f"max(new_value) FILTER (WHERE field = '{f}') AS {f}_hi" for f in fields)
    replaced = ", ".join(f"CAST(CASE WHEN u.{f}_lo = u.{f}_hi THEN u.{f}_lo ELSE r.{f}_code END AS SMALLINT) "
                         f"AS {f}_code" for f in fields)
    return f"""
WITH u AS (SELECT req_id, {aggs} FROM code_updates WHERE new_value IS NOT NULL GROUP BY req_id)
SELECT {columns.format(replaced=replaced)} FROM request_store r LEFT JOIN u ON u.req_id = r.req_id
"""


SET_STAGE_SQL = _code_update_sql(("stage",), "r.req_id, {replaced}")
SET_STATUS_SQL = _code_update_sql(("status",), "r.req_id, {replaced}")
APPLY_CODE_UPDATES_SQL = _code_update_sql(
    ("stage", "status"), "r.* REPLACE ({replaced})")


def _merged(spark: SparkSession, folder: str, name: str, merge, fields: tuple[str, ...]) -> DataFrame:
    updates = load(spark, folder, "code_updates")[0]
    store = seeded_store(spark, name, folder, "request_store")
    sent = updates.where(F.col("field").isin(list(fields)) & F.col("new_value").isNotNull()).select("req_id")
    commit_request_version(store, name, lambda old: merge(old, updates), sent)
    return store.read("request_store", REQUESTS).select(*REQUEST_COLUMNS)


def set_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Stage codes after one batch of update calls; writes the new store version."""
    return _merged(spark, folder, "set-stage", queue.set_stage, ("stage",)).select("req_id", "stage_code")


def set_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status codes after one batch of update calls; writes the new store version."""
    return _merged(spark, folder, "set-status", queue.set_status, ("status",)).select("req_id", "status_code")


def apply_code_updates(spark: SparkSession, folder: str) -> DataFrame:
    """The request store after merging stage and status calls; writes the new store version."""
    return _merged(spark, folder, "code-updates", queue.apply_code_updates, ("stage", "status"))

