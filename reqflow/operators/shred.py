"""Unnesting of worklist and account documents.

Documents may be of any size: only their parts, such as a task or a ledger line,
become VARIANTs.  The readers below build, per document, arrays of typed structs
with ``transform``; an explode turns them into rows only where rows are wanted.  Keeping the per-document arrays lets
the ingest jobs decide about a whole document (reject or keep) without a
shuffle, and lets one materialised pass feed every output table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqflow.functions import (
    account_type,
    blank_to_null,
    cut,
    elements,
    full_name,
    is_object,
    iso_date,
    json_fragment,
    json_scalar,
    json_scalars,
    json_text,
    money,
    read_json,
    short_int,
)

def _nonblank(text: Column) -> Column:
    return text.isNotNull() & (F.rtrim(text) != "")


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


LEDGERS = ("charge", "payment", "adjustment")


def _account_schema(ledger_type: str) -> str:
    ledgers = ", ".join(f"{ledger}:{ledger_type}" for ledger in LEDGERS)
    return (f"struct<Patient:variant, Account:struct<accountNumber:variant, facilityCode:variant, meta:variant, summary:variant, {ledgers}>, "
            "unread:string>")


def parsed_documents(docs: DataFrame) -> DataFrame:
    """Account documents, parsed: their columns without ``body``, then ``v`` and one array of VARIANTs for each ledger.

    ``v`` has the patient and the account without its ledgers, and is null when
    the body is malformed.  The ledgers ``charge``, ``payment`` and ``adjustment``
    may have any number of lines; a single object is one line.
    """
    keep = [c for c in docs.columns if c != "body"]
    texts = docs.select(*keep, json_text(F.col("body")).alias("text"))
    read_as = lambda ledger_type: read_json(F.col("text"), _account_schema(ledger_type), columnNameOfCorruptRecord="unread")
    read = texts.select(*keep, "text", read_as("array<variant>").alias("d"))
    # ``unread`` is set for a single object as a ledger, for a patient or account of another kind, and for members named twice.
    twice = read_as("string")["unread"].isNotNull() & F.try_parse_json("text").isNull()
    malformed = F.col("text").isNull() | F.col("d.unread").isNotNull() & twice
    account = F.struct(*[F.col(f"d.Account.{name}").alias(name) for name in ("accountNumber", "facilityCode", "meta", "summary")])
    head = F.to_variant_object(F.struct(F.col("d.Patient").alias("Patient"), account.alias("Account")))

    def lines(ledger: str) -> Column:
        single = F.filter(F.array(F.try_parse_json(F.get_json_object("text", f"$.Account.{ledger}"))), is_object)
        return F.coalesce(F.col(f"d.Account.{ledger}"), single).alias(ledger)

    return read.select(*keep, F.when(~malformed, head).alias("v"), *[lines(ledger) for ledger in LEDGERS])


# ---------------------------------------------------------------- JSON unnesting

def shred_json(docs: DataFrame, path: str, columns: dict[str, str], outer: bool = True,
               doc_col: str = "v") -> DataFrame:
    """One row per element of the node at ``path`` in each parsed document.

    An array yields a row per element with its 0-based ``pos``; a single object
    yields one row with ``pos`` 0.  A missing or null node, or an empty array,
    keeps the document as one row of nulls when ``outer`` is true and drops it
    otherwise.  ``columns`` maps output names to paths read as scalar text
    inside each element.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    node = elements(json_fragment(F.col(doc_col), path))
    keep = [c for c in docs.columns if c not in (doc_col, "body")]
    rows = docs.select(*keep, explode(node).alias("pos", "_element"))
    return rows.select(*keep, "pos", *[json_scalar(F.col("_element"), p).alias(name) for name, p in columns.items()])


ADDRESS_PATHS = {
    "line1": "$.line[0]",
    "line2": "$.line[1]",
    "city": "$.city",
    "state": "$.state",
    "postal_code": "$.postalCode",
}


def shred_addresses(docs: DataFrame, outer: bool = True) -> DataFrame:
    """Patient addresses of parsed account documents, as raw text."""
    return shred_json(docs, "$.Patient.address", ADDRESS_PATHS, outer=outer)


# ---------------------------------------------------------------- worklists

def _task_struct(group_pos: Column, request_type: Column, t: Column, task_pos: Column) -> Column:
    return F.struct(
        group_pos.cast("int").alias("group_pos"),
        task_pos.cast("int").alias("task_pos"),
        request_type.alias("request_type"),
        cut(json_scalar(t, "$.focus.reference"), 50).alias("request_no"),
        cut(json_scalar(t, "$.focus.display"), 4).alias("facility_code"),
        cut(json_scalar(t, "$.focus.identifier.value"), 50).alias("account_no"),
        account_type(cut(json_scalar(t, "$.focus.type"), 50)).alias("account_type"),
        cut(json_scalar(t, "$.focus.supplement.value"), 50).alias("mrn"),
    )


_GROUP = "struct<partOf:string,task:array<string>>"


def _read_groups(body: Column, group: str) -> Column:
    """Read an array of groups, or one group; elements that are no objects become null."""
    one_by_one = F.transform(read_json(body, "array<string>"), lambda g: read_json(g, group))
    return F.coalesce(read_json(body, f"array<{group}>"), one_by_one)


def _parsed_groups(groups: Column, lone: Column) -> Column:
    """The groups of a worklist document, each with its request type and its tasks, parsed one by one.

    A document holds the whole worklist of a request type, which may be too
    large for one VARIANT, so only tasks become VARIANTs.  ``lone`` has the
    task of groups whose ``task`` is one object instead of an array.
    """
    def parse_task(t: Column) -> Column:
        return F.struct(F.try_parse_json(t).alias("v"), t.startswith("{").alias("is_object"))

    def parse_group(g: Column, i: Column) -> Column:
        single = F.get(lone, i)["task"]
        texts = F.coalesce(g["task"], F.when(single.startswith("{"), F.array(single)), F.array().cast("array<string>"))
        return F.struct(
            cut(json_scalar(F.try_parse_json(g["partOf"]), "$.identifier.value"), 5).alias("request_type"),
            F.transform(texts, parse_task).alias("tasks"))

    return F.transform(F.coalesce(groups, F.array().cast(f"array<{_GROUP}>")), parse_group)


def _group_tasks(groups: Column) -> Column:
    """All tasks of a document as an array of structs, in document order; each inherits its group's request type."""
    return F.flatten(F.transform(groups, lambda g, gi: F.transform(
        g["tasks"], lambda t, ti: _task_struct(gi, g["request_type"], t["v"], ti))))


def worklist_reject_reason(valid: Column, tasks: Column) -> Column:
    """Why a worklist document is rejected whole, or null when it loads."""
    too_long = F.exists(tasks, lambda t: _flag(
        (F.length(t["request_no"]) > 40) | (F.length(t["account_no"]) > 40)
        | (F.length(t["mrn"]) > 40) | (F.length(t["account_type"]) > 10)))
    return (F.when(~valid, F.lit("malformed_json"))
            .when(too_long, F.lit("value_too_long")))


def worklist_documents(docs: DataFrame) -> DataFrame:
    """One row per worklist document: ``doc_id``, ``tasks`` array and ``reject_reason``.

    A body is malformed when it is not one valid JSON value, or when an object in
    a task names a member twice.  Bodies of any size take the same route.
    """
    keep = [c for c in docs.columns if c != "body"]
    text, groups = F.col("text"), F.col("groups")
    texts = docs.select(*keep, json_text(F.col("body")).alias("text"))
    read = texts.select(*keep, "text", _read_groups(text, _GROUP).alias("groups"))
    lone = F.when(F.exists(groups, lambda g: g["task"].isNull()), _read_groups(text, "struct<task:string>"))
    split = read.select(*keep, text.isNotNull().alias("whole"), "groups", lone.alias("lone"))
    grouped = split.select(*keep, "whole", _parsed_groups(groups, F.col("lone")).alias("groups"))
    unclear = F.exists("groups", lambda g: F.exists(g["tasks"], lambda t: _flag(t["is_object"]) & t["v"].isNull()))
    tasks = grouped.select(*keep, (F.col("whole") & ~unclear).alias("valid"), _group_tasks(F.col("groups")).alias("tasks"))
    return tasks.select(*keep, "tasks", worklist_reject_reason(F.col("valid"), F.col("tasks")).alias("reject_reason"))


TASK_COLUMNS = ["group_pos", "task_pos", "request_type", "request_no", "facility_code",
                "account_no", "account_type", "mrn"]


def shred_worklist(docs: DataFrame) -> DataFrame:
    """One row per task of every worklist document whose body is valid JSON.

    Columns: doc_id, group_pos, task_pos, request_type, request_no,
    facility_code, account_no, account_type, mrn.
    """
    # A filter on the reason would read every body a second time; a null array gives no rows either.
    malformed = F.col("reject_reason").eqNullSafe("malformed_json")
    return worklist_documents(docs.select("doc_id", "body")).select("doc_id", F.inline(F.when(~malformed, F.col("tasks"))))


# ---------------------------------------------------------------- account documents

PATIENT_PATHS = {
    "account": "$.Account.accountNumber", "facility": "$.Account.facilityCode", "tag": "$.Account.meta.tag[0].code",
    "given": "$.Patient.name[0].given[0]", "family": "$.Patient.name[0].family", "mrn": "$.Patient.mrn",
    "dob": "$.Patient.dateOfBirth", "guarantor": "$.Patient.identifier[0].value",
}


def header_texts(v: Column, address: Column) -> list[Column]:
    """``_doc`` and ``_address``: the texts that :func:`header_columns` needs of an account document and one of its addresses."""
    return [
        json_scalars(F.array(v), PATIENT_PATHS)[0].alias("_doc"),
        F.transform(F.array(address), lambda a: F.struct(*[json_scalar(a, p).alias(name) for name, p in ADDRESS_PATHS.items()]))[0].alias("_address"),
    ]


def header_columns() -> list[Column]:
    """Request header columns, from the columns of :func:`header_texts`."""
    doc, address = F.col("_doc"), F.col("_address")
    return [
        blank_to_null(cut(doc["account"], 40)).alias("account_number"),
        blank_to_null(cut(doc["facility"], 4)).alias("facility_code"),
        blank_to_null(doc["tag"]).alias("request_type"),
        blank_to_null(full_name(doc["given"], doc["family"])).alias("patient_name"),
        blank_to_null(cut(doc["mrn"], 40)).alias("mrn"),
        iso_date(doc["dob"]).alias("dob"),
        blank_to_null(cut(doc["guarantor"], 100)).alias("guarantor_name"),
        blank_to_null(cut(address["line1"], 100)).alias("address_line1"),
        blank_to_null(cut(address["line2"], 100)).alias("address_line2"),
        blank_to_null(cut(address["city"], 20)).alias("address_city"),
        blank_to_null(cut(address["state"], 20)).alias("address_state"),
        blank_to_null(cut(address["postal_code"], 20)).alias("zip_code"),
    ]


HEADER_COLUMNS = ["account_number", "facility_code", "request_type", "patient_name", "mrn", "dob",
                  "guarantor_name", "address_line1", "address_line2", "address_city", "address_state",
                  "zip_code"]

REQUIRED_ADDRESS = ["address_line1", "address_city", "address_state", "zip_code"]


def shred_account(parsed: DataFrame) -> DataFrame:
    """Request header rows: one per address element, or one when there is none."""
    addr = elements(json_fragment(F.col("v"), "$.Patient.address"))
    rows = parsed.select("doc_id", "v", F.posexplode_outer(addr).alias("addr_pos", "_addr"))
    texts = rows.select("doc_id", F.col("addr_pos").cast("int").alias("addr_pos"), *header_texts(F.col("v"), F.col("_addr")))
    return texts.select("doc_id", "addr_pos", *header_columns())


def _unread(text: Column, value: Column) -> Column:
    """Whether ``text`` says something that has no typed ``value``."""
    return _nonblank(text) & value.isNull()


def _rows(lines: Column, paths: dict[str, str], build, checked: dict[str, str]) -> Column:
    """Typed rows of ledger lines: ``pos``, the columns ``build`` makes of a line's texts, and ``bad``.

    A line is bad when a column of ``checked`` is null although its text is not blank.
    Expressions inside higher-order functions are not shared by Spark's
    common-subexpression elimination, so texts and values that are used more
    than once are first bound as fields of a struct.
    """
    typed = F.transform(json_scalars(lines, paths), lambda t, i: F.struct(
        t.alias("t"), F.struct(i.cast("int").alias("pos"), *[c.alias(name) for name, c in build(t).items()]).alias("row")))

    def judge(r: Column) -> Column:
        bad = reduce(or_, [_unread(r["t"][text], r["row"][name]) for name, text in checked.items()])
        return r["row"].withField("bad", bad)

    return F.transform(typed, judge)


SUMMARY_PATHS = {"charged": "$.charged.value", "paid": "$.paid.value", "adjusted": "$.contractualAdjustment.value"}


def _amounts(texts: Column) -> Column:
    """Amounts of an array of texts, each with whether it is bad."""
    read = F.transform(texts, lambda t: F.struct(t.alias("text"), money(t).alias("amount")))
    return F.transform(read, lambda r: F.struct(r["amount"].alias("amount"), _unread(r["text"], r["amount"]).alias("bad")))


def _paid(parts: Column) -> Column:
    """Paid amounts of sub-summary parts; missing or empty parts count as a single one without an amount."""
    texts = F.transform(json_scalars(parts, {"paid": "$.paid.value"}), lambda p: p["paid"])
    return _amounts(F.when(F.size(parts) > 0, texts).otherwise(F.array(F.lit(None).cast("string"))))


def summary_rows(v: Column) -> Column:
    """Summary rows of a document: every pairing of a patient part with a payer part."""
    summaries = F.coalesce(elements(json_fragment(v, "$.Account.summary")), F.array().cast("array<variant>"))
    read = F.transform(json_scalars(summaries, SUMMARY_PATHS), lambda s: F.struct(
        F.array(*[s[name] for name in SUMMARY_PATHS]).alias("top"),
        elements(json_fragment(s["node"], "$.patientSummary")).alias("patients"),
        elements(json_fragment(s["node"], "$.payerSummary")).alias("payers")))
    amounts = F.transform(read, lambda s: F.struct(
        _amounts(s["top"]).alias("top"), _paid(s["patients"]).alias("patients"), _paid(s["payers"]).alias("payers")))

    def per_summary(s: Column) -> Column:
        charged, paid_amt, adjusted = (s["top"][i] for i in range(len(SUMMARY_PATHS)))

        def pair(patient: Column, payer: Column) -> Column:
            return F.struct(
                charged["amount"].alias("charge_amt"), paid_amt["amount"].alias("paid_amt"),
                adjusted["amount"].alias("adjustment_amt"),
                patient["amount"].alias("patient_paid_amt"), payer["amount"].alias("payer_paid_amt"),
                (charged["bad"] | paid_amt["bad"] | adjusted["bad"] | patient["bad"] | payer["bad"]).alias("bad"),
            )
        return F.flatten(F.transform(s["patients"], lambda p: F.transform(s["payers"], lambda q: pair(p, q))))

    return F.flatten(F.transform(amounts, per_summary))


CHARGE_PATHS = {"desc": "$.chargeDesc", "date": "$.date", "code": "$.chargeItemCode", "gl": "$.glCode",
                "units": "$.service.supplement.value", "amount": "$.amount.value"}
PAYMENT_PATHS = {"desc": "$.type", "date": "$.date", "remit": "$.remittanceCode", "mode": "$.paymentMode.type",
                 "plan": "$.payerPlan.display", "amount": "$.paymentPlan.amount.value"}
ADJUSTMENT_PATHS = {"desc": "$.type", "date": "$.date", "plan": "$.payerPlan.display", "amount": "$.amount.value"}


def charge_rows(lines: Column) -> Column:
    def build(t: Column) -> dict[str, Column]:
        return {
            "charge_desc": cut(t["desc"], 2000),
            "posted_date": iso_date(t["date"]),
            "charge_code": cut(t["code"], 20),
            "gl_code": cut(t["gl"], 20),
            "units": short_int(t["units"]),
            "charge_amt": money(t["amount"]),
        }
    return _rows(lines, CHARGE_PATHS, build, {"posted_date": "date", "charge_amt": "amount", "units": "units"})


def payment_rows(lines: Column) -> Column:
    def build(t: Column) -> dict[str, Column]:
        return {
            "payment_desc": cut(t["desc"], 2000),
            "posted_date": iso_date(t["date"]),
            "remittance_code": cut(t["remit"], 20),
            "payment_type": cut(t["mode"], 10),
            "payer_plan_name": cut(t["plan"], 2000),
            "payment_amt": money(t["amount"]),
        }
    return _rows(lines, PAYMENT_PATHS, build, {"posted_date": "date", "payment_amt": "amount"})


def adjustment_rows(lines: Column) -> Column:
    def build(t: Column) -> dict[str, Column]:
        return {
            "adjustment_desc": cut(t["desc"], 2000),
            "posted_date": iso_date(t["date"]),
            "payer_plan_name": cut(t["plan"], 2000),
            "adjustment_amt": money(t["amount"]),
        }
    return _rows(lines, ADJUSTMENT_PATHS, build, {"posted_date": "date", "adjustment_amt": "amount"})


SUMMARY_FIELDS = ["charge_amt", "paid_amt", "adjustment_amt", "patient_paid_amt", "payer_paid_amt"]
CHARGE_FIELDS = ["pos", "charge_desc", "posted_date", "charge_code", "gl_code", "units", "charge_amt"]
PAYMENT_FIELDS = ["pos", "payment_desc", "posted_date", "remittance_code", "payment_type",
                  "payer_plan_name", "payment_amt"]
ADJUSTMENT_FIELDS = ["pos", "adjustment_desc", "posted_date", "payer_plan_name", "adjustment_amt"]


def account_documents(parsed: DataFrame) -> DataFrame:
    """One row per parsed account document with everything ingestion needs.

    Columns: doc_id, the 12 header columns (from the first address), n_addr,
    ``gated`` (the header survives the address and name rules, so ledger
    details are loaded), the arrays summary, charges, payments and
    adjustments (set only for gated documents), and reject_reason.
    """
    v = F.col("v")
    addr = elements(json_fragment(v, "$.Patient.address"))
    located = parsed.select("doc_id", "v", *LEDGERS, addr.alias("_addresses"))
    texts = located.select("doc_id", "v", *LEDGERS, F.coalesce(F.size("_addresses"), F.lit(0)).alias("n_addr"),
                           *header_texts(v, F.get("_addresses", F.lit(0))))
    base = texts.select("doc_id", "v", *LEDGERS, "n_addr", *header_columns(), F.col("_doc.dob").alias("_dob_text"))
    header_reason = (
        F.when(v.isNull(), F.lit("malformed_json"))
        .when(F.col("n_addr") > 1, F.lit("multiple_rows"))
        .when(_flag(F.length("request_type") > 5), F.lit("request_type_too_long"))
        .when(_flag(F.length("patient_name") > 100), F.lit("patient_name_too_long"))
        .when(_unread(F.col("_dob_text"), F.col("dob")), F.lit("invalid_dob"))
    )
    complete = F.lit(True)
    for c in REQUIRED_ADDRESS + ["patient_name"]:
        complete = complete & F.col(c).isNotNull()
    staged = base.select(
        "*",
        header_reason.alias("_header_reason"),
    ).withColumn("gated", F.col("_header_reason").isNull() & complete)
    gated = F.col("gated")
    sizes = [F.size(ledger).alias(f"n_{ledger}s") for ledger in LEDGERS]
    staged = staged.select(
        "doc_id", *HEADER_COLUMNS, "n_addr", "gated", "_header_reason", *sizes,
        F.when(gated, summary_rows(v)).alias("summary"),
        F.when(gated, charge_rows(F.col("charge"))).alias("charges"),
        F.when(gated, payment_rows(F.col("payment"))).alias("payments"),
        F.when(gated, adjustment_rows(F.col("adjustment"))).alias("adjustments"),
    )

    def any_bad(c: str) -> Column:
        return _flag(F.exists(F.col(c), lambda r: _flag(r["bad"])))

    reason = (
        F.when(F.col("_header_reason").isNotNull(), F.col("_header_reason"))
        .when(any_bad("summary"), F.lit("invalid_summary_amount"))
        .when(any_bad("charges"), F.lit("invalid_charge"))
        .when(any_bad("payments"), F.lit("invalid_payment"))
        .when(any_bad("adjustments"), F.lit("invalid_adjustment"))
    )
    return staged.withColumn("reject_reason", reason).drop("_header_reason")


def explode_rows(df: DataFrame, array_col: str, fields: list[str], keys: list[str]) -> DataFrame:
    """Rows of a per-document array column, with the given key columns in front."""
    rows = df.select(*keys, F.explode(array_col).alias("_r"))
    return rows.select(*keys, *[F.col("_r")[f].alias(f) for f in fields])


# ---------------------------------------------------------------- exception lists

def explode_exception_types(exceptions: DataFrame) -> DataFrame:
    """One row per comma-separated piece of each facility's exception list.

    Columns: exception_id, facility_code, token (the raw piece) and
    request_type (the piece with surrounding spaces removed).  A null list
    gives no row; an empty list gives one empty piece.
    """
    pieces = exceptions.select("exception_id", "facility_code",
                               F.explode(F.split(F.col("request_type"), ",", -1)).alias("token"))
    return pieces.withColumn("request_type", F.trim("token"))


__all__ = [
    "account_documents", "adjustment_rows", "charge_rows", "explode_exception_types", "explode_rows",
    "header_columns", "parsed_documents", "payment_rows", "shred_account", "shred_addresses",
    "shred_json", "shred_worklist", "summary_rows", "worklist_documents",
]
