"""Fragments of DuckDB SQL that read JSON text the way the shredders read VARIANTs.

They build the reference SQL of the shredding jobs: a scalar is null when
missing, JSON null, an object or an array; an array yields its elements with
0-based positions and an object counts as one element.
"""

from __future__ import annotations

import itertools


def scalar(x: str, path: str) -> str:
    node = f"json_extract({x}, '{path}')"
    return (f"(CASE WHEN {node} IS NULL OR json_type({node}) IN ('OBJECT', 'ARRAY', 'NULL') THEN NULL "
            f"ELSE json_extract_string({x}, '{path}') END)")


def positions(x: str, outer: bool = False) -> str:
    """The list of element positions of ``x``; with ``outer`` a single null when there is none."""
    none = "[CAST(NULL AS BIGINT)]" if outer else "CAST([] AS BIGINT[])"
    return (f"(CASE WHEN json_type({x}) = 'ARRAY' AND json_array_length({x}) > 0 "
            f"THEN range(CAST(json_array_length({x}) AS BIGINT)) "
            f"WHEN json_type({x}) = 'OBJECT' THEN [CAST(0 AS BIGINT)] ELSE {none} END)")


def element(x: str, pos: str) -> str:
    return f"(CASE WHEN json_type({x}) = 'ARRAY' THEN json_extract({x}, '$[' || {pos} || ']') ELSE {x} END)"


def iso_date(text: str) -> str:
    return (f"(CASE WHEN regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?$') "
            f"THEN TRY_CAST(substr({text}, 1, 10) AS DATE) END)")


def money(text: str) -> str:
    return f"TRY_CAST(trim({text}) AS DECIMAL(10,2))"


def short_int(text: str) -> str:
    return (f"(CASE WHEN regexp_matches({text}, '^\\s*[+-]?[0-9]+(\\.0*)?\\s*$') "
            f"THEN TRY_CAST(TRY_CAST(trim({text}) AS DECIMAL(38,6)) AS SMALLINT) END)")


ACCOUNT_DOCUMENTS = """
d AS (SELECT DISTINCT doc_id, CAST(body AS JSON) AS j FROM account_docs
      WHERE body IS NOT NULL AND rtrim(body) <> '' AND json_valid(body))
"""


def ledger_sql(path: str, columns: list[tuple[str, str]]) -> str:
    """Rows of the array (or object) at ``path`` of each account document, with typed columns.

    ``columns`` pairs an output name with an SQL expression over ``el``.
    """
    select = ", ".join(f"{expr} AS {name}" for name, expr in columns)
    return f"""
WITH {ACCOUNT_DOCUMENTS},
n AS (SELECT doc_id, json_extract(j, '{path}') AS node FROM d),
p AS (SELECT doc_id, node, unnest({positions('node')}) AS pos FROM n),
e AS (SELECT doc_id, pos, {element('node', 'pos')} AS el FROM p)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, {select} FROM e
"""


def blank_to_null(x: str) -> str:
    return f"(CASE WHEN rtrim({x}) = '' THEN NULL ELSE {x} END)"


def nonblank(x: str) -> str:
    return f"({x} IS NOT NULL AND rtrim({x}) <> '')"


def count_elements(x: str) -> str:
    return f"(CASE json_type({x}) WHEN 'ARRAY' THEN json_array_length({x}) WHEN 'OBJECT' THEN 1 ELSE 0 END)"


def header_columns(doc: str, address: str) -> str:
    """The request header columns of document ``doc`` with address element ``address``."""
    name = f"({scalar(doc, '$.Patient.name[0].given[0]')} || ' ' || {scalar(doc, '$.Patient.name[0].family')})"
    cols = [
        (f"left({scalar(doc, '$.Account.accountNumber')}, 40)", "account_number"),
        (f"left({scalar(doc, '$.Account.facilityCode')}, 4)", "facility_code"),
        (scalar(doc, "$.Account.meta.tag[0].code"), "request_type"),
        (name, "patient_name"),
        (f"left({scalar(doc, '$.Patient.mrn')}, 40)", "mrn"),
        (None, "dob"),
        (f"left({scalar(doc, '$.Patient.identifier[0].value')}, 100)", "guarantor_name"),
        (f"left({scalar(address, '$.line[0]')}, 100)", "address_line1"),
        (f"left({scalar(address, '$.line[1]')}, 100)", "address_line2"),
        (f"left({scalar(address, '$.city')}, 20)", "address_city"),
        (f"left({scalar(address, '$.state')}, 20)", "address_state"),
        (f"left({scalar(address, '$.postalCode')}, 20)", "zip_code"),
    ]
    out = []
    for expr, alias in cols:
        if alias == "dob":
            out.append(f"{iso_date(scalar(doc, '$.Patient.dateOfBirth'))} AS dob")
        else:
            out.append(f"{blank_to_null(expr)} AS {alias}")
    return ",\n  ".join(out)


def bad_amount(x: str) -> str:
    return f"({nonblank(x)} AND {money(x)} IS NULL)"


def bad_date(x: str) -> str:
    return f"({nonblank(x)} AND {iso_date(x)} IS NULL)"


_aliases = itertools.count()


def any_element(node: str, condition) -> str:
    """True when some element of ``node`` satisfies ``condition(element)``."""
    n = next(_aliases)
    el, pos = f"el_{n}", f"pos_{n}"
    return (f"coalesce((SELECT bool_or({condition(el)}) FROM (SELECT {element(node, pos)} AS {el} "
            f"FROM (SELECT unnest({positions(node)}) AS {pos}))), false)")
