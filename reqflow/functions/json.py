"""JSON access on VARIANT columns.

A document is checked and parsed once; every later read is a
``try_variant_get`` on the parsed value, which stays inside the JVM and
never re-parses text.  Malformed text (cut-off bodies, single quotes) gives
null, and so does an object in a VARIANT that names a member twice.
Numbers are read as texts, so they keep their spelling.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# What stands before the next number outside of strings, and that number.
_NEXT_NUMBER = (r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?![0-9.eE+-])")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def quote_numbers(body: Column) -> Column:
    """JSON text with every number in quotes; from a malformed number on, the text stays as it is."""
    return F.regexp_replace(body, F.lit(_NEXT_NUMBER), F.lit('$1"$2"'))


def json_text(body: Column) -> Column:
    """``body`` with its numbers in quotes if it is one JSON value, of any size; else null.

    A parser stops after the first value, so the text is read as the first
    element of an array with a known end: anything left over shows up as a
    further element or makes the array malformed.
    """
    end = "end-of-document"
    parts = read_json(F.concat(F.lit("["), quote_numbers(body), F.lit(f'\n,"{end}"]')), "array<string>")
    return F.when((F.size(parts) == 2) & (parts[1] == end), F.coalesce(parts[0], F.lit("null")))


def read_json(text: Column, schema: str, **options: str) -> Column:
    """Read JSON of any size by ``schema``; a ``string`` or ``variant`` field takes a whole member."""
    return F.from_json(text, schema, _STRICT | options)


def parse_document(body: Column) -> Column:
    """Parse JSON text into one VARIANT; null when the text is not one valid JSON value or too large for it."""
    return F.try_parse_json(json_text(body))


def json_fragment(v: Column, path: str) -> Column:
    """The node at ``path`` (object, array or scalar) as a VARIANT, null when missing."""
    return F.try_variant_get(v, path, "variant")


def is_object(node: Column) -> Column:
    """True when the VARIANT is a JSON object."""
    return F.try_variant_get(node, "$", "struct<>").isNotNull()


def _is_array(node: Column) -> Column:
    return F.try_variant_get(node, "$", "array<variant>").isNotNull()


def elements(node: Column) -> Column:
    """The elements of a node: an array as it is, an object as a one-element array.

    A missing node, JSON null or a scalar gives null, so ``explode`` drops the
    parent and ``explode_outer`` keeps it with nulls.
    """
    return F.coalesce(F.try_variant_get(node, "$", "array<variant>"), F.when(is_object(node), F.array(node)))


def _scalar(text: Column, v: Column, path: str) -> Column:
    """``text``, read at ``path``, unless it spells out an object or an array."""
    node = json_fragment(v, path)
    container = (text.startswith("{") | text.startswith("[")) & (_is_array(node) | is_object(node))
    return F.when(~container, text)


def json_scalar(v: Column, path: str) -> Column:
    """The scalar at ``path`` as text, exactly as read.

    Null when the path is missing, holds JSON null, or holds an object or an array.
    """
    return _scalar(F.try_variant_get(v, path, "string"), v, path)


def _steps(path: str) -> list[str]:
    """The member names and ``[0]`` steps of a path such as ``$.name[0].family``."""
    return re.findall(r"\w+|\[0\]", path)


def _type_of(paths: list[list[str]]) -> str:
    """The type that holds a text at the end of each path."""
    if paths == [[]]:
        return "string"
    inner: dict[str, list[list[str]]] = {}
    for first, *rest in paths:
        inner.setdefault(first, []).append(rest)
    if "[0]" in inner:
        return f"array<{_type_of(inner['[0]'])}>"
    return "struct<" + ",".join(f"`{name}`:{_type_of(rest)}" for name, rest in inner.items()) + ">"


def json_scalars(nodes: Column, paths: dict[str, str]) -> Column:
    """For each VARIANT of an array, a struct of the scalars at ``paths``, each as :func:`json_scalar` gives it, and the ``node`` itself.

    All are read in one pass.  Paths consist of member names and ``[0]``; none may lead on from where another one ends.
    """
    def scalar(r: Column, path: str) -> Column:
        text = r["read"]
        for step in _steps(path):
            text = F.get(text, F.lit(0)) if step == "[0]" else text[step]
        return _scalar(text, r["node"], path)

    kind = _type_of([_steps(path) for path in paths.values()])
    read = F.transform(nodes, lambda n: F.struct(n.alias("node"), F.try_variant_get(n, "$", kind).alias("read")))
    return F.transform(read, lambda r: F.struct(*[scalar(r, path).alias(name) for name, path in paths.items()], r["node"].alias("node")))
