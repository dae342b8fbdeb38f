"""Scalar column functions shared by the shredders, rules and exports."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reqflow.messages import MESSAGE_SEPARATOR

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"
_WHOLE = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"


def code_key(c: Column) -> Column:
    """Comparison key for codes: letter case and trailing spaces do not matter."""
    return F.upper(F.rtrim(c))


def cut(c: Column, n: int) -> Column:
    """First ``n`` characters, as a fixed-width text column stores them."""
    return F.left(c, F.lit(n))


def blank_to_null(c: Column) -> Column:
    """Null for an empty string or one made only of spaces; other strings unchanged."""
    return F.when(F.rtrim(c) != "", c)


def full_name(given: Column, family: Column) -> Column:
    """``given`` + one space + ``family``; null when either part is null."""
    return F.concat(given, F.lit(" "), family)


def append_message(old: Column, new: str | Column) -> Column:
    """Append a message after ``; `` when there is an earlier one."""
    new_col = F.lit(new) if isinstance(new, str) else new
    return F.when(old.isNull(), new_col).otherwise(F.concat(old, F.lit(MESSAGE_SEPARATOR), new_col))


def account_type(c: Column) -> Column:
    """Account type with every ``Account-`` removed, in any letter case."""
    return F.regexp_replace(c, "(?i)Account-", "")


def where_once(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` for which ``condition`` holds, for columns that are costly to make.

    Spark moves a filter below the columns it tests and makes them again for it, once for
    each mention.  A null array gives no row either, and is made from finished columns.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*df.columns)))))


def split_codes(c: Column, sep: str = ",") -> Column:
    """Split a delimited list, keeping empty pieces, and trim spaces around each piece."""
    return F.transform(F.split(c, re.escape(sep), -1), lambda t: F.trim(t))


def valid_iso_date(text: Column) -> Column:
    """True when the text spells a real date as ``yyyy-MM-dd``, optionally followed by a time."""
    return text.rlike(_ISO_DATE) & F.substring(text, 1, 10).try_cast("date").isNotNull()


def iso_date(text: Column) -> Column:
    """The date that the text spells as ``yyyy-MM-dd``, any time part dropped; else null."""
    return F.when(text.rlike(_ISO_DATE), F.substring(text, 1, 10).try_cast("date"))


def money(text: Column) -> Column:
    """A number or numeric string as ``decimal(10,2)``, rounded half away from zero.

    Null when blank, not numeric, or too large for ``decimal(10,2)``.
    """
    return text.try_cast("decimal(10,2)")


def short_int(text: Column) -> Column:
    """A whole number within -32768..32767 as a short; null otherwise."""
    value = text.try_cast("decimal(38,6)")
    return F.when(text.rlike(_WHOLE), value).try_cast("smallint")


def format_date(c: Column) -> Column:
    """``MM/dd/yyyy``."""
    return F.date_format(c, "MM/dd/yyyy")


def format_stamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss:SSS`` on a 24-hour clock."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss:SSS")


def index_file_name(name: Column, account: Column, mrn: Column) -> Column:
    """``<name>_<account>_<mrn>.DAT``: a null part is empty, path separators become ``_``."""
    raw = F.concat(
        F.coalesce(name, F.lit("")), F.lit("_"),
        F.coalesce(account, F.lit("")), F.lit("_"),
        F.coalesce(mrn, F.lit("")), F.lit(".DAT"),
    )
    return F.regexp_replace(raw, r"[/\\]", "_")
