"""Column functions: JSON access, code comparison, text and date formatting."""

from reqflow.functions.columns import (
    account_type,
    append_message,
    blank_to_null,
    code_key,
    cut,
    format_date,
    format_stamp,
    full_name,
    index_file_name,
    iso_date,
    money,
    short_int,
    split_codes,
    valid_iso_date,
    where_once,
)
from reqflow.functions.json import (
    elements,
    is_object,
    json_fragment,
    json_scalar,
    json_scalars,
    json_text,
    parse_document,
    read_json,
)

__all__ = [
    "account_type", "append_message", "blank_to_null", "code_key", "cut", "elements",
    "format_date", "format_stamp", "full_name", "index_file_name", "is_object", "iso_date",
    "json_fragment", "json_scalar", "json_scalars", "json_text", "money", "parse_document", "read_json", "short_int",
    "split_codes", "valid_iso_date", "where_once",
]
