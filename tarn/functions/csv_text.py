"""SQL expressions to validate, parse and format strict RFC 4180 CSV records in a string column.

Spark's `from_csv` needs the number of fields in advance and silently repairs malformed quoting.
These expressions accept any number of fields and detect malformed records. The patterns use possessive
quantifiers, so matching takes linear time and stack usage doesn't grow with field length.
"""

from __future__ import annotations

FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
RECORD = rf"\A{FIELD}(?:,{FIELD})*+\z"


def is_csv_record(text: str) -> str:
    """Return a SQL predicate that `text` is non-empty, with no unclosed or stray quotes or unquoted line breaks."""
    has_special_chars = " OR ".join(
        f"contains({text}, '{char}')" for char in ('"', r"\n", r"\r")
    )
    return f"IF({has_special_chars}, {text} RLIKE r'{RECORD}', ({text} != '') <=> TRUE)"


def split_csv_record(text: str) -> str:
    """Return SQL that splits the valid CSV record `text` into unquoted fields, preserving whitespace."""
    unquoted_field = """IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    parsed_fields = f"transform(regexp_extract_all(',' || {text}, r',({FIELD})', 1), field -> {unquoted_field})"
    return f"""IF(contains({text}, '"'), {parsed_fields}, split({text}, ','))"""


def format_csv_record(fields: str) -> str:
    """Return SQL that formats the array `fields` as a fully quoted CSV record, with nulls as empty strings."""
    escaped = f"""transform({fields}, field -> replace(field, '"', '""'))"""
    return f"""concat('"', array_join({escaped}, '","', ''), '"')"""


def empty_as_null(fields: str) -> str:
    """Return SQL that replaces empty strings in the array `fields` with null."""
    return f"transform({fields}, field -> IF(field = '', NULL, field))"
