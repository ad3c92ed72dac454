"""Quoting and escaping for SQL identifiers and literals."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Return `text` as an escaped SQL string literal, or NULL if it is None."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the column `name` without treating dots as nested field access."""
    return F.col(quoted(name))


def sanitize_table_name(text: str) -> str:
    """Normalize `text` to the characters that every catalog accepts in a table name."""
    return re.sub(r"[^a-z0-9]+", "_", text.lower()).strip("_")
