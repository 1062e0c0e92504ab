"""Quoting helpers for expressions handed to Spark as SQL text.

Building one Column object per column costs a client round trip each; for tables
with a thousand columns a single SQL expression string plans in milliseconds.
"""

from __future__ import annotations


def quote_name(name: str) -> str:
    """A column name as a back-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(value: str) -> str:
    """A Python string as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
