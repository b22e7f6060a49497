"""Conversion of Python values to Spark SQL literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

Value = str | int | float | date | datetime


def literal(value: Value) -> str:
    """Format a value as a SQL literal. Floats map to ``DOUBLE`` and datetimes to ``TIMESTAMP_NTZ``."""
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def literal_list(values: Iterable[Value]) -> str:
    """Format values as comma-separated literals for ``array(...)`` or ``IN (...)``."""
    return ", ".join(literal(value) for value in values)
