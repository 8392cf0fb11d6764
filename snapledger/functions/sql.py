"""Helpers for composing Spark SQL expressions from column names and Python values."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def quoted_column_list(names: Iterable[str]) -> str:
    return ", ".join(map(quoted, names))


def struct_expr(names: Iterable[str]) -> str:
    return f"struct({quoted_column_list(names)})"


def literal(value: object) -> str:
    """Format a Python value as a SQL literal. Strings are escaped, so values read from data are safe."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
        )
        return f"'{escaped}'"
    return str(value)


def array_literal(values: Iterable[object], element_type: str) -> str:
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<{element_type}>)"


def any_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def count_true_expr(conditions: Iterable[str]) -> str:
    """Return an expression that counts the conditions that are true for each row."""
    return (
        "("
        + (" + ".join(f"IF({condition}, 1, 0)" for condition in conditions) or "0")
        + ")"
    )


def unpivot_expr(names: Iterable[str], name_column: str, value_column: str) -> str:
    """Return a ``stack`` expression that unpivots columns of the same type into (name, value) rows."""
    pairs = [f"{literal(name)}, {quoted(name)}" for name in names] or ["'', ''"]
    return f"stack({len(pairs)}, {', '.join(pairs)}) AS ({name_column}, {value_column})"


def exprs_to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expression strings to columns for ``agg`` and ``groupBy``."""
    return [F.expr(expr) for expr in exprs]
