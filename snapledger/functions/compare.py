"""Expressions for comparing the before and after images (structs) of a row."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from snapledger.functions.sql import any_of, literal, quoted


class Comparison(Enum):
    """Comparison mode for detecting changes between two row images."""

    EXACT = "exact"
    """Null-safe comparison of every column: null equals null and differs from any other value."""

    PLAIN = "plain"
    """SQL ``<>`` comparison: at least one column must be non-null on both sides and differ.
    Changes to or from null are not detected."""

    def differs(self, old: str, new: str, columns: Sequence[str]) -> str:
        """Return a predicate, never null, that is true if two non-null structs differ in ``columns``."""
        if self is Comparison.EXACT:
            return any_of(column_differs_expr(old, new, name) for name in columns)
        any_differs = any_of(
            f"{old}.{quoted(name)} <> {new}.{quoted(name)}" for name in columns
        )
        return f"coalesce({any_differs}, false)"


def column_differs_expr(old: str, new: str, name: str) -> str:
    return f"NOT ({old}.{quoted(name)} <=> {new}.{quoted(name)})"


def changed_column_names_expr(old: str, new: str, columns: Sequence[str]) -> str:
    """Build a comma-separated list of the changed column names, in the given order."""
    name_exprs = (
        f"IF({column_differs_expr(old, new, name)}, {literal(name)}, NULL)"
        for name in columns
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def changed_cells_expr(old: str, new: str, columns: Sequence[str]) -> str:
    """Build an array of (column_name, old_value, new_value) for changed columns, with values as strings."""
    cell_exprs = (f"""IF({column_differs_expr(old, new, name)},
               array(named_struct('column_name', {literal(name)},
                                  'old_value', CAST({old}.{quoted(name)} AS STRING),
                                  'new_value', CAST({new}.{quoted(name)} AS STRING))),
               array())""" for name in columns)
    return f"concat({', '.join(cell_exprs)})"


def change_code_expr(before: str, after: str) -> str:
    """Classify a row known to have changed as ``I``, ``U`` or ``D``. A null image means the row is absent."""
    return f"CASE WHEN {after} IS NULL THEN 'D' WHEN {before} IS NULL THEN 'I' ELSE 'U' END"
