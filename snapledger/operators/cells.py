"""Column-level analysis of the updates in a snapshot series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapledger.functions.compare import column_differs_expr, changed_cells_expr
from snapledger.functions.sql import exprs_to_columns, literal, quoted
from snapledger.functions.text import normalize_nfc, folded, collapse_spaces
from snapledger.operators.series import SnapshotSeries


def get_changed_cells(series: SnapshotSeries) -> DataFrame:
    """Return one row per update and changed column, with the old and new values."""
    changed_cells = changed_cells_expr("before", "after", series.layout.attributes)
    return series.updates().selectExpr(
        series.dated(), *series.layout.quoted_keys, f"inline({changed_cells})"
    )


def build_changelog_entries(series: SnapshotSeries) -> DataFrame:
    """Build a human-readable changelog entry for every change after the first snapshot."""

    def display_expr(image: str, column: str) -> str:
        return f"coalesce(CAST({image}.{quoted(column)} AS STRING), '(null)')"

    column_diffs = ", ".join(f"""IF({column_differs_expr("before", "after", column)},
               concat({literal(column)}, ': ', {display_expr("before", column)}, ' -> ', {display_expr("after", column)}),
               NULL)""" for column in series.layout.attributes)
    entry = f"""CASE cdc WHEN 'I' THEN 'record added' WHEN 'D' THEN 'record deleted'
                         ELSE concat_ws(', ', {column_diffs}) END"""
    month_label = (
        "format_string('%02d-%04d', month(snapshot_date), year(snapshot_date))"
    )
    return (
        series.changes()
        .filter("position > 0")
        .selectExpr(series.dated(), *series.layout.quoted_keys, f"{entry} AS entry")
        .selectExpr(
            "snapshot_date",
            *series.layout.quoted_keys,
            f"{month_label} AS month_label",
            "entry",
        )
    )


def classify_cosmetic_updates(series: SnapshotSeries) -> DataFrame:
    """Count each update's changed columns, and those that differ beyond case, whitespace and Unicode form."""
    old_normalized, new_normalized = (
        folded(collapse_spaces(normalize_nfc(value)))
        for value in ("old_value", "new_value")
    )
    return (
        get_changed_cells(series)
        .selectExpr("*", f"NOT ({old_normalized} <=> {new_normalized}) AS _is_real")
        .groupBy("snapshot_date", *series.layout.quoted_keys)
        .agg(
            *exprs_to_columns(
                "CAST(count(*) AS INT) AS changed_columns",
                "CAST(count_if(_is_real) AS INT) AS real_columns",
            )
        )
        .selectExpr("*", "real_columns = 0 AS is_cosmetic")
    )


def find_misplaced_values(series: SnapshotSeries) -> DataFrame:
    """Find values that an update moved from one column to another.

    Each destination column is paired with the first changed column that previously held its new
    value. ``swapped`` is true if the two columns exchanged values.
    """
    changed_cells = changed_cells_expr("before", "after", series.layout.attributes)
    source_cell = "get(_cells, CAST(array_position(_cells.old_value, _cell.new_value) AS INT) - 1)"
    return (
        series.updates()
        .selectExpr(
            series.dated(), *series.layout.quoted_keys, f"{changed_cells} AS _cells"
        )
        .selectExpr("*", "explode(IF(size(_cells) > 1, _cells, NULL)) AS _cell")
        .selectExpr("*", f"{source_cell} AS _source")
        .filter("_source IS NOT NULL AND _cell.new_value <> ''")
        .selectExpr(
            "snapshot_date",
            *series.layout.quoted_keys,
            "_source.column_name AS from_column",
            "_cell.column_name AS to_column",
            "_cell.new_value AS moved_value",
            "coalesce(_source.new_value = _cell.old_value, false) AS swapped",
        )
    )
