"""Track the lifecycle of each key across a snapshot series.

All operators reuse the series' single shuffle by key. After that shuffle a key has at most one
row per date, which bounds the size of each per-key window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.compare import column_differs_expr, changed_column_names_expr
from snapledger.functions.sql import exprs_to_columns, quoted
from snapledger.layout import OPEN_END_DATE
from snapledger.operators.series import SnapshotSeries


def build_scd2_history(series: SnapshotSeries) -> DataFrame:
    """Build an SCD Type 2 history: one row per version, with its ``known_from`` and ``known_to`` dates."""
    key_window = f"OVER ({series.along_key})"
    known_from_expr, known_to_expr = (
        f"CAST({series.calendar.date_at(position)} AS STRING)"
        for position in ("position", "_end")
    )
    return (
        series.changes()
        .selectExpr(
            *series.layout.quoted_keys,
            "position",
            "after",
            f"lead(position) {key_window} AS _end",
            f"count_if(present) OVER ({series.along_key} ROWS UNBOUNDED PRECEDING) AS _version",
        )
        .filter("after IS NOT NULL")
        .selectExpr(
            *series.layout.unpack("after"),
            f"{known_from_expr} AS known_from",
            f"coalesce({known_to_expr}, '{OPEN_END_DATE}') AS known_to",
            "_end IS NULL AS is_current",
            "CAST(_version AS INT) AS version_no",
        )
    )


def get_last_known_rows(series: SnapshotSeries) -> DataFrame:
    """Return the last row of every key ever seen, flagged as deleted if absent from the latest snapshot."""
    key_window = f"OVER ({series.along_key})"
    return (
        series.states()
        .selectExpr(
            "*",
            f"lead(position) {key_window} IS NULL AS _is_last",
            f"min(position) OVER ({series.along_key} ROWS UNBOUNDED PRECEDING) AS _first",
        )
        .filter("_is_last")
        .selectExpr(
            *series.layout.unpack("image"),
            series.dated("_first", "first_seen"),
            f"position < {series.calendar.last} AS is_deleted",
            series.dated("position + 1", "deleted_on"),
        )
    )


def compute_attribute_ages(series: SnapshotSeries) -> DataFrame:
    """For each current key, return the date since which each attribute has had its current value."""

    def since_date_expr(name: str) -> str:
        last_change_expr = f"max(IF(arrives OR {column_differs_expr('last_image', 'image', name)}, position, NULL))"
        return series.dated(last_change_expr, quoted(f"{name}_since"))

    return (
        series.appearances()
        .groupBy(*series.layout.quoted_keys)
        .agg(
            *exprs_to_columns(
                "max(position) AS _last",
                *map(since_date_expr, series.layout.attributes),
            )
        )
        .filter(f"_last = {series.calendar.last}")
        .drop("_last")
    )


def find_reverted_updates(series: SnapshotSeries) -> DataFrame:
    """Find updates that were reverted in the next snapshot."""
    key_window = f"OVER ({series.along_key})"
    is_revert_expr = f"lag(position) {key_window} = position - 1 AND lag(before) {key_window} <=> after"
    return (
        series.updates()
        .selectExpr("*", f"{is_revert_expr} AS _undoes")
        .filter("_undoes")
        .selectExpr(
            *series.layout.quoted_keys,
            series.dated("position - 1", "changed_on"),
            series.dated("position", "reverted_on"),
            f"{changed_column_names_expr('before', 'after', series.layout.attributes)} AS reverted_columns",
        )
    )


def find_reinserted_keys(series: SnapshotSeries) -> DataFrame:
    """Find keys that were deleted and later reinserted, returning one row per gap."""
    return (
        series.digested()
        .appearances()
        .filter("last_position < position - 1")
        .selectExpr(
            *series.layout.quoted_keys,
            series.dated("last_position + 1", "deleted_on"),
            series.dated("position", "returned_on"),
            "position - last_position - 1 AS missed_snapshots",
            "image <=> last_image AS unchanged",
        )
    )


def get_most_updated_keys(series: SnapshotSeries, group: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequently updated current keys in each group."""
    quoted_group = quoted(group)
    rank_expr = f"""row_number() OVER (PARTITION BY {quoted_group}
                                   ORDER BY update_count DESC, {series.layout.key_list})"""
    update_count_expr = f"""int(count_if(NOT arrives AND NOT (image <=> last_image))
                          OVER ({series.along_key} ROWS UNBOUNDED PRECEDING)) AS update_count"""
    return (
        series.digested(group)
        .appearances()
        .selectExpr(
            *series.layout.quoted_keys,
            "position",
            f"image.{quoted_group}",
            update_count_expr,
        )
        .filter(f"position = {series.calendar.last} AND update_count > 0")
        .withColumn("place", expr(rank_expr))
        .filter(f"place <= {top_n}")
        .select(quoted_group, "place", *series.layout.quoted_keys, "update_count")
    )
