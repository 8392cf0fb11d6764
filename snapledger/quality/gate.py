"""Quality gate for snapshot loads, so an invalid row never overwrites or deletes a stored record."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.sql import array_literal, exprs_to_columns, quoted
from snapledger.layout import Layout
from snapledger.operators.keys import repeated_keys
from snapledger.operators.series import SnapshotSeries
from snapledger.operators.skew import join_lookup
from snapledger.quality.validation import Check, Validator
from snapledger.sources.workspace import Workspace


def quarantine_rows(
    series: SnapshotSeries,
    validator: Validator,
    checks: Sequence[Check],
    workspace: Workspace,
) -> DataFrame:
    """Write the raw rows excluded from a load, with a ``reason``: no_key, superseded or bad_row."""
    layout, sequence = series.layout, series.sequence
    duplicate_keys_df = workspace.write(
        repeated_keys(series.rows, layout, sequence), "repeated_keys"
    )
    reason_expr = f"""CASE WHEN NOT {layout.has_key} THEN array('no_key')
                      WHEN {sequence} < last_{sequence} THEN array('superseded')
                      WHEN {validator.fails_any(checks)} THEN array('bad_row') END"""
    quarantine_df = (
        join_lookup(series.rows, duplicate_keys_df, ["snapshot_date", *layout.keys])
        .selectExpr(
            *map(quoted, series.rows.columns), f"explode({reason_expr}) AS reason"
        )
        .selectExpr("*", f"{validator.violation_array(checks)} AS violations")
    )
    return workspace.write(quarantine_df, "quarantine")


def evaluate_snapshot_quality(
    series: SnapshotSeries, quarantine_df: DataFrame, threshold: float
) -> DataFrame:
    """Count state and invalid rows per date, setting ``skipped`` if the invalid rate exceeds ``threshold``."""
    row_counts_df = series.rows.selectExpr(
        "snapshot_date", "1 AS state_row", "0 AS bad_row"
    ).unionByName(
        quarantine_df.selectExpr(
            "snapshot_date",
            "IF(reason = 'bad_row', 0, -1) AS state_row",
            "IF(reason = 'bad_row', 1, 0) AS bad_row",
        )
    )
    return (
        row_counts_df.groupBy("snapshot_date")
        .agg(
            *exprs_to_columns(
                "sum(state_row) AS state_rows", "sum(bad_row) AS bad_rows"
            )
        )
        .selectExpr(
            "*",
            f"coalesce(try_divide(bad_rows, state_rows) > {threshold}D, false) AS skipped",
        )
    )


def apply_quality_gate(
    series: SnapshotSeries,
    validator: Validator,
    checks: Sequence[Check],
    accepted_dates: Sequence[date],
) -> SnapshotSeries:
    """Filter the series to the accepted dates; keys with an invalid row keep their previous state."""
    return replace(series.only(accepted_dates), withheld=validator.fails_any(checks))


def with_confirmed_on(
    df: DataFrame,
    quarantine_df: DataFrame,
    layout: Layout,
    loaded_dates: Sequence[date],
) -> DataFrame:
    """Add ``confirmed_on``, the latest of ``loaded_dates`` with a valid row for the key.

    Storing that date would rewrite every row on every load. A stored key appears in every snapshot
    since its insert, so the date can be derived from the few dates on which its row was invalid.
    """
    invalid_dates_df = (
        quarantine_df.filter("reason = 'bad_row'")
        .groupBy(*layout.quoted_keys)
        .agg(expr("collect_set(snapshot_date) AS _bad_dates"))
    )
    valid_dates_expr = f"array_except({array_literal(loaded_dates, 'DATE')}, coalesce(_bad_dates, array()))"
    return df.join(invalid_dates_df, list(layout.keys), "left").selectExpr(
        *layout.quoted_columns, f"array_max({valid_dates_expr}) AS confirmed_on"
    )
