"""Tables derived from snapshots or a change feed and updated incrementally by partition."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from snapledger.functions.sql import exprs_to_columns, quoted
from snapledger.operators.rowlog import CHANGE_SIGN_EXPR, RowLog
from snapledger.operators.series import SnapshotSeries
from snapledger.tables.partitioned import PartitionedTable


def write_change_log(log: PartitionedTable, series: SnapshotSeries) -> None:
    """Write the change log of a snapshot series, partitioned by date."""
    log.replace_dates(series.change_log(), "snapshot_date", series.calendar.dates)


def backfill(
    log: PartitionedTable, series: SnapshotSeries, late_date: date
) -> DataFrame:
    """Backfill a late snapshot into a stored change log and return the CDC codes that changed.

    Reads only ``late_date`` and the two adjacent dates from ``series``, and writes only the
    partitions for ``late_date`` and the next date.
    """
    logged_dates = sorted(map(date.fromisoformat, log.parts))
    previous_dates = [day for day in logged_dates if day < late_date][-1:]
    affected_dates = [late_date, *[day for day in logged_dates if day > late_date][:1]]
    join_keys = ["snapshot_date", *series.layout.keys]

    old_df = log.read(affected_dates).selectExpr(
        *map(quoted, join_keys), "cdc AS old_cdc"
    )
    changes = series.only(previous_dates + affected_dates).change_log()
    log.replace_dates(
        changes.filter(col("snapshot_date") >= late_date),
        "snapshot_date",
        affected_dates,
    )
    new_df = log.read(affected_dates).selectExpr(
        *map(quoted, join_keys), "cdc AS new_cdc"
    )
    return old_df.join(new_df, join_keys, "full").filter("NOT (old_cdc <=> new_cdc)")


def update_running_counts(counts: PartitionedTable, log: RowLog, group: str) -> None:
    """Update each group's running row count with the commits not yet processed.

    Each partition is named after the last commit ordinal it covers, so the counts and the feed
    offset are committed atomically.
    """
    group_column = quoted(group)
    last_processed_ordinal = max(map(int, counts.parts), default=-1)
    if counts.parts and log.history.latest <= last_processed_ordinal:
        return
    net_changes = (
        log.between(last_processed_ordinal, log.history.latest)
        .groupBy(
            *exprs_to_columns(
                "_commit_snapshot_id AS snapshot_id",
                group_column,
                "_change_ordinal AS ordinal",
            )
        )
        .agg(expr(f"sum({CHANGE_SIGN_EXPR}) AS net_change"))
        .filter("net_change <> 0")
    )
    if counts.parts:
        previous_totals = (
            counts.read()
            .groupBy(group_column)
            .agg(expr("sum(net_change) AS net_change"))
        )
        net_changes = net_changes.unionByName(previous_totals, allowMissingColumns=True)
    running_count_expr = f"""sum(net_change) OVER (PARTITION BY {group_column} ORDER BY ordinal NULLS FIRST
                                        ROWS UNBOUNDED PRECEDING)"""
    new_counts = net_changes.selectExpr(
        "*", f"{running_count_expr} AS running_count"
    ).filter("ordinal IS NOT NULL")
    counts.add(str(log.history.latest), new_counts)
