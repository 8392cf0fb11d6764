"""Load dated full snapshots into a versioned table, one version per date."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from snapledger import settings
from snapledger.functions.compare import Comparison
from snapledger.functions.sql import array_literal
from snapledger.operators.diff import images_to_changes, diff_rows
from snapledger.operators.history import tag_name
from snapledger.operators.keys import find_key_violations
from snapledger.operators.replay import replay, replay_onto_rows
from snapledger.operators.series import SnapshotCalendar, SnapshotSeries
from snapledger.operators.skew import HotKeys
from snapledger.sources.delimited import read_delimited
from snapledger.sources.deliveries import Deliveries
from snapledger.sources.workspace import ScratchSpace
from snapledger.tables.partitioned import PartitionedTable
from snapledger.tables.versioned import StagedVersion, VersionedTable

_SNAPSHOT_LABEL_PREFIX = "snapshot "


def get_loaded_dates(table: VersionedTable) -> dict[date, int]:
    """Return the commit ordinal of each loaded snapshot date."""
    return {
        date.fromisoformat(label.removeprefix(_SNAPSHOT_LABEL_PREFIX)): ordinal
        for ordinal, label in enumerate(table.labels)
        if label and label.startswith(_SNAPSHOT_LABEL_PREFIX)
    }


def loaded_date_expr(table: VersionedTable, ordinal_expr: str) -> str:
    """Return a SQL expression for a version's snapshot date, which is null if it was not a snapshot load."""
    dates_by_ordinal = {
        ordinal: day for day, ordinal in get_loaded_dates(table).items()
    }
    return f"get({array_literal(map(dates_by_ordinal.get, range(len(table.labels))), 'DATE')}, {ordinal_expr})"


def get_pending_dates(table: VersionedTable, dates: Sequence[date]) -> list[date]:
    """Return the dates not yet loaded. Raise if one predates the latest load, as it would revert the table."""
    loaded_dates = get_loaded_dates(table)
    pending_dates = sorted(day for day in dates if day not in loaded_dates)
    if pending_dates and loaded_dates and pending_dates[0] < max(loaded_dates):
        raise ValueError(
            f"the snapshot of {pending_dates[0]} is older than that of {max(loaded_dates)}"
        )
    return pending_dates


def load_snapshots(
    table: VersionedTable,
    series: SnapshotSeries,
    comparison: Comparison = Comparison.EXACT,
    *,
    tag: bool = True,
) -> list[date]:
    """Load the pending snapshots and return their dates.

    New keys are inserted, missing keys are deleted, and a stored row is fully replaced when
    ``comparison`` finds a difference. The load is idempotent: a retry after any interruption
    finishes the remaining work, and is a no-op if there is none.
    """
    pending_series = series.only(get_pending_dates(table, series.calendar.dates))
    commit_snapshots(table, stage_snapshots(table, pending_series, comparison))
    if tag:
        tag_loaded_dates(table)
    return list(pending_series.calendar.dates)


def load_files(
    table: VersionedTable,
    folder: str,
    comparison: Comparison = Comparison.EXACT,
    *,
    dates: Iterable[date] | None = None,
    pattern: str = "*.csv",
    **read_options: object,
) -> list[date]:
    """Load pending snapshots from the dated delimited files in ``folder`` and return their dates.

    Only files matching ``pattern`` and, if given, ``dates`` are loaded. Other files are never
    opened, and undated or unmatched files are logged.

    Identical rows are deduplicated. Rows without a key are skipped, and a key with conflicting rows
    on one date is left unchanged; both are recorded in :func:`get_key_violation_log`. This validation
    pass shuffles only keys and hashes, and also detects hot keys. The full rows are shuffled once.
    """
    deliveries = Deliveries.find(table.spark, folder, pattern)
    pending_dates = get_pending_dates(
        table, (deliveries if dates is None else deliveries.only(dates)).dates
    )
    staged_versions = []
    if pending_dates:
        layout = table.layout
        threshold = settings.get_hot_key_threshold(table.spark)
        df = read_delimited(
            deliveries.only(pending_dates), table.schema, **read_options
        )
        df = df.withColumnRenamed("file_date", "snapshot_date")
        violations = get_key_violation_log(table)
        violations.replace_dates(
            find_key_violations(df, layout, threshold), "snapshot_date", pending_dates
        )
        hot_keys = HotKeys.among(
            violations.read(pending_dates).filter(
                f"{layout.has_key} AND row_count >= {threshold}"
            ),
            layout.keys,
        )
        series = SnapshotSeries(
            df,
            layout,
            SnapshotCalendar(tuple(pending_dates)),
            sequence=None,
            hot=hot_keys,
        )
        staged_versions = stage_snapshots(table, series, comparison)
    commit_snapshots(table, staged_versions)
    tag_loaded_dates(table)
    return pending_dates


def get_key_violation_log(table: VersionedTable) -> PartitionedTable:
    """Return the table of key violations found by :func:`load_files`, partitioned by date."""
    return PartitionedTable(table.spark, f"{table.root}/key_problems")


def stage_snapshots(
    table: VersionedTable, series: SnapshotSeries, comparison: Comparison
) -> list[tuple[date, StagedVersion]]:
    """Compute and stage the changes for all dates at once. They are invisible to readers until committed."""
    if not series.calendar:
        return []

    def stage_changes(images_df: DataFrame) -> list[tuple[date, StagedVersion]]:
        changes = images_to_changes(images_df, series.layout, "position AS _position")
        return list(
            zip(
                series.calendar.dates,
                table.stage(changes, len(series.calendar), "_position"),
            )
        )

    if not table.history.commits:
        return stage_changes(replay(series, comparison))
    if table.unique_keys:
        return stage_changes(
            replay(replace(series, opening=table.replay_log().as_upserts()), comparison)
        )
    with ScratchSpace(table.spark) as scratch:
        return stage_changes(
            replay_onto_rows(series, comparison, table.read(), scratch)
        )


def commit_snapshots(
    table: VersionedTable, staged_versions: Sequence[tuple[date, StagedVersion]]
) -> None:
    for day, version in staged_versions:
        table.commit(
            version,
            "overwrite" if version.ordinal else "append",
            f"{_SNAPSHOT_LABEL_PREFIX}{day}",
        )
    table.refresh_names()


def tag_loaded_dates(table: VersionedTable) -> None:
    """Create a ``yyyy_MM_dd`` tag for each loaded date that does not have one."""
    commits = table.history.commits
    tags = table.history.tags
    table.create_tags(
        {
            day: commits[ordinal].snapshot_id
            for day, ordinal in get_loaded_dates(table).items()
            if tag_name(day) not in tags
        }
    )


def synchronise(
    table: VersionedTable, snapshot_df: DataFrame, snapshot_date: date
) -> None:
    """Commit the minimal changes that make the table match ``snapshot_df``, as one tagged version.

    Unlike a load, this also removes extra duplicates of a key. The operation is idempotent.
    """
    if get_pending_dates(table, [snapshot_date]):
        changes = diff_rows(
            table.read(), snapshot_df, table.layout, spread=bool(table.replay_log().hot)
        )
        table.apply(changes, label=f"{_SNAPSHOT_LABEL_PREFIX}{snapshot_date}")
    tag_loaded_dates(table)


def change_reports(table: VersionedTable, since: int = 0) -> DataFrame:
    """Return the changes loaded from ordinal ``since`` onward: ``snapshot_date``, the data columns and ``cdc``.

    The report is derived from the committed changes, so it needs no second comparison and is always
    consistent with the table. Deletes carry only their key.
    """
    layout = table.layout
    return (
        table.changes(since)
        .filter("_change_type = 'INSERT' OR NOT _is_update")
        .selectExpr(
            f"{loaded_date_expr(table, '_change_ordinal')} AS snapshot_date",
            *layout.unpack(f"IF(_change_type = 'INSERT', {layout.image}, NULL)"),
            "CASE WHEN _is_update THEN 'U' WHEN _change_type = 'INSERT' THEN 'I' ELSE 'D' END AS cdc",
        )
        .filter("snapshot_date IS NOT NULL")
    )
