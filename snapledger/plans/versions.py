"""History, time travel and maintenance jobs for the table stored in ``customer_log``.

Commits are stored in ``table_commits`` and tags in ``table_tags``. Jobs that modify the table
write to a copy and leave the input unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.sql import quoted_column_list
from snapledger.layout import CUSTOMER, CUSTOMER_SCHEMA
from snapledger.operators import audit
from snapledger.operators.history import (
    History,
    Version,
    list_versions,
    request_daily_tags,
)
from snapledger.operators.merge import split_by_keys
from snapledger.operators.rowlog import RowLog
from snapledger.sources.inputs import read_input
from snapledger.sources.workspace import Workspace
from snapledger.tables.derived import update_running_counts
from snapledger.tables.partitioned import PartitionedTable
from snapledger.tables.versioned import VersionedTable

YEAR_START_TAG = "2024_01_01"
QUARTER_END_TAG = "2024_04_01"
CHANGELOG_VIEW = "customer_changelog"

logger = logging.getLogger(__name__)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List versions in commit order with their tags, flagging the first and the latest."""
    history = History.read(read_input(spark, data_dir, "table_commits"))
    return list_versions(
        history.frame(spark), read_input(spark, data_dir, "table_tags"), history.latest
    )


def version_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and rewritten rows and inserted, updated and deleted customers per version."""
    return _read_customer_log(spark, data_dir).details()


def tag_daily_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each day's last version with its date, and write both the new and existing tags."""
    commits_df = read_input(spark, data_dir, "table_commits")
    tags_df = request_daily_tags(commits_df, read_input(spark, data_dir, "table_tags"))
    return Workspace(spark, "tag_daily_versions").write(tags_df, "table_tags.parquet")


def read_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest version of the table."""
    return _read_customer_log(spark, data_dir).read()


def read_as_of_tag(
    spark: SparkSession, data_dir: str, tag: str = YEAR_START_TAG
) -> DataFrame:
    """Read the table as of a tag. Log a warning and return no rows if the tag is unknown."""
    log = _read_customer_log(spark, data_dir, with_tags=True)
    return log.read(tag) if _tags_exist(log, tag) else log.read().limit(0)


def read_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the table as of every tag in a single pass over the log."""
    return _read_customer_log(spark, data_dir, with_tags=True).read_tags()


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each audit request, look up the customer's rows as of the requested time."""
    requests_df = read_input(spark, data_dir, "customer_requests").filter(
        "kind = 'lookup'"
    )
    return audit.lookup_as_of(
        _read_customer_log(spark, data_dir),
        requests_df,
        Workspace(spark, "point_in_time_lookup"),
    )


def current_row_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the load that introduced each current row, ignoring rewrites that left it unchanged."""
    return audit.get_row_provenance(_read_customer_log(spark, data_dir))


def change_feed_first_rows(
    spark: SparkSession, data_dir: str, rows: int = 100
) -> DataFrame:
    """Return the first page of the raw change feed, ordered by last name and version."""
    sort_columns = ["last_name", "_change_ordinal", "_change_type", *CUSTOMER.columns]
    page_df = (
        _read_customer_log(spark, data_dir).feed.orderBy(*sort_columns).limit(rows)
    )
    return page_df.selectExpr(
        f"row_number() OVER (ORDER BY {quoted_column_list(sort_columns)}) AS row_no",
        "*",
    )


def changelog_between_versions(
    spark: SparkSession, data_dir: str, start: Version = None, end: Version = None
) -> DataFrame:
    """Return the row changes from ``start`` (exclusive) to ``end`` (inclusive).

    The range defaults to the first and last versions. The result is also registered as the
    ``customer_changelog`` view.
    """
    log = _read_customer_log(spark, data_dir, with_tags=str in (type(start), type(end)))
    return log.create_changelog_view(CHANGELOG_VIEW, start, end)


def changelog_update_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed as inserts, deletes, and before/after image pairs for updates."""
    return _read_customer_log(spark, data_dir).update_pairs()


def net_changes_between_tags(
    spark: SparkSession,
    data_dir: str,
    start: str = YEAR_START_TAG,
    end: str = QUARTER_END_TAG,
) -> DataFrame:
    """Compute net changes between two tags. Log a warning and return no rows if either is unknown."""
    log = _read_customer_log(spark, data_dir, with_tags=True)
    versions = (start, end) if _tags_exist(log, start, end) else (None, None)
    return log.net_difference(*versions).selectExpr(
        *CUSTOMER.columns,
        "IF(_net > 0, 'INSERT', 'DELETE') AS _change_type",
        "abs(_net) AS copies",
    )


def rollback_to_tag(
    spark: SparkSession, data_dir: str, tag: str = QUARTER_END_TAG
) -> DataFrame:
    """Roll back a copy of the table to a tag in one new commit, and return that commit's rows.

    The copy preserves the committed log rows, including unmatched DELETEs, so the new commit
    also compensates for those.
    """
    log = _read_customer_log(spark, data_dir, with_tags=True)
    commit_count = len(log.history.commits)
    table = _copy(log, Workspace(spark, "rollback_to_tag"))
    if _tags_exist(log, tag):
        table.roll_back(tag)
    return table.changes(commit_count).selectExpr(
        *CUSTOMER.columns, "_change_type", "_change_ordinal"
    )


def expire_old_versions(
    spark: SparkSession, data_dir: str, recent: int = 10
) -> DataFrame:
    """Copy the table, retaining only tagged and recent versions, and return the copy's log."""
    log = _read_customer_log(spark, data_dir, with_tags=True)
    commit_count = len(log.history.commits)
    retained_ordinals = {
        *log.history.tag_ordinals().values(),
        *range(max(commit_count - recent, 0), commit_count),
    }
    table = _copy(
        log, Workspace(spark, "expire_old_versions"), sorted(retained_ordinals)
    )
    return table.changes().selectExpr(
        "_commit_snapshot_id AS snapshot_id",
        "_change_type AS change_type",
        *CUSTOMER.columns,
    )


def log_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uncommitted writes and deletes with no matching row."""
    raw_log_df = read_input(spark, data_dir, "customer_log")
    return audit.check_integrity(raw_log_df, _read_customer_log(spark, data_dir))


def erase_customers_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log without customers who requested erasure, verify it, and return the receipt."""
    workspace = Workspace(spark, "erase_customers_from_history")
    requests_df = read_input(spark, data_dir, "customer_requests").filter(
        "kind = 'erase'"
    )
    raw_log_df = read_input(spark, data_dir, "customer_log")
    removed_df, retained_df = split_by_keys(raw_log_df, requests_df, CUSTOMER.keys)
    written_df = workspace.write(retained_df, "customer_log.parquet")
    unerased_df, _ = split_by_keys(written_df, requests_df, CUSTOMER.keys)
    if not unerased_df.isEmpty():
        raise RuntimeError("the written log still holds erased customers")
    return audit.build_erasure_receipt(
        audit.aggregate_erasure_requests(requests_df, CUSTOMER), removed_df, CUSTOMER
    )


def incremental_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update customer counts per entity from the change feed in two batches, older half first."""
    log = _read_customer_log(spark, data_dir)
    root = Workspace(spark, "incremental_entity_counts").path("counts")
    commits = log.history.commits
    midpoint_snapshot_id = (
        commits[log.history.latest // 2].snapshot_id if commits else None
    )
    for version in (midpoint_snapshot_id, None):
        update_running_counts(
            PartitionedTable(spark, root), log.until(version), "entity_id"
        )
    return PartitionedTable(spark, root).read()


def _read_customer_log(
    spark: SparkSession, data_dir: str, with_tags: bool = False
) -> RowLog:
    commits_df = read_input(spark, data_dir, "table_commits")
    history = History.read(
        commits_df, read_input(spark, data_dir, "table_tags") if with_tags else None
    )
    return RowLog.of_raw(read_input(spark, data_dir, "customer_log"), CUSTOMER, history)


def _tags_exist(log: RowLog, *tags: str) -> bool:
    unknown_tags = [tag for tag in tags if tag not in log.history.tag_ordinals()]
    for tag in unknown_tags:
        logger.warning("the tag %s is missing or names an unknown commit", tag)
    return not unknown_tags


def _copy(
    log: RowLog, workspace: Workspace, retained_ordinals: Sequence[int] | None = None
) -> VersionedTable:
    root = workspace.path("customers")
    table = VersionedTable.create(log.spark, root, CUSTOMER_SCHEMA, CUSTOMER.keys)
    table.copy_history(log, retained_ordinals)
    return table
