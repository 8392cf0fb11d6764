"""Jobs that load dated full snapshots into a versioned customer table."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.compare import Comparison
from snapledger.functions.sql import literal
from snapledger.layout import CUSTOMER
from snapledger.operators.history import tag_name
from snapledger.operators.lifecycle import get_last_known_rows
from snapledger.plans.common import (
    read_customer_series,
    build_customer_validator,
    create_empty_customer_table,
    create_customer_table_from_master,
)
from snapledger.quality import gate
from snapledger.sources import delimited
from snapledger.sources.files import unique_name
from snapledger.sources.inputs import read_input
from snapledger.sources.small import collect_metadata, create_local_df
from snapledger.sources.workspace import Workspace, run_concurrently
from snapledger.tables import derived, loading, reports
from snapledger.tables.catalog import CatalogEntry
from snapledger.tables.partitioned import PartitionedTable
from snapledger.tables.versioned import VersionedTable

CHANGELOG_VIEW = "customer_changes"

_REPORT_ORDER = ("snapshot_date", "last_name", "customer_number")


def monthly_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer table from the source files and return its latest version.

    ``customer_lines`` is written out as dated files and loaded into a new table with
    ``Comparison.PLAIN``, one tagged version per date. The table is published as
    ``common.customers``, replacing any existing entry, and its reports go to the same workspace.
    """
    workspace = Workspace(spark, "monthly_file_load")
    entry = CatalogEntry(spark, "common", "customers")
    entry.drop()
    table = create_empty_customer_table(spark, workspace)

    files_dir = workspace.path("files")
    lines = read_input(spark, data_dir, "customer_lines")
    delimited.lay_out_snapshot_lines(lines, files_dir, "|".join(CUSTOMER.columns))
    loading.load_files(table, files_dir, Comparison.PLAIN, line_end="\n")

    first_tag = min(table.history.tags, default=None)
    run_concurrently(
        spark,
        partial(entry.publish, table),
        partial(_write_change_reports, table, workspace),
        partial(
            workspace.write_all,
            first_version=table.read(first_tag).orderBy("last_name", "customer_number"),
            history=table.history.frame(spark).coalesce(1),
            version_details=reports.get_tagged_version_details(table),
            change_feed=reports.change_feed(table, "last_name"),
        ),
    )
    return table.read()


def single_merge_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots into the existing table, tag the new versions, and return the rows at every tag.

    Each date's updates, inserts and deletes form one commit. The new versions are then tagged
    by position, and the changes from the first version to the last are exposed as a changelog view.
    """
    workspace = Workspace(spark, "single_merge_load")
    entry = CatalogEntry(spark, "merged", "customers")
    table = create_customer_table_from_master(spark, data_dir, workspace)

    first_new_ordinal = len(table.history.commits)
    series = read_customer_series(spark, data_dir)
    dates = loading.load_snapshots(table, series, Comparison.PLAIN, tag=False)
    table.tag_by_position(dates, first_new_ordinal)

    # No carry-over rows: only loads have written to this table, and they never rewrite unchanged rows.
    log = replace(table.log(), carry_overs=False)
    if table.history.latest > 0:
        log.create_changelog_view(CHANGELOG_VIEW)
    flag_exprs = (
        "ordinal = 0 AS is_first",
        f"ordinal = {table.history.latest} AS is_latest",
    )
    run_concurrently(
        spark,
        partial(entry.publish, table, take_over=True),
        partial(
            workspace.write_all,
            version_details=log.details().selectExpr("*", *flag_exprs),
            data_files=reports.get_file_sizes(table),
            version_log=table.history.frame(spark).coalesce(1),
        ),
    )
    position_expr = f"ordinal - {first_new_ordinal} AS tag_position"
    return log.read_tags().selectExpr("tag_name", position_expr, *CUSTOMER.columns)


def named_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a catalog table's rows after a load, a rollback and a reload, plus a time travel read.

    The table is published once, while still empty. All dates but the last are loaded, the table is
    rolled back to the first, and the last is loaded on top. Each step uses only the catalog name.
    """
    workspace = Workspace(spark, "named_table_lifecycle")
    entry = CatalogEntry(spark, "lifecycle", unique_name("customers").replace("-", "_"))
    entry.publish(create_empty_customer_table(spark, workspace))
    series = read_customer_series(spark, data_dir)
    dates = series.calendar.dates

    def read_stage(stage: str, tag: str | None = None) -> DataFrame:
        table = entry.open()
        df = spark.table(entry.name) if tag is None else table.read(tag)
        return df.selectExpr(
            f"'{stage}' AS reading", f"{table.history.resolve(tag)} AS ordinal", "*"
        )

    if len(dates) < 2:
        return read_stage("loaded")
    loading.load_snapshots(entry.open(), series.only(dates[:-1]), Comparison.PLAIN)
    loaded = read_stage("loaded")
    entry.open().roll_back(tag_name(dates[0]))
    rolled_back = read_stage("rolled_back")
    loading.load_snapshots(entry.open(), series, Comparison.PLAIN)
    return reduce(
        DataFrame.union,
        [
            loaded,
            rolled_back,
            read_stage("reloaded"),
            read_stage("past", tag_name(dates[-2])),
        ],
    )


def monthly_change_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with ``Comparison.PLAIN`` and report the inserts, updates and deletes for each date."""
    workspace = Workspace(spark, "monthly_change_reports")
    table = _load_customer_table(spark, data_dir, workspace, Comparison.PLAIN)
    return _write_change_reports(table, workspace)


def monthly_load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded table's complete change feed, with full before and after row images."""
    workspace = Workspace(spark, "monthly_load_change_feed")
    table = _load_customer_table(spark, data_dir, workspace, Comparison.PLAIN)
    return reports.change_feed(table, "last_name")


def monthly_step_on_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the existing table to exactly match the earliest snapshot and return that commit's changes."""
    table = create_customer_table_from_master(
        spark, data_dir, Workspace(spark, "monthly_step_on_stored_table")
    )
    first_snapshot = read_customer_series(spark, data_dir).first()
    tag = None
    for snapshot_date in first_snapshot.calendar.dates:
        loading.synchronise(
            table, first_snapshot.state_rows().drop("snapshot_date"), snapshot_date
        )
        tag = tag_name(snapshot_date)
    return table.changes(first=1).selectExpr(
        f"CAST({literal(tag)} AS STRING) AS tag_name", *CUSTOMER.columns, "_change_type"
    )


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted load and return the resulting version history.

    The first run stops with its first date tagged, its second committed but untagged, and its third
    only staged. Each later run reopens the table: the second completes the load and the third
    is a no-op.
    """
    series = read_customer_series(spark, data_dir)
    table = create_empty_customer_table(
        spark, Workspace(spark, "load_restart_after_stop")
    )
    staged = loading.stage_snapshots(
        table, series.only(series.calendar.dates[:3]), Comparison.EXACT
    )
    loading.commit_snapshots(table, staged[:-2])
    loading.tag_loaded_dates(table)
    loading.commit_snapshots(table, staged[-2:-1])
    for _ in range(2):
        table = VersionedTable(spark, table.root)
        loading.load_snapshots(table, series)
    return reports.get_tagged_version_details(table, only_loads=True).selectExpr(
        "tag_name",
        "ordinal",
        "inserted",
        "updated",
        "deleted",
        "net_rows AS total_rows",
    )


def validated_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rows that pass the spec's null and length checks and return the table with ``confirmed_on``.

    Invalid rows are quarantined, leaving the existing customer record unchanged. A snapshot that
    exceeds the failure threshold is skipped entirely.
    """
    workspace = Workspace(spark, "validated_snapshot_load")
    series = read_customer_series(spark, data_dir)
    validator = build_customer_validator(spark, data_dir)
    checks = [
        c for c in validator.field_checks if c.validation in ("nullable", "length")
    ]

    quarantine = gate.quarantine_rows(series, validator, checks, workspace)
    quality_results = gate.evaluate_snapshot_quality(
        series, quarantine, validator.spec.failure_threshold
    )
    accepted_df = workspace.write(quality_results, "dates").filter("NOT skipped")
    accepted_dates = [
        row.snapshot_date for row in collect_metadata(accepted_df, "dates")
    ]

    table = create_empty_customer_table(spark, workspace)
    loading.load_snapshots(
        table, gate.apply_quality_gate(series, validator, checks, accepted_dates)
    )
    return gate.with_confirmed_on(table.read(), quarantine, CUSTOMER, accepted_dates)


def late_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change log without the third snapshot, backfill it, and return the corrected CDC codes."""
    series = read_customer_series(spark, data_dir)
    dates = series.calendar.dates
    log = PartitionedTable(
        spark, Workspace(spark, "late_snapshot_backfill").path("change_log")
    )
    derived.write_change_log(log, series.only(dates[:2] + dates[3:]))
    if len(dates) < 3:
        schema = (
            "snapshot_date DATE, customer_number STRING, old_cdc STRING, new_cdc STRING"
        )
        return create_local_df(spark, [], schema)
    return derived.backfill(log, series, dates[2])


def soft_delete_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the last known row for every customer, soft-deleting those missing from the latest snapshot."""
    customers = get_last_known_rows(read_customer_series(spark, data_dir))
    return Workspace(spark, "soft_delete_load").write(customers, "customers")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with ``Comparison.PLAIN`` and reconcile the table against the source by date and entity."""
    series = read_customer_series(spark, data_dir)
    table = create_empty_customer_table(spark, Workspace(spark, "load_reconciliation"))
    loading.load_snapshots(table, series, Comparison.PLAIN)
    return reports.build_reconciliation_report(table, series, "entity_id")


def data_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots and list each data file's row count, size, null counts and column bounds."""
    table = _load_customer_table(
        spark, data_dir, Workspace(spark, "data_file_inventory"), Comparison.EXACT
    )
    return table.history.tag_frame(spark).join(reports.data_files(table), "ordinal")


def version_storage_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots and report each version's row count, changes and added storage."""
    table = _load_customer_table(
        spark, data_dir, Workspace(spark, "version_storage_log"), Comparison.EXACT
    )
    return reports.build_storage_report(table).withColumnRenamed(
        "changed_keys", "changed_numbers"
    )


def _load_customer_table(
    spark: SparkSession, data_dir: str, workspace: Workspace, comparison: Comparison
) -> VersionedTable:
    table = create_empty_customer_table(spark, workspace)
    loading.load_snapshots(table, read_customer_series(spark, data_dir), comparison)
    return table


def _write_change_reports(table: VersionedTable, workspace: Workspace) -> DataFrame:
    sorted_df = loading.change_reports(table).orderBy(*_REPORT_ORDER)
    return workspace.write(sorted_df, "change_reports", ["snapshot_date"])
