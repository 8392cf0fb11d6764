"""Jobs that build change logs and related reports from snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.compare import Comparison
from snapledger.functions.times import date_tag_expr
from snapledger.layout import ADDRESS_COLUMNS, CUSTOMER, Layout
from snapledger.operators import cells, diff, keys, movements
from snapledger.operators.profiling import fingerprints
from snapledger.operators.replay import find_stale_rows
from snapledger.plans.common import read_customer_series
from snapledger.sources.inputs import read_input
from snapledger.sources.workspace import Workspace

MASS_DELETE_SHARE = 0.6
AUDIT_SAMPLE_SIZE = 20

_ENTITY_ADDRESSES = Layout(
    columns=("entity_id", "customer_number", *ADDRESS_COLUMNS),
    keys=("customer_number", "entity_id"),
    nullable_keys=("entity_id",),
)


def change_log_plain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the stored table against the earliest raw snapshot using non-null-safe comparison.

    Keys are not cleaned and changes only to or from null are missed, as with a hand-written
    full outer join.
    """
    snapshot_df = read_customer_series(spark, data_dir).first().rows
    master_df = read_input(spark, data_dir, "customer_master")
    return diff.change_log(master_df, snapshot_df, CUSTOMER, Comparison.PLAIN)


def change_log_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inserts, updates and deletes between consecutive snapshots using null-safe comparison."""
    return read_customer_series(spark, data_dir).change_log()


def change_log_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return address changes per entity and customer. An entity change is a delete and an insert."""
    return read_customer_series(spark, data_dir, _ENTITY_ADDRESSES).change_log()


def stale_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customers left stale by non-null-safe loads, with the stale columns and first stale date."""
    return find_stale_rows(read_customer_series(spark, data_dir))


def column_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed column of each update, with the old and new values."""
    return cells.get_changed_cells(read_customer_series(spark, data_dir))


def readable_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a readable entry per changed customer and date, and write them as text partitioned by date."""
    workspace = Workspace(spark, "readable_changelog")
    entries_df = workspace.write(
        cells.build_changelog_entries(read_customer_series(spark, data_dir)), "entries"
    )
    line_expr = "concat(month_label, ': ', customer_number, ': ', entry)"
    escaped_line_expr = rf"replace(replace({line_expr}, '\r', '\\r'), '\n', '\\n')"
    text_df = entries_df.selectExpr(
        f"{date_tag_expr('snapshot_date')} AS day", escaped_line_expr
    )
    text_df.write.partitionBy("day").text(workspace.path("changelog"))
    return entries_df


def change_log_ignoring_cosmetics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify updates as substantive or cosmetic (only case, whitespace or Unicode form changed)."""
    return cells.classify_cosmetic_updates(read_customer_series(spark, data_dir))


def misplaced_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that swap or shift values between columns, which indicate extract errors."""
    return cells.find_misplaced_values(read_customer_series(spark, data_dir))


def key_guard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate keys per snapshot, which would drop or duplicate rows in a merge."""
    snapshots_df = read_input(spark, data_dir, "customer_snapshots")
    return keys.key_problems(
        snapshots_df, CUSTOMER, Workspace(spark, "key_guard_report")
    )


def entity_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each entity's customers per date, to reconcile copies and skip unchanged data."""
    fingerprints_df = fingerprints(read_customer_series(spark, data_dir), "entity_id")
    return fingerprints_df.withColumnRenamed("key_count", "customers")


def mass_delete_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all deletes, withholding those of an entity that loses most of its customers at once.

    Released and withheld deletes are written to separate partitions.
    """
    workspace = Workspace(spark, "mass_delete_guard")
    series = read_customer_series(spark, data_dir)
    counts_df = workspace.write(
        movements.summarise_deleted_and_retained(series, "entity_id"), "counts"
    )
    deletes_df = movements.compute_deletion_rates(
        counts_df, "entity_id", MASS_DELETE_SHARE
    )
    return workspace.write(deletes_df, "deletes", ["withheld"])


def change_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes and changed customers by date, entity and change type, with all subtotals."""
    totals_df = movements.compute_change_totals(
        read_customer_series(spark, data_dir), "entity_id"
    )
    return totals_df.withColumnRenamed("key_count", "customers")


def change_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 changes per date and change type, saving the population so the sample is reproducible."""
    change_log_df = read_customer_series(spark, data_dir).digested().change_log()
    population_df = change_log_df.select("snapshot_date", "cdc", "customer_number")
    saved_df = Workspace(spark, "change_audit_sample").write(
        population_df, "population"
    )
    return movements.sample_changes_for_audit(
        saved_df, "customer_number", AUDIT_SAMPLE_SIZE
    )
