"""Jobs that merge CDC records and snapshots into the customer table.

Each job that modifies the table commits only its deleted and inserted rows, as a new version
on top of ``customer_master``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from snapledger.functions.compare import Comparison
from snapledger.functions.sql import exprs_to_columns
from snapledger.layout import CUSTOMER, CUSTOMER_SCHEMA
from snapledger.operators import records
from snapledger.operators.diff import change_log
from snapledger.operators.merge import (
    MergeResult,
    apply_change_log,
    delete_keys,
    merge,
    merge_three_way,
    replace_keys,
)
from snapledger.operators.skew import repeat_rows
from snapledger.plans.common import (
    read_customer_series,
    create_customer_table_from_master,
)
from snapledger.sources.inputs import read_input
from snapledger.sources.workspace import Workspace, run_concurrently

SYNCED_COUNTRY = "DE"


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each customer's latest change: U updates an existing customer, I inserts a new one."""
    table = create_customer_table_from_master(
        spark, data_dir, Workspace(spark, "merge_upsert")
    )
    latest_changes = records.last_changes(
        read_input(spark, data_dir, "customer_deltas"), CUSTOMER
    )
    merge_result = merge(
        table.read(),
        latest_changes,
        CUSTOMER,
        update="source.cdc = 'U'",
        insert="source.cdc = 'I'",
        unique_source=True,
    )
    table.apply(merge_result.changes())
    return table.read()


def delete_flagged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete every customer that has a CDC delete record and return the remaining rows."""
    table = create_customer_table_from_master(
        spark, data_dir, Workspace(spark, "delete_flagged_customers")
    )
    deletes = read_input(spark, data_dir, "customer_deltas").filter("cdc = 'D'")
    table.apply(delete_keys(table.read(), deletes, CUSTOMER.keys), "delete")
    return table.read()


def merge_written_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the table against the earliest snapshot, write the change log and merge it in one commit.

    This splits the monthly load into two steps so the log can be inspected or exported in between.
    Like the monthly load, it uses ``Comparison.PLAIN``. Target rows with a null key are unchanged.
    """
    workspace = Workspace(spark, "merge_written_change_log")
    table = create_customer_table_from_master(spark, data_dir, workspace)
    snapshot = workspace.write(
        read_customer_series(spark, data_dir).first().state_rows(), "snapshot"
    )
    changes = change_log(table.read(), snapshot, CUSTOMER, Comparison.PLAIN).distinct()
    written_log = workspace.write(changes, "change_log")
    table.apply(
        apply_change_log(
            table.read(), written_log, CUSTOMER, unique_source=True
        ).changes()
    )
    return table.read()


def merge_sync_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synchronise one country with the earliest snapshot, restricting deletes to that country.

    Returns every existing and inserted row with its ``action``.
    """
    workspace = Workspace(spark, "merge_sync_scoped")
    table = create_customer_table_from_master(spark, data_dir, workspace)
    snapshot = read_customer_series(spark, data_dir).first().state_rows()
    merge_result = merge(
        table.read(),
        snapshot.filter(f"country_code = '{SYNCED_COUNTRY}'"),
        CUSTOMER,
        update=Comparison.EXACT.differs("target", "source", CUSTOMER.attributes),
        insert="true",
        delete_unmatched=f"target.country_code = '{SYNCED_COUNTRY}'",
        unique_source=True,
    )
    written_result = MergeResult(
        workspace.write(merge_result.outcome, "outcome"), CUSTOMER
    )
    table.apply(written_result.changes())
    return written_result.report()


def apply_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an unordered CDC batch in one commit, keeping the latest change per customer.

    Rows retain the ``change_id`` that produced them. Invalid records are quarantined.
    """
    workspace = Workspace(spark, "apply_change_records")
    schema = StructType([*CUSTOMER_SCHEMA, StructField("change_id", LongType())])
    table = create_customer_table_from_master(spark, data_dir, workspace, schema)
    deltas = read_input(spark, data_dir, "customer_deltas")
    upserts = records.last_changes(deltas, CUSTOMER).filter("cdc <> 'D'")
    changes = replace_keys(
        table.read(),
        records.filter_valid_records(deltas, CUSTOMER),
        upserts,
        CUSTOMER.keys,
    )
    run_concurrently(
        spark,
        partial(table.apply, changes),
        partial(workspace.write, records.unusable(deltas, CUSTOMER), "quarantine"),
    )
    return table.read()


def compact_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact CDC records into one net change per customer to avoid ambiguous merge matches."""
    return records.compute_net_changes(
        read_input(spark, data_dir, "customer_deltas"), CUSTOMER
    )


def merge_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with multiple changes in a daily batch and classify the impact on a merge."""
    master = read_input(spark, data_dir, "customer_master")
    deltas = read_input(spark, data_dir, "customer_deltas")
    return records.find_cardinality_violations(master, deltas, CUSTOMER)


def daily_merge_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all daily batches, commit the final table state and return daily merge metrics."""
    workspace = Workspace(spark, "daily_merge_replay")
    table = create_customer_table_from_master(spark, data_dir, workspace)
    master = table.read()
    replayed = records.replay_daily(
        master, read_input(spark, data_dir, "customer_deltas"), CUSTOMER
    )
    effects, initial_row_count = run_concurrently(
        spark, partial(workspace.write, replayed, "effects"), master.count
    )

    final_changes = effects.filter("is_final")
    upserts = repeat_rows(final_changes.filter("cdc <> 'D'"), "affected", spread=True)
    table.apply(replace_keys(master, final_changes, upserts, CUSTOMER.keys))

    daily_counts = effects.groupBy("batch_date").agg(
        *exprs_to_columns(
            "sum(IF(cdc = 'I', affected, 0)) AS inserted",
            "sum(IF(cdc = 'U', affected, 0)) AS updated",
            "sum(IF(cdc = 'D', affected, 0)) AS deleted",
            "count_if(affected = 0) AS ignored",
        )
    )
    # The unpartitioned window only processes one row per calendar day.
    cumulative_growth = "sum(inserted - deleted) OVER (ORDER BY batch_date)"
    return daily_counts.selectExpr(
        "*", f"{initial_row_count} + {cumulative_growth} AS table_rows"
    )


def sparse_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial updates, keeping the target value wherever the source value is null."""
    table = create_customer_table_from_master(
        spark, data_dir, Workspace(spark, "sparse_update_merge")
    )
    merge_result = merge(
        table.read(),
        records.get_last_non_null_values(
            read_input(spark, data_dir, "customer_deltas"), CUSTOMER
        ),
        CUSTOMER,
        update="true",
        assignments={
            name: f"coalesce(source.{name}, target.{name})"
            for name in CUSTOMER.attributes
        },
        unique_source=True,
    )
    table.apply(merge_result.changes())
    return table.read()


def three_way_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile local changes and the earliest snapshot against their common base table.

    Conflicts and customers with multiple distinct base rows are written to a separate partition
    with their base, local and remote versions for manual resolution.
    """
    reconciled = merge_three_way(
        read_input(spark, data_dir, "customer_master"),
        records.filter_valid_records(
            read_input(spark, data_dir, "customer_deltas"), CUSTOMER
        ),
        read_customer_series(spark, data_dir).first().rows,
        CUSTOMER,
    ).selectExpr("*", "outcome IN ('conflict', 'ambiguous') AS unresolved")
    sides_expr = "IF(unresolved, struct(base, local, remote), NULL) AS sides"
    outcomes = Workspace(spark, "three_way_merge").write(
        reconciled.selectExpr(
            *CUSTOMER.keys, "merged", "outcome", sides_expr, "unresolved"
        ),
        "outcomes",
        ["unresolved"],
    )
    return outcomes.filter("outcome <> 'ambiguous'").selectExpr(
        *CUSTOMER.unpack("merged"), "outcome"
    )
