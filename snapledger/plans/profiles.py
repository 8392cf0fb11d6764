"""Exact and approximate data profiling jobs for detecting anomalies in deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.layout import CUSTOMER
from snapledger.operators import profiling, sketches
from snapledger.operators.series import SnapshotCalendar
from snapledger.sources.inputs import read_input
from snapledger.sources.workspace import Workspace


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and distinct counts, min, max, max length and mode per column and date."""
    snapshots = read_input(spark, data_dir, "customer_snapshots")
    return profiling.profile_columns(
        snapshots, SnapshotCalendar.of(snapshots), CUSTOMER.columns
    )


def snapshot_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between snapshots per column and entity to detect bad extracts."""
    snapshots = read_input(spark, data_dir, "customer_snapshots")
    columns = [name for name in CUSTOMER.attributes if name != "entity_id"]
    workspace = Workspace(spark, "snapshot_value_drift")
    return profiling.compute_value_drift(
        snapshots, SnapshotCalendar.of(snapshots), columns, "entity_id", workspace
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per entity and date, plus cumulative customers and row versions."""
    snapshots = read_input(spark, data_dir, "customer_snapshots")
    counts = sketches.estimate_distinct_counts(snapshots, CUSTOMER, "entity_id")
    return counts.withColumnsRenamed(
        {"key_count": "customers", "keys_so_far": "customers_so_far"}
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches for each date and use them to estimate pairwise snapshot similarity."""
    snapshot_sketches = sketches.build_snapshot_sketches(
        read_input(spark, data_dir, "customer_snapshots"), CUSTOMER
    )
    return sketches.estimate_snapshot_similarity(
        Workspace(spark, "approx_snapshot_overlap").write(
            snapshot_sketches, "summaries"
        )
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate CDC send delay quantiles per entity to tune how long a load waits for late data."""
    return sketches.estimate_delay_quantiles(
        read_input(spark, data_dir, "customer_deltas"), "entity_id"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column values that occur in at least 0.3% of rows: hot keys, placeholders and defaults."""
    snapshots = read_input(spark, data_dir, "customer_snapshots")
    return sketches.find_frequent_values(
        snapshots, CUSTOMER.columns, share=0.003, error=0.0008
    )
