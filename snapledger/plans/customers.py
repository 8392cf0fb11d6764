"""Customer and entity history jobs built on the snapshot series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.operators import identity, lifecycle, movements
from snapledger.plans.common import read_customer_series
from snapledger.sources.inputs import read_input
from snapledger.sources.workspace import ScratchSpace, Workspace

PLACEHOLDER_NUMBER = "0000000000"
PERSON_COLUMNS = ("last_name", "first_name", "birth_date")
SAME_PERSON_RULES = (
    ("first_name", "birth_date", "last_name"),
    ("first_name", "birth_date", "postal_code", "street"),
)


def validity_interval_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history with one row per customer version and the interval it was known for."""
    intervals = lifecycle.build_scd2_history(read_customer_series(spark, data_dir))
    return Workspace(spark, "validity_interval_history").write(intervals, "history")


def column_last_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each attribute last changed for every current customer."""
    return lifecycle.compute_attribute_ages(read_customer_series(spark, data_dir))


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates reverted in the next snapshot, which often indicate a faulty extract."""
    return lifecycle.find_reverted_updates(read_customer_series(spark, data_dir))


def returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who were deleted and later reinserted, flagging those that are unchanged."""
    return lifecycle.find_reinserted_keys(read_customer_series(spark, data_dir))


def most_changed_customers(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` customers per entity by update count."""
    return lifecycle.get_most_updated_keys(
        read_customer_series(spark, data_dir), "entity_id", places
    )


def entity_movement_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each entity's customer count from one snapshot to the next."""
    return movements.compute_movement_balance(
        read_customer_series(spark, data_dir), "entity_id"
    )


def entity_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transfers by snapshot, source entity and target entity."""
    transfers = movements.count_group_transfers(
        read_customer_series(spark, data_dir), "entity_id"
    )
    return transfers.toDF(
        "snapshot_date", "from_entity", "to_entity", "customers", "share"
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the retained and unchanged customers of each monthly cohort per snapshot."""
    return movements.compute_cohort_retention(read_customer_series(spark, data_dir))


def valid_as_known_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers valid on each date as of each snapshot, showing restatements from backdated changes."""
    series = read_customer_series(spark, data_dir)
    counts = movements.compute_restated_counts(
        series, "valid_from_date", "valid_to_date"
    )
    return counts.withColumnRenamed("key_count", "customers")


def renumbering_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customers reinserted under a new customer number to their final number."""
    with ScratchSpace(spark) as scratch:
        chains = identity.find_key_changes(
            read_customer_series(spark, data_dir), PERSON_COLUMNS, scratch
        )
        return Workspace(spark, "renumbering_chains").write(chains, "chains")


def reformatted_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spurious delete/insert pairs caused by padding a customer number or stripping its leading zeros."""
    return identity.find_reformatted_keys(read_customer_series(spark, data_dir))


def same_person_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer numbers by person across all snapshots, allowing for address and name changes."""
    snapshots = read_input(spark, data_dir, "customer_snapshots")
    customers = snapshots.filter(f"customer_number <> '{PLACEHOLDER_NUMBER}'")
    with ScratchSpace(spark) as scratch:
        groups = identity.cluster_linked_keys(
            customers, "customer_number", SAME_PERSON_RULES, scratch
        )
        return Workspace(spark, "same_person_groups").write(groups, "groups")
