"""Input readers and table setup shared across jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from snapledger.layout import CUSTOMER, CUSTOMER_SCHEMA, Layout
from snapledger.operators.series import SnapshotSeries
from snapledger.quality.spec import FeedSpec
from snapledger.quality.validation import Validator
from snapledger.sources.inputs import input_path, read_input
from snapledger.sources.workspace import Workspace
from snapledger.tables.versioned import VersionedTable


def read_customer_series(
    spark: SparkSession, data_dir: str, layout: Layout = CUSTOMER
) -> SnapshotSeries:
    return SnapshotSeries.of(read_input(spark, data_dir, "customer_snapshots"), layout)


def create_empty_customer_table(
    spark: SparkSession, workspace: Workspace
) -> VersionedTable:
    table_path = workspace.path("customers")
    return VersionedTable.create(
        spark, table_path, CUSTOMER_SCHEMA, CUSTOMER.keys, unique_keys=True
    )


def create_customer_table_from_master(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    schema: StructType = CUSTOMER_SCHEMA,
) -> VersionedTable:
    """Create a table whose first version references ``customer_master`` without copying or modifying it."""
    master_path = input_path(data_dir, "customer_master")
    table_path = workspace.path("customers")
    return VersionedTable.create(
        spark, table_path, schema, CUSTOMER.keys, adopt=master_path
    )


def build_customer_validator(spark: SparkSession, data_dir: str) -> Validator:
    """Build a validator for the customer snapshots from the checks declared in ``field_specs``."""
    field_specs_df = read_input(spark, data_dir, "field_specs")
    feed_spec = FeedSpec.from_table("customers", field_specs_df, CUSTOMER.columns)
    return Validator(spark, feed_spec, "snapshot_date")
