"""Schema evolution jobs for a customer feed whose columns change between dates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapledger.layout import CUSTOMER
from snapledger.operators.columns import compute_schema_change_impact
from snapledger.operators.keys import repeated_keys
from snapledger.sources import delimited
from snapledger.sources.deliveries import Deliveries
from snapledger.sources.headed import HeaderDrivenFeed
from snapledger.sources.inputs import read_input
from snapledger.sources.small import create_local_df
from snapledger.sources.workspace import Workspace, run_concurrently
from snapledger.tables.evolving import EvolvingTable

(_KEY,) = CUSTOMER.keys


def schema_evolution_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files whose headers define their columns, and read every version with the latest schema.

    Also writes each version's columns, the dates skipped for a missing key column, and counts of
    rows dropped as null-keyed or superseded, per date and customer number.
    """
    workspace = Workspace(spark, "schema_evolution_load")
    files_dir = workspace.path("files")
    delimited.write_numbered_lines(
        read_input(spark, data_dir, "evolving_lines"), files_dir
    )
    feed = HeaderDrivenFeed.of(
        delimited.read_numbered_lines(Deliveries.find(spark, files_dir)),
        _KEY,
        workspace,
    )
    table = EvolvingTable(spark, workspace.path("customers"), _KEY)
    dropped_counts = repeated_keys(feed.rows({}), CUSTOMER, "line_id").selectExpr(
        "snapshot_date",
        _KEY,
        f"IF({_KEY} IS NULL, 'no_key', 'superseded') AS reason",
        f"row_count - IF({_KEY} IS NULL, 0, 1) AS unused_rows",
    )
    skipped = create_local_df(
        spark, [(file_date,) for file_date in feed.skipped], "file_date DATE"
    )
    run_concurrently(
        spark,
        partial(table.load, feed),
        partial(workspace.write_all, unused_rows=dropped_counts, skipped_dates=skipped),
    )
    workspace.write(table.column_history(), "column_history")
    return table.cells()


def schema_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values affected by each added or dropped column and identify likely renames before loading."""
    lines = read_input(spark, data_dir, "evolving_lines")
    return compute_schema_change_impact(
        HeaderDrivenFeed.of(lines, _KEY, Workspace(spark, "schema_change_impact"))
    )
