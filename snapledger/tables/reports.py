"""Metadata and audit reports for versioned tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from snapledger.functions.hashing import FINGERPRINT_EXPR, row_hash128_exprs
from snapledger.functions.sql import exprs_to_columns, quoted
from snapledger.operators.history import list_versions
from snapledger.operators.profiling import fingerprints
from snapledger.operators.rowlog import FEED_COLUMNS, CHANGE_SIGN_EXPR
from snapledger.operators.series import SnapshotSeries
from snapledger.sources.deliveries import Deliveries
from snapledger.sources.inventory import describe_files, list_files
from snapledger.sources.small import create_local_df
from snapledger.tables.loading import loaded_date_expr
from snapledger.tables.versioned import VersionedTable

# Parse the ordinal from the _version partition directory. Adopted files are external and belong to version 0.
_ORDINAL_FROM_PATH = """CAST(coalesce(nullif(regexp_extract(file_path, '/write-[0-9a-f]+/_version=([0-9]+)/'), ''), '0')
                   AS INT) AS ordinal"""


def versions(table: VersionedTable) -> DataFrame:
    """List the commits in order with their tags, flagging the first and the latest."""
    tags_df = create_local_df(
        table.spark,
        list(table.history.tags.items()),
        "tag_name STRING, snapshot_id BIGINT",
    )
    return list_versions(
        table.history.frame(table.spark), tags_df, table.history.latest
    )


def change_feed(table: VersionedTable, order_by: str) -> DataFrame:
    """Return all inserts and deletes, sorted by the ``order_by`` column and then by version."""
    sort_columns = [
        quoted(order_by),
        "_change_ordinal",
        *table.layout.quoted_keys,
        "_change_type",
    ]
    return (
        table.changes()
        .selectExpr(*table.layout.quoted_columns, *FEED_COLUMNS)
        .orderBy(*sort_columns)
    )


def get_tagged_version_details(
    table: VersionedTable, *, only_loads: bool = False
) -> DataFrame:
    """Return the details of each tagged version; ``net_rows`` is the row count at that version.

    Set ``only_loads`` only if the table was written exclusively by snapshot or file loads. These
    flag their updates, so a table with unique keys can avoid shuffling all changed keys.
    """
    log = replace(table.log(), marked_updates=only_loads and table.unique_keys)
    return log.details().join(table.history.tag_frame(table.spark), "ordinal")


def get_file_sizes(table: VersionedTable) -> DataFrame:
    """List each committed file with its size and version ``ordinal``, without opening any files."""
    return list_files(table.spark, table.data_folders()).selectExpr(
        _ORDINAL_FROM_PATH, "*"
    )


def data_files(
    table: VersionedTable, columns: Sequence[str] | None = None
) -> DataFrame:
    """Extend :func:`get_file_sizes` with Parquet footer statistics.

    These are the row count, plus null counts and min/max values for ``columns`` (all by default).
    """
    stats_schema = StructType(
        [table.schema[name] for name in columns or table.layout.columns]
    )
    return describe_files(table.spark, table.data_folders(), stats_schema).selectExpr(
        _ORDINAL_FROM_PATH, "*"
    )


def build_storage_report(table: VersionedTable) -> DataFrame:
    """Report the row count, changed keys, and added files and bytes for each tagged version."""
    size_aggs = exprs_to_columns("count(*) AS _files", "sum(file_bytes) AS _bytes")
    version_sizes_df = get_file_sizes(table).groupBy("ordinal").agg(*size_aggs)
    return (
        get_tagged_version_details(table)
        .join(version_sizes_df, "ordinal", "left")
        .selectExpr(
            "tag_name",
            "ordinal",
            "net_rows AS total_rows",
            "inserted + updated + deleted AS changed_keys",
            "coalesce(_files, 0) AS added_files",
            "coalesce(_bytes, 0) AS added_bytes",
        )
    )


def build_delivery_report(table: VersionedTable, deliveries: Deliveries) -> DataFrame:
    """Report the ``file_date``, ``file_path`` and ``status`` of every file in a delivery folder.

    The status is ``loaded``, ``not_chosen`` or, for non-delivery files, ``ignored``. Loaded files also
    report the inserted, updated and deleted key counts for their date, and ``total_rows`` after the load.
    """
    loads_df = (
        table.log()
        .details()
        .selectExpr(
            f"{loaded_date_expr(table, 'ordinal')} AS file_date",
            "inserted",
            "updated",
            "deleted",
            "net_rows AS total_rows",
        )
    )
    status_expr = "IF(total_rows IS NULL, 'not_chosen', 'loaded') AS status"
    files_df = deliveries.files().join(loads_df, "file_date", "left")
    delivered_df = files_df.selectExpr(
        "file_date", "file_path", status_expr, *loads_df.columns[1:]
    )
    ignored_df = create_local_df(
        table.spark,
        [(path, "ignored") for path in deliveries.ignored],
        "file_path STRING, status STRING",
    )
    return delivered_df.unionByName(ignored_df, allowMissingColumns=True)


def build_reconciliation_report(
    table: VersionedTable, series: SnapshotSeries, group: str
) -> DataFrame:
    """Report ``delivered_rows``, ``stored_rows`` and ``in_sync`` for each loaded date and group.

    An INSERT and a DELETE of the same row cancel out in a fingerprint, so each version's fingerprint
    is aggregated from the commits up to it without rebuilding the version. Requires unique keys.
    """
    if not table.unique_keys:
        raise ValueError(
            "fingerprints cannot tell how many copies of a row a table holds"
        )
    group_column = quoted(group)
    stored_df = (
        table.changes()
        .selectExpr(
            group_column,
            "_change_ordinal",
            f"{CHANGE_SIGN_EXPR} AS _sign",
            *row_hash128_exprs(table.layout.columns),
        )
        .groupBy(group_column, "_change_ordinal")
        .agg(
            *exprs_to_columns(
                "sum(_sign) AS _net", "bit_xor(_high) AS _high", "bit_xor(_low) AS _low"
            )
        )
        .selectExpr(
            "*",
            f"explode(sequence(_change_ordinal, {table.history.latest})) AS _version",
        )
        .groupBy(
            *exprs_to_columns(
                f"{loaded_date_expr(table, '_version')} AS snapshot_date", group_column
            )
        )
        .agg(
            *exprs_to_columns(
                "sum(_net) AS stored_rows", f"{FINGERPRINT_EXPR} AS _stored"
            )
        )
        .filter("stored_rows > 0 AND snapshot_date IS NOT NULL")
    )
    return (
        fingerprints(series, group)
        .unionByName(stored_df, allowMissingColumns=True)
        .groupBy("snapshot_date", group_column)
        .agg(
            *exprs_to_columns(
                "coalesce(sum(key_count), 0) AS delivered_rows",
                "coalesce(sum(stored_rows), 0) AS stored_rows",
                "max(fingerprint) <=> max(_stored) AS in_sync",
            )
        )
    )
