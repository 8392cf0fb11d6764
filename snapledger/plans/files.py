"""Jobs that read, audit and export customer data files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.parsing import parse_date
from snapledger.functions.sql import count_true_expr
from snapledger.layout import CUSTOMER, CUSTOMER_SCHEMA, OPEN_END_DATE
from snapledger.operators.ordering import FILE_POSITION_EXPR, sort_salted, with_rank
from snapledger.operators.skew import join_lookup
from snapledger.plans.common import read_customer_series
from snapledger.sources import delimited
from snapledger.sources.deliveries import Deliveries
from snapledger.sources.inputs import read_input
from snapledger.sources.workspace import Workspace, run_concurrently

_DATE_COLUMNS = ("valid_from_date", "valid_to_date", "birth_date")


def read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the input lines to files and read them back, mapping fields to the declared schema by position."""
    workspace = Workspace(spark, "read_snapshot_files")
    files_dir = workspace.path("files")
    lines = read_input(spark, data_dir, "customer_lines")
    file_names = (
        lines.select("file_name")
        .distinct()
        .selectExpr("*", f"{delimited.file_key('file_name')} AS file")
    )
    _, file_name_lookup = run_concurrently(
        spark,
        partial(
            delimited.lay_out_snapshot_lines,
            lines,
            files_dir,
            "|".join(CUSTOMER.columns),
        ),
        partial(workspace.write, file_names, "file_names"),
    )
    raw_df = delimited.read_delimited(
        Deliveries.find(spark, files_dir), CUSTOMER_SCHEMA, line_end="\n"
    )
    keyed_df = raw_df.selectExpr(
        "*", f"{delimited.file_key_from_path('file_path')} AS file"
    )
    return join_lookup(keyed_df, file_name_lookup, ["file"]).select(
        "file_date", "file_name", *CUSTOMER.columns
    )


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and count lines that are blank, have too few or too many fields, or lack a key."""
    return delimited.audit_lines(
        read_input(spark, data_dir, "customer_lines"), CUSTOMER
    )


def export_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each date's state as pipe-delimited files and read them back."""
    export_dir = Workspace(spark, "export_snapshot_files").path("export")
    series = read_customer_series(spark, data_dir)
    export_df = series.state_rows().filter("customer_number <> ''")
    delimited.export_delimited(
        export_df, "snapshot_date", series.calendar.dates, export_dir
    )
    return delimited.read_export(spark, export_dir, CUSTOMER_SCHEMA, "snapshot_date")


def typed_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer master with parsed dates, an ``open_ended`` flag and a per-row count of invalid dates."""
    parsed_df = read_input(spark, data_dir, "customer_master").selectExpr(
        "*",
        *(f"{parse_date(name)} AS _{name}" for name in _DATE_COLUMNS),
        f"valid_to_date <=> '{OPEN_END_DATE}' AS open_ended",
    )
    date_exprs = {name: f"_{name}" for name in _DATE_COLUMNS}
    date_exprs["valid_to_date"] = "IF(open_ended, NULL, _valid_to_date)"
    invalid_count_expr = count_true_expr(
        f"{name} IS NOT NULL AND _{name} IS NULL" for name in _DATE_COLUMNS
    )
    typed_df = parsed_df.selectExpr(
        *(f"{date_exprs.get(name, name)} AS {name}" for name in CUSTOMER.columns),
        "open_ended",
        f"{invalid_count_expr} AS bad_dates",
    )
    return Workspace(spark, "typed_customer_table").write(typed_df, "customers")


def sorted_customer_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full customer master sorted by last name, with each row's ``sort_rank``."""
    workspace = Workspace(spark, "sorted_customer_listing")
    master_df = read_input(spark, data_dir, "customer_master").selectExpr(
        "*", FILE_POSITION_EXPR
    )
    ranked_df = with_rank(master_df, ["last_name"], "sort_rank", workspace)
    sorted_df = sort_salted(ranked_df, ["sort_rank"]).selectExpr(
        "sort_rank", *CUSTOMER.columns
    )
    return workspace.write(sorted_df, "listing")
