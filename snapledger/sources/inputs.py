"""Schemas and readers for the input tables, each stored as a ``<name>.parquet`` file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.layout import CUSTOMER

_CUSTOMER_DDL = ", ".join(f"{name} STRING" for name in CUSTOMER.columns)
_LINES_DDL = (
    "line_id BIGINT, file_date DATE, file_name STRING, line_no INT, line_text STRING"
)

SCHEMAS = {
    "customer_snapshots": f"record_id BIGINT, snapshot_date DATE, {_CUSTOMER_DDL}",
    "customer_lines": _LINES_DDL,
    "evolving_lines": _LINES_DDL,
    "customer_master": _CUSTOMER_DDL,
    "customer_deltas": f"""
        change_id BIGINT, changed_at TIMESTAMP_NTZ, sent_at TIMESTAMP_NTZ, cdc STRING,
        {_CUSTOMER_DDL}""",
    "customer_log": f"snapshot_id BIGINT, change_type STRING, {_CUSTOMER_DDL}",
    "table_commits": """
        snapshot_id BIGINT, parent_id BIGINT, made_current_at TIMESTAMP_NTZ, operation STRING""",
    "table_tags": "tag_name STRING, snapshot_id BIGINT",
    "customer_requests": """
        request_id BIGINT, kind STRING, customer_number STRING, as_of TIMESTAMP_NTZ""",
    "portfolio_records": """
        record_id BIGINT, delivery_date DATE,
        gs07_idempr STRING, gs07_idempr2 STRING, gs07_cartetip STRING, gs07_fecmodi STRING""",
    "portfolio_lines": "line_id BIGINT, delivery_date DATE, line_text STRING",
    "field_specs": """
        field_name STRING, target_name STRING, is_nullable BOOLEAN,
        min_value STRING, max_value STRING, formats ARRAY<STRING>, max_length INT,
        severity STRING, validation_severities ARRAY<STRUCT<validation: STRING, severity: STRING>>,
        consistency_checks STRING, is_excluded BOOLEAN, anonymization_strategy STRING""",
}


def input_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, inferring its schema if none is declared."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(input_path(data_dir, table_name))
