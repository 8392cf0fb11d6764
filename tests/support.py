"""Test helpers: a small example table and utilities to compare Spark results with DuckDB and Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from snapledger import Layout, SnapshotSeries, VersionedTable, settings
from snapledger.sources.inputs import SCHEMAS
from snapledger.sources.small import create_local_df

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    settings.HOT_KEY_THRESHOLD: "20",
}
"""Force large-table query plans: disable automatic broadcast joins and set the hot key threshold to 20 rows."""

PEOPLE = Layout(("id", "name", "city"), ("id",))
PEOPLE_SCHEMA = StructType([StructField(name, StringType()) for name in PEOPLE.columns])

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}


def people(
    spark: SparkSession, rows: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Create a people DataFrame, appending the ``extra_columns`` DDL definitions to its schema."""
    return create_local_df(
        spark, rows, ", ".join(["id STRING, name STRING, city STRING", *extra_columns])
    )


def create_people_table(
    spark: SparkSession, root: Path, **options: object
) -> VersionedTable:
    return VersionedTable.create(
        spark, str(root), PEOPLE_SCHEMA, PEOPLE.keys, **options
    )


def create_people_series(
    spark: SparkSession, snapshots: Mapping[date, Sequence[tuple]]
) -> SnapshotSeries:
    dated_rows = [
        (*row, snapshot_date)
        for snapshot_date, rows in snapshots.items()
        for row in rows
    ]
    rows_with_ids = [(*row, record_id) for record_id, row in enumerate(dated_rows)]
    return SnapshotSeries.of(
        people(spark, rows_with_ids, "snapshot_date DATE", "record_id BIGINT"), PEOPLE
    )


def month(number: int) -> date:
    return date(2024, number, 1)


def connect_duckdb(data_dir: str):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    return connect_duckdb(data_dir).sql(query).fetchall()


def bag(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result.

    Row order is ignored, and floats are compared with a small tolerance.
    """
    expected = connect_duckdb(data_dir).sql(query)
    columns = [(name, _DUCKDB_TYPES[dtype]) for name, dtype in result_df.dtypes]
    assert columns == list(zip(expected.columns, map(str, expected.types))), columns

    actual_rows = bag(result_df)
    expected_rows = bag(expected.fetchall())
    unexpected, missing = (
        sorted(
            rows.elements(),
            key=lambda row: repr([v for v in row if not isinstance(v, float)]),
        )
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    message = f"{len(unexpected)} surplus, such as {unexpected[:3]}; {len(missing)} missing: {missing[:3]}"
    assert len(unexpected) == len(missing), message
    assert all(
        all(map(_is_close, left, right)) for left, right in zip(unexpected, missing)
    ), message


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(rows: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    return _sum_plan_metric(rows, "Exchange", "shuffleRecordsWritten")


def count_aggregated_groups(rows: DataFrame) -> int:
    """Execute the DataFrame and return the total number of groups output by its aggregate nodes."""
    return _sum_plan_metric(rows, r"\w+Aggregate", "numOutputRows")


def _sum_plan_metric(rows: DataFrame, node_pattern: str, metric: str) -> int:
    with settings.configured(
        rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        rows.collect()
    total = 0
    stack = [rows._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if re.fullmatch(node_pattern, node.nodeName()):
            total += node.metrics().apply(metric).value()
    return total


def write_inputs(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write input tables as Parquet. Record IDs default to the row index; other omitted columns are null."""
    for name, rows in tables.items():
        rows_with_ids = [
            {"record_id": record_id, **row} for record_id, row in enumerate(rows)
        ]
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows_with_ids, schema), folder / f"{name}.parquet"
        )
    return str(folder)
