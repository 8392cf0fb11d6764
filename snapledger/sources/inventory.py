"""Collect Parquet file statistics by reading footers on the executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from snapledger.functions.sql import exprs_to_columns, literal, quoted
from snapledger.sources.files import FILE_LISTING_SCHEMA, Folder
from snapledger.sources.shipping import ship_library
from snapledger.sources.workspace import read_folders

_STATISTICS = {
    "null_counts": "count_if({} IS NULL)",
    "lower_bounds": "min({})",
    "upper_bounds": "max({})",
}


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the ``file_path`` and ``file_bytes`` of each file in ``folders`` without opening it."""
    files = read_folders(
        spark, folders, StructType.fromDDL(FILE_LISTING_SCHEMA), "binaryFile"
    )
    return files.selectExpr("_metadata.file_path AS file_path", "length AS file_bytes")


def describe_files(
    spark: SparkSession, folders: Sequence[str], columns: StructType
) -> DataFrame:
    """Return the :func:`list_files` output plus ``row_count`` and per-column null counts and bounds as JSON.

    Rows are read only when a footer lacks a column's bounds, as happens with very long strings. If
    PyArrow cannot open the file system, this falls back to a Spark scan with the same result.
    """
    if folders and _arrow_can_open(Folder(spark, folders[0]).address):
        stats_df = _stats_from_footers(list_files(spark, folders), columns)
    else:
        stats_df = _stats_from_scan(read_folders(spark, folders, columns))

    def to_json_expr(stat: str) -> str:
        sql_type = "BIGINT" if stat == "null_counts" else "STRING"
        map_entries = (
            f"{literal(name)}, CAST({stat}.{quoted(name)} AS {sql_type})"
            for name in columns.names
        )
        return f"to_json(map({', '.join(map_entries)})) AS {stat}"

    return stats_df.selectExpr(
        "file_path", "file_bytes", "row_count", *map(to_json_expr, _STATISTICS)
    )


def _arrow_can_open(uri: str) -> bool:
    try:
        FileSystem.from_uri(quote(uri, safe="/:@"))
    except (pa.ArrowException, OSError):
        return False
    return True


def _stats_from_scan(rows: DataFrame) -> DataFrame:
    stat_exprs = (
        f"struct({', '.join(f'{template.format(name)} AS {name}' for name in map(quoted, rows.columns))}) AS {stat}"
        for stat, template in _STATISTICS.items()
    )
    file_columns = exprs_to_columns(
        "_metadata.file_path AS file_path", "_metadata.file_size AS file_bytes"
    )
    return rows.groupBy(*file_columns).agg(
        *exprs_to_columns("count(*) AS row_count", *stat_exprs)
    )


def _stats_from_footers(files: DataFrame, columns: StructType) -> DataFrame:
    null_counts_type = StructType(
        [StructField(name, LongType()) for name in columns.names]
    )
    stat_fields = map(
        StructField,
        _STATISTICS,
        (null_counts_type, columns.toNullable(), columns.toNullable()),
    )
    schema = StructType(
        [*files.schema, StructField("row_count", LongType()), *stat_fields]
    )
    ship_library(files.sparkSession)
    return files.mapInArrow(
        partial(_read_footers, columns.names, to_arrow_schema(schema)), schema
    )


def _read_footers(
    names: list[str], schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats_rows = [
            row | _read_file_statistics(row["file_path"], names)
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(stats_rows, schema)


def _read_file_statistics(uri: str, names: list[str]) -> dict:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_file(path) as stream:
        file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
        values_by_stat = zip(*(_column_statistics(file, name) for name in names))
        file_stats = {
            stat: dict(zip(names, values))
            for stat, values in zip(_STATISTICS, values_by_stat)
        }
        return file_stats | {"row_count": file.metadata.num_rows}


def _column_statistics(file: pq.ParquetFile, name: str) -> tuple[int, object, object]:
    """Return a column's null count, min and max. A column missing from the file is treated as all null."""
    if name not in file.schema_arrow.names:
        return file.metadata.num_rows, None, None
    column_index = next(
        (i for i in range(len(file.schema)) if file.schema.column(i).path == name), None
    )
    null_count, bounds = 0, []
    for group_index in range(file.num_row_groups):
        stats = (
            None
            if column_index is None
            else file.metadata.row_group(group_index).column(column_index).statistics
        )
        if _has_usable_statistics(stats):
            null_count += stats.null_count
            bounds += [stats.min, stats.max]
        else:
            values = file.read_row_group(group_index, [name])[name]
            null_count += values.null_count
            bounds += (
                []
                if pa.types.is_nested(values.type)
                else pc.min_max(values).as_py().values()
            )
    non_null_bounds = [bound for bound in bounds if bound is not None]
    return (
        null_count,
        min(non_null_bounds, default=None),
        max(non_null_bounds, default=None),
    )


def _has_usable_statistics(stats: pq.Statistics | None) -> bool:
    """Check for a usable null count and bounds. Legacy INT96 timestamps have no sort order, so never qualify."""
    if stats is None or stats.physical_type == "INT96":
        return False
    return stats.has_null_count and (stats.has_min_max or not stats.num_values)
