"""Helpers for running vectorised Python in Spark tasks on size-bounded slices."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapledger.llm.arrays import slice_by_size
from snapledger.llm.words import to_utf8_buffer
from snapledger.sources.shipping import ship_library

Columns = Sequence[np.ndarray | pa.Array | list]
"""Return type of mapped functions: one sequence of values per column of the output schema."""

SLICE_BYTES = 2**20
"""Bytes of text processed at a time. Intermediate arrays are tens of times larger."""

BUFFER_SETTINGS = {
    # Several copies of a batch are held in memory while it is transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Each vectored I/O thread retains a buffer the size of the largest column chunk it has read.
    "parquet.hadoop.vectored.io.enabled": "false",
}
"""Settings that limit the executor's off-heap buffers, which compete with Python workers for memory."""


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts of at most ``limit`` total bytes. An oversized text gets its own slice."""
    return slice_by_size(np.diff(to_utf8_buffer(texts)[1]), limit)


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by applying :func:`slice_texts` to their ``text`` column, preserving row order."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_texts(batch["text"], limit)
    )


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(run, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply a function to row slices containing about ``limit`` bytes of ``text``."""
    return map_partitions(
        df, lambda batches: map(func, slice_batches(batches, limit)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``keys`` and apply a function to each group. The caller must bound the group size."""
    arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def run(group):
        return pa.table(list(func(group)), schema=arrow_schema)

    return df.groupBy(*keys).applyInArrow(run, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup by ``keys`` and apply a function to each pair of groups. The caller must bound the group sizes."""
    arrow_schema = _prepare_arrow_task(left.sparkSession, schema)

    def run(left_rows, right_rows):
        return pa.table(list(func(left_rows, right_rows)), schema=arrow_schema)

    # toDF assigns new attribute ids; Spark rejects a cogroup whose sides share a column attribute.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*keys) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(run, schema)


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Column:
    """A struct computed from each row's ``text``. The other columns never leave the JVM."""
    arrow_schema = _prepare_arrow_task(spark, schema)

    def run(texts: pa.Array) -> pa.Array:
        slice_results = (
            list(func(texts[row_slice])) for row_slice in slice_texts(texts)
        )
        return pa.concat_batches(
            [pa.record_batch(columns, schema=arrow_schema) for columns in slice_results]
        ).to_struct_array()

    return arrow_udf(run, StructType.fromDDL(schema))(expr("make_valid_utf8(text)"))


def configure_buffer_limits(spark: SparkSession) -> None:
    """Apply any ``BUFFER_SETTINGS`` not already set. They are never reverted, because evaluation is lazy."""
    for name, value in BUFFER_SETTINGS.items():
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)


def _release_memory() -> None:
    """Release freed memory to the OS. Reused workers would otherwise stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def _prepare_arrow_task(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    configure_buffer_limits(spark)
    return to_arrow_schema(StructType.fromDDL(schema))
