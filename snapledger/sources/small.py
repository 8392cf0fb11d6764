"""Transfer metadata between Spark and the Python driver, with a row limit on every collect."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_METADATA_ROWS = 200_000


def collect_metadata(
    rows: DataFrame, what: str, limit: int = MAX_METADATA_ROWS
) -> list[Row]:
    """Collect metadata that does not grow with data volume, such as dates or commits."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(
            f"more than {limit} {what}; that is too many to treat as metadata"
        )
    return collected


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Spark's planner knows its exact size."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
