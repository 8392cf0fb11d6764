"""Global ranking and sorting without moving the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.sql import array_literal, quoted_column_list, quoted
from snapledger.operators.skew import join_lookup
from snapledger.sources.small import collect_metadata
from snapledger.sources.workspace import Workspace

FILE_POSITION_EXPR = (
    "xxhash64(_metadata.file_path, _metadata.row_index) AS _file_position"
)
"""Distinguishes rows read from Parquet, including duplicates, and is stable across task retries."""


def with_rank(
    df: DataFrame, order_by: Sequence[str], rank_column: str, workspace: Workspace
) -> DataFrame:
    """Add a global rank: 1 plus the number of rows that sort strictly earlier (ascending, nulls first).

    Only the distinct sort keys are range-partitioned and sorted. Each partition computes a running
    count, offset by the total of the preceding partitions. The partitions are materialized first,
    because their boundaries come from sampling and must not change between the two reads.
    """
    sort_columns = [quoted(column) for column in order_by]
    counts_df = df.groupBy(*sort_columns).agg(expr("count(*) AS _rows"))
    ranges_df = workspace.write(
        counts_df.repartitionByRange(*sort_columns).selectExpr(
            "*", "spark_partition_id() AS _range"
        ),
        f"{rank_column}_ranges",
    )
    counts_by_range = dict(
        collect_metadata(ranges_df.groupBy("_range").sum("_rows"), "sort ranges")
    )
    range_sizes = (
        counts_by_range.get(index, 0)
        for index in range(max(counts_by_range, default=0))
    )
    offsets_expr = array_literal(accumulate(range_sizes, initial=1), "BIGINT")
    prior_rows_expr = f"""sum(_rows) OVER (PARTITION BY _range ORDER BY {quoted_column_list(order_by)}
                                   ROWS UNBOUNDED PRECEDING) - _rows"""
    ranks_df = ranges_df.selectExpr(
        *sort_columns,
        f"get({offsets_expr}, _range) + {prior_rows_expr} AS {rank_column}",
    )
    return join_lookup(df, ranks_df, order_by, null_safe=True)


def sort_salted(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows using their ``FILE_POSITION_EXPR`` column as a salt, so a skewed value spans many tasks."""
    return df.orderBy(*map(quoted, order_by), "_file_position").drop("_file_position")
