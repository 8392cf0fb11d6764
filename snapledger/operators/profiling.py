"""Exact column statistics for snapshots, and their drift between snapshot dates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snapledger import settings
from snapledger.functions.hashing import FINGERPRINT_EXPR, row_hash128_exprs
from snapledger.functions.sql import (
    array_literal,
    exprs_to_columns,
    quoted_column_list,
    quoted,
)
from snapledger.operators.series import (
    SnapshotCalendar,
    SnapshotSeries,
    get_last_per_group,
)
from snapledger.operators.skew import join_lookup, get_shuffle_partitions
from snapledger.sources.workspace import Workspace

_DATES_PER_BLOCK = 8
_CELLS_PER_TASK = 2**20
"""Keeps a task's counters to about 200 MB for short values, even if every cell is distinct."""


def value_counts(
    rows: DataFrame, calendar: SnapshotCalendar, columns: Sequence[str]
) -> DataFrame:
    """Count each value of the given string columns on each snapshot date and the previous one.

    Returns ``column_name``, ``value``, ``position``, ``now`` and ``earlier``, where at least one
    of the two counts is positive.
    """
    return _explode_date_counters(
        _build_date_counters(rows, calendar, columns, ()), calendar, columns
    )


def count_frequencies(
    rows: DataFrame,
    calendar: SnapshotCalendar,
    columns: Sequence[str],
    group: Sequence[str] = (),
    *,
    by_column: bool = False,
) -> DataFrame:
    """Compute :func:`value_counts` per group, omitting the values themselves.

    Values with identical counts are collapsed into one row, with ``value_count`` and ``is_null``.

    With ``by_column``, each column is scanned by separate tasks that hold only that column's values.
    Use it when ``rows`` is read directly from columnar files; other inputs would be recomputed per column.
    """
    grouped_by_counts = _build_date_counters(
        rows, calendar, columns, group, by_column
    ).groupBy(
        *exprs_to_columns(
            *map(quoted, group),
            "_column",
            "_block",
            "_counts",
            "value IS NULL AS is_null",
        )
    )
    return _explode_date_counters(
        grouped_by_counts.agg(expr("count(*) AS value_count")), calendar, columns
    )


def _block_width(calendar: SnapshotCalendar) -> int:
    return max(1, min(_DATES_PER_BLOCK, len(calendar)))


def _build_date_counters(
    rows: DataFrame,
    calendar: SnapshotCalendar,
    columns: Sequence[str],
    group: Sequence[str],
    by_column: bool = False,
) -> DataFrame:
    """Build per-date counters for each value, in small blocks that overlap by one date.

    A single aggregation then yields the counts of consecutive dates without a window or
    self-join, and values that recur every month are partially aggregated before the shuffle.
    """
    group_cols = [quoted(name) for name in group]
    width = _block_width(calendar)
    block_expr = f"int(position DIV {width})"
    overlaps_next_block = (
        f"position % {width} = {width - 1} AND position < {calendar.last}"
    )
    blocks_expr = f"IF({overlaps_next_block}, array({block_expr}, {block_expr} + 1), array({block_expr}))"
    positioned_df = rows.selectExpr(
        "*", f"{calendar.position_of('snapshot_date')} AS position"
    )
    blocks_df = positioned_df.selectExpr("*", f"explode({blocks_expr}) AS _block")
    id_exprs = [*group_cols, "_block", f"position - _block * {width} AS _slot"]
    if by_column and columns:
        projections = [
            (f"{i} AS _column", f"CAST({quoted(name)} AS STRING) AS value")
            for i, name in enumerate(columns)
        ]
    else:
        projections = [
            (
                f"posexplode(CAST(array({quoted_column_list(columns)}) AS ARRAY<STRING>)) AS (_column, value)",
            )
        ]
    unpivoted_df = reduce(
        DataFrame.union,
        (blocks_df.selectExpr(*id_exprs, *projection) for projection in projections),
    )
    counters_sql = ", ".join(f"count_if(_slot = {slot})" for slot in range(-1, width))
    return unpivoted_df.groupBy(*group_cols, "_column", "value", "_block").agg(
        expr(f"array({counters_sql}) AS _counts")
    )


def _explode_date_counters(
    counters_df: DataFrame, calendar: SnapshotCalendar, columns: Sequence[str]
) -> DataFrame:
    width = _block_width(calendar)
    return (
        counters_df.selectExpr("*", f"explode(sequence(0, {width - 1})) AS _slot")
        .selectExpr(
            "* EXCEPT (_column, _block, _slot, _counts)",
            f"{array_literal(columns, 'STRING')}[_column] AS column_name",
            f"_block * {width} + _slot AS position",
            "_counts[_slot + 1] AS now",
            "_counts[_slot] AS earlier",
        )
        .filter(f"now + earlier > 0 AND position <= {calendar.last}")
    )


def profile_columns(
    rows: DataFrame, calendar: SnapshotCalendar, columns: Sequence[str]
) -> DataFrame:
    """Profile each string column per date: null and distinct counts, min, max, max length and mode."""
    return (
        value_counts(rows, calendar, columns)
        .filter("now > 0")
        .groupBy("position", "column_name")
        .agg(
            *exprs_to_columns(
                "sum(now) AS row_count",
                "sum(IF(value IS NULL, now, 0)) AS null_count",
                "count(value) AS distinct_count",
                "min(value) AS min_value",
                "max(value) AS max_value",
                "max(length(value)) AS max_length",
                "min(struct(-now AS rank, value)) FILTER (WHERE value IS NOT NULL) AS _top",
            )
        )
        .selectExpr(
            f"{calendar.date_at('position')} AS snapshot_date",
            "* EXCEPT (position, _top)",
            "_top.value AS top_value",
            "coalesce(-_top.rank, 0) AS top_count",
        )
    )


def compute_value_drift(
    rows: DataFrame,
    calendar: SnapshotCalendar,
    columns: Sequence[str],
    group: str,
    workspace: Workspace,
) -> DataFrame:
    """Compute the total variation distance between consecutive snapshots, per group and column.

    Few values repeat within a group, so a task would hold counters for most of the cells it reads.
    To limit memory use, columns are scanned separately and shuffle partitions scale with the input size.
    """
    group_col = quoted(group)
    window = f"OVER (PARTITION BY {group_col} ORDER BY position)"
    sizes_df = (
        rows.groupBy(
            group_col, expr(f"{calendar.position_of('snapshot_date')} AS position")
        )
        .agg(expr("count(*) AS size_now"))
        .selectExpr(
            "*",
            f"IF(lag(position) {window} = position - 1, lag(size_now) {window}, NULL) AS size_earlier",
        )
    )
    spark = rows.sparkSession
    materialized_sizes_df = workspace.write(sizes_df, "group_sizes")
    cell_count = (materialized_sizes_df.agg(F.sum("size_now")).first()[0] or 0) * len(
        columns
    )
    num_partitions = max(
        get_shuffle_partitions(spark), ceil(cell_count / _CELLS_PER_TASK)
    )
    with settings.configured(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        frequencies_df = workspace.write(
            count_frequencies(rows, calendar, columns, [group], by_column=True),
            "frequencies",
        )
    paired_sizes_df = materialized_sizes_df.filter("size_earlier IS NOT NULL")
    return (
        join_lookup(
            frequencies_df,
            paired_sizes_df,
            [group, "position"],
            "inner",
            null_safe=True,
        )
        .groupBy(
            expr(f"{calendar.date_at('position')} AS snapshot_date"),
            group_col,
            "column_name",
        )
        .agg(
            *exprs_to_columns(
                "least(sum(value_count * abs(now / size_now - earlier / size_earlier)) / 2, 1) AS drift",
                "sum(IF(is_null, now, 0)) / max(size_now) AS null_share",
            )
        )
    )


def fingerprints(series: SnapshotSeries, group: str) -> DataFrame:
    """Compute a 128-bit fingerprint of the rows for each date and group, with a ``changed`` flag.

    Rows are hashed map-side, so hashes are shuffled instead of full rows. The rows of a state are
    distinct, so XOR combines their hashes in any order without any of them cancelling out.
    """
    layout, group_col = series.layout, quoted(group)
    hashed_df = series.rows.filter(layout.has_key).selectExpr(
        *layout.quoted_keys,
        f"{series.calendar.position_of('snapshot_date')} AS position",
        f"{series.sequence} AS _seq",
        f"{group_col} AS _group",
        *row_hash128_exprs(layout.columns),
    )
    previous_expr = "lag(struct(position + 1, fingerprint)) OVER (PARTITION BY _group ORDER BY position)"
    return (
        get_last_per_group(hashed_df, [*layout.keys, "position"], ["_seq"])
        .groupBy("position", "_group")
        .agg(
            *exprs_to_columns(
                "count(*) AS key_count", f"{FINGERPRINT_EXPR} AS fingerprint"
            )
        )
        .selectExpr(
            series.dated(),
            f"_group AS {group_col}",
            "key_count",
            "fingerprint",
            f"NOT ({previous_expr} <=> struct(position, fingerprint)) AS changed",
        )
    )
