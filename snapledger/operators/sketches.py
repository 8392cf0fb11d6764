"""Approximate statistics from mergeable sketches: one pass, fixed memory per group, no row shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from snapledger.functions.hashing import row_hash
from snapledger.functions.sql import unpivot_expr, exprs_to_columns, quoted
from snapledger.functions.times import seconds_between
from snapledger.layout import Layout
from snapledger.operators.series import SnapshotCalendar

HLL_BITS = 14
"""A standard error of 0.8% in at most 8 KiB."""
THETA_BITS = 16
"""A standard error of 0.4% in about 1 MiB at most."""
QUANTILE_ACCURACY = 2000
"""A rank error of at most 0.05% of the rows."""

_LANE_EXPR = "spark_partition_id() % 256 AS _lane"
"""Large sketches are pre-aggregated by bucket so that no task receives one from every input split."""


def _hash_keys_and_rows(df: DataFrame, layout: Layout, *extra_exprs: str) -> DataFrame:
    return df.filter(layout.has_key).selectExpr(
        "snapshot_date",
        *extra_exprs,
        f"{row_hash(layout.quoted_keys)} AS key_hash",
        f"{row_hash(layout.quoted_columns)} AS row_hash",
    )


def estimate_distinct_counts(df: DataFrame, layout: Layout, group: str) -> DataFrame:
    """Per date and group, count rows and estimate distinct keys and cumulative distinct keys and rows."""
    group_col = quoted(group)
    running_window = f"OVER (PARTITION BY {group_col} ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING)"
    return (
        _hash_keys_and_rows(df, layout, group_col)
        .groupBy(group_col, "snapshot_date")
        .agg(
            *exprs_to_columns(
                "count(*) AS row_count",
                f"hll_sketch_agg(key_hash, {HLL_BITS}) AS key_sketch",
                f"hll_sketch_agg(row_hash, {HLL_BITS}) AS row_sketch",
            )
        )
        .selectExpr(
            "snapshot_date",
            group_col,
            "row_count",
            "least(hll_sketch_estimate(key_sketch), row_count) AS key_count",
            f"hll_sketch_estimate(hll_union_agg(key_sketch) {running_window}) AS keys_so_far",
            f"hll_sketch_estimate(hll_union_agg(row_sketch) {running_window}) AS versions_so_far",
        )
    )


def build_snapshot_sketches(df: DataFrame, layout: Layout) -> DataFrame:
    """Build one theta sketch of the keys and one of the rows for each date."""
    kinds = ("key", "row")
    sketch_exprs = (
        f"theta_sketch_agg({kind}_hash, {THETA_BITS}) AS {kind}_sketch"
        for kind in kinds
    )
    merge_exprs = (
        f"theta_union_agg({kind}_sketch, {THETA_BITS}) AS {kind}_sketch"
        for kind in kinds
    )
    partial_df = (
        _hash_keys_and_rows(df, layout, _LANE_EXPR)
        .groupBy("snapshot_date", "_lane")
        .agg(*exprs_to_columns(*sketch_exprs))
    )
    return partial_df.groupBy("snapshot_date").agg(*exprs_to_columns(*merge_exprs))


def estimate_snapshot_similarity(sketches_df: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of keys and of rows for each pair of dates from their sketches."""
    later_dates = (
        f"filter({SnapshotCalendar.of(sketches_df).array}, day -> day > snapshot_date)"
    )
    earlier_df = sketches_df.selectExpr(
        "snapshot_date AS earlier_date",
        "struct(key_sketch, row_sketch) AS earlier",
        f"explode({later_dates}) AS later_date",
    )
    later_df = sketches_df.selectExpr(
        "snapshot_date AS later_date", "struct(key_sketch, row_sketch) AS later"
    )

    def jaccard_expr(sketch: str) -> str:
        intersection = f"theta_intersection(earlier.{sketch}, later.{sketch})"
        union = f"theta_union(earlier.{sketch}, later.{sketch}, {THETA_BITS + 2})"
        return f"least(theta_sketch_estimate({intersection}) / theta_sketch_estimate({union}), 1)"

    return earlier_df.join(later_df, "later_date").selectExpr(
        "earlier_date",
        "later_date",
        f"{jaccard_expr('key_sketch')} AS key_overlap",
        f"{jaccard_expr('row_sketch')} AS row_overlap",
    )


def estimate_delay_quantiles(changes_df: DataFrame, group: str) -> DataFrame:
    """Estimate per-group quantiles of the change-to-send delay, in seconds, over distinct records."""
    group_col = quoted(group)
    quantiles = f"percentile_approx(delay, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
    return (
        changes_df.selectExpr(
            "change_id",
            group_col,
            f"{seconds_between('changed_at', 'sent_at')} AS delay",
        )
        .distinct()
        .groupBy(group_col)
        .agg(
            *exprs_to_columns(
                "count(*) AS record_count",
                "max(delay) AS max_delay",
                f"{quantiles} AS _at",
            )
        )
        .selectExpr("* EXCEPT (_at)", "_at[0] AS p50", "_at[1] AS p95", "_at[2] AS p99")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Return all values with a relative frequency of at least ``share``, and none below ``share - error``.

    Counts come from frequent-items sketches, which overcount by at most 3.5 / capacity of the rows.
    """
    capacity = ceil(3.5 / error)
    max_candidates = ceil(1 / (share - error)) + 1
    sketch_exprs = (
        f"approx_top_k_accumulate({name}, {capacity}) AS {name}"
        for name in map(quoted, columns)
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {max_candidates})"
    return (
        df.selectExpr(*map(quoted, columns), _LANE_EXPR)
        .groupBy("_lane")
        .agg(*exprs_to_columns("count(*) AS _rows", *sketch_exprs))
        .selectExpr("_rows", unpivot_expr(columns, "column_name", "sketch"))
        .groupBy("column_name")
        .agg(*exprs_to_columns("sum(_rows) AS _rows", f"{top_k_expr} AS _top"))
        .selectExpr(
            "column_name", "_rows", "inline(_top) AS (column_value, estimated_rows)"
        )
        .filter(f"column_value IS NOT NULL AND estimated_rows >= {share} * _rows")
        .drop("_rows")
    )
