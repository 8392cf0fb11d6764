"""Measure how schema changes (added and dropped columns) affect a feed's data."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame

from snapledger.functions.sql import exprs_to_columns, literal
from snapledger.layout import Layout
from snapledger.operators.series import SnapshotCalendar, SnapshotSeries
from snapledger.sources.headed import HeaderDrivenFeed
from snapledger.sources.small import create_local_df

_EMPTY_CELLS_EXPR = (
    "CAST(array() AS ARRAY<STRUCT<column_name: STRING, change: STRING, value: STRING>>)"
)


def compute_schema_change_impact(feed: HeaderDrivenFeed) -> DataFrame:
    """Return one row per date and column that was ``added`` or ``dropped`` since the previous date.

    ``filled_values`` counts the non-null values gained or lost. ``counterpart`` indicates a likely
    rename: it is the column with the opposite change that has the same value for the most keys
    (counted in ``matching_values``). Only columns involved in a schema change are shuffled.
    """
    schema_changes = [
        (position, name, "added" if name in current_columns else "dropped")
        for position, (previous_columns, current_columns) in enumerate(
            pairwise(feed.columns.values()), start=1
        )
        for name in sorted(set(previous_columns) ^ set(current_columns))
    ]
    aliases = {
        name: f"c{index}"
        for index, name in enumerate(sorted({name for _, name, _ in schema_changes}))
    }
    layout = Layout((feed.key, *aliases.values()), (feed.key,))
    series = SnapshotSeries(
        feed.rows(aliases), layout, SnapshotCalendar(tuple(feed.columns)), "line_id"
    )

    def cell_expr(position: int, name: str, change_type: str) -> str:
        value = f"{'after' if change_type == 'added' else 'before'}.{aliases[name]}"
        cell_array = f"array(struct({literal(name)} AS column_name, '{change_type}' AS change, {value} AS value))"
        return f"IF(position = {position} AND {value} IS NOT NULL, {cell_array}, {_EMPTY_CELLS_EXPR})"

    group_keys = ("position", "column_name", "change")
    rename_candidates = "filter(cells, other -> other.change <> change AND other.value = value).column_name"
    counts_df = (
        series.steps()
        .selectExpr(
            "position",
            f"concat({', '.join([_EMPTY_CELLS_EXPR, *(cell_expr(*change) for change in schema_changes)])}) AS cells",
        )
        .selectExpr("*", "inline(cells)")
        .selectExpr(
            *group_keys,
            f"explode(array_append({rename_candidates}, NULL)) AS counterpart",
        )
        .groupBy(*group_keys, "counterpart")
        .count()
    )
    changes_df = create_local_df(
        feed.lines.sparkSession,
        schema_changes,
        "position INT, column_name STRING, change STRING",
    )
    return (
        counts_df.unionByName(changes_df, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            *exprs_to_columns(
                "coalesce(sum(count) FILTER (WHERE counterpart IS NULL), 0) AS filled_values",
                "min(struct(-count AS lead, counterpart)) FILTER (WHERE counterpart IS NOT NULL) AS best",
            )
        )
        .selectExpr(
            series.dated(name="file_date"),
            "* EXCEPT (position, best)",
            "best.counterpart",
            "coalesce(-best.lead, 0) AS matching_values",
        )
    )
