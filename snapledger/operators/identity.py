"""Entity resolution: find customer numbers that belong to the same person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.sql import (
    all_of,
    exprs_to_columns,
    quoted_column_list,
    quoted,
    struct_expr,
)
from snapledger.functions.text import folded
from snapledger.operators.graph import connected_components, resolve_chains
from snapledger.operators.series import SnapshotSeries
from snapledger.operators.skew import HotKeys, join_lookup, with_group_totals
from snapledger.sources.workspace import ScratchSpace


def find_key_changes(
    series: SnapshotSeries, identity_columns: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Link a deleted key to a key inserted on the same date if they match uniquely on ``identity_columns``.

    Returns ``snapshot_date``, ``old_number`` and ``new_number``, plus ``final_number`` and ``hops``
    from following each link through all later key changes.
    """
    (key,) = series.layout.quoted_keys
    candidates_df = (
        series.narrowed(*identity_columns)
        .steps("arrives AND position > 0")
        .selectExpr(key, "position", "present", "coalesce(after, before) AS person")
        .filter(
            all_of(f"person.{quoted(name)} IS NOT NULL" for name in identity_columns)
        )
    )
    links_df = _match_unique_pairs(candidates_df, key, "person")
    # A key appears in at most one link per date, as either the old or the new key.
    endpoints_df = links_df.selectExpr(
        "position",
        "old_number",
        "new_number",
        "stack(2, old_number, true, new_number, false) AS (number, is_old)",
    )
    next_change_expr = """min(IF(is_old, position, NULL))
                       OVER (PARTITION BY number ORDER BY position DESC ROWS UNBOUNDED PRECEDING)"""
    chains_df = (
        endpoints_df.selectExpr("*", f"{next_change_expr} AS leaves_at")
        .filter("NOT is_old")
        .selectExpr(
            "struct(position, old_number AS number) AS id",
            "IF(leaves_at IS NULL, NULL, struct(leaves_at AS position, number)) AS next_id",
            "new_number",
            "new_number AS result",
        )
    )
    return resolve_chains(chains_df, scratch).selectExpr(
        series.dated("id.position"),
        "id.number AS old_number",
        "new_number",
        "result AS final_number",
        "hops",
    )


def find_reformatted_keys(series: SnapshotSeries) -> DataFrame:
    """Match same-date deletes and inserts whose keys differ only in surrounding spaces or leading zeros.

    Returns ``snapshot_date``, ``old_number`` and ``new_number`` wherever a normalized key has
    exactly one delete and one insert.
    """
    (key,) = series.layout.quoted_keys
    candidates_df = series.narrowed().steps("arrives AND position > 0")
    normalized_df = candidates_df.selectExpr(
        "*", f"trim(LEADING '0' FROM trim({key})) AS bare"
    )
    return _match_unique_pairs(normalized_df, key, "bare").selectExpr(
        series.dated(), "old_number", "new_number"
    )


def _match_unique_pairs(
    candidates_df: DataFrame, key: str, match_column: str
) -> DataFrame:
    """Pair deleted and inserted keys that match one-to-one on ``position`` and ``match_column``."""
    return (
        candidates_df.groupBy("position", match_column)
        .agg(
            *exprs_to_columns(
                "count(*) AS key_count",
                f"max(IF(present, NULL, {key})) AS old_number",
                f"max(IF(present, {key}, NULL)) AS new_number",
            )
        )
        .filter("key_count = 2 AND old_number IS NOT NULL AND new_number IS NOT NULL")
    )


def cluster_linked_keys(
    df: DataFrame, key: str, match_rules: Sequence[Sequence[str]], scratch: ScratchSpace
) -> DataFrame:
    """Return each key with its ``group_id`` (the smallest key in its cluster) and ``group_size``.

    Two keys are linked if they have rows that match on all columns of any rule, ignoring case and
    surrounding spaces. Matching keys are linked to the smallest of them rather than pairwise, so
    the number of edges grows linearly with the row count instead of quadratically.
    """
    match_columns = dict.fromkeys(name for rule in match_rules for name in rule)
    normalized_df = (
        df.filter(f"{quoted(key)} IS NOT NULL")
        .selectExpr(f"{quoted(key)} AS node", f"{struct_expr(match_columns)} AS person")
        .distinct()
        .selectExpr(
            "node",
            *(
                f"{folded(f'person.{name}')} AS {name}"
                for name in map(quoted, match_columns)
            ),
        )
    )
    nodes_df = scratch.write(normalized_df)

    def match_key_expr(rule: Sequence[str]) -> str:
        not_null_expr = all_of(f"{quoted(name)} IS NOT NULL" for name in rule)
        return f"IF({not_null_expr}, array({quoted_column_list(rule)}), NULL)"

    match_keys_df = nodes_df.selectExpr(
        "node",
        f"posexplode(array({', '.join(map(match_key_expr, match_rules))})) AS (rule, trait)",
    ).filter("trait IS NOT NULL")
    group_by = ["rule", "trait"]
    edges_df = with_group_totals(
        match_keys_df,
        group_by,
        {"other": "min(node)"},
        HotKeys.find(match_keys_df, group_by),
    )
    roots_df = connected_components(edges_df, scratch)

    sizes_df = roots_df.groupBy(expr("root AS group_id")).agg(
        expr("count(*) + 1 AS members")
    )
    clustered_df = (
        nodes_df.select("node")
        .distinct()
        .join(roots_df, "node", "left")
        .selectExpr("node", "coalesce(root, node) AS group_id")
    )
    hot_keys = HotKeys.find(roots_df.selectExpr("root AS group_id"), ["group_id"])
    return join_lookup(clustered_df, sizes_df, ["group_id"], hot=hot_keys).selectExpr(
        f"node AS {quoted(key)}", "group_id", "coalesce(members, 1) AS group_size"
    )
