"""MERGE and DELETE for tables without native row-level operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.compare import column_differs_expr
from snapledger.functions.sql import (
    all_of,
    any_of,
    exprs_to_columns,
    quoted,
    struct_expr,
)
from snapledger.layout import Layout
from snapledger.operators.diff import images_to_changes
from snapledger.operators.skew import HotKeys, join_lookup, will_broadcast


@dataclass(frozen=True)
class MergeResult:
    """The merge action for each target row, plus the inserted rows."""

    outcome: DataFrame
    """The keys, ``action``, and the ``before`` and ``after`` structs. ``before`` is null for kept rows."""
    layout: Layout

    def rows(self) -> DataFrame:
        """Return the table after the merge."""
        return self.outcome.filter("after IS NOT NULL").selectExpr(
            *self.layout.unpack("after")
        )

    def changes(self) -> DataFrame:
        """Return the rows to delete and insert, ready to be committed."""
        return images_to_changes(self.outcome.filter("action <> 'kept'"), self.layout)

    def report(self) -> DataFrame:
        """Return every row with its ``action``: kept, updated, deleted (old values) or inserted."""
        report_df = self.outcome.selectExpr("*", "coalesce(after, before) AS _shown")
        return report_df.selectExpr(*self.layout.unpack("_shown"), "action")


def merge(
    target: DataFrame,
    source: DataFrame,
    layout: Layout,
    *,
    delete: str = "false",
    update: str = "false",
    insert: str = "false",
    delete_unmatched: str = "false",
    assignments: Mapping[str, str] | None = None,
    unique_source: bool = False,
) -> MergeResult:
    """Emulate SQL MERGE on the layout's keys. Conditions reference ``target.x`` and ``source.x``.

    A matched target row is deleted if ``delete`` is true, or else updated if ``update`` is true:
    each attribute is set from ``assignments``, defaulting to the source value. An unmatched
    target row is deleted if ``delete_unmatched`` is true, and an unmatched source row is inserted
    if ``insert`` is true. Null keys never match.

    The job fails if a target row matches multiple source rows. ``unique_source`` skips that
    check for a source that has one row per key by construction.

    A small source is broadcast to avoid shuffling the target rows.
    """
    keys = layout.quoted_keys
    packed_target_df = target.selectExpr(
        *keys, f"{struct_expr(layout.columns)} AS target"
    )
    packed_source_df = source.selectExpr(*keys, "struct(*) AS source")

    def source_row_expr(overrides: Mapping[str, str]) -> str:
        field_exprs = (
            f"{overrides.get(n, f'source.{quoted(n)}')} AS {quoted(n)}"
            for n in layout.columns
        )
        return f"struct({', '.join(field_exprs)})"

    action_expr = f"""CASE WHEN target IS NULL THEN 'inserted'
                      WHEN source IS NULL THEN IF({delete_unmatched}, 'deleted', 'kept')
                      WHEN {delete} THEN 'deleted' WHEN {update} THEN 'updated' ELSE 'kept' END"""
    new_row_expr = source_row_expr(assignments or {})
    if assignments and insert != "false":
        new_row_expr = f"IF(action = 'updated', {new_row_expr}, {source_row_expr({})})"
    after_expr = f"CASE action WHEN 'kept' THEN target WHEN 'deleted' THEN NULL ELSE {new_row_expr} END"
    outcome_df = (
        _join_source_rows(
            packed_target_df, packed_source_df, layout.keys, insert, unique_source
        )
        .selectExpr("*", f"{action_expr} AS action")
        .selectExpr(
            *keys,
            "IF(action = 'kept', NULL, target) AS before",
            f"{after_expr} AS after",
            "action",
        )
    )
    return MergeResult(outcome_df, layout)


def _join_source_rows(
    target: DataFrame,
    source: DataFrame,
    keys: tuple[str, ...],
    insert: str,
    unique_source: bool,
) -> DataFrame:
    """Left join the target to the source and add the unmatched source rows that satisfy ``insert``."""
    if not unique_source:
        joined_df = _join_with_cardinality_check(target, source, keys)
    elif insert == "false" or will_broadcast(source):
        joined_df = join_lookup(target, source, keys)
    elif target_hot_keys := HotKeys.find(target, keys):
        joined_df = join_lookup(target, source, keys, hot=target_hot_keys)
    else:
        # A full outer join reads each side once, but supports neither broadcasting nor skew handling.
        return target.join(source, list(keys), "full").filter(
            f"target IS NOT NULL OR ({insert})"
        )
    if insert == "false":
        return joined_df
    target_keys_df = target.drop("target").distinct()
    source_hot_keys = HotKeys(keys) if unique_source else None
    inserts_df = join_lookup(
        source.filter(insert), target_keys_df, keys, "left_anti", hot=source_hot_keys
    )
    return joined_df.unionByName(inserts_df, allowMissingColumns=True)


def _join_with_cardinality_check(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    source_counts_df = source.groupBy(*map(quoted, keys)).agg(
        *exprs_to_columns("any_value(source) AS source", "count(*) AS _matches")
    )
    message_expr = f"concat('several source rows match the key ', CAST({struct_expr(keys)} AS STRING))"
    checked_source = expr(f"IF(_matches > 1, raise_error({message_expr}), source)")
    return (
        join_lookup(target, source_counts_df, keys)
        .withColumn("source", checked_source)
        .drop("_matches")
    )


def apply_change_log(
    target: DataFrame,
    changes_df: DataFrame,
    layout: Layout,
    *,
    unique_source: bool = False,
) -> MergeResult:
    """Apply a change log in a single merge: U updates, I inserts and D deletes."""
    return merge(
        target,
        changes_df,
        layout,
        delete="source.cdc = 'D'",
        update="source.cdc = 'U'",
        insert="source.cdc = 'I'",
        unique_source=unique_source,
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is in ``keys_df`` and all other rows. Null keys never match."""
    distinct_keys_df = keys_df.select(*map(quoted, keys)).distinct()
    hot_keys = None if will_broadcast(distinct_keys_df) else HotKeys.find(df, keys)
    return (
        join_lookup(df, distinct_keys_df, keys, "left_semi", hot=hot_keys),
        join_lookup(df, distinct_keys_df, keys, "left_anti", hot=hot_keys),
    )


def delete_keys(
    target: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes that delete every target row whose key is in ``keys_df``."""
    distinct_keys_df = keys_df.select(*map(quoted, keys)).distinct()
    matched_df = join_lookup(target, distinct_keys_df, keys, "left_semi")
    return matched_df.selectExpr("*", "'DELETE' AS _change_type")


def replace_keys(
    target: DataFrame, keys_df: DataFrame, new_rows_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the changes that delete all target rows matching ``keys_df`` and insert ``new_rows_df``."""
    inserts_df = new_rows_df.selectExpr(
        *map(quoted, target.columns), "'INSERT' AS _change_type"
    )
    return delete_keys(target, keys_df, keys).unionByName(inserts_df)


def merge_three_way(
    base_df: DataFrame, changes_df: DataFrame, snapshot_df: DataFrame, layout: Layout
) -> DataFrame:
    """Three-way merge local change records (``changes_df``) with a raw remote snapshot (``snapshot_df``).

    Returns the keys, the images ``base``, ``local``, ``remote`` and ``merged``, and ``outcome``
    for every key that either side changed: local, remote, agreed, merged or conflict. A key
    whose base rows differ from each other has no base to merge against and is ``ambiguous``.

    The three inputs are unioned and reduced in one aggregation, so each is shuffled once.
    """
    keys = layout.quoted_keys
    local_expr = f"struct(changed_at, change_id, IF(cdc = 'D', NULL, {layout.image}) AS image) AS _edit"
    remote_expr = f"struct(record_id, {layout.image} AS image) AS _delivered"
    images_df = (
        base_df.selectExpr(*layout.pack("_stored"))
        .unionByName(changes_df.selectExpr(*keys, local_expr), allowMissingColumns=True)
        .unionByName(
            snapshot_df.selectExpr(*keys, remote_expr), allowMissingColumns=True
        )
        .filter(layout.has_key)
        .groupBy(*keys)
        .agg(
            *exprs_to_columns(
                "min(_stored) AS base",
                "min(_stored) <> max(_stored) AS _ambiguous",
                "IF(max(_edit) IS NULL, min(_stored), max(_edit).image) AS local",
                "max(_delivered).image AS remote",
            )
        )
    )
    prefer_local_fields = ", ".join(
        f"IF({column_differs_expr('base', 'local', name)}, local, remote).{quoted(name)} AS {quoted(name)}"
        for name in layout.attributes
    )
    # Local changes take precedence per column, so an overwritten remote change indicates a conflict.
    conflict_expr = any_of(
        all_of(
            column_differs_expr("remote", other, name) for other in ("base", "_blend")
        )
        for name in layout.attributes
    )
    outcome_expr = f"""CASE WHEN _ambiguous THEN 'ambiguous'
                       WHEN remote <=> base THEN 'local'
                       WHEN local <=> base THEN 'remote'
                       WHEN local <=> remote THEN 'agreed'
                       WHEN base IS NULL OR local IS NULL OR remote IS NULL OR {conflict_expr}
                           THEN 'conflict'
                       ELSE 'merged' END"""
    merged_expr = """CASE WHEN outcome IN ('local', 'agreed') THEN local
                     WHEN outcome = 'remote' THEN remote
                     WHEN outcome = 'merged' THEN _blend END"""
    return (
        images_df.filter("_ambiguous OR NOT (local <=> base AND remote <=> base)")
        .selectExpr("*", f"struct({prefer_local_fields}) AS _blend")
        .selectExpr("*", f"{outcome_expr} AS outcome")
        .selectExpr(
            *keys, "base", "local", "remote", "outcome", f"{merged_expr} AS merged"
        )
    )
