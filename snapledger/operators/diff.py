"""Compute the differences between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.compare import Comparison
from snapledger.functions.sql import all_of, exprs_to_columns, quoted
from snapledger.layout import Layout
from snapledger.operators.skew import HotKeys, join_lookup, join_salted, repeat_rows


def change_log(
    target: DataFrame,
    source: DataFrame,
    layout: Layout,
    comparison: Comparison = Comparison.EXACT,
) -> DataFrame:
    """Return the CDC records that transform ``target`` into ``source``.

    The result has the table's columns and ``cdc`` (I, U or D). I and U rows contain the source
    values; D rows contain only the key. Keys are not deduplicated and follow SQL join semantics:
    duplicate keys produce one U per differing pair, and a row with a null key never matches and
    is emitted as a D, whichever side it comes from.
    """
    if layout.nullable_keys:
        raise ValueError(
            "null keys never match here; compare such tables as a SnapshotSeries"
        )
    keys = list(layout.keys)
    old_df = target.selectExpr(*layout.pack("before"))
    new_df = source.selectExpr(*layout.pack("after"))
    differs_expr = comparison.differs("before", "after", layout.attributes)

    def find_changed_rows(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right, keys, "full").filter(
            f"before IS NULL OR after IS NULL OR {differs_expr}"
        )

    old_hot_keys, new_hot_keys = HotKeys.find_pairs(old_df, new_df, keys)
    if hot_keys := old_hot_keys | new_hot_keys:
        (cold_old_df, hot_old_df), (cold_new_df, hot_new_df) = hot_keys.split(
            old_df
        ), hot_keys.split(new_df)
        changed_df = find_changed_rows(cold_old_df, cold_new_df).unionByName(
            _compare_hot_keys(
                hot_old_df, hot_new_df, old_hot_keys, new_hot_keys, differs_expr
            )
        )
    else:
        changed_df = find_changed_rows(old_df, new_df)
    cdc_expr = f"""CASE WHEN after IS NULL OR NOT {layout.has_key} THEN 'D'
                    WHEN before IS NULL THEN 'I' ELSE 'U' END"""
    return changed_df.selectExpr(*layout.unpack("after"), f"{cdc_expr} AS cdc")


def _compare_hot_keys(
    old_df: DataFrame,
    new_df: DataFrame,
    old_hot_keys: HotKeys,
    new_hot_keys: HotKeys,
    differs_expr: str,
) -> DataFrame:
    """Diff hot keys by splitting the full outer join into three skew-tolerant joins.

    Duplicate rows are aggregated into counts first, so that they are never joined pairwise.
    """

    def count_duplicates(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(*map(quoted, df.columns)).agg(
            expr(f"count(*) AS {count_column}")
        )

    hot_keys = old_hot_keys | new_hot_keys
    count_dfs = count_duplicates(new_df, "_new"), count_duplicates(old_df, "_old")
    updates_df = (
        join_salted(
            *count_dfs, hot_keys.keys, hot_left=new_hot_keys, hot_right=old_hot_keys
        )
        .filter(differs_expr)
        .selectExpr("* EXCEPT (_old, _new)", "_old * _new AS _copies")
    )
    old_only_df = join_lookup(
        old_df,
        new_df.drop("after").distinct(),
        hot_keys.keys,
        "left_anti",
        hot=hot_keys,
    )
    new_only_df = join_lookup(
        new_df,
        old_df.drop("before").distinct(),
        hot_keys.keys,
        "left_anti",
        hot=hot_keys,
    )
    return (
        repeat_rows(updates_df, "_copies", spread=True)
        .unionByName(old_only_df, allowMissingColumns=True)
        .unionByName(new_only_df, allowMissingColumns=True)
    )


def aggregate_duplicates(
    df: DataFrame, layout: Layout, *agg_exprs: str, within: Sequence[str] = ()
) -> DataFrame:
    """Group identical rows and return the table's columns, the ``within`` columns and ``agg_exprs``.

    Spark hashes one struct markedly faster than the same values as a dozen columns.
    """
    grouped_df = df.groupBy(*exprs_to_columns(*layout.pack("_image"), *within)).agg(
        *exprs_to_columns(*agg_exprs)
    )
    return grouped_df.selectExpr(
        *layout.unpack("_image"), f"* EXCEPT ({layout.key_list}, _image)"
    )


def diff_rows(
    target: DataFrame, source: DataFrame, layout: Layout, *, spread: bool = True
) -> DataFrame:
    """Compute the minimal full-row deletes and inserts that transform ``target`` into ``source``.

    Rows are compared as multisets rather than by key, so this also repairs duplicate and null keys.
    Returns the table's columns and ``_change_type``.
    """
    signed_df = target.selectExpr("*", "-1 AS _sign").unionByName(
        source.selectExpr("*", "1 AS _sign")
    )
    return net_counts_to_changes(
        aggregate_duplicates(signed_df, layout, "sum(_sign) AS _net"), spread=spread
    )


def net_counts_to_changes(df: DataFrame, *, spread: bool) -> DataFrame:
    """Expand the signed count ``_net`` into that many rows with ``_change_type`` INSERT or DELETE."""
    changes_df = df.selectExpr(
        "* EXCEPT (_net)",
        "IF(_net > 0, 'INSERT', 'DELETE') AS _change_type",
        "abs(_net) AS _copies",
    )
    return repeat_rows(changes_df, "_copies", spread=spread)


def images_to_changes(
    images_df: DataFrame, layout: Layout, *passthrough_columns: str
) -> DataFrame:
    """Convert differing ``before`` and ``after`` images into a DELETE, an INSERT or both."""
    change_types_expr = """CASE WHEN before <=> after THEN NULL
                    WHEN before IS NULL THEN array('INSERT')
                    WHEN after IS NULL THEN array('DELETE')
                    ELSE array('DELETE', 'INSERT') END"""
    return (
        images_df.selectExpr("*", f"explode({change_types_expr}) AS _change_type")
        .selectExpr("*", "IF(_change_type = 'INSERT', after, before) AS _image")
        .selectExpr(
            *layout.unpack("_image"),
            "_change_type",
            "before IS NOT NULL AND after IS NOT NULL AS _is_update",
            *passthrough_columns,
        )
    )


def find_deleted_keys(
    target: DataFrame, source: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the distinct non-null keys in ``target`` but not in ``source``, reading only key columns."""
    quoted_keys = [quoted(key) for key in keys]
    target_keys_df = target.select(*quoted_keys).filter(
        all_of(f"{key} IS NOT NULL" for key in quoted_keys)
    )
    return target_keys_df.distinct().join(
        source.select(*quoted_keys).distinct(), keys, "left_anti"
    )
