"""Detect null and duplicate keys in dated snapshots, which would drop or duplicate rows in a merge."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.hashing import row_hash
from snapledger.functions.sql import exprs_to_columns, quoted
from snapledger.layout import Layout
from snapledger.operators.diff import aggregate_duplicates
from snapledger.operators.skew import join_lookup
from snapledger.sources.workspace import Workspace


def repeated_keys(
    df: DataFrame, layout: Layout, sequence_column: str = "record_id"
) -> DataFrame:
    """Return each snapshot's duplicate and null keys with ``row_count`` and ``last_<sequence_column>``."""
    return (
        df.groupBy("snapshot_date", *layout.quoted_keys)
        .agg(
            *exprs_to_columns(
                "count(*) AS row_count",
                f"max({sequence_column}) AS last_{sequence_column}",
            )
        )
        .filter(f"row_count > 1 OR NOT {layout.has_key}")
    )


def key_problems(df: DataFrame, layout: Layout, workspace: Workspace) -> DataFrame:
    """Extend :func:`repeated_keys` with ``distinct_rows`` and ``problem`` (null_key, repeated or conflicting).

    Invalid keys are found from the key columns alone, so only their rows are compared in full.
    """
    join_keys = ["snapshot_date", *layout.keys]
    stat_columns = ("row_count", "last_record_id")
    invalid_keys_df = workspace.write(repeated_keys(df, layout), "repeated_keys")
    invalid_rows_df = join_lookup(
        df, invalid_keys_df, join_keys, "inner", null_safe=True
    )
    problem_expr = f"""CASE WHEN NOT {layout.has_key} THEN 'null_key'
                       WHEN distinct_rows = 1 THEN 'repeated' ELSE 'conflicting' END AS problem"""
    return (
        aggregate_duplicates(
            invalid_rows_df,
            layout,
            "count(*) AS _copies",
            within=("snapshot_date", *stat_columns),
        )
        .groupBy(*map(quoted, join_keys), *stat_columns)
        .agg(expr("count(*) AS distinct_rows"))
        .selectExpr(
            *map(quoted, join_keys),
            "row_count",
            "distinct_rows",
            "last_record_id",
            problem_expr,
        )
    )


def find_key_violations(
    df: DataFrame, layout: Layout, duplicate_threshold: int
) -> DataFrame:
    """Find key violations in a feed that has no row ordering to resolve conflicts.

    Returns ``snapshot_date``, the table's columns, ``row_count`` and ``problem``, which is ``no_key``
    for each distinct row with a null key, ``conflicting`` for a key whose rows differ, and ``repeated``
    for a key with at least ``duplicate_threshold`` identical rows. Rows that have a key are shuffled
    as hashes, so their attributes are null in the result.
    """
    problem_expr = f"""CASE WHEN NOT {layout.has_key} THEN 'no_key' WHEN _differ THEN 'conflicting'
                       WHEN row_count >= {duplicate_threshold} THEN 'repeated' END"""
    keyless_image_expr = f"IF({layout.has_key}, NULL, {layout.image}) AS _keyless"
    return (
        df.selectExpr("*", f"{row_hash(map(quoted, layout.attributes))} AS _hash")
        .groupBy(
            *exprs_to_columns(*layout.quoted_keys, "snapshot_date", keyless_image_expr)
        )
        .agg(
            *exprs_to_columns(
                "min(_hash) <> max(_hash) AS _differ", "count(*) AS row_count"
            )
        )
        .selectExpr(
            "snapshot_date",
            *layout.unpack("_keyless"),
            "row_count",
            f"{problem_expr} AS problem",
        )
        .filter("problem IS NOT NULL")
    )
