"""CDC records: row-level inserts, updates and deletes that may be late, duplicated or out of order.

A record has a ``change_id`` (rows that share it are duplicates), ``changed_at``, ``sent_at``, a
``cdc`` code and the table's columns. Changes are ordered by ``changed_at``, then ``change_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.sql import exprs_to_columns, quoted
from snapledger.functions.times import time_bucket_expr
from snapledger.layout import Layout
from snapledger.operators.series import get_last_per_group
from snapledger.operators.skew import HotKeys

CHANGE_ORDER = ("changed_at", "change_id")
VALID_CDC_CONDITION = "cdc IN ('I', 'U', 'D')"
BATCH_DATE_EXPR = "CAST(sent_at AS DATE) AS batch_date"


def route_expr(layout: Layout) -> str:
    """Return SQL that labels valid records ``accepted`` and invalid ones ``no_key`` or ``bad_code``."""
    return f"""CASE WHEN NOT {layout.has_key} THEN 'no_key'
                    WHEN {VALID_CDC_CONDITION} THEN 'accepted' ELSE 'bad_code' END"""


def filter_valid_records(records_df: DataFrame, layout: Layout) -> DataFrame:
    return records_df.filter(f"{layout.has_key} AND {VALID_CDC_CONDITION}")


def unusable(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the invalid records with all their columns and the rejection reason in ``route``."""
    return records_df.selectExpr("*", f"{route_expr(layout)} AS route").filter(
        "route <> 'accepted'"
    )


def last_changes(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the latest valid record for each key."""
    return get_last_per_group(
        filter_valid_records(records_df, layout), layout.keys, CHANGE_ORDER
    )


def get_last_non_null_values(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Return the latest non-null value of each attribute across each key's updates."""
    last_value_exprs = (
        f"max_by({name}, _order) FILTER (WHERE {name} IS NOT NULL) AS {name}"
        for name in map(quoted, layout.attributes)
    )
    return (
        records_df.filter(f"{layout.has_key} AND cdc = 'U'")
        .selectExpr("*", "struct(changed_at, change_id) AS _order")
        .groupBy(*layout.quoted_keys)
        .agg(*exprs_to_columns(*last_value_exprs))
    )


def compute_net_changes(records_df: DataFrame, layout: Layout) -> DataFrame:
    """Return one net change per key, with ``change_count``. Rows inserted and then deleted are omitted."""
    net_cdc_expr = (
        "CASE WHEN _last.cdc = 'D' THEN 'D' WHEN _first.cdc = 'I' THEN 'I' ELSE 'U' END"
    )
    return (
        filter_valid_records(records_df, layout)
        .selectExpr(*CHANGE_ORDER, "cdc", *layout.quoted_columns)
        .distinct()
        .groupBy(*layout.quoted_keys)
        .agg(
            *exprs_to_columns(
                "min(struct(changed_at, change_id, cdc)) AS _first",
                f"max(struct(changed_at, change_id, cdc, {after_image_expr(layout)} AS image)) AS _last",
                "count(*) AS change_count",
            )
        )
        .filter("NOT (_first.cdc = 'I' AND _last.cdc = 'D')")
        .selectExpr(
            *layout.unpack("_last.image"), f"{net_cdc_expr} AS cdc", "change_count"
        )
    )


def after_image_expr(layout: Layout) -> str:
    """Return SQL for a change's after image, which is null for a delete."""
    return f"IF(cdc = 'D', NULL, {layout.image})"


def count_target_rows_by_key(target_df: DataFrame, layout: Layout) -> DataFrame:
    return target_df.groupBy(*layout.quoted_keys).agg(expr("count(*) AS stored_rows"))


def find_cardinality_violations(
    target_df: DataFrame, records_df: DataFrame, layout: Layout
) -> DataFrame:
    """Find keys with multiple changes in a daily batch and classify their effect on a plain MERGE."""
    keys = layout.quoted_keys
    duplicate_keys_df = (
        filter_valid_records(records_df, layout)
        .selectExpr(BATCH_DATE_EXPR, *keys, "change_id", "cdc")
        .distinct()
        .groupBy("batch_date", *keys)
        .agg(
            *exprs_to_columns(
                "count(*) AS change_count", "count_if(cdc = 'I') AS insert_count"
            )
        )
        .filter("change_count > 1")
    )
    problem_expr = """CASE WHEN stored_rows > 0 THEN 'ambiguous_match'
                      WHEN insert_count > 1 THEN 'double_insert' ELSE 'none' END"""
    return duplicate_keys_df.join(
        count_target_rows_by_key(target_df, layout), list(layout.keys), "left"
    ).selectExpr(
        "batch_date",
        *keys,
        "change_count",
        "insert_count",
        "coalesce(stored_rows, 0) AS stored_rows",
        f"{problem_expr} AS problem",
    )


def replay_daily(
    target_df: DataFrame, records_df: DataFrame, layout: Layout
) -> DataFrame:
    """Compute the effect of each key's last change per day when daily batches are merged in order.

    Returns ``batch_date``, the table's columns, ``cdc``, ``affected`` (the number of target rows
    inserted, updated or deleted; 0 if the change is ignored) and ``is_final``, true for a key's
    last effective change.

    A change's effect depends only on the key's row count, which can be derived from the key's
    earlier inserts and deletes. One window over at most one row per day therefore replaces a
    full-table merge per day.
    """
    batched_df = filter_valid_records(records_df, layout).selectExpr(
        "*", BATCH_DATE_EXPR
    )
    daily_df = get_last_per_group(
        batched_df, [*layout.keys, "batch_date"], CHANGE_ORDER
    )
    partition_by = f"PARTITION BY {layout.key_list}"
    preceding_window = f"OVER ({partition_by} ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    row_count_expr = """CASE WHEN _deleted_on IS NULL AND stored_rows > 0 THEN stored_rows
                   WHEN _inserted_on IS NULL OR _inserted_on < _deleted_on THEN 0 ELSE 1 END"""
    final_date_expr = f"max(IF(affected > 0, batch_date, NULL)) OVER ({partition_by})"
    return (
        daily_df.join(
            count_target_rows_by_key(target_df, layout), list(layout.keys), "left"
        )
        .selectExpr(
            "*",
            f"max(IF(cdc = 'I', batch_date, NULL)) {preceding_window} AS _inserted_on",
            f"max(IF(cdc = 'D', batch_date, NULL)) {preceding_window} AS _deleted_on",
        )
        .selectExpr(
            "batch_date",
            *layout.quoted_columns,
            "cdc",
            f"IF(cdc = 'I', IF({row_count_expr} = 0, 1, 0), {row_count_expr}) AS affected",
        )
        .selectExpr("*", f"batch_date <=> {final_date_expr} AS is_final")
    )


def changes_to_sessions(changes_df: DataFrame, layout: Layout) -> DataFrame:
    """Convert each change to a single-change session with the schema :func:`merge_sessions` expects."""
    return changes_df.selectExpr(
        *layout.quoted_keys,
        "changed_at AS first_changed_at",
        "changed_at AS last_changed_at",
        "1L AS change_count",
        "change_id AS last_change_id",
        "cdc AS last_cdc",
    )


def merge_sessions(
    sessions_df: DataFrame, layout: Layout, gap_minutes: int
) -> DataFrame:
    """Merge each key's sessions that overlap or are at most ``gap_minutes`` apart.

    Sessions that start in the same gap-sized time bucket always merge. They are pre-aggregated,
    so the window processes at most one row per bucket, even for a hot key.
    """
    keys = layout.quoted_keys
    session_aggs = exprs_to_columns(
        "min(first_changed_at) AS first_changed_at",
        "sum(change_count) AS change_count",
        "max(_last) AS _last",
    )
    window_spec = f"PARTITION BY {layout.key_list} ORDER BY first_changed_at"
    cutoff_expr = f"""max(_last.last_changed_at)
                    OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                + INTERVAL '{gap_minutes}' MINUTE"""
    return (
        sessions_df.selectExpr(
            "*", "struct(last_changed_at, last_change_id, last_cdc) AS _last"
        )
        .groupBy(
            *keys, expr(f"{time_bucket_expr('first_changed_at', gap_minutes)} AS _slot")
        )
        .agg(*session_aggs)
        .selectExpr("*", f"IF(first_changed_at <= {cutoff_expr}, 0, 1) AS _starts")
        .selectExpr(
            "*", f"sum(_starts) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS _burst"
        )
        .groupBy(*keys, "_burst")
        .agg(*session_aggs)
        .selectExpr(
            *keys,
            "first_changed_at",
            "_last.last_changed_at",
            "change_count",
            "_last.last_change_id",
            "_last.last_cdc",
        )
    )


def build_scd2_from_changes(
    changes_df: DataFrame, layout: Layout, hot_keys: HotKeys
) -> DataFrame:
    """Build an SCD Type 2 history from valid, deduplicated changes.

    Returns ``change_id``, the table's columns and the validity interval. A change opens an interval
    unless it leaves the row unchanged, and the next version or delete closes it.
    """
    images_df = changes_df.selectExpr(
        *layout.quoted_keys, *CHANGE_ORDER, f"{after_image_expr(layout)} AS image"
    )
    cold_df, hot_df = hot_keys.split(images_df)
    intervals_df = _close_intervals(cold_df, layout.key_list)
    if hot_keys:
        intervals_df = intervals_df.unionByName(
            _close_hot_key_intervals(hot_df, layout), allowMissingColumns=True
        )
    return intervals_df.filter("image IS NOT NULL").selectExpr(
        "change_id", *layout.unpack("image"), "changed_at AS known_from", "known_to"
    )


def _change_order_window(group: str) -> str:
    return f"OVER (PARTITION BY {group} ORDER BY changed_at, change_id)"


def _close_intervals(images_df: DataFrame, group: str) -> DataFrame:
    """Drop consecutive duplicates in each group, then add ``known_to`` and the row number ``_place``."""
    window = _change_order_window(group)
    return (
        images_df.selectExpr(
            "*", f"lag(struct(image)) {window} <=> struct(image) AS _repeats"
        )
        .filter("NOT _repeats")
        .selectExpr(
            "*",
            f"lead(changed_at) {window} AS known_to",
            f"row_number() {window} AS _place",
        )
    )


def _close_hot_key_intervals(images_df: DataFrame, layout: Layout) -> DataFrame:
    """Close intervals for keys too large for one window: within range partitions, then across boundaries."""
    partitioned_df = images_df.repartitionByRange(*layout.quoted_keys, *CHANGE_ORDER)
    boundary_window = _change_order_window(f"{layout.key_list}, _inner_slice")
    return (
        _close_intervals(
            partitioned_df.selectExpr("*", "spark_partition_id() AS _slice"),
            f"{layout.key_list}, _slice",
        )
        # A partition's first row may still be dropped as a duplicate, so its second row is also a boundary row.
        .selectExpr(
            "*", "IF(_place <= 2 OR known_to IS NULL, NULL, _slice) AS _inner_slice"
        )
        .selectExpr(
            "*", f"_place = 1 AND lag(image) {boundary_window} <=> image AS _continues"
        )
        .filter("NOT _continues")
        .withColumn(
            "known_to", expr(f"coalesce(known_to, lead(changed_at) {boundary_window})")
        )
    )
