"""Aggregate metrics on how keys change between snapshots.

``group`` names an attribute such as the owning entity; null is treated as its own group. Groups
are skewed, so they are used only in aggregations and lookup joins, never to partition a window
over unaggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.sql import array_literal, exprs_to_columns, quoted
from snapledger.operators.series import SnapshotSeries
from snapledger.operators.skew import join_lookup


def count_group_transitions(series: SnapshotSeries, group: str) -> DataFrame:
    """Count the keys per position, ``origin`` and ``destination``.

    ``was_there`` and ``present`` distinguish an absent key from one whose group is null.
    """
    quoted_group = quoted(group)
    group_exprs = (
        f"before.{quoted_group} AS origin",
        f"after.{quoted_group} AS destination",
    )
    return (
        series.narrowed(group)
        .steps()
        .groupBy(
            *exprs_to_columns(
                "position", "before IS NOT NULL AS was_there", "present", *group_exprs
            )
        )
        .agg(expr("count(*) AS key_count"))
    )


def compute_movement_balance(series: SnapshotSeries, group: str) -> DataFrame:
    """Reconcile key counts per date and group: opening + inserted + moved_in - moved_out - deleted = closing."""
    origin_flags_expr = "concat(IF(was_there, array(true), array()), IF(present, array(false), array()))"
    is_transfer_expr = "was_there AND present AND NOT (origin <=> destination)"
    metrics = {
        "opening": "at_origin",
        "inserted": "NOT was_there",
        "moved_in": f"NOT at_origin AND {is_transfer_expr}",
        "moved_out": f"at_origin AND {is_transfer_expr}",
        "deleted": "NOT present",
        "closing": "NOT at_origin",
    }
    return (
        count_group_transitions(series, group)
        .selectExpr("*", f"explode({origin_flags_expr}) AS at_origin")
        .groupBy(
            *exprs_to_columns(
                series.dated(), f"IF(at_origin, origin, destination) AS {quoted(group)}"
            )
        )
        .agg(
            *exprs_to_columns(
                *(
                    f"sum(IF({cond}, key_count, 0)) AS {name}"
                    for name, cond in metrics.items()
                )
            )
        )
    )


def count_group_transfers(series: SnapshotSeries, group: str) -> DataFrame:
    """Count the keys moved from ``origin`` to ``destination`` per date, with their ``share`` of the origin."""
    share_expr = (
        "key_count / sum(key_count) OVER (PARTITION BY position, origin) AS share"
    )
    return (
        count_group_transitions(series, group)
        .filter("was_there")
        .selectExpr("*", share_expr)
        .filter("present AND NOT (origin <=> destination)")
        .selectExpr(series.dated(), "origin", "destination", "key_count", "share")
    )


def summarise_deleted_and_retained(series: SnapshotSeries, group: str) -> DataFrame:
    """Return one row per deleted key, plus a null-key row per date and group counting retained keys.

    This is all that :func:`compute_deletion_rates` needs, and far smaller than the snapshots.
    """
    key_exprs = (
        f"IF(present, NULL, {key}) AS {key}" for key in series.layout.quoted_keys
    )
    return (
        series.narrowed(group)
        .steps("NOT arrives")
        .groupBy(
            *exprs_to_columns(
                series.dated(), "present", *key_exprs, f"before.{quoted(group)}"
            )
        )
        .agg(expr("count(*) AS key_count"))
    )


def compute_deletion_rates(
    counts_df: DataFrame, group: str, max_deletion_rate: float
) -> DataFrame:
    """Return each deleted key with its group's deletion rate, flagged ``withheld`` above the maximum."""
    rates_df = counts_df.groupBy("snapshot_date", quoted(group)).agg(
        expr("count_if(NOT present) / sum(key_count) AS vanished_share")
    )
    deleted_df = counts_df.filter("NOT present").drop("present", "key_count")
    return join_lookup(
        deleted_df, rates_df, ["snapshot_date", group], null_safe=True
    ).selectExpr("*", f"vanished_share > {max_deletion_rate}D AS withheld")


def compute_change_totals(series: SnapshotSeries, group: str) -> DataFrame:
    """Count changes and distinct keys by date, group and CDC code, with all subtotals as in a CUBE.

    ``total_level`` is a bitmask of the rolled-up dimensions: 4 for date, 2 for group, 1 for code.

    A key changes at most once per date, and a total across dates counts the key only at its first
    change within that total. First changes are flagged using the existing partitioning by key.
    This makes distinct counts additive, so no aggregation holds per-key state and only counts
    are shuffled.
    """
    quoted_group = quoted(group)
    preceding_window = (
        f"OVER ({series.along_key} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    is_first_by_level = {
        4: "NOT exists(_earlier, e -> e._group <=> _group AND e.cdc = cdc)",
        5: "NOT exists(_earlier, e -> e._group <=> _group)",
        6: "NOT exists(_earlier, e -> e.cdc = cdc)",
        7: "size(_earlier) = 0",
    }
    key_counts_sql = ", ".join(
        f"count_if({is_first_by_level.get(level, 'true')})" for level in range(8)
    )
    base_counts_df = (
        series.digested(group)
        .changes()
        .selectExpr(
            *series.layout.quoted_keys,
            "position",
            "cdc",
            f"IF(present, after, before).{quoted_group} AS _group",
        )
        .selectExpr(
            "*", f"collect_set(struct(_group, cdc)) {preceding_window} AS _earlier"
        )
        .groupBy("position", "_group", "cdc")
        .agg(
            *exprs_to_columns(
                "count(*) AS change_count", f"array({key_counts_sql}) AS key_counts"
            )
        )
    )
    grouping_columns = exprs_to_columns(
        "total_level",
        series.dated("IF(total_level & 4 = 0, position, NULL)"),
        f"IF(total_level & 2 = 0, _group, NULL) AS {quoted_group}",
        "IF(total_level & 1 = 0, cdc, NULL) AS cdc",
    )
    return (
        base_counts_df.selectExpr(
            "*", "posexplode(key_counts) AS (total_level, key_count)"
        )
        .groupBy(*grouping_columns)
        .agg(
            *exprs_to_columns(
                "sum(change_count) AS change_count", "sum(key_count) AS key_count"
            )
        )
    )


def compute_cohort_retention(series: SnapshotSeries) -> DataFrame:
    """Count retained and unchanged keys per cohort (keys first seen on the same date) and snapshot."""
    cumulative_window = f"OVER ({series.along_key} ROWS UNBOUNDED PRECEDING)"
    counts_df = (
        series.digested()
        .states()
        .selectExpr(
            "position",
            f"min(position) {cumulative_window} AS cohort",
            f"image <=> nth_value(image, 1) {cumulative_window} AS _same",
        )
        .groupBy("cohort", "position")
        .agg(*exprs_to_columns("count(*) AS present", "count_if(_same) AS unchanged"))
    )
    counts_map_expr = (
        "map_from_entries(collect_list(struct(position, struct(present, unchanged))))"
    )
    return (
        counts_df.groupBy("cohort")
        .agg(expr(f"{counts_map_expr} AS _on"))
        .selectExpr(
            "*", f"explode(sequence(cohort, {series.calendar.last})) AS position"
        )
        .selectExpr(
            series.dated("cohort", "cohort_date"),
            series.dated(),
            "_on[cohort].present AS cohort_size",
            "coalesce(_on[position].present, 0) AS present",
            "coalesce(_on[position].unchanged, 0) AS unchanged",
        )
        .selectExpr("*", "present / cohort_size AS retention")
    )


def compute_restated_counts(
    series: SnapshotSeries, valid_from: str, valid_to: str
) -> DataFrame:
    """Compute bitemporal counts: the keys valid on each snapshot date, as of each snapshot.

    Bounds are ISO date strings, and null means unbounded. Each row is valid over one date range,
    so a key's validity history is a short list of ranges. Keys with identical histories are
    aggregated before the ranges are exploded into date pairs.
    """
    calendar = series.calendar
    dates_expr = array_literal((day.isoformat() for day in calendar.dates), "STRING")
    start_expr = f"size(filter({dates_expr}, day -> day < image.{quoted(valid_from)}))"
    end_expr = f"size(filter({dates_expr}, day -> coalesce(day <= image.{quoted(valid_to)}, true)))"
    validity_expr = (
        f"struct(position AS known, {start_expr} AS starts, {end_expr} AS ends)"
    )
    histories_df = (
        series.narrowed(valid_from, valid_to)
        .states()
        .groupBy(*series.layout.quoted_keys)
        .agg(expr(f"sort_array(collect_list({validity_expr})) AS story"))
        .groupBy("story")
        .agg(expr("count(*) AS key_count"))
    )
    originally_valid_expr = (
        "filter(story, s -> s.known >= s.starts AND s.known < s.ends).known"
    )
    date_pairs_df = (
        histories_df.selectExpr(
            "key_count", f"{originally_valid_expr} AS valid_then", "inline(story)"
        )
        .filter("starts < ends")
        .selectExpr("*", "explode(sequence(starts, ends - 1)) AS valid")
        .selectExpr(
            "valid", "known", "key_count", "array_contains(valid_then, valid) AS agreed"
        )
    )
    zero_counts_df = series.rows.sparkSession.range(0, len(calendar), 1, 1).selectExpr(
        "int(id) AS valid",
        f"explode(sequence(0, {calendar.last})) AS known",
        "0L AS key_count",
    )
    original_count_expr = "max(IF(known = valid, total, 0)) OVER (PARTITION BY valid)"
    return (
        date_pairs_df.unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy("valid", "known")
        .agg(
            *exprs_to_columns(
                "sum(key_count) AS total", "sum(IF(agreed, key_count, 0)) AS common"
            )
        )
        .selectExpr(
            series.dated("valid", "valid_on"),
            series.dated("known", "known_on"),
            "total AS key_count",
            "total - common AS added",
            f"{original_count_expr} - common AS dropped",
        )
    )


def sample_changes_for_audit(
    changes_df: DataFrame, key: str, sample_size: int
) -> DataFrame:
    """Sample the changes with the lowest SHA-256 of ``date|key``, stratified by ``snapshot_date`` and ``cdc``.

    The sample needs no random seed, so anyone with the change log can reproduce it.
    """
    strata_columns = ["snapshot_date", "cdc"]
    hash_expr = f"sha2(concat(CAST(snapshot_date AS STRING), '|', {quoted(key)}), 256)"
    rank_expr = f"row_number() OVER (PARTITION BY snapshot_date, cdc ORDER BY {hash_expr}) AS draw_no"
    sample_df = changes_df.selectExpr(*strata_columns, rank_expr, quoted(key)).filter(
        f"draw_no <= {sample_size}"
    )
    populations_df = changes_df.groupBy(*strata_columns).agg(
        expr("count(*) AS population")
    )
    return sample_df.join(populations_df, strata_columns)
