"""Compute the effect of loading a series of snapshots into a target table in order.

Each load compares its snapshot with the result of the earlier loads, which can differ from the
previous snapshot under plain comparison or when rows are withheld. However, loads depend on each
other only within a key. Instead of one join and one table rewrite per date, each key's few events
are therefore applied in order, and an entire backlog takes a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.compare import Comparison, changed_column_names_expr
from snapledger.layout import Layout
from snapledger.operators.series import SnapshotSeries
from snapledger.operators.skew import join_lookup
from snapledger.sources.workspace import ScratchSpace

# A target row that is missing from the first snapshot is deleted by that load.
_STORED_KEY_EVENTS_EXPR = """
    IF(get(events, 0).position <=> 0,
       events,
       concat(array(named_struct('position', 0, 'present', false, 'image', get(events, 0).image)),
              coalesce(events, array())))"""
_FIRST_DELETE_EXPR = (
    "coalesce(nullif(array_position(events.present, false), 0), size(events))"
)


def replay(series: SnapshotSeries, comparison: Comparison) -> DataFrame:
    """Replay a series onto its ``opening`` rows, or onto an empty table.

    Returns the keys, ``position``, and the target row's ``before`` and ``after`` images for each event.
    """
    if comparison is Comparison.EXACT and not series.may_withhold:
        return series.changes()
    return _steps(
        _apply_events(_build_key_timelines(series), series.layout, comparison),
        series.layout,
    )


def replay_onto_rows(
    series: SnapshotSeries,
    comparison: Comparison,
    target_df: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Like :func:`replay`, but onto ``target_df``, which may have duplicate or missing keys.

    A key's events are applied to each of its target rows independently, up to the first delete. If
    the key is reinserted, it gets a single row. Target rows without a key are deleted.
    """
    layout = series.layout
    events_df = scratch.write(_build_key_timelines(series).drop("stored"))
    packed_df = target_df.selectExpr(*layout.pack("stored"))
    through_first_delete_df = (
        join_lookup(packed_df, events_df, layout.keys)
        .withColumn("events", expr(_STORED_KEY_EVENTS_EXPR))
        .withColumn("events", expr(f"slice(events, 1, {_FIRST_DELETE_EXPR})"))
    )
    target_keys_df = (
        packed_df.drop("stored").distinct().selectExpr("*", "true AS _known")
    )
    remaining_events_expr = f"slice(events, {_FIRST_DELETE_EXPR} + 1, size(events))"
    remaining_events_df = (
        events_df.join(target_keys_df, list(layout.keys), "left")
        .withColumn(
            "events",
            expr(
                f"IF(_known AND events[0].position = 0, {remaining_events_expr}, events)"
            ),
        )
        .drop("_known")
    )
    timelines_df = through_first_delete_df.unionByName(
        remaining_events_df, allowMissingColumns=True
    )
    return _steps(_apply_events(timelines_df, layout, comparison), layout)


def _build_key_timelines(series: SnapshotSeries) -> DataFrame:
    """Return each changed key's initial image (``stored``) and its ``events``, at most one per date."""
    # Without opening rows no key exists initially, so a null of the image's type is sufficient.
    initial_image_expr = (
        "IF(false, before, NULL)" if series.opening is None else "before"
    )
    event_expr = f"struct(struct(position, present, after AS image) AS event, {initial_image_expr} AS before)"
    return (
        series.changes()
        .groupBy(*series.layout.quoted_keys)
        .agg(expr(f"sort_array(collect_list({event_expr})) AS _steps"))
        .selectExpr(
            "* EXCEPT (_steps)", "_steps.event AS events", "_steps[0].before AS stored"
        )
    )


def _steps(replayed_df: DataFrame, layout: Layout) -> DataFrame:
    return replayed_df.selectExpr(
        "*", "posexplode(events.position) AS (_index, position)"
    ).selectExpr(
        *layout.quoted_keys,
        "position",
        "kept[_index] AS before",
        "kept[_index + 1] AS after",
    )


def _apply_events(
    timelines_df: DataFrame, layout: Layout, comparison: Comparison
) -> DataFrame:
    """Add ``kept``, an array of the target row's initial image and its image after each event."""
    current_image = "element_at(kept, -1)"
    is_changed = comparison.differs(current_image, "event.image", layout.attributes)
    next_image = f"""CASE WHEN NOT event.present THEN NULL
                         WHEN event.image IS NULL THEN {current_image}
                         WHEN {current_image} IS NULL OR {is_changed} THEN event.image
                         ELSE {current_image} END"""
    return timelines_df.selectExpr(
        "*",
        f"aggregate(events, array(stored), (kept, event) -> array_append(kept, {next_image})) AS kept",
    )


def find_stale_rows(series: SnapshotSeries) -> DataFrame:
    """Find rows that differ from the latest state after loading with plain comparison.

    Returns the keys, ``stale_columns`` and ``stale_since``, the date the current mismatch began.
    """
    layout = series.layout
    timelines_df = _build_key_timelines(series).filter(
        "size(events) > 1 AND element_at(events, -1).present"
    )
    last_match = """array_max(transform(events, (event, index) ->
                        IF(kept[index + 1] <=> event.image, index, NULL)))"""
    target_image = "element_at(kept, -1)"
    latest_image = "element_at(events, -1).image"
    staleness_expr = f"""struct({changed_column_names_expr(target_image, latest_image, layout.attributes)} AS stale_columns,
                         {series.dated(f"events[{last_match} + 1].position", "stale_since")})"""
    return _apply_events(timelines_df, layout, Comparison.PLAIN).selectExpr(
        *layout.quoted_keys,
        f"inline(IF({target_image} <=> {latest_image}, NULL, array({staleness_expr})))",
    )
