"""Tests that data skew handling changes the query plan and task balance without changing results."""

from __future__ import annotations

import pytest

from snapledger import SnapshotSeries, change_log, settings
from snapledger.operators import skew
from snapledger.operators.graph import connected_components, resolve_chains
from snapledger.operators.ordering import FILE_POSITION_EXPR, sort_salted, with_rank
from snapledger.operators.records import build_scd2_from_changes
from snapledger.operators.skew import (
    HotKeys,
    join_lookup,
    join_salted,
    join_skewed,
    repeat_rows,
)
from snapledger.settings import configured
from snapledger.sources.small import create_local_df
from snapledger.sources.workspace import ScratchSpace, Workspace
from tests.support import PEOPLE, bag

ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the keys are 0 and a sixth are null, with auto-broadcast disabled."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        settings.HOT_KEY_THRESHOLD: "1000",
    }
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id END AS k"
    with configured(spark, conf):
        yield spark.range(0, ROWS, 1, 8).selectExpr("id", key_expr)


@pytest.fixture(params=[1000, 1], ids=["few hot keys", "more than can be listed"])
def listed(request, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", request.param)


def max_task_share(df) -> float:
    """Return the largest fraction of rows produced by a single task in the final stage."""
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def test_detects_hot_keys_including_null(skewed):
    _, hot_df = HotKeys.find(skewed, ["k"]).split(skewed)
    assert bag(hot_df.select("k").distinct()) == bag([(0,), (None,)])


def test_frequent_key_is_hot_only_if_it_exceeds_partition_size_or_fans_out(
    spark, skewed
):
    df = skewed.selectExpr("IF(id % 20 = 0, 0, id) AS k")
    for num_partitions, expected in (("8", False), ("100", True)):
        with configured(
            spark,
            {
                "spark.sql.shuffle.partitions": num_partitions,
                settings.HOT_KEY_THRESHOLD: "100",
            },
        ):
            assert bool(HotKeys.find(df.coalesce(1), ["k"])) is expected
            assert HotKeys.find(df.coalesce(1), ["k"], multiplied=True)


def test_skew_join_matches_plain_join_with_balanced_partitions(spark, skewed):
    right_df = spark.range(ROWS).selectExpr("id DIV 2 AS k", "id AS found")
    joined_df = join_skewed(skewed, right_df, ["k"]).select("k", "id", "found")
    assert bag(joined_df) == bag(skewed.join(right_df, "k"))
    assert max_task_share(joined_df) < 0.3 < max_task_share(skewed.join(right_df, "k"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_balanced_partitions(
    spark, skewed, listed, how
):
    lookup_df = spark.range(0, ROWS, 4).selectExpr("int(id) AS k", "id + 1 AS found")
    joined_df = join_lookup(skewed, lookup_df, ["k"], how)
    baseline_df = skewed.join(lookup_df, "k", how)
    assert bag(joined_df.select(baseline_df.columns)) == bag(baseline_df)
    assert max_task_share(joined_df) < 0.2 < max_task_share(baseline_df)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("swapped", [False, True], ids=["hot left", "hot right"])
def test_salted_join_matches_plain_join_with_balanced_partitions(
    spark, skewed, listed, how, swapped
):
    duplicate_keys_df = spark.range(0, ROWS, 2).selectExpr(
        "id - id % 4 AS k", "id AS other"
    )
    left_df, right_df = (
        (duplicate_keys_df, skewed) if swapped else (skewed, duplicate_keys_df)
    )
    joined_df = join_salted(left_df, right_df, ["k"], how)
    baseline_df = left_df.join(right_df, "k", how)
    assert bag(joined_df.select(baseline_df.columns)) == bag(baseline_df)
    assert max_task_share(joined_df) < 0.3 < max_task_share(baseline_df)


def test_high_fanout_join_key_is_salted_by_default(spark):
    def make_snapshot(name: str):
        key_expr = "string(IF(id < 9000, 0, id)) AS id"
        return spark.range(12_000).selectExpr(
            key_expr, f"'{name}' AS name", "string(id) AS city"
        )

    assert all(
        HotKeys.find_pairs(make_snapshot("old"), make_snapshot("new"), PEOPLE.keys)
    )
    plan = (
        change_log(make_snapshot("old"), make_snapshot("new"), PEOPLE)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "_left_salt" in plan and "_right_salt" in plan
    unique_keys_df = make_snapshot("old").filter("id <> '0'")
    assert not any(HotKeys.find_pairs(unique_keys_df, unique_keys_df, PEOPLE.keys))


def test_hot_key_is_deduplicated_per_date_before_window(skewed, monkeypatch, listed):
    snapshots_df = skewed.selectExpr(
        "string(k) AS id",
        "string(id) AS name",
        "'Ulm' AS city",
        "id AS record_id",
        "date_add(DATE '2024-01-01', int(id % 2)) AS snapshot_date",
    )
    original_deduplicate = SnapshotSeries._thin_out_hot_keys
    window_inputs = []

    def deduplicate_spy(series, keyed_df):
        window_inputs.append(original_deduplicate(series, keyed_df))
        return window_inputs[-1]

    monkeypatch.setattr(SnapshotSeries, "_thin_out_hot_keys", deduplicate_spy)
    states_df = SnapshotSeries.of(snapshots_df, PEOPLE).states()
    assert window_inputs[0].count() == states_df.count() == ROWS // 2 + 2
    hot_states_df = states_df.filter("id = '0'").select("position", "image.name")
    assert bag(hot_states_df) == bag([(0, str(ROWS - 6)), (1, str(ROWS - 3))])


def test_repeat_rows_distributes_large_counts_across_partitions(spark, skewed):
    counts_df = create_local_df(
        spark, [("a", 400_001), ("b", 2), ("c", 0), ("d", -3)], "name STRING, n BIGINT"
    )
    repeated_df = repeat_rows(counts_df, "n", spread=True)
    assert dict(repeated_df.groupBy("name").count().collect()) == {"a": 400_001, "b": 2}
    assert max_task_share(repeated_df) < 0.3


def test_global_rank_and_sort_are_correct_across_partitions(spark, skewed):
    workspace = Workspace(spark, "test")
    ranked_df = with_rank(skewed, ["k"], "place", workspace)
    assert bag(ranked_df) == bag(skewed.selectExpr("*", "rank() OVER (ORDER BY k)"))
    keys_df = workspace.write(skewed.select("k"), "copies")
    sorted_df = sort_salted(keys_df.selectExpr("*", FILE_POSITION_EXPR), ["k"])
    keys = [-1 if row.k is None else row.k for row in sorted_df.collect()]
    assert keys == sorted(keys)
    assert max_task_share(sorted_df) < 0.2


def test_scd2_handles_hot_key_with_mostly_tied_timestamps(skewed):
    changes_df = skewed.filter("k IS NOT NULL").selectExpr(
        "string(k) AS id",
        "'Ada' AS name",
        "IF(id BETWEEN 5000 AND 15000, 'a long run', string(hash(id) % 2)) AS city",
        "IF(hash(id, 1) % 5 = 0 AND id > 15000, 'D', 'U') AS cdc",
        "id AS change_id",
        "TIMESTAMP_NTZ '2024-01-01' + INTERVAL '1' SECOND * greatest(id - 25000, 0) AS changed_at",
    )
    scd2_df = build_scd2_from_changes(
        changes_df, PEOPLE, HotKeys.find(changes_df, PEOPLE.keys)
    )
    assert bag(scd2_df) == bag(
        build_scd2_from_changes(changes_df, PEOPLE, HotKeys(PEOPLE.keys))
    )
    assert max_task_share(scd2_df.filter("id = '0'")) < 0.6


def test_connected_components_on_long_path_and_star_graphs(spark, at_scale):
    path_edges = [(n * 37 % 101, (n + 1) * 37 % 101) for n in range(100)]
    star_edges = [(900, n) for n in range(200, 500)]
    edges_df = create_local_df(
        spark,
        [*path_edges, *star_edges, *star_edges, (999, 999)],
        "node INT, other INT",
    )
    with ScratchSpace(spark) as scratch:
        roots = dict(connected_components(edges_df, scratch).collect())
    assert roots == dict.fromkeys(range(1, 101), 0) | dict.fromkeys(
        [*range(201, 500), 900], 200
    )


def test_resolves_chains_of_any_length_to_terminal_node(spark):
    links = [(n, n + 1 if n < 40 else None, f"end of {n}") for n in range(41)] + [
        (99, 20, "side")
    ]
    with ScratchSpace(spark) as scratch:
        resolved_df = resolve_chains(
            create_local_df(spark, links, "id INT, next_id INT, result STRING"), scratch
        )
        expected = [(n, "end of 40", 41 - n) for n in range(41)] + [
            (99, "end of 40", 22)
        ]
        assert bag(resolved_df.select("id", "result", "hops")) == bag(expected)
