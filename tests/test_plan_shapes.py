"""Tests for the scans and shuffles in physical plans, which determine job cost on large tables."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from snapledger import settings
from snapledger.operators.movements import compute_change_totals
from snapledger.plans.catalogue import JOBS
from snapledger.settings import configured
from snapledger.sources.small import collect_metadata
from snapledger.sources.workspace import ScratchSpace, Workspace
from tests.support import (
    count_aggregated_groups,
    bag,
    get_executed_plan,
    month,
    create_people_series,
)


@pytest.fixture
def plan_of(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda job_name: get_executed_plan(JOBS[job_name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("portfolio_field_violations", 0),
        ("change_feed_first_rows", 0),
        ("change_log_null_safe", 1),
        ("stale_rows_audit", 1),
        ("change_log_ignoring_cosmetics", 1),
        ("column_last_changed", 1),
        ("reverted_changes", 1),
        ("read_current_state", 1),
        ("read_all_tags", 1),
        ("changelog_update_pairs", 1),
    ],
)
def test_job_shuffles_at_most_once_without_python_udfs_or_cross_joins(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_scan_prunes_unused_columns(plan_of):
    (schema,) = re.findall(
        "ReadSchema: struct<(.*)>", plan_of("entity_movement_balance")
    )
    assert re.findall(r"(\w+):", schema) == [
        "record_id",
        "snapshot_date",
        "entity_id",
        "customer_number",
    ]


def test_snapshot_date_filter_is_pushed_down(plan_of):
    assert "EqualTo(snapshot_date,2024-01-01)" in plan_of("change_log_plain")


def test_time_travel_pushes_down_commit_filter(plan_of):
    assert re.search(r"PushedFilters: .*In\(snapshot_id", plan_of("read_as_of_tag"))


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit \[entity_id.*Partial", plan_of("most_changed_customers")
    )


def test_change_totals_count_distinct_keys_without_a_group_per_key(spark):
    # Synthetic data: three keys for every possible sequence of four states (Oslo, Rome, null city, absent).
    cities = ("Oslo", "Rome", None)
    num_keys = 3 * 4**5
    snapshots = {
        month(pos + 1): [
            (str(n), "Ann", cities[n // 4**pos % 4])
            for n in range(num_keys)
            if n // 4**pos % 4 < 3
        ]
        for pos in range(5)
    }
    series = create_people_series(spark, snapshots)
    changes_df = series.changes().selectExpr(
        "id", series.dated(), "IF(present, after.city, before.city) AS city", "cdc"
    )
    cube_sql = """SELECT grouping_id(), snapshot_date, city, cdc, count(*), count(DISTINCT id)
              FROM {changes} GROUP BY CUBE (snapshot_date, city, cdc)"""
    assert bag(compute_change_totals(series, "city")) == bag(
        spark.sql(cube_sql, changes=changes_df)
    )
    assert (
        0
        < count_aggregated_groups(compute_change_totals(series, "city"))
        < num_keys / 2
    )


def test_resumed_load_history_is_aggregated_without_shuffling_keys(plan_of):
    assert "customer_number" not in plan_of("load_restart_after_stop")


def test_collect_metadata_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_metadata(spark.range(3), "things", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_metadata(spark.range(4), "things", limit=3)


def test_scratch_space_uses_shared_dir_and_cleans_up_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get(settings.CHECKPOINT_DIR))
    workspace = Workspace(spark, "job")
    workspace.write(spark.range(3), "kept")
    entries_before = set(shared_dir.iterdir())
    with ScratchSpace(spark) as scratch:
        assert scratch.write(spark.range(3)).count() == 3
        assert set(shared_dir.iterdir()) - entries_before == {Path(scratch.path)}
    assert Path(workspace.root) in entries_before == set(shared_dir.iterdir())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=settings.CHECKPOINT_DIR):
        settings.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
