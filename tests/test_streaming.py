"""Streaming jobs produce the same result regardless of arrival order and recover from mid-batch failures."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from snapledger.layout import CUSTOMER
from snapledger.plans import streams, streams_sql
from snapledger.settings import configured
from snapledger.sources.inputs import read_input
from snapledger.sources.workspace import read_folders
from snapledger.streaming import changes, feeds
from snapledger.streaming.inbox import StreamJob, replay_in_batches, read_inbox
from snapledger.tables import sharded, versioned
from tests.support import (
    PEOPLE,
    PEOPLE_SCHEMA,
    assert_matches_sql,
    bag,
    month,
    people,
    create_people_series,
)

STREAM_FUNCTION_NAMES = [name for name in vars(streams) if name.startswith("stream_")]
BASE_TIMESTAMP = datetime(2024, 1, 1, 12)


def replay_with_crashes(job: StreamJob, rows, arrival: str) -> None:
    """Process each micro-batch, fail before the checkpoint commit, then reprocess it.

    Only snapshots must arrive in order; all other rows are distributed pseudo-randomly across batches.
    """
    original_handle = job.handle
    inbox_path = f"{job.root}/inbox"

    def handle_then_crash(batch_df, batch_id):
        original_handle(batch_df, batch_id)
        raise RuntimeError("crash")

    order_col = arrival if arrival == "snapshot_date" else "lot"
    input_df = rows.selectExpr("*", "hash(monotonically_increasing_id()) AS lot")
    for _ in replay_in_batches(input_df, order_col, inbox_path, waves=2):
        job.handle = handle_then_crash
        with pytest.raises(StreamingQueryException, match="crash"):
            job.start(read_inbox(job.spark, inbox_path, rows.schema)).awaitTermination()
        job.handle = original_handle
        job.start(read_inbox(job.spark, inbox_path, rows.schema)).awaitTermination()


@pytest.mark.parametrize("name", STREAM_FUNCTION_NAMES)
def test_result_is_unaffected_by_crashes_and_out_of_order_arrival(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(StreamJob, "replay", replay_with_crashes)
    result_df = getattr(streams, name)(spark, awkward_dir)
    assert_matches_sql(result_df, awkward_dir, getattr(streams_sql, name.upper()))


def create_change_records(spark, *entries):
    """Create CDC records for one person from (change ID, minutes after BASE_TIMESTAMP, city) tuples."""
    rows = [
        ("1", "Ada", city, change_id, timestamp_at(minutes), BASE_TIMESTAMP, "U")
        for change_id, minutes, city in entries
    ]
    cdc_columns = (
        "change_id BIGINT",
        "changed_at TIMESTAMP_NTZ",
        "sent_at TIMESTAMP_NTZ",
        "cdc STRING",
    )
    return people(spark, rows, *cdc_columns)


def timestamp_at(minutes: int) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minutes)


def test_late_change_merges_two_sessions_after_restart(spark, tmp_path):
    batches = [
        create_change_records(spark, (1, 0, "Ulm"), (3, 60, "Hof")),
        create_change_records(spark, (2, 30, "Jena"), (1, 0, "Ulm")),
    ]
    for batch_id, batch_df in enumerate(batches):
        job = changes.EditSessionizer(
            spark, str(tmp_path), batch_df.schema, PEOPLE, gap_minutes=30
        )
        job.handle(batch_df, batch_id)
    changelog_df = job.table.changes(first=1).select(
        "_change_type", "first_changed_at", "change_count"
    )
    assert bag(changelog_df) == bag(
        [
            ("DELETE", timestamp_at(0), 1),
            ("DELETE", timestamp_at(60), 1),
            ("INSERT", timestamp_at(0), 3),
        ]
    )


def test_late_change_splits_scd2_interval_and_restores_collapsed_version(
    spark, tmp_path
):
    batches = [
        create_change_records(spark, (1, 0, "Ulm"), (3, 60, "Ulm")),
        create_change_records(spark, (2, 30, "Jena")),
    ]
    for batch_id, batch_df in enumerate(batches):
        job = changes.Scd2History(spark, str(tmp_path), batch_df.schema, PEOPLE)
        job.handle(batch_df, batch_id)
    history_df = job.table.read().select("city", "known_from", "known_to")
    assert bag(history_df) == bag(
        [
            ("Ulm", timestamp_at(0), timestamp_at(30)),
            ("Jena", timestamp_at(30), timestamp_at(60)),
            ("Ulm", timestamp_at(60), None),
        ]
    )


def test_upserts_small_batch_into_table_with_many_changed_keys(spark, tmp_path):
    large_df = create_change_records(spark, (5, 30, "Ulm")).selectExpr(
        "explode(sequence(1, 5000)) AS n", "* EXCEPT (id)"
    )
    older_df = create_change_records(spark, (4, 0, "too old"))
    newer_df = create_change_records(spark, (6, 60, "Hof")).replace("1", "2", "id")
    job = changes.Upserter.create(
        spark, str(tmp_path), people(spark, [("1", "Ada", "stored")]), PEOPLE.keys
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        job.handle(large_df.selectExpr("string(n) AS id", "* EXCEPT (n)"), 0)
        job.handle(older_df.union(newer_df), 1)
    city_by_id = dict(job.read().select("id", "city").collect())
    assert city_by_id == {str(n): "Ulm" for n in range(1, 5001)} | {"2": "Hof"}
    assert job.table.changes(first=2).count() == 2


def test_upserter_reads_full_table_from_root_after_restart(spark, tmp_path):
    unchanged_rows = [("2", "Bo", "Jena")] * 2 + [(None, "Nobody", None)]
    initial_df = people(
        spark, [("1", "Ada", "Ulm"), ("1", "Ada", "Kiel"), *unchanged_rows]
    )
    changes.Upserter.create(spark, str(tmp_path), initial_df, PEOPLE.keys).handle(
        create_change_records(spark, (7, 0, "Hof")), 0
    )
    expected = [
        ("1", "Ada", "Hof", 7, False),
        *((*row, None, False) for row in unchanged_rows),
    ]
    assert bag(changes.Upserter(spark, str(tmp_path)).read()) == bag(expected)


@pytest.mark.parametrize(
    "create",
    [
        changes.Deduplicator,
        partial(changes.ChangeRateCounter, group="city"),
        changes.EditSessionizer,
        changes.Scd2History,
        lambda spark, root, schema, layout: changes.Upserter.create(
            spark, root, people(spark, []), layout.keys
        ),
    ],
    ids=["deduplicator", "rate", "bursts", "intervals", "upserter"],
)
def test_small_batch_with_very_late_row_reads_only_affected_partitions(
    spark, tmp_path, monkeypatch, create
):
    column_exprs = {
        "id": "string(n)",
        "change_id": "bigint(n)",
        "changed_at": "changed_at + make_dt_interval(n % 20)",
    }
    numbered_df = create_change_records(spark, (0, 0, "Ulm")).selectExpr(
        "explode(sequence(1, 200)) AS n", "*"
    )
    history_df = numbered_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("n")
    job = create(spark, str(tmp_path), history_df.schema, PEOPLE)
    partitions_read = set()
    job.handle(history_df, 0)

    def spy_read_folders(*args):
        df = read_folders(*args)
        partitions_read.update(
            Path(path).parent.name.partition("=")[2] for path in df.inputFiles()
        )
        return df

    for module in (sharded, versioned):
        monkeypatch.setattr(module, "read_folders", spy_read_folders)
    job.handle(
        create_change_records(
            spark, (-1, 0, "very late"), (500, 19 * 24 * 60, "recent")
        ),
        1,
    )
    assert 1 <= len(partitions_read) <= 3, "two of the twenty days, and one bucket"


def test_compacts_shard_after_many_small_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sharded, "MAX_FOLDERS_PER_SHARD", 2)
    for batch_id in (0, 1, 2, 2):
        table = sharded.ShardedTable(
            spark, str(tmp_path), spark.range(0).schema, "id % 2"
        )
        assert (
            table.add(
                f"batch {batch_id}", spark.range(10 * batch_id, 10 * batch_id + 10)
            ).count()
            == 10
        )
    assert bag(table.read()) == bag(spark.range(30))
    assert len(table.read().inputFiles()) == 2


def test_rejects_snapshot_split_across_batches(spark, tmp_path):
    job = feeds.SnapshotLoader(spark, str(tmp_path), PEOPLE_SCHEMA, PEOPLE.keys)
    first_df, remaining_df = (
        create_people_series(spark, {month(1): [(key, "Ada", "Ulm")]}).rows
        for key in "12"
    )
    for _ in range(2):
        job.handle(first_df, 0)
    with pytest.raises(ValueError, match="more rows of 2024-01-01"):
        feeds.SnapshotLoader(spark, str(tmp_path), PEOPLE_SCHEMA, PEOPLE.keys).handle(
            remaining_df, 1
        )


def test_ingests_late_file_with_old_modification_time(spark, tmp_path):
    first_df = create_change_records(spark, (1, 0, "Ulm"))
    late_df = create_change_records(spark, (2, 0, "Hof"))
    job = changes.Deduplicator(spark, str(tmp_path / "job"), first_df.schema, PEOPLE)
    for name, df in (("first", first_df), ("old", late_df)):
        df.write.parquet(str(tmp_path / "inbox" / name))
        for path in tmp_path.glob("inbox/old/*.parquet"):
            os.utime(path, (1e9, 1e9))
        job.start(
            read_inbox(spark, str(tmp_path / "inbox"), first_df.schema)
        ).awaitTermination()
    assert bag(job.accepted.read()) == bag(first_df.union(late_df))


def test_replay_runs_in_multiple_batches(spark, awkward_dir, tmp_path):
    deltas_df = read_input(spark, awkward_dir, "customer_deltas")
    job = changes.Deduplicator(spark, str(tmp_path), deltas_df.schema, CUSTOMER)
    job.replay(deltas_df, "sent_at")
    assert len(job.accepted.labels) == len(job.unusable.labels) == 3
    assert bag(job.accepted.read()) + bag(job.unusable.read().drop("route")) == bag(
        deltas_df.distinct()
    )
