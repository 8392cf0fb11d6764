"""Tests for versioned table commits, tags, time travel and maintenance."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from snapledger import CatalogEntry, RowLog, VersionedTable, create_views
from snapledger.operators.history import UnknownVersion
from snapledger.settings import configured
from snapledger.sources import inventory
from snapledger.sources.files import Folder
from snapledger.sources.small import create_local_df
from snapledger.tables import reports
from snapledger.tables.journal import Journal
from snapledger.tables.partitioned import PartitionedTable
from tests.support import (
    PEOPLE_SCHEMA,
    bag,
    get_executed_plan,
    month,
    people,
    create_people_table,
    count_shuffled_rows,
)

ADA = ("1", "Ada", "Ulm")
MOVED = ("1", "Ada", None)
BO = ("2", "Bo", "Jena")
CY = ("3", "Cy", "")
VERSIONS = [[ADA, BO], [MOVED, BO], [MOVED, BO], [MOVED, CY]]


def changes(spark, delete=(), insert=()):
    rows = [(*row, "DELETE") for row in delete] + [(*row, "INSERT") for row in insert]
    return people(spark, rows, "_change_type STRING").coalesce(1)


@pytest.fixture(params=[True, False], ids=["unique keys", "any keys"])
def table(spark, tmp_path, request):
    table = create_people_table(spark, tmp_path / "table", unique_keys=request.param)
    for before, after in zip([[], *VERSIONS], VERSIONS):
        table.apply(changes(spark, set(before) - set(after), set(after) - set(before)))
    return table


def read_all_versions(table):
    reopened_table = VersionedTable(table.spark, table.root)
    return [
        bag(reopened_table.read(commit.snapshot_id))
        for commit in reopened_table.history.commits
    ]


def test_reads_version_by_tag_snapshot_id_or_timestamp(table):
    first_commit, second_commit = table.history.commits[:2]
    table.create_tags({month(1): first_commit.snapshot_id})
    before_second_commit = second_commit.made_current_at - timedelta(microseconds=1)
    assert (
        bag(table.read("2024_01_01"))
        == bag(table.read(before_second_commit))
        == bag(VERSIONS[0])
    )
    assert bag(table.read(second_commit.made_current_at)) == bag(VERSIONS[1])
    for unknown_version in (
        "missing",
        99,
        first_commit.made_current_at - timedelta(days=1),
    ):
        with pytest.raises(UnknownVersion):
            table.read(unknown_version)


def test_rollback_and_compaction_preserve_all_versions(table):
    table.compact()
    table.roll_back(table.history.commits[0].snapshot_id)
    assert read_all_versions(table) == list(map(bag, [*VERSIONS, VERSIONS[0]]))


def test_commit_details_report_key_and_row_counts(table):
    counts_df = (
        table.log()
        .details()
        .select("ordinal", "inserted", "updated", "deleted", "net_rows")
    )
    assert bag(counts_df) == bag(
        [(0, 2, 0, 0, 2), (1, 0, 1, 0, 2), (2, 0, 0, 0, 2), (3, 1, 0, 1, 2)]
    )


def test_reads_many_tags_in_single_scan(table):
    table.create_tags(
        {f"tag_{n}": table.history.commits[n % 4].snapshot_id for n in range(30)}
    )
    expected = [(f"tag_{n}", n % 4, *row) for n in range(30) for row in VERSIONS[n % 4]]
    assert bag(table.log().read_tags()) == bag(expected)
    assert get_executed_plan(table.log().read_tags()).count("FileScan") == 1


def test_sql_views_expose_current_state_and_history(spark, table):
    table.create_tags({"start": table.history.commits[0].snapshot_id})
    create_views(table, "folk")
    assert bag(
        spark.sql("SELECT * FROM folk EXCEPT SELECT * FROM folk_at_start")
    ) == bag([MOVED, CY])
    row_counts = {
        view: spark.table(f"folk_{view}").count()
        for view in ("changes", "history", "details", "files")
    }
    assert row_counts == {"changes": 6, "history": 4, "details": 4, "files": 3}


def test_copy_history_preserves_retained_versions(spark, table, tmp_path):
    table.create_tags({"second": table.history.commits[1].snapshot_id})
    target_table = create_people_table(spark, tmp_path / "copy")
    target_table.copy_history(table.log(), [1, 3])
    assert read_all_versions(target_table) == [bag(VERSIONS[1]), bag(VERSIONS[3])]
    assert bag(target_table.read("second")) == bag(VERSIONS[1])
    file_stats = reports.data_files(target_table).collect()
    assert sum(row.file_bytes for row in file_stats) == sum(
        p.stat().st_size for p in tmp_path.glob("copy/**/*.parquet")
    )
    assert sorted((row.ordinal, row.row_count) for row in file_stats) == [
        (0, 2),
        (1, 2),
    ]


def test_parquet_footer_stats_match_scan_stats(spark, tmp_path, monkeypatch):
    schema_ddl = "id INT, name STRING, born DATE, rate DECIMAL(5, 2), seen TIMESTAMP, nothing STRING"
    rows = [
        (1, "é" * 9000, month(2), Decimal("1.5"), datetime(2024, 1, 1), None),
        (2, "Bo", *[None] * 4),
    ]
    table = VersionedTable.create(
        spark, str(tmp_path / "a table"), StructType.fromDDL(schema_ddl), ["id"]
    )
    table.apply(
        create_local_df(spark, rows, schema_ddl)
        .selectExpr("*", "'INSERT' AS _change_type")
        .coalesce(1)
    )
    assert "FileScan parquet" not in get_executed_plan(reports.data_files(table))
    (footer_stats,) = reports.data_files(table).collect()
    assert json.loads(footer_stats.upper_bounds)["name"] == rows[0][1]
    monkeypatch.setattr(inventory, "_arrow_can_open", lambda _: False)
    assert reports.data_files(table).collect() == [footer_stats]


def test_tags_are_immutable_and_created_atomically(spark, tmp_path):
    table = create_people_table(spark, tmp_path)
    for row in (ADA, BO):
        table.apply(changes(spark, insert=[row]))
    with pytest.raises(ValueError, match="2 versions with 1 names"):
        table.tag_by_position([month(1)])
    table.tag_by_position(["2024-01-01", month(2)])
    with pytest.raises(ValueError, match="exist already"):
        table.create_tags({"fresh": None, "2024_01_01": None})
    with pytest.raises(ValueError, match="letters, digits"):
        table.create_tags({"no spaces": None})
    versions_df = reports.versions(VersionedTable(spark, table.root)).select(
        "tag_names", "is_first", "is_latest"
    )
    assert bag(versions_df) == bag(
        [("2024_01_01", True, False), ("2024_02_01", False, True)]
    )


def test_staged_rows_are_invisible_until_committed(spark, tmp_path):
    table = create_people_table(spark, tmp_path)
    (staged,) = table.stage(changes(spark, insert=[ADA]))
    assert not bag(VersionedTable(spark, table.root).read())
    table.commit(staged, "append")
    assert bag(VersionedTable(spark, table.root).read()) == bag([ADA])
    with pytest.raises(ValueError, match="moved on"):
        table.commit(staged, "append")


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    writer = create_people_table(spark, tmp_path)
    stale_writer = create_people_table(spark, tmp_path)
    writer.apply(changes(spark, insert=[ADA]))
    with pytest.raises(FileExistsError):
        stale_writer.apply(changes(spark, insert=[BO]))
    assert read_all_versions(writer) == [bag([ADA])]


def test_commits_with_same_label_are_idempotent(spark, tmp_path):
    snapshot_ids = {
        create_people_table(spark, tmp_path).apply(
            changes(spark, insert=[ADA]), label="x"
        )
        for _ in range(2)
    }
    assert len(snapshot_ids) == 1
    assert read_all_versions(create_people_table(spark, tmp_path)) == [bag([ADA])]


def test_rejects_reopening_table_with_different_schema_or_keys(spark, tmp_path):
    create_people_table(spark, tmp_path)
    for schema, key in ((StructType.fromDDL("id INT"), "id"), (PEOPLE_SCHEMA, "name")):
        with pytest.raises(ValueError, match="other columns or another key"):
            VersionedTable.create(spark, str(tmp_path), schema, [key])


def test_read_after_small_commit_shuffles_only_affected_rows(spark, tmp_path):
    null_key_row = (None, "Di", None)
    rows = [(f"k{n}", f"name {n}", f"town {n}") for n in range(20_000)] + [
        ADA,
        ADA,
        null_key_row,
        null_key_row,
    ]
    deleted_rows = [*rows[:200], ADA, null_key_row]
    people(spark, rows).write.parquet(str(tmp_path / "files"))
    table = create_people_table(
        spark, tmp_path / "table", adopt=str(tmp_path / "files")
    )
    table.apply(changes(spark, deleted_rows, [BO]))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(table.read()) < len(rows) / 20
        assert bag(table.read()) == bag(rows) - bag(deleted_rows) + bag([BO])
        assert bag(spark.read.parquet(table.compact()).drop("_change_type")) == bag(
            table.read()
        )


def test_catalog_entry_reflects_commits_from_all_writers(spark, tmp_path):
    table = create_people_table(spark, tmp_path)
    entry = CatalogEntry(spark, "example", "people")
    for _ in range(2):
        entry.publish(table)
    assert not bag(spark.table("example.people"))
    first_snapshot_id = entry.open().apply(changes(spark, insert=[ADA, BO]))
    assert bag(spark.table("example.people")) == bag([ADA, BO])
    entry.open().apply(changes(spark, delete=[ADA, ADA]))
    assert bag(spark.table("example.people")) == bag(entry.open().read()) == bag([BO])
    entry.open().roll_back(first_snapshot_id)
    assert (
        bag(spark.table("example.people")) == bag(entry.open().read()) == bag([ADA, BO])
    )

    files_before_drop = set(tmp_path.rglob("*"))
    for _ in range(2):
        entry.drop()
    assert not spark.catalog.databaseExists("example")
    assert set(tmp_path.rglob("*")) == files_before_drop
    VersionedTable(spark, table.root).apply(changes(spark, insert=[CY]))
    assert not spark.catalog.databaseExists("example")


@pytest.mark.parametrize("kind", ["managed", "external"])
def test_catalog_entry_does_not_replace_or_drop_unversioned_table(
    spark, tmp_path, kind
):
    spark.sql("CREATE NAMESPACE IF NOT EXISTS foreign_owned")
    write_options = {"path": str(tmp_path / "theirs")} if kind == "external" else {}
    people(spark, [ADA]).write.saveAsTable(f"foreign_owned.{kind}", **write_options)
    entry = CatalogEntry(spark, "foreign_owned", kind)
    table = create_people_table(spark, tmp_path / "ours")
    for operation in (
        entry.drop,
        entry.open,
        lambda: entry.publish(table, take_over=True),
    ):
        with pytest.raises(ValueError, match="not the name of a versioned table"):
            operation()
    assert bag(spark.table(entry.name)) == bag([ADA])


def test_reassigning_catalog_entry_requires_take_over_and_matching_schema(
    spark, tmp_path
):
    entry = CatalogEntry(spark, "contested", "people")
    first_table, second_table = (
        create_people_table(spark, tmp_path / name) for name in ("first", "second")
    )
    id_only_table = VersionedTable.create(
        spark, str(tmp_path / "narrow"), StructType.fromDDL("id STRING"), ["id"]
    )
    entry.publish(first_table)
    with pytest.raises(ValueError, match="belongs to the table at"):
        entry.publish(second_table)
    with pytest.raises(ValueError, match="other columns"):
        entry.publish(id_only_table, take_over=True)
    entry.publish(second_table, take_over=True)
    second_table.apply(changes(spark, insert=[BO]))
    first_table.apply(changes(spark, insert=[ADA]))
    assert bag(spark.table(entry.name)) == bag([BO])


def test_rollback_is_not_committed_if_result_differs_from_target_version(
    spark, table, monkeypatch
):
    monkeypatch.setattr(
        RowLog, "changes_to_restore", lambda *_: changes(spark, insert=[BO])
    )
    with pytest.raises(RuntimeError, match="not committed"):
        table.roll_back(table.history.commits[0].snapshot_id)
    assert read_all_versions(table) == list(map(bag, VERSIONS))


def test_opening_long_journal_reads_few_files(spark, tmp_path, monkeypatch):
    journal = Journal(spark, str(tmp_path))
    files_read = []
    for number in range(203):
        journal.append({"number": number})
    original_read_text = Folder.read_text
    monkeypatch.setattr(
        Folder,
        "read_text",
        lambda folder, name: files_read.append(name)
        or original_read_text(folder, name),
    )
    assert Journal(spark, str(tmp_path)).entries == journal.entries
    assert len(files_read) == 5


def test_partition_overwrite_does_not_affect_other_partitions_or_active_readers(
    spark, tmp_path
):
    initial_rows = [(*ADA, month(1)), (*BO, month(2)), (*CY, month(3))]
    table = PartitionedTable(spark, str(tmp_path))
    table.replace_dates(
        people(spark, initial_rows, "day DATE"), "day", map(month, (1, 2, 3))
    )
    pre_overwrite_df = table.read()
    table.replace_dates(
        people(spark, [(*MOVED, month(2))], "day DATE"), "day", map(month, (2, 3))
    )
    assert bag(PartitionedTable(spark, str(tmp_path)).read()) == bag(
        [initial_rows[0], (*MOVED, month(2))]
    )
    assert bag(pre_overwrite_df) == bag(initial_rows)
