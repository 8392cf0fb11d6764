"""Tests for snapshot loading, checked against a row-by-row Python reference implementation."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from snapledger import Comparison, VersionedTable, load_files, load_snapshots
from snapledger.plans.evolution_sql import SCHEMA_EVOLUTION_LOAD
from snapledger.sources.headed import HeaderDrivenFeed
from snapledger.sources.inputs import read_input
from snapledger.sources.workspace import Workspace
from snapledger.tables import loading, reports
from snapledger.tables.evolving import EvolvingTable
from tests.support import (
    assert_matches_sql,
    bag,
    get_executed_plan,
    month,
    people,
    create_people_series,
    create_people_table,
)

BAD = "bad"


def random_snapshots(seed: int, months: int = 5) -> dict:
    rng = random.Random(seed)

    def make_row(key):
        return (
            key,
            rng.choice(["Ada", "Ada", None, BAD]),
            rng.choice(["Ulm", "Ulm", None, ""]),
        )

    keys = [None, *map(str, range(40)), *["7"] * 60]
    return {
        month(n): [make_row(key) for key in keys if rng.random() < 0.8]
        for n in range(1, months + 1)
    }


def reference_load(
    snapshots: dict, comparison: Comparison, target_rows=(), withhold: bool = False
) -> list[tuple]:
    def merge_row(old, new):
        if withhold and new[1] == BAD:
            return old
        field_changed = (None not in (a, b) and a != b for a, b in zip(old or (), new))
        return (
            new
            if old is None or comparison is Comparison.EXACT or any(field_changed)
            else old
        )

    tagged_rows = []
    for snapshot_date, rows in snapshots.items():
        source_by_key = {row[0]: row for row in rows if row[0] is not None}
        target_keys = {row[0] for row in target_rows}
        matched_rows = [
            merge_row(row, source_by_key[row[0]])
            for row in target_rows
            if row[0] in source_by_key
        ]
        target_rows = matched_rows + [
            row
            for key, row in source_by_key.items()
            if key not in target_keys and merge_row(None, row)
        ]
        tagged_rows += [(f"{snapshot_date:%Y_%m_%d}", *row) for row in target_rows]
    return tagged_rows


def read_all_tags(table: VersionedTable):
    return bag(
        VersionedTable(table.spark, table.root).log().read_tags().drop("ordinal")
    )


@pytest.mark.parametrize("comparison", Comparison)
@pytest.mark.parametrize(
    "withhold", [False, True], ids=["all rows", "bad rows withheld"]
)
def test_incremental_load_matches_reference(
    spark, tmp_path, at_scale, comparison, withhold
):
    snapshots = random_snapshots(seed=1)
    series = replace(
        create_people_series(spark, snapshots),
        withheld=f"name <=> '{BAD}'" if withhold else "false",
    )
    for num_snapshots in (2, 3, 5, 5):
        table = create_people_table(spark, tmp_path, unique_keys=True)
        load_snapshots(
            table, series.only(series.calendar.dates[:num_snapshots]), comparison
        )
        table.compact_if_due(every=2)
    assert len(table.history.commits) == 5
    assert read_all_tags(table) == bag(
        reference_load(snapshots, comparison, withhold=withhold)
    )


@pytest.mark.parametrize("comparison", Comparison)
def test_load_into_table_with_duplicate_and_null_keys(
    spark, tmp_path, at_scale, comparison
):
    snapshots = random_snapshots(seed=2)
    target_rows = [
        row for rows in random_snapshots(seed=3, months=2).values() for row in rows[::2]
    ]
    people(spark, target_rows).write.parquet(str(tmp_path / "files"))
    table = create_people_table(
        spark, tmp_path / "table", adopt=str(tmp_path / "files")
    )
    load_snapshots(table, create_people_series(spark, snapshots), comparison)
    assert read_all_tags(table) == bag(
        reference_load(snapshots, comparison, target_rows)
    )


def test_interrupted_load_exposes_only_committed_versions_and_resumes(spark, tmp_path):
    snapshots = random_snapshots(seed=4)
    expected = reference_load(snapshots, Comparison.EXACT)
    series = create_people_series(spark, snapshots)
    table = create_people_table(spark, tmp_path, unique_keys=True)
    loading.commit_snapshots(
        table, loading.stage_snapshots(table, series, Comparison.EXACT)[:2]
    )

    resumed = VersionedTable(spark, table.root)
    assert bag(resumed.read()) == bag(
        row[1:] for row in expected if row[0] == "2024_02_01"
    )
    assert load_snapshots(resumed, series) == [month(3), month(4), month(5)]
    assert resumed.history.commits[:2] == table.history.commits
    assert read_all_tags(resumed) == bag(expected)


@pytest.mark.parametrize("comparison", Comparison)
def test_version_details_from_update_flags_match_pairing_by_key(
    spark, tmp_path, comparison
):
    # Synthetic data with null, empty and duplicate keys. One snapshot has only a null key and one is unchanged.
    snapshots = {
        month(1): [
            ("1", None, None),
            ("2", "Bo", ""),
            ("2", "Bo", ""),
            ("", "Cy", None),
            (None, "Di", "Ulm"),
        ],
        month(2): [("1", None, None), ("2", "Bo", None), ("2", "Bo", "Ulm")],
        month(3): [("1", None, None), ("2", None, "Bo"), ("", None, None)],
        month(4): [(None, None, None)],
        month(5): [("1", "", "")],
        month(6): [("1", "", "")],
    }
    series = create_people_series(spark, snapshots)
    table = create_people_table(spark, tmp_path, unique_keys=True)
    load_snapshots(table, series.only([month(1), month(2)]), comparison)
    load_snapshots(table, series, comparison)
    details_df = reports.get_tagged_version_details(table, only_loads=True)
    assert bag(details_df) == bag(reports.get_tagged_version_details(table))
    counts = (
        details_df.orderBy("ordinal")
        .select("inserted", "updated", "deleted", "net_rows")
        .collect()
    )
    assert counts == [
        (3, 0, 0, 3),
        (0, 1, 1, 2),
        (1, 1, 0, 3),
        (0, 0, 3, 0),
        (1, 0, 0, 1),
        (0, 0, 0, 1),
    ]


def test_rejects_out_of_order_snapshot(spark, tmp_path):
    series = create_people_series(spark, random_snapshots(seed=5, months=2))
    table = create_people_table(spark, tmp_path, unique_keys=True)
    load_snapshots(table, series.only([month(2)]))
    with pytest.raises(ValueError, match="older than"):
        load_snapshots(table, series)


def test_synchronise_removes_duplicates_and_is_idempotent(spark, tmp_path):
    ada, bo = ("1", "Ada", None), ("2", "Bo", "Jena")
    table = create_people_table(spark, tmp_path)
    first_version = table.apply(
        people(spark, [(*ada, "INSERT")] * 3, "_change_type STRING")
    )
    for _ in range(2):
        loading.synchronise(table, people(spark, [ada, bo]), month(1))
    assert len(table.history.commits) == 2
    assert (bag(table.read(first_version)), bag(table.read("2024_01_01"))) == (
        {ada: 3},
        bag([ada, bo]),
    )


def write_delivery_files(directory: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(
            "\r\n".join(["any|header", *lines]), encoding="utf-8"
        )
    return str(directory)


def test_loads_only_requested_dates_and_skips_unrelated_files(spark, tmp_path, caplog):
    snapshots = {f"2024_{n:02d}_01 [final].csv": [f"{n}|Ada|Ulm"] for n in range(1, 7)}
    unrelated_files = [
        "notes.txt",
        "spec.json",
        "2024_02_01.txt",
        "2024_13_45.csv",
        "backup 2024-08-01/notes.txt",
    ]
    input_dir = write_delivery_files(
        tmp_path / "drop_2024-07-15",
        snapshots | dict.fromkeys(unrelated_files, ["9|Stray|"]),
    )
    table = create_people_table(spark, tmp_path / "table", unique_keys=True)

    assert load_files(table, input_dir, dates=map(month, (1, 2, 3, 4, 9))) == list(
        map(month, (1, 2, 3, 4))
    )
    assert read_all_tags(table) == bag(
        (f"2024_0{n}_01", str(n), "Ada", "Ulm") for n in range(1, 5)
    )
    assert "no files of 2024-09-01" in caplog.text
    assert all(path.partition("/")[0] in caplog.text for path in unrelated_files)
    assert load_files(table, input_dir) == [month(5), month(6)]
    assert bag(table.read()) == bag([("6", "Ada", "Ulm")])


def test_load_files_disables_quoting_by_default_and_accepts_wide_rows(spark, tmp_path):
    lines = ["1|\uffffx|b|F", '2|"x|y"', "3|wide" + "|f" * 21_000, "#4|\x00|\\"]
    table = create_people_table(spark, tmp_path / "table", unique_keys=True)
    load_files(
        table, write_delivery_files(tmp_path / "files", {"2024/2024_01_01.csv": lines})
    )
    expected = [
        ("1", "\uffffx", "b"),
        ("2", '"x', 'y"'),
        ("3", "wide", "f"),
        ("#4", "\x00", "\\"),
    ]
    assert bag(table.read()) == bag(expected)


def test_load_files_uses_single_shuffle(spark, tmp_path, monkeypatch):
    table = create_people_table(spark, tmp_path / "table", unique_keys=True)
    original_stage = VersionedTable.stage
    plans = []

    def stage_spy(table, changes_df, *args):
        plans.append(get_executed_plan(changes_df))
        return original_stage(table, changes_df, *args)

    monkeypatch.setattr(VersionedTable, "stage", stage_spy)
    for name in ("2024_01_01.csv", "2024_02_01.csv"):
        load_files(
            table,
            write_delivery_files(
                tmp_path / "files", {name: ["1|Ada|Ulm", f"2|Bo|{name}"]}
            ),
            Comparison.PLAIN,
        )
    assert [
        (plan.count("Exchange "), plan.count("SortAggregate")) for plan in plans
    ] == [(1, 0), (1, 0)]


def test_load_files_deduplicates_hot_keys_and_logs_conflicts(spark, tmp_path, at_scale):
    files = {
        "2024_01_01.csv": ["1|Ada|Ulm", "2|Bo|Jena"],
        "2024_02_01.csv": [
            *["1|Ada|"] * 50,
            *(f"2|Bo|{n}" for n in range(50)),
            *["||Hof"] * 50,
        ],
    }
    table = create_people_table(spark, tmp_path / "table", unique_keys=True)
    load_files(table, write_delivery_files(tmp_path / "files", files))
    assert bag(table.read()) == bag([("1", "Ada", None), ("2", "Bo", "Jena")])
    violations_df = (
        loading.get_key_violation_log(table)
        .read()
        .select("id", "city", "row_count", "problem")
    )
    assert bag(violations_df) == bag(
        [
            ("1", None, 50, "repeated"),
            ("2", None, 50, "conflicting"),
            (None, "Hof", 50, "no_key"),
        ]
    )


def test_load_files_skips_and_logs_conflicting_and_null_keys(spark, tmp_path):
    deliveries = {
        "2024_01_01.csv": ["1|Ada|Ulm", "1|Ada|Ulm", "2|Bo", "|Nobody|Hof"],
        "2024-02-01/a.csv": ["1|Ada|Kiel", "3|Cy|Hof", "", "2|Bo|Jena|extra"],
        "2024-02-01/b.csv": ["1|Ada|Gera", "3|Cy|"],
        "2024_03_01.csv": [],
    }
    write_delivery_files(tmp_path / "files", deliveries)
    table = create_people_table(spark, tmp_path / "table", unique_keys=True)

    assert load_files(table, str(tmp_path / "files")) == [month(1), month(2), month(3)]
    assert load_files(table, str(tmp_path / "files")) == []
    assert bag(table.read("2024_02_01")) == bag(
        [("1", "Ada", "Ulm"), ("2", "Bo", "Jena")]
    )
    assert not bag(table.read())
    assert bag(
        loading.get_key_violation_log(table)
        .read()
        .select("snapshot_date", "id", "problem")
    ) == bag(
        [
            (month(1), None, "no_key"),
            (month(2), "1", "conflicting"),
            (month(2), "3", "conflicting"),
        ]
    )


def test_loads_typed_columns_without_name_collisions(spark, tmp_path):
    schema = StructType.fromDDL(
        "`staff no` INT, site STRING, position STRING, image STRING, after DATE, count DECIMAL(5, 2)"
    )
    header = ";".join(schema.names)
    table = VersionedTable.create(
        spark, str(tmp_path / "t"), schema, ["staff no", "site"], unique_keys=True
    )
    (tmp_path / "files").mkdir()
    for month_number, position in ((1, "clerk"), (2, "head; acting")):
        line = f'07;Ulm;"{position}";;2020-01-31;1.5'
        (tmp_path / "files" / f"{month(month_number)}.csv").write_text(
            f"{header}\n{line}"
        )
        load_files(
            table,
            str(tmp_path / "files"),
            Comparison.PLAIN,
            delimiter=";",
            quoting=True,
        )
    expected_row = (7, "Ulm", "head; acting", None, date(2020, 1, 31), Decimal("1.5"))
    assert bag(table.read()) == bag([expected_row])
    assert bag(loading.change_reports(table, since=1)) == bag(
        [(month(2), *expected_row, "U")]
    )


def test_incremental_schema_evolution_matches_sql_without_rewriting_files(
    spark, awkward_dir, tmp_path
):
    lines_df = read_input(spark, awkward_dir, "evolving_lines")
    versions = {}
    files = set()
    for cutoff_date in ("2024-01-15", "2024-04-15", "2024-12-31", "2024-12-31"):
        table = EvolvingTable(spark, str(tmp_path), "customer_number")
        feed = HeaderDrivenFeed.of(
            lines_df.filter(f"file_date < '{cutoff_date}'"),
            table.key,
            Workspace(spark, "test"),
        )
        table.load(feed)
        assert table.read().columns == [table.key, *feed.columns[max(feed.columns)]]
        assert files <= (files := set(tmp_path.rglob("*.parquet")))
        versions[max(table.table.history.tags)] = bag(table.read())
    assert {tag: bag(table.read(tag)) for tag in versions} == versions
    assert_matches_sql(table.cells(), awkward_dir, SCHEMA_EVOLUTION_LOAD)
