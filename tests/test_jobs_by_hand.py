"""Job tests on small synthetic customer datasets with hard-coded expected results."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest

from snapledger.plans.catalogue import JOBS
from snapledger.tables.partitioned import PartitionedTable
from tests.support import bag, month, write_inputs


@pytest.fixture
def run(spark, tmp_path, output_dir):
    """Provide a function that runs a job on given tables and returns its result and output directory, if any."""

    def run_job(name: str, **tables: list[dict]):
        result_df = JOBS[name](spark, write_inputs(tmp_path, **tables))
        return result_df, next(output_dir.glob(f"{name}-*"), None)

    return run_job


def read_output_rows(spark, table_dir: Path, *columns: str):
    return bag(spark.read.parquet(str(table_dir)).selectExpr(*columns))


def customer(number: str | None, city: str | None = None, **others: object) -> dict:
    return {"customer_number": number, "city": city, **others}


def make_snapshots(*monthly_rows: list[dict]) -> list[dict]:
    return [
        row | {"snapshot_date": month(n)}
        for n, rows in enumerate(monthly_rows, start=1)
        for row in rows
    ]


def make_deltas(*changes: tuple[str | None, dict]) -> list[dict]:
    timestamp = datetime(2023, 12, 5)
    timestamp_fields = {"changed_at": timestamp, "sent_at": timestamp}
    return [
        row | timestamp_fields | {"change_id": n, "cdc": cdc}
        for n, (cdc, row) in enumerate(changes)
    ]


def history(*commits: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Build the commit and log tables from each commit's rows by change type. Commit N is dated January N."""
    numbered_commits = list(enumerate(commits, start=1))
    return {
        "table_commits": [
            {"snapshot_id": n, "made_current_at": datetime(2024, 1, n)}
            for n, _ in numbered_commits
        ],
        "customer_log": [
            row | {"snapshot_id": n, "change_type": change_type}
            for n, commit in numbered_commits
            for change_type, rows in commit.items()
            for row in rows
        ],
    }


def files(*monthly_lines: list[str]) -> list[dict]:
    return [
        {
            "line_id": n,
            "file_date": month(month_number),
            "file_name": "a.csv",
            "line_no": n,
            "line_text": text,
        }
        for month_number, lines in enumerate(monthly_lines, start=1)
        for n, text in enumerate(lines, start=1)
    ]


def test_three_way_merge_writes_conflicts_to_unresolved_partition(spark, run):
    result_df, job_dir = run(
        "three_way_merge",
        customer_master=[
            *(customer(number, "Ulm") for number in "1234567"),
            customer("7", "Hof"),
        ],
        customer_deltas=make_deltas(
            *(("U", customer(number, "Kiel")) for number in "13457")
        ),
        customer_snapshots=make_snapshots(
            [
                *(customer(number, "Ulm") for number in "167"),
                *(customer(number, "Jena") for number in "25"),
                customer("3", "Kiel"),
                customer("4", "Ulm", street="Am Tor"),
            ]
        ),
    )
    assert bag(result_df.select("customer_number", "city", "street", "outcome")) == bag(
        [
            ("1", "Kiel", None, "local"),
            ("2", "Jena", None, "remote"),
            ("3", "Kiel", None, "agreed"),
            ("4", "Kiel", "Am Tor", "merged"),
            ("5", None, None, "conflict"),
        ]
    )
    conflict_columns = (
        "customer_number",
        "outcome",
        "sides.local.city",
        "sides.remote.city",
    )
    assert read_output_rows(
        spark, job_dir / "outcomes" / "unresolved=true", *conflict_columns
    ) == bag([("5", "conflict", "Kiel", "Jena"), ("7", "ambiguous", "Kiel", "Ulm")])


def test_backfill_reassigns_changes_to_late_snapshot_date(run):
    initial = [customer(number, "Ulm") for number in "123"]
    late_arriving = [customer("1", "Hof"), customer("3", "Ulm"), customer("4")]
    latest = [customer("1", "Hof"), customer("2", "Ulm"), customer("3", "Ulm")]
    result_df, _ = run(
        "late_snapshot_backfill",
        customer_snapshots=make_snapshots(initial, initial, late_arriving, latest),
    )
    assert bag(result_df) == bag(
        [
            *((month(3), number, None, cdc) for number, cdc in ("1U", "2D", "4I")),
            (month(4), "1", "U", None),
            (month(4), "2", None, "I"),
            (month(4), "4", None, "D"),
        ]
    )


def test_point_in_time_lookup_before_at_and_after_commits(run):
    ulm = customer("1", "Ulm")
    hof = customer("1", "Hof")
    timestamps = [
        datetime(2023, 12, 31),
        datetime(2024, 1, 1, 23),
        datetime(2024, 1, 2),
        None,
    ]
    requests = [
        customer("1", request_id=n, kind="lookup", as_of=as_of)
        for n, as_of in enumerate(timestamps)
    ]
    history_tables = history(
        {"INSERT": [ulm, ulm]},
        {"DELETE": [ulm, ulm], "INSERT": [hof]},
        {"DELETE": [hof]},
    )
    result_df, _ = run(
        "point_in_time_lookup", customer_requests=requests * 2, **history_tables
    )
    assert bag(result_df.select("request_id", "snapshot_id", "found", "city")) == bag(
        [
            (0, None, False, None),
            (1, 1, True, "Ulm"),
            (2, 2, True, "Hof"),
            (3, 3, False, None),
        ]
    )


def test_row_origin_is_preserved_on_rewrite_and_reset_on_reinsert(run):
    rewritten = customer("1", "Ulm")
    reinserted = customer("2", "Hof")
    history_tables = history(
        {"INSERT": [rewritten, reinserted]},
        {"DELETE": [rewritten, reinserted], "INSERT": [rewritten]},
        {"INSERT": [reinserted, reinserted]},
    )
    result_df, _ = run("current_row_origins", **history_tables)
    assert bag(result_df.select("customer_number", "copies", "snapshot_id")) == bag(
        [("1", 1, 1), ("2", 2, 3)]
    )


def test_entity_counts_are_written_in_two_incremental_runs(spark, run):
    row_1 = customer("1", entity_id="A")
    row_2 = customer("2", entity_id="A")
    history_tables = history(
        {"INSERT": [row_1]},
        {"INSERT": [row_2]},
        {"DELETE": [row_1], "INSERT": [row_1 | {"entity_id": "B"}]},
    )
    _, job_dir = run("incremental_entity_counts", **history_tables)
    table = PartitionedTable(spark, str(job_dir / "counts"))
    actual = {
        partition: bag(
            table.read([partition]).select("ordinal", "entity_id", "running_count")
        )
        for partition in table.parts
    }
    assert actual == {
        "1": bag([(0, "A", 1), (1, "A", 2)]),
        "2": bag([(2, "A", 1), (2, "B", 1)]),
    }


def test_reconciliation_flags_entity_with_missed_update_to_null(run):
    before = [customer("1", "Ulm", entity_id="A"), customer("2", "Ulm", entity_id="B")]
    after = [customer("1", None, entity_id="A"), customer("2", "Hof", entity_id="B")]
    result_df, _ = run(
        "load_reconciliation", customer_snapshots=make_snapshots(before, after)
    )
    assert bag(result_df) == bag(
        (month(n), entity, 1, 1, (n, entity) != (2, "A"))
        for n in (1, 2)
        for entity in "AB"
    )


def test_merge_applies_persisted_change_log(spark, run):
    result_df, job_dir = run(
        "merge_written_change_log",
        customer_master=[customer(number, "Ulm") for number in ("1", "2", "3", None)],
        customer_snapshots=make_snapshots(
            [customer("1", "Hof"), customer("2"), customer("4", "Kiel")]
        ),
    )
    assert bag(result_df.select("customer_number", "city")) == bag(
        [("1", "Hof"), ("2", "Ulm"), ("4", "Kiel"), (None, "Ulm")]
    )
    assert read_output_rows(
        spark, job_dir / "change_log", "customer_number", "cdc"
    ) == bag(["1U", "3D", "4I", (None, "D")])


def test_detects_values_swapped_or_moved_between_columns(run):
    before = [
        customer("1", last_name="Ada", first_name="Berg"),
        customer("2", "Ulm"),
        customer("3", "Ulm"),
    ]
    after = [
        customer("1", last_name="Berg", first_name="Ada"),
        customer("2", street="Ulm"),
        customer("3", "Hof"),
    ]
    result_df, _ = run(
        "misplaced_value_changes", customer_snapshots=make_snapshots(before, after)
    )
    assert bag(result_df.drop("snapshot_date")) == bag(
        [
            ("1", "first_name", "last_name", "Berg", True),
            ("1", "last_name", "first_name", "Ada", True),
            ("2", "city", "street", "Ulm", False),
        ]
    )


def test_reformatted_numbers_require_one_to_one_match(run):
    before = map(customer, ["007", "008", "09", "009"])
    after = map(customer, ["7", " 008 ", "9", "10"])
    result_df, _ = run(
        "reformatted_numbers", customer_snapshots=make_snapshots(before, after)
    )
    assert bag(result_df) == bag([(month(2), "007", "7"), (month(2), "008", " 008 ")])


def test_invalid_change_records_are_quarantined(spark, run):
    changes = make_deltas(
        ("U", customer("1", "Hof")),
        ("U", customer(None, "Kiel")),
        ("X", customer("1", "Jena")),
    )
    result_df, job_dir = run(
        "apply_change_records",
        customer_master=[customer("1", "Ulm")],
        customer_deltas=changes,
    )
    assert bag(result_df.select("city", "change_id")) == bag([("Hof", 0)])
    assert read_output_rows(spark, job_dir / "quarantine", "city", "route") == bag(
        [("Kiel", "no_key"), ("Jena", "bad_code")]
    )


def test_mass_deletes_are_written_to_separate_partition(spark, run):
    customers = [
        customer(f"{entity}{n}", entity_id=entity) for entity in "AB" for n in range(3)
    ]
    _, job_dir = run(
        "mass_delete_guard",
        customer_snapshots=make_snapshots(customers, customers[2:5]),
    )
    assert read_output_rows(
        spark, job_dir / "deletes" / "withheld=true", "customer_number"
    ) == bag([("A0",), ("A1",)])
    assert read_output_rows(
        spark, job_dir / "deletes" / "withheld=false", "customer_number"
    ) == bag([("B2",)])


@pytest.mark.parametrize("name", ["spec_driven_violations", "spec_consistency_checks"])
def test_invalid_rules_are_reported(spark, run, name):
    specs = [
        {"field_name": "city", "formats": ["("], "consistency_checks": "known"},
        {"field_name": "fax"},
    ]
    _, job_dir = run(
        name,
        field_specs=specs,
        customer_snapshots=make_snapshots([customer("1", "Ulm")]),
    )
    invalid_rules = read_output_rows(
        spark, job_dir / "unusable_rules", "field_name", "rule"
    )
    assert invalid_rules == bag([("city", "("), ("city", "known"), ("fax", None)])


EVOLVING_FEED = files(
    ["customer_number|city|mail", "1|Ulm|a@example.org", "2|Hof|"],
    ["Town|customer_number", "Ulm|1", "Kiel|2", "Jena|2", "Gera|"],
    ["town", "Ulm"],
    ["customer_number|town|mail", "1|Ulm|", "2|Jena|b@example.org"],
)


def test_schema_change_impact_detects_likely_column_rename(run):
    result_df, _ = run("schema_change_impact", evolving_lines=EVOLVING_FEED)
    assert bag(result_df) == bag(
        [
            (month(2), "city", "dropped", 2, "town", 1),
            (month(2), "town", "added", 2, "city", 1),
            (month(2), "mail", "dropped", 1, None, 0),
            (month(4), "mail", "added", 1, None, 0),
        ]
    )


def test_schema_evolution_load_reports_skipped_dates_and_rows(spark, run):
    result_df, job_dir = run("schema_evolution_load", evolving_lines=EVOLVING_FEED)
    mail_df = result_df.filter("customer_number = '1' AND column_name = 'mail'").select(
        "tag_name", "value", "cdc"
    )
    assert bag(mail_df) == bag(
        [
            ("2024_01_01", "a@example.org", "I"),
            ("2024_02_01", None, "U"),
            ("2024_04_01", None, None),
        ]
    )
    assert read_output_rows(spark, job_dir / "skipped_dates", "*") == bag([(month(3),)])
    assert read_output_rows(spark, job_dir / "unused_rows", "*") == bag(
        [(month(2), "2", "superseded", 1), (month(2), None, "no_key", 1)]
    )
    assert read_output_rows(
        spark, job_dir / "column_history", "ordinal", "string(added)", "string(dropped)"
    ) == bag(
        [(0, "[city, mail]", "[]"), (1, "[town]", "[city, mail]"), (2, "[mail]", "[]")]
    )
