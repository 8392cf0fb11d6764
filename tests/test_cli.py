"""End-to-end CLI tests using six monthly customer files. All customer data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from snapledger import cli, settings
from snapledger.layout import CUSTOMER
from snapledger.plans.catalogue import JOBS
from tests.support import bag, month


def customer(
    customer_number: str,
    last_name: str,
    entity: str = "41",
    valid_to: str = "9999-12-31",
) -> tuple:
    address = ("DE", "01234", "Bad Prüfstadt", "Große Probe 1")
    return (
        entity,
        customer_number,
        "2024-01-01",
        valid_to,
        "F",
        last_name,
        "Uli",
        "1970-02-03",
        *address,
    )


AHORN = customer("001", "Ahorn")
BIRKE = customer("002", "Birke")
EIBE = customer("003", "Eibe")
MOVED = customer("001", "Ahorn", entity="42")
ENDING = customer("003", "Eibe", "43", "2024-06-30")
ERLE = customer("004", "Erle")
FOEHRE = customer("005", "Föhre")
MONTHS = {
    1: [AHORN, BIRKE, EIBE],
    2: [MOVED, BIRKE, EIBE],
    3: [MOVED, EIBE, ERLE],
    4: [MOVED, EIBE, ERLE],
    5: [MOVED, ENDING, ERLE, FOEHRE],
    6: [MOVED, EIBE, ERLE, FOEHRE],
}


@pytest.fixture(scope="module")
def call(spark, tmp_path_factory):
    def run_cli(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        cli.main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_cli


@pytest.fixture(scope="module")
def loaded(call, tmp_path_factory):
    """Run a load after four months and again after six; return the table directory and both reports."""
    input_dir = tmp_path_factory.mktemp("files")
    table_dir = tmp_path_factory.mktemp("table")
    reports = []
    for month_number, rows in MONTHS.items():
        text = "\r\n".join("|".join(row) for row in [CUSTOMER.columns, *rows])
        (input_dir / f"2024_{month_number:02d}_01.csv").write_text(
            text, encoding="utf-8"
        )
        if month_number in (4, 6):
            reports.append(
                call(
                    "load",
                    table_dir,
                    input_dir,
                    "--comparison",
                    "plain",
                    "--publish",
                    "crm",
                    "people",
                )
            )
    return table_dir, reports


def test_load_reports_changes_from_new_files_only(loaded):
    def make_change_rows(month_number, cdc, *rows):
        return [(month(month_number), *row, cdc) for row in rows]

    key_only_row = (None, "002", *[None] * 10)
    first_report, second_report = map(bag, loaded[1])
    assert first_report == bag(
        make_change_rows(1, "I", *MONTHS[1])
        + make_change_rows(2, "U", MOVED)
        + make_change_rows(3, "I", ERLE)
        + make_change_rows(3, "D", key_only_row)
    )
    assert second_report == bag(
        make_change_rows(5, "U", ENDING)
        + make_change_rows(5, "I", FOEHRE)
        + make_change_rows(6, "U", EIBE)
    )


def test_each_tagged_version_matches_source_file(spark, call, loaded):
    for month_number, rows in MONTHS.items():
        assert bag(call("read", loaded[0], "--version", month(month_number))) == bag(
            rows
        )
    assert bag(spark.table("crm.people")) == bag(MONTHS[6])


def test_changes_returns_change_feed_between_tags(call, loaded):
    change_feed_df = call(
        "changes", loaded[0], "--after", "2024_01_01", "--until", "2024_04_01"
    )
    assert bag(
        change_feed_df.select(*CUSTOMER.columns, "_change_type", "_change_ordinal")
    ) == bag(
        [
            (*AHORN, "DELETE", 1),
            (*MOVED, "INSERT", 1),
            (*BIRKE, "DELETE", 2),
            (*ERLE, "INSERT", 2),
        ]
    )


def test_details_and_files_report_row_counts(call, loaded):
    version_counts_df = (
        call("details", loaded[0]).filter("ordinal < 6").select("ordinal", "net_rows")
    )
    assert bag(version_counts_df) == bag(
        (month_number - 1, len(rows)) for month_number, rows in MONTHS.items()
    )
    file_row_counts_df = (
        call("files", loaded[0])
        .filter("ordinal < 6")
        .groupBy("ordinal")
        .sum("row_count")
    )
    assert dict(file_row_counts_df.collect()) == {0: 3, 1: 2, 2: 2, 4: 3, 5: 2}


def test_rollback_and_tag_restored_version(spark, call, loaded):
    call("rollback", loaded[0], "2024_02_01")
    latest_version_df = (
        call("tag", loaded[0], "restored")
        .filter("is_latest")
        .select("ordinal", "tag_names")
    )
    assert bag(latest_version_df) == bag([(6, "restored")])
    assert (
        bag(call("read", loaded[0])) == bag(spark.table("crm.people")) == bag(MONTHS[2])
    )


def test_read_prints_sorted_rows_up_to_limit(spark, loaded, capsys):
    cli.main(
        [
            "read",
            str(loaded[0]),
            "--version",
            "1",
            "--order-by",
            "last_name",
            "--rows",
            "2",
        ]
    )
    stdout = capsys.readouterr().out
    assert 0 < stdout.index("Ahorn") < stdout.index("Birke") and "Eibe" not in stdout


def test_unknown_tag_exits_with_error(spark, loaded, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["read", str(loaded[0]), "--version", "nowhere"])
    assert "no commit is known for 'nowhere'" in capsys.readouterr().err


def test_ingest_validates_records_against_spec_file(call, tmp_path):
    spec = {"name": "numbers", "fields": [{"name": "n", "type": "number"}]}
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "2024_01_01.txt").write_text("1\n2\nthree\n")
    report_df = call(
        "ingest", tmp_path / "spec.json", tmp_path / "in", tmp_path / "out"
    )
    assert bag(report_df.select("record_count", "invalid_records", "verdict")) == bag(
        [(3, 1, "warning")]
    )


def test_masking_requires_secret(call, tmp_path, monkeypatch, capsys):
    monkeypatch.delenv(settings.MASKING_SECRET_ENV_VAR, raising=False)
    spec = {
        "name": "names",
        "fields": [{"name": "n", "anonymizationStrategy": "Random"}],
    }
    (tmp_path / "spec.json").write_text(json.dumps(spec))
    with pytest.raises(SystemExit, match="1"):
        call("ingest", tmp_path / "spec.json", tmp_path, tmp_path / "out")
    assert "masking needs a secret" in capsys.readouterr().err


def test_jobs_are_listed_and_run_by_name(call, sample_dir, capsys):
    cli.main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    assert call("run", "version_history", sample_dir).filter("is_latest").count() == 1


@pytest.mark.parametrize(
    ("text", "version"),
    [
        ("12", 12),
        ("2024_01_01", "2024_01_01"),
        ("2024-01-01", "2024_01_01"),
        ("2024-01-01T12:00", datetime(2024, 1, 1, 12)),
        ("2024-01-01T12:00+02:00", datetime(2024, 1, 1, 10)),
    ],
)
def test_parse_version_accepts_supported_formats(text, version):
    assert cli.parse_version(text) == version
