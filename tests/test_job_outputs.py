"""Tests for job side effects, such as the files, tables and views they create."""

from __future__ import annotations

import json
import re
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from snapledger import VersionedTable, settings
from snapledger.layout import CUSTOMER
from snapledger.plans import loads, loads_sql, validation_sql, versions, versions_sql
from snapledger.plans.catalogue import JOBS
from snapledger.plans.common_sql import CHANGES, COLUMNS, LINES, STATES
from snapledger.quality.portfolio import PORTFOLIO
from snapledger.settings import configured
from snapledger.tables.loading import get_key_violation_log
from tests.support import assert_matches_sql, bag, fetch_sql_rows

MONTH_TAGS = [f"2024_{month_number:02d}_01" for month_number in range(1, 7)]


@pytest.fixture
def run(spark, sample_dir, output_dir):
    """Provide a function that runs a job and returns its result and output directory."""

    def run_job(name: str, data_dir: str = sample_dir):
        result_df = JOBS[name](spark, data_dir)
        (job_dir,) = output_dir.glob(f"{name}-*")
        return result_df, job_dir

    return run_job


def read_output_column(table_dir: Path, column: str) -> list:
    """Read one column of an output table in file order."""
    files = sorted(table_dir.rglob("part-*.parquet"))
    return [
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    ]


def is_sorted(values: list) -> bool:
    return values == sorted(
        values, key=lambda value: (value is not None, (value or "").encode())
    )


def test_monthly_file_load_publishes_tagged_table_and_sorted_reports(spark, run):
    result_df, job_dir = run("monthly_file_load")
    table = VersionedTable(spark, str(job_dir / "customers"))
    assert table.history.tag_ordinals() == {
        tag: ordinal for ordinal, tag in enumerate(MONTH_TAGS)
    }
    assert bag(spark.table("common.customers")) == bag(result_df)
    assert bag(spark.read.parquet(str(job_dir / "first_version"))) == bag(
        table.read(MONTH_TAGS[0])
    )
    report_dirs = list((job_dir / "change_reports").glob("snapshot_date=*"))
    assert (
        len(report_dirs) == len(read_output_column(job_dir / "history", "ordinal")) == 6
    )
    for output_path in (
        *report_dirs,
        job_dir / "first_version",
        job_dir / "change_feed",
    ):
        assert is_sorted(read_output_column(output_path, "last_name"))
    assert {row.problem for row in get_key_violation_log(table).read().collect()} == {
        "no_key",
        "conflicting",
    }


def test_single_merge_changelog_rebuilds_latest_version_from_first(spark, run):
    _, job_dir = run("single_merge_load")
    table = VersionedTable(spark, str(job_dir / "customers"))
    deleted, inserted = (
        bag(
            spark.table(loads.CHANGELOG_VIEW)
            .filter(f"_change_type = '{change_type}'")
            .select(*CUSTOMER.columns)
        )
        for change_type in ("DELETE", "INSERT")
    )
    initial_rows = bag(table.read(table.history.commits[0].snapshot_id))
    assert initial_rows + inserted - deleted == bag(spark.table("merged.customers"))
    assert set(read_output_column(job_dir / "data_files", "ordinal")) == set(range(7))


def test_inventory_matches_files_on_disk(run):
    result_df, job_dir = run("data_file_inventory")
    rows_by_path = {
        Path(unquote(urlparse(row.file_path).path)): row for row in result_df.collect()
    }
    assert rows_by_path.keys() == set(
        (job_dir / "customers" / "data").rglob("*.parquet")
    )
    for path, row in rows_by_path.items():
        customer_numbers = pq.ParquetFile(path).read()["customer_number"].to_pylist()
        bounds = [
            json.loads(bound)["customer_number"]
            for bound in (row.lower_bounds, row.upper_bounds)
        ]
        assert (row.file_bytes, row.row_count) == (
            path.stat().st_size,
            len(customer_numbers),
        )
        assert bounds == [min(customer_numbers), max(customer_numbers)]


def test_storage_log_matches_files_on_disk(run, awkward_dir):
    result_df, job_dir = run("version_storage_log", awkward_dir)
    counts_sql = f"""SELECT tag_name, ordinal, total_rows, inserted + updated + deleted AS changed_numbers
                 FROM ({loads_sql.LOAD_RESTART_AFTER_STOP})"""
    assert_matches_sql(
        result_df.drop("added_files", "added_bytes"), awkward_dir, counts_sql
    )
    for row in result_df.collect():
        file_sizes = [
            path.stat().st_size
            for path in job_dir.rglob(f"_version={row.ordinal}/*.parquet")
        ]
        assert (row.added_files, row.added_bytes) == (len(file_sizes), sum(file_sizes))


def test_validated_load_quarantines_all_rejected_rows(run, sample_dir):
    _, job_dir = run("validated_snapshot_load")
    counts_sql = f"""WITH {STATES}
        SELECT count(*) - count(customer_number), count(customer_number) - (SELECT count(*) FROM states)
        FROM customer_snapshots"""
    reasons = read_output_column(job_dir / "quarantine", "reason")
    assert [(reasons.count("no_key"), reasons.count("superseded"))] == fetch_sql_rows(
        sample_dir, counts_sql
    )
    assert (
        "bad_row" in reasons
        and read_output_column(job_dir / "dates", "skipped") == [False] * 6
    )


def test_daily_replay_matches_sequential_daily_merges(spark, run, awkward_dir):
    _, job_dir = run("daily_merge_replay", awkward_dir)
    latest_changes_sql = f"""WITH {CHANGES} SELECT cdc, {COLUMNS} FROM changes
               QUALIFY row_number() OVER (PARTITION BY customer_number, sent_at::DATE
                                          ORDER BY changed_at DESC, change_id DESC) = 1
               ORDER BY sent_at"""
    expected_rows = fetch_sql_rows(awkward_dir, "FROM customer_master")
    for cdc, *change in fetch_sql_rows(awkward_dir, latest_changes_sql):
        if cdc == "U":
            expected_rows = [
                change if row[1] == change[1] else row for row in expected_rows
            ]
        elif cdc == "D":
            expected_rows = [row for row in expected_rows if row[1] != change[1]]
        elif all(row[1] != change[1] for row in expected_rows):
            expected_rows.append(change)
    assert bag(VersionedTable(spark, str(job_dir / "customers")).read()) == bag(
        expected_rows
    )


@pytest.mark.parametrize("name", ["rollback_to_tag", "expire_old_versions"])
def test_maintenance_keeps_every_tag_readable(spark, run, awkward_dir, name):
    _, job_dir = run(name, awkward_dir)
    table = VersionedTable(spark, str(job_dir / "customers"))
    assert table.history.tags == dict(fetch_sql_rows(awkward_dir, "FROM table_tags"))
    tagged_rows_sql = f"SELECT * EXCLUDE (ordinal) FROM ({versions_sql.READ_ALL_TAGS})"
    assert_matches_sql(
        table.log().read_tags().drop("ordinal"), awkward_dir, tagged_rows_sql
    )


def test_erasure_keeps_all_other_log_rows(spark, run, awkward_dir):
    _, job_dir = run("erase_customers_from_history", awkward_dir)
    retained_sql = "FROM customer_log ANTI JOIN (FROM customer_requests WHERE kind = 'erase') USING (customer_number)"
    assert_matches_sql(
        spark.read.parquet(str(job_dir / "customer_log.parquet")),
        awkward_dir,
        retained_sql,
    )


def test_daily_tagging_is_idempotent(spark, run, sample_dir):
    first_run_df, job_dir = run("tag_daily_versions")
    (job_dir / "table_commits.parquet").write_bytes(
        Path(sample_dir, "table_commits.parquet").read_bytes()
    )
    second_run_df = versions.tag_daily_versions(spark, str(job_dir))
    assert bag(second_run_df.drop("status")) == bag(first_run_df.drop("status"))
    assert second_run_df.filter("status = 'created'").isEmpty()


def test_unknown_tag_is_logged_and_returns_no_rows(spark, awkward_dir, caplog):
    for job in (
        versions.read_as_of_tag,
        versions.net_changes_between_tags,
        versions.rollback_to_tag,
    ):
        assert job(spark, awkward_dir, "lost").isEmpty()
    assert caplog.text.count("the tag lost") == 3


def test_customer_listing_is_sorted_by_last_name(run):
    _, job_dir = run("sorted_customer_listing")
    assert is_sorted(read_output_column(job_dir / "listing", "last_name"))


def test_export_writes_one_directory_per_date(run):
    _, job_dir = run("export_snapshot_files")
    assert (
        sorted(path.name for path in (job_dir / "export").iterdir() if path.is_dir())
        == MONTH_TAGS
    )


def test_changelog_has_one_line_per_entry(run, awkward_dir):
    result_df, job_dir = run("readable_changelog", awkward_dir)
    assert (
        sum(path.read_bytes().count(b"\n") for path in job_dir.rglob("*.txt"))
        == result_df.count()
    )


def test_masked_export_omits_excluded_fields_and_plaintext_values(run, sample_dir):
    _, job_dir = run("spec_masked_export")
    columns = pq.read_schema(next((job_dir / "export").rglob("*.parquet"))).names
    assert "town" in columns and not {
        "gender_code",
        "street",
        "address_line",
        "city",
    } & set(columns)
    plaintext_names = {
        name
        for (name,) in fetch_sql_rows(
            sample_dir, "SELECT last_name FROM customer_snapshots"
        )
    }
    assert set(
        read_output_column(job_dir / "export", "family_name")
    ) & plaintext_names == {None}


def test_spec_ingest_publishes_only_valid_records(run, sample_dir):
    def is_valid(file_date: str, fields: list[str]) -> bool:
        """Check a record against a Python reimplementation of the sample spec's rules, excluding warnings."""
        (
            entity,
            customer_number,
            valid_from,
            valid_to,
            _,
            last_name,
            first_name,
            birth_date,
            country,
            _,
            _,
            street,
        ) = fields
        match_iso_date = re.compile("[0-9]{4}-[0-9]{2}-[0-9]{2}").fullmatch
        rule_results = (
            re.fullmatch("[0-9]{1,4}", entity) and entity >= "7000",
            re.fullmatch("[0-9]{10}", customer_number) and int(customer_number),
            match_iso_date(valid_from) and birth_date < valid_from,
            not valid_to
            or (
                match_iso_date(valid_to)
                and max(valid_from, "2020-01-01") <= valid_to <= "9999-12-31"
            ),
            last_name and last_name != first_name,
            not birth_date
            or ("1900-01-02" <= birth_date <= file_date and birth_date < "2010-01-01"),
            re.fullmatch("[A-Z]{2}", country),
            len(street) <= 120,
        )
        return all(rule_results)

    result_df, _ = run("any_spec_ingest")
    lines = fetch_sql_rows(
        sample_dir,
        f"WITH {LINES} SELECT file_date, fields FROM lines WHERE line_no > 1",
    )
    valid_lines = [
        (day, fields)
        for day, fields in lines
        if len(fields) == 12 and is_valid(str(day), fields)
    ]
    published_df = result_df.select("delivery_date", "owner_code", "valid_from", "town")
    assert bag(published_df) == bag(
        (day, fields[0], fields[2], fields[10] or None) for day, fields in valid_lines
    )
    masked_keys = {row.customer_key for row in result_df.collect()}
    plaintext_keys = {fields[1] for _, fields in valid_lines}
    assert len(masked_keys) == len(plaintext_keys) and masked_keys.isdisjoint(
        plaintext_keys
    )


def test_numeric_masking_is_one_to_one(spark, run, awkward_dir):
    # Dummy secret used only by this test.
    with configured(spark, {settings.MASKING_SECRET: "made-up secret"}):
        result_df, job_dir = run("portfolio_anonymise", awkward_dir)
    masked_by_id = {row.record_id: row for row in result_df.collect()}
    for field in ("company_code", "just_number"):
        in_range_sql = f"""WITH {validation_sql.typed_records_cte()}
                     SELECT record_id, CASE WHEN {field} BETWEEN 0 AND 99999 THEN {field} END FROM typed"""
        pairs = {
            (value, masked_by_id[record_id][field])
            for record_id, value in fetch_sql_rows(awkward_dir, in_range_sql)
        }
        mask_mapping = dict(pairs)
        assert len(pairs) == len(mask_mapping) == len(set(mask_mapping.values()))
        assert mask_mapping.pop(None) is None
        assert sum(
            original == masked for original, masked in mask_mapping.items()
        ) < 0.02 * len(mask_mapping)
    assert not any(
        b"made-up secret" in path.read_bytes() for path in job_dir.rglob("*.parquet")
    )


def test_portfolio_ingest_writes_confidentiality_metadata(spark, run):
    _, job_dir = run("portfolio_file_ingest")
    schema = spark.read.parquet(
        str(next((job_dir / PORTFOLIO.target_name).rglob("*.parquet")))
    ).schema
    assert {
        field.name: field.metadata["confidentiality_level"] for field in schema
    } == {
        "delivery_date": 3,
        **{field.export_name: 4 for field in PORTFOLIO.fields},
    }
    assert [field.name for field in schema if field.metadata["anonymised"]] == [
        "company_code",
        "just_number",
    ]


def test_rollback_appends_to_unmodified_log_copy(spark, run, awkward_dir):
    _, job_dir = run("rollback_to_tag", awkward_dir)
    table = VersionedTable(spark, str(job_dir / "customers"))
    prior_changes_df = table.changes(last=table.history.latest - 1)
    copied_log_df = prior_changes_df.select(
        "_commit_snapshot_id", "_change_type", *CUSTOMER.columns
    )
    committed_sql = "FROM customer_log SEMI JOIN table_commits USING (snapshot_id) WHERE change_type <> 'insert'"
    assert bag(copied_log_df) == bag(fetch_sql_rows(awkward_dir, committed_sql))
