"""Spec-driven validation, masking and ingestion jobs for the portfolio and customer feeds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from snapledger import settings
from snapledger.functions.text import strip_carriage_return
from snapledger.layout import CUSTOMER
from snapledger.operators.series import SnapshotCalendar
from snapledger.plans.common import build_customer_validator
from snapledger.quality import deliveries, export
from snapledger.quality.ingest import ingest, ingest_files
from snapledger.quality.portfolio import (
    COMPANY,
    INDICATOR,
    MODIFICATION_DATE,
    PORTFOLIO,
    SECOND_NUMBER,
)
from snapledger.quality.spec import FeedSpec, find_unknown_fields
from snapledger.quality.validation import Validator
from snapledger.sources.delimited import write_records
from snapledger.sources.inputs import read_input
from snapledger.sources.workspace import Workspace


def portfolio_typed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the portfolio fields, counting parse errors per record."""
    validator, parsed = _parse_portfolio(spark, data_dir)
    return parsed.selectExpr(
        "record_id",
        "delivery_date",
        *validator.renamed,
        f"{validator.parse_errors} AS parse_errors",
    )


def portfolio_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every failed null, type, range, format and length check with its severity."""
    validator, parsed = _parse_portfolio(spark, data_dir)
    return validator.violations(parsed, validator.field_checks, "record_id").drop(
        "check_no"
    )


def portfolio_consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail a consistency check against another field or a constant."""
    validator, parsed = _parse_portfolio(spark, data_dir)
    return validator.violations(parsed, validator.consistency_checks, "record_id").drop(
        "validation"
    )


def portfolio_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (company, indicator) keys within each delivery."""
    validator, parsed = _parse_portfolio(spark, data_dir)
    return deliveries.find_key_violations(validator, parsed, "record_id")


def portfolio_delivery_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as passed, warning or failed by its rate of invalid and duplicate records."""
    validator, parsed = _parse_portfolio(spark, data_dir)
    return deliveries.verdicts(
        validator, deliveries.with_primary_key(validator, parsed, validator.rejected)
    )


def portfolio_column_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation and min of the company code, per delivery and overall."""
    validator, parsed = _parse_portfolio(spark, data_dir)
    return validator.metrics(parsed, COMPANY)


def portfolio_anonymise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records with both numeric fields masked by a one-to-one, range-preserving mapping."""
    passthrough_fields = (
        replace(field, type="string", formats=())
        for field in (INDICATOR, MODIFICATION_DATE)
    )
    spec = replace(
        PORTFOLIO,
        fields=(COMPANY, SECOND_NUMBER, *passthrough_fields),
        empty_is_null=False,
    )
    validator, parsed = _parse_portfolio(spark, data_dir, spec)
    secret = settings.get_masking_secret(spark)
    anonymised = export.build_masked_export(
        validator, parsed, secret, "record_id", "delivery_date"
    )
    return Workspace(spark, "portfolio_anonymise").write(anonymised, "records")


def portfolio_confidentiality_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all records with their confidentiality levels and report the data volume at each level.

    The register is built only from the written table, so it can be audited without the spec.
    """
    validator, parsed = _parse_portfolio(spark, data_dir)
    records = export.build_masked_export(
        validator,
        parsed,
        settings.get_masking_secret(spark),
        "record_id",
        "delivery_date",
    )
    path = Workspace(spark, "portfolio_confidentiality_register").path("records")
    records.write.parquet(path)
    return export.build_confidentiality_register(
        spark.read.parquet(path), "delivery_date"
    )


def portfolio_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tab-delimited deliveries and return the accepted records unmasked.

    Masked records, quarantined records, delivery verdicts and metrics are written as tables.
    """
    workspace = Workspace(spark, "portfolio_file_ingest")
    input_dir = workspace.path("files")
    write_records(
        read_input(spark, data_dir, "portfolio_lines"),
        input_dir,
        PORTFOLIO.record_delimiter,
    )
    secret = settings.get_masking_secret(spark)
    return ingest_files(
        spark, input_dir, PORTFOLIO, workspace.root, secret, keep_in=workspace
    ).accepted


def any_spec_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the customer lines according to ``field_specs`` and return the published, masked records.

    The spec table has no field positions, so they are taken from the feed's column order.
    """
    workspace = Workspace(spark, "any_spec_ingest")
    spec = build_customer_validator(spark, data_dir).spec
    lines = (
        read_input(spark, data_dir, "customer_lines")
        .filter("line_no <> 1")
        .selectExpr(
            "file_date AS delivery_date",
            f"{strip_carriage_return('line_text')} AS line_text",
        )
        .filter("trim(line_text) <> ''")
    )
    return ingest(
        lines, spec, workspace.root, settings.get_masking_secret(spark)
    ).target.read()


def spec_driven_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the snapshots against the rules in ``field_specs`` and report invalid rules."""
    validator = build_customer_validator(spark, data_dir)
    _write_unusable_rules(validator, data_dir, "spec_driven_violations")
    snapshots = read_input(spark, data_dir, "customer_snapshots")
    violations = validator.violations(
        validator.parse(snapshots), validator.field_checks, "record_id"
    )
    return violations.drop("check_no", "raw_value")


def spec_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the results of the spec's consistency checks per snapshot and report invalid rules."""
    validator = build_customer_validator(spark, data_dir)
    _write_unusable_rules(validator, data_dir, "spec_consistency_checks")
    snapshots = read_input(spark, data_dir, "customer_snapshots")
    return validator.tally(validator.parse(snapshots), validator.consistency_checks)


def spec_masked_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshots with columns renamed, dropped and masked per the spec; return the manifest."""
    validator = build_customer_validator(spark, data_dir)
    snapshots = read_input(spark, data_dir, "customer_snapshots")
    parsed = validator.parse(snapshots)
    masked = export.build_masked_export(
        validator, parsed, settings.get_masking_secret(spark), "snapshot_date"
    )
    exported = Workspace(spark, "spec_masked_export").write(masked, "export")
    return export.build_manifest(
        exported, validator.spec, SnapshotCalendar.of(snapshots)
    )


def _parse_portfolio(
    spark: SparkSession, data_dir: str, spec: FeedSpec = PORTFOLIO
) -> tuple[Validator, DataFrame]:
    validator = Validator(spark, spec, "delivery_date")
    return validator, validator.parse(read_input(spark, data_dir, "portfolio_records"))


def _write_unusable_rules(validator: Validator, data_dir: str, job: str) -> None:
    specs = read_input(validator.spark, data_dir, "field_specs")
    unknown_fields = find_unknown_fields(specs, CUSTOMER.columns).selectExpr(
        "field_name", "'unknownField' AS validation"
    )
    report = validator.unusable_rules().unionByName(
        unknown_fields, allowMissingColumns=True
    )
    Workspace(validator.spark, job).write_all(unusable_rules=report)
