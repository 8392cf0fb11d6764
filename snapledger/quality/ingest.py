"""Spec-driven ingestion of delimited file deliveries."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.sql import array_literal, exprs_to_columns, literal, quoted
from snapledger.operators.skew import join_lookup
from snapledger.quality.deliveries import get_key_fields, verdicts, with_primary_key
from snapledger.quality.export import build_masked_export
from snapledger.quality.spec import DEFAULT_SEVERITY, FeedSpec
from snapledger.quality.validation import Check, Validator
from snapledger.sources.delimited import read_records
from snapledger.sources.deliveries import Deliveries
from snapledger.sources.small import collect_metadata, create_local_df
from snapledger.sources.workspace import ScratchSpace, Workspace, run_concurrently
from snapledger.tables.partitioned import PartitionedTable

_FIELD_COUNT_CHECK = Check(None, "fieldCount", DEFAULT_SEVERITY, "_misshapen")
_PRIMARY_KEY_CHECK = Check(None, "primaryKey", DEFAULT_SEVERITY, "_duplicate")


@dataclass(frozen=True)
class IngestResult:
    """The outputs of an ingestion run. Each table has one partition per delivery."""

    accepted: DataFrame | None
    """This run's accepted records before masking, or None if no ``keep_in`` workspace was given."""
    target: PartitionedTable
    """The accepted records as published."""
    quarantine: PartitionedTable
    """One row per line and failed check. Lines with only warnings are not ``rejected``."""
    verdicts: PartitionedTable
    metrics: dict[str, PartitionedTable]
    """The configured metrics for the accepted records, keyed by the field's target name."""


def ingest_files(
    spark: SparkSession,
    input_dir: str,
    spec: FeedSpec,
    root: str,
    secret: str,
    keep_in: Workspace | None = None,
    pattern: str = "*",
) -> IngestResult:
    """Run :func:`ingest` on the dated, headerless files in ``input_dir`` that match ``pattern``."""
    lines_df = read_records(
        Deliveries.find(spark, input_dir, pattern), spec.record_delimiter, spec.encoding
    )
    return ingest(lines_df, spec, root, secret, keep_in)


def ingest(
    lines_df: DataFrame,
    spec: FeedSpec,
    root: str,
    secret: str,
    keep_in: Workspace | None = None,
) -> IngestResult:
    """Parse, validate and publish lines (``delivery_date``, ``line_text``) to tables under ``root``.

    A line is rejected if it has the wrong number of fields, fails a check above warning severity,
    or shares its primary key with another valid line in its delivery. A delivery that exceeds the
    failure threshold publishes no records. Re-ingesting a delivery overwrites it.
    The intermediate unmasked copy is deleted unless a ``keep_in`` workspace is given.
    """
    if keep_in:
        return _ingest(lines_df, spec, root, secret, keep_in)
    with ScratchSpace(lines_df.sparkSession) as scratch:
        return replace(_ingest(lines_df, spec, root, secret, scratch), accepted=None)


def _ingest(
    lines_df: DataFrame,
    spec: FeedSpec,
    root: str,
    secret: str,
    workspace: Workspace | ScratchSpace,
) -> IngestResult:
    spark = lines_df.sparkSession
    validator = Validator(spark, replace(spec, empty_is_null=False), "delivery_date")
    checked = workspace.write(_validate_lines(validator, lines_df), "checked")

    verdicts_df = verdicts(validator, checked)
    verdict_rows, flagged_df = run_concurrently(
        spark,
        partial(collect_metadata, verdicts_df, "deliveries"),
        partial(_mark_rejected, spec, checked, workspace),
    )
    dates = [row.delivery_date for row in verdict_rows]
    failed_dates_expr = array_literal(
        (row.delivery_date for row in verdict_rows if row.verdict == "failed"), "DATE"
    )

    accepted_df = flagged_df.filter(
        f"NOT rejected AND NOT array_contains({failed_dates_expr}, delivery_date)"
    )
    result = IngestResult(
        accepted=accepted_df.selectExpr("delivery_date", *validator.renamed),
        target=PartitionedTable(
            spark, f"{root}/{spec.target_name or spec.name}", spec.output_format
        ),
        quarantine=PartitionedTable(spark, f"{root}/quarantine"),
        verdicts=PartitionedTable(spark, f"{root}/verdicts"),
        metrics={
            field.export_name: PartitionedTable(
                spark, f"{root}/metrics/{field.export_name}"
            )
            for field in spec.fields
            if field.metrics
        },
    )
    outputs = [
        (
            result.target,
            build_masked_export(validator, accepted_df, secret, "delivery_date"),
        ),
        (result.quarantine, _find_violations(validator, flagged_df)),
        (result.verdicts, create_local_df(spark, verdict_rows, verdicts_df.schema)),
    ]
    for field in spec.fields:
        if field.metrics:
            metrics_df = validator.metrics(accepted_df, field).filter(
                "delivery_date IS NOT NULL"
            )
            outputs.append((result.metrics[field.export_name], metrics_df))
    run_concurrently(
        spark,
        *(
            partial(table.replace_dates, df, "delivery_date", dates)
            for table, df in outputs
        ),
    )
    return result


def _validate_lines(validator: Validator, lines_df: DataFrame) -> DataFrame:
    """Split and parse each line, and add ``_misshapen``, ``_warned``, ``_invalid`` and ``_key``."""
    spec = validator.spec
    field_count = len(spec.fields)
    split_expr = f"split(line_text, {literal(re.escape(spec.field_delimiter))}, {field_count + 1})"
    records_df = lines_df.selectExpr(
        "delivery_date", "line_text", f"{split_expr} AS _cells"
    ).selectExpr(
        "* EXCEPT (_cells)",
        f"size(_cells) <> {field_count} AS _misshapen",
        *(
            f"nullif(get(_cells, {index}), '') AS {quoted(field.name)}"
            for index, field in enumerate(spec.fields)
        ),
    )
    warning_condition = validator.fails_any(
        check for check in validator.checks if not check.rejects
    )
    parsed_df = validator.parse(records_df).selectExpr(
        "*", f"{warning_condition} AS _warned"
    )
    return with_primary_key(validator, parsed_df, f"_misshapen OR {validator.rejected}")


def _mark_rejected(
    spec: FeedSpec, checked: DataFrame, workspace: Workspace | ScratchSpace
) -> DataFrame:
    """Add the ``_duplicate`` (key duplicated within its delivery) and ``rejected`` flags."""
    if not get_key_fields(spec):
        return checked.selectExpr("*", "false AS _duplicate", "_invalid AS rejected")
    join_keys = ["delivery_date", "_key"]
    counts_df = (
        checked.filter("_key IS NOT NULL")
        .groupBy(*join_keys)
        .agg(*exprs_to_columns("count(*) AS _records"))
    )
    duplicate_keys_df = workspace.write(
        counts_df.filter("_records > 1"), "repeated_keys"
    )
    return join_lookup(checked, duplicate_keys_df, join_keys).selectExpr(
        "*",
        "_records IS NOT NULL AS _duplicate",
        "_invalid OR _records IS NOT NULL AS rejected",
    )


def _find_violations(validator: Validator, flagged_df: DataFrame) -> DataFrame:
    """Return one row per line and failed check, rechecking only lines with a rejection or warning."""
    # A wrong field count misaligns the fields, so field-level checks would only add noise.
    violations_expr = f"""IF(_misshapen, {validator.violation_array([_FIELD_COUNT_CHECK])},
                        {validator.violation_array([*validator.checks, _PRIMARY_KEY_CHECK])})"""
    failed_df = flagged_df.filter("rejected OR _warned")
    return failed_df.selectExpr(
        "delivery_date", "line_text", "rejected", f"inline({violations_expr})"
    )
