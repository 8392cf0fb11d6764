"""Delivery-level checks: duplicate primary keys and rejection thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapledger.functions.sql import all_of, exprs_to_columns, quoted
from snapledger.quality.spec import FeedSpec, FieldSpec
from snapledger.quality.validation import Validator


def get_key_fields(spec: FeedSpec) -> list[FieldSpec]:
    return [field for field in spec.fields if field.primary_key]


def find_key_violations(
    validator: Validator, parsed_df: DataFrame, id_column: str
) -> DataFrame:
    """Find duplicate primary keys within each delivery, comparing parsed values."""
    key_fields = get_key_fields(validator.spec)
    return (
        parsed_df.groupBy(
            validator.date_column,
            *exprs_to_columns(
                *(
                    f"{validator.value(key)} AS {quoted(key.export_name)}"
                    for key in key_fields
                )
            ),
        )
        .agg(
            *exprs_to_columns(
                "count(*) AS record_count",
                f"min({id_column}) AS first_{id_column}",
                f"max({id_column}) AS last_{id_column}",
            )
        )
        .filter(
            all_of(
                [
                    "record_count > 1",
                    *(f"{quoted(key.export_name)} IS NOT NULL" for key in key_fields),
                ]
            )
        )
    )


def with_primary_key(
    validator: Validator, parsed_df: DataFrame, invalid_condition: str
) -> DataFrame:
    """Add ``_invalid`` and the primary key ``_key``, which is null for invalid records or incomplete keys."""
    value_exprs = [validator.value(key) for key in get_key_fields(validator.spec)]
    key_parts = ", ".join(
        f"{expr} AS part_{index}" for index, expr in enumerate(value_exprs)
    )
    key_is_complete = all_of(f"{expr} IS NOT NULL" for expr in value_exprs)
    key_expr = (
        f"IF(NOT _invalid AND {key_is_complete}, struct({key_parts}), NULL)"
        if value_exprs
        else "CAST(NULL AS INT)"
    )
    return parsed_df.selectExpr("*", f"{invalid_condition} AS _invalid").selectExpr(
        "*", f"{key_expr} AS _key"
    )


def verdicts(validator: Validator, keyed_df: DataFrame) -> DataFrame:
    """Compute each delivery's rejection rate and verdict: passed, warning or failed.

    ``keyed_df`` is the output of :func:`with_primary_key`. A record is rejected if it is invalid
    or shares its key with another valid record.
    """
    spec = validator.spec
    verdict_expr = f"""CASE WHEN rejected_share > {spec.failure_threshold}D THEN 'failed'
                       WHEN rejected_share > {spec.warning_threshold}D THEN 'warning'
                       ELSE 'passed' END"""
    return (
        keyed_df.groupBy(validator.date_column, "_invalid", "_key")
        .count()
        .groupBy(validator.date_column)
        .agg(
            *exprs_to_columns(
                "sum(count) AS record_count",
                "sum(IF(_invalid, count, 0)) AS invalid_records",
                "sum(IF(_key IS NOT NULL AND count > 1, count, 0)) AS duplicate_records",
            )
        )
        .selectExpr(
            "*",
            "(invalid_records + duplicate_records) / record_count AS rejected_share",
        )
        .selectExpr("*", f"{verdict_expr} AS verdict")
    )
