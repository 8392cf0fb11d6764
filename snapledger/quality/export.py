"""Prepare a feed for export: rename fields, drop excluded ones and mask confidential ones."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.sql import exprs_to_columns, quoted
from snapledger.operators.profiling import count_frequencies
from snapledger.operators.series import SnapshotCalendar
from snapledger.quality.masking import mask_integer, mask_text
from snapledger.quality.spec import FeedSpec, FieldSpec
from snapledger.quality.validation import Validator
from snapledger.sources.small import create_local_df

_CONFIDENTIALITY_LABELS = ("table_level", "confidentiality_level", "anonymised")


def resolve_export_columns(
    spec: FeedSpec, reserved_names: tuple[str, ...]
) -> dict[str, FieldSpec]:
    """Map export column names to fields, suffixing empty or conflicting names with the field name."""
    columns: dict[str, FieldSpec] = {}
    used_names = {"", *(name.lower() for name in reserved_names)}
    for field in spec.fields:
        if not field.excluded:
            name = field.export_name
            while name.lower() in used_names:
                name = f"{name}_{field.name}"
            used_names.add(name.lower())
            columns[name] = field
    return columns


def build_masked_export(
    validator: Validator, parsed_df: DataFrame, secret: str, *passthrough: str
) -> DataFrame:
    """Build the masked export, with confidentiality labels in each column's metadata.

    The labels are ``table_level``, the column's ``confidentiality_level`` (defaulting to the
    table's) and ``anonymised``. Parquet preserves this metadata, so it is stored with the data.
    """
    columns = resolve_export_columns(validator.spec, passthrough)
    table_level = validator.spec.confidentiality_level
    df = parsed_df.selectExpr(
        *passthrough,
        *(f"{validator.value(f)} AS {quoted(n)}" for n, f in columns.items()),
    )
    labelled_columns = []
    for name, field in (
        {name: FieldSpec(name) for name in passthrough} | columns
    ).items():
        if field.masked:
            df = _mask_column(df, name, field, secret)
        level = (
            table_level
            if field.confidentiality_level is None
            else field.confidentiality_level
        )
        labels = zip(_CONFIDENTIALITY_LABELS, (table_level, level, field.masked))
        labelled_columns.append(
            expr(quoted(name)).alias(
                name, metadata={k: v for k, v in labels if v is not None}
            )
        )
    return df.select(*labelled_columns)


def build_confidentiality_register(df: DataFrame, date_column: str) -> DataFrame:
    """Report a published table's labels and non-null and distinct counts per date and column.

    Labels are read from column metadata, so this also works on externally published tables
    without a spec.
    """
    labels_df = create_local_df(
        df.sparkSession,
        [
            (index, field.name, *map(field.metadata.get, _CONFIDENTIALITY_LABELS))
            for index, field in enumerate(df.schema)
        ],
        "_column INT, column_name STRING, table_level INT, confidentiality_level INT, anonymised BOOLEAN",
    )
    date_expr = quoted(date_column)
    values_sql = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in df.columns)
    return (
        df.selectExpr(
            date_expr, f"posexplode(array({values_sql})) AS (_column, _value)"
        )
        .groupBy(date_expr, "_column", "_value")
        .agg(expr("count(_value) AS _filled"))
        .groupBy(date_expr, "_column")
        .agg(
            *exprs_to_columns(
                "sum(_filled) AS filled_values", "count(_value) AS distinct_values"
            )
        )
        .join(labels_df, "_column")
        .select(date_expr, *labels_df.columns[1:], "filled_values", "distinct_values")
    )


def _mask_column(
    df: DataFrame, column: str, field: FieldSpec, secret: str
) -> DataFrame:
    """Permute an integer field within its range if it has both bounds; hash any other field."""
    bounds = (field.min_value, field.max_value)
    is_integer = field.type == "number" and not field.decimal_places
    if is_integer and all(
        re.fullmatch("[+-]?[0-9]{1,18}", bound or "") for bound in bounds
    ):
        low, high = sorted(map(int, bounds))
        return mask_integer(df, column, low, high, secret, field.name)
    return mask_text(df, column, secret, field.name)


def build_manifest(
    export_df: DataFrame, spec: FeedSpec, calendar: SnapshotCalendar
) -> DataFrame:
    """Count non-null, distinct and new values per date and field of a snapshot export."""
    columns = resolve_export_columns(spec, ("snapshot_date",))
    fields_df = create_local_df(
        export_df.sparkSession,
        [(field.name, field.export_name, field.masked) for field in columns.values()],
        "field_name STRING, export_name STRING, masked BOOLEAN",
    )
    values_df = export_df.selectExpr(
        "snapshot_date",
        *(
            f"CAST({quoted(name)} AS STRING) AS {quoted(f.name)}"
            for name, f in columns.items()
        ),
    )
    counts_df = (
        count_frequencies(
            values_df, calendar, [field.name for field in columns.values()]
        )
        .filter("now > 0")
        .groupBy(
            *exprs_to_columns(
                f"{calendar.date_at('position')} AS snapshot_date",
                "column_name AS field_name",
            )
        )
        .agg(
            *exprs_to_columns(
                "sum(IF(is_null, 0, now * value_count)) AS filled_values",
                "sum(IF(is_null, 0, value_count)) AS distinct_values",
                "sum(IF(is_null OR earlier > 0, 0, value_count)) AS new_values",
            )
        )
    )
    return counts_df.join(fields_df, "field_name").select(
        "snapshot_date",
        *fields_df.columns,
        "filled_values",
        "distinct_values",
        "new_values",
    )
