"""Feed ingestion specs, defined in Python or loaded from a JSON document or a table."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from snapledger.sources.small import collect_metadata

CURRENT_DATE = "CurrentDate"
"""A placeholder bound that resolves to the delivery date, keeping reruns deterministic."""
WARNING = "WARNING"
"""The only severity that does not reject a record."""
DEFAULT_SEVERITY = "FATAL"

_TYPES = ("string", "number", "date")
_METRICS = ("count", "mean", "stddev", "min", "max")


@dataclass(frozen=True)
class FieldSpec:
    """Validation and export rules for one field. Constraints set to None are not checked."""

    name: str
    target_name: str | None = None
    type: str = "string"
    primary_key: bool = False
    nullable: bool = True
    min_value: str | None = None
    max_value: str | None = None
    formats: tuple[str, ...] = ()
    """Accepted date patterns for date fields, or regular expressions for other types."""
    max_length: int | None = None
    decimal_separator: str = "."
    decimal_places: int = 0
    consistency_checks: str | None = None
    """Comparisons with a literal or a ``$field``, separated by ``;``, as in ``>= $start; < 10``."""
    severity: str | None = None
    severities: Mapping[str, str] = field(default_factory=dict)
    """Per-validation overrides of ``severity``."""
    excluded: bool = False
    masked: bool = False
    confidentiality_level: int | None = None
    metrics: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.type not in _TYPES:
            raise ValueError(
                f"the type of {self.name} must be one of {_TYPES}, not {self.type!r}"
            )
        if any(metric.lower() not in _METRICS for metric in self.metrics):
            raise ValueError(
                f"the metrics of {self.name} must be among {_METRICS}, not {self.metrics}"
            )

    @property
    def export_name(self) -> str:
        return self.name if self.target_name is None else self.target_name


@dataclass(frozen=True)
class FeedSpec:
    """A feed's file format, fields (in file order) and failure handling settings."""

    name: str
    fields: tuple[FieldSpec, ...]
    target_name: str | None = None
    encoding: str = "UTF-8"
    record_delimiter: str = "\n"
    field_delimiter: str = "|"
    empty_is_null: bool = True
    severity: str | None = None
    severities: Mapping[str, str] = field(default_factory=dict)
    warning_threshold: float = 0.0
    """The rejection rate above which a delivery gets a warning."""
    failure_threshold: float = 0.6
    """The rejection rate above which the entire delivery fails."""
    confidentiality_level: int | None = None
    output_format: str = "parquet"

    def severity_of(self, field_spec: FieldSpec | None, validation: str) -> str:
        """Resolve the severity: per-validation overrides, then defaults, each with field before feed."""
        candidates = (
            field_spec and field_spec.severities.get(validation),
            self.severities.get(validation),
            field_spec and field_spec.severity,
            self.severity,
        )
        return next(
            (severity for severity in candidates if severity is not None),
            DEFAULT_SEVERITY,
        ).upper()

    @classmethod
    def from_json(cls, text: str) -> FeedSpec:
        document = json.loads(text)
        fields = tuple(
            FieldSpec(**_parse_settings(entry, _FIELD_KEYS))
            for entry in document["fields"]
        )
        return cls(fields=fields, **_parse_settings(document, _FEED_KEYS))

    @classmethod
    def from_table(
        cls, name: str, specs_df: DataFrame, columns: Sequence[str]
    ) -> FeedSpec:
        """Build the spec for a table of string ``columns`` from one ``specs_df`` row per field.

        Columns without a spec row are not validated, and are excluded because they have not been
        approved for export. Rows for other fields are ignored; see :func:`find_unknown_fields`.
        """
        matched_df = specs_df.filter(col("field_name").isin(list(columns)))
        rows_by_field = {
            row.field_name: row
            for row in collect_metadata(matched_df, "field specs", len(columns))
        }
        fields = tuple(
            (
                _field_spec_from_row(rows_by_field[column])
                if column in rows_by_field
                else FieldSpec(column, excluded=True)
            )
            for column in columns
        )
        return cls(name, fields, empty_is_null=False)


def find_unknown_fields(specs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the spec rows whose field is not in ``columns``."""
    return specs_df.filter(~col("field_name").isin(list(columns)))


def _field_spec_from_row(row: Row) -> FieldSpec:
    return FieldSpec(
        name=row.field_name,
        target_name=row.target_name,
        nullable=row.is_nullable is not False,
        min_value=row.min_value,
        max_value=row.max_value,
        formats=_as_tuple(row.formats or ()),
        max_length=row.max_length,
        consistency_checks=row.consistency_checks,
        severity=row.severity,
        severities=_severity_by_validation(row.validation_severities or ()),
        excluded=row.is_excluded is True,
        masked=_is_random(row.anonymization_strategy or ""),
    )


def _severity_by_validation(
    entries: Iterable[Mapping[str, str] | None],
) -> dict[str, str]:
    """Map each validation to its first non-null severity."""
    severities: dict[str, str] = {}
    for entry in entries:
        if entry is not None and entry["severity"] is not None:
            severities.setdefault(entry["validation"], entry["severity"])
    return severities


def _as_tuple(value: str | Iterable[str | None]) -> tuple[str, ...]:
    return (
        (value,) if isinstance(value, str) else tuple(v for v in value if v is not None)
    )


def _is_random(strategy: str) -> bool:
    return strategy.lower() == "random"


def _parse_settings(document: Mapping, key_mapping: Mapping) -> dict:
    provided = {key: value for key, value in document.items() if value is not None}
    return {
        name: convert(provided[key])
        for key, (name, convert) in key_mapping.items()
        if key in provided
    }


# Map each JSON spec key to its dataclass field name and value converter.
_SHARED_KEYS = {
    "name": ("name", str),
    "targetName": ("target_name", str),
    "severity": ("severity", str),
    "validationSeverities": ("severities", _severity_by_validation),
    "confidentialityLevel": ("confidentiality_level", int),
}
_FEED_KEYS = _SHARED_KEYS | {
    "encoding": ("encoding", str),
    "recordDelimiter": ("record_delimiter", str),
    "fieldDelimiter": ("field_delimiter", str),
    "threshold": ("warning_threshold", float),
    "failureThreshold": ("failure_threshold", float),
    "outputFormat": ("output_format", str.lower),
}
_FIELD_KEYS = _SHARED_KEYS | {
    "type": ("type", str.lower),
    "primaryKey": ("primary_key", bool),
    "nullable": ("nullable", bool),
    "minValue": ("min_value", str),
    "maxValue": ("max_value", str),
    "format": ("formats", _as_tuple),
    "length": ("max_length", int),
    "decimalSeparator": ("decimal_separator", str),
    "decimalPrecision": ("decimal_places", int),
    "consistencyChecks": ("consistency_checks", str),
    "exclude": ("excluded", bool),
    "anonymizationStrategy": ("masked", _is_random),
    "metrics": ("metrics", _as_tuple),
}
