"""Compile a feed spec into column expressions. All checks run in a single pass in the JVM."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.parsing import (
    ISO_DATE,
    full_match_expr,
    parse_date,
    parse_number,
)
from snapledger.functions.sql import (
    any_of,
    count_true_expr,
    exprs_to_columns,
    literal,
    quoted,
)
from snapledger.quality.spec import CURRENT_DATE, WARNING, FeedSpec, FieldSpec
from snapledger.sources.small import create_local_df

_COMPARISON = re.compile("(<=|>=|<>|<|>|=) *(.*)", re.DOTALL)
_METRICS = {
    "count": "count({}) AS value_count",
    "mean": "CAST(avg({}) AS DOUBLE) AS mean_value",
    "stddev": "stddev_samp({}) AS stddev_value",
    "min": "min({}) AS min_value",
    "max": "max({}) AS max_value",
}
_VIOLATION = """STRUCT<field_name: STRING, validation: STRING, check_no: INT,
                       raw_value: STRING, severity: STRING>"""


@dataclass(frozen=True)
class Check:
    field_name: str | None
    validation: str
    severity: str
    fails: str
    """SQL predicate on a parsed record: true if the check fails, null if it does not apply."""
    check_no: int | None = None

    @property
    def rejects(self) -> bool:
        return self.severity != WARNING


class UnusableRule(NamedTuple):
    field_name: str
    validation: str
    check_no: int | None
    rule: str


class Validator:
    """Validates records that contain a spec's fields as strings, plus a ``date_column``.

    An invalid rule never fails the job; it is recorded in ``unusable``.
    """

    def __init__(self, spark: SparkSession, spec: FeedSpec, date_column: str):
        self.spark = spark
        self.spec = spec
        self.date_column = date_column
        self.unusable: list[UnusableRule] = []
        self.field_checks = [
            check for f in spec.fields for check in self._field_checks(f)
        ]
        self.consistency_checks = [
            check for f in spec.fields for check in self._comparisons(f)
        ]

    @property
    def checks(self) -> list[Check]:
        return self.field_checks + self.consistency_checks

    def text(self, field_name: str) -> str:
        column = quoted(field_name)
        return (
            f"IF({column} = '', NULL, {column})" if self.spec.empty_is_null else column
        )

    def value(self, field: FieldSpec) -> str:
        """Return the expression for a field's typed value, which is null if missing or unparseable."""
        return (
            self.text(field.name)
            if field.type == "string"
            else quoted(f"_typed_{field.name}")
        )

    def parse(self, df: DataFrame) -> DataFrame:
        """Add the typed columns. All other methods expect records parsed by this method."""
        typed_exprs = []
        for field in self.spec.fields:
            column = quoted(field.name)
            if field.type == "number":
                parse_expr = parse_number(
                    column, field.decimal_places, field.decimal_separator
                )
                typed_exprs.append(f"{parse_expr} AS {self.value(field)}")
            elif field.type == "date":
                parse_expr = parse_date(column, field.formats or (ISO_DATE,))
                typed_exprs.append(f"{parse_expr} AS {self.value(field)}")
        return df.selectExpr("*", *typed_exprs)

    @property
    def renamed(self) -> list[str]:
        """Expressions for the typed values of non-excluded fields, aliased to their target names."""
        included_fields = (field for field in self.spec.fields if not field.excluded)
        return [
            f"{self.value(field)} AS {quoted(field.export_name)}"
            for field in included_fields
        ]

    @property
    def parse_errors(self) -> str:
        return count_true_expr(map(self._unreadable, self.spec.fields))

    @staticmethod
    def fails_any(checks: Iterable[Check]) -> str:
        return f"coalesce({any_of(check.fails for check in checks)}, false)"

    @property
    def rejected(self) -> str:
        """SQL predicate that is true if a record fails any check above warning severity."""
        return self.fails_any(check for check in self.checks if check.rejects)

    def violation_array(self, checks: Sequence[Check]) -> str:
        """Build a struct array of failed checks: field_name, validation, check_no, raw_value, severity."""
        empty_array = f"CAST(array() AS ARRAY<{_VIOLATION}>)"

        def build_violation_expr(check: Check) -> str:
            check_key = (check.field_name, check.validation, check.check_no)
            raw_value = (
                "NULL" if check.field_name is None else self.text(check.field_name)
            )
            values = ", ".join(
                [*map(literal, check_key), raw_value, literal(check.severity)]
            )
            return f"IF({check.fails}, array(CAST(struct({values}) AS {_VIOLATION})), {empty_array})"

        return f"concat({', '.join([empty_array, *map(build_violation_expr, checks)])})"

    def violations(
        self, parsed_df: DataFrame, checks: Sequence[Check], *passthrough_columns: str
    ) -> DataFrame:
        """Return one row per record and failed check."""
        return parsed_df.selectExpr(
            *passthrough_columns, f"inline({self.violation_array(checks)})"
        )

    def tally(self, parsed_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
        """Count passed, failed and skipped (not applicable) records per date and check."""
        count_exprs = ", ".join(
            f"""struct({literal(check.field_name)}, {literal(check.check_no)},
                       count_if(NOT ({check.fails})), count_if({check.fails}),
                       count_if(({check.fails}) IS NULL))""" for check in checks
        )
        row_type = """STRUCT<field_name: STRING, check_no: INT,
                             passed_rows: BIGINT, failed_rows: BIGINT, skipped_rows: BIGINT>"""
        return (
            parsed_df.groupBy(self.date_column)
            .agg(
                *exprs_to_columns(
                    f"CAST(array({count_exprs}) AS ARRAY<{row_type}>) AS _counts"
                )
            )
            .selectExpr(self.date_column, "inline(_counts)")
        )

    def metrics(self, parsed_df: DataFrame, field: FieldSpec) -> DataFrame:
        """Compute a field's declared metrics per date, plus a grand total row with a null date."""
        metric_exprs = (
            _METRICS[name.lower()].format("value") for name in field.metrics
        )
        values_df = parsed_df.selectExpr(
            self.date_column, f"{self.value(field)} AS value"
        )
        # A rollup of empty input has no grand total row, so add an all-null placeholder row.
        padded_df = values_df.union(
            create_local_df(self.spark, [(None, None)], "day DATE, value VOID")
        )
        return (
            padded_df.rollup(self.date_column)
            .agg(*exprs_to_columns(*metric_exprs, "grouping_id() AS _level"))
            .filter(f"{self.date_column} IS NOT NULL OR _level = 1")
            .drop("_level")
        )

    def unusable_rules(self) -> DataFrame:
        schema = "field_name STRING, validation STRING, check_no INT, rule STRING"
        return create_local_df(self.spark, self.unusable, schema)

    def _unreadable(self, field: FieldSpec) -> str:
        return f"{self.text(field.name)} IS NOT NULL AND {self.value(field)} IS NULL"

    def _field_checks(self, field: FieldSpec) -> Iterator[Check]:
        raw_value = self.text(field.name)
        typed_value = self.value(field)
        failure_conditions = {}
        if not field.nullable:
            failure_conditions["nullable"] = f"{raw_value} IS NULL"
        if field.type == "number":
            failure_conditions["type"] = self._unreadable(field)
        if field.type == "date":
            failure_conditions["format"] = self._unreadable(field)
        elif patterns := list(self._patterns(field)):
            failure_conditions["format"] = (
                f"NOT {any_of(full_match_expr(raw_value, p) for p in patterns)}"
            )
        bounds = {
            "minValue": ("<", field.min_value),
            "maxValue": (">", field.max_value),
        }
        for validation, (operator, bound) in bounds.items():
            if bound is None:
                continue
            if bound_expr := self._bound(field, bound):
                failure_conditions[validation] = (
                    f"{typed_value} {operator} {bound_expr}"
                )
            else:
                self.unusable.append(UnusableRule(field.name, validation, None, bound))
        if field.max_length is not None:
            failure_conditions["length"] = f"length({raw_value}) > {field.max_length}"
        for validation, condition in failure_conditions.items():
            yield Check(
                field.name,
                validation,
                self.spec.severity_of(field, validation),
                condition,
            )

    def _comparisons(self, field: FieldSpec) -> Iterator[Check]:
        if field.consistency_checks is None:
            return
        field_refs = {
            f"${f.name}": self.value(f)
            for f in self.spec.fields
            if f.type == field.type
        }
        severity = self.spec.severity_of(field, "consistency")
        for check_no, rule in enumerate(field.consistency_checks.split(";"), start=1):
            match = _COMPARISON.fullmatch(rule.strip(" "))
            operator, operand = match.groups() if match else ("", "")
            operand_expr = (
                field_refs.get(operand)
                if operand.startswith("$")
                else _to_typed_literal(field, operand)
            )
            if operand and operand_expr:
                failure_condition = (
                    f"NOT ({self.value(field)} {operator} {operand_expr})"
                )
                yield Check(
                    field.name, "consistency", severity, failure_condition, check_no
                )
            else:
                self.unusable.append(
                    UnusableRule(field.name, "consistency", check_no, rule)
                )

    def _bound(self, field: FieldSpec, bound: str) -> str | None:
        if bound == CURRENT_DATE and field.type != "number":
            return f"CAST({self.date_column} AS {field.type})"
        return _to_typed_literal(field, bound)

    def _patterns(self, field: FieldSpec) -> Iterator[str]:
        """Yield the valid regexes, terminating any open quote or comment so they can be grouped."""
        for pattern in field.formats:
            candidates = (
                pattern + suffix
                for suffix in ("", "\\E", "\n")
                if self._compiles(pattern)
            )
            valid_pattern = next(
                (p for p in candidates if self._compiles(f"(?:{p})")), None
            )
            if valid_pattern is None:
                self.unusable.append(UnusableRule(field.name, "format", None, pattern))
            else:
                yield valid_pattern

    def _compiles(self, pattern: str) -> bool:
        try:
            getattr(self.spark._jvm, "java.util.regex.Pattern").compile(pattern)
        except IllegalArgumentException:
            return False
        return True


def _to_typed_literal(field: FieldSpec, text: str) -> str | None:
    """Convert a spec value to a SQL literal of the field's type, or return None if it is invalid."""
    if field.type == "string":
        return literal(text)
    if field.type == "number":
        normalized = text.replace(field.decimal_separator, ".")
        match = re.fullmatch(r"[+-]?[0-9]{1,19}(\.[0-9]{1,19})?", normalized)
        return f"({Decimal(normalized):f})" if match else None
    try:
        return literal(date.fromisoformat(text))
    except ValueError:
        return None
