"""Parse delimited lines using the columns declared in each file's header."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from snapledger.functions.sql import literal, quoted
from snapledger.functions.text import ascii_lower, strip_carriage_return
from snapledger.operators.skew import join_lookup
from snapledger.sources.small import collect_metadata
from snapledger.sources.workspace import Workspace

_FILE_KEY_COLUMNS = ("file_date", "file_name")


@dataclass(frozen=True)
class HeaderDrivenFeed:
    """Full snapshots as ``lines``: ``line_id``, ``file_date``, ``file_name``, ``line_no``, ``line_text``.

    Line 1 is each file's header. Column names are trimmed and ASCII-lowercased; empty and duplicate
    names are ignored. ``columns`` maps each date to the union of its files' columns, excluding ``key``.
    A date is ``skipped`` if any of its files lacks the key column. Fields are unquoted, and empty or
    missing fields become null.
    """

    lines: DataFrame
    headers: DataFrame
    key: str
    delimiter: str
    columns: dict[date, list[str]]
    skipped: list[date]

    @classmethod
    def of(
        cls, lines: DataFrame, key: str, workspace: Workspace, delimiter: str = "|"
    ) -> HeaderDrivenFeed:
        header_expr = (
            "regexp_replace(min(first_line).line_text, '^\\ufeff', '') AS header"
        )
        names_expr = f"transform({_fields('header', delimiter)}, name -> {ascii_lower('trim(name)')}) AS names"
        first_lines_df = lines.selectExpr(
            *_FILE_KEY_COLUMNS,
            "IF(line_no = 1, struct(line_id, line_text), NULL) AS first_line",
        )
        raw_headers_df = (
            first_lines_df.distinct().groupBy(*_FILE_KEY_COLUMNS).agg(expr(header_expr))
        )
        headers_df = workspace.write(
            raw_headers_df.selectExpr(*_FILE_KEY_COLUMNS, names_expr), "headers"
        )

        distinct_headers = collect_metadata(
            headers_df.select("file_date", "names").distinct(), "different headers"
        )
        skipped_dates = {
            day for day, names in distinct_headers if key not in (names or ())
        }
        columns: dict[date, list[str]] = {}
        for day, names in sorted(
            row for row in distinct_headers if row.file_date not in skipped_dates
        ):
            columns[day] = [
                name
                for name in dict.fromkeys([*columns.get(day, ()), *names])
                if name not in ("", key)
            ]
        return cls(lines, headers_df, key, delimiter, columns, sorted(skipped_dates))

    def rows(self, aliases: Mapping[str, str]) -> DataFrame:
        """Return ``line_id``, ``snapshot_date``, the key and the requested columns for non-skipped dates.

        Header names may be arbitrary text, so ``aliases`` maps each requested one to an output column name.
        """
        column_mapping = {self.key: self.key, **aliases}
        index_exprs = ", ".join(
            f"CAST(array_position(names, {literal(name)}) - 1 AS INT)"
            for name in column_mapping
        )
        valid_headers_df = self.headers.filter(
            col("file_date").isin(list(self.columns))
        )
        indexes_df = valid_headers_df.selectExpr(
            *_FILE_KEY_COLUMNS, f"array({index_exprs}) AS _places"
        )
        value_exprs = (
            f"nullif(get(_fields, _places[{i}]), '') AS {quoted(name)}"
            for i, name in enumerate(column_mapping.values())
        )
        return (
            join_lookup(
                self.lines.filter("line_no <> 1"),
                indexes_df,
                _FILE_KEY_COLUMNS,
                "inner",
            )
            .selectExpr("*", f"{_fields('line_text', self.delimiter)} AS _fields")
            .selectExpr("line_id", "file_date AS snapshot_date", *value_exprs)
        )


def _fields(line: str, delimiter: str) -> str:
    return f"split({strip_carriage_return(line)}, {literal(re.escape(delimiter))})"
