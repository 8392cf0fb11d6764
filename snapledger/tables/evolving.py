"""A versioned table of string columns that supports schema evolution between snapshots.

Each time a column is added it gets a new physical name (``c0``, ``c1``, ...), and each version records
a mapping from logical to physical names. Adding or dropping a column therefore rewrites no data, and
re-adding a dropped column does not restore its old values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from snapledger.functions.compare import Comparison, column_differs_expr
from snapledger.functions.sql import any_of, array_literal, literal, quoted
from snapledger.functions.times import date_tag_expr
from snapledger.operators.history import Version
from snapledger.operators.series import SnapshotCalendar, SnapshotSeries
from snapledger.sources.headed import HeaderDrivenFeed
from snapledger.sources.small import create_local_df
from snapledger.tables import loading
from snapledger.tables.journal import Journal
from snapledger.tables.versioned import VersionedTable

_NULL_STRING = "CAST(NULL AS STRING)"


class EvolvingTable:
    """A table with an evolving schema, created at ``root`` if missing. Only :meth:`load` may write to it."""

    def __init__(self, spark: SparkSession, root: str, key: str):
        if not VersionedTable.exists(spark, root):
            VersionedTable.create(
                spark,
                root,
                StructType([StructField(key, StringType())]),
                [key],
                unique_keys=True,
            )
        self.table = VersionedTable(spark, root)
        self.key = key
        self._shapes = Journal(spark, f"{self.table.root}/columns")

    @property
    def versions(self) -> list[dict[str, str]]:
        """The logical-to-physical column mapping of each version."""
        mappings = {
            day: mapping
            for entry in self._shapes.entries
            for day, mapping in entry.items()
        }
        return [mappings[str(day)] for day in loading.get_loaded_dates(self.table)]

    def load(self, feed: HeaderDrivenFeed) -> list[date]:
        """Commit each pending date and its column mapping as one tagged version.

        Keeps the last line per key and date, using one shuffle for the whole backlog. Mappings are
        recorded first but only take effect on commit, so an interrupted load is safe to retry.
        """
        mappings = self._plan_columns(feed)
        calendar = SnapshotCalendar(tuple(mappings))
        aliases = {
            name: f"_{physical}"
            for mapping in mappings.values()
            for name, physical in mapping.items()
        }
        exprs = dict.fromkeys(self.table.layout.attributes, _NULL_STRING)
        last_positions = {}
        for position, (day, mapping) in enumerate(mappings.items()):
            for name, physical in mapping.items():
                added_on = next(d for d in mappings if physical in mappings[d].values())
                exprs[physical] = (
                    f"IF(snapshot_date BETWEEN {literal(added_on)} AND {literal(day)}, {aliases[name]}, NULL)"
                )
                last_positions[physical] = position
        pending_df = feed.rows(aliases).filter(
            f"array_contains({calendar.array}, snapshot_date)"
        )
        mapped_df = pending_df.selectExpr(
            "*", *(f"{expr} AS {physical}" for physical, expr in exprs.items())
        )
        series = _EvolvingSeries(
            mapped_df,
            self.table.layout,
            calendar,
            "line_id",
            shown_until=last_positions,
        )
        return loading.load_snapshots(self.table, series, Comparison.EXACT)

    def read(
        self, version: Version = None, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a version with its own schema, or with the given ``columns``, filling missing ones with null."""
        mapping = (
            self.versions[self.table.history.resolve(version)] if self.versions else {}
        )
        names = list(mapping if columns is None else columns)
        exprs = (_value(mapping, name) for name in names)
        return (
            self.table.read(version)
            .selectExpr(quoted(self.key), *exprs)
            .toDF(self.key, *names)
        )

    def column_history(self) -> DataFrame:
        """Return each version's ``ordinal``, non-key ``columns``, and ``added`` and ``dropped`` columns."""
        rows = [
            (
                ordinal,
                list(current),
                [n for n in current if n not in prev],
                [n for n in prev if n not in current],
            )
            for ordinal, (prev, current) in enumerate(
                zip([{}, *self.versions], self.versions)
            )
        ]
        array_columns_ddl = (
            "columns ARRAY<STRING>, added ARRAY<STRING>, dropped ARRAY<STRING>"
        )
        return create_local_df(
            self.table.spark, rows, f"ordinal INT, {array_columns_ddl}"
        )

    def cells(self) -> DataFrame:
        """Unpivot every version, using the latest schema, to ``tag_name``, the key, ``column_name`` and ``value``.

        ``cdc`` is I or U where that version inserted or updated the row. The log is read once.
        """
        mappings = self.versions or [{}]
        columns = list(mappings[-1])
        when_clauses = " ".join(
            f"WHEN {ordinal} THEN CAST(array({', '.join(_value(mapping, name) for name in columns)}) AS ARRAY<STRING>)"
            for ordinal, mapping in enumerate(mappings)
        )
        next_ordinal_expr = f"""lead(_change_ordinal, 1, {len(mappings)})
                              OVER (PARTITION BY {quoted(self.key)} ORDER BY _change_ordinal, _change_type)"""
        return (
            self.table.changes()
            .selectExpr("*", f"{next_ordinal_expr} AS _until")
            .filter("_change_type = 'INSERT'")
            .selectExpr("*", "explode(sequence(_change_ordinal, _until - 1)) AS _at")
            .selectExpr(
                "*", f"posexplode(CASE _at {when_clauses} END) AS (_column, _value)"
            )
            .selectExpr(
                f"{date_tag_expr(loading.loaded_date_expr(self.table, '_at'))} AS tag_name",
                quoted(self.key),
                f"get({array_literal(columns, 'STRING')}, _column) AS column_name",
                "_value AS value",
                "CASE WHEN _at = _change_ordinal THEN IF(_is_update, 'U', 'I') END AS cdc",
            )
        )

    def _plan_columns(self, feed: HeaderDrivenFeed) -> dict[date, dict[str, str]]:
        """Record and return the column mapping for each pending date, adding physical columns as needed."""
        unused_names = (
            name
            for name in (f"c{i}" for i in count())
            if name not in self.table.layout.columns
        )
        mapping, mappings = ([{}] + self.versions)[-1], {}
        for day in loading.get_pending_dates(self.table, list(feed.columns)):
            mapping = mappings[day] = {
                name: mapping.get(name) or next(unused_names)
                for name in feed.columns[day]
            }
        if mappings:
            physical_names = dict.fromkeys(
                name for mapping in mappings.values() for name in mapping.values()
            )
            self.table.add_columns(
                [
                    StructField(n, StringType())
                    for n in physical_names
                    if n not in self.table.layout.columns
                ]
            )
            self._shapes.append(
                {str(day): mapping for day, mapping in mappings.items()}
            )
        return mappings


def _value(mapping: dict[str, str], name: str) -> str:
    return mapping.get(name, _NULL_STRING)


@dataclass(frozen=True)
class _EvolvingSeries(SnapshotSeries):
    """A series that carries each stored row forward until a column still in the schema changes."""

    shown_until: dict[str, int] = field(default_factory=dict)

    def states(self) -> DataFrame:
        window = f"OVER ({self.along_key})"
        has_changed = any_of(
            f"position <= {last_position} AND {column_differs_expr('_before', 'image', name)}"
            for name, last_position in self.shown_until.items()
        )
        new_image_expr = f"IF(_stayed AND NOT {has_changed}, NULL, image)"
        forward_fill_expr = f"last({new_image_expr}, true) OVER ({self.along_key} ROWS UNBOUNDED PRECEDING)"
        return (
            super()
            .states()
            .selectExpr(
                "*",
                f"lag(image) {window} AS _before",
                f"lag(position) {window} <=> position - 1 AS _stayed",
            )
            .selectExpr(
                *self.layout.quoted_keys, "position", f"{forward_fill_expr} AS image"
            )
        )
