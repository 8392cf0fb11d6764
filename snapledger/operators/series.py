"""A series of dated full snapshots and the changes between consecutive snapshots.

Comparing N snapshots pairwise takes N - 1 full outer joins, each shuffling two snapshots.
Instead, all snapshots are shuffled by key once, and a window pairs each row with its
predecessor. Downstream aggregations and windows by key reuse that shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from snapledger.functions.compare import change_code_expr
from snapledger.functions.hashing import row_hash128_exprs
from snapledger.functions.sql import array_literal, quoted_column_list, literal, quoted
from snapledger.layout import Layout
from snapledger.operators.skew import HotKeys
from snapledger.sources.small import MAX_METADATA_ROWS, collect_metadata


@dataclass(frozen=True)
class SnapshotCalendar:
    """The snapshot dates in ascending order. A date's *position* is its zero-based index."""

    dates: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame, column: str = "snapshot_date") -> SnapshotCalendar:
        dates = [
            row[0] for row in collect_metadata(df.select(column).distinct(), "dates")
        ]
        if None in dates:
            raise ValueError(f"{column} must be filled in every row")
        return cls(tuple(sorted(dates)))

    def __len__(self) -> int:
        return len(self.dates)

    @property
    def last(self) -> int:
        return len(self.dates) - 1

    @property
    def array(self) -> str:
        return array_literal(self.dates, "DATE")

    def position_of(self, date_expr: str) -> str:
        return f"CAST(array_position({self.array}, {date_expr}) - 1 AS INT)"

    def date_at(self, position: str) -> str:
        """Return a SQL expression for the date at a position, or null if it is out of range."""
        return f"get({self.array}, {position})"


def get_last_per_group(
    df: DataFrame, group: Iterable[str], order_by: Iterable[str]
) -> DataFrame:
    """Return the last row of each group. Spark applies the group limit before and after the shuffle."""
    descending = ", ".join(f"{quoted(name)} DESC" for name in order_by)
    rank_expr = f"row_number() OVER (PARTITION BY {quoted_column_list(group)} ORDER BY {descending}) AS _place"
    return df.selectExpr("*", rank_expr).filter("_place = 1").drop("_place")


def _nullify_conflicts(ranked_df: DataFrame, window_spec: str) -> DataFrame:
    """Set the image of a key's last row for a date to null if its rows for that date conflict."""
    differs = f"_superseded AND position >= 0 AND NOT (lead(image) OVER ({window_spec}) <=> image)"
    has_conflict = (
        f"max(_differs_at) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) <=> position"
    )
    return (
        ranked_df.selectExpr("*", f"IF({differs}, position, NULL) AS _differs_at")
        .withColumn("image", F.expr(f"IF({has_conflict}, NULL, image)"))
        .drop("_differs_at")
    )


@dataclass(frozen=True)
class SnapshotSeries:
    """Raw snapshot rows with a ``snapshot_date``.

    A date's *state* is its snapshot deduplicated by key, keeping the highest ``sequence``. Rows
    without a key are excluded, though their date still counts as a snapshot. Without a
    ``sequence``, identical rows are deduplicated and a key with conflicting rows is ``withheld``.
    """

    rows: DataFrame
    layout: Layout
    calendar: SnapshotCalendar
    sequence: str | None = "record_id"
    hot: HotKeys | None = None
    """The hot keys, if known; otherwise they are detected on demand."""
    withheld: str = "false"
    """A SQL predicate for rows whose key counts as present but whose values must not be used."""
    opening: DataFrame | None = None
    """The baseline for the first state, empty by default. Columns: the keys, ``_seq`` and ``image``.

    The row with the highest ``_seq`` is used for each key, and a null image marks the key as deleted.
    """

    @classmethod
    def of(
        cls, df: DataFrame, layout: Layout, sequence: str = "record_id"
    ) -> SnapshotSeries:
        return cls(df, layout, SnapshotCalendar.of(df), sequence)

    def only(self, dates: Iterable[date]) -> SnapshotSeries:
        """Filter the series to the given dates, treating them as consecutive snapshots."""
        calendar = SnapshotCalendar(tuple(sorted(dates)))
        if calendar == self.calendar:
            return self
        date_list = ", ".join(map(literal, calendar.dates)) or "NULL"
        return replace(
            self,
            rows=self.rows.filter(f"snapshot_date IN ({date_list})"),
            calendar=calendar,
        )

    def first(self) -> SnapshotSeries:
        return self.only(self.calendar.dates[:1])

    def narrowed(self, *attributes: str) -> SnapshotSeries:
        """Prune the series to the given attributes so that no others are read or shuffled."""
        return replace(
            self, layout=replace(self.layout, columns=(*self.layout.keys, *attributes))
        )

    def digested(self, *attributes: str, **derived: str) -> SnapshotSeries:
        """Like :meth:`narrowed`, but add ``derived`` columns and a 128-bit hash of all attributes.

        The resulting images still support change detection at a third of the size. Use this only
        for statistics; data to be stored is compared value by value.
        """
        derived_exprs = (f"{expr} AS {quoted(name)}" for name, expr in derived.items())
        hashed_df = self.rows.selectExpr(
            "*", *derived_exprs, *row_hash128_exprs(self.layout.attributes)
        )
        return replace(self, rows=hashed_df).narrowed(
            *attributes, *derived, "_high", "_low"
        )

    def dated(self, position: str = "position", name: str = "snapshot_date") -> str:
        return f"{self.calendar.date_at(position)} AS {name}"

    def state_rows(self) -> DataFrame:
        """Return all states as flat rows with ``snapshot_date`` and the table's columns."""
        columns = ["snapshot_date", *self.layout.quoted_columns]
        keyed_df = self.rows.filter(self.layout.has_key).selectExpr(
            *columns, f"{self.sequence} AS _seq"
        )
        return get_last_per_group(
            keyed_df, [*self.layout.keys, "snapshot_date"], ["_seq"]
        ).drop("_seq")

    def states(self) -> DataFrame:
        """Return all states, partitioned by key, with the keys, ``position`` and ``image``.

        The ``opening`` rows are included in the same shuffle at position -1.
        """
        keyed_df = self.rows.filter(self.layout.has_key).selectExpr(
            *self.layout.quoted_keys,
            f"{self.calendar.position_of('snapshot_date')} AS position",
            f"{self.sequence or '0L'} AS _seq",
            f"IF({self.withheld}, NULL, {self.layout.image}) AS image",
        )
        balanced_df = self._thin_out_hot_keys(keyed_df)
        if self.opening is not None:
            balanced_df = balanced_df.unionByName(
                self.opening.selectExpr("*", "-1 AS position")
            )
        window_spec = f"PARTITION BY {self.layout.key_list} ORDER BY position, _seq"
        ranked_df = balanced_df.selectExpr(
            "*", f"lead(position) OVER ({window_spec}) <=> position AS _superseded"
        )
        if self.sequence is None:
            ranked_df = _nullify_conflicts(ranked_df, window_spec)
        return ranked_df.filter(
            "NOT _superseded AND (position >= 0 OR image IS NOT NULL)"
        ).drop("_seq", "_superseded")

    @property
    def may_withhold(self) -> bool:
        return self.withheld != "false" or self.sequence is None

    def _thin_out_hot_keys(self, keyed_df: DataFrame) -> DataFrame:
        """Deduplicate hot keys to one row per date to avoid skew when shuffling by key.

        With a sequence, choosing the rows needs no attribute columns, so those are read only once.
        """
        layout = self.layout
        hot_keys = (
            HotKeys.find(self.rows.filter(layout.has_key), layout.keys)
            if self.hot is None
            else self.hot
        )
        if not hot_keys:
            return keyed_df
        if self.sequence is None:
            cold_df, hot_df = hot_keys.split(keyed_df)
            resolved_image = F.expr(
                "IF(min(image) = max(image), min(image), NULL) AS image"
            )
            return cold_df.unionByName(
                hot_df.groupBy(*layout.quoted_keys, "position", "_seq").agg(
                    resolved_image
                )
            )
        if (
            hot_keys.overflows
            or len(hot_keys.hashes) * len(self.calendar) > MAX_METADATA_ROWS
        ):
            return get_last_per_group(keyed_df, [*layout.keys, "position"], ["_seq"])
        by_key_and_date = keyed_df.filter(hot_keys.condition).groupBy(
            *layout.quoted_keys, "position"
        )
        max_seq_df = (
            by_key_and_date.agg(F.expr("max(_seq) AS _last")).select("_last").distinct()
        )
        joined_df = keyed_df.join(broadcast(max_seq_df), F.expr("_seq = _last"), "left")
        return joined_df.filter(f"_seq <=> _last OR NOT {hot_keys.condition}").drop(
            "_last"
        )

    @property
    def along_key(self) -> str:
        """The per-key window spec, ordered by position. It reuses this series' shuffle by key."""
        return f"PARTITION BY {self.layout.key_list} ORDER BY position"

    def appearances(self) -> DataFrame:
        """Return each state row with details of its key's previous and next occurrences.

        Adds ``last_position`` and ``last_image`` (from the previous occurrence, regardless of gaps),
        ``arrives`` (absent from the previous state) and ``leaves`` (absent from the next one).
        """
        over_clause = f"OVER ({self.along_key})"
        return self.states().selectExpr(
            "*",
            f"lag(position) {over_clause} AS last_position",
            f"lag(image) {over_clause} AS last_image",
            f"lag(position, 1, -3) {over_clause} < position - 1 AS arrives",
            f"lead(position, 1, {len(self.calendar)}) {over_clause} > position + 1 AS leaves",
        )

    def steps(self, predicate: str = "true") -> DataFrame:
        """Return one row per position and key present in that state or the previous one.

        Columns: the keys, ``position``, ``present``, and the ``before`` and ``after`` images.
        Deletes are always included; rows for present keys must match ``predicate``.
        """
        presence_flags = f"""CASE WHEN position >= 0 AND ({predicate})
                                THEN IF(leaves, array(true, false), array(true))
                            WHEN leaves THEN array(false) END"""
        return (
            self.appearances()
            .selectExpr("*", f"explode({presence_flags}) AS present")
            .selectExpr(
                *self.layout.quoted_keys,
                "IF(present, position, position + 1) AS position",
                "present",
                "CASE WHEN NOT present THEN image WHEN NOT arrives THEN last_image END AS before",
                "IF(present, image, NULL) AS after",
            )
        )

    def changes(self) -> DataFrame:
        """Return the steps that are inserts, updates or deletes, with their ``cdc`` code."""
        changed_df = self.steps("arrives OR NOT (image <=> last_image)")
        return changed_df.selectExpr(
            "*", f"{change_code_expr('before', 'after')} AS cdc"
        )

    def updates(self) -> DataFrame:
        """Return the keys, ``position``, ``before`` and ``after`` of updated rows."""
        return (
            self.appearances()
            .filter("NOT arrives AND NOT (image <=> last_image)")
            .selectExpr(
                *self.layout.quoted_keys,
                "position",
                "last_image AS before",
                "image AS after",
            )
        )

    def change_log(self) -> DataFrame:
        """Return changes as ``snapshot_date``, the table's columns and ``cdc``. Deletes have only the key."""
        return self.changes().selectExpr(
            self.dated(), *self.layout.unpack("after"), "cdc"
        )
