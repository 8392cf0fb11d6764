"""Time travel and change feeds over a row log.

A row log records the full rows inserted and deleted by each commit. At any commit, a row's count
in the table is the excess of its INSERTs over its DELETEs so far. Because that is a sum, every
read is partially aggregated before the shuffle, and the result is unaffected by log order,
duplicate keys or carry-over rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from snapledger.functions.sql import exprs_to_columns, quoted_column_list, literal
from snapledger.layout import Layout
from snapledger.operators.diff import net_counts_to_changes, aggregate_duplicates
from snapledger.operators.history import History, Version
from snapledger.operators.skew import (
    HotKeys,
    join_lookup,
    repeat_rows,
    with_group_totals,
)
from snapledger.sources.small import create_local_df

COMMIT_COLUMNS = ("_change_ordinal", "_commit_snapshot_id")
FEED_COLUMNS = ("_change_type", *COMMIT_COLUMNS)
CHANGE_SIGN_EXPR = "IF(_change_type = 'INSERT', 1, -1)"
CHANGE_COUNT_EXPRS = (
    "count_if(_change_type = 'INSERT') AS _added",
    "count_if(_change_type = 'DELETE') AS _removed",
)

_MAX_PIVOTED_TAGS = 24
_MAX_PUSHDOWN_COMMITS = 1000


@dataclass(frozen=True)
class RowLog:
    feed: DataFrame
    """The committed log rows: the table's columns and ``FEED_COLUMNS``."""
    layout: Layout
    history: History
    unique_keys: bool = False
    """Whether every version is known to have at most one row per key."""
    carry_overs: bool = True
    """Whether a commit may delete and reinsert an identical row. Ruling this out saves shuffles."""
    probed: DataFrame | None = None
    """The stored rows that the feed is derived from, which are cheaper to probe for hot keys."""
    marked_updates: bool = False
    """Whether each key in a commit has either one row or a DELETE/INSERT pair flagged by ``_is_update``."""

    @classmethod
    def of_raw(cls, raw_df: DataFrame, layout: Layout, history: History) -> RowLog:
        """Build a log from rows with ``snapshot_id`` and ``change_type``, excluding uncommitted rows."""
        commits_df = history.frame(raw_df.sparkSession).select("snapshot_id", "ordinal")
        valid_df = raw_df.filter("change_type IN ('INSERT', 'DELETE')")
        feed_df = join_lookup(
            valid_df, commits_df, ["snapshot_id"], "inner"
        ).selectExpr(
            *layout.quoted_columns,
            "change_type AS _change_type",
            "ordinal AS _change_ordinal",
            "snapshot_id AS _commit_snapshot_id",
        )
        return cls(feed_df, layout, history, probed=raw_df)

    @property
    def spark(self) -> SparkSession:
        return self.feed.sparkSession

    @property
    def columns(self) -> list[str]:
        return self.layout.quoted_columns

    @cached_property
    def hot(self) -> HotKeys:
        if self.unique_keys:
            return HotKeys(self.layout.keys)
        return HotKeys.find(
            self.feed if self.probed is None else self.probed, self.layout.keys
        )

    def between(self, after: int, through: int) -> DataFrame:
        """Return the feed for an ordinal range. Pushing down its snapshot IDs lets the scan skip other commits."""
        feed_df = self.feed.filter(
            f"_change_ordinal > {after} AND _change_ordinal <= {through}"
        )
        commits = self.history.commits[after + 1 : through + 1]
        if self.probed is None or not 0 < len(commits) < min(
            len(self.history.commits), _MAX_PUSHDOWN_COMMITS
        ):
            return feed_df
        return feed_df.filter(
            f"_commit_snapshot_id IN ({', '.join(f'{c.snapshot_id}L' for c in commits)})"
        )

    def until(self, version: Version) -> RowLog:
        """Return the log as of a version."""
        ordinal = self.history.resolve(version)
        history = History(self.history.commits[: ordinal + 1], self.history.tags)
        return replace(self, feed=self.between(-1, ordinal), history=history)

    def balances(self, version: Version = None) -> DataFrame:
        """Return each distinct row with ``_net``, its INSERT count minus its DELETE count as of a version."""
        return self._net(self.between(-1, self.history.resolve(version)))

    def read(self, version: Version = None) -> DataFrame:
        """Read the table as of a version, preserving duplicate rows."""
        return self._repeat(self.balances(version), "_net")

    def as_upserts(self) -> DataFrame:
        """Convert a log with unique keys to the :attr:`SnapshotSeries.opening` schema without a shuffle.

        ``_seq`` orders rows by commit, with the DELETE before the INSERT within a commit.
        """
        return self.feed.selectExpr(
            *self.layout.quoted_keys,
            f"3L * _change_ordinal + {CHANGE_SIGN_EXPR} AS _seq",
            f"IF(_change_type = 'INSERT', {self.layout.image}, NULL) AS image",
        )

    def read_tags(self) -> DataFrame:
        """Read the table as of every tag, returning ``tag_name``, ``ordinal`` and the table's columns.

        The log is scanned once. With few tags, their row counts are pivoted in a single aggregation. With
        more, each commit range in which a row exists is exploded to the tags in that range.
        """
        # With no tags, reading before the first commit gives an empty result with the correct schema.
        tags = sorted(self.history.tag_ordinals().items(), key=lambda tag: tag[1]) or [
            ("", -1)
        ]
        if len(tags) > _MAX_PIVOTED_TAGS:
            index_by_ordinal = {
                ordinal: index
                for index, ordinal in enumerate(
                    sorted({ordinal for _, ordinal in tags})
                )
            }
            tags_df = create_local_df(
                self.spark,
                [(name, ordinal, index_by_ordinal[ordinal]) for name, ordinal in tags],
                "tag_name STRING, ordinal INT, _at INT",
            )
            intervals_df = self.holdings(list(index_by_ordinal)).filter("_held > 0")
            exploded_df = intervals_df.selectExpr(
                "*", "explode(sequence(_stop, _next_stop - 1)) AS _at"
            )
            # Safe to broadcast: there is one row per tag, and History limits the number of tags.
            tagged_df = exploded_df.join(broadcast(tags_df), "_at")
            return self._repeat(
                tagged_df.selectExpr("tag_name", "ordinal", "_held", *self.columns),
                "_held",
            )
        tag_counts_sql = ", ".join(
            f"struct({literal(name)} AS tag_name, {ordinal} AS ordinal, {_row_count_as_of_expr(ordinal)} AS _held)"
            for name, ordinal in tags
        )
        counts_df = aggregate_duplicates(
            self.between(-1, tags[-1][1]),
            self.layout,
            f"array({tag_counts_sql}) AS _at",
        )
        return self._repeat(counts_df.selectExpr("inline(_at)", *self.columns), "_held")

    def holdings(
        self, ordinals: Sequence[int], feed_df: DataFrame | None = None
    ) -> DataFrame:
        """Count the occurrences of each row as of the given ordinals, which must be ascending.

        Returns one row per distinct table row and ordinal with log entries since the previous ordinal:
        ``_stop`` (the index into ``ordinals``), its ``_commit_snapshot_id``, the counts ``_held`` and
        ``_held_before``, and ``_next_stop``, the index until which the count is unchanged.
        Pass ``feed_df`` to restrict the feed to the keys of interest.
        """
        ordinal_mapping = [
            (ordinal, index, self.history.commits[end].snapshot_id)
            for index, (previous_end, end) in enumerate(pairwise([-1, *ordinals]))
            for ordinal in range(previous_end + 1, end + 1)
        ]
        mapping_df = create_local_df(
            self.spark,
            ordinal_mapping,
            "_from INT, _stop INT, _commit_snapshot_id BIGINT",
        )
        feed_df = self.feed if feed_df is None else feed_df
        changes_df = feed_df.selectExpr(
            *self.columns, "_change_type", "_change_ordinal AS _from"
        )
        clustered_df = self.hot.cluster(
            join_lookup(changes_df, mapping_df, ["_from"], "inner")
        )
        running_count_expr = (
            f"sum(_net) OVER ({self.along_row('_stop')} ROWS UNBOUNDED PRECEDING)"
        )
        return self._net(clustered_df, "_stop", "_commit_snapshot_id").selectExpr(
            "* EXCEPT (_net)",
            f"greatest({running_count_expr}, 0) AS _held",
            f"greatest({running_count_expr} - _net, 0) AS _held_before",
            f"lead(_stop, 1, {len(ordinals)}) OVER ({self.along_row('_stop')}) AS _next_stop",
        )

    def along_row(self, order_by: str) -> str:
        """Return a window spec partitioned by distinct row, for inputs with at most one entry per row and commit."""
        return f"PARTITION BY {quoted_column_list(self.layout.keys + self.layout.attributes)} ORDER BY {order_by}"

    def folded(self, ordinals: Iterable[int]) -> DataFrame:
        """Return the minimal feed that reproduces the table at the given commits, with ordinals renumbered."""
        net_df = self.holdings(sorted(set(ordinals))).selectExpr(
            *self.columns,
            "_stop AS _change_ordinal",
            "_commit_snapshot_id",
            "_held - _held_before AS _net",
        )
        return self._as_feed(net_df)

    def changes_between(self, start: Version, end: Version = None) -> DataFrame:
        """Return the feed from ``start`` (exclusive) to ``end`` (inclusive), without carry-over rows."""
        feed_df = self.between(self.history.resolve(start), self.history.resolve(end))
        if not self.carry_overs:
            return feed_df.selectExpr(*self.columns, *FEED_COLUMNS)
        return self._as_feed(self._net(feed_df, *COMMIT_COLUMNS))

    def create_changelog_view(
        self, name: str, start: Version = None, end: Version = None
    ) -> DataFrame:
        """Register :meth:`changes_between` as a temp view, by default from the first to the last commit."""
        if start is None and self.history.commits:
            start = self.history.commits[0].snapshot_id
        changes_df = self.changes_between(start, end)
        changes_df.createOrReplaceTempView(name)
        return changes_df

    def update_pairs(self) -> DataFrame:
        """Return the feed without carry-over rows, using UPDATE_BEFORE and UPDATE_AFTER where a commit
        deletes exactly one row for a key and inserts exactly one."""
        net_df = self._net(self.hot.cluster(self.feed), *COMMIT_COLUMNS).filter(
            "_net <> 0"
        )
        agg_exprs = {"_moved": "sum(abs(_net))", "_gained": "sum(_net)"}
        with_totals_df = with_group_totals(
            net_df, [*self.layout.keys, "_change_ordinal"], agg_exprs, self.hot
        )
        change_type = """IF(_moved = 2 AND _gained = 0,
                            IF(_net > 0, 'UPDATE_AFTER', 'UPDATE_BEFORE'),
                            IF(_net > 0, 'INSERT', 'DELETE'))"""
        classified_df = with_totals_df.selectExpr(
            *self.columns,
            f"{change_type} AS _change_type",
            *COMMIT_COLUMNS,
            "abs(_net) AS _copies",
        )
        return self._repeat(classified_df, "_copies")

    def net_difference(self, start: Version, end: Version) -> DataFrame:
        """Return the distinct rows whose counts differ between two versions, with the change in ``_net``.

        The versions may be given in either order.
        """
        start_ordinal = self.history.resolve(start)
        end_ordinal = self.history.resolve(end)
        net_expr = f"{_row_count_as_of_expr(end_ordinal)} - {_row_count_as_of_expr(start_ordinal)} AS _net"
        feed_df = self.between(-1, max(start_ordinal, end_ordinal))
        return aggregate_duplicates(feed_df, self.layout, net_expr).filter("_net <> 0")

    def changes_to_restore(self, version: Version) -> DataFrame:
        """Return the rows that a new commit must delete and insert to restore a version.

        A row with more DELETEs than INSERTs gets extra INSERTs to offset its negative count.
        """
        target_count_expr = (
            f"{_row_count_as_of_expr(self.history.resolve(version))} AS _wanted"
        )
        counts_df = aggregate_duplicates(
            self.feed,
            self.layout,
            target_count_expr,
            f"sum({CHANGE_SIGN_EXPR}) AS _balance",
        )
        mismatched_df = counts_df.filter("_wanted <> greatest(_balance, 0)")
        net_df = mismatched_df.selectExpr(*self.columns, "_wanted - _balance AS _net")
        return net_counts_to_changes(net_df, spread=bool(self.hot))

    def moves(self) -> DataFrame:
        """Count INSERTs (``_added``) and DELETEs (``_removed``) per commit and distinct row."""
        return aggregate_duplicates(
            self.hot.cluster(self.feed),
            self.layout,
            *CHANGE_COUNT_EXPRS,
            within=COMMIT_COLUMNS,
        )

    def details(self) -> DataFrame:
        """Return per-commit counts of rows added, removed and carried over, and keys inserted, updated and deleted."""
        keys = self.layout.quoted_keys
        if self.marked_updates:
            # Count an update's INSERT as both an add and a remove to avoid shuffling by key to pair them.
            per_key_df = self.feed.filter(
                "_change_type = 'INSERT' OR NOT _is_update"
            ).selectExpr(
                "_change_ordinal",
                "IF(_change_type = 'INSERT', 1, 0) AS _added",
                "IF(_change_type = 'DELETE' OR _is_update, 1, 0) AS _removed",
                "0 AS _carried",
            )
        elif not self.carry_overs:
            per_key_df = self.feed.groupBy("_change_ordinal", *keys).agg(
                *exprs_to_columns(*CHANGE_COUNT_EXPRS, "0 AS _carried")
            )
        else:
            per_key_df = (
                self.moves()
                .groupBy("_change_ordinal", *keys)
                .agg(
                    *exprs_to_columns(
                        "sum(_added) AS _added",
                        "sum(_removed) AS _removed",
                        "sum(least(_added, _removed)) AS _carried",
                    )
                )
            )
        metric_exprs = {
            "added_rows": "sum(_added)",
            "removed_rows": "sum(_removed)",
            "carried_rows": "sum(_carried)",
            "inserted": "count_if(_added > _carried AND _removed = _carried)",
            "updated": "count_if(_added > _carried AND _removed > _carried)",
            "deleted": "count_if(_added = _carried AND _removed > _carried)",
        }
        per_commit_df = per_key_df.groupBy(F.expr("_change_ordinal AS ordinal")).agg(
            *exprs_to_columns(
                *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
            )
        )
        # The unpartitioned window is safe: there is one row per commit, and History limits the number of commits.
        net_rows_expr = (
            "sum(added_rows - removed_rows) OVER (ORDER BY ordinal) AS net_rows"
        )
        return (
            self.history.frame(self.spark)
            .join(per_commit_df, "ordinal", "left")
            .selectExpr(
                "snapshot_id",
                "ordinal",
                "operation",
                *(f"coalesce({name}, 0L) AS {name}" for name in metric_exprs),
            )
            .selectExpr("*", net_rows_expr)
        )

    def _net(self, feed_df: DataFrame, *group: str) -> DataFrame:
        return aggregate_duplicates(
            feed_df, self.layout, f"sum({CHANGE_SIGN_EXPR}) AS _net", within=group
        )

    def _repeat(self, df: DataFrame, count_col: str) -> DataFrame:
        if self.unique_keys:
            return df.filter(f"{count_col} > 0").drop(count_col)
        return repeat_rows(df, count_col, spread=bool(self.hot))

    def _as_feed(self, net_df: DataFrame) -> DataFrame:
        return net_counts_to_changes(net_df, spread=bool(self.hot)).selectExpr(
            *self.columns, *FEED_COLUMNS
        )


def _row_count_as_of_expr(ordinal: int) -> str:
    """Return SQL that aggregates a row's log entries into its count in the table as of a commit."""
    return f"greatest(sum(IF(_change_ordinal <= {ordinal}, {CHANGE_SIGN_EXPR}, 0)), 0)"
