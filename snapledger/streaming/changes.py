"""Streaming jobs for CDC records that may arrive late, duplicated or out of order.

State is sharded by day or by key bucket, so each batch reads only the shards it affects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from snapledger.functions.sql import exprs_to_columns, quoted
from snapledger.functions.times import time_bucket_start_expr, time_bucket_expr
from snapledger.layout import Layout
from snapledger.operators import records
from snapledger.operators.diff import (
    net_counts_to_changes,
    aggregate_duplicates,
    diff_rows,
)
from snapledger.operators.rowlog import CHANGE_SIGN_EXPR
from snapledger.operators.skew import (
    HotKeys,
    estimate_size_bytes,
    join_lookup,
    with_group_totals,
)
from snapledger.sources.small import create_local_df
from snapledger.sources.workspace import run_concurrently
from snapledger.streaming.inbox import StreamJob
from snapledger.tables.sharded import ShardedTable
from snapledger.tables.versioned import Bucketing, VersionedTable

KEY_BUCKETS = 16
"""Default bucket count for new state tables. Use enough buckets that a typical batch touches only a few."""

_BUCKET_BYTES = 128 * 2**20
_MIN_BUCKETS = 4
_MAX_BUCKETS = 2**16


def _day_slot(timestamp_expr: str) -> str:
    return time_bucket_expr(timestamp_expr, 24 * 60)


def land_once(landed: ShardedTable, batch: DataFrame, batch_id: int) -> DataFrame:
    """Append and return the batch's records whose ``change_id`` is not already in ``landed``.

    Duplicates are identical, so deduplication only needs to read the batch's own shards.
    """
    existing_ids = landed.read_beside(batch).select("change_id")
    new_records = batch.distinct().join(existing_ids, "change_id", "left_anti")
    return landed.add(
        f"batch {batch_id}", new_records.selectExpr(*map(quoted, batch.columns))
    )


def commit_batch(table: VersionedTable, changes: DataFrame, batch_id: int) -> None:
    table.apply(changes, label=f"batch {batch_id}")
    table.compact_if_due()


class ChangeJob(StreamJob):
    """Base job for CDC records with the given ``schema``, targeting a table with the given ``layout``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        layout: Layout,
        shard: str = _day_slot("changed_at"),
    ):
        super().__init__(spark, root)
        self.layout = layout
        self.accepted = ShardedTable(spark, f"{self.root}/accepted", schema, shard)
        self._no_records = create_local_df(spark, [], schema)

    def new_changes(self, batch: DataFrame, batch_id: int) -> DataFrame:
        return land_once(
            self.accepted, records.filter_valid_records(batch, self.layout), batch_id
        )


class Deduplicator(ChangeJob):
    """Writes each record exactly once, routing valid and invalid records to separate tables."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, layout: Layout
    ):
        super().__init__(spark, root, schema, layout)
        invalid_schema = records.unusable(self._no_records, layout).schema
        self.unusable = ShardedTable(
            spark, f"{self.root}/unusable", invalid_schema, _day_slot("changed_at")
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            partial(self.new_changes, batch, batch_id),
            partial(
                land_once, self.unusable, records.unusable(batch, self.layout), batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return all stored records with their ``route``."""
        accepted_df = self.accepted.read().selectExpr("*", "'accepted' AS route")
        return accepted_df.unionByName(self.unusable.read())


class ChangeRateCounter(ChangeJob):
    """Counts changes per hour and ``group``. Each batch appends partial counts without rewriting earlier ones."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        layout: Layout,
        group: str,
    ):
        super().__init__(spark, root, schema, layout)
        self.group = quoted(group)
        counts_schema = self._count(self._no_records).schema
        self.counts = ShardedTable(
            spark, f"{self.root}/counts", counts_schema, _day_slot("hour_start")
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.counts.add(
            f"batch {batch_id}", self._count(self.new_changes(batch, batch_id))
        )

    def read(self) -> DataFrame:
        sum_exprs = (
            f"sum({name}) AS {name}" for name in ("inserts", "updates", "deletes")
        )
        return (
            self.counts.read()
            .groupBy("hour_start", self.group)
            .agg(*exprs_to_columns(*sum_exprs))
        )

    def _count(self, changes: DataFrame) -> DataFrame:
        hour_start = expr(f"{time_bucket_start_expr('changed_at', 60)} AS hour_start")
        return changes.groupBy(hour_start, self.group).agg(
            *exprs_to_columns(
                "count_if(cdc = 'I') AS inserts",
                "count_if(cdc = 'U') AS updates",
                "count_if(cdc = 'D') AS deletes",
            )
        )


class EditSessionizer(ChangeJob):
    """Maintains a table of edit sessions per key.

    The table's change feed serves as the notification stream: a session that is extended, or
    merged with another by a late-arriving change, is deleted and reinserted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        layout: Layout,
        gap_minutes: int = 30,
        num_buckets: int = KEY_BUCKETS,
    ):
        super().__init__(spark, root, schema, layout)
        self.gap_minutes = gap_minutes
        self.table = VersionedTable.create(
            spark,
            f"{self.root}/bursts",
            records.changes_to_sessions(self._no_records, layout).schema,
            [*layout.keys, "first_changed_at"],
            unique_keys=True,
            bucketing=Bucketing(layout.keys, num_buckets),
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        incoming_df = records.changes_to_sessions(
            self.new_changes(batch, batch_id), self.layout
        )
        cutoff_expr = (
            f"min(first_changed_at) - INTERVAL '{self.gap_minutes}' MINUTE AS _since"
        )
        affected_keys = incoming_df.groupBy(*self.layout.quoted_keys).agg(
            expr(cutoff_expr)
        )
        existing_df = self.table.log_matching(
            affected_keys, self.layout.keys, "last_changed_at >= _since"
        ).read()
        merged_df = records.merge_sessions(
            existing_df.unionByName(incoming_df), self.layout, self.gap_minutes
        )
        changes = diff_rows(existing_df, merged_df, self.table.layout, spread=False)
        commit_batch(self.table, changes, batch_id)


class Scd2History(ChangeJob):
    """Maintains an SCD Type 2 table. Each batch rebuilds a key's history only from its earliest new change."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        layout: Layout,
        num_buckets: int = KEY_BUCKETS,
    ):
        self.table = VersionedTable.create(
            spark,
            f"{root}/history",
            records.build_scd2_from_changes(
                create_local_df(spark, [], schema), layout, HotKeys(layout.keys)
            ).schema,
            ["change_id"],
            unique_keys=True,
            bucketing=Bucketing(layout.keys, num_buckets),
        )
        super().__init__(spark, root, schema, layout, self.table.bucketing.bucket)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        keys = self.layout.keys
        incoming_df = self.new_changes(batch, batch_id)
        affected_keys = incoming_df.groupBy(*map(quoted, keys)).agg(
            expr("min(changed_at) AS _since")
        )
        overlap_condition = "known_to IS NULL OR known_to >= _since"
        existing_df = self.table.log_matching(
            affected_keys, keys, overlap_condition, carried=["_since"]
        ).read()

        # The interval spanning the cutoff summarizes all earlier changes for its key.
        columns = ["change_id", *self.layout.quoted_columns]
        baseline_df = existing_df.filter("known_from < _since").selectExpr(
            *columns, "known_from AS changed_at", "'U' AS cdc"
        )
        accepted_df = self.accepted.read_beside(incoming_df)
        hot_keys = HotKeys.find(accepted_df, keys)
        replay_df = (
            join_lookup(accepted_df, affected_keys, keys, "inner", hot=hot_keys)
            .filter("changed_at >= _since")
            .selectExpr(*columns, "changed_at", "cdc")
        )
        intervals = records.build_scd2_from_changes(
            baseline_df.unionByName(replay_df), self.layout, hot_keys
        )
        changes = diff_rows(
            existing_df.drop("_since"), intervals, self.table.layout, spread=False
        )
        commit_batch(self.table, changes, batch_id)


class Upserter(StreamJob):
    """Upserts the latest change for each key into the versioned table ``<root>/table``.

    Each merged row stores the timestamp and ID of its change, and deletes leave a tombstone, so
    an older change that arrives late cannot overwrite a newer row or restore a deleted one.
    """

    _STAMP = "changed_at TIMESTAMP_NTZ, change_id BIGINT, is_deleted BOOLEAN"

    def __init__(self, spark: SparkSession, root: str):
        """Open the existing job at ``root``."""
        super().__init__(spark, root)
        self.table = VersionedTable(spark, f"{self.root}/table")

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        initial: DataFrame,
        keys: Sequence[str],
        num_buckets: int | None = None,
    ) -> Upserter:
        """Open the job. If it is new, first load ``initial`` as version 0, bucketed by key.

        The default bucket count is based on the size of ``initial``. Set it higher if the table will grow a lot.
        """
        num_buckets = num_buckets or min(
            max(estimate_size_bytes(initial) // _BUCKET_BYTES, _MIN_BUCKETS),
            _MAX_BUCKETS,
        )
        schema = StructType([*initial.schema, *StructType.fromDDL(cls._STAMP)])
        table = VersionedTable.create(
            spark, f"{root}/table", schema, keys, bucketing=Bucketing(keys, num_buckets)
        )
        metadata_exprs = (
            "NULL AS changed_at",
            "NULL AS change_id",
            "false AS is_deleted",
            "'INSERT' AS _change_type",
        )
        table.apply(
            initial.selectExpr("*", *metadata_exprs), "append", label="initial rows"
        )
        return cls(spark, root)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        table_layout = self.table.layout
        data_layout = replace(table_layout, columns=table_layout.columns[:-3])
        incoming_df = records.filter_valid_records(batch, data_layout).selectExpr(
            *data_layout.unpack(records.after_image_expr(data_layout)),
            *records.CHANGE_ORDER,
            "cdc = 'D' AS is_deleted",
        )
        log = self.table.log_matching(
            incoming_df.select(*data_layout.quoted_keys).distinct(), data_layout.keys
        )
        hot_keys = log.hot | HotKeys.find(incoming_df, data_layout.keys)
        combined_df = log.feed.selectExpr(
            *log.columns, f"{CHANGE_SIGN_EXPR} AS _sign"
        ).union(incoming_df.selectExpr("*", "0"))
        row_counts = aggregate_duplicates(
            hot_keys.cluster(combined_df), table_layout, "sum(_sign) AS _held"
        )
        # Keep exactly one copy of the latest row for each key and remove all others.
        order_expr = "struct(changed_at, change_id)"
        with_latest_df = with_group_totals(
            row_counts, data_layout.keys, {"_latest": f"max({order_expr})"}, hot_keys
        )
        net_counts = with_latest_df.selectExpr(
            *log.columns, f"IF({order_expr} = _latest, 1, 0) - _held AS _net"
        )
        commit_batch(
            self.table,
            net_counts_to_changes(net_counts, spread=bool(hot_keys)),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the data columns plus ``change_id`` (null for unmodified rows) and ``is_deleted``."""
        return self.table.read().drop("changed_at")
