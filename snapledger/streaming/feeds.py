"""Streaming jobs that load full snapshots, replicate row logs and validate records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.functions.sql import array_literal, exprs_to_columns, literal, quoted
from snapledger.functions.times import date_tag_expr
from snapledger.operators.diff import net_counts_to_changes
from snapledger.operators.history import History
from snapledger.operators.rowlog import RowLog
from snapledger.operators.series import SnapshotSeries
from snapledger.quality.validation import Check, Validator
from snapledger.sources.small import create_local_df
from snapledger.sources.workspace import run_concurrently
from snapledger.streaming.changes import commit_batch
from snapledger.streaming.inbox import StreamJob
from snapledger.tables.journal import Journal
from snapledger.tables.loading import loaded_date_expr, load_snapshots
from snapledger.tables.partitioned import PartitionedTable
from snapledger.tables.versioned import VersionedTable


class SnapshotLoader(StreamJob):
    """Commits and tags one version per date. Snapshots must arrive complete and in order.

    Rows for a date committed by an earlier batch fail the stream with a ``ValueError``: they are
    missing from that version, so continuing would silently lose data.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, root)
        self.table = VersionedTable.create(
            spark, f"{self.root}/table", schema, keys, unique_keys=True
        )
        self._arrivals = Journal(spark, f"{self.root}/arrivals")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        series = SnapshotSeries.of(batch, self.table.layout)
        batch_dates = list(map(str, series.calendar.dates))
        seen_dates = {
            day
            for entry in self._arrivals.entries
            if entry["batch"] != batch_id
            for day in entry["dates"]
        }
        if overlapping_dates := sorted(seen_dates.intersection(batch_dates)):
            raise ValueError(
                f"more rows of {', '.join(overlapping_dates)} arrived after that snapshot was committed"
            )
        self._arrivals.append({"batch": batch_id, "dates": batch_dates})
        load_snapshots(self.table, series)
        self.table.compact_if_due()

    def read(self) -> DataFrame:
        """Return the current rows with ``changed_tag`` (date tag of the last change) and ``change_count``."""
        layout = self.table.layout
        change_date_expr = loaded_date_expr(self.table, "_last._change_ordinal")
        last_change_expr = f"max(struct(_change_ordinal, _change_type, {layout.image} AS image)) AS _last"
        change_count_expr = "CAST(count_if(_change_type = 'INSERT' OR NOT _is_update) AS INT) AS change_count"
        return (
            self.table.changes()
            .groupBy(*layout.quoted_keys)
            .agg(*exprs_to_columns(last_change_expr, change_count_expr))
            .filter("_last._change_type = 'INSERT'")
            .selectExpr(
                *layout.unpack("_last.image"),
                f"{date_tag_expr(change_date_expr)} AS changed_tag",
                "change_count",
            )
        )


class TableReplicator(StreamJob):
    """Replicates selected columns of a table from its raw row log.

    Each batch commits only its net changes, without reading the replica. A DELETE that arrives
    before its INSERT stays in the replica's log as a negative row count until the INSERT offsets it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        history: History,
    ):
        super().__init__(spark, root)
        self.history = history
        self.table = VersionedTable.create(spark, f"{self.root}/table", schema, keys)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch_log = RowLog.of_raw(batch, self.table.layout, self.history)
        commit_batch(
            self.table,
            net_counts_to_changes(batch_log.balances(), spread=True),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return each distinct row of the replica with its count in ``copies``."""
        net_counts = self.table.replay_log().balances()
        return net_counts.filter("_net > 0").withColumnRenamed("_net", "copies")


class RecordRouter(StreamJob):
    """Routes each record to the target (cast and renamed) or to quarantine (unmodified).

    A record is assigned the first of ``routes`` with a failing check, or ``accepted`` if none fail.
    Routes containing only warning-level checks also go to the target.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        validator: Validator,
        routes: Mapping[str, Sequence[Check]],
    ):
        super().__init__(spark, root)
        self.validator = validator
        self.routes = routes
        valid_df, rejected_df = self._split(create_local_df(spark, [], schema))
        self.target = PartitionedTable(spark, f"{self.root}/target").declare(
            valid_df.schema
        )
        self.quarantine = PartitionedTable(spark, f"{self.root}/quarantine").declare(
            rejected_df.schema
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        valid_df, rejected_df = self._split(batch)
        run_concurrently(
            self.spark,
            partial(self.target.add, f"batch {batch_id}", valid_df),
            partial(self.quarantine.add, f"batch {batch_id}", rejected_df),
        )

    def _split(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        validator = self.validator
        when_clauses = " ".join(
            f"WHEN {validator.fails_any(checks)} THEN {literal(name)}"
            for name, checks in self.routes.items()
        )
        routed_df = validator.parse(batch).selectExpr(
            "*", f"explode(array(CASE {when_clauses} ELSE 'accepted' END)) AS route"
        )
        quarantine_routes = (
            name
            for name, checks in self.routes.items()
            if any(c.rejects for c in checks)
        )
        is_rejected = (
            f"array_contains({array_literal(quarantine_routes, 'STRING')}, route)"
        )
        spec_columns = {field.name for field in validator.spec.fields}
        passthrough_columns = [
            quoted(name) for name in batch.columns if name not in spec_columns
        ]
        return (
            routed_df.filter(f"NOT {is_rejected}").selectExpr(
                *passthrough_columns, *validator.renamed, "route"
            ),
            routed_df.filter(is_rejected).selectExpr(
                *map(quoted, batch.columns), "route"
            ),
        )
