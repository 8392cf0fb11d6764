"""Streaming jobs that replay stored tables as their input.

A table is replayed into the job's input directory in three batches. The stream stops after each
batch and restarts from its checkpoint for the next, simulating periodic scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.layout import ADDRESS_COLUMNS, CUSTOMER, CUSTOMER_SCHEMA
from snapledger.operators.history import History
from snapledger.quality.portfolio import (
    COMPANY,
    INDICATOR,
    MODIFICATION_DATE,
    PORTFOLIO,
    SECOND_NUMBER,
)
from snapledger.quality.spec import FieldSpec
from snapledger.quality.validation import Check, Validator
from snapledger.sources.inputs import read_input
from snapledger.sources.workspace import Workspace
from snapledger.streaming import changes, feeds

LATE_AFTER = "INTERVAL '1' HOUR"


def stream_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load snapshots into the versioned table as they arrive and return its final rows."""
    root = Workspace(spark, "stream_snapshot_load").root
    job = feeds.SnapshotLoader(spark, root, CUSTOMER_SCHEMA, CUSTOMER.keys)
    job.replay(read_input(spark, data_dir, "customer_snapshots"), "snapshot_date")
    return job.read()


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert CDC records into the table, handling late and duplicate records and keeping tombstones."""
    root = Workspace(spark, "stream_apply_changes").root
    job = changes.Upserter.create(
        spark, root, read_input(spark, data_dir, "customer_master"), CUSTOMER.keys
    )
    job.replay(read_input(spark, data_dir, "customer_deltas"), "sent_at")
    return job.read()


def stream_dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each CDC record exactly once and return it with its route and a late-arrival flag."""
    deltas = read_input(spark, data_dir, "customer_deltas")
    root = Workspace(spark, "stream_dedup_changes").root
    job = changes.Deduplicator(spark, root, deltas.schema, CUSTOMER)
    job.replay(deltas, "sent_at")
    is_late = f"sent_at - changed_at > {LATE_AFTER} AS is_late"
    return job.read().selectExpr(
        "change_id", "changed_at", "customer_number", "cdc", "route", is_late
    )


def stream_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes per entity and hour as they stream in."""
    deltas = read_input(spark, data_dir, "customer_deltas")
    root = Workspace(spark, "stream_change_rate").root
    job = changes.ChangeRateCounter(spark, root, deltas.schema, CUSTOMER, "entity_id")
    job.replay(deltas, "sent_at")
    return job.read()


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's edits with a 30-minute inactivity gap, returning one row per session."""
    deltas = read_input(spark, data_dir, "customer_deltas")
    root = Workspace(spark, "stream_edit_bursts").root
    job = changes.EditSessionizer(spark, root, deltas.schema, CUSTOMER, gap_minutes=30)
    job.replay(deltas, "sent_at")
    return job.table.read()


def stream_change_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 history, splitting validity intervals for late-arriving changes."""
    deltas = read_input(spark, data_dir, "customer_deltas")
    root = Workspace(spark, "stream_change_intervals").root
    job = changes.Scd2History(spark, root, deltas.schema, CUSTOMER)
    job.replay(deltas, "sent_at")
    return job.table.read()


def stream_feed_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate customer addresses from the row-level change log, handling out-of-order commits."""
    root = Workspace(spark, "stream_feed_replica").root
    schema = StructType(
        [CUSTOMER_SCHEMA[name] for name in (*CUSTOMER.keys, *ADDRESS_COLUMNS)]
    )
    history = History.read(read_input(spark, data_dir, "table_commits"))
    job = feeds.TableReplicator(spark, root, schema, CUSTOMER.keys, history)
    change_log = read_input(spark, data_dir, "customer_log")
    job.replay(
        change_log.select("snapshot_id", "change_type", *schema.names), "snapshot_id"
    )
    return job.read()


def stream_portfolio_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route portfolio records to the target or to quarantine as they arrive."""
    records = read_input(spark, data_dir, "portfolio_records")
    validator = Validator(spark, PORTFOLIO, "delivery_date")

    def get_checks(*fields: FieldSpec, rejects: bool = True) -> list[Check]:
        field_names = {field.name for field in fields}
        return [
            c
            for c in validator.checks
            if c.field_name in field_names and c.rejects == rejects
        ]

    routes = {
        "bad_number": get_checks(COMPANY, SECOND_NUMBER),
        "bad_indicator": get_checks(INDICATOR),
        "bad_date": get_checks(MODIFICATION_DATE),
        "date_warning": get_checks(MODIFICATION_DATE, rejects=False),
    }
    root = Workspace(spark, "stream_portfolio_validation").root
    job = feeds.RecordRouter(spark, root, records.schema, validator, routes)
    job.replay(records, "record_id")
    columns = ("record_id", "delivery_date", "route")
    return (
        job.target.read()
        .select(*columns)
        .unionByName(job.quarantine.read().select(*columns))
    )
