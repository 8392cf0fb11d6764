"""Versioned tables on plain Parquet, loaded from full snapshots and change records."""

from snapledger.functions.compare import Comparison
from snapledger.layout import Layout
from snapledger.operators.diff import change_log
from snapledger.operators.history import History
from snapledger.operators.merge import apply_change_log, merge
from snapledger.operators.rowlog import RowLog
from snapledger.operators.series import SnapshotSeries
from snapledger.quality.ingest import ingest, ingest_files
from snapledger.quality.spec import FeedSpec, FieldSpec
from snapledger.tables.catalog import CatalogEntry, create_views
from snapledger.tables.loading import load_files, load_snapshots
from snapledger.tables.versioned import VersionedTable

__all__ = [
    "CatalogEntry",
    "Comparison",
    "FeedSpec",
    "FieldSpec",
    "History",
    "Layout",
    "RowLog",
    "SnapshotSeries",
    "VersionedTable",
    "apply_change_log",
    "change_log",
    "create_views",
    "ingest",
    "ingest_files",
    "load_files",
    "load_snapshots",
    "merge",
]
