"""Staging tables for jobs whose intermediate results are each about as large as the corpus.

Every step is written to shared storage, so losing an executor requires recomputing at most the current step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snapledger import settings
from snapledger.sources.workspace import ScratchSpace, Workspace

_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # A step's shuffle files are no longer needed once its table is written. If cleanup were left
    # to garbage collection, shuffle files from all steps would accumulate on the executors' disks.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


class StagingArea(ScratchSpace):
    """Temporary tables that are deleted when the ``with`` block exits."""

    def write(self, rows: DataFrame, name: str = "step") -> DataFrame:
        with settings.configured(rows.sparkSession, _WRITE_SETTINGS):
            return super().write(rows, name)


def persist_table(rows: DataFrame, name: str) -> DataFrame:
    """Write a table that outlives the call, because the returned DataFrame reads it lazily."""
    with settings.configured(rows.sparkSession, _WRITE_SETTINGS):
        return Workspace(rows.sparkSession, name).write(rows, "rows")
