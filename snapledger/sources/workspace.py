"""Storage for job outputs and intermediate tables.

Lineage is truncated by writing Parquet to shared storage and reading it back. The materialized
table survives executor loss, and its size is known when Spark plans the joins that use it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger import settings
from snapledger.functions.sql import quoted
from snapledger.sources.files import TemporaryFolder, unique_name

T = TypeVar("T")

log = logging.getLogger(__name__)


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write Parquet to a path that must not already exist, and read it back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        written_df.selectExpr(*map(quoted, rows.columns))
        if partition_by
        else written_df
    )


def read_folders(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
) -> DataFrame:
    """Read zero or more folders into one DataFrame, with partition discovery disabled."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", "true")
    df = reader.format(file_format).load(list(folders))
    return df if folders else df.limit(0)


class Workspace:
    """The output folder of a job run. It is unique to the run and retained afterwards."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = f"{settings.get_output_dir(spark).rstrip('/')}/{unique_name(job)}"
        log.info("%s writes to %s", job, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(
        self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        return write_parquet(rows, self.path(name), partition_by)

    def write_all(self, **outputs: DataFrame) -> None:
        """Write independent outputs concurrently, each to a subfolder named after its keyword."""
        writes = (
            partial(df.write.parquet, self.path(name)) for name, df in outputs.items()
        )
        run_concurrently(self.spark, *writes)


class ScratchSpace(TemporaryFolder):
    """Shared storage for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, settings.get_shared_dir(spark))

    def write(self, rows: DataFrame, name: str = "step") -> DataFrame:
        return write_parquet(rows, f"{self.path}/{unique_name(name)}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
