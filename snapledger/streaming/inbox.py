"""Streaming ingestion from an inbox directory of Parquet files."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from snapledger.functions.sql import array_literal, count_true_expr, literal
from snapledger.sources.files import Folder, TemporaryFolder, unique_name


def read_inbox(
    spark: SparkSession, path: str, schema: StructType, max_file_age_days: int = 36_500
) -> DataFrame:
    """Stream the inbox. Each batch reads all new files, so an atomic delivery is never split.

    Spark tracks files up to ``max_file_age_days`` older than the newest file and ignores older
    ones. The default skips no files. Lower it to limit memory use if files never arrive late.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=f"{max_file_age_days}d"
    )
    return reader.parquet(path)


def replay_in_batches(
    df: DataFrame, arrival_column: str, inbox_path: str, waves: int = 3
) -> Iterator[int]:
    """Replay a stored table into an inbox in up to ``waves`` batches, by ascending ``arrival_column``.

    Each iteration atomically publishes one batch. Rows with the same ``arrival_column`` value
    go in the same batch.
    """
    spark = df.sparkSession
    percentiles = array_literal((i / waves for i in range(1, waves)), "DOUBLE")
    boundaries = (
        df.selectExpr(
            f"percentile_approx({arrival_column}, {percentiles}, 100)"
        ).first()[0]
        or []
    )
    batch_index_expr = count_true_expr(
        f"{arrival_column} > {literal(boundary)}" for boundary in boundaries
    )
    Folder(spark, inbox_path).make()
    with TemporaryFolder(spark, inbox_path.rstrip("/").rpartition("/")[0]) as temp_dir:
        staging_dir = Folder(spark, f"{temp_dir.path}/waves")
        df.selectExpr("*", f"{batch_index_expr} AS wave").write.partitionBy(
            "wave"
        ).parquet(staging_dir.path)
        for batch_index, name in enumerate(staging_dir.names()):
            staging_dir.move(name, f"{inbox_path}/{unique_name('wave')}")
            yield batch_index


class StreamJob(ABC):
    """Base class for streaming jobs that store their outputs and checkpoint under one ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @abstractmethod
    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process the available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(self.handle).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.root}/checkpoint").start()

    def replay(self, df: DataFrame, arrival_column: str, waves: int = 3) -> None:
        """Replay a stored table through the job, restarting from the checkpoint between batches."""
        inbox_path = f"{self.root}/inbox"
        for _ in replay_in_batches(df, arrival_column, inbox_path, waves):
            self.start(read_inbox(self.spark, inbox_path, df.schema)).awaitTermination()
