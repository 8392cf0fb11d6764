"""An append-only sharded table for streaming micro-batches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.sources.files import Folder, unique_name
from snapledger.sources.small import collect_metadata
from snapledger.sources.workspace import read_folders
from snapledger.tables.journal import Journal

MAX_FOLDERS_PER_SHARD = 16


class ShardedTable:
    """A table partitioned by ``shard``, an integer expression such as a day or a hash bucket.

    A batch reads only the shards its rows belong to, regardless of how late they arrive or how
    large the table is. A shard that accumulates too many folders is compacted into one.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, shard: str):
        self.spark, self.schema = spark, schema
        self.root = str(root).rstrip("/")
        self.labels: dict[str, list[str]] = {}
        self._shard = f"{shard} AS _shard"
        self._folders: dict[str, list[str]] = {}
        self._journal = Journal(spark, self.root)
        for entry in self._journal.entries:
            self._apply(entry)

    def read(self) -> DataFrame:
        return self._read_shards(self._folders)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the stored rows of every shard that ``rows`` maps to."""
        shards = (
            collect_metadata(rows.selectExpr(self._shard).distinct(), "shards")
            if self._folders
            else []
        )
        return self._read_shards(f"_shard={shard}" for (shard,) in shards)

    def add(self, label: str, rows: DataFrame) -> DataFrame:
        """Append rows atomically unless ``label`` already exists, and return the rows stored under it."""
        if label not in self.labels:
            self._write(rows, {"label": label})
        if shards_to_compact := [
            shard
            for shard, folders in self._folders.items()
            if len(folders) > MAX_FOLDERS_PER_SHARD
        ]:
            self._write(
                self._read_shards(shards_to_compact), {"replaces": shards_to_compact}
            )
        return read_folders(self.spark, self.labels[label], self.schema)

    def _read_shards(self, shards: Iterable[str]) -> DataFrame:
        folders = [
            folder for shard in shards for folder in self._folders.get(shard, ())
        ]
        return read_folders(self.spark, folders, self.schema)

    def _write(self, rows: DataFrame, entry: dict) -> None:
        folder = f"data/{unique_name('write')}"
        sharded_df = rows.selectExpr("*", self._shard).hint("rebalance", "_shard")
        sharded_df.write.partitionBy("_shard").parquet(f"{self.root}/{folder}")
        entry = entry | {
            "folder": folder,
            "shards": Folder(self.spark, f"{self.root}/{folder}").names(),
        }
        self._journal.append(entry)
        self._apply(entry)

    def _apply(self, entry: dict) -> None:
        shard_paths = {
            shard: f"{self.root}/{entry['folder']}/{shard}" for shard in entry["shards"]
        }
        if "label" in entry:
            self.labels[entry["label"]] = list(shard_paths.values())
        for shard in entry.get("replaces", ()):
            del self._folders[shard]
        for shard, folder in shard_paths.items():
            self._folders.setdefault(shard, []).append(folder)
