"""A table of named partitions, each added or replaced as a whole."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.sources.files import Folder, unique_name
from snapledger.sources.workspace import read_folders
from snapledger.tables.journal import Journal


class PartitionedTable:
    """Stores each partition, such as a delivery or a batch, in its own directory.

    Unlike an in-place overwrite, replacing partitions is atomic, and concurrent readers keep
    reading the files they started with.
    """

    def __init__(self, spark: SparkSession, root: str, file_format: str = "parquet"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.file_format = file_format
        self._journal = Journal(spark, self.root)

    @property
    def parts(self) -> dict[str, str | None]:
        """The current directory of each partition, or None for an empty partition."""
        return {
            name: path
            for entry in self._journal.entries
            for name, path in entry["parts"].items()
        }

    def declare(self, schema: StructType) -> PartitionedTable:
        """Register the schema so the table can be read before it has any partitions."""
        if not self._journal.entries:
            self._publish(schema, {})
        return self

    def read(self, names: Iterable[object] | None = None) -> DataFrame:
        """Read the named partitions, or all partitions by default."""
        if not self._journal.entries:
            raise FileNotFoundError(f"no table at {self.root}")
        partitions = self.parts
        relative_paths = (
            partitions.values()
            if names is None
            else (partitions.get(str(name)) for name in names)
        )
        schema = StructType.fromJson(self._journal.entries[-1]["schema"])
        paths = [f"{self.root}/{path}" for path in relative_paths if path]
        return read_folders(self.spark, paths, schema, self.file_format)

    def add(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as partition ``name`` unless it already exists, and return the stored partition."""
        if name not in self.parts:
            write_path = f"data/{unique_name('write')}"
            df.write.format(self.file_format).save(f"{self.root}/{write_path}")
            self._publish(df.schema, {name: write_path})
        return self.read([name])

    def replace_dates(
        self, df: DataFrame, date_column: str, dates: Iterable[date]
    ) -> None:
        """Replace the partitions for ``dates`` in one write. Dates with no rows become empty partitions."""
        write_path = f"data/{unique_name('write')}"
        writer = df.selectExpr("*", f"{date_column} AS _part").write.partitionBy(
            "_part"
        )
        writer.format(self.file_format).save(f"{self.root}/{write_path}")
        table_dir = Folder(self.spark, self.root)
        partition_paths = {str(day): f"{write_path}/_part={day}" for day in dates}
        self._publish(
            df.schema,
            {
                d: path if table_dir.exists(path) else None
                for d, path in partition_paths.items()
            },
        )

    def _publish(self, schema: StructType, partitions: dict[str, str | None]) -> None:
        self._journal.append({"schema": schema.jsonValue(), "parts": partitions})
