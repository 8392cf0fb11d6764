"""Expose versioned tables to Spark SQL as temporary views and catalog tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from snapledger.functions.sql import literal, quoted
from snapledger.sources.files import Folder, TemporaryFolder, unique_name
from snapledger.tables import names, reports
from snapledger.tables.versioned import VersionedTable

_NAMESPACE_MARKER = "created by snapledger"


def create_views(table: VersionedTable, name: str) -> None:
    """Register temporary views over the table's current state.

    The views are ``<name>``, ``<name>_at_<tag>`` for each tag, ``<name>_changes``, ``<name>_history``,
    ``<name>_details`` and ``<name>_files``.
    """
    views = {
        name: table.read(),
        f"{name}_changes": table.changes(),
        f"{name}_history": reports.versions(table),
        f"{name}_details": table.log().details(),
        f"{name}_files": reports.data_files(table),
    } | {f"{name}_at_{tag}": table.read(tag) for tag in table.history.tag_ordinals()}
    for view_name, df in views.items():
        df.createOrReplaceTempView(quoted(view_name))


@dataclass(frozen=True)
class CatalogEntry:
    """A session catalog entry for a versioned table. Dropping it never deletes data.

    The entry is an external Parquet table of the current rows, refreshed by every subsequent load,
    merge and rollback. Use :meth:`open` to access the table's history.
    """

    spark: SparkSession
    namespace: str
    table: str

    @property
    def name(self) -> str:
        return f"{quoted(self.namespace)}.{quoted(self.table)}"

    def publish(self, table: VersionedTable, *, take_over: bool = False) -> None:
        """Register the table under this name, creating the namespace and catalog table if needed.

        Raises ``ValueError`` if another table uses the name, unless that is a versioned table with
        the same schema and ``take_over`` is set.
        """
        if table.bucketing:
            raise ValueError("a bucketed table cannot be published; use create_views")
        root = Folder(self.spark, table.root).address
        if not self.spark.catalog.tableExists(self.name):
            self._create(table, root)
        elif self._owner() != root:
            if not take_over:
                raise ValueError(f"{self.name} belongs to the table at {self._owner()}")
            if (
                self.spark.table(self.name).schema.simpleString()
                != table.schema.simpleString()
            ):
                raise ValueError(f"{self.name} has other columns")
            self.spark.sql(f"ALTER TABLE {self.name} SET {_ownership_properties(root)}")
        table.add_name(self.name)

    def drop(self) -> None:
        """Drop the entry, and also its namespace if :meth:`publish` created it and it is now empty."""
        catalog = self.spark.catalog
        if not catalog.databaseExists(quoted(self.namespace)):
            return
        if catalog.tableExists(self.name) and self._owner():
            self.spark.sql(f"DROP TABLE {self.name}")
        if catalog.getDatabase(quoted(self.namespace)).description == _NAMESPACE_MARKER:
            tables = self.spark.sql(
                f"SHOW TABLES IN {quoted(self.namespace)}"
            ).collect()
            if all(table.isTemporary for table in tables):
                self.spark.sql(f"DROP NAMESPACE {quoted(self.namespace)}")

    def open(self) -> VersionedTable:
        """Return the underlying versioned table, with its tags, history and changes."""
        return VersionedTable(self.spark, self._owner())

    def _owner(self) -> str:
        owner_root = names.get_owner_root(self.spark, self.name)
        if owner_root is None:
            raise ValueError(
                f"{self.name} is not the name of a versioned table, and is left alone"
            )
        return owner_root

    def _create(self, table: VersionedTable, root: str) -> None:
        # Dropping a namespace deletes its directory, so use a temporary location that is removed right away.
        with TemporaryFolder(self.spark, root) as namespace_dir:
            self.spark.sql(
                f"""CREATE NAMESPACE IF NOT EXISTS {quoted(self.namespace)}
                    COMMENT '{_NAMESPACE_MARKER}' LOCATION {literal(namespace_dir.address)}"""
            )
        empty_dir = Folder(self.spark, f"{root}/{unique_name('empty')}")
        empty_dir.make()
        columns_ddl = ", ".join(
            f"{quoted(f.name)} {f.dataType.simpleString()}" for f in table.schema
        )
        self.spark.sql(
            f"""CREATE TABLE {self.name} ({columns_ddl})
                USING parquet LOCATION {literal(empty_dir.address)} {_ownership_properties(root)}"""
        )


def _ownership_properties(root: str) -> str:
    return f"TBLPROPERTIES ('{names.ROOT_PROPERTY}' = {literal(root)})"
