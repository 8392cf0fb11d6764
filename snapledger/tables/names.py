"""Helpers for Spark catalog tables that expose the current rows of a versioned table."""

from __future__ import annotations

from pyspark.sql import SparkSession

from snapledger.functions.sql import literal

ROOT_PROPERTY = "snapledger.root"


def get_owner_root(spark: SparkSession, table_name: str) -> str | None:
    """Return the underlying versioned table's root, or None if the table is missing or not owned by snapledger."""
    if not spark.catalog.tableExists(table_name):
        return None
    return dict(spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()).get(
        ROOT_PROPERTY
    )


def set_location(spark: SparkSession, table_name: str, location: str) -> None:
    """Atomically point a catalog table at a new location."""
    spark.sql(f"ALTER TABLE {table_name} SET LOCATION {literal(location)}")
