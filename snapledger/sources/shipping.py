"""Distribute this library to the executors for the few steps that run Python there."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from snapledger import settings
from snapledger.sources.files import Folder, unique_name

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip and distribute the library via shared storage once per context, unless it was loaded from an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = Folder(spark, settings.get_shared_dir(spark))
    archive_name = f"{unique_name(package_dir.name)}.zip"
    folder.publish_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.address}/{archive_name}")
    _contexts_with_library.add(spark.sparkContext)
