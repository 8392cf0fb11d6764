"""Discover dated deliveries in a folder that may also contain unrelated files.

A delivery is a file such as ``2024_03_01.csv``, or a folder named after the date. Dates are
parsed only from paths below the root folder, never from the root folder's own name.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from datetime import date
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.functions.sql import literal
from snapledger.sources.files import FILE_LISTING_SCHEMA, Folder, is_visible

_DATE_PATTERN = "([0-9]{4}[_-][0-9]{2}[_-][0-9]{2})"
_SCHEME_AND_HOST = "^[^/]*(?://[^/]*)?"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Deliveries:
    """Delivered files and folders by date, plus the ``ignored`` ones, as paths relative to ``address``.

    A dated folder is a single entry regardless of its file count. Spark lists its files at read time.
    """

    spark: SparkSession
    address: str
    pattern: str
    entries: dict[date, list[str]] = field(default_factory=dict)
    ignored: list[str] = field(default_factory=list)

    @classmethod
    def find(cls, spark: SparkSession, folder: str, pattern: str = "*") -> Deliveries:
        """Scan a folder, ignoring entries with no valid date or no file matching ``pattern``."""
        if not Folder(spark, folder).exists():
            raise FileNotFoundError(f"no folder at {folder}")
        deliveries = cls(spark, Folder(spark, folder).address.rstrip("/"), pattern)
        deliveries._search("")
        if deliveries.ignored:
            log.warning("ignored in %s: %s", folder, ", ".join(deliveries.ignored))
        return deliveries

    @property
    def dates(self) -> list[date]:
        """Delivery dates in ascending order, including those whose files have no rows."""
        return sorted(self.entries)

    def only(self, dates: Iterable[date]) -> Deliveries:
        """Return the deliveries for the given dates. Dates with no delivery are logged and skipped."""
        requested_dates = set(dates)
        for day in sorted(requested_dates - self.entries.keys()):
            log.warning("no files of %s in %s", day, self.address)
        return replace(
            self,
            entries={
                day: self.entries[day] for day in requested_dates & self.entries.keys()
            },
        )

    def read(
        self, file_format: str, schema: StructType | str, **options: object
    ) -> DataFrame:
        """Read all deliveries into ``file_date``, ``file_path`` and the schema's columns."""
        paths = [
            f"{self.address}/{entry}"
            for day in self.dates
            for entry in self.entries[day]
        ]
        reader_options = {
            name: value for name, value in options.items() if value is not None
        }
        reader = (
            self.spark.read.format(file_format).schema(schema).options(**reader_options)
        )
        df = reader.load(
            [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths],
            recursiveFileLookup=True,
            pathGlobFilter=self.pattern,
        )
        root_depth = re.sub(_SCHEME_AND_HOST, "", self.address).count("/")
        date_regex = literal(
            f"{_SCHEME_AND_HOST}(?:/[^/]+){{{root_depth}}}/.*?{_DATE_PATTERN}"
        )
        date_expr = f"CAST(replace(regexp_extract(_metadata.file_path, {date_regex}), '_', '-') AS DATE)"
        return df.selectExpr(
            f"{date_expr} AS file_date", "_metadata.file_path AS file_path", "*"
        )

    def files(self) -> DataFrame:
        """List the ``file_date`` and ``file_path`` of each non-empty file without opening it."""
        return self.read("binaryFile", FILE_LISTING_SCHEMA).select(
            "file_date", "file_path"
        )

    def _search(self, prefix: str) -> None:
        for name, is_folder in (
            Folder(self.spark, f"{self.address}/{prefix}").entries().items()
        ):
            entry = prefix + name
            date_match = re.search(_DATE_PATTERN, name)
            if not is_visible(name):
                continue
            if is_folder and not date_match:
                self._search(f"{entry}/")
            elif (
                day := date_match and _try_parse_date(date_match[1])
            ) and self._matches(entry, name, is_folder):
                self.entries.setdefault(day, []).append(entry)
            else:
                self.ignored.append(entry)

    def _matches(self, entry: str, name: str, is_folder: bool) -> bool:
        if is_folder:
            return Folder(self.spark, f"{self.address}/{entry}").holds_file(
                self.pattern
            )
        return fnmatchcase(name, self.pattern)


def _try_parse_date(text: str) -> date | None:
    try:
        return date.fromisoformat(text.replace("_", "-"))
    except ValueError:
        return None
