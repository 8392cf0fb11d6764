"""A table's commit log."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from snapledger.sources.files import Folder

_ENTRIES_PER_PAGE = 100


class Journal:
    """An append-only log of numbered JSON files, each published by an atomic rename.

    Data is always written to a new directory and becomes visible only once an entry references it,
    so an interrupted job never exposes partial writes and no file is ever overwritten.
    A table supports one writer at a time; a stale writer fails with FileExistsError.
    Every 100 entries are also copied into one page file, so opening a table reads few files.
    """

    def __init__(self, spark: SparkSession, table_root: str):
        self._folder = Folder(spark, f"{table_root}/journal")
        self.entries: list[dict] = []
        while self._folder.exists(page_path := f"pages/{len(self.entries):010d}.json"):
            self.entries += json.loads(self._folder.read_text(page_path))
        self._paged = len(self.entries)
        while self._folder.exists(entry_path := f"{len(self.entries):010d}.json"):
            self.entries.append(json.loads(self._folder.read_text(entry_path)))

    def append(self, entry: dict) -> None:
        self._folder.publish_text(f"{len(self.entries):010d}.json", json.dumps(entry))
        self.entries.append(entry)
        while (
            len(page := self.entries[self._paged : self._paged + _ENTRIES_PER_PAGE])
            == _ENTRIES_PER_PAGE
        ):
            self._folder.make("pages")
            self._folder.publish_text(
                f"pages/{self._paged:010d}.json", json.dumps(page)
            )
            self._paged += _ENTRIES_PER_PAGE
