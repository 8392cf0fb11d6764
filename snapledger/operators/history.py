"""Commit history and tags of a versioned table."""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from snapledger.functions.times import date_tag_expr
from snapledger.sources.small import collect_metadata, create_local_df

Version = str | int | datetime | None
"""A tag name, a snapshot id, a UTC timestamp, or None for the latest version."""

COMMIT_ORDER = ("made_current_at", "snapshot_id")


class UnknownVersion(LookupError):
    """Raised when a tag, snapshot id or timestamp does not resolve to a commit."""


class Commit(NamedTuple):
    snapshot_id: int
    parent_id: int | None
    made_current_at: datetime
    operation: str


def tag_name(name: str | date) -> str:
    """Normalize and validate a tag name. Hyphens are not allowed and become underscores."""
    normalized = str(name).replace("-", "_")
    if not re.fullmatch("[A-Za-z0-9_]+", normalized):
        raise ValueError(
            f"a tag name consists of letters, digits and underscores: {name!r}"
        )
    return normalized


@dataclass
class History:
    """Ordered commits and the snapshot id of each tag. A commit's index is its *ordinal*.

    History grows by one entry per load regardless of table size, so it is kept on the driver.
    """

    commits: list[Commit] = field(default_factory=list)
    tags: dict[str, int] = field(default_factory=dict)

    @classmethod
    def read(cls, commits: DataFrame, tags: DataFrame | None = None) -> History:
        commit_rows = collect_metadata(commits.selectExpr(*Commit._fields), "commits")
        sorted_rows = sorted(
            commit_rows, key=lambda row: [row[name] for name in COMMIT_ORDER]
        )
        tag_rows = [] if tags is None else collect_metadata(tags, "tags")
        return cls(
            [Commit(*row) for row in sorted_rows],
            {row.tag_name: row.snapshot_id for row in tag_rows},
        )

    @property
    def latest(self) -> int:
        """The ordinal of the latest commit, or -1 if there are no commits."""
        return len(self.commits) - 1

    def ordinals(self) -> dict[int, int]:
        return {
            commit.snapshot_id: ordinal for ordinal, commit in enumerate(self.commits)
        }

    def tag_ordinals(self) -> dict[str, int]:
        """Map tag names to ordinals, skipping tags whose commit is unknown."""
        ordinals = self.ordinals()
        return {
            name: ordinals[snapshot_id]
            for name, snapshot_id in self.tags.items()
            if snapshot_id in ordinals
        }

    def resolve(self, version: Version) -> int:
        """Resolve a version to its commit ordinal."""
        if version is None:
            return self.latest
        if isinstance(version, datetime):
            ordinal = (
                bisect_right(self.commits, version, key=lambda c: c.made_current_at) - 1
            )
        elif isinstance(version, str):
            ordinal = self.tag_ordinals().get(version, -1)
        else:
            ordinal = self.ordinals().get(version, -1)
        if ordinal < 0:
            raise UnknownVersion(f"no commit is known for {version!r}")
        return ordinal

    def frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark,
            [(*commit, ordinal) for ordinal, commit in enumerate(self.commits)],
            """snapshot_id BIGINT, parent_id BIGINT, made_current_at TIMESTAMP_NTZ,
               operation STRING, ordinal INT""",
        )

    def tag_frame(self, spark: SparkSession) -> DataFrame:
        return create_local_df(
            spark, list(self.tag_ordinals().items()), "tag_name STRING, ordinal INT"
        )


def list_versions(
    commits: DataFrame, tags: DataFrame, latest_ordinal: int
) -> DataFrame:
    """List commits by their ``ordinal`` column, with their tags and flags for the first and latest."""
    tag_names_df = tags.groupBy("snapshot_id").agg(
        expr("array_join(sort_array(collect_list(tag_name)), ',') AS tag_names")
    )
    flagged_df = commits.selectExpr(
        "*", "ordinal = 0 AS is_first", f"ordinal = {latest_ordinal} AS is_latest"
    )
    return flagged_df.join(tag_names_df, "snapshot_id", "left").orderBy("ordinal")


def request_daily_tags(commits: DataFrame, tags: DataFrame) -> DataFrame:
    """Request a tag for each day's last commit and return all tags. Existing tags are never reassigned.

    ``status`` is created, refused (the requested tag already exists) or untouched.
    """
    requested_df = commits.groupBy(
        expr(f"{date_tag_expr('CAST(made_current_at AS DATE)')} AS tag_name")
    ).agg(expr("max(struct(made_current_at, snapshot_id)).snapshot_id AS requested_id"))
    status_expr = """CASE WHEN snapshot_id IS NULL THEN 'created'
                     WHEN requested_id IS NULL THEN 'untouched' ELSE 'refused' END"""
    return tags.join(requested_df, "tag_name", "full").selectExpr(
        "tag_name",
        "coalesce(snapshot_id, requested_id) AS snapshot_id",
        f"{status_expr} AS status",
    )
