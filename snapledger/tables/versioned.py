"""A versioned table with tags, stored as a row-level change log in Parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime, timedelta
from functools import reduce
from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from snapledger.functions.sql import array_literal, quoted_column_list, quoted
from snapledger.layout import Layout
from snapledger.operators.bloom import split_by_bloom_filter, should_use_bloom_filter
from snapledger.operators.diff import net_counts_to_changes
from snapledger.operators.history import Commit, History, Version, tag_name
from snapledger.operators.rowlog import FEED_COLUMNS, RowLog
from snapledger.operators.skew import join_lookup
from snapledger.sources.files import Folder, unique_name
from snapledger.sources.small import collect_metadata
from snapledger.sources.workspace import read_folders
from snapledger.tables import names
from snapledger.tables.journal import Journal

_LOG_FIELDS = """_change_type STRING, _change_ordinal INT, _commit_snapshot_id BIGINT,
                 _is_update BOOLEAN"""


@dataclass(frozen=True)
class StagedVersion:
    """The written rows of a version that is not committed yet."""

    ordinal: int
    snapshot_id: int
    folder: str | None


@dataclass(frozen=True)
class Bucketing:
    """Hash bucketing on a set of columns, so that key lookups read only the matching buckets."""

    columns: Sequence[str]
    count: int

    @property
    def bucket(self) -> str:
        return f"pmod(xxhash64({quoted_column_list(self.columns)}), {self.count})"


class VersionedTable:
    """A table that stores only the inserts and deletes of each version and is read through a RowLog.

    With ``unique_keys``, the caller guarantees that no version contains duplicate keys, null keys
    or no-op updates. Reads of such a table skip duplicate and hot key handling.
    """

    def __init__(self, spark: SparkSession, root: str):
        """Open the existing table at ``root``."""
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._journal = Journal(spark, self.root)
        if not self._journal.entries:
            raise FileNotFoundError(f"no table at {root}")
        definition, *entries = self._journal.entries
        self.schema = StructType.fromJson(definition["schema"])
        self.layout = Layout(tuple(self.schema.names), tuple(definition["keys"]))
        self.unique_keys: bool = definition["unique_keys"]
        self.bucketing = (
            Bucketing(**definition["bucketing"])
            if definition.get("bucketing")
            else None
        )
        self.history = History()
        self.labels: list[str | None] = []
        self._folders: list[str | None] = []
        self._bases: dict[int, str] = {}
        self._held: dict[int, str] = {}
        self._names: list[str] = []
        self._log_fields = StructType.fromDDL(_LOG_FIELDS)
        for entry in entries:
            self._apply(entry)

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return bool(Journal(spark, root).entries)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        *,
        unique_keys: bool = False,
        adopt: str | None = None,
        bucketing: Bucketing | None = None,
    ) -> VersionedTable:
        """Open the table at ``root``, creating it if it does not exist.

        ``adopt`` is the path of existing Parquet files to register in place as the first version.
        They are not copied and must not be modified afterwards.
        """
        keys = Layout(tuple(schema.names), tuple(keys)).keys
        if adopt and bucketing:
            raise ValueError(
                "adopted files are not in buckets; commit their rows instead"
            )
        journal = Journal(spark, root)
        if not journal.entries:
            definition = {
                "schema": schema.jsonValue(),
                "keys": keys,
                "unique_keys": unique_keys,
            }
            journal.append(definition | {"bucketing": bucketing and asdict(bucketing)})
        table = cls(spark, root)
        if (table.schema.simpleString(), table.layout.keys) != (
            schema.simpleString(),
            keys,
        ):
            raise ValueError(f"the table at {root} has other columns or another key")
        if adopt and not table.history.commits:
            adopted_path = Folder(spark, adopt).address
            initial_commit = table._commit_record(
                StagedVersion(0, 1, adopted_path), "append", None
            )
            table._record(
                {
                    "commits": [initial_commit],
                    "base": [0, adopted_path],
                    "held": adopted_path,
                }
            )
        return table

    def log(self) -> RowLog:
        """Return all committed changes. ``_is_update`` flags the DELETE and INSERT rows of an update."""
        return self._log_of(self._folders)

    def data_folders(self) -> list[str]:
        """Return the folders that contain the committed changes."""
        return [self._locate(folder) for folder in self._folders if folder]

    def read(self, version: Version = None) -> DataFrame:
        """Read the table as of a tag, snapshot id or timestamp. Defaults to the latest version."""
        unchanged_df, log = self._split_at(self.history.resolve(version))
        dfs = [] if log is None else [log.read(version)]
        if unchanged_df is not None:
            dfs.append(
                unchanged_df.filter("_change_type = 'INSERT'").selectExpr(
                    *self.layout.quoted_columns
                )
            )
        return reduce(DataFrame.union, dfs)

    def log_matching(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        condition: str = "true",
        carried: Sequence[str] = (),
    ) -> RowLog:
        """Filter :meth:`replay_log` to the keys in ``lookup_df``, which must have one row per key.

        Only matching rows are shuffled, and bucketed tables are pruned to the buckets of those keys.
        ``condition`` may reference both sides of the join; ``carried`` lists the ``lookup_df`` columns to keep.
        """
        base_folder, delta_folders = self._folders_until(self.history.latest)
        folders = [base_folder, *delta_folders]
        if self.bucketing and set(self.bucketing.columns) <= set(keys):
            # Hashes depend on the data type, so cast the keys to their stored types first.
            cast_exprs = (
                f"try_cast({quoted(key)} AS {self.schema[key].dataType.simpleString()}) AS {quoted(key)}"
                for key in keys
            )
            buckets_df = (
                lookup_df.selectExpr(*cast_exprs)
                .selectExpr(self.bucketing.bucket)
                .distinct()
            )
            bucket_ids = [
                bucket
                for (bucket,) in collect_metadata(
                    buckets_df, "buckets", self.bucketing.count
                )
            ]
            folders = self._bucket_folders(folders, bucket_ids)
        log = self._log_of(folders)
        matched_df = join_lookup(log.feed, lookup_df, keys, "inner").filter(condition)
        layout = replace(self.layout, columns=(*self.layout.columns, *carried))
        return replace(log, feed=matched_df, layout=layout, probed=log.feed)

    def replay_log(self) -> RowLog:
        """Return the minimal log needed to rebuild the current rows: the latest base snapshot and later changes."""
        base_folder, delta_folders = self._folders_until(self.history.latest)
        return self._log_of([base_folder, *delta_folders])

    def changes(self, first: int = 0, last: int | None = None) -> DataFrame:
        """Return the change feed for an inclusive range of ordinals, reading only their files."""
        last = self.history.latest if last is None else last
        feed = self._log_of(self._folders[first : last + 1]).feed
        return feed.filter(f"_change_ordinal BETWEEN {first} AND {last}")

    def stage(
        self, changes: DataFrame, num_versions: int = 1, offset_expr: str = "0"
    ) -> list[StagedVersion]:
        """Write the rows of the next versions in one job, without committing them.

        ``changes`` must have the table's columns and ``_change_type``. The SQL expression
        ``offset_expr`` gives the zero-based index of the new version that each row belongs to.
        """
        first_ordinal = len(self.history.commits)
        used_ids = {*self.history.ordinals(), *self.history.tags.values()}
        snapshot_ids = list(
            islice(
                (
                    candidate
                    for candidate in count(first_ordinal + 1)
                    if candidate not in used_ids
                ),
                num_versions,
            )
        )
        feed = changes.selectExpr(
            *(
                f"CAST({quoted(f.name)} AS {f.dataType.simpleString()})"
                for f in self.schema
            ),
            "_change_type",
            f"{first_ordinal} + {offset_expr} AS _change_ordinal",
            f"get({array_literal(snapshot_ids, 'BIGINT')}, {offset_expr}) AS _commit_snapshot_id",
            "_is_update" if "_is_update" in changes.columns else "false AS _is_update",
        )
        ordinals = range(first_ordinal, first_ordinal + num_versions)
        return list(
            map(
                StagedVersion,
                ordinals,
                snapshot_ids,
                self._write_versions(feed, ordinals),
            )
        )

    def commit(
        self, staged: StagedVersion, operation: str, label: str | None = None
    ) -> int:
        """Commit a staged version atomically and return its snapshot id.

        ``label`` identifies the load, so that a restarted job can skip completed work. Call
        :meth:`refresh_names` after the last commit in a series.
        """
        if staged.ordinal != len(self.history.commits):
            raise ValueError("the table has moved on since this version was staged")
        entry = {"commits": [self._commit_record(staged, operation, label)]}
        if self.unique_keys and staged.ordinal == 0 and staged.folder:
            entry |= {
                "base": [0, staged.folder],
                "held": staged.folder if operation == "append" else None,
            }
        self._record(entry)
        return staged.snapshot_id

    def apply(
        self, changes: DataFrame, operation: str = "overwrite", label: str | None = None
    ) -> int:
        """Stage and commit one version, skipping the write if ``label`` is already committed."""
        if label is not None and label in self.labels:
            snapshot_id = self.history.commits[self.labels.index(label)].snapshot_id
        else:
            snapshot_id = self.commit(*self.stage(changes), operation, label)
        self.refresh_names()
        return snapshot_id

    def add_columns(self, fields: Sequence[StructField]) -> None:
        """Append columns to the schema without rewriting any files. They are null in existing rows."""
        column_names = [
            name.lower()
            for name in (*self.layout.columns, *(field.name for field in fields))
        ]
        if len(set(column_names)) < len(column_names) or self._names:
            raise ValueError(
                "columns need new names, and cannot be added once the table is published"
            )
        self._record({"columns": StructType(list(fields)).jsonValue()})

    def add_name(self, name: str) -> None:
        """Track a catalog name owned by this table so that it stays in sync with the latest version."""
        if name not in self._names:
            self._record({"name": name})
        self.refresh_names()

    def refresh_names(self) -> None:
        """Point the table's catalog names at the latest version, materializing it if needed."""
        for name in self._names:
            if (
                names.get_owner_root(self.spark, name)
                == Folder(self.spark, self.root).address
            ):
                names.set_location(
                    self.spark, name, Folder(self.spark, self.compact()).address
                )

    def create_tags(self, versions_by_tag: Mapping[str | date, Version]) -> None:
        """Tag versions atomically. Tags are immutable, so existing names are rejected."""
        tags = {
            tag_name(name): self.history.resolve(version)
            for name, version in versions_by_tag.items()
        }
        if existing_tags := sorted(tags.keys() & self.history.tags.keys()):
            raise ValueError(f"tags exist already: {', '.join(existing_tags)}")
        if len(tags) < len(versions_by_tag) or -1 in tags.values():
            raise ValueError("tags need distinct names and a committed version")
        if tags:
            commits = self.history.commits
            self._record(
                {
                    "tags": {
                        name: commits[ordinal].snapshot_id
                        for name, ordinal in tags.items()
                    }
                }
            )

    def tag_by_position(self, tags: Sequence[str | date], first: int = 0) -> None:
        """Assign one tag to each version in order, starting at ordinal ``first``."""
        commits = self.history.commits[first:]
        if len(commits) != len(tags):
            raise ValueError(
                f"cannot tag {len(commits)} versions with {len(tags)} names"
            )
        self.create_tags(
            {name: commit.snapshot_id for name, commit in zip(tags, commits)}
        )

    def compact(self) -> str:
        """Write a base snapshot for later reads to start from, and return the folder of only the current rows.

        History is preserved. Deletes with no matching insert yet are kept in a separate partition.
        """
        latest = self.history.latest
        if latest not in self._held:
            folder = f"data/{unique_name('base')}"
            if self.history.commits:
                unchanged_df, log = self._split_at(latest)
                dfs = (
                    []
                    if log is None
                    else [net_counts_to_changes(log.balances(), spread=bool(log.hot))]
                )
                if unchanged_df is not None:
                    dfs.append(
                        unchanged_df.selectExpr(
                            *self.layout.quoted_columns, "_change_type"
                        )
                    )
                self._write(
                    reduce(DataFrame.union, dfs), folder, "_change_type", "_type"
                )
            inserts_folder = f"{folder}/_type=INSERT"
            Folder(self.spark, self.root).make(inserts_folder)
            self._record({"base": [latest, folder], "held": inserts_folder})
        return self._locate(self._held[latest])

    def compact_if_due(self, every: int = 50) -> None:
        """Compact once at least ``every`` versions have been committed since the last base snapshot."""
        if self.history.latest - max(self._bases, default=-1) >= every:
            self.compact()

    def copy_history(
        self, source: RowLog, retained_ordinals: Sequence[int] | None = None
    ) -> None:
        """Copy the commits and tags of another log into this empty table, in one journal entry.

        If ``retained_ordinals`` is given, the other commits are squashed into those. Otherwise every
        committed log row is copied unchanged.
        """
        if self.history.commits:
            raise ValueError("only an empty table can take over a history")
        retained_commits, feed = source.history.commits, source.feed
        if retained_ordinals is not None:
            retained_commits, feed = [
                retained_commits[ordinal] for ordinal in sorted(set(retained_ordinals))
            ], source.folded(retained_ordinals)
        folders = self._write_versions(
            feed.hint("rebalance", "_change_ordinal"), range(len(retained_commits))
        )
        parent_ids = [None, *(commit.snapshot_id for commit in retained_commits)]
        commit_records = [
            _to_commit_record(commit._replace(parent_id=parent_id), folder, None)
            for commit, parent_id, folder in zip(retained_commits, parent_ids, folders)
        ]
        self._record({"commits": commit_records, "tags": source.history.tags})
        self.refresh_names()

    def roll_back(self, version: Version) -> int:
        """Restore a version with a new commit. Intermediate versions remain readable.

        The staged changes are validated first and committed only if they reproduce the target version.
        """
        log = self.log()
        (staged,) = self.stage(log.changes_to_restore(version))
        candidate_log = self._log_of([*self._folders, staged.folder])
        candidate_log.history.commits.append(
            Commit(staged.snapshot_id, None, datetime.max, "overwrite")
        )
        if not candidate_log.net_difference(version, None).isEmpty():
            raise RuntimeError(
                f"the rollback would not restore {version!r} and was not committed"
            )
        self.commit(staged, "overwrite")
        self.refresh_names()
        return staged.snapshot_id

    def _split_at(self, ordinal: int) -> tuple[DataFrame | None, RowLog | None]:
        """Split a version into base snapshot rows unaffected by later changes and a log of the rest.

        When there are few changes since the base snapshot, most of its rows avoid a shuffle.
        """
        base_folder, delta_folders = self._folders_until(ordinal)
        full_log = self._log_of([base_folder, *delta_folders])
        if not delta_folders:
            return full_log.feed, None
        if not base_folder or not should_use_bloom_filter(
            self._read([base_folder]), self._read(delta_folders)
        ):
            return None, full_log
        delta_df = self._log_of(delta_folders).feed
        candidates_df, unchanged_df = split_by_bloom_filter(
            self._log_of([base_folder]).feed, delta_df, self.layout.keys
        )
        return unchanged_df, replace(
            full_log, feed=candidates_df.unionByName(delta_df), probed=full_log.feed
        )

    def _write_versions(
        self, feed: DataFrame, ordinals: Sequence[int]
    ) -> list[str | None]:
        """Write one partition per version in a single job and return the folders (None for empty versions)."""
        folder = f"data/{unique_name('write')}"
        root_folder = Folder(self.spark, self.root)
        self._write(feed, folder, "_change_ordinal", "_version")
        folders = (f"{folder}/_version={ordinal}" for ordinal in ordinals)
        return [name if root_folder.exists(name) else None for name in folders]

    def _write(
        self, rows: DataFrame, folder: str, column: str, partition_column: str
    ) -> None:
        rows = rows.selectExpr("*", f"{column} AS {partition_column}")
        partition_columns = [partition_column]
        if self.bucketing:
            rows = rows.selectExpr("*", f"{self.bucketing.bucket} AS _bucket").hint(
                "rebalance", "_bucket"
            )
            partition_columns.append("_bucket")
        rows.write.partitionBy(*partition_columns).parquet(f"{self.root}/{folder}")

    def _bucket_folders(
        self, folders: Sequence[str | None], bucket_ids: Sequence[int]
    ) -> list[str]:
        """Prune version and base snapshot folders to the given buckets, using as few paths as possible."""
        bucket_names = {f"_bucket={bucket}" for bucket in bucket_ids}
        paths = []
        for folder in filter(None, folders):
            children = Folder(self.spark, self._locate(folder)).names()
            if bucket_names.issuperset(children):
                paths.append(folder)
            else:
                paths += [
                    f"{folder}/{name}" for name in children if name in bucket_names
                ]
                paths += self._bucket_folders(
                    [f"{folder}/{n}" for n in children if n.startswith("_type=")],
                    bucket_ids,
                )
        return paths

    def _folders_until(self, ordinal: int) -> tuple[str | None, list[str]]:
        base_ordinal = max(
            (base for base in self._bases if base <= ordinal), default=-1
        )
        return self._bases.get(base_ordinal), list(
            filter(None, self._folders[base_ordinal + 1 : ordinal + 1])
        )

    def _locate(self, folder: str) -> str:
        """Resolve a folder's full path. Managed folders are relative to the root; adopted ones are absolute."""
        return f"{self.root}/{folder}" if folder.startswith("data/") else folder

    def _read(self, folders: Sequence[str | None]) -> DataFrame:
        paths = [self._locate(folder) for folder in dict.fromkeys(folders) if folder]
        return read_folders(
            self.spark, paths, StructType([*self.schema, *self._log_fields])
        )

    def _log_of(self, folders: Sequence[str | None]) -> RowLog:
        # Adopted files and base snapshots lack some log columns, so their rows default to the first commit.
        first_id = self.history.commits[0].snapshot_id if self.history.commits else 0
        defaults = zip(
            (*FEED_COLUMNS, "_is_update"), ("'INSERT'", "0", f"{first_id}L", "false")
        )
        feed = self._read(folders).selectExpr(
            *self.layout.quoted_columns,
            *(f"coalesce({name}, {default}) AS {name}" for name, default in defaults),
        )
        history = History(list(self.history.commits), dict(self.history.tags))
        return RowLog(
            feed,
            self.layout,
            history,
            self.unique_keys,
            carry_overs=not self.unique_keys,
        )

    def _commit_record(
        self, staged: StagedVersion, operation: str, label: str | None
    ) -> dict:
        commit = Commit(
            staged.snapshot_id, None, datetime.now(UTC).replace(tzinfo=None), operation
        )
        if self.history.commits:
            parent = self.history.commits[-1]
            timestamp = max(
                commit.made_current_at,
                parent.made_current_at + timedelta(microseconds=1),
            )
            commit = commit._replace(
                parent_id=parent.snapshot_id, made_current_at=timestamp
            )
        return _to_commit_record(commit, staged.folder, label)

    def _record(self, entry: dict) -> None:
        self._journal.append(entry)
        self._apply(entry)

    def _apply(self, entry: dict) -> None:
        for record in entry.get("commits", ()):
            timestamp = datetime.fromisoformat(record["made_current_at"])
            self.history.commits.append(
                Commit(
                    record["snapshot_id"],
                    record["parent_id"],
                    timestamp,
                    record["operation"],
                )
            )
            self._folders.append(record["folder"])
            self.labels.append(record["label"])
        self.history.tags.update(entry.get("tags", {}))
        if "base" in entry:
            ordinal, folder = entry["base"]
            self._bases[ordinal] = folder
            if entry.get("held"):
                self._held[ordinal] = entry["held"]
        if "columns" in entry:
            self.schema = StructType(
                [*self.schema, *StructType.fromJson(entry["columns"])]
            )
            self.layout = replace(self.layout, columns=tuple(self.schema.names))
        if "name" in entry:
            self._names.append(entry["name"])


def _to_commit_record(commit: Commit, folder: str | None, label: str | None) -> dict:
    timestamp = commit.made_current_at.isoformat()
    return commit._asdict() | {
        "made_current_at": timestamp,
        "folder": folder,
        "label": label,
    }
