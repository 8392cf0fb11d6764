"""Skew-aware joins, group aggregates and row replication.

Adaptive query execution does not split skewed partitions in full outer joins, windows, or joins
against an aggregate on the same key, all of which this library uses heavily. Hot keys are therefore
detected up front and handled separately. Detection affects only the plan, never the results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from snapledger import settings
from snapledger.functions.sql import (
    all_of,
    exprs_to_columns,
    quoted_column_list,
    quoted,
)

MAX_HOT_KEYS = 1000

_SAMPLE_HITS = 20
"""The expected number of sampled rows for a key exactly at the hot key threshold."""
_BYTES_PER_VALUE = 16
_MAX_SALTS = 4096
_COPIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class HotKeys:
    """The hashes of a table's most frequent keys. Falsy if there are no hot keys."""

    keys: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    @classmethod
    def find(
        cls, rows: DataFrame, keys: Sequence[str], *, multiplied: bool = False
    ) -> HotKeys:
        """Detect hot keys by sampling the key columns. Null is treated like any other key.

        A key is hot if it reaches the configured row threshold and has either two tasks' worth of
        rows or 10% of all rows. If a join will fan out its rows, the threshold alone applies.
        Sampling is skipped for inputs estimated to be no larger than a single hot key.
        """
        threshold = settings.get_hot_key_threshold(rows.sparkSession)
        if (
            estimate_size_bytes(rows)
            <= threshold * len(rows.columns) * _BYTES_PER_VALUE
        ):
            return cls(tuple(keys))
        top_keys_df = (
            rows.selectExpr(f"{cls.hash_of(keys)} AS key_hash")
            .sample(min(1.0, _SAMPLE_HITS / threshold), seed=1)
            .rollup("key_hash")
            .count()
            .filter(f"count >= {min(_SAMPLE_HITS, threshold)}")
            .orderBy(F.expr("-count"))
            .limit(MAX_HOT_KEYS + 1)
        )
        counts = dict(top_keys_df.collect())
        total = counts.pop(None, 0)
        min_count = (
            0
            if multiplied
            else total * min(0.1, 2 / get_shuffle_partitions(rows.sparkSession))
        )
        return cls(
            tuple(keys),
            tuple(key_hash for key_hash, count in counts.items() if count >= min_count),
        )

    @classmethod
    def find_pairs(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> tuple[HotKeys, HotKeys]:
        """Sample both join sides for keys with too many row *pairs*, and return each side's keys to salt.

        By default this means a million pairs, such as a thousand rows on each side, or the
        configured row threshold on one side alone. A side is salted unless the other is far larger.
        """
        threshold = settings.get_hot_key_threshold(left.sparkSession)
        sides = (
            df.selectExpr(f"{cls.hash_of(keys)} AS key_hash", f"{is_left} AS is_left")
            for df, is_left in ((left, True), (right, False))
        )
        top_keys = (
            DataFrame.union(*sides)
            .sample(min(1.0, _SAMPLE_HITS**2 / threshold), seed=1)
            .groupBy("key_hash")
            .agg(
                *exprs_to_columns(
                    "count_if(is_left) + 1 AS lefts",
                    "count_if(NOT is_left) + 1 AS rights",
                )
            )
            .filter(f"1D * lefts * rights >= {min(_SAMPLE_HITS**2, threshold)}")
            .orderBy(F.expr("-1D * lefts * rights"))
            .limit(MAX_HOT_KEYS)
            .collect()
        )

        def get_keys_to_salt(side: str, other: str) -> HotKeys:
            selected = (
                row
                for row in top_keys
                if len(top_keys) == MAX_HOT_KEYS or row[side] ** 2 >= row[other]
            )
            return cls(tuple(keys), tuple(row.key_hash for row in selected))

        return get_keys_to_salt("lefts", "rights"), get_keys_to_salt("rights", "lefts")

    @classmethod
    def among(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Collect the keys of ``rows``, which are already known to be hot from an exact count."""
        hashes_df = rows.selectExpr(cls.hash_of(keys)).distinct().limit(MAX_HOT_KEYS)
        return cls(tuple(keys), tuple(key_hash for (key_hash,) in hashes_df.collect()))

    def __or__(self, other: HotKeys) -> HotKeys:
        return HotKeys(self.keys, tuple(dict.fromkeys(self.hashes + other.hashes)))

    @staticmethod
    def hash_of(keys: Sequence[str]) -> str:
        return f"xxhash64({quoted_column_list(keys)})"

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def overflows(self) -> bool:
        """Whether there may be hot keys beyond those listed."""
        return len(self.hashes) >= MAX_HOT_KEYS

    @property
    def condition(self) -> str:
        hashes = ", ".join(f"{value}L" for value in self.hashes)
        return f"({self.hash_of(self.keys)} IN ({hashes}))" if self else "false"

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those safe to shuffle by key and those that may be skewed."""
        is_hot = "true" if self.overflows else self.condition
        return rows.filter(f"NOT {is_hot}"), rows.filter(is_hot)

    def cluster(self, rows: DataFrame) -> DataFrame:
        """Repartition by key so finer downstream groupings share one shuffle, unless any key is hot."""
        return rows if self else rows.repartition(*map(quoted, self.keys))


def estimate_size_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def will_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto broadcast join threshold."""
    session = rows.sparkSession._jsparkSession
    return (
        estimate_size_bytes(rows)
        <= session.sessionState().conf().autoBroadcastJoinThreshold()
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` with a ``lookup`` that has at most one row per key.

    A small lookup is broadcast by Spark. Otherwise non-skewed keys use a shuffle join, while
    hot keys use a broadcast join against only their own lookup rows, of which there are fewer
    than ``MAX_HOT_KEYS``. With more hot keys than that, all rows are salted, and each lookup
    row is replicated to the salts in use for its key.

    ``how`` is inner, left, left_semi or left_anti. Pass ``hot`` if the hot keys are already known.
    """
    aliases = {key: f"_lookup_key_{index}" for index, key in enumerate(keys)}
    equality_op = "<=>" if null_safe else "="
    condition = F.expr(
        all_of(f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items())
    )

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
            *aliases.values()
        )

    if will_broadcast(lookup):
        return join(rows, lookup)
    hot = HotKeys.find(rows, keys) if hot is None else hot
    if not hot:
        return join(rows, lookup)
    if hot.overflows:
        salted_df = rows.selectExpr(
            "*",
            f"pmod(hash({quoted_column_list(rows.columns)}), {_get_salt_count(rows)}) AS _salt",
        )
        key_salts_df = salted_df.selectExpr(
            *map(quoted, keys), "_salt AS _lookup_salt"
        ).distinct()
        replicated_df = key_salts_df.join(
            lookup.withColumnsRenamed(aliases), condition
        ).drop(*keys)
        joined_df = salted_df.join(
            replicated_df, condition & F.expr("_salt = _lookup_salt"), how
        )
        return joined_df.drop("_salt", "_lookup_salt", *aliases.values())
    # Hashes depend on the data type, so cast the lookup keys to match the other side before hashing.
    key_casts = {
        key: col(quoted(key)).try_cast(rows.schema[key].dataType) for key in keys
    }
    hot_lookup_df = broadcast(lookup.withColumns(key_casts).filter(hot.condition))
    return join(rows.filter(f"NOT {hot.condition}"), lookup).unionByName(
        join(rows.filter(hot.condition), hot_lookup_df)
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot_left: HotKeys | None = None,
    hot_right: HotKeys | None = None,
) -> DataFrame:
    """Run a salted many-to-many inner or left join. Each input must have distinct rows.

    Each side's hot key rows are spread across tasks by a hash of their content, which is
    deterministic across task retries. The other side's rows are replicated to every salt.
    """
    hot_left = (
        HotKeys.find(left, keys, multiplied=True) if hot_left is None else hot_left
    )
    hot_right = (
        HotKeys.find(right, keys, multiplied=True) if hot_right is None else hot_right
    )
    if not hot_left and not hot_right:
        return left.join(right, list(keys), how)
    num_salts = _get_salt_count(left)

    def fanout_expr(side: HotKeys, other: HotKeys) -> str:
        return f"IF({side.condition}, IF({other.condition}, {isqrt(num_salts)}, {num_salts}), 1)"

    fanouts = {
        "_left_salt": fanout_expr(hot_left, hot_right),
        "_right_salt": fanout_expr(hot_right, hot_left),
    }
    sides = left, right
    if (hot := hot_left | hot_right).overflows:
        fanouts = {"_left_salt": "_left_fanout", "_right_salt": "_right_fanout"}
        fanouts_df = _compute_salt_fanouts(left, right, keys, num_salts)
        sides = [
            join_lookup(df, fanouts_df, keys, "inner", null_safe=True, hot=hot)
            for df in sides
        ]

    def add_salts(rows: DataFrame, hashed_salt: str, replicated_salt: str) -> DataFrame:
        return rows.selectExpr(
            "*",
            f"pmod(xxhash64({quoted_column_list(rows.columns)}), {fanouts[hashed_salt]}) AS {hashed_salt}",
            f"explode(sequence(0L, {fanouts[replicated_salt]} - 1)) AS {replicated_salt}",
        ).drop("_left_fanout", "_right_fanout")

    def join(join_type: str) -> DataFrame:
        left_df = add_salts(sides[0], *fanouts)
        right_df = add_salts(sides[1], *reversed(fanouts))
        return left_df.join(right_df, [*keys, *fanouts], join_type).drop(*fanouts)

    if how == "inner" or not (hot_right or hot.overflows):
        return join(how)
    # A replicated left row can match for one salt but not another, so find unmatched rows separately.
    right_keys_df = right.select(*map(quoted, keys)).distinct()
    unmatched_df = join_lookup(left, right_keys_df, keys, "left_anti", hot=hot_left)
    return join("inner").unionByName(unmatched_df, allowMissingColumns=True)


def join_skewed(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    *,
    probed: DataFrame | None = None,
) -> DataFrame:
    """Inner join distinct, possibly skewed ``rows`` with a table unsuitable for :func:`join_lookup`.

    ``other`` may have several rows per key, or rows of any size, because its hot key rows are replicated
    to each salt rather than broadcast. ``probed`` is a cheaper input to sample, with the same keys as ``rows``.
    """
    if will_broadcast(other):
        return rows.join(other, list(keys))
    hot = HotKeys.find(rows if probed is None else probed, keys)
    return join_salted(rows, other, keys, hot_left=hot, hot_right=HotKeys(tuple(keys)))


def _compute_salt_fanouts(
    left: DataFrame, right: DataFrame, keys: Sequence[str], num_salts: int
) -> DataFrame:
    """Compute each side's salt count per key. Used when there are too many hot keys to list."""
    key_cols = [quoted(key) for key in keys]
    rows_per_salt = max(
        settings.get_hot_key_threshold(left.sparkSession) // _SAMPLE_HITS, 1
    )

    def fanout_expr(side: str, other: str) -> str:
        salt_share = (
            f"sqrt({num_salts} * count_if({side}) / greatest(count_if({other}), 1))"
        )
        return f"greatest(least(ceil(count_if({side}) / {rows_per_salt}), ceil({salt_share}), {num_salts}), 1)"

    combined_df = left.selectExpr(*key_cols, "true AS _is_left").union(
        right.selectExpr(*key_cols, "false")
    )
    return combined_df.groupBy(*key_cols).agg(
        F.expr(f"{fanout_expr('_is_left', 'NOT _is_left')} AS _left_fanout"),
        F.expr(f"{fanout_expr('NOT _is_left', '_is_left')} AS _right_fanout"),
    )


def _get_salt_count(rows: DataFrame) -> int:
    return min(get_shuffle_partitions(rows.sparkSession) * 4, _MAX_SALTS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    rows: DataFrame, group: Sequence[str], totals: dict[str, str], hot: HotKeys
) -> DataFrame:
    """Add group aggregates to each row. ``hot`` may cover all or some of the group columns.

    Non-skewed groups use a window. Hot groups are aggregated and joined back.
    """
    over_clause = f"OVER (PARTITION BY {quoted_column_list(group)})"
    window_exprs = [f"{expr} {over_clause} AS {name}" for name, expr in totals.items()]
    if not hot:
        return rows.selectExpr("*", *window_exprs)
    cold_df, hot_df = hot.split(rows)
    aggregates = exprs_to_columns(
        *(f"{expr} AS {name}" for name, expr in totals.items())
    )
    hot_totals_df = hot_df.groupBy(*map(quoted, group)).agg(*aggregates)
    return cold_df.selectExpr("*", *window_exprs).unionByName(
        join_lookup(hot_df, hot_totals_df, group, null_safe=True)
    )


def repeat_rows(rows: DataFrame, count_col: str, *, spread: bool) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Rows are replicated in chunks, so memory does not grow with the count. With ``spread``,
    the chunks for large counts are first repartitioned across all tasks.
    """
    chunk_size = _COPIES_PER_CHUNK
    chunk_expr = f"explode(sequence(0L, ({count_col} - 1) DIV {chunk_size})) AS _chunk"
    if spread:
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        single_chunk_df = rows.filter(
            f"{count_col} BETWEEN 1 AND {chunk_size}"
        ).selectExpr("*", "0L AS _chunk")
        multi_chunk_df = rows.filter(f"{count_col} > {chunk_size}").selectExpr(
            "*", chunk_expr
        )
        chunks_df = single_chunk_df.unionByName(
            multi_chunk_df.repartition(num_partitions, "_chunk", count_col)
        )
    else:
        chunks_df = rows.filter(f"{count_col} > 0").selectExpr("*", chunk_expr)
    size_expr = f"CAST(least({count_col} - _chunk * {chunk_size}, {chunk_size}) AS INT)"
    repeated_df = chunks_df.selectExpr(
        "*", f"explode(array_repeat(true, {size_expr})) AS _copy"
    )
    return repeated_df.drop(count_col, "_chunk", "_copy")
