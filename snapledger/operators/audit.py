"""Audit and data protection queries over a row log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.sql import exprs_to_columns, literal, quoted
from snapledger.layout import Layout
from snapledger.operators.history import History
from snapledger.operators.rowlog import RowLog
from snapledger.operators.skew import HotKeys, join_lookup, join_salted
from snapledger.sources.small import create_local_df
from snapledger.sources.workspace import Workspace


def with_commit_as_of(requests_df: DataFrame, history: History) -> DataFrame:
    """Add the ``ordinal`` and ``snapshot_id`` of the commit current at ``as_of``, or the latest commit if null.

    The as-of join is implemented as an equi-join on the day, against the commits current during that day.
    """
    commit_times = [commit.made_current_at for commit in history.commits]
    intervals_df = create_local_df(
        requests_df.sparkSession,
        [
            (ordinal, commit.snapshot_id, commit.made_current_at, valid_to)
            for ordinal, (commit, valid_to) in enumerate(
                zip(history.commits, commit_times[1:] + commit_times[-1:])
            )
        ],
        "ordinal INT, snapshot_id BIGINT, since TIMESTAMP_NTZ, until TIMESTAMP_NTZ",
    )

    def epoch_day_expr(timestamp: str) -> str:
        return f"unix_date(CAST({timestamp} AS DATE))"

    commits_by_day_df = (
        intervals_df.selectExpr(
            "*",
            f"explode(sequence({epoch_day_expr('since')}, {epoch_day_expr('until')})) AS _day",
        )
        .groupBy("_day")
        .agg(expr("collect_list(struct(ordinal, snapshot_id, since)) AS _commits"))
    )
    clamped_as_of = f"least(as_of, {literal(max(commit_times, default=None))})"
    dated_df = requests_df.selectExpr(
        "*", f"{clamped_as_of} AS _moment", f"{epoch_day_expr(clamped_as_of)} AS _day"
    )
    return (
        join_lookup(dated_df, commits_by_day_df, ["_day"])
        .selectExpr(
            "*", "array_max(filter(_commits, c -> c.since <= _moment)) AS _current"
        )
        .selectExpr(
            *map(quoted, requests_df.columns),
            "_current.ordinal",
            "_current.snapshot_id",
        )
    )


def lookup_as_of(
    log: RowLog, requests_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the distinct rows for each point-in-time request (``request_id``, key columns, ``as_of``).

    Requests for the same key and commit are deduplicated into one lookup. Only log rows for the
    requested keys are replayed, to find the commit intervals during which each row existed.
    """
    layout, keys = log.layout, log.layout.quoted_keys
    projected_df = requests_df.select("request_id", *keys, "as_of")
    resolved_df = with_commit_as_of(projected_df, log.history).drop("as_of")
    lookups_df = resolved_df.select(*keys, "ordinal").distinct()

    entries_df = join_lookup(
        log.feed,
        projected_df.select(*keys).distinct(),
        layout.keys,
        "left_semi",
        hot=log.hot,
    )
    intervals_df = (
        log.holdings(range(len(log.history.commits)), entries_df)
        .filter("_held > 0")
        .selectExpr(*layout.pack("image"), "_stop", "_next_stop")
    )
    matches_df = (
        join_salted(
            intervals_df,
            lookups_df,
            layout.keys,
            hot_left=log.hot,
            hot_right=HotKeys(layout.keys),
        )
        .filter("ordinal >= _stop AND ordinal < _next_stop")
        .select(*keys, "ordinal", "image")
    )
    results_df = join_salted(
        resolved_df.distinct(),
        workspace.write(matches_df, "answers"),
        [*layout.keys, "ordinal"],
        "left",
        hot_left=HotKeys.find(projected_df, layout.keys, multiplied=True),
    )
    return results_df.selectExpr(
        "request_id",
        "snapshot_id",
        "image IS NOT NULL AS found",
        *layout.unpack("image"),
    )


def get_row_provenance(log: RowLog) -> DataFrame:
    """Return each distinct current row with its ``copies`` and the commit since which it has existed.

    Rewriting a row does not reset that commit; reinserting it after a delete does.
    """
    num_commits = len(log.history.commits)
    insert_ordinal = f"""max(IF(_held_before = 0, _stop, NULL))
                    OVER ({log.along_row("_stop")} ROWS UNBOUNDED PRECEDING)"""
    current_df = (
        log.holdings(range(num_commits))
        .selectExpr("*", f"{insert_ordinal} AS ordinal")
        .filter(f"_next_stop = {num_commits} AND _held > 0")
    )
    return join_lookup(
        current_df, log.history.frame(log.spark), ["ordinal"], "inner"
    ).selectExpr(
        *log.columns,
        "_held AS copies",
        "snapshot_id",
        "ordinal",
        "made_current_at AS held_since",
    )


def check_integrity(raw_df: DataFrame, log: RowLog) -> DataFrame:
    """Report each write's commit status, log row count, and number of DELETEs with no matching earlier row."""
    prior_copies = f"""sum(_added - _removed) OVER ({log.along_row("_change_ordinal")}
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    unmatched_df = log.moves().selectExpr(
        "_commit_snapshot_id AS snapshot_id",
        f"greatest(_removed - greatest({prior_copies}, 0), 0) AS _unmatched",
    )
    commits_df = log.history.frame(log.spark).selectExpr(
        "snapshot_id", "0L AS _unmatched"
    )
    return (
        raw_df.selectExpr("snapshot_id", "CAST(NULL AS BIGINT) AS _unmatched")
        .unionByName(commits_df)
        .unionByName(unmatched_df)
        .groupBy("snapshot_id")
        .agg(
            *exprs_to_columns(
                "count(_unmatched) > 0 AS committed",
                "count_if(_unmatched IS NULL) AS log_rows",
                "sum(_unmatched) AS unmatched_deletes",
            )
        )
    )


def aggregate_erasure_requests(requests_df: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per key to erase, with its ``request_count``."""
    requests_by_key = requests_df.filter(layout.has_key).groupBy(*layout.quoted_keys)
    return requests_by_key.agg(expr("count(DISTINCT request_id) AS request_count"))


def build_erasure_receipt(
    erasure_keys_df: DataFrame, removed_df: DataFrame, layout: Layout
) -> DataFrame:
    """Return each erased key with the number of log rows removed and writes affected."""
    keys = layout.quoted_keys
    counts_df = removed_df.groupBy(*keys).agg(
        *exprs_to_columns("count(*) AS _rows", "count(DISTINCT snapshot_id) AS _writes")
    )
    return erasure_keys_df.join(counts_df, list(layout.keys), "left").selectExpr(
        *keys,
        "request_count",
        "coalesce(_rows, 0) AS removed_rows",
        "coalesce(_writes, 0) AS touched_writes",
    )
