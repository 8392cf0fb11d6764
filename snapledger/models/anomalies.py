"""Per-group anomaly detection for snapshots, using only the data available as of each snapshot date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snapledger.functions.sql import exprs_to_columns, literal, quoted
from snapledger.operators.series import SnapshotSeries
from snapledger.operators.skew import join_lookup

ANOMALY_THRESHOLD = 5.0

_PRECEDING_ROWS_FRAME = (
    "ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)
_PEER_WEIGHT = 200
"""Prior weight of the peer rate: the number of historical rows a group needs to outweigh it."""
_MAX_EFFECTIVE_ROWS = 2000
"""Cap on the effective sample size. Rates also vary from month to month, so more rows add no certainty."""


def compute_snapshot_rates(series: SnapshotSeries, group: str) -> DataFrame:
    """Count ``events`` and eligible rows (``trials``) per ``position``, group and ``metric``.

    The metrics are inserts, updates, deletes, and nulls in each attribute.
    """
    group_col = quoted(group)
    other_columns = (column for column in series.layout.attributes if column != group)
    null_checks = {
        f"nulls in {column}": f"{quoted(column)} IS NULL" for column in other_columns
    }
    is_retained = "present AND before IS NOT NULL"
    metrics = {
        "inserts": ("before IS NULL", "present AND position > 0"),
        "updates": (f"{is_retained} AND NOT (before <=> after)", is_retained),
        "deletes": ("NOT present", "before IS NOT NULL"),
    } | {metric: (f"after.{quoted(metric)}", "present") for metric in null_checks}
    count_structs = ", ".join(
        f"struct({literal(metric)} AS metric, count_if({is_event}) AS events, count_if({is_trial}) AS trials)"
        for metric, (is_event, is_trial) in metrics.items()
    )
    return (
        series.digested(group, **null_checks)
        .steps()
        .groupBy(
            "position",
            expr(f"IF(present, after.{group_col}, before.{group_col}) AS {group_col}"),
        )
        .agg(expr(f"array({count_structs}) AS _counts"))
        .selectExpr("position", group_col, "inline(_counts)")
        .filter("trials > 0")
    )


def _compute_peer_rates(rates_df: DataFrame) -> DataFrame:
    """Compute the median of earlier dates' rates, pooled across groups, per ``position`` and ``metric``.

    Excluding the current date stops a feed-wide fault from becoming its own baseline. Groups are
    compared with each other only on a metric's first date, when there is no history.
    """
    # Cap each group's weight so that one large faulty group cannot dominate the baseline.
    weight = f"least(trials, {_PEER_WEIGHT})"
    pooled_rate = expr(
        f"(sum({weight} * events / trials) + 0.5) / (sum({weight}) + 1) AS pooled"
    )
    historical_median = (
        f"percentile(pooled, 0.5) OVER (PARTITION BY metric {_PRECEDING_ROWS_FRAME})"
    )
    pooled_df = rates_df.groupBy("position", "metric").agg(pooled_rate)
    return pooled_df.selectExpr(
        "position", "metric", f"coalesce({historical_median}, pooled) AS peer_rate"
    )


def compute_anomaly_scores(rates_df: DataFrame, group: str) -> DataFrame:
    """Score each group by its most anomalous metric on every date after the first.

    The baseline (``usual_rate``) is the median of the group's earlier rates, which is robust to one
    bad snapshot, shrunk towards the peer rate while the group has little history. The score is the
    square root of the binomial deviance of any excess over the baseline, and reads like a z-score.
    """
    group_col = quoted(group)
    history_window = f"OVER (PARTITION BY {group_col}, metric {_PRECEDING_ROWS_FRAME})"
    baseline_rate = f"""(coalesce(own_rate * own_trials, 0) + peer_rate * {_PEER_WEIGHT})
                / (coalesce(own_trials, 0) + {_PEER_WEIGHT})"""
    kl_divergence = """rate * ln(rate / usual_rate)
                    + IF(rate < 1, (1 - rate) * ln((1 - rate) / (1 - usual_rate)), 0)"""
    effective_trials = f"""1 / (1 / trials + 1 / (coalesce(own_trials, 0) + {_PEER_WEIGHT})
                         + 1 / {_MAX_EFFECTIVE_ROWS})"""
    score = f"IF(rate > usual_rate, sqrt(greatest(2 * {effective_trials} * ({kl_divergence}), 0)), 0D)"

    def rate_expr(condition: str, alias: str) -> str:
        sums = (
            f"sum(IF({condition}, {count_col}, 0))"
            for count_col in ("events", "trials")
        )
        return f"try_divide({', '.join(sums)}) AS {alias}"

    return (
        join_lookup(rates_df, _compute_peer_rates(rates_df), ["position", "metric"])
        .selectExpr(
            "*",
            "events / trials AS rate",
            f"percentile(events / trials, 0.5) {history_window} AS own_rate",
            f"sum(trials) {history_window} AS own_trials",
        )
        .filter("position > 0")
        .selectExpr("*", f"{baseline_rate} AS usual_rate")
        .groupBy("position", group_col)
        .agg(
            *exprs_to_columns(
                "max(IF(metric = 'inserts', trials, 0)) AS row_count",
                rate_expr("metric = 'inserts'", "insert_rate"),
                rate_expr("metric = 'updates'", "update_rate"),
                rate_expr("metric = 'deletes'", "delete_rate"),
                rate_expr("startswith(metric, 'nulls')", "null_rate"),
                f"max(struct({score} AS score, metric, rate, usual_rate)) AS _worst",
            )
        )
        .selectExpr(
            "* EXCEPT (_worst)",
            "_worst.metric AS top_metric",
            "_worst.rate AS top_rate",
            "_worst.usual_rate",
            "_worst.score",
            f"_worst.score >= {ANOMALY_THRESHOLD} AS is_anomaly",
        )
    )
