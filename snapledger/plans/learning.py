"""Machine learning jobs on customer snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.models import anomalies, deletion, linkage
from snapledger.plans.common import read_customer_series
from snapledger.sources.workspace import Workspace

MATCH_FIELDS = ("last_name", "first_name", "birth_date", "postal_code", "street")


def predict_customer_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each customer in the second-latest snapshot is deleted in the latest.

    The model is trained only on earlier transitions, so ``was_deleted`` is a held-out label.
    """
    series = read_customer_series(spark, data_dir)
    scoring_position = series.calendar.last - 1
    workspace = Workspace(spark, "predict_customer_deletion")
    examples = workspace.write(
        deletion.examples(series, "valid_to_date", scoring_position), "examples"
    )
    model = deletion.DeletionModel.fit(examples.filter("NOT to_score"))
    return examples.filter(f"to_score AND {scoring_position} > 0").selectExpr(
        "customer_number", f"{model.score} AS score", "deleted AS was_deleted"
    )


def match_renumbered_customers(
    spark: SparkSession, data_dir: str, stranger_pairs: int = 2048
) -> DataFrame:
    """Link deleted customer numbers to the same person's new number, tolerating typos and address changes.

    The model is trained on all customers who kept their number and at most ``stranger_pairs``
    negative pairs (different people) per date. All deleted and inserted rows are match candidates.
    """
    series = read_customer_series(spark, data_dir)
    workspace = Workspace(spark, "match_renumbered_customers")
    evidence = workspace.write(linkage.evidence(series, MATCH_FIELDS), "evidence")
    model = linkage.LinkageModel.fit(evidence, MATCH_FIELDS, stranger_pairs)
    matches = linkage.match_rekeyed_records(evidence, model, workspace)
    return matches.selectExpr(series.dated(), "old_number", "new_number", "score")


def delivery_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for insert, update, delete and null rates per entity and snapshot."""
    series = read_customer_series(spark, data_dir)
    workspace = Workspace(spark, "delivery_anomaly_scores")
    rates = workspace.write(
        anomalies.compute_snapshot_rates(series, "entity_id"), "rates"
    )
    scores = anomalies.compute_anomaly_scores(rates, "entity_id")
    return scores.selectExpr(series.dated(), "* EXCEPT (position)")
