"""Tests that evaluate the models on held-out outcomes. All personal data is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import md5

import pandas as pd
import pytest

from snapledger.models import anomalies, deletion
from snapledger.plans import learning
from snapledger.plans.common_sql import LAST_POSITION, PAIRS, each
from snapledger.sources.small import create_local_df
from tests.support import (
    bag,
    connect_duckdb,
    month,
    create_people_series,
    fetch_sql_rows,
    write_inputs,
)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def write_filtered_snapshots(data_dir: str, condition: str, output_dir) -> str:
    output_path = output_dir / "customer_snapshots.parquet"
    connect_duckdb(data_dir).execute(
        f"COPY (FROM customer_snapshots WHERE {condition}) TO '{output_path}'"
    )
    return str(output_dir)


def test_deletion_scores_match_expiry_baseline_auc_and_are_calibrated(spark, large_dir):
    ground_truth = connect_duckdb(large_dir).sql(f"""WITH {PAIRS}
            SELECT number AS customer_number, pos = {LAST_POSITION} AS held_out, coalesce(cdc = 'D', false) AS gone,
                   coalesce(old.valid_to_date < snapshot_date::VARCHAR, false) AS expired
            FROM pairs WHERE old.customer_number IS NOT NULL""").df()
    scores = learning.predict_customer_deletion(spark, large_dir).toPandas()
    scored = scores.merge(
        ground_truth[ground_truth.held_out], how="outer", validate="1:1"
    )
    assert scored.was_deleted.equals(scored.gone) and scored.score.between(0, 1).all()
    assert (
        area_under_curve(scored.score, scored.gone)
        >= area_under_curve(scored.expired, scored.gone) - 0.02
    )
    assert (
        0.5
        <= scored.score.mean() / ground_truth[~ground_truth.held_out].gone.mean()
        <= 2
    )


def test_deletion_model_recovers_known_rates_from_dirty_data(spark):
    rng = random.Random(1)
    # In this test, the city column holds the valid-to date.
    deletion_rates = {
        "2023-12-31": 0.5,
        "9999-12-31": 0.05,
        "31.12.2023": 0.05,
        None: 0.05,
    }
    snapshots = {
        month(1): [
            (f"{n}", rng.choice(["Ada", None]), rng.choice([*deletion_rates]))
            for n in range(4000)
        ]
    }
    for month_number in (2, 3, 4):
        snapshots[month(month_number)] = [
            r
            for r in snapshots[month(month_number - 1)]
            if rng.random() > deletion_rates[r[2]]
        ]
    dirty_snapshots = {
        day: [*rows, *rows[:50], (None, None, "")] for day, rows in snapshots.items()
    }

    examples_df = deletion.examples(
        create_people_series(spark, dirty_snapshots), "city", scored=2
    )
    model = deletion.DeletionModel.fit(examples_df.where("NOT to_score"))
    scores = dict(examples_df.where("to_score").selectExpr("id", model.score).collect())
    assert scores == pytest.approx(
        {key: deletion_rates[valid_to] for key, _, valid_to in snapshots[month(3)]},
        rel=0.15,
    )


def test_latest_snapshot_does_not_leak_into_deletion_scores(
    spark, sample_dir, tmp_path
):
    latest_date_sql = "(SELECT max(snapshot_date) FROM customer_snapshots)"
    filtered_dir = write_filtered_snapshots(
        sample_dir, f"snapshot_date < {latest_date_sql} OR gender_code = 'F'", tmp_path
    )
    full_scores, filtered_scores = (
        dict(
            learning.predict_customer_deletion(spark, data_dir)
            .drop("was_deleted")
            .collect()
        )
        for data_dir in (sample_dir, filtered_dir)
    )
    assert full_scores == filtered_scores


def test_deletion_predictions_are_empty_with_only_two_snapshots(
    spark, sample_dir, tmp_path
):
    filtered_dir = write_filtered_snapshots(
        sample_dir, "snapshot_date <= DATE '2024-02-01'", tmp_path
    )
    assert learning.predict_customer_deletion(spark, filtered_dir).isEmpty()


@pytest.mark.parametrize("folder", ["large_dir", "awkward_dir"])
def test_unambiguous_renumberings_are_matched_one_to_one(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    agreement_expr = each(
        "coalesce(gone.old.{0} = came.new.{0}, false)::INT",
        learning.MATCH_FIELDS,
        " + ",
    )
    candidates_sql = f"""WITH {PAIRS}
        SELECT gone.snapshot_date, gone.number, came.number, {agreement_expr} AS agreeing
        FROM pairs gone JOIN pairs came USING (pos)
        WHERE gone.cdc = 'D' AND came.cdc = 'I' AND agreeing >= 3"""
    agreement_by_pair = {
        row[:3]: row[3] for row in fetch_sql_rows(data_dir, candidates_sql)
    }
    strong_pairs = [
        pair for pair, field_count in agreement_by_pair.items() if field_count >= 4
    ]
    pair_counts = Counter(
        (day, number) for day, *numbers in strong_pairs for number in numbers
    )
    unambiguous_pairs = {
        (day, old, new)
        for day, old, new in strong_pairs
        if pair_counts[day, old] == pair_counts[day, new] == 1
    }

    rows = learning.match_renumbered_customers(spark, data_dir).collect()
    deleted_keys = fetch_sql_rows(
        data_dir,
        f"WITH {PAIRS} SELECT snapshot_date, number FROM pairs WHERE cdc = 'D'",
    )
    assert sorted(row[:2] for row in rows) == sorted(deleted_keys)
    assert all(
        row.score is None if row.new_number is None else 0 <= row.score <= 1
        for row in rows
    )
    matches = {row[:3] for row in rows if row.new_number is not None}
    assert len({(day, new) for day, _, new in matches}) == len(matches)
    assert unambiguous_pairs <= matches <= agreement_by_pair.keys()


@pytest.mark.parametrize("rivals", [0, 1, 30])
def test_matches_misspelled_name_among_competing_candidates(spark, tmp_path, rivals):
    def make_customer(
        month_number: int,
        customer_number: str,
        first_name: str,
        family_name: str = "Meier",
    ) -> dict:
        shared_fields = dict.fromkeys(
            learning.MATCH_FIELDS, md5(family_name.encode()).hexdigest()
        )
        return shared_fields | {
            "snapshot_date": month(month_number),
            "customer_number": customer_number,
            "first_name": first_name,
        }

    retained_rows = [
        make_customer(m, f"s{n}", f"Kim{'i' * m * (n < 5)}", f"s{n}")
        for m in (1, 2)
        for n in range(100)
    ]
    unrelated_rows = [
        make_customer(m, f"x{m}{n}", "xyz" * m, f"x{m}{n}")
        for m in (1, 2)
        for n in range(100)
    ]
    competing_rows = [
        make_customer(2, f"rival {n}", md5(bytes(n)).hexdigest()) for n in range(rivals)
    ]
    rows = [
        *retained_rows,
        *unrelated_rows,
        *competing_rows,
        make_customer(1, "old", "Katharina"),
        make_customer(2, "new", "Katarina"),
    ]
    matches_df = learning.match_renumbered_customers(
        spark, write_inputs(tmp_path, customer_snapshots=rows), 64
    )
    assert bag(
        matches_df.where("score > 0.9").select("old_number", "new_number")
    ) == bag([("old", "new")])


def make_null_rates(spark, events_by_date: list[int], groups: int, trials: int):
    indexed_events = enumerate(events_by_date)
    rows = [
        (pos, f"{n}", "nulls in name", events, trials)
        for pos, events in indexed_events
        for n in range(groups)
    ]
    return create_local_df(
        spark,
        rows,
        "position INT, city STRING, metric STRING, events BIGINT, trials BIGINT",
    )


def test_feed_wide_anomaly_does_not_shift_baseline_rate(spark):
    latest_rows = (
        anomalies.compute_anomaly_scores(
            make_null_rates(spark, [0, 0, 0, 10], 40, 10), "city"
        )
        .where("position = 3")
        .collect()
    )
    assert len(latest_rows) == 40 and all(
        row.is_anomaly and row.usual_rate < 0.01 for row in latest_rows
    )


def test_baseline_rate_includes_oldest_snapshots(spark):
    rates_df = make_null_rates(spark, [10] * 11 + [500] * 9, groups=1, trials=1000)
    (latest_row,) = (
        anomalies.compute_anomaly_scores(rates_df, "city")
        .where("position = 19")
        .collect()
    )
    assert latest_row.is_anomaly and latest_row.usual_rate == pytest.approx(
        0.01, abs=1e-3
    )


def test_flags_exactly_the_injected_anomalies(spark):
    rng = random.Random(1)
    names = {
        (f"{town} {n}", f"town {town}"): "first"
        for town in range(12)
        for n in range(150)
    }
    snapshots = {}
    for month_number in range(1, 7):
        names |= {
            person: f"edit {month_number}" for person in names if rng.random() < 0.05
        }
        rows = [
            (key, name, town)
            for (key, town), name in names.items()
            if rng.random() > 0.02
        ]
        if month_number == 6:
            rows = [row for row in rows if row[2] != "town 1" or rng.random() < 0.4]
            rows = [
                (key, "reset" if town == "town 2" else name, town)
                for key, name, town in rows
            ]
            rows = [
                (key, None if town == "town 3" else name, town)
                for key, name, town in rows
            ]
            rows += [(f"new {n}", "first", "town 4") for n in range(100)]
        snapshots[month(month_number)] = rows
    rates_df = anomalies.compute_snapshot_rates(
        create_people_series(spark, snapshots), "city"
    )
    flagged = (
        anomalies.compute_anomaly_scores(rates_df, "city").where("is_anomaly").collect()
    )
    assert {(row.position, row.city, row.top_metric) for row in flagged} == {
        (5, "town 1", "deletes"),
        (5, "town 2", "updates"),
        (5, "town 3", "nulls in name"),
        (5, "town 4", "inserts"),
    }


def test_flags_corrupt_extracts_in_sample_data(spark, large_dir):
    rows = learning.delivery_anomaly_scores(spark, large_dir).collect()
    flagged = [row for row in rows if row.is_anomaly]
    assert {"deletes", "nulls in birth_date"} <= {
        row.top_metric for row in flagged if row.top_rate > 0.6
    }
    assert len(flagged) < 0.02 * len(rows)
