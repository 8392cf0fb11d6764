"""Tests that sketches stay within their error bounds and fingerprints match if and only if sets are equal."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from snapledger.plans import changes, profiles, profiles_sql
from snapledger.plans.common_sql import COLUMNS, STATES
from tests.support import fetch_sql_rows


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def keyed(rows, key_length: int) -> dict:
    return {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}


def test_approx_distinct_counts_within_tolerance(spark, data_dir):
    actual = keyed(profiles.approx_distinct_customers(spark, data_dir).collect(), 2)
    expected = keyed(fetch_sql_rows(data_dir, profiles_sql.EXACT_DISTINCT_CUSTOMERS), 2)
    assert actual.keys() == expected.keys()
    for key, (row_count, *distinct_counts) in expected.items():
        assert actual[key][0] == row_count
        assert actual[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_approx_snapshot_overlap_within_tolerance(spark, data_dir):
    actual = keyed(profiles.approx_snapshot_overlap(spark, data_dir).collect(), 2)
    expected = keyed(fetch_sql_rows(data_dir, profiles_sql.EXACT_SNAPSHOT_OVERLAP), 2)
    assert actual == {
        dates: pytest.approx(ratios, abs=0.03) for dates, ratios in expected.items()
    }


def test_approx_delay_quantiles_within_rank_tolerance(spark, data_dir):
    actual = keyed(profiles.approx_delay_quantiles(spark, data_dir).collect(), 1)
    expected = keyed(fetch_sql_rows(data_dir, profiles_sql.EXACT_DELAYS), 1)
    assert actual.keys() == expected.keys()
    for entity, (delays,) in expected.items():
        count, max_delay, *quantiles = actual[entity]
        assert (count, max_delay, quantiles) == (
            len(delays),
            delays[-1],
            sorted(quantiles),
        )
        tolerance = 0.005 * count + 1
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = bisect_left(delays, value) + 1
            max_rank = bisect_right(delays, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_frequent_values_within_tolerance(spark, data_dir):
    actual = keyed(profiles.approx_frequent_values(spark, data_dir).collect(), 2)
    expected = keyed(fetch_sql_rows(data_dir, profiles_sql.EXACT_VALUE_COUNTS), 2)
    ((row_count,),) = fetch_sql_rows(
        data_dir, "SELECT count(*) FROM customer_snapshots"
    )
    assert actual.keys() >= {
        key for key, (count,) in expected.items() if count >= 0.003 * row_count
    }
    for key, (estimate,) in actual.items():
        assert expected[key][0] >= 0.002 * row_count
        assert abs(estimate - expected[key][0]) <= 0.001 * row_count


def test_fingerprints_uniquely_identify_row_sets(spark, data_dir):
    query = f"""WITH {STATES}
        SELECT snapshot_date, entity_id, pos, count(*), md5(to_json(list_sort(list([{COLUMNS}]))))
        FROM states GROUP BY ALL"""
    expected = keyed(fetch_sql_rows(data_dir, query), 2)
    digests = {
        (position, entity): digest
        for (_, entity), (position, _, digest) in expected.items()
    }
    actual = keyed(changes.entity_fingerprints(spark, data_dir).collect(), 2)
    assert actual.keys() == expected.keys()
    for (snapshot_date, entity), (position, row_count, digest) in expected.items():
        customer_count, _, has_changed = actual[snapshot_date, entity]
        assert (customer_count, has_changed) == (
            row_count,
            digests.get((position - 1, entity)) != digest,
        )
    hash_pairs = {(actual[key][1], expected[key][2]) for key in expected}
    assert len(hash_pairs) == len(dict(hash_pairs)) == len(set(digests.values()))
