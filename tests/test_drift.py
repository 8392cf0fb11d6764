"""Tests for value drift: edge-case inputs, column pruning and shuffle partitioning."""

from __future__ import annotations

import re

import pytest

from snapledger.layout import CUSTOMER
from snapledger.operators import profiling
from snapledger.operators.skew import get_shuffle_partitions
from snapledger.plans.profiles import snapshot_value_drift
from snapledger.plans.profiles_sql import SNAPSHOT_VALUE_DRIFT
from snapledger.settings import configured
from snapledger.sources.workspace import Workspace
from tests.support import assert_matches_sql, get_executed_plan, month, write_inputs

PROFILED_COLUMNS = set(CUSTOMER.attributes) - {"entity_id"}


@pytest.fixture
def plans_for(spark, monkeypatch, tmp_path_factory):
    """Yield a function that runs the drift job on two snapshots with a given row count.

    It returns the physical plans of every intermediate write and of the final result.
    """
    original_write, plans = Workspace.write, []

    def record_plan_and_write(workspace, df, *args):
        plans.append(get_executed_plan(df))
        return original_write(workspace, df, *args)

    def capture_plans(row_count: int) -> str:
        plans.clear()
        rows = [
            {"snapshot_date": month(month_number), "street": str(n)}
            for month_number in (1, 2)
            for n in range(row_count)
        ]
        data_dir = write_inputs(
            tmp_path_factory.mktemp("drift"), customer_snapshots=rows
        )
        plans.append(get_executed_plan(snapshot_value_drift(spark, data_dir)))
        return "\n".join(plans)

    monkeypatch.setattr(Workspace, "write", record_plan_and_write)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield capture_plans


def test_each_scan_reads_at_most_one_profiled_column(plans_for):
    schemas = re.findall("ReadSchema: struct<(.*)>", plans_for(5))
    columns_per_scan = [
        PROFILED_COLUMNS.intersection(re.findall(r"(\w+):", schema))
        for schema in schemas
    ]
    assert set().union(*columns_per_scan) == PROFILED_COLUMNS
    assert max(map(len, columns_per_scan)) == 1


def test_shuffle_partitions_scale_with_input_size(spark, monkeypatch, plans_for):
    def get_partition_count(row_count: int) -> int:
        return int(
            re.search(
                r"hashpartitioning\(.*\bvalue#.*?, (\d+)\)", plans_for(row_count)
            )[1]
        )

    monkeypatch.setattr(profiling, "_CELLS_PER_TASK", 100)
    configured_partitions = get_shuffle_partitions(spark)
    assert [
        get_partition_count(5),
        get_partition_count(100),
        get_partition_count(200),
    ] == [configured_partitions, 20, 40]
    assert get_shuffle_partitions(spark) == configured_partitions


def test_drift_counts_nulls_blanks_and_duplicates_across_dates(
    spark, tmp_path, either_scale
):
    # Synthetic customers across three entities, one of which is missing a date. Values overlap across columns.
    values = (None, "", " ", "null", "Ulm", "ulm")
    rows = [
        {
            "snapshot_date": month(month_number),
            "entity_id": entity,
            "customer_number": (None, "1")[n % 2],
            "city": values[n * month_number % 6],
            "street": values[(n + month_number) % 5],
        }
        for month_number in range(1, 12)
        for entity in (None, "", "A")
        for n in range(month_number % 4 + 2)
        if (entity, month_number) != ("A", 4)
    ]
    data_dir = write_inputs(tmp_path, customer_snapshots=rows + rows[::3])
    assert_matches_sql(
        snapshot_value_drift(spark, data_dir), data_dir, SNAPSHOT_VALUE_DRIFT
    )
