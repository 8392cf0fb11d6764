from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from snapledger import settings
from snapledger.settings import configured
from tests.awkward import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=settings.SESSION_DEFAULTS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Tests run thousands of tiny stages, so the optimizing JIT compiler (C2) is not worth its overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config(settings.CHECKPOINT_DIR, str(tmp_path_factory.mktemp("shared")))
        # Use a zone with daylight saving time and a half-hour offset to expose time zone dependencies.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(folder, seed=1)
    return folder


@pytest.fixture(scope="session")
def single_date_dir(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("single_date"))
    write_edge_case_tables(folder, seed=2, dates=1)
    return folder


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, awkward_dir) -> str:
    folder = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_dir).iterdir():
        pq.write_table(
            pq.read_schema(table_path).empty_table(), folder / table_path.name
        )
    return str(folder)


@pytest.fixture
def at_scale(spark) -> Iterator[None]:
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_scale(request) -> None:
    """Run a test with both the small-scale and the large-scale query plans."""
    if request.param == "huge":
        request.getfixturevalue("at_scale")


@pytest.fixture
def output_dir(spark, tmp_path):
    """Configure and yield a per-test output directory for jobs."""
    with configured(spark, {settings.OUTPUT_DIR: str(tmp_path / "output")}):
        yield tmp_path / "output"
