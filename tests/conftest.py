"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import write_inputs
from tillwatch.session import build_session

CONCURRENT_CASES = 7


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        # The suite runs thousands of jobs that are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[8]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


class DataDirs(dict):
    """Data directories by name. Only tests that use the sample dataset require ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        assert name == "sample"
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
        return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def data_dirs(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the directories of the realistic sample, edge-case and empty datasets."""
    return DataDirs(
        awkward=write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.tables()),
        empty=write_inputs(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(scope="session")
def started_cases() -> Iterator[tuple[ThreadPoolExecutor, dict[str, Future]]]:
    pool = ThreadPoolExecutor(CONCURRENT_CASES)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, started_cases: tuple
) -> Callable:
    """Run ``check(session, **parameters)`` concurrently for this test's selected cases and report this case's result.

    Small Spark jobs spend most of their time waiting, so this greatly reduces the suite's runtime.
    """
    pool, futures = started_cases

    def run(check: Callable[..., None]) -> None:
        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(
                    check, spark.newSession(), **case.callspec.params
                )
        futures[request.node.nodeid].result()

    return run
