"""Shared pytest fixtures for the Spark session, data directories and test helpers."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from quotemill.plans.features import time_split
from quotemill.session import session_builder
from tests import awkward
from tests.compare import to_sorted_pandas
from tests.stops import WriteFailureInjector

MAX_CONCURRENT_CASES = 6


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("quotemill-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        # Use a zone with a half-hour DST shift to check that results are time zone independent.
        .config("spark.sql.session.timeZone", "Australia/Lord_Howe")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic sample tables with sixteen daily series."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Directory of realistic sample tables with five short daily series."""
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of small generated tables that cover edge cases."""
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory with an empty version of every input table."""
    empty_tables = {name: table.slice(0, 0) for name, table in awkward.tables().items()}
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(scope="session")
def sample_days(spark, sample_dir):
    """The sample's model input rows and split labels, as a pandas DataFrame sorted by key."""
    return to_sorted_pandas(time_split(spark, sample_dir))


@pytest.fixture(scope="module")
def stops():
    with pytest.MonkeyPatch.context() as patch:
        yield WriteFailureInjector(patch)


@pytest.fixture(scope="session")
def started_cases():
    with ThreadPoolExecutor(MAX_CONCURRENT_CASES) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, started_cases):
    """Run a check concurrently for all of a test's parametrized cases and wait for the current one.

    On small tables, query planning dominates a Spark job's runtime and leaves the cores idle.
    """
    pool, futures = started_cases

    def run_check(check):
        if request.node not in futures:
            for case in request.session.items:
                if getattr(case, "function", None) is request.function:
                    futures[case] = pool.submit(check, **case.callspec.params)
        futures[request.node].result()

    return run_check
