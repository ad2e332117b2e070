"""Compare every job that can be expressed in SQL with its reference query."""

from __future__ import annotations

from functools import partial
from importlib import import_module
from importlib.util import find_spec

import pytest

from quotemill.jobs import discover_jobs
from tests.compare import assert_same_rows, run_sql, with_segment_rows

JOBS = discover_jobs()


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    if module.startswith("quotemill.streaming"):
        module = "quotemill.streaming.final_tables_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


def check_against_sql(spark, data_dir: str, name: str) -> None:
    expected = run_sql(get_reference_sql(name), data_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_data(spark, sample_dir, side_by_side, name):
    side_by_side(partial(check_against_sql, spark, sample_dir))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_with_small_segments(
    spark, awkward_dir, side_by_side, name
):
    side_by_side(partial(check_against_sql, with_segment_rows(spark, 60), awkward_dir))


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, side_by_side, name):
    def check(name):
        expected_count = (
            3 if name == "refine_regime_centres" else 0
        )  # Unchanged initial centroids
        assert len(JOBS[name](spark, empty_dir).collect()) == expected_count

    side_by_side(check)
