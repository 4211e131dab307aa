"""Compare each job with its DuckDB reference query on sample, dirty/skewed and empty data."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from chaintally.cli import discover_jobs
from chaintally.crosscheck import build_check_sql, has_check_sql
from tests.comparing import assert_matches_sql, selected_cases

JOBS = {name: job for name, job in discover_jobs().items() if has_check_sql(job)}
SESSION_FOR_DATA = {
    "small_data": "spark",
    "odd_data": "large_spark",
    "empty_data": "spark",
}


def _assert_job_matches_sql(spark: SparkSession, name: str, data_dir: str) -> None:
    assert_matches_sql(
        JOBS[name](spark, data_dir), build_check_sql(JOBS[name]), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest,
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since a job on so few rows barely uses one core."""
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["data"]): pool.submit(
            _assert_job_matches_sql,
            request.getfixturevalue(SESSION_FOR_DATA[case["data"]]),
            case["name"],
            request.getfixturevalue(case["data"]),
        )
        for case in selected_cases(request)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", SESSION_FOR_DATA)
def test_job_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()
