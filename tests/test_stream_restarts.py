"""Tests that every streaming job matches its reference SQL after a crash and batch replay."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import SparkSession

from chaintally.cli import Job, discover_jobs
from chaintally.crosscheck import build_check_sql
from tests.comparing import assert_matches_sql, selected_cases
from tests.ledgers import append_table_files
from tests.odd_ledger import generate_edge_case_tables

STREAMING_JOBS = {
    name: job for name, job in discover_jobs().items() if name.startswith("stream_")
}


def _delete_last_commit(output: Path) -> None:
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in output.glob("*/checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _assert_recovers_from_crash(spark: SparkSession, job: Job, folder: Path) -> None:
    data = folder / "data"
    output = folder / "output"
    tables = generate_edge_case_tables(seed=1)
    append_table_files(data, contracts=tables.pop("contracts"))
    for rows in tables.values():
        Random(0).shuffle(rows)

    append_table_files(data, **{name: rows[::2] for name, rows in tables.items()})
    job(spark, data, output_dir=output)
    _delete_last_commit(output)
    append_table_files(data, **{name: rows[1::2] for name, rows in tables.items()})
    assert_matches_sql(job(spark, data, output_dir=output), build_check_sql(job), data)


@pytest.fixture(scope="module")
def restarts(request, large_spark, tmp_path_factory) -> Iterator[dict[str, Future]]:
    """Run the selected jobs' recovery checks concurrently and yield their futures by job name."""
    job_names = [case["name"] for case in selected_cases(request)]
    folder = tmp_path_factory.mktemp("streams")
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                _assert_recovers_from_crash,
                large_spark,
                STREAMING_JOBS[name],
                folder / name,
            )
            for name in job_names
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_restart_does_not_lose_or_duplicate_rows(restarts, name):
    restarts[name].result()
