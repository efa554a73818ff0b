"""Helpers for comparing job output with hand-calculated expected rows."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from crosstally.catalog import JOBS
from tests.making import collect_sorted_rows


def submit_jobs(
    spark, data_dir: str, job_names: Iterable[str]
) -> Iterator[dict[str, Future]]:
    """Yield a mapping of job names to futures of their sorted rows, for use in a fixture.

    Jobs run concurrently because they spend most of their time waiting when the tables are small.
    """
    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(
                lambda job=JOBS[name]: collect_sorted_rows(job(spark, data_dir))
            )
            for name in job_names
        }


def assert_rows(future: Future, expected: list[tuple]) -> None:
    expected_approx = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert future.result() == expected_approx
