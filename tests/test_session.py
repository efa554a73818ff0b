"""Test Spark session defaults and concurrent step execution."""

import time

import pytest

from crosstally.session import QUERY_DEFAULTS, run_concurrently


def test_defaults_do_not_override_explicit_config(spark):
    assert all(spark.conf.get(key, None) for key in QUERY_DEFAULTS)
    assert spark.conf.get("spark.sql.session.timeZone") == "Pacific/Auckland"


def test_failure_is_raised_only_after_all_steps_complete(spark):
    completed = []

    def slow_step():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert completed
