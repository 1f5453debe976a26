"""Test concurrent execution of Spark actions."""

from __future__ import annotations

import time

import pytest

from branchwise.parallel import run_concurrently


def test_results_preserve_input_order(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]


def test_exception_is_raised_after_other_actions_finish(spark):
    finished = []

    def sleep_or_raise(seconds):
        if not seconds:
            raise ValueError("no time")
        time.sleep(seconds)
        finished.append(seconds)

    with pytest.raises(ValueError, match="no time"):
        run_concurrently(spark, sleep_or_raise, [0, 0.3])
    assert finished == [0.3]


def test_actions_inherit_caller_scheduler_pool(spark):
    sc = spark.sparkContext
    key = "spark.scheduler.pool"
    sc.setLocalProperty(key, "reports")
    try:
        assert (
            run_concurrently(spark, sc.getLocalProperty, [key, key]) == ["reports"] * 2
        )
    finally:
        sc.setLocalProperty(key, None)
