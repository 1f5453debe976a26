"""Temporary changes to how Spark runs a test."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from branchwise.operators import hot_keys, joins


@contextmanager
def options(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Set session options, and restore them afterwards."""
    before = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def like_large_data(spark: SparkSession) -> Iterator[None]:
    """Give even a few rows several tasks, joins by shuffle, salt, blocks and sliced groups."""
    no_shortcuts = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with (
        options(spark, no_shortcuts),
        patch.multiple(hot_keys, HOT_ROWS=1, SAMPLE_SHARE=1.0),
        patch.multiple(joins, SMALL_TABLE_BYTES=0, BLOCK_ROWS=3),
    ):
        yield
