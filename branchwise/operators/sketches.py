"""Tree aggregation of mergeable sketches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.operators.summaries import aggregate

MERGE_TASKS_PER_GROUP = 256


class Sketch(NamedTuple):
    """An aggregate expression that builds a sketch, and a function that merges partial sketches."""

    build: Column
    merge: Callable[[str], Column]


def aggregate_sketches(
    rows: DataFrame, keys: Sequence[str], **sketches: Sketch
) -> DataFrame:
    """Return one row per group with its exact ``row_count`` and the named sketches.

    A plain aggregation sends all of a group's partial sketches to one task. That is a bottleneck
    with few groups and many input partitions, so the sketches are merged in two stages.
    """
    sketches = {"row_count": Sketch(F.count("*"), F.sum), **sketches}
    salted = rows.withColumn("_merger", F.spark_partition_id() % MERGE_TASKS_PER_GROUP)
    partial = aggregate(
        salted, [*keys, "_merger"], **{n: s.build for n, s in sketches.items()}
    )
    return aggregate(
        partial, keys, **{name: s.merge(name) for name, s in sketches.items()}
    )
