"""Order messages by a pre-order traversal of their reply trees.

Conversations can be arbitrarily large or deep, so no task loads a whole one. Consecutive messages
that each reply to the previous one are collapsed into a run. The Euler tour of the tree of runs,
which enters and exits each run, forms a linked list that is ranked by pointer jumping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.operators.joins import join_skewed
from branchwise.operators.summaries import aggregate
from branchwise.operators.windows import last_non_null, over_slices, lag_value
from branchwise.storage import materialize, release_materialized

_JUMPS_PER_PASS = 5


def compute_reply_positions(replies: DataFrame) -> DataFrame:
    """Return each ``message_no`` with its zero-based, depth-first ``position`` in its tree.

    Messages must be numbered without gaps. ``parent_no`` refers to an earlier message, or is null
    for a root. Siblings are visited in ``message_no`` order.
    """
    is_run_start = ~F.col("parent_no").eqNullSafe(F.col("message_no") - 1)
    run_id = last_non_null(F.when(is_run_start, F.col("message_no")))
    messages = over_slices(
        replies.select("message_no", "parent_no"), [], ["message_no"], run=run_id
    )
    steps = _with_distances(_build_euler_tour(messages))
    run_starts = steps.filter("weight > 0").select(
        F.expr("step div 2").alias("run"),
        (F.col("distance") - F.col("weight")).alias("start"),
    )
    position = (F.col("start") + F.col("message_no") - F.col("run")).alias("position")
    return join_skewed(messages, run_starts, ["run"]).select("message_no", position)


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    """Build each run's entry step (weighted by run length) and exit step, linked by ``before``."""
    runs = aggregate(messages, ["run"], length=F.count("*"), anchor=F.min("parent_no"))
    # In a root's run, the minimum parent is the root itself.
    runs = runs.withColumn("anchor", F.nullif(F.col("anchor"), F.col("run")))
    anchors = messages.select(
        F.col("message_no").alias("anchor"), F.col("run").alias("parent")
    )
    # The traversal follows a run to its end first, so it visits branches in reverse anchor order.
    runs = over_slices(
        join_skewed(runs, anchors, ["anchor"], "left"),
        ["parent"],
        [F.desc("anchor"), "run"],
        elder=lag_value("run"),
    )
    last_child = F.max_by("run", F.struct(-F.col("anchor"), "run"))
    last_children = aggregate(runs, ["parent"], youngest=last_child).withColumnRenamed(
        "parent", "run"
    )

    has_parent = F.col("parent").isNotNull()
    entry_predecessor = F.when(
        has_parent, F.coalesce(_exit_step_id("elder"), _entry_step_id("parent"))
    )
    exit_predecessor = F.when(
        has_parent, F.coalesce(_exit_step_id("youngest"), _entry_step_id("run"))
    )
    tour_steps = F.stack(
        F.lit(2),
        *(_entry_step_id("run"), entry_predecessor, F.col("length")),
        *(_exit_step_id("run"), exit_predecessor, F.lit(0).cast("long")),
    )
    return runs.join(last_children, "run", "left").select(
        tour_steps.alias("step", "before", "weight")
    )


def _entry_step_id(run_col: str) -> Column:
    return 2 * F.col(run_col)


def _exit_step_id(run_col: str) -> Column:
    return 2 * F.col(run_col) + 1


def _with_distances(steps: DataFrame) -> DataFrame:
    """Add ``distance``, the inclusive prefix sum of step weights, using pointer jumping."""
    steps = materialize(steps.withColumn("distance", F.col("weight")))
    while not (pending := steps.filter(F.col("before").isNotNull())).isEmpty():
        predecessors = steps.select(
            F.col("step").alias("before"),
            F.col("before").alias("further"),
            F.col("distance").alias("more"),
        )
        distance = F.col("distance") + F.coalesce("more", F.lit(0))
        for _ in range(_JUMPS_PER_PASS):
            # Salt the null join keys of steps that have reached the list head to avoid skew.
            salted = pending.withColumn("before", F.coalesce("before", -F.col("step")))
            pending = salted.join(predecessors, "before", "left").select(
                "step",
                F.col("further").alias("before"),
                "weight",
                distance.alias("distance"),
            )
        updated_steps = materialize(
            pending.unionByName(steps.filter(F.col("before").isNull()))
        )
        release_materialized(steps)
        steps = updated_steps
    return steps
