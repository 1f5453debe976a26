"""Frequent item pair mining for market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.operators.hot_keys import get_shuffle_partitions
from branchwise.operators.joins import join_skewed
from branchwise.operators.ordering import top_n_per_group
from branchwise.operators.summaries import aggregate
from branchwise.storage import materialize

LARGE_BASKET_THRESHOLD = 256


def find_frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    size_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_baskets`` baskets.

    ``basket_items`` must have one row per distinct ``basket`` and ``item``. The output column
    ``baskets`` holds the co-occurrence count.

    Pair generation is quadratic in basket size, so each item is pruned from its ``min_baskets - 1``
    largest baskets among those with more than ``size_threshold`` items. No frequent pair is lost,
    because neither item can be pruned from the smallest basket they share. Pruned baskets are added
    back to the counts afterwards, only for pairs that could still reach ``min_baskets``.
    """
    basket_sizes = aggregate(basket_items, ["basket"], size=F.count("*")).filter(
        F.col("size") > 1
    )
    with_sizes = materialize(join_skewed(basket_items, basket_sizes, ["basket"]))
    small_baskets = with_sizes.filter(F.col("size") <= size_threshold)
    large_baskets = with_sizes.filter(F.col("size") > size_threshold)
    pruned = top_n_per_group(
        large_baskets, ["item"], [F.desc("size"), "basket"], min_baskets - 1, "place"
    )

    retained = small_baskets.unionByName(
        large_baskets.join(pruned, ["item", "basket"], "left_anti")
    )
    pairs = _add_pruned_basket_counts(
        _count_pairs(retained, size_threshold), pruned, large_baskets, min_baskets
    )
    return pairs.filter(F.col("baskets") >= min_baskets)


def _count_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Count pair co-occurrences, splitting large baskets across tasks in blocks of items."""
    num_blocks = F.ceil(F.col("size") / block_size)
    left = basket_items.select(
        "basket",
        F.pmod(F.xxhash64("item"), num_blocks).alias("block"),
        F.col("item").alias("item_a"),
    )
    right = basket_items.select(
        "basket",
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block"),
        F.col("item").alias("item_b"),
    )
    # Use a fixed partition count, because input size is a poor predictor of the join's output size.
    left, right = (
        side.repartition(get_shuffle_partitions(basket_items), "basket", "block")
        for side in (left, right)
    )
    pairs = left.join(right, ["basket", "block"]).filter(
        F.col("item_a") < F.col("item_b")
    )
    return aggregate(pairs, ["item_a", "item_b"], counted=F.count("*"))


def _add_pruned_basket_counts(
    pairs: DataFrame, pruned: DataFrame, large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Add to each pair's count the shared baskets from which either item was pruned."""
    pruned_by_item = aggregate(pruned, ["item"], sat_out=F.collect_list("basket"))
    for side in "ab":
        side_pruned = pruned_by_item.toDF(f"item_{side}", f"sat_out_{side}")
        pairs = join_skewed(pairs, side_pruned, [f"item_{side}"], "left")
    uncounted_baskets = F.array_union(
        *(F.coalesce(f"sat_out_{side}", F.array()) for side in "ab")
    )
    candidates = pairs.filter(
        F.col("counted") + F.size(uncounted_baskets) >= min_baskets
    ).select(
        "item_a",
        "item_b",
        "counted",
        F.explode_outer(uncounted_baskets).alias("basket"),
    )
    for side in "ab":
        membership = large_baskets.select("basket", "item", F.lit(True))
        membership = membership.toDF("basket", f"item_{side}", f"holds_{side}")
        candidates = candidates.join(membership, ["basket", f"item_{side}"], "left")
    shared_count = F.count_if(F.col("holds_a") & F.col("holds_b"))
    return aggregate(
        candidates, ["item_a", "item_b"], baskets=F.max("counted") + shared_count
    )
