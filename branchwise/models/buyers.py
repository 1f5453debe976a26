"""Recommend likely buyers for stock that is on offer.

Items requested by the same customers are clustered into families, and each item is recommended to
the customers who requested the most items in its family. There are no item-item or
customer-customer self-joins: every step is a join or aggregation linear in the size of the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.dates import timestamp_ntz_literal
from branchwise.operators.hot_keys import get_shuffle_partitions
from branchwise.operators.joins import join_skewed, join_lookup
from branchwise.operators.ordering import top_n_per_group
from branchwise.operators.summaries import aggregate
from branchwise.operators.windows import over_slices, row_number
from branchwise.plans.quotes.report import read_quotes
from branchwise.plans.stock.inventory import filter_non_stocked
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.storage import materialize

# Smoothing prior: pseudo-requests added to each family, split by customers' overall activity.
PRIOR_REQUESTS = 50
PLACES_PER_TASK = 10_000


def build_request_history(lines: DataFrame) -> DataFrame:
    """Return the distinct customer-item pairs, with pair counts per item and per customer."""
    pairs = lines.select("customer_id", "item_id").dropna().distinct()
    history = pairs
    for key, count_col in (
        ("item_id", "item_pairs"),
        ("customer_id", "customer_pairs"),
    ):
        history = join_skewed(
            history, aggregate(pairs, [key], **{count_col: F.count("*")}), [key]
        )
    return materialize(history)


def assign_item_families(history: DataFrame, elections: int = 2) -> DataFrame:
    """Assign each item a ``family`` by label propagation on the bipartite customer-item graph.

    Each item is initially labelled with one of its customers, favouring those with few items. Each
    iteration then labels customers by a weighted vote of their items, and items by a weighted vote
    of their customers. Popular items and customers spread across many families get low weights.
    """
    weighted_hash = (F.pmod(F.xxhash64("customer_id"), F.lit(1 << 20)) + 1) * F.col(
        "customer_pairs"
    )
    initial_family = F.min(F.struct(weighted_hash, "customer_id"))["customer_id"]
    item_families = aggregate(history, ["item_id"], family=initial_family)
    for _ in range(elections):
        votes = join_skewed(history, item_families, ["item_id"])
        customer_families = _select_family_by_vote(
            votes, "customer_id", 1 / F.sqrt("item_pairs")
        )
        votes = join_skewed(history, customer_families, ["customer_id"])
        item_families = _select_family_by_vote(
            votes, "item_id", F.col("majority")
        ).drop("majority")
    return materialize(item_families)


def suggest_buyers(
    history: DataFrame, offered: DataFrame, count: int, elections: int = 2
) -> DataFrame:
    """Return the top ``count`` new customers for each ``offered`` item that appears in the history.

    For an item with n existing customers, the best new ones are always within the top n + ``count``
    of its family's ranking or the overall ranking, so joining only those ranks misses none of them.
    """
    families = assign_item_families(history, elections)
    item_counts = aggregate(history, ["item_id"], item_pairs=F.count("*"))
    target_items = (
        offered.select("item_id")
        .distinct()
        .join(item_counts, "item_id")
        .join(families, "item_id")
    )
    candidate_ranks = _explode_ranks(
        _add_overall_ranking_rows(target_items), F.col("item_pairs") + count
    )
    rankings = _rank_customers(
        join_skewed(history, families, ["item_id"]), history.count()
    )
    candidates = join_skewed(candidate_ranks, rankings, ["family", "place"])

    scored_pairs = aggregate(
        candidates, ["item_id", "customer_id"], score=F.max("score")
    )
    new_pairs = scored_pairs.join(history, ["item_id", "customer_id"], "left_anti")
    top_buyers = top_n_per_group(
        new_pairs, ["item_id"], [F.desc("score"), "customer_id"], count, "rank_no"
    )
    return top_buyers.select("item_id", "rank_no", "customer_id", "score")


def offer_buyer_suggestions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    count: int = 10,
    elections: int = 2,
) -> DataFrame:
    """Recommend new buyers for each non-stocked item at a sellable site, from past years' quotes.

    ``elections`` is the number of label propagation iterations. Each one costs two joins.
    """
    extracts = Extracts(spark, data_dir)
    training_quotes = read_quotes(extracts).filter(
        F.col("order_date") < timestamp_ntz_literal(settings.training_cutoff)
    )
    sellable_sites = (
        extracts["address_book"]
        .filter("sellable")
        .selectExpr("address_id AS location_id")
    )
    offered = join_lookup(
        filter_non_stocked(extracts["item_locations"]),
        sellable_sites,
        "location_id",
        "left_semi",
    )
    return suggest_buyers(
        build_request_history(training_quotes), offered, count, elections
    )


def _select_family_by_vote(votes: DataFrame, key: str, weight: Column) -> DataFrame:
    """Return the highest-weighted ``family`` per ``key``, with its vote share as ``majority``."""
    # Decimal sums are order-independent, so a retried task selects the same family.
    vote_totals = aggregate(
        votes, [key, "family"], votes=F.sum(weight.cast("decimal(13,12)"))
    )
    top_family = F.max(F.struct("votes", F.xxhash64("family"), "family"))["family"]
    vote_share = F.try_divide(F.max("votes").cast("double"), F.sum("votes"))
    return aggregate(vote_totals, [key], family=top_family, majority=vote_share)


def _add_overall_ranking_rows(rows: DataFrame) -> DataFrame:
    """Add a copy of each row with a null ``family``, which represents the overall ranking."""
    return rows.withColumn("family", F.explode(F.array("family", F.lit(None))))


def _rank_customers(history: DataFrame, pair_count: int) -> DataFrame:
    """Compute each customer's ``score`` and rank (``place``), both per family and overall."""
    prior = F.max("customer_pairs") * (PRIOR_REQUESTS / max(pair_count, 1))
    scores = aggregate(
        _add_overall_ranking_rows(history),
        ["family", "customer_id"],
        score=F.count("family") + prior,
    )
    return over_slices(
        scores, ["family"], [F.desc("score"), "customer_id"], place=row_number()
    )


def _explode_ranks(rows: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each row over ``place`` 1 to ``max_rank``, splitting long ranges across tasks."""
    range_starts = F.explode(F.sequence(F.lit(1), max_rank, F.lit(PLACES_PER_TASK)))
    ranges = rows.withColumn("start", range_starts).repartition(
        get_shuffle_partitions(rows), "item_id", "start"
    )
    range_end = F.least(max_rank, F.col("start") + (PLACES_PER_TASK - 1))
    return ranges.withColumn("place", F.explode(F.sequence("start", range_end)))
