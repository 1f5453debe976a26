"""Assign exact block quotas to shards as a uniform random permutation would, without building one.

The root of a binary tree holds every source's quota. Each node samples the blocks for the left half
of its shards from all sources without replacement, and assigns the rest to the right half. Nodes
split independently, so each level of the tree can be distributed across the cluster.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.operators.hot_keys import get_shuffle_partitions
from branchwise.operators.summaries import alias_columns

# A prime near 2^62 / golden ratio. It is coprime to every quota, so striding gives a permutation.
_STRIDE = 2850178704830800027
_LEVELS_PER_SHUFFLE = 4
_SOURCES_PER_POOL = 128


def assign_blocks_to_shards(quotas: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Assign blocks ``0 .. quota - 1`` of each ``source_no`` to shards ``0 .. num_shards - 1``.

    Every block goes to exactly one shard, and shard sizes differ by at most one block.

    Returns:
        A DataFrame with columns ``source_no``, ``block`` and ``shard``.
    """
    root_holding = _named_struct(
        source_no=F.col("source_no"),
        quota=F.col("quota"),
        first=_long_literal(0),
        count=F.col("quota"),
    )
    root = quotas.filter("quota > 0").agg(
        F.sort_array(F.collect_list(root_holding)).alias("holdings")
    )
    nodes = root.select(
        _long_literal(0).alias("shard"),
        _long_literal(num_shards).alias("shards"),
        "holdings",
    )

    block_count = _blocks(F.col("holdings"))
    left_counts = _sample_left_counts(seed)
    children = _split_node()
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.filter(F.size("holdings") > 0).withColumn("blocks", block_count)
        nodes = nodes.withColumn("drawn", left_counts).select(F.inline(children))
        if level % _LEVELS_PER_SHUFFLE == 0:
            nodes = nodes.repartition(get_shuffle_partitions(nodes), "shard")

    ranks = F.sequence("first", F.col("first") + F.col("count") - 1)
    leaves = nodes.select("shard", F.inline("holdings")).withColumn(
        "rank", F.explode(ranks)
    )
    strided_rank = F.col("rank").cast("decimal(18,0)") * _STRIDE + F.xxhash64(
        "source_no", F.lit(seed)
    )
    block = F.pmod(strided_rank, "quota").cast("long").alias("block")
    # Hint a sort-merge join: Spark estimates the size from the single root row and would otherwise
    # broadcast all the exploded blocks.
    return leaves.select("source_no", block, "shard").hint("merge")


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in ``draws`` without replacement, deterministic in ``seed``.

    Each outcome's log-probability is computed from the previous one. The Gumbel-max trick (add
    Gumbel noise and take the argmax) then samples the distribution without normalising it.
    """
    # By Hoeffding's inequality, outcomes further from the mean have total probability below 1e-21.
    max_deviation = 5 * F.sqrt(F.least(successes, draws))
    mean = successes.cast("double") * draws / F.greatest(population, F.lit(1))
    min_outcome = F.greatest(
        _long_literal(0), successes + draws - population, F.floor(mean - max_deviation)
    )
    max_outcome = F.least(successes, draws, F.ceil(mean + max_deviation))

    def update_argmax(acc: Column, outcome: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, outcome), 12) + 0.5) / 2.0**52
        candidate = _named_struct(
            score=acc["log_p"] - F.log(-F.log(uniform)), outcome=outcome
        )
        numerator = (successes - outcome).cast("double") * (draws - outcome)
        denominator = (outcome + 1.0) * (population - successes - draws + outcome + 1)
        log_p = acc["log_p"] + F.log(numerator / denominator)
        return _named_struct(log_p=log_p, best=F.greatest(acc["best"], candidate))

    initial = _named_struct(
        log_p=F.lit(0.0),
        best=_named_struct(score=F.lit(float("-inf")), outcome=min_outcome),
    )
    outcomes = F.sequence(min_outcome, max_outcome)
    return F.aggregate(
        outcomes, initial, update_argmax, lambda acc: acc["best"]["outcome"]
    )


def _sample_left_counts(seed: int) -> Column:
    """Sample how many blocks of each holding go to the left child.

    Sequential sampling copies its result array at every step, so the array must stay short.
    Sampling across pools of sources and then within each pool gives the same distribution as a
    single pass over all sources.
    """
    last_index = F.size("holdings") - 1

    def slice_pool(start: Column) -> Column:
        indices = F.sequence(start, F.least(start + _SOURCES_PER_POOL - 1, last_index))
        return F.transform(indices, lambda index: F.col("holdings")[index])

    def pool_to_holding(pool: Column, pool_index: Column) -> Column:
        return _named_struct(source_no=-1 - pool_index, count=_blocks(pool))

    pools = F.transform(
        F.sequence(F.lit(0), last_index, F.lit(_SOURCES_PER_POOL)), slice_pool
    )
    left_total = F.expr("blocks * ((shards + 1) div 2) div shards")
    pool_counts = _sample_multivariate_hypergeometric(
        F.transform(pools, pool_to_holding), left_total, seed
    )
    return F.flatten(
        F.zip_with(
            pools,
            pool_counts,
            lambda pool, n: _sample_multivariate_hypergeometric(pool, n, seed),
        )
    )


def _sample_multivariate_hypergeometric(
    holdings: Column, draws: Column, seed: int
) -> Column:
    """Split ``draws`` blocks across the holdings by sequential hypergeometric sampling."""

    def sample_holding(acc: Column, holding: Column) -> Column:
        node_seed = F.xxhash64("shard", "shards", holding["source_no"], F.lit(seed))
        sampled_count = sample_hypergeometric(
            acc["unseen"], holding["count"], acc["wanted"], node_seed
        )

        def update_accumulator(count: Column) -> Column:
            return _named_struct(
                unseen=acc["unseen"] - holding["count"],
                wanted=acc["wanted"] - count,
                drawn=F.concat(acc["drawn"], F.array(count)),
            )

        # Bind the sample to a lambda variable so it is evaluated once, however often it is used.
        return F.transform(F.array(sampled_count), update_accumulator)[0]

    initial = _named_struct(
        unseen=_blocks(holdings), wanted=draws, drawn=F.array().cast("array<long>")
    )
    return F.aggregate(holdings, initial, sample_holding, lambda acc: acc["drawn"])


def _blocks(holdings: Column) -> Column:
    return F.aggregate(
        holdings, _long_literal(0), lambda acc, holding: acc + holding["count"]
    )


def _split_node() -> Column:
    """Split a node into two children. The left one gets the lower ranks of each source's blocks."""

    def to_left(holding: Column, left_count: Column) -> Column:
        return holding.withField("count", left_count)

    def to_right(holding: Column, left_count: Column) -> Column:
        remainder = holding.withField("count", holding["count"] - left_count)
        return remainder.withField("first", holding["first"] + left_count)

    left, right = (
        F.filter(
            F.zip_with("holdings", "drawn", split_fn),
            lambda holding: holding["count"] > 0,
        )
        for split_fn in (to_left, to_right)
    )
    left_shards = F.expr("(shards + 1) div 2")
    return F.array(
        _named_struct(shard=F.col("shard"), shards=left_shards, holdings=left),
        _named_struct(
            shard=F.col("shard") + left_shards,
            shards=F.col("shards") - left_shards,
            holdings=right,
        ),
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*alias_columns(fields))


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")
