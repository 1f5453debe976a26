"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Deduplicate documents with the same shingle set into one node.
2. Prune nodes that have too many shingles unique to them to match any other node.
3. Partition the remaining nodes into shards of bounded size, co-locating similar ones.
4. Route each node as a query to every shard that passes a prefix filter on its rarest shingles.
5. Build an inverted index per shard and answer its queries by T-occurrence search.

No step introduces false negatives. A large group of near-duplicates spans many shards, and a hot
shard's queries are split into blocks, so the work per task is bounded regardless of data skew.

Counting the edges within such a group is quadratic in its size. When only the groups are needed, an
initial search against a small sample merges most of it into a cluster that is known to be
connected. The full search then skips only intra-cluster pairs, which cannot change any group.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchwise.llm.batches import flatten_list_array, release_unused_memory
from branchwise.llm.divide_skip import InvertedIndex
from branchwise.llm.documents import row_key, text_or_empty
from branchwise.llm.links import (
    EDGE_RESULTS_SCHEMA,
    EdgeCollector,
    build_duplicate_groups,
)
from branchwise.llm.shingles import (
    count_private_shingles,
    with_shingle_sets,
    summarize_shingle_sets,
)
from branchwise.operators.components import find_connected_components
from branchwise.operators.hot_keys import get_shuffle_partitions
from branchwise.operators.joins import join_skewed, join_lookup
from branchwise.operators.summaries import aggregate
from branchwise.operators.windows import over_slices, running_sum
from branchwise.storage import materialize, release_materialized

# Fixed cost of processing a set, measured in shingles and added to its size.
_SET_OVERHEAD = 50
_NO_CLUSTER = -1


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings for the join.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum similarity for two documents to match; above 0 and at most 1.
        shard_shingles: Target number of shingles per shard and per query block.
        count_links: Whether to count each document's matches. Does not affect the groups.
        scouts: Approximate number of sets sampled per frequent shingle for the initial search
            when ``count_links`` is false. Affects performance only.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    shard_shingles: int = 250_000
    count_links: bool = True
    scouts: int = 32

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")

    @property
    def overlap_share(self) -> Fraction:
        """Minimum overlap for two sets to match, as a fraction of the sum of their sizes."""
        return self.threshold / (1 + self.threshold)


def group_similar_documents(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Match documents by shingle set similarity and group them into connected components.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with too few words for a
    shingle forms one shingle. A null or blank text has no shingles and matches nothing. The
    threshold is inclusive. Duplicate rows match each other, and null ids are ignored when choosing
    the component id. Texts are never truncated. Empty input returns no rows, and other columns are
    ignored.

    Returns:
        One row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its
        component), ``n_links`` (the number of other rows it matches directly, if counted), its
        ``key``, and ``kept``, which is true for one key per group.
    """
    texts = docs.select(row_key(docs), text_or_empty().alias("text"))
    summaries = materialize(summarize_shingle_sets(texts, settings.shingle_words))
    first_key = F.min(F.struct(F.isnull("key.doc_id").alias("anonymous"), "key"))
    distinct_sets = aggregate(
        summaries.filter("size > 0"),
        ["digest", "size"],
        first=first_key,
        copies=F.count("*"),
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    sets = _get_candidate_sets(texts, nodes, settings)
    prefixes = _get_prefix_shingles(sets, settings)
    find_edges = _find_all_edges if settings.count_links else _find_spanning_edges
    edge_results = find_edges(sets, prefixes, settings)
    release_materialized(sets, prefixes)
    grouped = join_skewed(
        summaries, build_duplicate_groups(nodes, edge_results), ["digest"], "left"
    ).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("leader.key.doc_id", "key.doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.coalesce("leader.key", "key") == F.col("key")).alias("kept"),
        "key",
    )
    return grouped if settings.count_links else grouped.drop("n_links")


def _meets_threshold(
    count: Column | str, share: Fraction, total: Column | str
) -> Column:
    """Check ``count >= share * total`` using integer arithmetic to avoid rounding errors."""
    count, total = (F.col(c) if isinstance(c, str) else c for c in (count, total))
    return count.cast("long") * share.denominator >= total * share.numerator


def _ceil_fraction(share: Fraction, total: np.ndarray | int) -> np.ndarray | int:
    return -(-total * share.numerator // share.denominator)


def _get_candidate_sets(
    texts: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the ``shingles`` of nodes that overlap the rest of the corpus enough to match."""
    total_shingles = nodes.agg(F.sum("size")).first()[0] or 0
    private_counts = count_private_shingles(
        texts, settings.shingle_words, total_shingles
    )
    with_counts = nodes.join(
        private_counts, F.col("digest.high") == F.col("owner"), "left"
    )
    shared_count = F.col("size") - F.coalesce("private", F.lit(0))
    candidates = with_counts.filter(
        _meets_threshold(shared_count, settings.threshold, "size")
    )
    candidates = materialize(candidates.select("first.key", "node", "size", "copies"))
    # Deduplicate before shingling because a text is smaller than its shingle set.
    candidate_texts = (
        join_lookup(texts, candidates, "key", "inner").drop("key").distinct()
    )
    return materialize(with_shingle_sets(candidate_texts, settings.shingle_words))


def _get_prefix_shingles(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a match.

    All sets use the same shingle order: by ``level`` (the integer log2 of the frequency), then by
    hash. The overlap of two sets is at most the ``remaining`` count at their first shared shingle.
    """
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    frequencies = aggregate(postings, ["shingle"], sets=F.count("*")).filter("sets > 1")
    levels = frequencies.select("shingle", F.log2("sets").cast("int").alias("level"))
    descending_window = Window.partitionBy("node").orderBy(
        F.desc("level"), F.desc("shingle")
    )
    ranked = join_skewed(postings, levels, ["shingle"])
    ranked = ranked.withColumn("remaining", F.row_number().over(descending_window))
    return materialize(
        ranked.filter(_meets_threshold("remaining", settings.threshold, "size"))
    )


def _find_all_edges(
    sets: DataFrame, rare: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return edge results that count every edge exactly once."""
    return _search(sets, _plan_searches(rare, settings), settings)


def _find_spanning_edges(
    sets: DataFrame, rare: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Find enough edges to preserve the connected components. Edge counts are not meaningful."""
    cost = F.pow(2, "level") * (F.col("size") + _SET_OVERHEAD)
    frequent = rare.filter(cost > settings.shard_shingles)
    if frequent.isEmpty():
        return _find_all_edges(sets, rare, settings)
    sampled_edges = _search(
        sets, _plan_sampled_searches(frequent, settings), settings, larger_too=True
    )
    clusters = find_connected_components(
        sampled_edges.select("node", "other").filter("node != other")
    )
    remaining_edges = _search(
        sets, _plan_searches(rare, settings, clusters.toDF("node", "crowd")), settings
    )
    return sampled_edges.unionByName(remaining_edges)


def _plan_sampled_searches(frequent: DataFrame, settings: JoinSettings) -> DataFrame:
    """Plan searches that compare all sets sharing a frequent shingle with a sample of them."""
    is_sampled = (
        F.pmod(F.xxhash64("node"), F.pow(2, "level").cast("long")) < settings.scouts
    )
    sample = frequent.filter(is_sampled)
    node_shards = _assign_shards(sample, settings)
    shard_index = sample.join(node_shards, "node").select("shingle", "shard").distinct()
    return _assign_search_blocks(
        join_skewed(frequent, shard_index, ["shingle"]), node_shards, settings
    )


def _plan_searches(
    rare: DataFrame, settings: JoinSettings, clusters: DataFrame | None = None
) -> DataFrame:
    """Plan searches for every match of each ``node`` outside its own cluster (``crowd``).

    The larger set of a pair is the query, so the smaller set needs fewer shingles indexed.
    Every set searches the unclustered sets and each other cluster that indexes one of its prefix
    shingles. A cluster therefore adds rows only for the shingles it contains.
    """
    indexed = rare.filter(
        _meets_threshold("remaining", 2 * settings.overlap_share, "size")
    )
    queries = rare.withColumn("crowd", F.lit(_NO_CLUSTER))
    if clusters is not None:
        cluster_shingles = (
            indexed.join(clusters, "node").select("shingle", "crowd").distinct()
        )
        cluster_queries = join_skewed(rare, cluster_shingles, ["shingle"]).join(
            clusters, ["node", "crowd"], "anti"
        )
        queries = queries.unionByName(cluster_queries)
    node_shards = _assign_shards(indexed, settings, clusters)
    sort_key = F.struct("size", "node")
    join_keys = ["shingle", "crowd"]
    shard_index = aggregate(
        indexed.join(node_shards, "node"),
        [*join_keys, "shard"],
        least=F.min(sort_key),
        most=F.max("size"),
    )
    may_have_match = (
        (sort_key > F.col("least"))
        & _meets_threshold("most", settings.threshold, "size")
        & _meets_threshold(
            "remaining", settings.overlap_share, F.col("size") + F.col("least.size")
        )
    )
    probes = join_skewed(queries, shard_index, join_keys).filter(may_have_match)
    return _assign_search_blocks(probes, node_shards, settings)


def _assign_search_blocks(
    probes: DataFrame, node_shards: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign nodes to (``shard``, ``block``) searches, with ``is_member``/``is_query`` flags."""
    probes = materialize(probes.select("node", "size", "shard").distinct())
    cost = F.sum(F.col("size") + _SET_OVERHEAD)
    block_counts = aggregate(
        probes, ["shard"], blocks=F.ceil(cost / settings.shard_shingles)
    )
    query_block = F.pmod(F.xxhash64("node"), "blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    queries = join_skewed(probes, block_counts, ["shard"]).select(
        "node", "shard", query_block.alias("block"), F.lit(True).alias("visits")
    )
    members = node_shards.join(block_counts, "shard").select(
        "node", "shard", all_blocks.alias("block"), F.lit(False).alias("visits")
    )
    return aggregate(
        queries.unionByName(members),
        ["node", "shard", "block"],
        is_query=F.max("visits"),
        is_member=~F.min("visits"),
    )


def _assign_shards(
    listed: DataFrame, settings: JoinSettings, clusters: DataFrame | None = None
) -> DataFrame:
    """Return each node's cluster (``crowd``) and assigned ``shard``.

    Nodes are sorted by cluster to co-locate its members, then by the first shingle of their highest
    level, which other near-duplicates usually share.
    """
    locality_key = F.max(F.struct("level", F.bitwise_not("shingle")))
    keyed_nodes = aggregate(listed, ["node", "size"], anchor=locality_key)
    if clusters is None:
        keyed_nodes = keyed_nodes.withColumn("crowd", F.lit(_NO_CLUSTER))
    else:
        keyed_nodes = keyed_nodes.join(clusters, "node", "left").fillna(
            _NO_CLUSTER, ["crowd"]
        )
    cumulative_cost = running_sum(F.col("size") + _SET_OVERHEAD)
    ordered_nodes = over_slices(
        keyed_nodes, [], ["crowd", "anchor", "size", "node"], load=cumulative_cost
    )
    shard = F.expr(f"load div {settings.shard_shingles}")
    return ordered_nodes.select("node", "crowd", shard.alias("shard"))


def _search(
    sets: DataFrame,
    searches: DataFrame,
    settings: JoinSettings,
    larger_too: bool = False,
) -> DataFrame:
    """Match each query against smaller shard members, or members of any size if ``larger_too``."""
    threshold = settings.threshold
    overlap_share = settings.overlap_share

    def search_block(rows: pa.Table) -> pa.Table:
        release_unused_memory()
        rows = rows.sort_by([("size", "ascending"), ("node", "ascending")])
        collector = EdgeCollector(rows["node"].to_numpy(), rows["copies"].to_numpy())
        shingles, offsets = flatten_list_array(rows["shingles"])
        members = np.flatnonzero(rows["is_member"])
        index = InvertedIndex(*flatten_list_array(rows["shingles"].take(members)))
        member_sizes = np.diff(offsets)[members]
        for query in np.flatnonzero(rows["is_query"]):
            query_set = shingles[offsets[query] : offsets[query + 1]]
            start = np.searchsorted(
                member_sizes, _ceil_fraction(threshold, len(query_set))
            )
            if larger_too:
                end = np.searchsorted(
                    member_sizes, len(query_set) // threshold, side="right"
                )
            else:
                end = np.searchsorted(members, query)
            min_overlaps = _ceil_fraction(
                overlap_share, len(query_set) + member_sizes[start:end]
            )
            collector.add(query, members[index.search(query_set, start, min_overlaps)])
        return collector.findings()

    # Searches are expensive for their input size, so set the partition count rather than use AQE.
    partitioned = searches.join(sets, "node").repartition(
        get_shuffle_partitions(sets), "shard", "block"
    )
    return materialize(
        partitioned.groupBy("shard", "block").applyInArrow(
            search_block, EDGE_RESULTS_SCHEMA
        )
    )
