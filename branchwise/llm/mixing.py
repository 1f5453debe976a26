"""Mixing sources to target weights, in shards that each look like the whole mix.

Each source's documents are lined up in a random order, over and over if the source is to be
repeated, and that line is cut into blocks up to the source's target. A splitting tree deals the
blocks to the shards, and each shard shuffles what it received. Only keys and sizes are moved.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchwise.llm.documents import (
    WORD_PATTERN,
    row_key,
    text_or_empty,
    join_documents,
)
from branchwise.llm.splitting_tree import assign_blocks_to_shards
from branchwise.operators.joins import join_skewed
from branchwise.operators.summaries import aggregate
from branchwise.operators.windows import over_slices, running_sum
from branchwise.storage import materialize


@dataclass(frozen=True)
class MixSettings:
    """How large a mix is and how it is laid out.

    Attributes:
        share: The words of the mix, as a multiple of the words of all documents.
        max_repeats: How often a document may be taken.
        shard_words: The words that a shard should hold. The default suits a few terabytes.
        min_shards: The number of shards that even a small mix gets.
        block_words: The words that are dealt to a shard together.
        max_sources: The sources are broadcast, so more than these are refused.
        seed: Fixes every random choice.
    """

    share: float = 1.0
    max_repeats: int = 3
    shard_words: int = 2**20
    min_shards: int = 64
    block_words: int = 1024
    max_sources: int = 100_000
    seed: int = 0


@dataclass(frozen=True)
class Mix:
    """What a mix takes and where it puts it.

    Attributes:
        documents: Every input row with its ``row_no``, ``doc_id``, ``source`` and ``size`` in
            words, and its source's ``source_size`` and ``target``.
        draws: One row each time a document is taken: its ``row_no``, ``key``, ``source``, ``size``
            and ``repeat`` (from 0), and its ``shard`` and ``position`` there (from 0).
    """

    documents: DataFrame
    draws: DataFrame

    def words_taken(self) -> DataFrame:
        """``documents`` with the words ``taken`` from each, repeats counted."""
        taken = aggregate(self.draws, ["row_no"], taken=F.sum("size"))
        return (
            self.documents.join(taken, "row_no", "left")
            .fillna(0, ["taken"])
            .drop("row_no")
        )

    def shards(self, docs: DataFrame) -> DataFrame:
        """Each draw's ``shard``, ``position`` and whole ``document``, shard by shard in order."""
        placed = join_documents(
            self.draws.select("key", "shard", "position"), docs
        ).drop("key")
        return placed.repartition("shard").sortWithinPartitions("shard", "position")

    def rows(self, docs: DataFrame) -> DataFrame:
        """The :meth:`shards` with just the columns of ``docs``."""
        return self.shards(docs).select("document.*")


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Weigh sources by name; one that is not listed is left out of the mix."""
    listed = (
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    )
    return F.coalesce(*listed, F.lit(0.0))


def cycling_weights(weights: Sequence[float]) -> Column:
    """Give the sources, in code point order with null last, these weights over and over."""
    return F.array(*(F.lit(float(w)) for w in weights))[
        F.col("source_no") % len(weights)
    ]


def mix_sources(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> Mix:
    """Take whole documents so that each ``source`` has its ``weight``'s share of the words.

    A target stops at ``max_repeats`` times its source's size, and the excess is shared among the
    other sources by weight. A source's words miss its target by at most half a document.

    A null source is a source like any other. A null or blank text has no words and is never taken.
    Repeated rows and rows without an id count as documents of their own. An empty table gives an
    empty mix. The result depends on the rows and the seed, not on their order or partitioning.
    A very long document is still taken whole or not at all. Other columns are ignored.
    """
    sized = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row_no"),
            row_key(docs),
            "source",
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("long")
            .alias("size"),
        )
    )
    sizes = aggregate(sized, ["source"], source_size=F.sum("size"))
    source_count, all_words = sizes.agg(F.count("*"), F.sum("source_size")).first()
    if source_count > settings.max_sources:
        raise ValueError(f"{source_count} sources are more than max_sources allows")
    mix_words = settings.share * (all_words or 0)
    sources = materialize(_with_targets(sizes, weight, mix_words, settings.max_repeats))
    documents = join_skewed(sized, F.broadcast(sources), ["source"])

    quotas = sources.withColumn("quota", F.ceil(F.col("target") / settings.block_words))
    shards = max(settings.min_shards, math.ceil(mix_words / settings.shard_words))
    dealt = (
        _copies(documents, settings.seed)
        .withColumn("block", F.expr(f"start div {settings.block_words}"))
        .join(
            assign_blocks_to_shards(quotas, shards, settings.seed),
            ["source_no", "block"],
        )
    )
    luck = F.xxhash64("source_no", "start", F.lit(settings.seed))
    shuffled = Window.partitionBy("shard").orderBy(luck, "source_no", "start")
    position = (F.row_number().over(shuffled) - 1).alias("position")
    return Mix(
        documents.select(
            "row_no", "key.doc_id", "source", "size", "source_size", "target"
        ),
        dealt.select("row_no", "key", "source", "size", "repeat", "shard", position),
    )


def _with_targets(
    sizes: DataFrame, weight: Column, words: float, max_repeats: int
) -> DataFrame:
    """Number the sources and share ``words`` among them.

    As the words per unit of weight rise, sources fill up in the order of their limit per weight.
    Supposing that the first k are full gives one such level for each k; the highest is right.
    """
    every_source = Window.partitionBy(F.lit(0))
    by_name = every_source.orderBy(F.asc_nulls_last("source"))
    limit = F.when(F.col("weight") > 0, F.col("source_size") * max_repeats).otherwise(0)
    by_room = every_source.orderBy(F.try_divide("limit", "weight"), "source_no")
    full = F.sum("limit").over(by_room.rowsBetween(Window.unboundedPreceding, -1))
    sharing = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    fair_share = F.col("weight") * F.max("level").over(every_source)
    return (
        sizes.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.greatest(weight, F.lit(0.0)))
        .withColumn("limit", limit)
        .withColumn(
            "level", F.try_divide(F.lit(words) - F.coalesce(full, F.lit(0)), sharing)
        )
        .withColumn("target", F.least(fair_share, F.col("limit").cast("double")))
        .select("source", "source_no", "source_size", "target")
    )


def _copies(documents: DataFrame, seed: int) -> DataFrame:
    """One row per ``repeat`` of a document that is taken, with its ``start`` in its source's line.

    The last, partial round takes the documents that fit, and then the one that best fills the gap.
    """
    order = [F.xxhash64("key", F.lit(seed)), "key", "row_no"]
    lined_up = (
        over_slices(
            documents.filter("size > 0"), ["source_no"], order, end=running_sum("size")
        )
        .withColumn("rounds", F.floor(F.col("target") / F.col("source_size")))
        .withColumn("rest", F.col("target") - F.col("rounds") * F.col("source_size"))
    )
    fits = F.col("end") <= F.col("rest")
    reached = F.max(F.when(fits, F.col("end")).otherwise(0))
    left_out = lined_up.filter(~fits).join(
        F.broadcast(aggregate(lined_up, ["source_no"], reached=reached)), "source_no"
    )
    gap = F.col("rest") - F.col("reached")
    best = F.min(F.struct(F.abs(F.col("size") - gap), "end", "reached"))
    fillers = aggregate(
        left_out.filter(F.col("size") < 2 * gap), ["source_no"], filler=best
    )

    is_filler = F.col("end").eqNullSafe(F.col("filler.end"))
    times = F.col("rounds") + (fits | is_filler).cast("long")
    fills_gap = is_filler & (F.col("repeat") == F.col("rounds"))
    offset = F.when(fills_gap, F.col("filler.reached")).otherwise(
        F.col("end") - F.col("size")
    )
    return (
        lined_up.join(F.broadcast(fillers), "source_no", "left")
        .filter(times > 0)
        .withColumn("repeat", F.explode(F.sequence(F.lit(0), times - 1)))
        .withColumn("start", F.col("repeat") * F.col("source_size") + offset)
    )
