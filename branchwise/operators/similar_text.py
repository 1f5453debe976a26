"""Similarity join for texts within edit distance 2, without an all-pairs comparison.

If the shorter of two similar texts is split into segments, two edits affect at most two of them.
The rest appear unchanged in the longer text, offset by any preceding insertions or deletions. Texts
are therefore joined on signatures built by removing each possible pair of segments, and edit
distance is computed only for the matches. Any segment count finds every pair. More segments mean
more signatures but fewer false positives, so the count grows with the block size.

Texts that differ only within one short substring share a signature however they are segmented.
These oversized groups are joined on signatures built by deleting up to two characters (symmetric
delete), which also finds every pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchwise.operators.hot_keys import get_shuffle_partitions
from branchwise.operators.joins import join_in_blocks, join_skewed, join_lookup
from branchwise.operators.summaries import aggregate
from branchwise.storage import materialize

MAX_EDITS = 2
# Add one segment each time the number of texts in a block grows by this factor.
TEXTS_PER_SEGMENT = 8.0
# A signature group is oversized when it exceeds this size plus the break-even size at which
# pairwise comparison costs as much as generating deletion variants.
CROWD = 32
DELETIONS_PER_COMPARISON = 16.0

# Possible length changes in the first and second edited segments of the longer text.
_LENGTH_DELTAS = ((0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2))


def find_similar_texts(rows: DataFrame, blocking_key: str, text: str) -> DataFrame:
    """Return pairs ``text_a`` <= ``text_b`` per ``blocking_key`` with edit ``distance`` at most 2.

    Each distinct text also pairs with itself. An edit inserts, deletes or replaces one code point.
    """
    texts = rows.select(blocking_key, F.col(text).alias("text")).dropna().distinct()
    # Referencing the count makes Spark compute the distance once per pair, after deduplication.
    distance = F.when(F.count("*") > 0, F.levenshtein("text_a", "text_b", MAX_EDITS))
    candidates = generate_candidate_pairs(texts, blocking_key)
    scored = aggregate(candidates, candidates.columns, distance=distance)
    self_pairs = texts.select(blocking_key, "text", "text", F.lit(0))
    return scored.filter(F.col("distance") > 0).union(self_pairs)


def generate_candidate_pairs(texts: DataFrame, blocking_key: str) -> DataFrame:
    """Return a superset of the similar pairs ``text_a`` < ``text_b``, possibly with duplicates."""
    signatures = materialize(_build_segment_signatures(texts, blocking_key))
    estimated_variants = F.pow(F.min(F.length("text")), 2) / 2
    groups = aggregate(
        signatures,
        ["signature"],
        is_useful=F.bool_or("is_shorter")
        & (F.min(F.xxhash64("text")) < F.max(F.xxhash64("text"))),
        is_crowd=F.count("*") > CROWD + estimated_variants / DELETIONS_PER_COMPARISON,
    )
    shared_signatures = materialize(
        join_skewed(signatures, groups.filter("is_useful"), ["signature"])
    )
    small_groups = shared_signatures.filter(~F.col("is_crowd"))
    pairs = _join_text_pairs(
        small_groups.filter("is_shorter"), small_groups, blocking_key, "text != other"
    )

    oversized_group_texts = (
        shared_signatures.filter("is_crowd").select(blocking_key, "text").distinct()
    )
    if oversized_group_texts.isEmpty():
        return pairs
    variants = _build_deletion_signatures(oversized_group_texts, blocking_key)
    return pairs.union(
        _join_text_pairs(variants, variants, blocking_key, "text < other")
    )


def _join_text_pairs(
    texts: DataFrame, others: DataFrame, blocking_key: str, wanted: str
) -> DataFrame:
    join_keys = ["signature", blocking_key]
    others = others.select(*join_keys, F.col("text").alias("other"))
    pairs = join_in_blocks(texts.select(*join_keys, "text"), others, join_keys).filter(
        wanted
    )
    return pairs.select(
        blocking_key,
        F.least("text", "other").alias("text_a"),
        F.greatest("text", "other").alias("text_b"),
    )


def _build_segment_signatures(texts: DataFrame, blocking_key: str) -> DataFrame:
    block_sizes = aggregate(texts, [blocking_key], size=F.count("*")).filter(
        F.col("size") > 1
    )
    num_segments = F.greatest(
        F.ceil(F.log(TEXTS_PER_SEGMENT, "size")).cast("int"), F.lit(MAX_EDITS)
    )
    segment_pairs = (
        join_skewed(
            texts,
            block_sizes.select(blocking_key, num_segments.alias("segments")),
            [blocking_key],
        )
        .repartition(get_shuffle_partitions(texts), blocking_key, "text")
        .withColumn("second", F.explode(F.sequence(F.lit(1), F.col("segments") - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.col("second") - 1)))
    )
    return _build_remainder_signatures(segment_pairs, blocking_key)


def _build_deletion_signatures(texts: DataFrame, blocking_key: str) -> DataFrame:
    """Return a ``signature`` for each variant of up to two deletions shared by multiple texts."""

    def delete_char(text: Column, position: Column) -> Column:
        return F.concat(F.left(text, position - 1), F.substr(text, position + 1))

    # Repartition by a hash: Spark would skip a shuffle on the keys used to deduplicate the texts and
    # then explode them in a single task. Deleting at position 0 is a no-op.
    variants = (
        texts.repartition(
            get_shuffle_partitions(texts), F.xxhash64(blocking_key, "text")
        )
        .withColumn("second", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .withColumn("shortened", delete_char(F.col("text"), F.col("second")))
        .withColumn("owner", F.xxhash64("text"))
        .withColumn("first", F.explode(F.expr("sequence(0, greatest(second - 1, 0))")))
        .withColumn(
            "signature",
            F.xxhash64(blocking_key, delete_char(F.col("shortened"), F.col("first"))),
        )
    )
    groups = aggregate(variants, ["signature"], several=F.min("owner") < F.max("owner"))
    shared_signatures = materialize(groups.filter("several").select("signature"))
    shared_variants = join_lookup(
        variants.select(blocking_key, "text", "signature"),
        shared_signatures,
        "signature",
        "left_semi",
    )
    return materialize(shared_variants.distinct())


def _build_remainder_signatures(
    segment_pairs: DataFrame, blocking_key: str
) -> DataFrame:
    """Return a ``signature`` per length delta, with segments ``first`` and ``second`` removed.

    When both deltas are zero, the text is treated as the shorter one of the pair.
    """
    offsets_sql = ", ".join(
        f"struct({first_delta}, {first_delta + second_delta})"
        for first_delta, second_delta in _LENGTH_DELTAS
    )
    with_offsets = segment_pairs.selectExpr(
        "*", f"inline(array({offsets_sql})) AS (shift, gain)"
    )
    first, second, shift, length_delta = (
        F.col(name) for name in ("first", "second", "shift", "gain")
    )
    base_length = F.length("text") - length_delta

    def get_segment_start(segment: Column) -> Column:
        return (segment * base_length / F.col("segments")).cast("int")

    def slice_text(start: Column, end: Column, offset: Column) -> Column:
        return F.col("text").substr(start + offset + 1, end - start)

    signature = F.xxhash64(
        blocking_key,
        base_length,
        first,
        second,
        slice_text(F.lit(0), get_segment_start(first), F.lit(0)),
        slice_text(get_segment_start(first + 1), get_segment_start(second), shift),
        slice_text(get_segment_start(second + 1), base_length, length_delta),
    )
    is_shorter = ((shift == 0) & (length_delta == 0)).alias("is_shorter")
    return with_offsets.select(
        blocking_key, "text", signature.alias("signature"), is_shorter
    )
