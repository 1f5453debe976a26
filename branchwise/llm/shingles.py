"""Word shingle sets for documents, and a prefilter for sets that cannot be near-duplicates.

A shingle is represented by a 64-bit hash, and a set by a 128-bit digest of its sorted hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.batches import (
    build_binary_array,
    build_list_array,
    split_lowercase_words,
    sizes_to_offsets,
    get_string_buffers,
    release_unused_memory,
    run_start_mask,
    split_text_batches,
)
from branchwise.operators.hot_keys import get_shuffle_partitions

BUCKET_SHINGLES = 2_000_000
# Sentinel owner for a shingle that is known to occur in multiple sets.
_SHARED_OWNER = 0


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct ``width``-word shingles of each text as sorted hashes.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words, offsets = split_lowercase_words(texts)
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_hashes = word_hashes[encoded.indices.to_numpy()]
    shingle_hashes = _hash_shingles(word_hashes, width)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start < width:
            sets.append(_hash_shingles(word_hashes[start:end], max(1, end - start)))
        else:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return sets


def summarize_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with the ``size`` and ``digest`` (two longs) of its shingle set."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = compute_shingle_sets(batch["text"], width)
            digests = pa.StructArray.from_arrays(
                list(_compute_set_digests(sets).T), ["high", "low"]
            )
            with_size = batch.drop_columns("text").append_column(
                "size", pa.array(_get_set_sizes(sets))
            )
            yield with_size.append_column("digest", digests)

    summary_schema = "size long, digest struct<high: long, low: long>"
    return texts.mapInArrow(
        summarize_batches, f"{texts.drop('text').schema.toDDL()}, {summary_schema}"
    )


def with_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with a ``shingles`` array column that holds its shingle set."""

    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = compute_shingle_sets(batch["text"], width)
            shingles = build_list_array(
                np.concatenate(sets), sizes_to_offsets(_get_set_sizes(sets))
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    return texts.mapInArrow(
        add_shingles, f"{texts.drop('text').schema.toDDL()}, shingles array<long>"
    )


def count_private_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Count each set's ``private`` shingles, keyed by ``owner``, the high half of its digest.

    A shingle is private if it occurs in only one set; identical sets count as one. Shingles are
    hash-partitioned into buckets, truncated to 32 bits and shuffled in packed blocks. A hash
    collision can only cause an undercount. Sets with no private shingles are omitted.
    """
    num_buckets = max(
        get_shuffle_partitions(texts), math.ceil(total_shingles / BUCKET_SHINGLES)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = compute_shingle_sets(batch["text"], width)
            hashes = np.concatenate(sets)
            owners = np.repeat(_compute_set_digests(sets)[:, 0], _get_set_sizes(sets))
            hashes, owners = _deduplicate_postings(hashes, owners)
            yield _blocks(
                (hashes >> 32) % num_buckets, owners, hashes.astype(np.uint32)
            )

    def count_private_in_bucket(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_unused_memory()
        postings: list[tuple[np.ndarray, np.ndarray]] = []
        num_pending = 0
        for block in blocks:
            postings.append(_unpack_postings(block))
            num_pending += len(postings[-1][0])
            # Hot shingles arrive from every task, so deduplicate periodically to limit memory use.
            if num_pending > 2 * BUCKET_SHINGLES:
                postings = [_deduplicate_postings(*map(np.concatenate, zip(*postings)))]
                num_pending = 0
        _, owners = _deduplicate_postings(*map(np.concatenate, zip(*postings)))
        owners, counts = np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
        yield _blocks(owners % num_buckets, owners, counts.astype(np.uint32))

    def sum_counts_by_owner(
        blocks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts, owners = map(np.concatenate, zip(*map(_unpack_postings, blocks)))
        encoded_owners = pa.array(owners).dictionary_encode()
        private_counts = np.bincount(encoded_owners.indices.to_numpy(), counts).astype(
            np.int64
        )
        yield pa.record_batch(
            {"owner": encoded_owners.dictionary, "private": private_counts}
        )

    block_schema = "bucket long, owners binary, numbers binary"
    posting_blocks = texts.select(F.col("text")).mapInArrow(emit_postings, block_schema)
    partial_counts = posting_blocks.groupBy("bucket").applyInArrow(
        count_private_in_bucket, block_schema
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_counts_by_owner, "owner long, private long"
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    num_shingles = max(0, len(word_hashes) - width + 1)
    shingle_hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(width):
        shingle_hashes += word_hashes[offset : offset + num_shingles]
        shingle_hashes *= np.uint64(0x9E3779B97F4A7C15)
        shingle_hashes ^= shingle_hashes >> np.uint64(32)
    return shingle_hashes.view(np.int64)


def _get_set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))


def _compute_set_digests(sets: list[np.ndarray]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), "<i8").reshape(
        -1, 2
    )


def _deduplicate_postings(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate postings by key, preserving order and marking keys with several owners as shared.

    Postings are grouped by the low 32 bits of the key, so duplicates of wider keys may remain.
    """
    # Sorting keys with their indices packed into the low bits is several times faster than argsort.
    packed = keys.astype(np.uint64) << np.uint64(32) | np.arange(
        len(keys), dtype=np.uint64
    )
    packed.sort()
    repeat_idx = np.flatnonzero(~run_start_mask(packed >> np.uint64(32)))
    dup_idx = packed[repeat_idx].astype(np.uint32)
    prev_idx = packed[repeat_idx - 1].astype(np.uint32)
    is_same_key = keys[dup_idx] == keys[prev_idx]
    dup_idx = dup_idx[is_same_key]
    prev_idx = prev_idx[is_same_key]

    is_shared = np.isin(
        keys[prev_idx], keys[prev_idx[owners[dup_idx] != owners[prev_idx]]]
    )
    resolved_owners = owners.copy()
    resolved_owners[prev_idx[is_shared]] = _SHARED_OWNER
    return np.delete(keys, dup_idx), np.delete(resolved_owners, dup_idx)


def _blocks(
    buckets: np.ndarray, owners: np.ndarray, numbers: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per bucket. Each owner's entries stay adjacent to compress well."""
    packed = np.sort(buckets << 32 | np.arange(len(buckets)))
    order, buckets = packed & 0xFFFFFFFF, packed >> 32
    starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "owners": build_binary_array(owners[order], offsets),
            "numbers": build_binary_array(numbers[order], offsets),
        }
    )


def _unpack_postings(blocks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    numbers = get_string_buffers(blocks["numbers"])[0]
    owners = get_string_buffers(blocks["owners"])[0]
    return numbers.view(np.uint32), owners.view(np.int64)
