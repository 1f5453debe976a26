"""Pack documents into training sequences by power-of-two decomposition.

A 5,000-token document is split into sequences of 2,048, 2,048, 512, 256, 128 and 8 tokens.
Sequences are bucketed by length and each batch comes from a single bucket, so no padding is needed
and attention never crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.batches import (
    build_binary_array,
    sizes_to_offsets,
    split_text_batches,
)
from branchwise.llm.documents import text_or_empty
from branchwise.llm.tokenizing import EncodedBatch, Encoder, broadcast_tokenizer

_SEQUENCE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, slot long, token_ids binary"
)
# Sequence id layout, from high bits to low: bucket, partition id, per-partition counter.
_TASK_SHIFT, _BUCKET_SHIFT = 33, 57


def pack_documents(
    docs: DataFrame,
    eos_id: int,
    max_length: int = 2048,
    batch_tokens: int = 8192,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into sequences of power-of-two length.

    A null or empty text yields only the EOS token, and a long one yields as many sequences as it
    needs. Every row is packed, including duplicates and rows without an id. Empty input gives no
    sequences, and other columns are ignored.

    Each task fills its own buckets to avoid shuffling tokens. The trade-off is that each task's
    last batch in a bucket may be incomplete.

    Returns:
        One row per sequence: ``doc_id``, ``start`` (token offset in the document), ``length``,
        ``doc_tokens``, ``token_ids`` (little-endian unsigned 32-bit), a unique ``sequence_id`` that
        sorts by length, and a ``batch_id`` shared by ``batch_tokens`` tokens from the same bucket.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    if batch_tokens < 1 or batch_tokens % max_length:
        raise ValueError("batch_tokens must be a multiple of max_length")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer.value)
        buckets = _LengthBuckets(max_length)
        for batch in split_text_batches(batches):
            yield buckets.add(batch["doc_id"], encoder.encode(batch["text"]), eos_id)

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Sort so that sequence ids are deterministic across task retries.
    sequences = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )
    bucket = F.bit_count(F.col("length") - 1).cast("long")
    partition_id = F.spark_partition_id().cast("long")
    base_id = F.shiftleft(bucket, _BUCKET_SHIFT) + F.shiftleft(
        partition_id, _TASK_SHIFT
    )
    index_in_batch = F.col("slot") % F.expr(f"{batch_tokens} div length")
    return (
        sequences.withColumn("sequence_id", base_id + F.col("slot"))
        .withColumn("batch_id", F.col("sequence_id") - index_in_batch)
        .drop("slot")
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write packed sequences to a new directory as Parquet, partitioned by ``length``."""
    sorted_sequences = sequences.sortWithinPartitions("length", "sequence_id")
    sorted_sequences.write.partitionBy("length").parquet(path)


class _LengthBuckets:
    """Per-task length buckets, longest first, each with a running sequence count."""

    def __init__(self, max_length: int) -> None:
        self._lengths = max_length >> np.arange(max_length.bit_length())
        self._filled = np.zeros(len(self._lengths), np.int64)

    def add(
        self, doc_ids: pa.Array, encoded: EncodedBatch, eos_id: int
    ) -> pa.RecordBatch:
        """Split documents into sequences and assign each the next slot in its bucket."""
        doc_offsets = encoded.chunk_tokens[encoded.text_chunks]
        token_ids = np.insert(encoded.ids, doc_offsets[1:], eos_id)
        doc_tokens = np.diff(doc_offsets) + 1

        # Take as many max-length sequences as fit, then one per set bit of the remainder.
        counts = doc_tokens[:, None] // self._lengths
        counts[:, 1:] %= 2
        doc_idx, bucket_idx = np.divmod(
            np.repeat(np.arange(counts.size), counts.ravel()), counts.shape[1]
        )
        lengths = self._lengths[bucket_idx]
        offsets = sizes_to_offsets(lengths)

        slots = np.empty(len(lengths), np.int64)
        for bucket, count in enumerate(counts.sum(axis=0)):
            slots[bucket_idx == bucket] = self._filled[bucket] + np.arange(count)
            self._filled[bucket] += count
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx),
                "start": offsets[:-1] - sizes_to_offsets(doc_tokens)[doc_idx],
                "length": lengths,
                "doc_tokens": doc_tokens[doc_idx],
                "slot": slots,
                "token_ids": build_binary_array(token_ids, offsets),
            }
        )
