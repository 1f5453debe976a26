"""Encoding, packing and incremental token counting all match full-text tokenization."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from branchwise.llm import tokenizing
from branchwise.llm.documents import read_table
from branchwise.llm.packing import pack_documents, write_buckets
from branchwise.llm.personal_data import find_pii
from branchwise.llm.queries import packed_sequences, redacted_token_counts
from branchwise.llm.segment_tree import SegmentTree
from branchwise.llm.token_counts import Edit, TokenCounter, TokenTreeWorker
from branchwise.llm.tokenizing import Encoder, broadcast_tokenizer
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u2003'.-7é漢🙂",
    "  ",
    "'s",
    "'ll",
    "the",
    " of",
    "Ab",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join) | st.text(
    max_size=20
)


@pytest.fixture(scope="module")
def shared(spark):
    return broadcast_tokenizer(spark)


@pytest.fixture(scope="module")
def ids_of(shared):
    tokenizer = Tokenizer.from_str(shared.value)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(shared):
    return Encoder(shared.value)


@pytest.fixture(scope="module")
def keeper(shared):
    return TokenTreeWorker(shared, leaf_size=2)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=st.lists(TEXTS, max_size=4))
def test_chunked_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    offsets = encoded.chunk_tokens[encoded.text_chunks]
    actual = [
        encoded.ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [ids_of(text) for text in texts]


@pytest.mark.parametrize(
    ("limit", "value"), [("_CACHE_BYTES", 3000), ("_LOOKS_PER_CHUNK", 2)]
)
def test_cache_limits_do_not_change_token_ids(
    shared, ids_of, monkeypatch, limit, value
):
    monkeypatch.setattr(tokenizing, limit, value)
    encoder = Encoder(shared.value)
    for seed, num_words in enumerate([60, 3, 60, 0, 400, 5, 60]):
        text = generate_text(seed, num_words)
        assert encoder.encode(pa.array([text])).ids.tolist() == ids_of(text)


def test_rejects_incompatible_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        broadcast_tokenizer(
            spark, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_packed_sequences_have_power_of_two_lengths_and_round_trip(
    spark, ids_of, tmp_path
):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " a" * 63,
                " a" * 64,
                generate_text(1, 100_000),
                "x" * 5000,
            ]
        )
    )
    texts[None] = "no id"
    packed_df = pack_documents(
        documents(spark, texts.items()), 1, max_length=64, batch_tokens=128
    )
    write_buckets(packed_df, str(tmp_path / "buckets"))
    sequences = spark.read.parquet(str(tmp_path / "buckets")).orderBy("start").collect()

    restored = defaultdict(list)
    lengths = defaultdict(list)
    for seq in sequences:
        assert seq.start == len(restored[seq.doc_id])
        restored[seq.doc_id] += np.frombuffer(seq.token_ids, "<u4").tolist()
        lengths[seq.doc_id].append(seq.length)
    assert restored == {doc_id: [*ids_of(text), 1] for doc_id, text in texts.items()}
    for doc_id, ids in restored.items():
        remainder_lengths = [size for size in (32, 16, 8, 4, 2, 1) if len(ids) & size]
        assert lengths[doc_id] == [64] * (len(ids) // 64) + remainder_lengths

    assert len({seq.sequence_id for seq in sequences}) == len(sequences)
    batch_sizes = Counter((seq.batch_id, seq.length) for seq in sequences)
    assert len(batch_sizes) == len({seq.batch_id for seq in sequences})
    assert max(count * length for (_, length), count in batch_sizes.items()) == 128


def test_packing_handles_duplicates_empty_input_and_invalid_max_length(spark):
    packed_df = pack_documents(documents(spark, [(1, "a"), (1, "a")]), 1)
    assert packed_df.select("sequence_id").distinct().count() == 2
    assert pack_documents(documents(spark, []), 1).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), 1, max_length=1000)


def test_sample_is_packed_without_shuffle(spark, sample_dir, ids_of):
    packed_df = packed_sequences(spark, sample_dir)
    ids = {
        doc.doc_id: [*ids_of(doc.text), 1]
        for doc in read_table(spark, sample_dir).collect()
    }
    sequences = packed_df.collect()
    for seq in sequences:
        expected_ids = ids[seq.doc_id][seq.start : seq.start + seq.length]
        assert seq.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
        assert (seq.doc_tokens, seq.offset) == (len(ids[seq.doc_id]), 0)
    assert sum(seq.length for seq in sequences) == sum(map(len, ids.values()))
    assert "Exchange" not in get_physical_plan(packed_df)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(text=TEXTS, data=st.data())
def test_segment_tree_stays_consistent_after_edits(keeper, ids_of, text, data):
    (tree,) = keeper.build(pa.array([text]))
    for _ in range(3):
        offsets = sorted(
            data.draw(st.lists(st.integers(0, len(text)), min_size=2, max_size=6))
        )
        edits = [
            Edit(*span, data.draw(TEXTS)) for span in zip(offsets[::2], offsets[1::2])
        ]
        expected = text
        for start, end, replacement in reversed(edits):
            expected = expected[:start] + replacement + expected[end:]
        text, tree, _ = keeper.edit(text, tree, edits)
        assert text == expected
        assert tree.sums[1].tolist() == [len(text), len(ids_of(text))]
        assert np.array_equal(tree.sums, SegmentTree.over(tree.leaves).sums)


def test_edits_handle_edge_cases_and_reencode_incrementally(spark, ids_of):
    long_text = generate_text(2, 200_000)
    cases = [
        (None, None, None),
        (None, [(3, 9, "new")], "new"),
        ("keep", [], "keep"),
        ("a b c", [None, (None, 1, "x"), (-5, 1, None), (4, 99, "z")], " b z"),
        (
            "abcdef",
            [(1, 2, "in"), (0, 3, "X"), (2, 5, "Y"), (6, 6, "1"), (6, 6, "2")],
            "XYf12",
        ),
        (
            long_text,
            [(500_000, 500_003, " cut ")],
            long_text[:500_000] + " cut " + long_text[500_003:],
        ),
    ]
    schema = "text string, edits array<struct<start int, end int, replacement string>>, want string"
    df = with_conflicting_columns(
        spark.createDataFrame([*cases, cases[3]], schema)
    ).coalesce(2)
    counter = TokenCounter(spark)
    edited_df = df.withColumn("tree", counter.tree("text"))
    edited_df = edited_df.select(
        "want", counter.edited("text", "tree", "edits").alias("new")
    )
    result_df = edited_df.select(
        "want", "new.text", counter.tokens("new.tree"), "new.reencoded"
    )
    for expected, text, num_tokens, reencoded in result_df.collect():
        assert (text, num_tokens) == (expected, len(ids_of(expected)))
        assert reencoded < 500
    assert df.limit(0).select(counter.tree("text")).isEmpty()


def test_redacted_token_counts_match_full_retokenization(spark, sample_dir, ids_of):
    expected = []
    for doc in read_table(spark, sample_dir).orderBy("doc_id").collect():
        redacted = doc.text
        for kind, start, end, _ in sorted(
            find_pii(doc.text), key=lambda span: -span[1]
        ):
            redacted = f"{redacted[:start]}<{kind.upper()}>{redacted[end:]}"
        expected.append((doc.doc_id, len(ids_of(doc.text)), len(ids_of(redacted))))
    counts_df = redacted_token_counts(spark, sample_dir)
    assert (
        collect_sorted_rows(counts_df.select("doc_id", "n_tokens", "n_tokens_redacted"))
        == expected
    )
    assert any(before != after for _, before, after in expected)
