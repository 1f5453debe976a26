"""Tests for the language model: exact counts, normalized probabilities and use of context."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from branchwise.llm.documents import read_table
from branchwise.llm.language_model import ModelSettings, train_language_model
from branchwise.llm.log_bilinear import LogBilinear
from branchwise.llm.queries import language_model_scores
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, split_words

END = object()


def build_unigram_scorer(training_texts):
    """Build a unigram scorer returning (token count, known token count, add-one smoothed score)."""
    counts = Counter(
        token for text in training_texts for token in [*split_words(text), END]
    )
    smoothed_total = counts.total() + len(counts) + 1

    def score_text(text):
        token_counts = [counts[token] for token in [*split_words(text), END]]
        score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        return len(token_counts), np.count_nonzero(token_counts), pytest.approx(score)

    return score_text


def test_trained_network_learns_pattern_and_outputs_normalized_probabilities():
    rng = np.random.default_rng(0)
    vocab_size = 300
    context_size = 2
    # Every second token is determined by the preceding token.
    random_tokens = rng.integers(vocab_size, size=60_000)
    tokens = np.column_stack([random_tokens, random_tokens % 3 * 140]).ravel()
    weights = LogBilinear.initial_weights(
        vocab_size, context_size, dimensions=16, seed=0
    )
    network = LogBilinear(np.bincount(tokens), context_size, weights)
    positions = np.arange(context_size, len(tokens))
    log_priors = np.log(np.bincount(tokens) / len(tokens))[tokens[positions]]
    assert np.allclose(
        network.log_probabilities(tokens, positions), log_priors, atol=1e-4
    )

    network.train(iter([(tokens, positions)]), 2, 0.8, rng)
    assert np.exp(network.log_probabilities(tokens, positions[1::2])).mean() > 0.8
    continuations = np.array([[7, 8, token] for token in range(vocab_size)]).ravel()
    for weight_scale in (1, 2.5):
        weights *= weight_scale
        probabilities = np.exp(
            network.log_probabilities(
                continuations, np.arange(2, len(continuations), 3)
            )
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-4)


def test_sample_counts_are_exact_and_held_out_scores_beat_unigram_baseline(
    spark, sample_dir
):
    texts = dict(read_table(spark, sample_dir).select("doc_id", "text").collect())
    training_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    }
    unigram_scorer = build_unigram_scorer(training_texts.values())
    scores = language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scores) == sorted(texts)
    for row in scores:
        assert row.held_out == (row.doc_id not in training_texts)
        assert (row.n_tokens, row.n_known, row.base_score) == unigram_scorer(
            texts[row.doc_id]
        )
    assert scores[0].train_tokens == sum(
        row.n_tokens for row in scores if not row.held_out
    )
    held_out = [row for row in scores if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain > 0.2 * sum(row.n_tokens for row in held_out)


def test_scores_edge_cases_when_most_words_are_looked_up_by_join(spark, many_tasks):
    texts = [
        *EDGE_CASE_TEXTS,
        "A b c d e f " * 3000,
        generate_text(1, 150_000),
        "x" * 100,
        "x" * 100,
    ]
    training_rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    settings = ModelSettings(listed_words=20, rounds=2)
    model = train_language_model(documents(spark, training_rows), settings)
    rows = [
        *training_rows,
        (50, "unseen ONE"),
        (51, "a b c d e f " * 5),
        (52, "f e d c b a " * 5),
    ]
    scores = collect_sorted_rows(model.score(documents(spark, rows)))

    unigram_scorer = build_unigram_scorer(text for _, text in training_rows)
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    assert [row[:4] for row in scores] == [
        (doc_id, *unigram_scorer(text)) for doc_id, text in sorted_rows
    ]
    assert all(-math.inf < row[4] < 0 for row in scores)
    assert scores[-2][4] > scores[-1][4] + 10


def test_all_tokens_are_unknown_without_training_data(spark):
    model = train_language_model(documents(spark, []))
    ((doc_id, n_tokens, n_known, base_score, score),) = collect_sorted_rows(
        model.score(documents(spark, [(1, "a b")]))
    )
    assert (doc_id, n_tokens, n_known, base_score) == (
        1,
        3,
        0,
        0,
    ) and -math.inf < score < 0
    assert model.score(documents(spark, [])).isEmpty()
