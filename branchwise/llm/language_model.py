"""Score full texts with a neural language model trained on the entire corpus.

A text is tokenized into words, with A-Z lowercased, followed by an end-of-sequence (EOS) token.
Exact word counts are kept in a distributed table. The neural model predicts units: EOS, individual
frequent words, and suffix buckets of rarer words. A bucket's probability is divided among its words
and one unknown word in proportion to their add-one smoothed counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.llm.batches import (
    build_list_array,
    split_lowercase_words,
    sizes_to_offsets,
    offsets_to_segment_ids,
    get_string_buffers,
    split_text_batches,
)
from branchwise.llm.documents import text_or_empty
from branchwise.llm.log_bilinear import LogBilinear
from branchwise.operators.joins import join_skewed
from branchwise.operators.summaries import aggregate
from branchwise.storage import materialize

_END_WORD, _END_UNIT = "", 0
_ENDING_GROUPS, _ENDING_BYTES = 1023, 3
_MAX_VOCAB_WORD_LENGTH = 64
_SLICE_BYTES = 4 * 1024 * 1024

_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, log_counts double, log_units double, "
    "unlisted array<string>"
)


@dataclass(frozen=True)
class ModelSettings:
    """Model architecture and training hyperparameters.

    Attributes:
        context: Number of preceding tokens used for each prediction.
        dimensions: Embedding size; must be even.
        own_units: Maximum number of words with a dedicated unit.
        min_count: Minimum count for a word to get a dedicated unit.
        noise_samples: Noise samples per token, drawn both for its class and within the class.
        rounds: Number of training rounds, each on a separate split of the corpus. Tasks train on
            their partition of the split, and their models are averaged before the next round.
        learning_rate: Initial AdaGrad learning rate, which decays with each round.
        listed_words: Maximum size of the broadcast vocabulary. Other word counts come from a join,
            so above ``own_units`` this affects the query plan but not the results.
        seed: Random seed for weight initialization and noise sampling.
    """

    context: int = 4
    dimensions: int = 16
    own_units: int = 15_360
    min_count: int = 10
    noise_samples: int = 2
    rounds: int = 3
    learning_rate: float = 0.8
    listed_words: int = 2**18
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model; see :func:`train_language_model`.

    Attributes:
        counts: Training token counts, as ``word`` and ``count``. EOS is the empty string.
        tokens: Total number of training tokens.
        distinct_tokens: Number of distinct training tokens.
        lexicon: Broadcast vocabulary of the most frequent words.
        unit_counts: Add-one smoothed count of each unit.
        unit_shares: Sum of the add-one smoothed word counts in each unit.
        weights: Parameters of the :class:`LogBilinear` model.
    """

    settings: ModelSettings
    counts: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    unit_counts: np.ndarray
    unit_shares: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row of ``docs``, including duplicates and rows with a null id.

        A null or blank text is scored as a single EOS token, and long texts are never truncated.
        Empty input returns no rows. Other columns are ignored.

        Returns:
            ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), and the text's log10
            probability under add-one unigrams (``base_score``) and under the model (``score``).
        """
        partial_scores = self._score_with_listed_words(docs)
        partial_scores = materialize(
            partial_scores.withColumn("row_no", F.monotonically_increasing_id())
        )
        oov_words = partial_scores.select("row_no", F.explode("unlisted").alias("word"))
        oov_totals = aggregate(
            join_skewed(oov_words, self.counts, ["word"]),
            ["row_no"],
            more_known=F.count("*"),
            more_counts=F.sum(F.log10(F.col("count") + 1)),
        )
        combined = partial_scores.join(oov_totals, "row_no", "left").fillna(
            0, ["more_known", "more_counts"]
        )
        log_counts = F.col("log_counts") + F.col("more_counts")
        log_total = math.log10(self.tokens + self.distinct_tokens + 1)
        return combined.select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.col("more_known")).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            (log_counts + F.col("log_units")).alias("score"),
        )

    def _score_with_listed_words(self, docs: DataFrame) -> DataFrame:
        """Compute partial scores, omitting counts for out-of-vocabulary (``unlisted``) words."""
        context_size = self.settings.context
        vocab_broadcast = self.lexicon
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.unit_counts, self.weights, np.log10(self.unit_shares))
        )

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            unit_counts, weights, log_normalizers = model_broadcast.value
            vocab = _Vocabulary(*vocab_broadcast.value)
            network = LogBilinear(unit_counts, context_size, weights)
            eos_count = unit_counts[_END_UNIT] - 1
            for batch in split_text_batches(batches, _SLICE_BYTES):
                words, offsets = split_lowercase_words(batch["text"])
                units, counts = vocab.look_up(words)
                stream, positions = _build_token_stream(units, offsets, context_size)
                log_units = network.log_probabilities(stream, positions) / math.log(10)
                log_units -= log_normalizers[stream[positions]]
                log_counts = np.log10(np.insert(counts, offsets[1:], eos_count) + 1)
                doc_starts = offsets[:-1] + np.arange(len(batch))
                oov_offsets = sizes_to_offsets(counts == 0)[offsets]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": np.diff(offsets) + 1,
                        "n_known": np.diff(offsets - oov_offsets) + (eos_count > 0),
                        "log_counts": np.add.reduceat(log_counts, doc_starts),
                        "log_units": np.add.reduceat(log_units, doc_starts),
                        "unlisted": build_list_array(
                            words.filter(counts == 0), oov_offsets
                        ),
                    }
                )

        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        return texts.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Count all tokens in ``docs`` and train a model on them, treating null texts as empty.

    Rows are not deduplicated. With empty input, every token is unknown. Counts are exact; the
    neural weights also depend on how the input is partitioned.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    counts = materialize(_count_tokens(texts))
    # Eight buckets per doubling of the count keep the histogram to a few hundred rows at most.
    histogram = aggregate(
        counts,
        [F.floor(8 * F.log2("count")).alias("band")],
        words=F.count("*"),
        tokens=F.sum("count"),
        highest=F.max("count"),
    )
    distinct_tokens = total_tokens = count_cutoff = 0
    for bucket in sorted(histogram.collect(), reverse=True):
        distinct_tokens = distinct_tokens + bucket.words
        total_tokens = total_tokens + bucket.tokens
        if distinct_tokens > settings.listed_words:
            count_cutoff = max(count_cutoff, bucket.highest)

    vocab_broadcast = _broadcast_vocabulary(
        counts.filter(F.col("count") > count_cutoff), settings
    )
    unit_counts, unit_shares = _compute_unit_totals(counts, vocab_broadcast)
    weights = LogBilinear.initial_weights(
        len(unit_counts), settings.context, settings.dimensions, settings.seed
    )
    for round_index in range(settings.rounds):
        round_texts = texts.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(settings.rounds)) == round_index
        )
        weights = _train_round(
            round_texts, round_index, vocab_broadcast, unit_counts, weights, settings
        )
    return LanguageModel(
        settings,
        counts,
        total_tokens,
        distinct_tokens,
        vocab_broadcast,
        unit_counts,
        unit_shares,
        weights,
    )


class _Vocabulary:
    """Words sorted by descending frequency. The first ``own_units`` each have a dedicated unit."""

    def __init__(self, words: pa.Array, counts: np.ndarray, own_units: int) -> None:
        self._words = words
        self._counts = np.append(counts, 0)
        self._own_units = own_units
        self.first_group = 1 + own_units
        self.units = self.first_group + _ENDING_GROUPS

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. Out-of-vocabulary words have a count of 0."""
        encoded = words.dictionary_encode()
        ranks = (
            pc.index_in(encoded.dictionary, self._words)
            .fill_null(len(self._words))
            .to_numpy()
        )
        suffix_units = self.first_group + _get_suffix_buckets(encoded.dictionary)
        units = np.where(ranks < self._own_units, 1 + ranks, suffix_units)
        indices = encoded.indices.to_numpy()
        return units[indices], self._counts[ranks][indices]


def _get_suffix_buckets(words: pa.Array) -> np.ndarray:
    data, offsets = get_string_buffers(words)
    suffix_hashes = np.zeros(len(words), np.int64)
    for i in range(1, _ENDING_BYTES + 1):
        suffix_hashes = (
            suffix_hashes * 257 + data[np.maximum(offsets[1:] - i, offsets[:-1])]
        )
    return suffix_hashes % _ENDING_GROUPS


def _build_token_stream(
    units: np.ndarray, offsets: np.ndarray, context_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated texts, each left-padded with a full EOS context, and token positions."""
    num_texts = len(offsets) - 1
    tokens = np.insert(units, offsets[1:], _END_UNIT)
    positions = np.arange(len(tokens)) + context_size * (
        offsets_to_segment_ids(offsets + np.arange(num_texts + 1)) + 1
    )
    stream = np.full(len(tokens) + context_size * num_texts, _END_UNIT)
    stream[positions] = tokens
    return stream, positions


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, 2 * _SLICE_BYTES):
            words, _ = split_lowercase_words(batch["text"])
            eos_tokens = pa.repeat(pa.scalar(_END_WORD, words.type), len(batch))
            token_counts = pa.concat_arrays([words, eos_tokens]).value_counts()
            yield pa.record_batch(token_counts.flatten(), names=["word", "count"])

    partial_counts = texts.select("text").mapInArrow(
        count_partition_tokens, "word string, count long"
    )
    return aggregate(partial_counts, ["word"], count=F.sum("count"))


def _broadcast_vocabulary(
    frequent_words: DataFrame, settings: ModelSettings
) -> Broadcast:
    vocab_table = frequent_words.filter(
        F.octet_length("word").between(1, _MAX_VOCAB_WORD_LENGTH)
    ).toArrow()
    vocab_table = vocab_table.sort_by([("count", "descending"), ("word", "ascending")])
    counts = vocab_table["count"].to_numpy()
    num_word_units = min(settings.own_units, int((counts >= settings.min_count).sum()))
    vocab_args = (vocab_table["word"].combine_chunks(), counts, num_word_units)
    return frequent_words.sparkSession.sparkContext.broadcast(vocab_args)


def _compute_unit_totals(
    counts: DataFrame, vocab_broadcast: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``unit_counts`` and ``unit_shares`` for :class:`LanguageModel`."""

    @F.arrow_udf("long")
    def look_up_units(words: pa.Array) -> pa.Array:
        return pa.array(_Vocabulary(*vocab_broadcast.value).look_up(words)[0])

    is_eos = F.col("word") == _END_WORD
    word_units = counts.filter(~is_eos).withColumn("unit", look_up_units("word"))
    token_units = word_units.unionByName(
        counts.filter(is_eos).withColumn("unit", F.lit(_END_UNIT))
    )
    totals = aggregate(
        token_units, ["unit"], tokens=F.sum("count"), words=F.count("*")
    ).toArrow()

    vocab = _Vocabulary(*vocab_broadcast.value)
    tokens_per_unit, words_per_unit = np.zeros((2, vocab.units), np.int64)
    tokens_per_unit[totals["unit"].to_numpy()] = totals["tokens"].to_numpy()
    words_per_unit[totals["unit"].to_numpy()] = totals["words"].to_numpy()
    words_per_unit[: vocab.first_group] = 1
    words_per_unit[vocab.first_group :] += 1
    return tokens_per_unit + 1, tokens_per_unit + words_per_unit


def _train_round(
    texts: DataFrame,
    round_index: int,
    vocab_broadcast: Broadcast,
    unit_counts: np.ndarray,
    weights: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    """Train one model per partition, then average each vector weighted by its ``evidence``."""
    model_broadcast = texts.sparkSession.sparkContext.broadcast((unit_counts, weights))
    dim_cols = [f"x{dim}" for dim in range(settings.dimensions)]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _Vocabulary(*vocab_broadcast.value)
        network = LogBilinear(
            model_broadcast.value[0], settings.context, model_broadcast.value[1].copy()
        )
        tokenized = (
            split_lowercase_words(batch["text"])
            for batch in split_text_batches(batches, _SLICE_BYTES)
        )
        evidence = network.train(
            (
                _build_token_stream(vocab.look_up(w)[0], offsets, settings.context)
                for w, offsets in tokenized
            ),
            settings.noise_samples,
            settings.learning_rate / (1 + round_index),
            np.random.default_rng(
                [settings.seed, round_index, TaskContext.get().partitionId()]
            ),
        )
        updated_ids = np.flatnonzero(evidence)
        weights_by_dim = dict(zip(dim_cols, network.weights[updated_ids].T.copy()))
        yield pa.record_batch(
            {"vector": updated_ids, "evidence": evidence[updated_ids], **weights_by_dim}
        )

    schema = ", ".join(
        ["vector long", "evidence float", *(f"{x} float" for x in dim_cols)]
    )
    weighted_means = {
        x: F.expr(f"sum({x} * evidence) / sum(evidence)") for x in dim_cols
    }
    partition_weights = texts.select("text").mapInArrow(train_partition, schema)
    averaged = aggregate(partition_weights, ["vector"], **weighted_means).toArrow()
    model_broadcast.unpersist()
    new_weights = weights.copy()
    new_weights[averaged["vector"].to_numpy()] = np.column_stack(
        [averaged[x] for x in dim_cols]
    )
    return new_weights
