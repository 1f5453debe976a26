"""Language identification with a nearest-centroid classifier.

Each text is represented as a unit vector of TF-IDF weights over hashed letter bigrams and trigrams.
Spherical k-means fits several centroids per language so that different scripts and registers can be
modelled separately. A text is assigned the language of the centroid with the highest cosine
similarity, and is rejected if it scores far below that language's texts of similar length.
Alphanumeric codes, such as keys and checksums, carry no language signal and are ignored.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchwise.llm.batches import (
    build_list_array,
    flatten_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from branchwise.operators.summaries import aggregate
from branchwise.operators.windows import over_small_groups, running_sum

UNDETERMINED = "und"

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(2654435761)
_WINDOW_CHARACTERS = 1 << 20
# Texts are bucketed by the bit length of their n-gram count and compared within a bucket.
_NUM_LENGTH_CLASSES = 40
# Quantize scores to bound the size of the histogram used for each rejection threshold.
_SCORE_STEPS = 10_000
# Converts median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826
_LETTER_PATTERN = r"\p{L}"
_SPACE, _DIGIT = ord(" "), ord("0")

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, rejected boolean, length_class int"
)
_ARROW_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "rejected": pa.bool_(),
        "length_class": pa.int32(),
    }
)


@dataclass(frozen=True)
class LanguageSettings:
    """Settings for fitting a language identifier.

    Attributes:
        centroids: Number of centroids per language.
        sample_texts: Maximum number of texts per language used to fit centroids. Document
            frequencies use all labelled texts, and rejection thresholds use all distinct ones.
        reject_share: Rejection requires a score at or below this fraction of the median score.
        reject_deviations: Rejection also requires a score at least this many standard deviations
            below the median, as estimated from the median absolute deviation.
        max_languages: Maximum number of distinct labels, enforced because centroids are broadcast.
    """

    centroids: int = 4
    sample_texts: int = 1000
    reject_share: float = 0.5
    reject_deviations: float = 3.0
    max_languages: int = 512


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted classifier; see :func:`fit_language_identifier`.

    Attributes:
        idf: Inverse document frequency of each feature.
        centroids: Matrix with one column per centroid.
        languages: Language of each centroid.
        floors: Cosine similarity a text must exceed to be accepted, by language and length class.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    floors: dict[str, np.ndarray]

    def identify(self, text: Column | str) -> Column:
        """Return a struct with each text's ``lang_pred``, cosine ``score`` and ``rejected`` flag.

        A text that is null or has no letters is labelled ``und``, scores 0 and is rejected, as is
        every text if the model has no languages. Ties are broken by language name. Predictions
        depend only on the text, which is never truncated, so duplicate rows get the same result.
        """
        model_broadcast = SparkSession.active().sparkContext.broadcast(vars(self))

        @F.arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(texts: pa.Array) -> pa.Array:
            model = LanguageIdentifier(**model_broadcast.value)
            return pa.array(
                [model._predict(t.as_py() or "") for t in texts], _ARROW_PREDICTION_TYPE
            )

        return predict_language(text)

    def _predict(self, text: str) -> tuple[str, float, bool, int]:
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True, 0
        features, counts = _count_ngrams(text)
        similarities = _compute_normalized_tfidf(
            features, counts, self.idf
        ) @ self.centroids.take(features, axis=0)
        nearest = similarities.argmax()
        language = self.languages[nearest]
        score = min(1.0, float(similarities[nearest]))
        length_class = int(counts.sum()).bit_length()
        threshold = (
            self.floors[language][length_class] if language in self.floors else 0.0
        )
        return language, score, bool(score <= threshold), length_class


def fit_language_identifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Fit on rows with a non-null ``lang`` and a letter in ``text``. Zero such rows is allowed."""
    labelled = docs.select("lang", "text").filter(F.col("lang").isNotNull())
    labelled = labelled.filter(F.col("text").rlike(_LETTER_PATTERN))
    sample = _sample_per_language(labelled, settings)
    idf = _compute_idf(labelled)

    def fit_centroids(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("draw")[: settings.sample_texts]
        features, offsets = flatten_list_array(rows["features"])
        weights, _ = flatten_list_array(rows["weights"])
        centroids = _fit_spherical_k_means(
            features, weights, offsets, settings.centroids
        )
        return pa.table({"lang": rows["lang"][:1], "centroids": [centroids.ravel()]})

    vectors = _vectorize(sample, idf).groupBy("lang")
    fitted = vectors.applyInArrow(
        fit_centroids, "lang string, centroids array<float>"
    ).toArrow()
    fitted = fitted.sort_by("lang")
    values, offsets = flatten_list_array(fitted["centroids"])
    languages = (
        fitted["lang"]
        .take(offsets_to_segment_ids(offsets // _NUM_FEATURES))
        .to_pylist()
    )
    model = LanguageIdentifier(
        idf, values.reshape(-1, _NUM_FEATURES).T.copy(), languages, floors={}
    )
    return replace(
        model, floors=_compute_rejection_thresholds(model, labelled, settings)
    )


def _sample_per_language(labelled: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample the distinct texts with the lowest hashes per language, without shuffling the rest.

    Hashes are counted in log-scale buckets, eight per doubling, and whole buckets are selected
    until the sample is large enough. This avoids sending all of a large language's rows to one
    task, but can oversample by up to 10%.
    """
    hashed = labelled.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    bucket = F.floor(8 * F.log2(F.col("draw") + 1.0))
    distinct_hashes = hashed.select("lang", "draw").distinct()
    histogram = aggregate(
        distinct_hashes, ["lang", bucket.alias("band")], texts=F.count("*")
    )
    cumulative = over_small_groups(
        histogram, ["lang"], ["band"], reached=running_sum("texts")
    )
    selected = cumulative.filter(
        F.col("reached") - F.col("texts") < settings.sample_texts
    )
    cutoffs = aggregate(selected, ["lang"], band=F.max("band")).take(
        settings.max_languages + 1
    )
    if len(cutoffs) > settings.max_languages:
        raise ValueError("the labels name more languages than max_languages allows")
    cutoff_by_language = F.create_map(
        *(F.lit(value) for row in cutoffs for value in row)
    )
    cutoff = cutoff_by_language.cast("map<string, long>")[F.col("lang")]
    return hashed.filter(bucket <= cutoff).dropDuplicates(["lang", "draw"])


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra slot at the end holds the total document count.
        doc_counts = np.zeros(_NUM_FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts[-1] += len(batch)
            for text in batch["text"]:
                doc_counts[_count_ngrams(text.as_py())[0]] += 1
        seen = np.flatnonzero(doc_counts)
        yield pa.record_batch({"feature": seen, "texts": doc_counts[seen]})

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, "feature long, texts long"
    )
    totals = aggregate(partial_counts, ["feature"], texts=F.sum("texts")).toArrow()
    frequencies = np.ones(_NUM_FEATURES + 1)
    frequencies[totals["feature"].to_numpy()] += totals["texts"].to_numpy()
    return (1 + np.log(frequencies[-1] / frequencies[:-1])).astype(np.float32)


def _vectorize(sample: DataFrame, idf: np.ndarray) -> DataFrame:
    """Convert texts of any length to sparse TF-IDF vectors of bounded size."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, counts = zip(
                *(_count_ngrams(text.as_py()) for text in batch["text"])
            )
            weights = [
                _compute_normalized_tfidf(*ngrams, idf)
                for ngrams in zip(features, counts)
            ]
            offsets = sizes_to_offsets(np.array([len(vector) for vector in features]))
            yield (
                batch.select(["lang", "draw"])
                .append_column(
                    "features", build_list_array(np.concatenate(features), offsets)
                )
                .append_column(
                    "weights", build_list_array(np.concatenate(weights), offsets)
                )
            )

    schema = "lang string, draw long, features array<long>, weights array<float>"
    return sample.mapInArrow(vectorize_batches, schema)


def _fit_spherical_k_means(
    features: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Fit unit centroids to randomly ordered sparse vectors until mean similarity converges."""
    num_vectors = len(offsets) - 1
    vector_ids = offsets_to_segment_ids(offsets)
    assignments = np.arange(num_vectors) % num_clusters
    best_objective = -1.0
    while True:
        flat_indices = assignments[vector_ids] * _NUM_FEATURES + features
        sums = np.bincount(flat_indices, weights, num_clusters * _NUM_FEATURES).reshape(
            num_clusters, _NUM_FEATURES
        )
        sums = sums[np.unique(assignments)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        similarities = [
            np.bincount(vector_ids, c[features] * weights, num_vectors)
            for c in centroids
        ]
        objective = np.max(similarities, axis=0).mean()
        if not objective > best_objective + 1e-5:
            return centroids
        assignments = np.argmax(similarities, axis=0)
        best_objective = objective


def _compute_rejection_thresholds(
    model: LanguageIdentifier, labelled: DataFrame, settings: LanguageSettings
) -> dict[str, np.ndarray]:
    """Compute rejection thresholds by length, because short texts are far from every centroid.

    Texts are deduplicated, and the median and MAD are used so that outliers among the labelled
    texts do not lower the threshold enough to be accepted.
    """
    group_keys = ["lang", "length_class"]
    scored = labelled.select(
        "lang",
        F.xxhash64("text").alias("digest"),
        model.identify("text").alias("found"),
    )
    score = (F.round(F.col("found.score") * _SCORE_STEPS) / _SCORE_STEPS).alias("score")
    deduplicated = scored.select(
        "lang", "found.length_class", "digest", score
    ).distinct()
    histogram = aggregate(deduplicated, [*group_keys, "score"], texts=F.count("*"))
    median = F.percentile("score", 0.5, F.col("texts")).over(
        Window.partitionBy(*group_keys)
    )
    with_median = histogram.withColumn("median", median)
    group_median = F.first("median")
    abs_deviation = F.abs(F.col("score") - F.col("median"))
    stddev = _MAD_TO_STDDEV * F.percentile(abs_deviation, 0.5, F.col("texts"))
    threshold = F.least(
        settings.reject_share * group_median,
        group_median - settings.reject_deviations * stddev,
    )
    group_thresholds = aggregate(
        with_median, group_keys, floor=F.greatest(threshold, F.lit(0.0))
    )
    thresholds_by_language = {language: {0: 0.0} for language in model.languages}
    for language, length_class, value in sorted(group_thresholds.collect()):
        thresholds_by_language[language][length_class] = value
    return {
        language: np.interp(
            np.arange(_NUM_LENGTH_CLASSES), list(thresholds), list(thresholds.values())
        )
        for language, thresholds in thresholds_by_language.items()
    }


def _compute_normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature indices and counts of a text's hashed letter bigrams and trigrams."""
    padded, counts = f" {text} ", 0
    for start in range(0, len(text), _WINDOW_CHARACTERS):
        symbols = _mask_alphanumeric_codes(
            _NORMALIZATION_TABLE.of(padded[start : start + _WINDOW_CHARACTERS + 2])
        )
        bigrams = (symbols[:-2] * _HASH_MULTIPLIER + symbols[1:-1]) * _HASH_MULTIPLIER
        trigrams = (bigrams + symbols[2:]) * _HASH_MULTIPLIER
        letter_indices = np.flatnonzero(symbols[1:-1] != _SPACE)
        hashes = np.concatenate(
            [bigrams.take(letter_indices), trigrams.take(letter_indices)]
        )
        window_counts = np.bincount(
            hashes >> (32 - _FEATURE_BITS), minlength=_NUM_FEATURES
        )
        counts = window_counts + counts if start else window_counts
    features = np.flatnonzero(counts != 0)
    return features, counts.take(features)


def _mask_alphanumeric_codes(symbols: np.ndarray) -> np.ndarray:
    """Mask runs of a-z and digits that contain a digit, or just digits if no letter would remain.

    Other letters end a run; otherwise one number would mask a whole sentence in a script without
    spaces.
    """
    digit_indices = np.flatnonzero(symbols == _DIGIT)
    if not digit_indices.size:
        return symbols
    is_space = symbols == _SPACE
    boundaries = np.concatenate(
        [[-1], np.flatnonzero(is_space | (symbols > ord("z"))), [len(symbols)]]
    )
    next_boundary = np.unique(np.searchsorted(boundaries, digit_indices))
    code_indices = concat_ranges(
        boundaries[next_boundary - 1] + 1, boundaries[next_boundary]
    )
    has_other_letters = len(code_indices) + np.count_nonzero(is_space) < len(symbols)
    symbols[code_indices if has_other_letters else digit_indices] = _SPACE
    return symbols


class _NormalizationTable:
    """Maps letters and combining marks to lowercase, digits to 0 and everything else to a space."""

    def __init__(self) -> None:
        self._table = np.zeros(0, np.uint32)

    def of(self, text: str) -> np.ndarray:
        if not self._table.size:
            self._table = np.zeros(sys.maxunicode + 1, np.uint32)
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols = self._table.take(code_points)
        if symbols.all():
            return symbols
        for code_point in np.unique(code_points[symbols == 0]).tolist():
            is_letter = unicodedata.category(chr(code_point))[0] in "LM"
            placeholder = _DIGIT if chr(code_point).isdecimal() else _SPACE
            self._table[code_point] = (
                ord(chr(code_point).lower()[0]) if is_letter else placeholder
            )
        return self._table.take(code_points)


_NORMALIZATION_TABLE = _NormalizationTable()
