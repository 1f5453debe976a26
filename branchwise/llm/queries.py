"""Queries that run each operator on a full table in a directory and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.digest_index import DigestIndex
from branchwise.llm.documents import in_fold, read_table
from branchwise.llm.embedding_dedup import group_similar_vectors
from branchwise.llm.jaccard_join import group_similar_documents
from branchwise.llm.language_id import fit_language_identifier
from branchwise.llm.language_model import train_language_model
from branchwise.llm.mixing import cycling_weights, mix_sources
from branchwise.llm.packing import pack_documents
from branchwise.llm.personal_data import (
    PII_KINDS,
    detect_pii_spans,
    build_redaction_edits,
)
from branchwise.llm.token_counts import TokenCounter
from branchwise.storage import materialize, create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
END_OF_DOCUMENT = 1


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate group within its label, and whether it is kept."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mix the same size as the corpus."""
    mix = mix_sources(read_table(spark, data_dir), cycling_weights(SOURCE_WEIGHTS))
    return mix.words_taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of each document's packed sequences, with checksums of their tokens."""
    sequences = pack_documents(read_table(spark, data_dir), END_OF_DOCUMENT)
    return with_checksums(sequences).drop("token_ids")


def with_checksums(sequences: DataFrame) -> DataFrame:
    """Add the token ids' CRC-32 and an ``offset``, always 0 as each chunk fills its sequence."""
    return sequences.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "batch_id",
        "token_ids",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    index = DigestIndex(spark, create_scratch_folder(spark))
    dedup_results = index.add(read_table(spark, data_dir), batch="documents")
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return dedup_results.select("doc_id", "keep_id", "group_size", "kept", digest)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, folds=7)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count, using five-word shingles."""
    return group_similar_documents(read_table(spark, data_dir)).drop("kept", "key")


def redacted_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after replacing PII with placeholders."""
    counter = TokenCounter(spark)
    indexed = read_table(spark, data_dir).select(
        "doc_id",
        "text",
        counter.tree("text").alias("tree"),
        build_redaction_edits(detect_pii_spans("text")).alias("edits"),
    )
    # Materialize so that building and editing trees do not use task memory at the same time.
    # Only texts with edits are needed downstream.
    indexed = materialize(
        indexed.withColumn("text", F.when(F.size("edits") > 0, F.col("text")))
    )
    return indexed.withColumn(
        "redacted", counter.edited("text", "tree", "edits")
    ).select(
        "doc_id",
        counter.tokens("tree").alias("n_tokens"),
        F.size("edits").cast("long").alias("n_edits"),
        counter.tokens("redacted.tree").alias("n_tokens_redacted"),
        F.col("redacted.reencoded").alias("reencoded_chars"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 75% of the corpus."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(2, folds=4)
    prediction = fit_language_identifier(docs.filter(~held_out)).identify("text")
    classified = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return classified.select("doc_id", "held_out", "found.*").drop("length_class")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of unobfuscated matches, plus all spans."""

    def format_spans(spans_col: str) -> Column:
        formatted = F.transform(
            spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter("plain", lambda span: span["kind"] == kind)).cast("long")

    pii_spans = read_table(spark, data_dir).select(
        "doc_id", detect_pii_spans("text").alias("all")
    )
    return pii_spans.withColumn(
        "plain", F.filter("all", lambda span: ~span["disguised"])
    ).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("all").alias("spans"),
        (F.size("all") - F.size("plain")).cast("long").alias("n_disguised"),
    )
