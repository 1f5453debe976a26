"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is
materialized before the next one starts. All but the last return rows of ``docs`` with the schema
unchanged. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from branchwise.llm.digest_index import DigestIndex
from branchwise.llm.documents import select_kept_documents, read_table
from branchwise.llm.jaccard_join import JoinSettings, group_similar_documents
from branchwise.llm.language_id import fit_language_identifier
from branchwise.llm.mixing import cycling_weights, mix_sources
from branchwise.llm.packing import pack_documents, write_buckets
from branchwise.llm.queries import END_OF_DOCUMENT, SOURCE_WEIGHTS, with_checksums
from branchwise.session import build_session
from branchwise.storage import materialize, release_materialized, create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match none of the languages learned from the labelled documents.

    Texts that are null, empty or contain no letters are dropped. If no document has a ``lang``,
    all rows are dropped. A document's own label is ignored when classifying it and is not modified.
    """
    return docs.filter(~fit_language_identifier(docs).identify("text")["rejected"])


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on text ignoring whitespace, keeping the longest and breaking ties by lowest id.

    Null text is treated as empty. Fully identical rows are reduced to one.
    """
    index = DigestIndex(spark, create_scratch_folder(spark))
    return select_kept_documents(index.add(docs, batch="corpus"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each cluster of near duplicates.

    Texts with no words never match and are retained. Fully identical rows are reduced to one.
    """
    return select_kept_documents(
        group_similar_documents(docs, JoinSettings(count_links=False)), docs
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to the source weights 5, 2, 1, 5, ..., assigned in name order.

    A document sampled several times yields one row per copy. Texts with no words are never sampled,
    and a null source sorts last.
    """
    return mix_sources(docs, cycling_weights(SOURCE_WEIGHTS)).rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates and null texts, into unpadded sequences of token ids."""
    return with_checksums(pack_documents(docs, END_OF_DOCUMENT))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean and mix the ``documents`` table in ``sf_dir`` and return the packed sequences."""
    docs = read_table(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        input_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release_materialized(input_df)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the sequences, partitioned by length."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the sequences")
    args = parser.parse_args()
    write_buckets(run(build_session(), args.input), args.output)


if __name__ == "__main__":
    main()
