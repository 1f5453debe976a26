"""Document table conventions and helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string, modulo ``folds``, equals ``fold``.

    Null ids belong to no fold.
    """
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % folds).eqNullSafe(fold)


def row_key(docs: DataFrame) -> Column:
    """Build a compact join ``key`` that distinguishes rows even with duplicate or null ids.

    Per-document decisions use this key so the text does not have to be shuffled with them.
    Rows with the same id, text, language and source share a key.
    """
    content_columns = [
        column for column in ("text", "lang", "source") if column in docs.columns
    ]
    null_flags = [F.isnull(column) for column in content_columns]
    key = F.struct("doc_id", F.xxhash64(*content_columns, *null_flags))
    # Match the nullable fields of a stored key; a mismatch would add a shuffle to the join.
    return key.cast("struct<doc_id: long, content: long>").alias("key")


def join_documents(decisions: DataFrame, docs: DataFrame) -> DataFrame:
    """Join decisions to ``docs`` on ``key``, adding the full row as the ``document`` struct."""
    keyed_docs = docs.select(row_key(docs), F.struct("*").alias("document"))
    # Duplicate rows are dropped before the shuffle, which the join then reuses.
    return keyed_docs.dropDuplicates(["key"]).join(decisions, "key")


def select_kept_documents(decisions: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each ``key`` marked ``kept`` in ``decisions``."""
    kept_keys = decisions.filter("kept").select("key").distinct()
    return join_documents(kept_keys, docs).select("document.*")
