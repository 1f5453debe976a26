"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. Each new batch is shuffled to match the
bucketing for a sort-merge anti-join, so the index itself is never shuffled, regardless of its size.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.llm.documents import WHITESPACE_PATTERN, row_key, text_or_empty
from branchwise.operators.joins import join_skewed
from branchwise.operators.summaries import aggregate
from branchwise.storage import Folder, Journal, materialize


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text with all ASCII whitespace removed."""
    return F.unhex(F.sha2(F.regexp_replace(text, WHITESPACE_PATTERN, ""), 256))


class DigestIndex:
    """Persistent index of the digests of all ingested texts, stored under ``path``.

    ``buckets`` is fixed when the index is created and defaults to the number of shuffle
    partitions. Each bucket is read by one task, so choose it for the index's eventual size.
    Batches must be added one at a time.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        journal = Journal(self._folder)
        if not journal.latest and set(self._folder.names()) <= {Journal.NAME}:
            default_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
            journal.record({"digest_buckets": buckets or default_buckets})
        if "digest_buckets" not in journal.latest:
            raise FileExistsError(f"{path} holds something other than a digest index")
        self.buckets = journal.latest["digest_buckets"]
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"the index in {path} has {self.buckets} buckets, not {buckets}"
            )

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index the new texts in ``docs`` and return a deduplication decision for each row.

        Texts are compared ignoring ASCII whitespace, and null is treated as empty. Entries from
        earlier batches are never replaced. For a new text, the row with the most code points is
        kept, with ties broken by lowest id (nulls last). Identical rows are kept exactly once.
        Texts are hashed without truncation. An empty batch is a no-op and returns no rows.
        Other columns are ignored.

        Re-adding a batch under the same name is idempotent: it returns the same decisions and
        writes any entries that an interrupted run left out.

        Returns:
            ``doc_id``, ``keep_id`` (the id retained for this text), ``group_size`` (the text's row
            count in this batch), ``kept``, ``digest`` and the row's ``key``.
        """
        fingerprints = materialize(_compute_fingerprints(docs))
        # Materialize, or Spark would join first and shuffle all rows of a hot key to one task.
        digest_groups = materialize(
            aggregate(
                fingerprints, ["digest"], best=F.min("rank"), group_size=F.count("*")
            )
        )
        with self._as_table() as table_name:
            # The join runs one task per bucket, so a batch adds at most one file per bucket.
            new_groups = digest_groups.join(
                self._entries(table_name), "digest", "left_anti"
            )
            new_groups.select("digest", "best.doc_id", F.lit(batch)).write.insertInto(
                table_name
            )
            indexed_groups = digest_groups.join(self._entries(table_name), "digest")
        return join_skewed(fingerprints, indexed_groups, ["digest"]).select(
            "key.doc_id",
            "keep_id",
            "group_size",
            ((F.col("batch") == batch) & (F.col("rank") == F.col("best"))).alias(
                "kept"
            ),
            "digest",
            "key",
        )

    def _entries(self, table_name: str) -> DataFrame:
        return self._spark.table(table_name).hint("merge")

    @contextmanager
    def _as_table(self) -> Iterator[str]:
        """Temporarily register the index in the catalog, Spark's only source of bucket metadata.

        The table is external, so dropping it does not delete the files.
        """
        table_name = f"digest_index_{uuid.uuid4().hex}"
        location = (
            (self._folder.uri + "/entries").replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest BINARY, keep_id BIGINT, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each row's key, digest and a unique ``rank`` that is lowest for the row to keep."""
    rank = F.struct(
        (-F.length(text_or_empty())).alias("shortness"),
        F.isnull("doc_id").alias("anonymous"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    return docs.select(
        row_key(docs), text_digest(text_or_empty()).alias("digest"), rank.alias("rank")
    )
