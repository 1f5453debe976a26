"""Tests for exact deduplication within a batch, across batches and across restarts."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from branchwise.llm.digest_index import DigestIndex
from branchwise.llm.documents import read_table
from branchwise.llm.queries import exact_duplicates
from tests.compare import assert_same_table, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, run_reference_sql, documents


def get_dedup_results(index, docs, batch_id):
    return collect_sorted_rows(
        index.add(docs, batch_id).select("doc_id", "keep_id", "group_size", "kept")
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("exact_duplicates", read_table(spark, sample_dir))
    assert_same_table(exact_duplicates(spark, sample_dir).toArrow(), expected)


def test_edge_cases_match_reference_sql(spark, tmp_path, many_tasks):
    long_text = "ab " * 500_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (3, "one"),
        (None, "o ne"),
        (20, long_text),
        (21, long_text + "c"),
    ]
    docs = documents(spark, [*rows, (22, "a\xa0b"), (23, "ab"), (None, "x"), (24, "x")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = exact_duplicates(spark, str(tmp_path)).toArrow()
    assert_same_table(actual, run_reference_sql("exact_duplicates", docs))


def test_later_batches_deduplicate_against_persisted_index_idempotently(
    spark, tmp_path
):
    path = str(tmp_path / "it's an index")
    first_batch = documents(spark, [(5, "a b"), (6, "a  b"), (7, "c"), (7, "c")])
    second_batch = documents(spark, [(1, "a     b"), (7, "c"), (2, "d")])
    assert get_dedup_results(
        DigestIndex(spark, path, buckets=3), first_batch, "monday"
    ) == [
        (5, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 2, False),
        (7, 7, 2, True),
    ]
    for _ in range(2):
        actual = get_dedup_results(DigestIndex(spark, path), second_batch, "tuesday")
        assert actual == [(1, 6, 1, False), (2, 2, 1, True), (7, 7, 1, False)]
    assert (
        get_dedup_results(DigestIndex(spark, path), documents(spark, []), "wednesday")
        == []
    )
    assert spark.read.parquet(f"{path}/entries").count() == 3


def test_index_is_sorted_and_not_shuffled_when_joined_with_batch(
    spark, sample_dir, tmp_path, monkeypatch
):
    plans, writer_cls = [], type(spark.range(1).write)
    original_insert = writer_cls.insertInto

    def capture_plan_and_insert(self, table_name):
        plans.append(get_physical_plan(self._df))
        original_insert(self, table_name)

    monkeypatch.setattr(writer_cls, "insertInto", capture_plan_and_insert)
    DigestIndex(spark, str(tmp_path), buckets=4).add(
        read_table(spark, sample_dir), "all"
    )

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(digests_per_file) == 4 and all(
        digests == sorted(digests) for digests in digests_per_file
    )
    join_subplan = re.split(r"SortMergeJoin .*LeftAnti", plans[0])[1]
    assert join_subplan.count("Exchange") == 1 and "Bucketed: true" in join_subplan
    assert re.search(r"Exchange hashpartitioning\(digest#\d+, 4\)", join_subplan)
    # Duplicates are pre-aggregated, so a heavily repeated text does not skew a single task.
    assert "Aggregate" not in plans[0]


def test_rejects_non_index_directory_and_mismatched_bucket_count(spark, tmp_path):
    DigestIndex(spark, str(tmp_path / "index"), buckets=2)
    with pytest.raises(ValueError, match="has 2 buckets"):
        DigestIndex(spark, str(tmp_path / "index"), buckets=3)
    with pytest.raises(FileExistsError):
        DigestIndex(spark, str(tmp_path))
