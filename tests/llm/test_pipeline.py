"""Each pipeline stage applies its decisions to the full output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from branchwise.llm.documents import select_kept_documents, read_table, row_key
from branchwise.storage import materialize
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import documents, generate_text

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "aa", "web"),
    (None, generate_text(1, 30), "aa", None),
    *[(3, generate_text(2, 30), "aa", "web")] * 2,
    (4, generate_text(3, 60_000), None, "web"),
]


def ids(docs):
    return [doc_id for (doc_id,) in collect_sorted_rows(docs.select("doc_id"))]


def test_stages_drop_injected_documents_and_keep_clean_ones(spark):
    clean_rows = [
        (n, generate_text(n, 100), "aa", "books" if n < 10 else "web")
        for n in range(40)
    ]
    injected_rows = [
        (100, generate_text(1, 100, "αβ γδ εζ"), None, "web"),
        (101, "1 2 3", "aa", "web"),
        (102, clean_rows[5][1].replace(" ", "\n"), "aa", "web"),
        (103, clean_rows[6][1] + " kalo", "aa", "web"),
    ]
    docs = input_df = documents(spark, clean_rows + injected_rows)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, ""))
        assert docs.schema.names == input_df.schema.names
        assert set(docs.collect()) <= set(input_df.collect())
        ids_by_stage.append(ids(docs))
    assert ids_by_stage[:3] == [[*range(40), 102, 103], [*range(40), 103], [*range(40)]]
    # The mix allocates 5/7 of the 4,000 words to books and 2/7 to web.
    assert Counter(doc_id < 10 for doc_id in ids_by_stage[3]) == {True: 29, False: 11}
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert ids(packed_df.filter("start = 0")) == ids_by_stage[3]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("exact_dedup", [None, 1, 3, 4]),
        ("jaccard_join", [None, 1, 2, 3, 4]),
    ],
)
def test_filtering_stages_handle_edge_cases(spark, name, expected):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert ids(stage(spark, documents(spark, EDGE_CASE_ROWS), "")) == expected


def test_mixing_and_packing_stages_handle_edge_cases(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    id_counts = Counter(ids(corpus_pipeline.mix_to_weights(spark, docs, "")))
    assert (id_counts[None], id_counts[1], id_counts[2], id_counts[4]) == (3, 0, 0, 1)
    packed_df = corpus_pipeline.pack_sequences(spark, docs, "")
    assert ids(packed_df.filter("start = 0")) == [None, 1, 2, 3, 3, 4]


def test_empty_table_passes_through_every_stage(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "token_ids" in packed_df.columns


def test_applying_decisions_shuffles_documents_once(spark, sample_dir, many_tasks):
    docs = read_table(spark, sample_dir)
    decisions_df = materialize(
        docs.select(row_key(docs), (docs.doc_id < 3).alias("kept"))
    )
    filtered_df = select_kept_documents(decisions_df, docs)
    assert get_physical_plan(filtered_df).count("Exchange") == 2
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs.filter("doc_id < 3")
    )
