"""Test reading extracts, publishing reports and updating stored tables."""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from branchwise.plans.returns.customer import open_rmas
from branchwise.sources.extracts import Extracts
from branchwise.sources.reports import ReportError, Table, open_report, publish_report
from branchwise.sources.schemas import SchemaError
from branchwise.sources.stored_tables import StoredTable
from branchwise.storage import (
    Folder,
    Journal,
    materialize,
    release_materialized,
    create_scratch_folder,
)
from tests.builders import build_extract, append_extract_file
from tests.compare import collect_sorted_rows

# Synthetic strings that CSV readers often parse incorrectly.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "007",
    "=2+3",
    "#x",
    "\t",
]
EDGE_CASE_TEXTS += [
    "\n",
    "\r",
    "a\r\nb",
    " a ",
    "e\N{COMBINING ACUTE ACCENT}",
    "note",
    "\0",
    '"\0',
]
EDGE_CASE_TEXTS += ["\N{BYTE ORDER MARK}a", "x" * 50_000]


def publish_branches(spark, output_dir, branch_codes, label="week", **options):
    df = spark.createDataFrame(
        list(enumerate(branch_codes)), "line int, branch_code string"
    )
    with publish_report(
        spark, str(output_dir), label, job="weekly", **options
    ) as report:
        report.write(Table("lines", df, per_branch=True))


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    append_extract_file(
        tmp_path, "order_po_links", pa.table({"po_no": ["1"], "order_number": [1]})
    )
    with pytest.raises(
        SchemaError, match="po_no is string, not bigint; line_number is missing"
    ):
        Extracts(spark, str(tmp_path)).check("order_po_links")


def test_extra_columns_are_preserved_only_in_raw_extract(spark, tmp_path):
    append_extract_file(
        tmp_path,
        "transfers",
        build_extract("transfers", [{}]).append_column("note", [["hi"]]),
    )
    extracts = Extracts(spark, str(tmp_path))
    assert extracts.as_delivered("transfers").first().note == "hi"
    assert "note" not in extracts["transfers"].columns


@pytest.mark.parametrize("location", ["catalog:", "catalog:global_temp"])
def test_queries_run_on_catalog_tables(spark, odd_dir, location):
    session = spark.newSession()
    lines_df = Extracts(session, odd_dir)["rma_lines"]
    if location == "catalog:":
        lines_df.createTempView("rma_lines")
    else:
        lines_df.createOrReplaceGlobalTempView("rma_lines")
    assert collect_sorted_rows(open_rmas(session, location)) == collect_sorted_rows(
        open_rmas(spark, odd_dir)
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    root = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    assert all(
        root.removeprefix("file:") in file for file in materialized_df.inputFiles()
    )
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]


def test_only_materialized_dataframes_can_be_released(spark):
    materialized_df = materialize(spark.range(3))
    data_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
    with pytest.raises(KeyError):
        release_materialized(spark.read.parquet(str(data_dir)))
    assert data_dir.exists()
    release_materialized(materialized_df)
    assert not data_dir.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)


def test_concurrent_runs_cannot_write_same_journal_entry(spark, tmp_path):
    first, second = (Journal(Folder(spark, str(tmp_path))) for _ in range(2))
    first.record({"run": 1})
    with pytest.raises(FileExistsError):
        second.record({"run": 2})
    assert Journal(Folder(spark, str(tmp_path))).latest == {"run": 1}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_branch_codes_round_trip(spark, tmp_path, file_format):
    codes = ["007", "7", "a/b=c %", "{*}", "é", ""]
    publish_branches(spark, tmp_path, codes, file_format=file_format)
    report = open_report(spark, str(tmp_path))
    assert collect_sorted_rows(report.read("lines")) == list(enumerate(codes))
    for line, code in enumerate(codes):
        assert collect_sorted_rows(report.read_branch("lines", code)) == [(line, code)]


def test_read_branch_scans_only_matching_partition(spark, tmp_path):
    publish_branches(spark, tmp_path, ["BRL", "QWK"])
    report = open_report(spark, str(tmp_path))
    (file,) = report.read_branch("lines", "BRL").inputFiles()
    assert "branch_code=BRL" in file
    missing_branch_df = report.read_branch("lines", "brl")
    assert missing_branch_df.isEmpty()
    assert missing_branch_df.dtypes == report.read("lines").dtypes


def test_unknown_table_error_includes_table_name(spark, tmp_path):
    publish_branches(spark, tmp_path, ["BRL"])
    with pytest.raises(ReportError, match=r"no table 'line', only \['lines'\]"):
        open_report(spark, str(tmp_path)).read_branch("line", "BRL")


@pytest.mark.parametrize("remaining", [["BRL"], []])
def test_rerun_removes_stale_branch_partitions(spark, tmp_path, set_conf, remaining):
    set_conf({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    publish_branches(spark, tmp_path, ["BRL", "QWK"])
    publish_branches(spark, tmp_path, remaining)
    assert not list(tmp_path.rglob("*QWK*"))
    assert collect_sorted_rows(open_report(spark, str(tmp_path)).read("lines")) == list(
        enumerate(remaining)
    )


def test_publish_does_not_overwrite_non_report_dir(spark, tmp_path):
    existing_file = tmp_path / "lines" / "keepsake.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("mine")
    with pytest.raises(ReportError, match="not a report"):
        publish_branches(spark, tmp_path, ["BRL"])
    assert existing_file.read_text() == "mine"


def test_interrupted_publish_leaves_report_unreadable_until_rerun(spark, tmp_path):
    publish_branches(spark, tmp_path, ["BRL"])
    publish_context = publish_report(spark, str(tmp_path), "next week", job="weekly")
    with pytest.raises(InterruptedError), publish_context:
        raise InterruptedError
    with pytest.raises(ReportError, match="no finished report"):
        open_report(spark, str(tmp_path))
    publish_branches(spark, tmp_path, ["QWK"], "next week")
    assert open_report(spark, str(tmp_path)).label == "next week"


def test_previous_version_stays_readable_after_publish(spark, tmp_path):
    publish_branches(spark, tmp_path, ["week 0"], keep_readable=True)
    for week in (1, 2, 3):
        snapshot_df = open_report(spark, str(tmp_path)).read("lines")
        publish_branches(spark, tmp_path, [f"week {week}"], keep_readable=True)
        assert collect_sorted_rows(snapshot_df) == [(0, f"week {week - 1}")]
    assert len(list(tmp_path.glob("edition-*"))) == 2


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.none() | st.text() | st.text(' ",\\\r\n\tN'), min_size=20, max_size=60
    )
)
@example(texts=EDGE_CASE_TEXTS)
def test_csv_round_trip_preserves_values(spark, texts):
    amount = Decimal("-0.0001")
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123456)
    df = spark.createDataFrame(
        [(text, amount, timestamp, text) for text in texts] + [(None,) * 4],
        "note string, amount decimal(18,4), at timestamp_ntz, last string",
    )
    with publish_report(spark, None, "export", "csv") as report:
        report.write(Table("notes", df))
    assert collect_sorted_rows(report.read("notes")) == collect_sorted_rows(df)


class TestStoredTable:
    SCHEMA = "key string, value int"

    @pytest.fixture
    def reopen(self, spark, tmp_path):
        return lambda: StoredTable(
            spark, str(tmp_path), self.SCHEMA, ["key"], fold_at=2
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda *pairs: spark.createDataFrame(pairs, self.SCHEMA)

    def test_replace_overwrites_all_rows_for_matching_keys_only(self, reopen, rows):
        reopen().append(0, rows(("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)))
        reopen().replace(1, rows(("a", 5), (None, 6)), cleared=rows(("a", 0), ("b", 0)))
        assert collect_sorted_rows(reopen().read()) == [(None, 6), ("a", 5), ("c", 3)]

    def test_only_new_keys_are_appended(self, reopen, rows):
        reopen().append_new(0, rows(("a", 1), (None, 2), (None, 2)))
        inserted_df = reopen().append_new(1, rows(("a", 9), (None, 9), ("b", 3)))
        assert collect_sorted_rows(inserted_df) == [("b", 3)]
        assert collect_sorted_rows(reopen().read()) == [(None, 2), ("a", 1), ("b", 3)]

    def test_replayed_step_is_idempotent(self, reopen, rows):
        reopen().append_new(4, rows(("a", 1)))
        assert collect_sorted_rows(reopen().append_new(4, rows(("a", 1)))) == [("a", 1)]
        assert collect_sorted_rows(reopen().read()) == [("a", 1)]
        with pytest.raises(ValueError, match="past step 3"):
            reopen().append(3, rows(("b", 2)))

    def test_failed_step_leaves_table_unchanged(self, reopen, rows):
        reopen().append(0, rows(("a", 1)))
        failing_df = rows(("a", 2), ("b", 0)).withColumn(
            "value", (1 / F.col("value")).cast("int")
        )
        with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
            reopen().replace(1, failing_df)
        assert collect_sorted_rows(reopen().read()) == [("a", 1)]
        assert collect_sorted_rows(reopen().replace(1, rows(("a", 2)))) == [("a", 2)]

    def test_compaction_preserves_rows(self, reopen, rows):
        expected = {}
        # An uppercase letter deletes the corresponding key.
        for step, letter in enumerate("abcdAbCeaBd"):
            previous_rows = sorted(expected.items())
            key = letter.lower()
            upserts = {key: step} if letter == key else {}
            reopen().replace(step, rows(*upserts.items()), cleared=rows((key, 0)))
            expected.pop(key, None)
            expected.update(upserts)
            assert collect_sorted_rows(reopen().read()) == sorted(expected.items())
            assert collect_sorted_rows(reopen().read_previous()) == previous_rows
        active_parts = {Path(file).parent.name for file in reopen().read().inputFiles()}
        superseded_parts = {Path(path).name for path in reopen().superseded_paths()}
        assert len(active_parts) == 3
        assert superseded_parts and not superseded_parts & active_parts
