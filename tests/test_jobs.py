"""Tests for job output after successful and failed runs."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from branchwise.definitions import load_sql_definition
from branchwise.jobs.backlog_table import BacklogTable
from branchwise.jobs.ingest import load_order_extract
from branchwise.jobs.logistics import logistics_job
from branchwise.jobs.sales import ORDERS, QUOTES, publish_sales, sales_backlog_job
from branchwise.jobs.stock import stock_pricing_job
from branchwise.jobs.weekly import JOBS, run_jobs
from branchwise.operators.text_dates import UnreadableDateError
from branchwise.plans.returns.supplier import supplier_return_exposure
from branchwise.settings import DEFAULT_SETTINGS
from branchwise.sources.extracts import Extracts
from branchwise.sources.reports import OPEN_FILES, ReportError, open_report
from branchwise.sources.schemas import SCHEMAS, SchemaError
from tests.builders import build_extract, days_ago
from tests.compare import assert_matches_sql, collect_sorted_rows

FILE_ORDER = {
    "open_transfers": ["shipping_date", "received_date"],
    "transfers_in_transit": ["transfer_no"],
    "transfers_partial": ["transfer_no"],
    "open_rmas": ["rma_number", "line_no"],
    "rmas_by_year": ["sales_location_name"],
    "unshipped_returns": ["return_number"],
    "returns_by_year": ["location_name"],
    "stock_cost_basis": ["item_id", "location_id"],
    "quote_summary": ["customer_name", "created_by", "last_name", "order_no"],
    "orders_by_taker": ["created_by", "customer_name", "po_no", "job_name"],
    "orders_by_customer": ["customer_name", "created_by", "order_no"],
}


def with_column(table: str, column: str, values: list) -> pa.Table:
    """Build an extract with ``column`` set to ``values``, without enforcing its schema type."""
    extract = build_extract(table, [{}] * len(values))
    other_columns = [name for name in extract.column_names if name != column]
    return extract.select(other_columns).append_column(column, [values])


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
@pytest.mark.parametrize("job", JOBS)
def test_rerun_overwrites_all_tables_and_matches_sql_definitions(
    spark, sample_dir, odd_dir, tmp_path, job, file_format
):
    JOBS[job](spark, sample_dir, str(tmp_path), DEFAULT_SETTINGS.last_week())
    JOBS[job](
        spark,
        odd_dir,
        str(tmp_path),
        replace(DEFAULT_SETTINGS, file_format=file_format),
    )
    report = open_report(spark, str(tmp_path))
    assert len(report.table_names) == (3 if job == "stock_pricing" else 7)
    for name in report.table_names:
        assert_matches_sql(report.read(name), load_sql_definition(name), odd_dir)


@pytest.mark.parametrize("job", JOBS)
def test_tables_are_sorted_across_part_files(spark, odd_dir, tmp_path, many_tasks, job):
    report = JOBS[job](spark, odd_dir, str(tmp_path), DEFAULT_SETTINGS)
    for name in FILE_ORDER.keys() & report.table_names:
        table_dir = Path(report.path(name))
        files = sorted(
            [*table_dir.glob("*.parquet"), *table_dir.glob("branch_code=BRL/*.parquet")]
        )
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        keys = [
            [(row[key] is not None, row[key]) for key in FILE_ORDER[name]]
            for row in rows
        ]
        assert len(files) > 1
        assert keys == sorted(keys), name


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        ("logistics", "unvouched_lines", "line_number"),
        ("sales_backlog", "open_order_lines", "open_value"),
        ("stock_pricing", "price_rules", "amount"),
    ],
)
def test_schema_mismatch_fails_job_before_writing(
    spark, extracts, tmp_path, job, table, column
):
    data_dir = extracts(**{table: with_column(table, column, ["one"])})
    with pytest.raises(SchemaError, match=f"{table}: {column} is string"):
        JOBS[job](spark, data_dir, str(tmp_path), DEFAULT_SETTINGS)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("table", "strict"), [("quote_lines", False), ("open_order_lines", True)]
)
def test_invalid_date_fails_strict_run_before_writing(
    spark, extracts, tmp_path, table, strict
):
    data_dir = extracts(
        **{table: with_column(table, "order_date", ["2025-06-01", "TBD"])}
    )
    settings = replace(DEFAULT_SETTINGS, strict_order_dates=strict)
    with pytest.raises(UnreadableDateError, match="'TBD'"):
        publish_sales(spark, data_dir, str(tmp_path), settings)
    assert not list(tmp_path.iterdir())


def test_accepts_string_and_timestamp_dates(spark, extracts, tmp_path):
    data_dir = extracts(
        quote_lines=with_column("quote_lines", "order_date", ["2025-06-01", "", None]),
        open_order_lines=with_column(
            "open_order_lines", "order_date", [days_ago(45), None]
        ),
    )
    report = publish_sales(spark, data_dir, str(tmp_path), DEFAULT_SETTINGS)
    assert collect_sorted_rows(report.read("quote_aging")) == [("North", "0-30", 1)]
    assert collect_sorted_rows(report.read("order_aging")) == [("North", "30-60", 1)]


def test_partitions_by_branch_and_logs_empty_branches(
    spark, extracts, tmp_path, caplog
):
    publish_sales(
        spark, extracts(quote_lines=[{}]), str(tmp_path), DEFAULT_SETTINGS, [QUOTES]
    )
    partitions = sorted(
        str(path.relative_to(tmp_path)) for path in tmp_path.rglob("branch_code=*")
    )
    assert partitions == [
        f"quotes/quote_{kind}/branch_code=BRL" for kind in ("detail", "summary")
    ]
    assert [line for line in caplog.messages if "branch" in line] == [
        "branch QWK has no quotes"
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
@pytest.mark.parametrize("branch_count", [OPEN_FILES, OPEN_FILES + 1])
def test_writes_interleaved_and_duplicate_lines_to_correct_partitions(
    spark, extracts, tmp_path, file_format, branch_count
):
    distinct_codes = ["", "007", "a/b=c %", "é", *map(str, range(branch_count - 4))]
    codes = dict(enumerate([*distinct_codes, "007", None]))
    location_ids = [*codes, None, -1] * 2
    data_dir = extracts(
        address_book=[
            {"address_id": loc, "branch_code": code} for loc, code in codes.items()
        ],
        open_order_lines=[
            {"location_id": loc, "po_no": None, "job_name": ""} for loc in location_ids
        ],
    )
    settings = replace(DEFAULT_SETTINGS, file_format=file_format)
    detail_df = publish_sales(spark, data_dir, str(tmp_path), settings).read(
        "open_order_detail"
    )
    expected = sorted(
        (codes[loc], loc, None, "")
        for loc in location_ids
        if codes.get(loc) is not None
    )
    assert (
        collect_sorted_rows(
            detail_df.select("branch_code", "location_id", "po_no", "job_name")
        )
        == expected
    )


def test_order_detail_preserves_extra_columns(spark, extracts, tmp_path):
    data_dir = extracts(
        open_order_lines=with_column("open_order_lines", "No. of boxes", [3])
    )
    report = publish_sales(spark, data_dir, str(tmp_path), DEFAULT_SETTINGS, [ORDERS])
    assert report.read_branch("open_order_detail", "BRL").first()["No. of boxes"] == 3


@pytest.mark.parametrize("job_list", [None, "", " "])
def test_run_jobs_requires_job_list(spark, odd_dir, tmp_path, job_list):
    with pytest.raises(ValueError, match="name the jobs"):
        run_jobs(spark, job_list, odd_dir, str(tmp_path), DEFAULT_SETTINGS)


def test_run_jobs_skips_unknown_job_names(spark, odd_dir, tmp_path):
    job_list = "Logistics, logistics,stock_pricing"
    assert run_jobs(spark, job_list, odd_dir, str(tmp_path), DEFAULT_SETTINGS).isEmpty()
    assert not list(tmp_path.iterdir())


def test_failed_job_keeps_earlier_output_and_stops_later_jobs(
    spark, extracts, tmp_path
):
    data_dir = extracts(quote_lines=with_column("quote_lines", "order_date", ["TBD"]))
    job_list = "stock_pricing, sales_backlog, logistics"
    with pytest.raises(UnreadableDateError):
        run_jobs(spark, job_list, data_dir, str(tmp_path), DEFAULT_SETTINGS)
    assert [path.name for path in tmp_path.iterdir()] == ["stock_pricing"]
    assert (
        open_report(spark, str(tmp_path / "stock_pricing")).label
        == "Stock_reports_25_Jun_2025"
    )


def test_order_load_is_idempotent_and_quarantines_invalid_rows(
    spark, extracts, tmp_path
):
    invalid_row = {
        "line_no": 2,
        "location_id": None,
        "order_date": "TBD",
        "open_value": None,
    }
    lines = build_extract("open_order_lines", [{}, invalid_row]).append_column(
        "note", [["fine", "odd"]]
    )
    data_dir = extracts(open_order_lines=lines)
    for _ in range(2):
        report = load_order_extract(spark, data_dir, str(tmp_path), DEFAULT_SETTINGS)
    accepted_df = report.read("accepted").select("order_date", "note")
    assert collect_sorted_rows(accepted_df) == [(datetime(2025, 6, 15), "fine")]
    quarantine_df = report.read("quarantine").select("order_date", "note", "reasons")
    assert collect_sorted_rows(quarantine_df) == [
        ("TBD", "odd", "unknown_location,bad_date,missing_value")
    ]


def test_backlog_merge_writes_only_changed_rows(spark, extracts, tmp_path):
    def merge(*updates):
        lines = [
            {"line_no": line, "qty_open": qty, "date_last_modified": days_ago(age)}
            for line, qty, age in updates
        ]
        updates_df = Extracts(spark, extracts(open_order_lines=lines))[
            "open_order_lines"
        ]
        return collect_sorted_rows(
            BacklogTable(spark, str(tmp_path))
            .merge(updates_df)
            .select("line_no", "qty_open")
        )

    merge((1, 5, 9), (2, 5, 9), (3, 5, 9))
    assert merge((1, 5, 9), (2, 4, 3), (3, 0, 3), (4, 1, 3)) == [(2, 4), (3, 0), (4, 1)]
    assert merge((2, 9, 6), (3, 9, 6)) == []
    backlog_df = BacklogTable(spark, str(tmp_path)).read()
    assert collect_sorted_rows(backlog_df.select("line_no", "qty_open")) == [
        (1, 5),
        (2, 4),
        (4, 1),
    ]


def test_publish_rejects_output_dir_owned_by_another_job(spark, extracts, tmp_path):
    data_dir = extracts(quote_lines=[{}], open_order_lines=[{}])
    output_dir = str(tmp_path)
    publish_sales(spark, data_dir, output_dir, DEFAULT_SETTINGS, [QUOTES])
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(ReportError, match="belongs to the job 'quotes'"):
        publish_sales(spark, data_dir, output_dir, DEFAULT_SETTINGS, [ORDERS])
    assert sorted(tmp_path.rglob("*")) == paths_before
    assert open_report(spark, output_dir).read("quote_aging").count() == 1


def test_extra_columns_with_colliding_names_do_not_affect_results(
    spark, odd_dir, extracts
):
    derived_columns = {
        "day_range",
        "document_no",
        "highest_mac",
        "from_name",
        "value",
        "_salt",
    }
    all_columns = derived_columns.union(*(schema.names for schema in SCHEMAS.values()))
    tables = {}
    for table, schema in SCHEMAS.items():
        extract = pq.read_table(f"{odd_dir}/{table}.parquet")
        for name in sorted(all_columns.difference(schema.names)):
            extract = extract.append_column(name, pa.repeat("extra", len(extract)))
        tables[table] = extract
    data_dir = extracts(**tables)
    for query in (
        logistics_job,
        sales_backlog_job,
        stock_pricing_job,
        supplier_return_exposure,
    ):
        assert_matches_sql(
            query(spark, data_dir), load_sql_definition(query.__name__), odd_dir
        )
