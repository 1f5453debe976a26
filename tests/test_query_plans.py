"""Test the physical plan properties that determine whether queries scale to large data."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from branchwise.jobs.backlog_table import BacklogTable
from branchwise.jobs.sales import quote_backlog_job, sales_backlog_job
from branchwise.operators import joins
from branchwise.operators.key_ranges import build_key_range_predicate
from branchwise.plans.company.customers import customer_exposure
from branchwise.plans.company.previews import branch_preview
from branchwise.plans.orders.report import (
    open_order_detail,
    order_aging,
    orders_by_taker,
)
from branchwise.plans.quotes.drilldown import branch_quote_extract
from branchwise.plans.quotes.report import quote_aging, quote_detail, quote_summary
from branchwise.plans.returns.customer import open_rmas
from branchwise.plans.stock.costs import stock_cost_basis
from branchwise.plans.stock.offers import stock_offer_list
from branchwise.plans.transfers.dependencies import aggregate_waiting_orders
from branchwise.plans.transfers.report import (
    open_transfers,
    transfers_in_transit,
    transfers_partial,
)
from branchwise.sources.extracts import Extracts
from tests.compare import get_physical_plan, collect_sorted_rows


@pytest.fixture(autouse=True)
def full_plans_without_automatic_broadcasts(set_conf):
    set_conf(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (quote_detail, 0),
        (open_order_detail, 0),
        (transfers_in_transit, 0),
        (transfers_partial, 1),
        (quote_summary, 1),
        (quote_aging, 1),
        (orders_by_taker, 1),
        (order_aging, 1),
    ],
)
def test_weekly_queries_have_expected_shuffle_count(spark, sample_dir, query, shuffles):
    assert (
        len(re.findall(r"\bExchange ", get_physical_plan(query(spark, sample_dir))))
        == shuffles
    )


@pytest.fixture
def published(monkeypatch):
    """Capture the DataFrames passed to the Parquet writer, keyed by table name."""
    tables = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        tables[Path(path).name] = writer._df
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return tables


def test_sales_job_writes_details_without_shuffle_or_sort(spark, sample_dir, published):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    sales_backlog_job(spark, sample_dir)
    for detail_df in (published["quote_detail"], published["open_order_detail"]):
        assert "Exchange" not in get_physical_plan(detail_df)
        branch_count = detail_df.select("branch_code").distinct().count()
        assert (
            int(detail_df._jdf.sparkSession().conf().get(max_writers_key))
            > branch_count
        )
    assert spark.conf.get(max_writers_key) == "0"


def test_quote_job_publishes_edge_case_lines_without_shuffle(
    spark, extracts, published
):
    null_columns = ("location_id", "po_no", "order_date", "open_value")
    lines = [{}, {}, {"job_name": ""}, *({column: None} for column in null_columns)]
    metrics_df = quote_backlog_job(spark, extracts(quote_lines=lines))
    assert collect_sorted_rows(metrics_df) == [("BRL", 6, 5, 2, 3), ("QWK", 0, 0, 0, 0)]
    assert "Exchange" not in get_physical_plan(published["quote_detail"])


def test_write_rebalances_when_branches_exceed_open_file_limit(
    spark, extracts, published, monkeypatch
):
    monkeypatch.setattr("branchwise.sources.reports.OPEN_FILES", 1)
    sales_backlog_job(spark, extracts(quote_lines=[{}]))
    assert "REBALANCE" in get_physical_plan(published["quote_detail"])


def test_cost_basis_does_not_shuffle_unnecessary_columns(spark, sample_dir, capsys):
    stock_cost_basis(spark, sample_dir).explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (\w+)", capsys.readouterr().out
    )
    assert [
        partitioning for columns, partitioning in shuffles if "_name" in columns
    ] == ["rangepartitioning"]
    assert not any("highest_cost" in columns for columns, _ in shuffles)


def test_customer_exposure_scans_each_table_once_without_joins(spark, sample_dir):
    plan = get_physical_plan(customer_exposure(spark, sample_dir))
    assert plan.count("FileScan") == 3 and "Join" not in plan


def test_quote_aging_prunes_unused_columns(spark, sample_dir):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>", get_physical_plan(quote_aging(spark, sample_dir))
    )[1]
    columns = re.findall(r"(\w+):", read_schema)
    assert columns == ["location_id", "sales_location", "order_date", "open_value"]


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (branch_quote_extract, "EqualTo(location_id,"),
        (quote_aging, "In(location_id,"),
        (open_rmas, "GreaterThan(qty_open,"),
        (transfers_in_transit, "EqualTo(shipped_flag,Y)"),
        (quote_summary, "IsNotNull(po_no)"),
        (stock_offer_list, "EqualTo(stockable,N)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, query, condition):
    assert condition in get_physical_plan(query(spark, sample_dir))


def test_caller_filter_is_pushed_down_through_sort(spark, sample_dir):
    transfer_df = open_transfers(spark, sample_dir).filter("transfer_no = 5")
    assert "EqualTo(transfer_no,5)" in get_physical_plan(transfer_df)


def test_branch_extract_prunes_location_partitions(spark, sample_dir, tmp_path):
    quotes_df, addresses_df = Extracts(spark, sample_dir).read(
        "quote_lines", "address_book"
    )
    quotes_df.write.partitionBy("location_id").parquet(
        str(tmp_path / "quote_lines.parquet")
    )
    addresses_df.write.parquet(str(tmp_path / "address_book.parquet"))
    branch_df = branch_quote_extract(spark, str(tmp_path))
    assert re.search(
        r"PartitionFilters: \[[^]]*location_id", get_physical_plan(branch_df)
    )
    assert collect_sorted_rows(branch_df) == collect_sorted_rows(
        branch_quote_extract(spark, sample_dir)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(branch_preview(spark, sample_dir)),
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10**6, True), (10, False)])
def test_only_small_tables_are_broadcast(
    spark, sample_dir, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", limit)
    monkeypatch.setattr("branchwise.plans.addresses.LISTED_BRANCHES", 3)
    assert (
        "BroadcastHashJoin" in get_physical_plan(quote_detail(spark, sample_dir))
    ) == is_broadcast


def test_salted_duplicates_stay_distributed_across_chained_joins(spark, many_tasks):
    lines_df = spark.range(0, 9000, 1, 8).selectExpr("if(id % 3 = 0, id, 1) AS header")
    headers_df = spark.range(9000).selectExpr("id AS header", "id + 1 AS place")
    locations_df = spark.range(0, 9000, 2).selectExpr("id AS place", "true AS known")
    with_headers_df = joins.join_skewed(
        joins.salt_duplicates(lines_df, ["header"]), headers_df, ["header"]
    )
    result_df = joins.join_skewed(with_headers_df, locations_df, ["place"], "left")

    expected_df = lines_df.join(headers_df, "header").join(
        locations_df, "place", "left"
    )
    assert collect_sorted_rows(
        result_df.select(*expected_df.columns)
    ) == collect_sorted_rows(expected_df)
    partition_counts = result_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 4000


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, set_conf):
    set_conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    df = spark.range(0, 40_000, 1, 8).selectExpr("if(id % 4 = 0, id, -1) AS key", "id")
    max_ids_df = df.groupBy("key").agg(F.max("id").alias("highest"))

    def uses_skew_join(joined_df):
        gaps_df = joined_df.groupBy("key").agg(F.sum(F.col("highest") - F.col("id")))
        gaps_df.collect()
        return "skew=true" in get_physical_plan(gaps_df)

    assert uses_skew_join(joins.join_skewed(df, max_ids_df, ["key"]))
    assert not uses_skew_join(df.join(max_ids_df, "key"))


def bytes_read(spark):
    """Return the total number of bytes this application has read from files so far."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def test_small_batch_merge_avoids_full_table_scan(spark, tmp_path, set_conf):
    set_conf(
        {"parquet.block.size": "100000", "parquet.hadoop.vectored.io.enabled": "false"}
    )

    def build_updates(order_ids_df, modified_at):
        return order_ids_df.selectExpr(
            "id AS order_no",
            "1 AS line_no",
            "cast(1 AS decimal(18,4)) AS qty_open",
            "cast(hash(id) AS decimal(18,4)) AS open_value",
            f"TIMESTAMP_NTZ '{modified_at}' AS date_last_modified",
        )

    backlog = BacklogTable(spark, str(tmp_path))
    backlog.merge(build_updates(spark.range(1_000_000).repartition(4), "2025-06-01"))
    table_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    bytes_before = bytes_read(spark)
    changed_df = backlog.merge(
        build_updates(spark.range(5, 1_000_000, 999_990), "2025-06-02")
    )
    assert 0 < bytes_read(spark) - bytes_before < table_bytes / 10
    assert collect_sorted_rows(changed_df.select("order_no")) == [(5,), (999_995,)]


def test_key_range_predicate_matches_nulls_and_int64_bounds(spark):
    keys_df = spark.createDataFrame(
        [(None,), (-(2**63),), (0,), (2**63 - 1,)], "key long"
    )
    df = keys_df.union(spark.range(1, 100))
    assert collect_sorted_rows(
        df.filter(build_key_range_predicate(keys_df, "key"))
    ) == collect_sorted_rows(keys_df)


def test_line_with_many_customers_and_transfers_avoids_join_fanout(spark):
    size = 50_000
    line_key_exprs = ("1L AS order_no", "1 AS line_no")
    links_df = spark.range(size).selectExpr("id AS transfer_no", *line_key_exprs)
    lines_df = spark.range(size).selectExpr(
        *line_key_exprs, "xxhash64(id) AS customer_id", "1 AS open_value"
    )
    grouped_totals = aggregate_waiting_orders(links_df, lines_df).groupBy(
        "order_count", "customer_count", "waiting_value"
    )
    assert collect_sorted_rows(grouped_totals.count()) == [(1, size, size, size)]
