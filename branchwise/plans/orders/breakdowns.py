"""Order backlog breakdowns that supplement the weekly report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import exact_sum, rounded_sum
from branchwise.operators.ordering import top_n_per_group
from branchwise.operators.summaries import aggregate, aggregate_non_null_keys
from branchwise.plans.aging import line_age_days
from branchwise.plans.orders.report import open_order_detail
from branchwise.settings import DEFAULT_SETTINGS, Settings


def backlog_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order count and value by branch, order taker and customer, including a grand total.

    ``depth`` is the number of active grouping keys, which distinguishes subtotals from null keys.
    """
    levels = ("branch_code", "created_by", "customer_name")
    grouped = open_order_detail(spark, data_dir).rollup(*levels)
    return grouped.agg(
        (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
        F.count_distinct("order_no").alias("order_count"),
        rounded_sum("open_value").alias("open_value"),
    ).select("depth", *levels, "order_count", "open_value")


def customer_aging_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pivot open value per branch and customer into one column per age bucket."""
    buckets = settings.age_buckets
    lines = open_order_detail(spark, data_dir).withColumn(
        "day_range", F.coalesce(buckets.label(line_age_days(settings)), F.lit("unaged"))
    )
    bucket_sums = {
        _value_column_name(label): exact_sum(
            F.when(F.col("day_range") == label, F.col("open_value"))
        )
        for label in [*buckets.labels, "unaged"]
    }
    keys = ["branch_code", "customer_id"]
    return aggregate_non_null_keys(
        lines, keys, **bucket_sums, value_total=exact_sum("open_value")
    )


def aging_bucket_moves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate the current backlog by last week's age bucket and the current one."""

    def get_bucket_label(run_settings: Settings) -> Column:
        return F.coalesce(
            run_settings.age_buckets.label(line_age_days(run_settings)), F.lit("new")
        )

    dated_lines = open_order_detail(spark, data_dir).filter(
        F.col("order_date").isNotNull()
    )
    transitions = dated_lines.withColumns(
        {
            "from_range": get_bucket_label(settings.last_week()),
            "to_range": get_bucket_label(settings),
        }
    )
    return aggregate(
        transitions,
        ["branch_code", "from_range", "to_range"],
        row_count=F.count("*"),
        open_value=exact_sum("open_value"),
    )


def top_backlog_customers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    limit: int = 10,
    older_than_days: int = 90,
) -> DataFrame:
    """Return each branch's top ``limit`` customers by open value aged over ``older_than_days``."""
    lines = open_order_detail(spark, data_dir).withColumn(
        "age", line_age_days(settings)
    )
    customer_totals = aggregate_non_null_keys(
        lines.filter(F.col("age") > older_than_days),
        ["branch_code", "customer_id"],
        open_value=exact_sum("open_value"),
        order_count=F.count_distinct("order_no"),
        oldest_age=F.max("age"),
    )
    order_by = [F.desc("open_value"), "customer_id"]
    return top_n_per_group(
        customer_totals, ["branch_code"], order_by, limit, "rank_no"
    ).select(
        "branch_code",
        "rank_no",
        "customer_id",
        "open_value",
        "order_count",
        "oldest_age",
    )


def _value_column_name(label: str) -> str:
    suffix = f"over_{label[:-1]}" if label.endswith("+") else label.replace("-", "_")
    return f"value_{suffix}"
