"""Run a list of weekly jobs with a shared as-of time."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchwise.jobs.figures import compute_table_metrics
from branchwise.jobs.logistics import publish_logistics
from branchwise.jobs.sales import publish_sales
from branchwise.jobs.stock import publish_stock
from branchwise.operators.stacking import union_tables
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.storage import create_empty_df, create_scratch_folder

log = logging.getLogger(__name__)

JOBS = {
    "stock_pricing": publish_stock,
    "sales_backlog": publish_sales,
    "logistics": publish_logistics,
}
# Example job list. "payroll" is not a registered job and is skipped.
SAMPLE_JOB_LIST = "stock_pricing, payroll, sales_backlog, logistics"

_LISTING_SCHEMA = "table_name string, job_name string, run_order int, row_count bigint"


def weekly_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    job_list: str = SAMPLE_JOB_LIST,
) -> DataFrame:
    """Run the listed jobs and return one row per published table."""
    return run_jobs(
        spark, job_list, data_dir, output_dir or create_scratch_folder(spark), settings
    )


def run_jobs(
    spark: SparkSession,
    job_list: str,
    data_dir: str,
    output_dir: str,
    settings: Settings,
) -> DataFrame:
    """Run the jobs in ``job_list`` in order, writing each to ``<output_dir>/<job name>``.

    Names are separated by a comma and a space. Unknown names are skipped with a warning, and
    duplicates run once. A failure aborts the run and leaves the earlier jobs' reports in place.
    """
    if not job_list or job_list.isspace():
        raise ValueError(f"name the jobs to run, from: {', '.join(JOBS)}")
    metrics_by_job = {}
    for job_name in dict.fromkeys(job_list.split(", ")):
        if job_name not in JOBS:
            log.warning("skipping unknown job '%s'", job_name)
            continue
        report = JOBS[job_name](spark, data_dir, f"{output_dir}/{job_name}", settings)
        log.info("published %s", report.label)
        metrics_by_job[job_name] = compute_table_metrics(report).withColumn(
            "run_order", F.lit(len(metrics_by_job) + 1)
        )
    schema = StructType.fromDDL(_LISTING_SCHEMA)
    return (
        union_tables(metrics_by_job, "job_name").to(schema)
        if metrics_by_job
        else create_empty_df(spark, schema)
    )
