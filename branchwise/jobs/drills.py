"""Overwrite and crash recovery checks to validate a storage location before weekly jobs use it."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import exact_sum
from branchwise.jobs.logistics import (
    compute_control_totals,
    create_report_draft,
    publish_logistics,
    write_details,
)
from branchwise.operators.stacking import union_tables
from branchwise.operators.summaries import aggregate
from branchwise.plans.addresses import filter_report_branches
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.sources.reports import Report, Table, open_report, publish_report
from branchwise.storage import materialize, create_scratch_folder


class _SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a run."""


def publish_order_snapshot(
    lines: DataFrame, addresses: DataFrame, output_dir: str
) -> Report:
    """Overwrite the entire ``order_lines`` table with lines for the branches in ``addresses``."""
    with publish_report(lines.sparkSession, output_dir, "Order_snapshot") as snapshot:
        snapshot.write(
            Table(
                "order_lines", filter_report_branches(lines, addresses), per_branch=True
            )
        )
    return snapshot


def snapshot_overwrite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    closed_branch: str = "QWK",
) -> DataFrame:
    """Publish a snapshot, overwrite it with one branch removed, and return totals per branch."""
    lines, addresses = Extracts(spark, data_dir).read(
        "open_order_lines", "address_book"
    )
    report_dir = output_dir or create_scratch_folder(spark)
    publish_order_snapshot(lines, addresses, report_dir)
    active_addresses = addresses.filter(F.col("branch_code") != closed_branch)
    return aggregate(
        publish_order_snapshot(lines, active_addresses, report_dir).read("order_lines"),
        ["branch_code"],
        row_count=F.count("*"),
        order_count=F.count_distinct("order_no"),
        open_value=exact_sum("open_value"),
    )


def weekly_run_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the published logistics control totals after a simulated crash and after a restart.

    The crash occurs between writing the detail tables and the summaries.
    """
    report_dir = output_dir or create_scratch_folder(spark)
    publish_logistics(spark, data_dir, report_dir, settings.last_week())

    with suppress(_SimulatedCrash), create_report_draft(
        spark, report_dir, settings
    ) as draft:
        write_details(draft, Extracts(spark, data_dir), settings)
        raise _SimulatedCrash
    totals_after_crash = materialize(
        compute_control_totals(open_report(spark, report_dir))
    )

    publish_logistics(spark, data_dir, report_dir, settings)
    totals_after_restart = compute_control_totals(open_report(spark, report_dir))
    return union_tables(
        {"stopped": totals_after_crash, "restarted": totals_after_restart}, "phase"
    )
