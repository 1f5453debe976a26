"""Reconciliation metrics computed from a job's published output."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from branchwise.functions.amounts import TOTAL_TYPE
from branchwise.operators.stacking import union_tables
from branchwise.operators.summaries import aggregate
from branchwise.plans.addresses import get_branch_codes
from branchwise.sources.reports import Report


def compute_table_metrics(
    report: Report,
    metrics_fn: Callable[[str, DataFrame], Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Return each table's name, row count, any ``metrics_fn`` aggregates and the run label."""
    totals = {}
    for name in report.table_names:
        df = report.read(name)
        extra_metrics = metrics_fn(name, df) if metrics_fn else {}
        totals[name] = aggregate(df, [], row_count=F.count("*"), **extra_metrics)
    return union_tables(totals, "table_name").withColumn(
        "run_label", F.lit(report.label)
    )


def compute_branch_metrics(
    report: Report, addresses: DataFrame, **tables: str
) -> DataFrame:
    """Return per-branch ``<prefix>_rows`` and ``<prefix>_value`` for each ``prefix="table"``."""
    result = get_branch_codes(addresses)
    for prefix, table in tables.items():
        df = report.read(table)
        is_rounded = isinstance(df.schema["open_value"].dataType, LongType)
        value = F.sum("open_value").cast("long" if is_rounded else TOTAL_TYPE)
        metrics = {f"{prefix}_rows": F.count("*"), f"{prefix}_value": value}
        result = result.join(
            aggregate(df, ["branch_code"], **metrics), "branch_code", "left"
        )
    return result.fillna(0)
