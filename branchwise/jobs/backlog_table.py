"""An order backlog table maintained by incremental upserts instead of full reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.dates import timestamp_ntz_literal
from branchwise.plans.orders.versions import (
    LINE_KEYS,
    VERSION_COLUMNS,
    get_latest_versions,
    is_open,
    version_precedence,
)
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.sources.schemas import project_schema
from branchwise.sources.stored_tables import StoredTable
from branchwise.storage import create_scratch_folder


class BacklogTable:
    """A table holding the latest version of every order line.

    Closed lines are kept as tombstones so that a late-arriving older version cannot reopen them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = project_schema("open_order_lines", VERSION_COLUMNS)
        self._table = StoredTable(spark, path, schema, LINE_KEYS)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the open lines, optionally pruned to a superset of the orders in ``near``."""
        return self._table.read(near).filter(is_open())

    def merge(self, updates: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert the ``updates`` that are new or supersede the stored version; return those rows.

        Streaming callers pass their micro-batch ID as ``batch_id``.
        """
        existing = self._table.read(near=updates).select(
            *LINE_KEYS, version_precedence().alias("stored")
        )
        joined = get_latest_versions(updates).join(existing, list(LINE_KEYS), "left")
        changes = joined.filter(
            F.col("stored").isNull() | (version_precedence() > F.col("stored"))
        )
        batch_id = self._table.last_step + 1 if batch_id is None else batch_id
        return self._table.replace(batch_id, changes.drop("stored"))


def order_backlog_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load last week's backlog, upsert this week's updates, and return the open lines.

    The updates are merged twice to verify idempotency: the second merge must change nothing.
    """
    lines = Extracts(spark, data_dir)["open_order_lines"]
    modified_at = F.col("date_last_modified")
    last_run = timestamp_ntz_literal(settings.last_week().as_of)
    updates = lines.filter(modified_at >= last_run)

    backlog = BacklogTable(spark, output_dir or create_scratch_folder(spark))
    backlog.merge(lines.filter(modified_at.isNull() | (modified_at < last_run)))
    backlog.merge(updates)
    if not backlog.merge(updates).isEmpty():
        raise RuntimeError("the backlog changed when the same edits were merged again")
    return backlog.read()
