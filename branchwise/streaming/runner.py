"""Helpers for configuring and running streaming queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from branchwise.storage import Folder, Journal, create_scratch_folder


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per extract in each micro-batch. Defaults to all
            new files, which is the most efficient way to process a backlog.
        poll_every: Trigger interval, such as ``5 minutes``. If set, the query runs until stopped.
            Otherwise it stops after processing the available data, which suits scheduled runs.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None


DEFAULT_TRIGGER = TriggerConfig()


def prepare_stream_folder(
    spark: SparkSession, output_dir: str | None, *identity: object
) -> str:
    """Return the folder for a stream's tables and checkpoint, defaulting to a scratch folder.

    ``identity`` is the stream name and the settings its batches are computed with. Resuming with a
    different identity is rejected because it would mix incompatible results in one table.
    """
    folder = Folder(spark, output_dir or create_scratch_folder(spark))
    journal = Journal(folder)
    entry = {"stream": [str(part) for part in identity]}
    if not journal.latest:
        journal.record(entry)
    elif journal.latest != entry:
        raise ValueError(
            f"{folder.path} was started as {journal.latest}, not as {entry}"
        )
    return folder.path


def run_stream(writer: DataStreamWriter, output_dir: str, pace: TriggerConfig) -> None:
    """Run a streaming query, storing its checkpoint with its output so the two stay in sync."""
    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start(checkpointLocation=f"{output_dir}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Temporarily cache a micro-batch that feeds several tables, so its files are read once."""
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()
