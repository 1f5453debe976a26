"""Streaming join of supplier return lines to their headers, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchwise.operators.joins import join_skewed
from branchwise.operators.stacking import union_tables
from branchwise.plans.returns.supplier import HEADER_KEY, pending
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.sources.schemas import project_schema
from branchwise.sources.stored_tables import StoredTable
from branchwise.streaming.runner import (
    DEFAULT_TRIGGER,
    TriggerConfig,
    cached,
    run_stream,
    prepare_stream_folder,
)

_HEADER_SCHEMA = project_schema(
    "return_headers",
    [HEADER_KEY, "return_number", "location_id", "supplier_id", "date_created"],
)
_LINE_SCHEMA = project_schema(
    "return_lines",
    [HEADER_KEY, "line_number", "item_id", "qty_to_return", "unit_price"],
)


def matched_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the output table of :func:`stream_return_matching`."""
    schema = StructType([*_HEADER_SCHEMA, *_LINE_SCHEMA[1:]])
    return StoredTable(spark, f"{output_dir}/matched_lines", schema, schema.names)


def stream_return_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append each distinct pending line once, as soon as both it and its header have arrived.

    The delay between the two is unbounded, so a stream-stream join could never evict state and
    would keep all lines of one return in a single task. Both sides are stored in tables instead.
    """
    folder = prepare_stream_folder(
        spark, output_dir, "return matching", settings.finished_statuses
    )
    headers = StoredTable(
        spark, f"{folder}/headers", _HEADER_SCHEMA, _HEADER_SCHEMA.names
    )
    lines = StoredTable(spark, f"{folder}/lines", _LINE_SCHEMA, _LINE_SCHEMA.names)
    matched = matched_table(spark, folder)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            new_headers = headers.append_new(
                batch_id, batch_df.filter(F.col("kind") == "header")
            )
            new_lines = lines.append_new(
                batch_id, batch_df.filter(F.col("kind") == "line")
            )
        # Incremental join: match new lines to all headers, and earlier lines to new headers.
        new_line_matches = join_skewed(
            new_lines, headers.read(near=new_lines), [HEADER_KEY]
        )
        previous_lines = lines.read_previous(near=new_headers)
        new_header_matches = join_skewed(previous_lines, new_headers, [HEADER_KEY])
        matched.append(batch_id, new_line_matches.unionByName(new_header_matches))

    extracts = Extracts(spark, data_dir)
    streams = {
        "header": extracts.stream("return_headers", pace.files_per_batch).to(
            _HEADER_SCHEMA
        ),
        "line": pending(
            extracts.stream("return_lines", pace.files_per_batch), settings
        ).to(_LINE_SCHEMA),
    }
    run_stream(
        union_tables(streams, "kind").writeStream.foreachBatch(match_batch),
        folder,
        pace,
    )
    return matched.read()
