"""Read and publish reports: folders of named tables published together by one run."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from branchwise.operators.ordering import sort_for_output
from branchwise.parallel import run_concurrently
from branchwise.sources.spreadsheets import read_csv, write_csv
from branchwise.storage import Folder, Journal, create_empty_df, create_scratch_folder

BRANCH_COLUMN = "branch_code"
FILE_FORMATS = ("parquet", "csv")
# Maximum number of files a task may write concurrently.
OPEN_FILES = 32

# Open files split the memory of one default-sized row group. Each also buffers a page and a
# dictionary per column, so use small pages and a stronger codec instead of dictionary encoding.
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 128 * 1024 * 1024 // OPEN_FILES,
    "parquet.page.size": 16 * 1024,
    "parquet.enable.dictionary": False,
    "parquet.compression": "zstd",
}

# The partition name Spark uses for null or empty values.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ReportError(RuntimeError):
    """Raised when a report cannot be read or published as requested."""


@dataclass(frozen=True)
class Table:
    """A table to publish.

    Attributes:
        order_by: Global sort order across all output files.
        section: Report subfolder to write the table to.
        per_branch: Whether to partition the output by ``branch_code``.
        branch_count: Upper bound on the number of branches, if known. If at most
            :data:`OPEN_FILES`, a table without ``order_by`` is written without a shuffle.
    """

    name: str
    rows: DataFrame
    order_by: Sequence[Column | str] = ()
    section: str = ""
    per_branch: bool = False
    branch_count: int | None = None


class Report:
    """The tables of one run, read by name with the schema they were published with."""

    def __init__(self, folder: Folder, manifest: dict[str, Any]) -> None:
        self.spark = folder.spark
        self._folder = folder
        self._contents = manifest

    @property
    def label(self) -> str:
        return self._contents["label"]

    @property
    def table_names(self) -> list[str]:
        return sorted(self._contents["tables"])

    def path(self, name: str) -> str:
        """Return the path of the folder containing a table's files."""
        return self._folder / self._entry(name)["path"]

    def read(self, name: str) -> DataFrame:
        """Read a table in full."""
        schema = StructType.fromJson(self._entry(name)["schema"])
        df = self._load(self.path(name), schema)
        if self._entry(name)["per_branch"]:
            return df.fillna({BRANCH_COLUMN: ""}).to(schema)
        return df

    def branches(self, name: str) -> list[str]:
        """Return the sorted codes of the branches that have rows in a table."""
        return sorted(self._branch_paths(name))

    def read_branch(self, name: str, branch_code: str) -> DataFrame:
        """Read one branch's partition without listing or opening other branches' files."""
        schema = StructType.fromJson(self._entry(name)["schema"])
        path = self._branch_paths(name).get(branch_code)
        if path is None:
            return create_empty_df(self.spark, schema)
        file_schema = StructType(
            [field for field in schema if field.name != BRANCH_COLUMN]
        )
        return (
            self._load(path, file_schema)
            .withColumn(BRANCH_COLUMN, F.lit(branch_code))
            .to(schema)
        )

    def _branch_paths(self, name: str) -> dict[str, str]:
        if not self._entry(name)["per_branch"]:
            raise ReportError(f"table '{name}' is not published per branch")
        table_folder = Folder(self.spark, self.path(name))
        paths = {}
        for child in table_folder.names():
            column, _, code = child.partition("=")
            if column == BRANCH_COLUMN:
                paths["" if code == _HIVE_DEFAULT_PARTITION else unquote(code)] = (
                    table_folder / child
                )
        return paths

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self._contents["tables"]:
            raise ReportError(
                f"{self.label} has no table '{name}', only {self.table_names}"
            )
        return self._contents["tables"][name]

    def _load(self, path: str, schema: StructType) -> DataFrame:
        if self._contents["format"] == "csv":
            return read_csv(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)


class ReportDraft(Report):
    """An uncommitted report. Each table can be read back as soon as it is written."""

    def write(self, *tables: Table) -> None:
        """Write the tables concurrently, overwriting their existing data."""
        run_concurrently(self.spark, self._write_table, tables)

    def _write_table(self, table: Table) -> None:
        # Dynamic overwrite would leave stale partitions for branches that no longer have rows.
        writer = (
            _build_writer(table)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        if table.per_branch:
            writer = writer.partitionBy(BRANCH_COLUMN)
        path = "/".join(
            filter(None, (self._contents["edition"], table.section, table.name))
        )
        if self._contents["format"] == "csv":
            write_csv(writer, self._folder / path)
        else:
            writer.parquet(self._folder / path)
        self._contents["tables"][table.name] = {
            "path": path,
            "per_branch": table.per_branch,
            "schema": table.rows.schema.toNullable().jsonValue(),
        }


def open_report(spark: SparkSession, path: str) -> Report:
    """Open the latest fully published report at ``path``."""
    folder = Folder(spark, path)
    manifest = Journal(folder).latest.get("report")
    if manifest is None:
        raise ReportError(f"{path} holds no finished report")
    return Report(folder, manifest)


@contextmanager
def publish_report(
    spark: SparkSession,
    path: str | None,
    label: str,
    file_format: str = "parquet",
    keep_readable: bool = False,
    job: str | None = None,
) -> Iterator[ReportDraft]:
    """Replace the report at ``path`` with the tables written inside the ``with`` block.

    A partially written report can never be opened. By default, tables are overwritten in place and
    the report is unavailable until the block exits. With ``keep_readable``, runs alternate between
    two editions (blue/green), and readers see the previous one until the new one is committed.
    In both modes, a failed run can simply be rerun. Without a ``path``, a scratch folder is used.

    A folder is owned by the first ``job`` that uses it; ``job`` defaults to ``label``. Other jobs
    are rejected because they would leave the owner's tables orphaned.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"file format must be one of {FILE_FORMATS}, got '{file_format}'"
        )
    folder = Folder(spark, path or create_scratch_folder(spark))
    journal = Journal(folder)
    if set(folder.names()) - {Journal.NAME} and "report" not in journal.latest:
        raise ReportError(
            f"{path} holds files that are not a report; choose an empty folder"
        )
    job = job or label
    if (owner := journal.latest.get("job", job)) != job:
        raise ReportError(
            f"{path} belongs to the job '{owner}'; give '{job}' a folder of its own"
        )

    active_manifest = journal.latest.get("report") if keep_readable else None
    journal.record({"job": job, "report": active_manifest, "started": label})
    edition = _get_inactive_edition(active_manifest) if keep_readable else ""
    manifest = {"label": label, "format": file_format, "edition": edition, "tables": {}}
    yield ReportDraft(folder, manifest)
    journal.record({"job": job, "report": manifest})


def _build_writer(table: Table) -> DataFrameWriter:
    if table.order_by:
        return sort_for_output(table.rows, table.order_by).write
    if not table.per_branch:
        return table.rows.write
    if table.branch_count is not None and table.branch_count <= OPEN_FILES:
        return _build_concurrent_writer(table.rows)
    # Rebalance to avoid writing one file per input task per branch. Skewed branches are split.
    return table.rows.hint("rebalance", BRANCH_COLUMN).write


def _build_concurrent_writer(df: DataFrame) -> DataFrameWriter:
    """Build a writer whose tasks keep one file open per branch, avoiding a shuffle and a sort.

    Spark only exposes this as a session config. It is set on a cloned session, because changing it
    between the planning and execution of another thread's write would break that write.
    """
    spark = df.sparkSession
    session = spark._jsparkSession.cloneSession()
    # A task that reaches this limit falls back to sort-based writing.
    session.conf().set("spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES + 1))
    jdf = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(
        session, df._jdf.logicalPlan()
    )
    return DataFrame(jdf, spark).write.options(**_SMALL_BUFFER_OPTIONS)


def _get_inactive_edition(active_manifest: dict[str, Any] | None) -> str:
    return (
        "edition-b"
        if active_manifest and active_manifest["edition"] == "edition-a"
        else "edition-a"
    )
