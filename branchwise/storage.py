"""Utilities for the cluster's shared file system: HDFS, an object store or a local disk."""

from __future__ import annotations

import json
import tempfile
import uuid
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Maps each materialized DataFrame to its backing scratch folder.
_MATERIALIZED: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


class Folder:
    """A folder accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._path_class(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location for every reader."""
        return self._files.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """List the folder's entry names, or return an empty list if it does not exist."""
        if not self._files.exists(self._location):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        ]

    def holds(self, name: str) -> bool:
        return self._files.exists(self._path_class(self / name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_class(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_path = self._path_class(self / f".{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._path_class(self / name)
        ):
            raise FileExistsError(f"{self / name} was written by another run")

    def create_until_exit(self) -> None:
        """Create the folder, which must not exist, and mark it for deletion on application exit."""
        if self._files.exists(self._location):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)


class Journal:
    """A commit log in ``<folder>/_journal`` whose latest numbered entry defines what readers see.

    Data is written before its log entry, so a run that fails in between commits nothing.
    """

    NAME = "_journal"

    def __init__(self, folder: Folder) -> None:
        self._notes = Folder(folder.spark, folder / self.NAME)
        versions = (
            int(name[:-5]) for name in self._notes.names() if name.endswith(".json")
        )
        self._number = max(versions, default=0)
        self.latest: dict[str, Any] = (
            json.loads(self._notes.read_text(f"{self._number}.json"))
            if self._number
            else {}
        )

    def record(self, entry: dict[str, Any]) -> None:
        """Append an entry. Fails if another run has committed since the journal was opened."""
        self._notes.add_text(f"{self._number + 1}.json", json.dumps(entry))
        self._number += 1
        self.latest = entry


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    folder = Folder(spark, f"{_checkpoint_root(spark)}/branchwise-{uuid.uuid4().hex}")
    folder.create_until_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage so that executor loss cannot change the result."""
    spark = rows.sparkSession
    folder = Folder(spark, create_scratch_folder(spark))
    rows.write.parquet(folder / "rows")
    materialized_df = spark.read.schema(rows.schema).parquet(folder / "rows")
    _MATERIALIZED[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results that will not be read again.

    Raises ``KeyError`` for a DataFrame that did not come from :func:`materialize`.
    """
    for df in dfs:
        folder = _MATERIALIZED.pop(df)
        folder._files.delete(folder._location, True)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from joins."""
    return spark.range(0).select().limit(0).to(schema.toNullable())


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # In local mode all tasks run on this machine, so they share its temp directory.
    return f"file:{tempfile.gettempdir()}"
