"""Readers for the source system extracts used by queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.parallel import run_concurrently
from branchwise.sources.schemas import ID, INT, SCHEMAS, check_schema
from branchwise.storage import Folder

CATALOG_PREFIX = "catalog:"

# By default Spark skips files over a week older than the newest one, which would drop late extracts.
_MAX_FILE_AGE = "36500d"


class Extracts:
    """Reads the tables at ``location`` and validates them against their declared schemas.

    The location is a folder with one Parquet file or directory named ``<table>.parquet`` per
    table. ``catalog:erp`` reads the catalog tables ``erp.<table>`` instead, and ``catalog:``
    alone reads tables or temporary views by their unqualified names.

    Each table is loaded once, so all queries built on one instance see the same files.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Return only the declared columns, so extra ones cannot collide with report columns."""
        df = self.as_delivered(table)
        declared_columns = SCHEMAS[table].names
        return (
            df if df.columns == declared_columns else df.selectExpr(*declared_columns)
        )

    def as_delivered(self, table: str) -> DataFrame:
        """Validate the table's schema and return all its columns, including undeclared ones."""
        if table not in self._opened:
            df = _widen_ids(table, self._open(table))
            check_schema(table, df.schema)
            self._opened[table] = df
        return self._opened[table]

    def read(self, *tables: str) -> tuple[DataFrame, ...]:
        """Return the validated tables in the requested order."""
        self.check(*tables)
        return tuple(self[table] for table in tables)

    def check(self, *tables: str) -> None:
        """Validate the tables' schemas eagerly, before a job writes any output."""
        unloaded_tables = [
            table for table in dict.fromkeys(tables) if table not in self._opened
        ]
        run_concurrently(self._spark, self.as_delivered, unloaded_tables)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's existing and new files with exactly the declared schema."""
        if self._location.startswith(CATALOG_PREFIX):
            raise ValueError("a stream follows a folder of files, not a catalog table")
        existing_files = Folder(
            self._spark, f"{self._location}/{table}.parquet"
        ).names()
        if any(not name.startswith(("_", ".")) for name in existing_files):
            self.check(table)
        reader = self._spark.readStream.schema(SCHEMAS[table]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The braces make the path a glob, which can match either a single file or a folder.
        return reader.parquet(f"{self._location}/{{{table}.parquet}}")

    def _open(self, table: str) -> DataFrame:
        if not self._location.startswith(CATALOG_PREFIX):
            return self._spark.read.parquet(f"{self._location}/{table}.parquet")
        namespace = self._location.removeprefix(CATALOG_PREFIX)
        return self._spark.table(f"{namespace}.{table}" if namespace else table)


def _widen_ids(table: str, df: DataFrame) -> DataFrame:
    """Cast int ID columns back to long, since partition column type inference can narrow them."""
    id_columns = {field.name for field in SCHEMAS[table] if field.dataType == ID}
    int_ids = [
        field.name
        for field in df.schema
        if field.name in id_columns and field.dataType == INT
    ]
    return (
        df.withColumns({name: F.col(name).cast(ID) for name in int_ids})
        if int_ids
        else df
    )
