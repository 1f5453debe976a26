"""Extraction from the source database into a directory of Parquet extracts."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType

from branchwise.sources.database import Database, read_query
from branchwise.sources.schemas import SCHEMAS, TIME, check_schema


def pull_extracts(
    spark: SparkSession,
    database: Database,
    queries: Mapping[str, Mapping[str, Any]],
    output_dir: str,
) -> None:
    """Write each query result to ``<table>.parquet``. Existing extracts are never overwritten.

    ``queries`` maps table names to keyword arguments for :func:`read_query`. All result schemas
    are validated before any rows are fetched.
    """
    tables = {
        table: conform_to_schema(table, read_query(spark, database, **query_kwargs))
        for table, query_kwargs in queries.items()
    }
    for table, df in tables.items():
        df.write.parquet(f"{output_dir}/{table}.parquet")


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Lowercase column names and cast numeric and date columns to the extract's declared types."""
    df = df.toDF(*(name.lower() for name in df.columns))
    expected_types = {field.name: field.dataType for field in SCHEMAS[table]}
    casts = {}
    for field in df.schema:
        if field.name in expected_types and isinstance(field.dataType, NumericType):
            casts[field.name] = F.col(field.name).cast(expected_types[field.name])
        elif field.name in expected_types and isinstance(field.dataType, DateType):
            casts[field.name] = F.col(field.name).cast(TIME)
    conformed = df.withColumns(casts)
    check_schema(table, conformed.schema)
    return conformed
