"""Read and write spreadsheet-compatible CSV files that round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# A worksheet is limited to 1,048,576 rows, including the header.
MAX_SHEET_ROWS = 1_048_575

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would be dropped from strings that contain a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(writer: DataFrameWriter, path: str) -> None:
    """Write worksheet-sized CSV files, with nulls as empty fields and empty strings as ``""``."""
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=MAX_SHEET_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    # By default Spark also reads "" as null. With a random nullValue that matches no real string,
    # only unquoted empty fields are null.
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, multiLine=True)
