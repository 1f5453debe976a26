"""Builders for small test corpora. All texts, names and numbers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.definitions import load_sql_definition

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key size digest node kept score rank shard target word start document position".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00nul\x1f and\xa0other\u2003spaces \u3000 ",
    "İstanbul ǅ ß ﬁ 漢字かな 🙂🙂 e\u0301",
    "<|endoftext|> don't  I'LL\n\n  'quote' 12,5%",
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples of the leading ``SCHEMA`` columns, plus conflicting columns."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return with_conflicting_columns(spark.createDataFrame(table).repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pe ra si to"
) -> str:
    """Generate random words from the given syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall(r"[^ \t-\r]+", lowercased)


def run_reference_sql(query_name: str, docs: DataFrame) -> pa.Table:
    """Run the query's reference SQL against ``docs`` on DuckDB."""
    with duckdb.connect() as conn:
        conn.register("documents", docs.select("doc_id", "text").toArrow())
        return conn.sql(load_sql_definition(query_name)).to_arrow_table()
