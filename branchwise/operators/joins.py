"""Joins that handle skewed keys and inputs too large to fit in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.operators.hot_keys import (
    build_hot_key_predicate,
    get_shuffle_partitions,
)

SMALL_TABLE_BYTES = 16 * 1024 * 1024
BLOCK_ROWS = 256

_SALT_PREFIX = "_salt"


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether ``table`` is small enough to broadcast, or False if its size is unknown."""
    size_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= SMALL_TABLE_BYTES


def join_lookup(
    rows: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a lookup table, using a broadcast join if it is small and a shuffle join otherwise."""
    return rows.join(F.broadcast(table) if is_broadcastable(table) else table, key, how)


def salt_duplicates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Salt an extract that may contain heavily duplicated rows for use in :func:`join_skewed`.

    Spark detects skewed partitions by compressed size, and duplicates compress to almost nothing.
    If any combination of ``keys`` is hot, a salt column is added to keep those rows distributed
    across tasks in all downstream joins. ``keys`` are the columns of ``rows`` that those joins use.
    """
    is_hot = None if is_broadcastable(rows) else build_hot_key_predicate(rows, keys)
    if is_hot is None:
        return rows
    salt = F.when(
        is_hot, F.spark_partition_id() % get_shuffle_partitions(rows) + 1
    ).otherwise(0)
    return rows.withColumn("_".join([_SALT_PREFIX, *keys]), salt)


def join_skewed(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys`` that lets Spark split hot keys across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join adjacent to a
    ``groupBy`` on the same keys meets neither condition, leaving a hot key in one task. Null-safe
    keys hash differently, so this join gets its own shuffles, at the cost of reshuffling an
    aggregated side.

    ``rows`` may have salt columns from :func:`salt_duplicates`, which are kept for later joins.
    ``other`` may also be salted, but only in an inner join.
    """
    left_salt_cols = _get_salt_columns(rows)
    right_salt_cols = _get_salt_columns(other)
    if right_salt_cols and how != "inner":
        raise ValueError(f"the right side of a {how} join cannot be salted")
    left = _replicate_for_salts(rows, other, right_salt_cols, keys)
    right = _replicate_for_salts(other, rows, left_salt_cols, keys)
    return _join_null_safe(
        left, right, [*keys, *left_salt_cols, *right_salt_cols], how
    ).drop(*right_salt_cols)


def left_join_skewed(
    rows: DataFrame, matches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join to a skewed right side, where a row may have many matches. Null keys never match.

    Spark cannot split the right side of a left join, but it can split either side of an inner join.
    Unmatched rows are therefore computed separately, reusing the same shuffle.
    """
    matches = matches.dropna(subset=list(keys))
    right_keys = matches.select(*keys).distinct().withColumn("_found", F.lit(True))
    unmatched = (
        join_skewed(rows, right_keys, keys, "left")
        .filter("_found IS NULL")
        .drop("_found")
    )
    matched = join_skewed(rows, salt_duplicates(matches, keys), keys)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def join_in_blocks(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be frequent on both sides. Null keys never match.

    Such keys produce a very large output from a small input, which AQE cannot detect. Each key's
    ``rows``, which should be distinct, are hashed into blocks. Its ``other`` rows are replicated to
    every block so that the blocks can be joined in separate tasks.
    """
    rows, other = rows.dropna(subset=list(keys)), other.dropna(subset=list(keys))
    block_counts = rows.groupBy(*keys).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).alias("_blocks")
    )
    multi_block_keys = block_counts.filter(F.col("_blocks") > 1)
    num_blocks = F.coalesce("_blocks", F.lit(1))
    hashed_block = F.pmod(F.xxhash64(*rows.columns), num_blocks)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    left, right = (
        _join_null_safe(side, multi_block_keys, keys, "left")
        .select(*side.columns, block.alias("_block"))
        .repartition(get_shuffle_partitions(rows), *keys, "_block")
        for side, block in ((rows, hashed_block), (other, all_blocks))
    )
    return left.join(right.hint("merge"), [*keys, "_block"]).drop("_block")


def _get_salt_columns(rows: DataFrame) -> list[str]:
    return [column for column in rows.columns if column.startswith(_SALT_PREFIX)]


def _replicate_for_salts(
    rows: DataFrame, salted: DataFrame, salt_cols: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Replicate rows whose key is hot in ``salted`` for every salt value; give the rest salt 0."""
    for salt_col in salt_cols:
        hot_keys = (
            salted.filter(F.col(salt_col) > 0)
            .select(*keys, F.lit(True).alias("_hot"))
            .distinct()
        )
        max_salt = F.when(F.col("_hot"), get_shuffle_partitions(rows)).otherwise(0)
        flagged = _join_null_safe(rows, hot_keys, keys, "left")
        rows = flagged.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), max_salt))
        ).drop("_hot")
    return rows


def _join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_joined_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(other.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
