"""Address book lookups for locations, carriers and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchwise.operators.joins import is_broadcastable, join_lookup

# Used by single-branch queries when no branch is specified.
DEFAULT_BRANCH = "BRL"
LISTED_BRANCHES = 100


def filter_report_branches(df: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the rows whose location is a report branch, with ``branch_code`` as the first column.

    A short branch list is inlined as literals to enable predicate pushdown and partition pruning.
    A longer list falls back to a join.
    """
    branches = addresses.selectExpr("address_id AS location_id", "branch_code")
    branches = branches.filter("branch_code IS NOT NULL")
    other_columns = [f"`{column}`" for column in df.columns if column != "branch_code"]
    code_by_location = (
        dict(branches.take(LISTED_BRANCHES + 1)) if is_broadcastable(addresses) else {}
    )
    if 0 < len(code_by_location) <= LISTED_BRANCHES:
        # Hex-encode the branch codes so they need no SQL escaping.
        entries = (
            f"{key}L, string(X'{code.encode().hex()}')"
            for key, code in code_by_location.items()
        )
        filtered = df.filter(
            f"location_id IN ({', '.join(map(str, code_by_location))})"
        )
        enriched = filtered.withColumn(
            "branch_code", F.expr(f"map({', '.join(entries)})[location_id]")
        )
    else:
        enriched = join_lookup(df.drop("branch_code"), branches, "location_id", "inner")
    return enriched.selectExpr("branch_code", *other_columns)


def filter_by_branch(
    df: DataFrame, addresses: DataFrame, branch_code: str
) -> DataFrame:
    """Filter to one branch, collecting its location IDs first to enable predicate pushdown."""
    locations = (
        addresses.filter(F.col("branch_code") == branch_code)
        .select("address_id")
        .collect()
    )
    return df.filter(
        F.col("location_id").isin([location.address_id for location in locations])
    )


def get_branch_codes(addresses: DataFrame) -> DataFrame:
    """Return the distinct report branch codes. Several locations may share a code."""
    return addresses.select("branch_code").dropna().distinct()


def fill_missing_branches(addresses: DataFrame, df: DataFrame) -> DataFrame:
    """Return ``df`` with a null-filled row added for each missing ``branch_code``."""
    return get_branch_codes(addresses).join(df, "branch_code", "left")


def with_address_names(
    df: DataFrame, addresses: DataFrame, how: str = "left", **id_columns: str
) -> DataFrame:
    """Add an address name column for each ID column, e.g. ``to_name="to_location_id"``."""
    for name_column, id_column in id_columns.items():
        lookup = addresses.select("address_id", "address_name").toDF(
            id_column, name_column
        )
        df = join_lookup(df.drop(name_column), lookup, id_column, how)
    return df
