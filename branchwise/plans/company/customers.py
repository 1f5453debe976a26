"""Customer-level queries across all locations and document types."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import TOTAL_TYPE, exact_sum
from branchwise.functions.flags import is_set
from branchwise.operators.joins import join_in_blocks
from branchwise.operators.similar_text import find_similar_texts
from branchwise.operators.stacking import union_tables
from branchwise.operators.summaries import aggregate
from branchwise.plans.returns.customer import filter_open_rma_lines
from branchwise.sources.extracts import Extracts
from branchwise.storage import materialize

# Spaces, no-break spaces, commas and periods are not significant when comparing business names.
_IGNORED_IN_NAMES = " \N{NO-BREAK SPACE},."


def customer_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's open quotes, orders and returns, with their most frequent name."""
    quotes, orders, rmas = Extracts(spark, data_dir).read(
        "quote_lines", "open_order_lines", "rma_lines"
    )
    sources = {
        "quote": quotes.filter(~is_set("completed") & ~is_set("cancel_flag")),
        "order": orders,
        "rma": filter_open_rma_lines(rmas).withColumn(
            "open_value", F.col("open_line_value")
        ),
    }
    columns = ["customer_id", "customer_name", "order_no", "open_value"]
    lines = union_tables(
        {kind: df.select(*columns) for kind, df in sources.items()}, "kind"
    )

    # Aggregate by document (``kind`` is set) and by name variant (``customer_name`` is set) in one pass.
    document_keys = ["customer_id", "kind", "order_no"]
    name_keys = ["customer_id", "customer_name"]
    totals = (
        lines.filter(F.col("customer_id").isNotNull())
        .groupingSets([document_keys, name_keys], *document_keys, "customer_name")
        .agg(F.sum("open_value").alias("value"), (-F.count("*")).alias("rarity"))
    )
    name_candidate = F.when(
        F.col("customer_name").isNotNull(), F.struct("rarity", "customer_name")
    )
    aggregations = {"customer_name": F.min(name_candidate)["customer_name"]}
    for kind in sources:
        is_kind = F.col("kind") == kind
        aggregations[f"{kind}_count"] = F.count_if(is_kind)
        aggregations[f"{kind}_value"] = exact_sum(F.when(is_kind, F.col("value"))).cast(
            TOTAL_TYPE
        )
    return aggregate(totals, ["customer_id"], **aggregations)


def duplicate_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with the same ship-to postal code and normalized names within two edits."""
    normalized_name = F.translate(
        "customer_name", ascii_uppercase + _IGNORED_IN_NAMES, ascii_lowercase
    )
    lines = Extracts(spark, data_dir)["quote_lines"]
    accounts = materialize(
        lines.filter(F.col("customer_id").isNotNull() & (F.col("ship2_zip") != ""))
        .select("ship2_zip", "customer_name", "customer_id")
        .distinct()
        .select("ship2_zip", normalized_name.alias("name"), "customer_id")
        .distinct()
    ).filter(F.col("name") != "")
    pairs = find_similar_texts(accounts, "ship2_zip", "name")
    for side in "ab":
        side_accounts = accounts.toDF("ship2_zip", f"text_{side}", f"holder_{side}")
        pairs = join_in_blocks(side_accounts, pairs, ["ship2_zip", f"text_{side}"])
    return aggregate(
        pairs.filter(F.col("holder_a") != F.col("holder_b")),
        [
            F.least("holder_a", "holder_b").alias("customer_a"),
            F.greatest("holder_a", "holder_b").alias("customer_b"),
        ],
        distance=F.min("distance"),
    )
