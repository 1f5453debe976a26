"""Price rule matching by part number or supplier. The lowest rule number takes precedence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.operators.joins import join_lookup
from branchwise.operators.summaries import aggregate, aggregate_non_null_keys
from branchwise.plans.stock.costs import read_cost_basis
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts

_PART = "supplier_part_no"
_SUPPLIER = "primary_supplier_id"


def with_winning_rule(basis: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the first matching rule as a ``rule`` struct (number, formula, amount), or null if none.

    The first rule for each part and for each supplier are looked up separately and compared, so
    the cost per row does not grow with the number of rules.
    """
    rule = F.struct("rule_no", "formula", "amount")
    for key, name in ((_PART, "part_rule"), (_SUPPLIER, "supplier_rule")):
        basis = join_lookup(
            basis,
            aggregate_non_null_keys(
                _rename_supplier_key(rules), [key], **{name: F.min(rule)}
            ),
            key,
        )
    winning_rule = F.least("part_rule", "supplier_rule")
    return basis.withColumn("rule", winning_rule).drop("part_rule", "supplier_rule")


def offer_price(settings: Settings) -> Column:
    """Return the unrounded price from ``rule`` or the default formula; null if not computable."""
    formula = F.col("rule.formula")
    amount = F.col("rule.amount").cast("double")
    return (
        F.when(
            F.col("rule").isNull(),
            F.col("highest_cost") / float(settings.default_cost_share),
        )
        .when(formula == "mac_times", F.col("highest_mac") * amount)
        .when(formula == "flat", amount)
        .when(formula == "cost_over", F.try_divide("highest_cost", amount))
    )


def price_rule_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the stock each rule matches and prices, and find the first rule that overrides it."""
    extracts = Extracts(spark, data_dir)
    rules = _rename_supplier_key(extracts["price_rules"])
    with_rule = with_winning_rule(read_cost_basis(extracts, settings), rules)
    stock_counts = aggregate(
        with_rule.filter(F.col("rule").isNotNull()),
        [_PART, _SUPPLIER, "item_id", F.col("rule.rule_no").alias("winner")],
        rows=F.count("*"),
    )
    part_matches = join_lookup(
        stock_counts, rules.select("rule_no", _PART), _PART, "inner"
    )
    supplier_matches = join_lookup(
        stock_counts, rules.select("rule_no", _SUPPLIER), _SUPPLIER, "inner"
    )
    # Deduplicate so that a rule matching on both part and supplier counts each row once.
    matches = part_matches.unionByName(supplier_matches).distinct()

    is_applied = F.col("winner") == F.col("rule_no")
    coverage = aggregate(
        matches,
        ["rule_no"],
        matched_rows=F.sum("rows"),
        won_rows=F.sum(F.when(is_applied, F.col("rows"))),
        won_items=F.count_distinct(F.when(is_applied, F.col("item_id"))),
        hidden_by=F.min(F.when(~is_applied, F.col("winner"))),
    )
    all_rules = rules.select("rule_no").join(coverage, "rule_no", "left")
    return all_rules.fillna(0, ["matched_rows", "won_rows", "won_items"])


def _rename_supplier_key(rules: DataFrame) -> DataFrame:
    return rules.withColumnRenamed("supplier_id", _SUPPLIER)
