"""Transit time analysis over the full transfer history."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.dates import (
    elapsed_hours,
    report_day_on_or_after,
    report_day_on_or_before,
    timestamp_ntz_literal,
)
from branchwise.functions.flags import is_cleared
from branchwise.operators.joins import join_skewed
from branchwise.operators.quantiles import MEDIAN, compute_cumulative_counts, quantile
from branchwise.operators.routes import find_cheapest_routes
from branchwise.operators.summaries import aggregate
from branchwise.plans.transfers.report import filter_unfinished, truncate_dates
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.storage import materialize

LANE_KEYS = ("from_location_id", "to_location_id")
CARRIER_LANE_KEYS = (*LANE_KEYS, "carrier_id")
HOURS_PER_WEEK = 7 * 24


def shipments(transfers: DataFrame) -> DataFrame:
    """Return shipped, non-deleted transfers with transit ``hours`` (null if no valid receipt)."""
    shipped = transfers.filter(
        is_cleared("delete_flag") & F.col("shipping_date").isNotNull()
    )
    hours = elapsed_hours(F.col("shipping_date"), F.col("received_date"))
    return shipped.withColumn("hours", hours)


def compute_transit_distribution(
    transfers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the distribution of transit ``hours`` for each combination of non-null ``keys``."""
    transit_times = shipments(transfers).select(*keys, "hours").dropna()
    # Cardinality is bounded regardless of lane volume: at most one value per hour of history.
    return compute_cumulative_counts(transit_times, keys, "hours", few_values=True)


def summarize_lane_times(
    transfers: DataFrame, keys: Sequence[str] = CARRIER_LANE_KEYS
) -> DataFrame:
    """Aggregate received transfer counts and times by ``keys`` (default: lane and carrier)."""
    return aggregate(
        compute_transit_distribution(transfers, keys),
        keys,
        transfer_count=F.sum("rows_at"),
        median_hours=quantile("hours", MEDIAN),
        p90_hours=quantile("hours", Fraction(9, 10)),
        max_hours=F.max("hours"),
        week_or_more=F.sum(
            F.when(F.col("hours") >= HOURS_PER_WEEK, F.col("rows_at")).otherwise(0)
        ),
    )


def transfer_lane_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, 90th percentile and maximum transit time per lane and carrier."""
    return summarize_lane_times(Extracts(spark, data_dir)["transfers"])


def late_transfers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return unreceived transfers in transit for longer than the historical 90th percentile.

    Unlike the weekly report's fixed threshold, this avoids false positives on slow lanes and
    detects delays on fast lanes early. ``standard`` names the most specific baseline with any
    history: the ``carrier`` on that lane, the ``lane``, or all transfers ``overall``.
    ``history_count`` is that baseline's sample size.
    """
    transfers = Extracts(spark, data_dir)["transfers"].withColumn(
        "overall", F.lit(True)
    )
    in_transit = shipments(filter_unfinished(transfers)).filter(
        F.col("received_date").isNull()
    )
    baseline_keys = {
        "carrier": CARRIER_LANE_KEYS,
        "lane": LANE_KEYS,
        "overall": ("overall",),
    }
    for name, keys in baseline_keys.items():
        history_count = F.col("transfer_count").alias("history_count")
        stats = F.struct(
            "median_hours", "p90_hours", F.lit(name).alias("standard"), history_count
        )
        baseline = summarize_lane_times(transfers, keys).select(
            *keys, stats.alias(f"by_{name}")
        )
        if name == "overall":
            in_transit = in_transit.withColumn(
                "by_overall", baseline.select("by_overall").scalar()
            )
        else:
            in_transit = join_skewed(in_transit, baseline, keys, "left")
    hours = elapsed_hours(F.col("shipping_date"), timestamp_ntz_literal(settings.as_of))
    return (
        in_transit.withColumn(
            "closest", F.coalesce(*(f"by_{name}" for name in baseline_keys))
        )
        .select(
            "transfer_no",
            *CARRIER_LANE_KEYS,
            hours.alias("hours_underway"),
            "closest.*",
        )
        .filter(F.col("hours_underway") > F.col("p90_hours"))
    )


def fastest_transfer_routes(
    spark: SparkSession, data_dir: str, min_transfers: int = 3
) -> DataFrame:
    """Return the fastest route and the direct lane time for each pair of connected locations.

    Lanes are weighted by median transit time and need at least ``min_transfers`` transfers.
    """
    transfers = Extracts(spark, data_dir)["transfers"]
    cross_location = transfers.filter(
        F.col("from_location_id") != F.col("to_location_id")
    )
    distribution = compute_transit_distribution(cross_location, LANE_KEYS).filter(
        F.col("group_rows") >= min_transfers
    )
    lanes = materialize(
        aggregate(distribution, LANE_KEYS, route_hours=quantile("hours", MEDIAN))
    )
    direct_lanes = lanes.withColumnRenamed("route_hours", "direct_hours")
    return find_cheapest_routes(lanes, *LANE_KEYS, cost="route_hours").join(
        direct_lanes, list(LANE_KEYS), "left"
    )


def transfers_in_transit_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count in-transit and overdue transfers per destination for each past report date.

    Transfers spanning the same report dates are pre-aggregated before the dates are exploded,
    so the row count depends on the date range rather than the number of transfers.
    """
    shipped = truncate_dates(shipments(Extracts(spark, data_dir)["transfers"]))
    transit_start = F.greatest("shipping_date", F.lit(settings.history_start))
    transit_end = F.least(F.date_sub("received_date", 1), F.lit(settings.as_of.date()))
    due_date = F.date_add("transfer_date", settings.stuck_after_days)
    date_ranges = aggregate(
        shipped.filter(F.col("to_location_id").isNotNull()),
        [
            "to_location_id",
            report_day_on_or_after(transit_start).alias("first_report"),
            report_day_on_or_before(transit_end).alias("last_report"),
            report_day_on_or_after(due_date).alias("overdue_from"),
        ],
        transfers=F.count("*"),
        first_shipped=F.min("shipping_date"),
    )
    report_days = F.sequence("first_report", "last_report", F.expr("INTERVAL 7 DAYS"))
    weekly = date_ranges.filter(
        F.col("first_report") <= F.col("last_report")
    ).withColumn("report_date", F.explode(report_days))
    is_overdue = F.col("overdue_from") <= F.col("report_date")
    return aggregate(
        weekly,
        ["report_date", "to_location_id"],
        in_transit=F.sum("transfers"),
        overdue=F.sum(F.when(is_overdue, F.col("transfers")).otherwise(0)),
        longest_days=F.datediff("report_date", F.min("first_shipped")),
    )
