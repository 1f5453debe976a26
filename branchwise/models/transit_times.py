"""Shipment transit time model."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.dates import timestamp_ntz_literal
from branchwise.models.convergence import ITERATION_LIMIT, warn_if_not_converged
from branchwise.operators.summaries import aggregate
from branchwise.plans.transfers.transit import LANE_KEYS, shipments
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.storage import materialize

_FEATURE_COLUMNS = ("road", "origin", "destination", "carrier", "weekday")
# Regularization shrinks each coefficient towards zero with the weight of this many shipments.
_PRIOR_SHIPMENTS = 0.7


def predict_transit(
    train_df: DataFrame, scoring_df: DataFrame, tolerance: float = 1e-3
) -> DataFrame:
    """Add ``predicted_hours`` to ``scoring_df`` using a model fit on ``hours`` in ``train_df``.

    The undirected lane, origin, destination, carrier and weekday have multiplicative effects, so
    the model is a ridge regression on log hours. Unseen categories get a factor of one. Shipments
    with identical features are pre-aggregated so that iterations do not rescan the history.
    Training stops when the relative decrease in error falls below ``tolerance``.
    """
    aggregated = materialize(
        aggregate(
            _with_features(train_df),
            _FEATURE_COLUMNS,
            label=F.avg(F.log1p("hours")),
            shipments=F.count("*"),
        )
    )
    shipment_count, min_label, max_label = aggregated.agg(
        F.sum("shipments"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return scoring_df.withColumn(
            "predicted_hours", F.expm1(F.lit(min_label or 0.0))
        )

    hasher = FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features", numFeatures=1 << 16
    )
    estimator = LinearRegression(
        weightCol="shipments",
        regParam=_PRIOR_SHIPMENTS / shipment_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=ITERATION_LIMIT,
        tol=tolerance,
    )
    model = estimator.fit(hasher.transform(aggregated))
    warn_if_not_converged("transit time model", model.summary.totalIterations)
    scored = model.transform(hasher.transform(_with_features(scoring_df)))
    clipped_prediction = F.least(
        F.greatest("prediction", F.lit(min_label)), F.lit(max_label)
    )
    return scored.select(
        *scoring_df.columns, F.expm1(clipped_prediction).alias("predicted_hours")
    )


def transit_time_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return this year's shipments with predicted and, where known, actual transit hours."""
    shipments_df = shipments(Extracts(spark, data_dir)["transfers"])
    is_before_cutoff = F.col("shipping_date") < timestamp_ntz_literal(
        settings.training_cutoff
    )
    train_df = shipments_df.filter(is_before_cutoff & F.col("hours").isNotNull())
    return predict_transit(train_df, shipments_df.filter(~is_before_cutoff)).select(
        "transfer_no", F.col("hours").alias("actual_hours"), "predicted_hours"
    )


def _with_features(shipments_df: DataFrame) -> DataFrame:
    origin, destination = (F.col(key).cast("string") for key in LANE_KEYS)
    # Order the endpoints so that both directions of a lane share one feature value.
    undirected_lane = F.when(
        origin < destination, F.concat(origin, F.lit("-"), destination)
    ).otherwise(F.concat(destination, F.lit("-"), origin))
    return shipments_df.withColumns(
        {
            "road": undirected_lane,
            "origin": origin,
            "destination": destination,
            "carrier": F.col("carrier_id").cast("string"),
            "weekday": F.dayofweek("shipping_date").cast("string"),
        }
    )
