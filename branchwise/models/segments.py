"""Customer segmentation by quote recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.aging import calendar_age_days
from branchwise.functions.amounts import exact_sum
from branchwise.models.convergence import ITERATION_LIMIT, warn_if_not_converged
from branchwise.operators.summaries import aggregate_non_null_keys
from branchwise.parallel import run_concurrently
from branchwise.plans.quotes.report import read_quotes
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.storage import materialize

_FEATURE_COLUMNS = ("quote_count", "quoted_value", "days_since_quote")
# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_FIT_ATTEMPTS = 3


def assign_segments(
    customers: DataFrame, segments: int, tolerance: float = 0.01
) -> DataFrame:
    """Add a k-means ``segment`` based on log-transformed features scaled to unit variance.

    Training stops when no centroid moves by more than ``tolerance`` standard deviations.
    """
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _FEATURE_COLUMNS]
    stddevs = customers.agg(
        *(F.stddev_pop(feature) for feature in log_features)
    ).first()
    if not any(stddevs):
        return customers.withColumn("segment", F.lit(0))
    # Distances are translation invariant, so the features do not need to be mean-centred.
    feature_vector = array_to_vector(
        F.array(*(x / std for x, std in zip(log_features, stddevs) if std))
    )
    features_df = customers.withColumn("features", feature_vector)

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=segments, predictionCol="segment", seed=seed, tol=tolerance
        )
        return estimator.setMaxIter(ITERATION_LIMIT).fit(features_df)

    models = run_concurrently(customers.sparkSession, fit, range(_FIT_ATTEMPTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    warn_if_not_converged("customer segmentation", best_model.summary.numIter)
    return best_model.transform(features_df).drop("features")


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    segments: int = 5,
) -> DataFrame:
    """Return each quoted customer with their RFM features and zero-based segment."""
    customers = aggregate_non_null_keys(
        read_quotes(Extracts(spark, data_dir)).filter(F.col("order_date").isNotNull()),
        ["customer_id"],
        quote_count=F.count_distinct("order_no"),
        quoted_value=exact_sum("extended_price"),
        days_since_quote=calendar_age_days(F.max("order_date"), settings.as_of),
    )
    return assign_segments(materialize(customers), segments)
