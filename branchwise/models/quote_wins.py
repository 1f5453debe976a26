"""Quote win probability model."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchwise.functions.amounts import exact_sum, rounded_sum
from branchwise.functions.dates import timestamp_ntz_literal
from branchwise.models.convergence import ITERATION_LIMIT, warn_if_not_converged
from branchwise.operators.joins import join_skewed
from branchwise.operators.summaries import aggregate, aggregate_non_null_keys
from branchwise.plans.quotes.report import (
    quote_outcome,
    read_branch_quotes,
    read_quotes,
)
from branchwise.settings import DEFAULT_SETTINGS, Settings
from branchwise.sources.extracts import Extracts
from branchwise.storage import materialize

_CATEGORICAL_FEATURES = ("location_id", "order_source", "order_type", "will_call")
_NUMERIC_FEATURES = ("markup", "log_value", "log_lines", "customer_lean")
# Price-to-cost ratios outside this range are data entry errors and are ignored.
_PLAUSIBLE_MARKUP = (0.5, 3.0)
# Smooth each customer's history with this many average quotes, so short histories carry little weight.
_PRIOR_QUOTES = 10


def build_quote_features(quote_lines: DataFrame) -> DataFrame:
    """Return one row per quote with its ``outcome``, if decided, and features known at quote time."""
    markup = F.try_divide(F.col("unit_price").cast("double"), "unit_cost")
    return aggregate(
        quote_lines,
        ["order_no"],
        quoted_at=F.min("order_date"),
        outcome=quote_outcome(),
        customer_id=F.max("customer_id"),
        markup=F.avg(F.when(markup.between(*_PLAUSIBLE_MARKUP), F.log(markup))),
        log_value=F.log1p(F.greatest(F.sum("extended_price"), F.lit(0))),
        log_lines=F.log(F.count("*")),
        **{name: F.max(name).cast("string") for name in _CATEGORICAL_FEATURES},
    )


def predict_wins(
    train_df: DataFrame,
    scoring_df: DataFrame,
    hash_buckets: int = 1 << 16,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add ``win_probability`` to ``scoring_df`` using a logistic regression fit on ``train_df``.

    ``train_df`` must contain only decided quotes. Categorical features such as location are hashed
    into ``hash_buckets`` buckets, and colliding values share a weight. Training stops when the
    relative decrease in loss falls below ``tolerance``.
    """
    win_rate, mean_markup = train_df.agg(F.avg("outcome"), F.avg("markup")).first()
    if win_rate in (None, 0.0, 1.0):
        return scoring_df.withColumn(
            "win_probability", F.lit(0.5 if win_rate is None else win_rate)
        )

    residual = F.col("outcome") - win_rate
    customer_stats = aggregate_non_null_keys(
        train_df, ["customer_id"], surprise=F.sum(residual), decided=F.count("*")
    )
    hasher = FeatureHasher(
        inputCols=list(_CATEGORICAL_FEATURES),
        outputCol="categories",
        numFeatures=hash_buckets,
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "categories"], outputCol="features"
    )

    def assemble_features(quotes: DataFrame, is_training: bool) -> DataFrame:
        # Leave-one-out target encoding: exclude a training quote's own outcome to avoid leakage.
        residual_sum = (
            F.col("surprise") - residual if is_training else F.col("surprise")
        )
        customer_effect = residual_sum / (
            F.col("decided") - int(is_training) + _PRIOR_QUOTES
        )
        joined = join_skewed(quotes, customer_stats, ["customer_id"], "left")
        defaults = {"customer_lean": 0.0, "markup": mean_markup or 0.0}
        imputed = joined.withColumn("customer_lean", customer_effect).fillna(defaults)
        return assembler.transform(hasher.transform(imputed))

    estimator = LogisticRegression(
        labelCol="outcome", regParam=0.001, tol=tolerance, maxIter=ITERATION_LIMIT
    )
    model = estimator.fit(
        materialize(
            assemble_features(train_df, is_training=True).select("outcome", "features")
        )
    )
    warn_if_not_converged("quote win model", model.summary.totalIterations)
    scored = model.transform(assemble_features(scoring_df, is_training=False))
    win_probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*scoring_df.columns, win_probability.alias("win_probability"))


def score_quotes(
    quote_lines: DataFrame, predicate: Column, settings: Settings
) -> DataFrame:
    """Score quotes matching ``predicate``, training on decided quotes dated before the cutoff."""
    quotes = materialize(build_quote_features(quote_lines))
    is_before_cutoff = F.col("quoted_at") < timestamp_ntz_literal(
        settings.training_cutoff
    )
    train_df = quotes.filter(is_before_cutoff & F.col("outcome").isNotNull())
    return predict_wins(train_df, quotes.filter(predicate))


def quote_win_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return this year's quotes with their win probability and, where known, actual outcome."""
    is_recent = F.col("quoted_at") >= timestamp_ntz_literal(settings.training_cutoff)
    scored = score_quotes(read_quotes(Extracts(spark, data_dir)), is_recent, settings)
    return scored.select("order_no", "outcome", "win_probability")


def weighted_quote_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the count, open value and expected value of each branch's undecided quotes.

    Quotes are included regardless of date, even if the date is null.
    """
    extracts = Extracts(spark, data_dir)
    scored = score_quotes(read_quotes(extracts), F.col("outcome").isNull(), settings)
    probabilities = scored.select("order_no", "win_probability")
    open_values = aggregate(
        read_branch_quotes(extracts),
        ["branch_code", "order_no"],
        value=exact_sum("open_value"),
    )
    return aggregate(
        open_values.join(probabilities, "order_no"),
        ["branch_code"],
        quote_count=F.count("*"),
        open_value=rounded_sum("value"),
        expected_value=rounded_sum(F.col("value") * F.col("win_probability")),
    )
