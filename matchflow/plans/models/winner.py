"""Match winner prediction from both players' historical results and points won."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.plans.analytics.results import (
    explode_player_results,
    get_results_with_start_time,
    with_ordered_pair,
)
from matchflow.plans.models.features import (
    compute_global_means,
    plausible,
    with_player_history,
)
from matchflow.schemas import Tables
from matchflow.session import materialize, new_run_path
from matchflow.sources.tables import read_warehouse

PREDICTION_START_DATE = dt.date(2025, 6, 1)
POINT_MEASURES = ("svpt", "return_points_won")
SIGNALS = ("win", *POINT_MEASURES)
PRIOR_MATCHES = 4
REGULARIZATION = 0.02
MIN_PROBABILITY = 0.001

_MATCH_COLUMNS = ["match_id", "player_a", "player_b", "a_won"]


def build_match_features(
    warehouse: Tables, prediction_start_date: dt.date
) -> DataFrame:
    """Build ``features`` for each decided match: the history features of ``player_a`` minus those of ``player_b``.

    History features use only matches before ``prediction_start_date``, which are flagged ``is_training``.
    """
    results = with_ordered_pair(get_results_with_start_time(warehouse)).withColumn(
        "is_training", F.col("start_time").cast("date") < prediction_start_date
    )
    point_stats = warehouse["match_player_stats"].select(
        "match_id", "player_id", *map(plausible, POINT_MEASURES)
    )
    player_results = explode_player_results(
        results, *_MATCH_COLUMNS, "is_training"
    ).join(point_stats, ["match_id", "player_id"], "left")
    player_results = materialize(
        player_results.withColumn("win", F.col("won").cast("double")), "match-sides"
    )

    means = compute_global_means(player_results.filter("is_training"), *SIGNALS)
    feature_diffs = (
        F.expr(f"sum(if(player_id = player_a, usual_{name}, -usual_{name}))")
        for name in SIGNALS
    )
    return (
        with_player_history(player_results, means, PRIOR_MATCHES)
        .groupBy(*_MATCH_COLUMNS, "is_training")
        .agg(array_to_vector(F.array(*feature_diffs)).alias("features"))
    )


def train(features: DataFrame, model_path: str) -> None:
    """Fit and save a logistic regression. It has no intercept, so swapping the players swaps their probabilities."""
    examples = features.filter("is_training").select(
        "features", F.col("a_won").cast("double").alias("label")
    )
    # One all-zero synthetic row per class adds no gradient, but allows fitting when the training set is empty.
    synthetic_rows = features.sparkSession.range(0, 2, numPartitions=1).select(
        array_to_vector(F.lit([0.0] * len(SIGNALS))), F.col("id").cast("double")
    )
    LogisticRegression(fitIntercept=False, regParam=REGULARIZATION).fit(
        examples.unionAll(synthetic_rows)
    ).save(model_path)


def predict(features: DataFrame, model_path: str) -> DataFrame:
    """Score the holdout matches with a saved model; ``p_a`` is the probability that ``player_a`` wins."""
    predictions = LogisticRegressionModel.load(model_path).transform(
        features.filter("NOT is_training")
    )
    win_probability = vector_to_array(F.col("probability"))[1]
    clipped_probability = F.least(
        F.greatest(win_probability, F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    return predictions.select(*_MATCH_COLUMNS, clipped_probability.alias("p_a"))


def match_winner_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored matches before June 2025, and predict the later ones with the saved model.

    Each row has both the actual result and the predicted probability, so the model can be evaluated on unseen matches.
    """
    warehouse = read_warehouse(
        spark, data_dir, "matches", "match_players", "match_player_stats"
    )
    features = build_match_features(warehouse, PREDICTION_START_DATE)
    model_path = new_run_path(spark, "winner-model")
    train(features, model_path)
    return predict(features, model_path)
