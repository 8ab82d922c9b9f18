"""Imputation of missing ace counts from a player's other statistics, height and history."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators.joins import flag_keys, lookup
from matchflow.plans.models.features import (
    compute_global_means,
    plausible,
    with_player_history,
)
from matchflow.schemas import Tables
from matchflow.session import materialize
from matchflow.sources.tables import read_warehouse

HOLDOUT_START_DATE = dt.date(2025, 6, 1)
SERVE_MEASURES = (
    "df",
    "svpt",
    "first_serve_percentage",
    "first_serve_points_won",
    "break_points_saved",
    "service_games_won",
    "return_points_won",
)
PLAUSIBLE_HEIGHTS = (140, 230)
PRIOR_MATCHES = 1
REGULARIZATION = 0.01


def predict_aces(warehouse: Tables, holdout_start_date: dt.date) -> DataFrame:
    """Predict aces where the stored count is missing or out of range.

    Known counts on or after ``holdout_start_date`` are excluded from training, flagged as ``held_out``
    and predicted too, so every run can be evaluated on a holdout set.
    """
    inputs = materialize(
        _prepare_model_inputs(warehouse, holdout_start_date), "ace-inputs"
    )
    raw_features = [*SERVE_MEASURES, "height"]
    means = compute_global_means(inputs.filter("is_training"), "ace", *raw_features)
    # Features are mean-centered, so filling nulls with 0 is mean imputation.
    centered = (
        F.coalesce(F.col(name) - means[name], F.lit(0.0)) for name in raw_features
    )
    examples = with_player_history(
        inputs, {"ace": means["ace"]}, PRIOR_MATCHES
    ).withColumn("features", array_to_vector(F.array("usual_ace", *centered)))
    # One synthetic row at the mean barely affects the fit, but allows fitting when the training set is empty.
    synthetic_row = inputs.sparkSession.range(0, 1, numPartitions=1).select(
        array_to_vector(F.lit([0.0] * (len(raw_features) + 1))), F.lit(means["ace"])
    )
    regression = LinearRegression(
        labelCol="ace", solver="normal", regParam=REGULARIZATION
    )
    model = regression.fit(
        examples.filter("is_training").select("features", "ace").unionAll(synthetic_row)
    )
    return model.transform(examples.filter("NOT is_training")).select(
        "match_id",
        "player_id",
        "held_out",
        "ace",
        F.greatest("prediction", F.lit(0.0)).alias("predicted_ace"),
    )


def _prepare_model_inputs(warehouse: Tables, holdout_start_date: dt.date) -> DataFrame:
    holdout_matches = warehouse["matches"].filter(
        F.col("start_time").cast("date") >= holdout_start_date
    )
    heights = (
        warehouse["players"]
        .select("player_id", "height")
        .filter(F.col("height").between(*PLAUSIBLE_HEIGHTS))
    )
    statistics = flag_keys(
        warehouse["match_player_stats"], holdout_matches, "match_id", "is_late"
    )
    has_label = plausible("ace").isNotNull()
    return lookup(statistics, heights, ["player_id"]).select(
        "match_id",
        "player_id",
        "ace",
        "height",
        (has_label & F.col("is_late")).alias("held_out"),
        (has_label & ~F.col("is_late")).alias("is_training"),
        *map(plausible, SERVE_MEASURES),
    )


def impute_aces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ace counts, and predict the known counts from June 2025 onward for evaluation.

    Missing counts cause ace totals to be understated. The warehouse itself is not modified.
    """
    return predict_aces(
        read_warehouse(spark, data_dir, "players", "matches", "match_player_stats"),
        HOLDOUT_START_DATE,
    )
