"""Evaluate models on held-out data and check for data leakage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchflow.plans.models.aces import HOLDOUT_START_DATE, impute_aces, predict_aces
from matchflow.plans.models.styles import (
    STYLE_MEASURES,
    player_style_clusters,
    cluster_player_styles,
)
from matchflow.plans.models.winner import (
    PREDICTION_START_DATE,
    build_match_features,
    match_winner_model,
    predict,
    train,
)
from matchflow.schemas import MEASURES, WAREHOUSE_SCHEMAS
from matchflow.sources.tables import read_warehouse
from tests.support import (
    NOON,
    assert_same_rows,
    decided_matches,
    make_df,
    read_python_rows,
    write_data_dir,
)


def get_match_ids_since(data_dir: str, start_date) -> list[str]:
    start_times = read_python_rows(data_dir, "stored_matches", "match_id", "start_time")
    return [
        match_id
        for match_id, start_time in start_times
        if start_time and start_time.date() >= start_date
    ]


@pytest.mark.parametrize(
    ("data", "least_area"), [("sample", 0.6), ("large_sample", 0.65)]
)
def test_winner_model_outperforms_random_baseline(spark, request, data, least_area):
    data_dir = request.getfixturevalue(data)
    rows = match_winner_model(spark, data_dir).collect()
    holdout_ids = set(get_match_ids_since(data_dir, PREDICTION_START_DATE))
    assert sorted(row[:4] for row in rows) == sorted(
        (match_id, min(winner, loser), max(winner, loser), winner < loser)
        for match_id, (winner, loser, _) in decided_matches(data_dir).items()
        if match_id in holdout_ids
    )
    win_probs = np.array([row.p_a for row in rows])
    a_won = np.array([row.a_won for row in rows])
    assert (
        np.sign(np.subtract.outer(win_probs[a_won], win_probs[~a_won])).mean() + 1
    ) / 2 >= least_area
    assert -np.log(np.where(a_won, win_probs, 1 - win_probs)).mean() < 0.69
    assert 0 < win_probs.min() and win_probs.max() < 1


def test_held_out_results_and_statistics_do_not_leak_into_predictions(
    spark, sample, tmp_path
):
    def train_and_predict(warehouse, model_name):
        features = build_match_features(warehouse, PREDICTION_START_DATE)
        train(features, str(tmp_path / model_name))
        return predict(features, str(tmp_path / model_name)).select("match_id", "p_a")

    stored = read_warehouse(spark, sample)
    is_held_out = F.col("match_id").isin(
        get_match_ids_since(sample, PREDICTION_START_DATE)
    )
    winner_flags = (
        stored["match_players"]
        .groupBy("match_id", "player_id")
        .agg(F.bool_or("is_winner").alias("is_winner"))
    )
    altered = stored | {
        "match_players": winner_flags.withColumn(
            "is_winner", F.col("is_winner") != is_held_out
        ),
        "match_player_stats": stored["match_player_stats"].filter(~is_held_out),
    }
    assert_same_rows(
        train_and_predict(altered, "altered"),
        train_and_predict(stored, "stored").collect(),
    )


@pytest.mark.parametrize("data", ["sample", "large_sample"])
def test_ace_imputation_outperforms_mean_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    holdout_ids = set(get_match_ids_since(data_dir, HOLDOUT_START_DATE))
    stored_rows = read_python_rows(
        data_dir, "stored_match_stats", "match_id", "player_id", "ace"
    )
    training_rows = {
        row for row in stored_rows if row[2] in range(101) and row[0] not in holdout_ids
    }

    rows = impute_aces(spark, data_dir).collect()
    assert sorted((row.match_id, row.player_id, row.ace) for row in rows) == sorted(
        set(stored_rows) - training_rows
    )
    assert all(
        row.held_out == (row.ace in range(101)) and 0 <= row.predicted_ace < np.inf
        for row in rows
    )
    actual, predicted = np.array(
        [(row.ace, row.predicted_ace) for row in rows if row.held_out]
    ).T
    training_mean = np.mean([ace for _, _, ace in training_rows])
    assert np.mean((predicted - actual) ** 2) <= 0.8 * np.mean(
        (training_mean - actual) ** 2
    )


def test_held_out_aces_do_not_leak_into_predictions(spark, sample):
    stored = read_warehouse(spark, sample)
    is_held_out = F.col("match_id").isin(
        get_match_ids_since(sample, HOLDOUT_START_DATE)
    ) & F.col("ace").between(0, 100)
    altered_stats = stored["match_player_stats"].withColumn(
        "ace", F.when(is_held_out, 77).otherwise(F.col("ace"))
    )
    predictions = predict_aces(
        stored | {"match_player_stats": altered_stats}, HOLDOUT_START_DATE
    )
    assert_same_rows(
        predictions.drop("ace"),
        predict_aces(stored, HOLDOUT_START_DATE).drop("ace").collect(),
    )


def test_models_return_default_predictions_without_training_data(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        stored_matches=[("1", "50", None, None, None, NOON)],
        stored_match_players=[("1", "a", True), ("1", "b", False)],
        stored_match_stats=[("1", "a", 4), ("unknown match", "b")],
    )
    assert_same_rows(match_winner_model(spark, data_dir), [("1", "a", "b", True, 0.5)])
    assert_same_rows(
        impute_aces(spark, data_dir),
        [("1", "a", True, 4, 0.0), ("unknown match", "b", False, None, 0.0)],
    )


@pytest.mark.parametrize("data", ["sample", "large_sample"])
def test_styles_have_low_within_cluster_variance(spark, request, data):
    rows = player_style_clusters(spark, request.getfixturevalue(data)).collect()
    means = np.array([[row[name] for name in STYLE_MEASURES] for row in rows])
    points = (means - means.mean(0)) / means.std(0)
    labels = np.array([row.style for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    assert ((points - centroids[labels]) ** 2).sum() <= 0.55 * (points**2).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95


def test_style_clustering_requires_three_valid_matches(spark):
    def make_stat_rows(player: str, *aces: int | None) -> list[dict]:
        return [
            dict.fromkeys(MEASURES, 50) | {"player_id": player, "ace": ace}
            for ace in aces
        ]

    rows = [
        *make_stat_rows("regular", 0, 2, 100, 999),
        *make_stat_rows("twin", 0, 2, 100),
        *make_stat_rows("rare", 1, 2, -1, None),
    ]
    clusters = cluster_player_styles(
        make_df(spark, WAREHOUSE_SCHEMAS["match_player_stats"], rows)
    )
    assert_same_rows(
        clusters,
        [
            (player, 3, 34.0, 50.0, 50.0, 50.0, 50.0, 0)
            for player in ("regular", "twin")
        ],
    )
