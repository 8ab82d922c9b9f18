"""Clustering of players into playing styles by their serve and return statistics."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.plans.models.features import plausible
from matchflow.session import materialize, run_concurrently
from matchflow.sources.tables import read_table

NUM_CLUSTERS = 4
MIN_MATCHES = 3
# Maps each clustering feature to the measure that it averages.
STYLE_MEASURES = {
    "mean_ace": "ace",
    "mean_df": "df",
    "mean_svpt": "svpt",
    "mean_first_serve": "first_serve_percentage",
    "mean_return": "return_points_won",
}
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 50


def player_means(statistics: DataFrame) -> DataFrame:
    """Average the style measures per player, over the matches in which all of them are valid.

    Players with fewer than ``MIN_MATCHES`` such matches are dropped.
    """
    return (
        statistics.select("player_id", *map(plausible, STYLE_MEASURES.values()))
        .dropna()
        .groupBy("player_id")
        .agg(
            F.count("*").alias("matches"),
            *(F.avg(measure).alias(name) for name, measure in STYLE_MEASURES.items()),
        )
        .filter(F.col("matches") >= MIN_MATCHES)
    )


def cluster_player_styles(statistics: DataFrame) -> DataFrame:
    """Cluster players on their standardized means, running k-means once per seed and using the lowest-cost model."""
    players = materialize(player_means(statistics), "player-means")
    moments = players.selectExpr(
        *(f"(avg({name}), stddev_pop({name})) AS {name}" for name in STYLE_MEASURES)
    ).first()
    # Spark's k-means needs at least two distinct points.
    if not any(stddev for _, stddev in moments):
        return players.withColumn("style", F.lit(0))

    scaled = (
        (F.col(name) - moments[name][0]) / (moments[name][1] or 1.0)
        for name in STYLE_MEASURES
    )
    features = players.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = [
        KMeans(
            k=NUM_CLUSTERS,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=0.01,
            predictionCol="style",
        )
        for seed in SEEDS
    ]
    models = run_concurrently(
        players.sparkSession,
        [partial(estimator.fit, features) for estimator in estimators],
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored players into four playing styles.

    Cluster IDs are arbitrary. Use the players' means to interpret them, for example as big servers or returners.
    """
    return cluster_player_styles(read_table(spark, data_dir, "stored_match_stats"))
