"""Player and match counts in the feed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.text import empty_as_null
from matchflow.sources.tables import read_table

WINDOW_DAYS = 28
# 2^14 registers give a standard error of 0.8%.
SKETCH_BITS = 14


def trailing_activity(fixtures: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Estimate distinct player and match counts over the ``window_days`` days ending on each request date.

    A single scan builds HyperLogLog sketches per date; only the sketches are shuffled and merged.
    """
    sketch_cols = ("first_player_key", "second_player_key", "event_key")
    daily_sketches = fixtures.groupBy("request_date").agg(
        F.count("*").alias("source_rows"),
        *(
            F.hll_sketch_agg(empty_as_null(key), SKETCH_BITS).alias(key)
            for key in sketch_cols
        ),
    )
    first_player_sketch, second_player_sketch, match_sketch = (
        F.hll_union_agg(key) for key in sketch_cols
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add("request_date", "age").alias("request_date"))
        .agg(
            F.min("age").alias("least_age"),
            F.sum("source_rows").alias("source_rows"),
            F.hll_sketch_estimate(
                F.hll_union(first_player_sketch, second_player_sketch)
            ).alias("players"),
            F.hll_sketch_estimate(match_sketch).alias("matches"),
        )
        .filter("least_age = 0")
        .drop("least_age")
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing 28-day player and match counts for each request date in the snapshots.

    A drop indicates reduced feed coverage. Row counts are exact; distinct counts are approximate.
    """
    return trailing_activity(read_table(spark, data_dir, "fixtures"))
