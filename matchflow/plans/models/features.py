"""Feature engineering from a player's match history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.operators.joins import lookup


def plausible(measure: str) -> Column:
    """Cast a count or percentage to double. Values outside 0-100, such as the sentinels -1 and 999, become null."""
    return F.expr(
        f"if({measure} BETWEEN 0 AND 100, double({measure}), NULL) AS {measure}"
    )


def compute_global_means(training_df: DataFrame, *columns: str) -> dict[str, float]:
    """Return the mean of each column, or 0 for a column with no non-null values."""
    return (
        training_df.selectExpr(
            *(f"coalesce(avg({name}), 0d) AS {name}" for name in columns)
        )
        .first()
        .asDict()
    )


def with_player_history(
    df: DataFrame, means: Mapping[str, float], prior_weight: float
) -> DataFrame:
    """Add ``usual_<column>`` for each column in ``means``: the player's smoothed average deviation from that mean.

    Only ``is_training`` rows contribute, and each row's own value is excluded (leave-one-out) to
    prevent target leakage. ``prior_weight`` pseudo-observations at the mean shrink players with
    a short history toward 0. Unseen players get 0.
    """
    centered = {
        name: f"if(is_training, {name} - double({mean!r}), NULL)"
        for name, mean in means.items()
    }
    player_totals = (
        df.filter("is_training")
        .groupBy("player_id")
        .agg(
            *(
                F.expr(f"struct(sum({v}) AS total, count({v}) AS n) AS usual_{name}")
                for name, v in centered.items()
            )
        )
    )
    history_features = {
        f"usual_{name}": F.expr(
            f"coalesce((usual_{name}.total - coalesce({value}, 0))"
            f" / (usual_{name}.n - nvl2({value}, 1, 0) + {prior_weight}), 0d)"
        )
        for name, value in centered.items()
    }
    return lookup(df, player_totals, ["player_id"]).withColumns(history_features)
