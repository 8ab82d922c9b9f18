"""Probabilistic record linkage, trained on existing links, to disambiguate registry entries with the same name.

The model follows Fellegi and Sunter, "A Theory for Record Linkage" (1969). Each candidate's prior
is multiplied by an agreement or disagreement likelihood ratio for every attribute that is non-null
on both sides. Priors and m-probabilities (agreement among true matches) are estimated from existing
links, and u-probabilities (chance agreement) from the registry. Attributes filled in by enrichment
agree by construction, so the predicted probabilities are biased upward.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import mul
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.functions.rows import named_struct
from matchflow.operators.dedup import last_per_key, reverse
from matchflow.operators.joins import (
    lookup,
    hint_shuffle_join,
    null_safe_semi_join,
    without_keys_in,
)
from matchflow.plans.registry.fuzzy import get_unlinked_names, explode_name_variants
from matchflow.plans.registry.records import read_registry
from matchflow.schemas import PLAYER_ATTRIBUTES
from matchflow.session import run_concurrently
from matchflow.sources.tables import read_table

ERA_YEARS = 5

_ANY, _UNKNOWN = "any", "unknown"


class LikelihoodRatios(NamedTuple):
    """Multipliers applied to a candidate's odds when an attribute agrees or differs."""

    agrees: float
    differs: float


def with_prior(registry: DataFrame, players: DataFrame) -> DataFrame:
    """Add ``prior``, the link rate of similar entries. It alone ranks candidates for players without attributes.

    The registry spans decades, so entries from some birth eras are rarely linked. An entry that is
    already linked is also unlikely to be linked to another player.
    """
    link_counts = players.groupBy("registry_id").agg(F.count("*").alias("holders"))
    era = F.expr(f"coalesce(year(birth_date) DIV {ERA_YEARS}, -1)")
    entries = registry.join(link_counts, "registry_id", "left").withColumn("era", era)
    link_rates = entries.groupBy("era").agg(
        F.expr("(count(holders) + 1) / (count(*) + 2) AS first_link"),
        F.expr("(count_if(holders > 1) + 1) / (count(holders) + 2) AS further_link"),
    )
    prior = F.expr(
        "if(holders IS NULL, first_link, least(first_link, further_link)) AS prior"
    )
    # Years have four digits, so there are at most 2,001 eras to broadcast.
    return entries.join(F.broadcast(link_rates), "era").select(*registry.columns, prior)


def estimate_likelihood_ratios(
    players: DataFrame, registry: DataFrame
) -> dict[str, LikelihoodRatios]:
    """Estimate the likelihood ratios for each attribute, with add-one smoothing."""
    entries = registry.select(
        "registry_id", F.struct(*PLAYER_ATTRIBUTES).alias("entry")
    )
    linked_agreement = lookup(players, entries, ["registry_id"], "inner").selectExpr(
        *(
            f"(count_if({a} = entry.{a}) + 1) / (count({a} = entry.{a}) + 2) AS {a}"
            for a in PLAYER_ATTRIBUTES
        )
    )
    string_attributes = registry.select(
        *(F.col(name).cast("string") for name in PLAYER_ATTRIBUTES)
    )
    chance_agreement = (
        string_attributes.unpivot([], list(PLAYER_ATTRIBUTES), "attribute", "value")
        .dropna()
        .groupBy("attribute", "value")
        .agg(F.count("*").cast("double").alias("n"))
        .groupBy("attribute")
        .agg(F.expr("(sum(n * (n - 1)) + 1) / (sum(n) * (sum(n) - 1) + 2)"))
    )
    m_probs, u_probs = run_concurrently(
        players.sparkSession, [linked_agreement.first, chance_agreement.collect]
    )

    def compute_ratios(name: str) -> LikelihoodRatios:
        u_prob = dict(u_probs).get(name, 0.5)
        m_prob = max(m_probs[name], u_prob)
        return LikelihoodRatios(m_prob / u_prob, (1 - m_prob) / (1 - u_prob))

    return {name: compute_ratios(name) for name in PLAYER_ATTRIBUTES}


def estimate_no_match_prior(players: DataFrame, registry: DataFrame) -> float:
    """Estimate the per-candidate prior that a player is missing from the registry.

    The estimate is based on the number of players with no name match. Missing players have roughly the same
    name distribution as registry entries, so the odds scale with the number of candidates.
    """
    unlinked = get_unlinked_names(players).select(F.col("folded").alias("form"))
    unmatched = without_keys_in(
        unlinked, explode_name_variants(registry).select("form").distinct(), ["form"]
    )
    linked = players.filter("registry_id IS NOT NULL")
    counts = run_concurrently(
        players.sparkSession,
        [df.count for df in (unmatched, unlinked, linked, registry)],
    )
    unmatched_count, unlinked_count, linked_count, entry_count = counts
    return (
        (unmatched_count + 1)
        / (unlinked_count - unmatched_count + 1)
        * (linked_count + 1)
        / (entry_count + 2)
    )


def find_best_candidates(
    players: DataFrame,
    registry: DataFrame,
    ratios: Mapping[str, LikelihoodRatios],
    no_match_prior: float = 0.0,
) -> DataFrame:
    """Return each unlinked player's most likely same-name entry, its ``probability`` and the candidate count.

    The probability is normalized over all candidates plus the no-match case, which contributes
    ``no_match_prior`` per candidate. ``registry`` must have a ``prior`` column.

    To avoid pairwise comparisons, the registry is pre-aggregated by profile, where each attribute is
    a specific value, "unknown" or "any", and each player is joined to the few profiles that apply.
    The best candidate is the top entry of one of those profiles. Their summed priors, weighted by
    each profile's gain over "any", equal the exact total odds of all candidates.
    """
    unlinked = get_unlinked_names(players).withColumnRenamed("folded", "form")
    candidates = null_safe_semi_join(
        explode_name_variants(registry), unlinked.select("form").distinct(), ["form"]
    )
    probes = unlinked
    for name in PLAYER_ATTRIBUTES:
        candidates = candidates.withColumn(
            name, F.explode(F.array(F.lit(_ANY), _encode_attribute(name)))
        )
        probes = probes.withColumn(
            name, F.explode(_comparison_levels(name, ratios[name]))
        )

    profile_cols = ["form", *PLAYER_ATTRIBUTES]
    best_per_profile = last_per_key(
        candidates.select(*profile_cols, "registry_id", "prior"),
        profile_cols,
        ["prior", reverse("registry_id")],
        F.count("*").alias("members"),
        F.sum("prior").alias("all_priors"),
    )
    probes = probes.select(
        "player_id",
        "form",
        *(F.col(name)["token"].alias(name) for name in PLAYER_ATTRIBUTES),
        *(
            reduce(mul, (F.col(name)[field] for name in PLAYER_ATTRIBUTES)).alias(field)
            for field in ("odds", "gain")
        ),
    )
    best = last_per_key(
        lookup(hint_shuffle_join(probes), best_per_profile, profile_cols, "inner").drop(
            *profile_cols
        ),
        ["player_id"],
        [F.expr("odds * prior"), reverse("registry_id")],
        F.max("members").alias("candidates"),
        F.expr("sum(gain * all_priors) AS all_odds"),
    )
    probability = F.expr("odds * prior") / (
        F.col("all_odds") + no_match_prior * F.col("candidates")
    )
    return best.select(
        "player_id",
        "registry_id",
        "candidates",
        F.least(probability, F.lit(1.0)).alias("probability"),
    )


def predict_links(players: DataFrame, registry: DataFrame) -> DataFrame:
    """Run ``find_best_candidates`` with model parameters estimated from the existing links."""
    ratios = estimate_likelihood_ratios(players, registry)
    no_match_prior = estimate_no_match_prior(players, registry)
    return find_best_candidates(
        players, with_prior(registry, players), ratios, no_match_prior
    )


def _encode_attribute(name: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit(_UNKNOWN))


def _comparison_levels(name: str, ratios: LikelihoodRatios) -> Column:
    """Build the array of comparison levels for one player attribute, each with its token, odds and gain."""

    def build_level(token: Column, odds: float, gain: float) -> Column:
        return named_struct(token=token, odds=F.lit(odds), gain=F.lit(gain))

    non_null_levels = F.array(
        build_level(F.lit(_ANY), ratios.differs, ratios.differs),
        build_level(F.lit(_UNKNOWN), 1.0, 1.0 - ratios.differs),
        build_level(
            _encode_attribute(name), ratios.agrees, ratios.agrees - ratios.differs
        ),
    )
    return F.when(
        F.col(name).isNull(), F.array(build_level(F.lit(_ANY), 1.0, 1.0))
    ).otherwise(non_null_levels)


def learned_registry_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored links and predict a link for every unlinked stored player with a name match.

    Nothing is written. ``probability`` ranks the predictions, and is low even for a single candidate if its
    attributes disagree.
    """
    return predict_links(
        read_table(spark, data_dir, "stored_players"), read_registry(spark, data_dir)
    )
