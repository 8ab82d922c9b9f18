"""Mixing sources to target weights, with built-in functions only.

Each source gets a budget of tokens, which are words here. As many whole epochs as fit are taken.
For the rest, the source's documents are put in the order of a hashed key, their sizes are summed
along that order, and the source is cut where the sum reaches the budget. The outcome is one row
per source, so applying it moves no text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.corpus import (
    SPACE,
    WORD,
    pack_documents,
    materialize_lookup_table,
    sanitized_text,
)
from matchflow.llm.prefix_sums import with_exclusive_prefix_sums
from matchflow.session import materialize


@dataclass(frozen=True)
class Recipe:
    """What to mix.

    ``weights`` maps sources to weights, any other source weighing nothing, or is a pattern that is
    repeated along the sources in code point order, null last. The sources share ``scale`` times the
    corpus size. None gets more than ``max_epochs`` times its own size; the excess is shared again by
    weight, and is lost only when all sources are full.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.scale, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative."
            )


def plan_mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, source``.

    ``taken`` counts the words that the mix takes from it, repeats included. A source's add up to its
    target, rounded, as the one document at the cut is taken in part. Repeated rows share a key: if the
    cut falls on them, each gives the same part, rounded. Null is a source like any other.
    """
    sizes = _compute_document_sizes(docs, recipe)
    return _with_cutoffs(sizes, _compute_cutoffs(sizes, recipe)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (_full_copy_count() * F.col("size") + _words_at_cutoff(F.col("size"))).alias(
            "taken"
        ),
        "source",
    )


def mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """The mixed corpus that ``plan_mix`` describes: the columns of ``docs``, and a row for every repeat.

    The last repeat of the document at a source's cut ends after its last word within the budget.
    Documents without words add nothing to a budget and are left out.
    """
    cuts = _compute_cutoffs(_compute_document_sizes(docs, recipe), recipe)
    rows = _with_cutoffs(
        pack_documents(
            docs.filter(F.col("text").rlike(WORD)),
            "source",
            _key(recipe),
            sanitized_text(),
        ),
        cuts,
    )
    rows = rows.withColumns(
        {"whole": _full_copy_count(), "words": _words_at_cutoff(_word_count())}
    )
    repeats = F.col("whole") + (F.col("words") > 0).cast("long")
    rows = rows.withColumn(
        "repeat", F.explode(F.when(repeats > 0, F.sequence(F.lit(1), repeats)))
    )
    opening = F.regexp_substr(
        "text", F.format_string(f"^(?:{SPACE}*+{WORD}+){{%d}}+", "words")
    )
    text = F.when(F.col("repeat") > F.col("whole"), opening).otherwise(
        F.col("document.text")
    )
    return rows.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")


def compute_source_targets(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """From ``source, source_size`` to the same with its ``target``, for any number of sources.

    A target is ``min(room, level * weight)``. Sources fill up in the order of room per weight.
    Assuming that those before some source are full gives a level, and the true one is the highest.
    """
    weighted = _with_weights(sources, recipe).withColumn(
        "room", F.col("source_size") * float(recipe.max_epochs)
    )
    weighted = materialize(weighted, "source-weights")
    size, weight = weighted.agg(
        F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum("weight"))
    ).first()
    filling = with_exclusive_prefix_sums(
        weighted.filter("weight > 0"),
        [F.col("room") / F.col("weight"), "source"],
        {"full_room": F.col("room"), "full_weight": F.col("weight")},
    )
    levels = (recipe.scale * size - F.col("full_room")) / F.greatest(
        weight - F.col("full_weight"), F.col("weight")
    )
    level = filling.agg(F.max(levels)).first()[0] or 0.0
    return weighted.select(
        "source",
        "source_size",
        F.least("room", level * F.col("weight")).alias("target"),
    )


def _with_weights(sources: DataFrame, recipe: Recipe) -> DataFrame:
    if isinstance(recipe.weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in recipe.weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = with_exclusive_prefix_sums(
        sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)}
    )
    pattern = F.lit([float(weight) for weight in recipe.weights])
    return ranked.withColumn(
        "weight", pattern[F.col("rank") % len(recipe.weights)]
    ).drop("rank")


def _key(recipe: Recipe) -> Column:
    return F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("key")


def _word_count() -> Column:
    return F.regexp_count(sanitized_text(), F.lit(WORD)).cast("long").alias("size")


def _compute_document_sizes(docs: DataFrame, recipe: Recipe) -> DataFrame:
    return materialize(
        docs.select("doc_id", "source", _key(recipe), _word_count()), "document-sizes"
    )


def _compute_cutoffs(sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Per source: its whole ``epochs``, the ``cut_key`` at which the last one ends, and the share taken there."""
    targets = compute_source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), recipe
    )
    budget = F.least(
        F.round("target").cast("long"),
        F.floor(F.col("source_size") * recipe.max_epochs),
    )
    budgets = targets.withColumn("budget", budget).selectExpr(
        "source AS cut_source",
        "source_size",
        "target",
        "budget div greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )
    budgets = materialize_lookup_table(budgets, "source-budgets")
    keys = sizes.groupBy("source", "key").agg(F.sum("size").alias("size"))
    summed = _with_cutoffs(
        with_exclusive_prefix_sums(
            keys, ["key"], {"before": F.col("size")}, within=["source"]
        ),
        budgets,
    )
    at_cut = F.expr("before <= rest AND rest < before + size")
    cuts = summed.groupBy(*budgets.columns).agg(
        F.max(F.when(at_cut, F.col("key"))).alias("cut_key"),
        F.max(F.when(at_cut, F.expr("(rest - before) / size"))).alias("cut_share"),
    )
    return materialize_lookup_table(cuts, "source-cuts")


def _with_cutoffs(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    return rows.join(cuts, F.expr("source <=> cut_source"))


def _full_copy_count() -> Column:
    return F.expr("epochs + if(key < cut_key, 1, 0)")


def _words_at_cutoff(size: Column) -> Column:
    return F.when(
        F.expr("key = cut_key"), F.round(F.col("cut_share") * size).cast("long")
    ).otherwise(0)
