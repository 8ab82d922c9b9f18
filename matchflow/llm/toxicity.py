"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a logistic regression model that also takes the probabilities of the preceding
categories as input. Training uses out-of-fold predictions for these, so later models learn how
reliable they are on unseen text. The features are hashed words and word prefixes, which generalize
across the inflections of a stem in any language with word separators.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.arrays import (
    Batches,
    hash_longs,
    replace_text_column,
    letter_code_points,
    lists,
    run_bounds,
    slice_text_batches,
)
from matchflow.llm.corpus import labelled_sample, sanitized_text
from matchflow.llm.logistic import INTERCEPT, SparseRows, fit_logistic, sigmoid
from matchflow.session import scratch_table

MAX_TRAINING_ROWS = 40_000
MAX_FEATURES = 2048
FOLDS = 4
STEM_LENGTHS = range(3, 9)
# A feature is selected if its lift in a category's odds exceeds MIN_LIFT by MIN_EVIDENCE standard deviations.
# Without MIN_LIFT, a large sample would select every word of the language in which a category is most common.
MIN_LIFT = 3.0
MIN_EVIDENCE = 2.0
PENALTY = 0.5

# Common abusive English terms by category. Only used to categorize texts that are already labelled toxic.
LEXICONS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab"),
}


@dataclass(frozen=True)
class ToxicityChain:
    """A trained classifier chain: the selected feature hashes and each category's coefficients, in chain order."""

    features: np.ndarray
    coefficients: Mapping[str, np.ndarray | None]

    def probabilities(self, texts: pa.Array) -> dict[str, np.ndarray]:
        design = _build_design_matrix(
            _count_features(texts, self.features), len(self.features)
        )
        predictions = {}
        for category, coefficients in self.coefficients.items():
            predictions[category] = _predict(design, coefficients)
            design = design.beside(predictions[category][:, None])
        return predictions


def select_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return ``text`` and the binary category labels for at most ``max_training_rows`` labelled document ids."""
    sample = labelled_sample(labels, list(categories), max_training_rows)
    return docs.select("doc_id", sanitized_text()).join(sample, "doc_id").drop("doc_id")


def split_into_categories(
    examples: DataFrame, lexicons: Mapping[str, Sequence[str]] = LEXICONS
) -> DataFrame:
    """Derive one category label per lexicon from ``toxic``, set to 1 where a toxic text contains a lexicon term."""

    def category_label(terms: Sequence[str]) -> Column:
        words = F.split(F.lower("text"), r"\P{L}+")
        return (
            (F.col("toxic") > 0) & F.arrays_overlap(words, F.lit(list(terms)))
        ).cast("int")

    return examples.select(
        "text",
        *(
            category_label(terms).alias(category)
            for category, terms in lexicons.items()
        ),
        "toxic",
    )


def train_chain(
    examples: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityChain:
    """Train a classifier chain on ``text``, using the other columns as binary category labels in chain order.

    Spark counts all features by category. The top ``MAX_FEATURES`` features of at most ``max_training_rows``
    distinct examples are then collected to the driver for fitting. Examples are deduplicated, and those with
    the same text share a fold. A category with no positive examples always has probability zero.
    """
    categories = [name for name in examples.columns if name != "text"]
    labels = F.array(
        *((F.zeroifnull(examples[name]) > 0).cast("int") for name in categories)
    ).alias("marks")
    distinct_examples = (
        examples.select(sanitized_text(), labels)
        .withColumn("key", F.xxhash64("text"))
        .distinct()
    )
    with scratch_table(distinct_examples, "toxicity-examples") as texts:
        features = _select_candidate_features(texts, len(categories))

        def featurize_batches(batches: Batches) -> Batches:
            for batch in slice_text_batches(batches):
                yield replace_text_column(
                    batch, **_count_features(batch["text"], features)
                )

        schema = "marks array<int>, key long, n_words long, columns array<int>, counts array<int>"
        table = (
            texts.mapInArrow(featurize_batches, schema)
            .orderBy("key", "marks")
            .limit(max_training_rows)
            .toArrow()
        )

    design = _build_design_matrix(table, len(features))
    folds = table["key"].to_numpy() % FOLDS
    targets = np.asarray(pc.list_flatten(table["marks"])).reshape(-1, len(categories))
    coefficients = {}
    for category, target in zip(categories, targets.T):
        coefficients[category] = _fit(
            design, target, np.ones(len(target)), len(features)
        )
        if category != categories[-1]:
            out_of_fold = np.zeros(len(target))
            for fold in range(FOLDS):
                model = _fit(design, target, 1.0 * (folds != fold), len(features))
                out_of_fold[folds == fold] = _predict(design, model)[folds == fold]
            design = design.beside(out_of_fold[:, None])
    return ToxicityChain(features, coefficients)


def score_toxicity(
    docs: DataFrame, chain: ToxicityChain, threshold: float = 0.5
) -> DataFrame:
    """Score each document, returning ``doc_id``, each ``p_<category>``, their maximum ``score``, ``toxic`` and ``kept``.

    Texts are not truncated. A text with no letters has probability zero in every category.
    """

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            has_letters = np.asarray(pc.match_substring_regex(batch["text"], r"\pL"))
            predictions = {
                f"p_{name}": values * has_letters
                for name, values in chain.probabilities(batch["text"]).items()
            }
            yield replace_text_column(
                batch, **predictions, score=np.max(list(predictions.values()), axis=0)
            )

    schema = ", ".join(
        [
            "doc_id long",
            *(f"`p_{name}` double" for name in chain.coefficients),
            "score double",
        ]
    )
    scored = docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
        score_batches, schema
    )
    return scored.withColumns(
        {"toxic": F.col("score") >= threshold, "kept": F.col("score") < threshold}
    )


def _hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the 32-bit hash and row index of every word and word prefix, and the word count of each row."""
    letters, rows = letter_code_points(texts)
    starts, ends = (np.flatnonzero(np.diff(letters > 0)) + 1).reshape(-1, 2).T
    # A word's hash is the sum of the hashes of its (position, letter) pairs.
    positions = np.arange(len(letters)) - np.maximum.accumulate(
        np.where(letters == 0, np.arange(len(letters)), 0)
    )
    hash_sums = np.cumsum(hash_longs(positions << 21 | letters))
    hashes = [~(hash_sums[ends - 1] - hash_sums[starts - 1])]
    feature_rows = [rows[starts]]
    for length in STEM_LENGTHS:
        prefix_starts = starts[ends - starts >= length]
        hashes.append(
            hash_sums[prefix_starts + length - 1] - hash_sums[prefix_starts - 1]
        )
        feature_rows.append(rows[prefix_starts])
    return (
        np.concatenate(hashes) & 0xFFFFFFFF,
        np.concatenate(feature_rows),
        np.bincount(feature_rows[0], minlength=len(texts)),
    )


def _count_by_row(
    rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> dict[str, pa.ListArray]:
    """Return each row's distinct 32-bit ``columns`` and their ``counts``."""
    packed_keys = np.sort(rows << 32 | columns)
    bounds = run_bounds(packed_keys)
    lengths = np.bincount(packed_keys[bounds[:-1]] >> 32, minlength=n_rows)
    return {
        "columns": lists(packed_keys[bounds[:-1]].astype(np.int32), lengths),
        "counts": lists(np.diff(bounds).astype(np.int32), lengths),
    }


def _count_features(texts: pa.Array, features: np.ndarray) -> dict[str, pa.Array]:
    hashes, rows, n_words = _hashed_features(texts)
    columns = np.asarray(pc.index_in(hashes, pa.array(features)).fill_null(-1))
    return {"n_words": pa.array(n_words)} | _count_by_row(
        rows[columns >= 0], columns[columns >= 0], len(texts)
    )


def _build_design_matrix(
    feature_counts: Mapping[str, pa.Array] | pa.Table, n_features: int
) -> SparseRows:
    """Build a matrix of log-scaled counts, followed by the intercept and two length features.

    The length features account for long texts matching more features by chance.
    """
    columns, counts = (
        np.asarray(pc.list_flatten(feature_counts[name]))
        for name in ("columns", "counts")
    )
    n_words = np.asarray(feature_counts["n_words"])
    rows = np.repeat(
        np.arange(len(n_words)),
        np.asarray(pc.list_value_length(feature_counts["columns"])),
    )
    word_features = SparseRows(
        rows, columns, 1 + np.log(counts), (len(n_words), n_features)
    )
    dense_features = [
        np.full(len(n_words), INTERCEPT),
        np.log((n_words + 1) / 300),
        np.log1p(n_words / 1000),
    ]
    return word_features.beside(np.column_stack(dense_features))


def _lift_z_score(hits, doc_frequency, positives, n_rows):
    """Return the z-score of ``hits`` against the count expected at ``MIN_LIFT``. Accepts Spark columns or arrays."""
    odds = MIN_LIFT * (positives + 0.5) / (n_rows - positives + 0.5)
    rate = odds / (1 + odds)
    return (hits - doc_frequency * rate - 1) / (
        doc_frequency * rate * (1 - rate) + 0.25
    ) ** 0.5


def _select_candidate_features(texts: DataFrame, n_categories: int) -> np.ndarray:
    """Preselect features with a relaxed threshold. Each fit filters them again using only its own training rows."""

    def extract_distinct_features(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            hashes, rows, _ = _hashed_features(batch["text"])
            yield replace_text_column(
                batch, features=_count_by_row(rows, hashes, len(batch))["columns"]
            )

    aggregates = [
        F.count("*").alias("n"),
        *(F.sum(F.col("marks")[i]).alias(f"hits_{i}") for i in range(n_categories)),
    ]
    n_rows, *positives = (total or 0 for total in texts.agg(*aggregates).first())
    features = texts.select("text", "marks").mapInArrow(
        extract_distinct_features, "marks array<int>, features array<int>"
    )
    feature_counts = (
        features.select("marks", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(*aggregates)
    )
    z_scores = (
        _lift_z_score(F.col(f"hits_{i}"), F.col("n"), total, n_rows)
        for i, total in enumerate(positives)
    )
    scored = feature_counts.select(
        "feature", F.array_max(F.array(*z_scores)).alias("evidence")
    )
    candidates = scored.filter(F.col("evidence") >= MIN_EVIDENCE * 0.75).orderBy(
        F.desc("evidence"), "feature"
    )
    return (
        candidates.limit(MAX_FEATURES).toArrow()["feature"].to_numpy().astype(np.int64)
        & 0xFFFFFFFF
    )


def _fit(
    design: SparseRows, target: np.ndarray, weights: np.ndarray, n_features: int
) -> np.ndarray | None:
    """Select features and fit a logistic regression model, using only the rows with weight one."""
    if not weights @ target:
        return None
    presence = SparseRows(
        design.rows, design.columns, np.ones(len(design.rows)), design.shape
    )
    z_scores = _lift_z_score(
        (weights * target) @ presence,
        weights @ presence,
        weights @ target,
        weights.sum(),
    )
    feature_mask = z_scores >= MIN_EVIDENCE
    feature_mask[n_features:] = True
    return fit_logistic(design.only_columns(feature_mask), target, weights, PENALTY)


def _predict(design: SparseRows, coefficients: np.ndarray | None) -> np.ndarray:
    return (
        np.zeros(design.shape[0])
        if coefficients is None
        else sigmoid(design @ coefficients)
    )
