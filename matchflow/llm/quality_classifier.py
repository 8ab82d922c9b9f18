"""Document quality scoring with a text classifier and hierarchical empirical Bayes site priors.

A classifier is trained on surface text features of labelled high- and low-quality documents. Its
predictions for all documents are then aggregated by host and by path. Each host's quality rate is
shrunk toward the global rate, and each path's toward its host's, with the shrinkage strength estimated
from the between-site variance. The path's rate is the prior, updated by the text's likelihood ratio.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.arrays import (
    Batches,
    replace_text_column,
    lists_to_matrix,
    matrix_to_lists,
    factorize,
    split_words,
    slice_text_batches,
)
from matchflow.llm.corpus import (
    IDENTITY,
    identity_columns,
    labelled_sample,
    materialize_lookup_table,
    sanitized_text,
    exclude_documents,
)
from matchflow.llm.logistic import INTERCEPT, fit_logistic
from matchflow.operators.joins import lookup
from matchflow.session import materialize

MAX_TRAINING_ROWS = 50_000
KNOTS = (0.02, 0.1, 0.5, 0.9, 0.98)
# A site's prior strength is a pseudo-count of documents, clamped between 1 and this value.
MAX_PRIOR_STRENGTH = 1e6
MIN_SHARE = 1e-4

# Each pattern defines a feature: the fraction of a text's words that match it.
WORD_PATTERNS = {
    "has_letter": r"\pL",
    "has_digit": r"\pN",
    "has_symbol": r"[#*$%&|<>=^~\\{}\[\]]",
    "shouts": r"\p{Lu}{2}|[!?]{2}",
    "capitalised": r"^\p{Lu}",
    "ends_clause": r"[.,;:!?]$",
    "short": r"^.{1,3}$",
}
FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "distinct_pairs",
    "stutter",
    "lines_per_word",
    *WORD_PATTERNS,
)


def parse_url_site(url: str) -> tuple[Column, Column]:
    """Return the host without ``www.`` and the first directory of the path, or nulls for an invalid URL."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Return one row per document: ``doc_id, text_hash, text_score, host_quality, path_quality, score, kept``.

    ``labels`` has ``doc_id`` and a 0/1 ``quality``. The classifier is trained on at most
    ``max_training_rows`` of them, while the site statistics cover every document. For web pages, get
    ``host`` and ``path`` from ``parse_url_site``. By default, the source is the host and the language
    is the path. A null host or path is treated as its own group.

    Each document is excluded from its own prior. Documents without words score zero and are not kept.
    If the labels do not include both classes, no model is fitted and all other documents score 0.5.
    """
    keyed_df = docs.select(
        *identity_columns(),
        _key(host).alias("host"),
        _key(host, path).alias("path"),
        sanitized_text(),
    )
    features_df = keyed_df.mapInArrow(
        _featurize_batches,
        "doc_id long, text_hash long, host long, path long, features array<float>",
    )
    features_df = materialize(
        features_df.withColumn("has_words", F.col("features")[0] > 0),
        "quality-features",
    )
    model = _fit(features_df.filter("has_words"), labels, max_training_rows)

    def classify(batches: Batches) -> Batches:
        for batch in batches:
            log_odds = model.log_odds(lists_to_matrix(batch["features"], len(FEATURES)))
            yield batch.drop_columns("features").append_column(
                "log_odds", pa.array(log_odds)
            )

    scored_df = features_df.mapInArrow(
        classify, f"{features_df.drop('features').schema.toDDL()}, log_odds double"
    )
    scored_df = materialize(
        scored_df.withColumn("text_score", _sigmoid(F.col("log_odds"))),
        "quality-evidence",
    )

    log_likelihood_ratio = F.col("log_odds") - model.prior_log_odds
    prior = F.least(F.greatest("path_quality", F.lit(MIN_SHARE)), F.lit(1 - MIN_SHARE))
    score = F.when(
        F.col("has_words"), _sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior)))
    ).otherwise(0.0)
    return with_site_priors(scored_df).select(
        *IDENTITY,
        "text_score",
        "host_quality",
        "path_quality",
        score.alias("score"),
        (F.col("has_words") & (score >= threshold)).alias("kept"),
    )


def filter_quality_documents(
    docs: DataFrame, labels: DataFrame, **options
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` marks as ``kept``, preserving all columns."""
    return exclude_documents(
        docs, score_quality(docs, labels, **options).filter("NOT kept")
    )


def with_site_priors(scored_df: DataFrame) -> DataFrame:
    """Add the beta posterior means ``host_quality`` and ``path_quality``.

    Requires the columns ``host, path, has_words, text_score``. To avoid double counting, the host
    estimate excludes the row's path and the path estimate excludes the row itself.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("n", "good")]
    counts_df = scored_df.filter("has_words").selectExpr(
        "host", "path", "1 AS n", "text_score AS good"
    )
    path_stats = materialize(
        counts_df.groupBy("host", "path").agg(*sum_exprs), "quality-paths"
    )
    host_stats = path_stats.groupBy("host").agg(*sum_exprs)
    total_docs, total_good = path_stats.agg(*sum_exprs).first()
    global_rate = total_good / total_docs if total_docs else 0.5

    path_stats = lookup(
        path_stats, host_stats.toDF("host", "parent_n", "parent_good"), ["host"]
    )
    host_strength = _estimate_prior_strength(
        host_stats.withColumns(
            {"parent_n": F.lit(total_docs or 1), "parent_good": F.lit(total_good or 0)}
        )
    )
    path_strength = _estimate_prior_strength(path_stats)

    host_quality = (host_strength * global_rate + F.expr("parent_good - good")) / (
        host_strength + F.expr("parent_n - n")
    )
    site_stats = materialize_lookup_table(
        path_stats.select("path", "n", "good", host_quality.alias("host_quality")),
        "quality-sites",
    )
    joined_df = lookup(scored_df, site_stats, ["path"]).fillna(
        {"n": 0, "good": 0.0, "host_quality": global_rate}
    )
    row_weight = F.col("has_words").cast("int")
    other_docs = F.col("n") - row_weight
    other_good = F.col("good") - row_weight * F.col("text_score")
    path_quality = (path_strength * F.col("host_quality") + other_good) / (
        path_strength + other_docs
    )
    return joined_df.withColumn("path_quality", path_quality).drop("n", "good")


def _estimate_prior_strength(site_stats: DataFrame) -> float:
    """Estimate the beta prior's concentration by the method of moments.

    The result is high when sampling noise alone explains the variance between sites.
    """
    parent_rate = F.col("parent_good") / F.col("parent_n")
    sampling_variance = (
        parent_rate * (1 - parent_rate) * (1 - F.col("n") / F.col("parent_n"))
    )
    observed_variance = F.col("n") * (F.col("good") / F.col("n") - parent_rate) ** 2
    excess_variance, max_excess = site_stats.agg(
        F.sum(observed_variance - sampling_variance),
        F.sum(sampling_variance * (F.col("n") - 1)),
    ).first()
    if not max_excess or excess_variance <= 0:
        return MAX_PRIOR_STRENGTH
    return min(max(max_excess / excess_variance - 1, 1.0), MAX_PRIOR_STRENGTH)


def _key(*cols: Column | str) -> Column:
    """Build a null-safe hash key that distinguishes null from any value and from an omitted column."""
    return F.xxhash64(*cols, *map(F.isnull, cols))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _featurize_batches(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        yield replace_text_column(
            batch,
            features=matrix_to_lists(
                _extract_features(batch["text"]).astype(np.float32)
            ),
        )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of language-independent ``FEATURES`` per text, all but the first normalised by word count."""
    vocabulary, word_ids, row_ids = split_words(texts)
    word_counts = np.bincount(row_ids, minlength=len(texts))
    word_keys, doc_word_ids = factorize(row_ids << 32 | word_ids)
    same_doc = row_ids[1:] == row_ids[:-1]
    bigram_keys = np.asarray(
        pc.unique((doc_word_ids[:-1] << 32 | doc_word_ids[1:])[same_doc])
    )

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return np.bincount(row_ids, np.asarray(word_values)[word_ids], len(texts))

    totals = [
        sum_per_text(pc.utf8_length(vocabulary)),
        np.bincount(word_keys >> 32, minlength=len(texts)),
        np.bincount(word_keys[bigram_keys >> 32] >> 32, minlength=len(texts)) + 1,
        np.bincount(row_ids[1:], doc_word_ids[1:] == doc_word_ids[:-1], len(texts)),
        np.asarray(pc.count_substring(texts, "\n")),
        *(
            sum_per_text(pc.match_substring_regex(vocabulary, pattern))
            for pattern in WORD_PATTERNS.values()
        ),
    ]
    return np.column_stack(
        [
            np.log1p(word_counts),
            *(total / np.maximum(word_counts, 1) for total in totals),
        ]
    )


@dataclass(frozen=True)
class _HingeBasis:
    """Piecewise-linear basis of standardised features and hinge functions with knots at their quantiles."""

    centre: np.ndarray
    scale: np.ndarray
    knots: np.ndarray

    def design(self, features: np.ndarray) -> np.ndarray:
        hinges = (np.maximum(features - knot, 0) / self.scale for knot in self.knots)
        return np.column_stack(
            [
                np.full(len(features), INTERCEPT),
                (features - self.centre) / self.scale,
                *hinges,
            ]
        )


@dataclass(frozen=True)
class _TextModel:
    basis: _HingeBasis | None = None
    coefficients: np.ndarray | None = None
    prior_log_odds: float = 0.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return (
            self.basis.design(features) @ self.coefficients
            if self.basis
            else np.zeros(len(features))
        )


def _fit(features_df: DataFrame, labels: DataFrame, max_rows: int) -> _TextModel:
    training_df = features_df.join(
        labelled_sample(labels, ["quality"], max_rows), "doc_id"
    )
    table = (
        training_df.orderBy(*IDENTITY)
        .limit(max_rows)
        .select("features", "quality")
        .toArrow()
    )
    targets = (table["quality"].to_numpy() > 0).astype(float)
    if len(set(targets)) < 2:
        return _TextModel()
    features = lists_to_matrix(table["features"]).astype(float)
    basis = _HingeBasis(
        features.mean(axis=0),
        features.std(axis=0) + 0.01,
        np.quantile(features, KNOTS, axis=0),
    )
    return _TextModel(
        basis,
        fit_logistic(basis.design(features), targets),
        float(np.log(targets.sum() / (1 - targets).sum())),
    )
