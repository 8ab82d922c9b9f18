"""Unsupervised quality filters based on word counts, repetition and per-language perplexity bounds.

Perplexity far above the language's median indicates noise; far below it indicates formulaic text.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.arrays import as_bytes, factorize, split_words
from matchflow.llm.corpus import materialize_lookup_table
from matchflow.llm.kneser_ney import (
    KneserNeyModel,
    TextCounter,
    train_kneser_ney,
    with_surprisal,
)
from matchflow.session import materialize

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL = r"[#*$%&|<>]"
# Per-document counts of words, code points in words, markup symbols, non-blank lines that duplicate
# an earlier line, and words covered by an n-gram that occurs more than once in the text.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
MIN_SPREAD = 0.01
MIN_DOCUMENTS_FOR_BAND = 20


def apply_quality_rules(
    docs: DataFrame,
    model: KneserNeyModel | None = None,
    stddevs_below: float = 3.0,
    stddevs_above: float = 4.0,
    bands: Mapping[str | None, tuple[float, float]] | None = None,
    per_word: bool = True,
) -> DataFrame:
    """Return one row per document: ``doc_id``, the ``COUNTS``, ``base_failed, kept, lang, perplexity`` and its bounds.

    ``base_failed`` flags texts with fewer than ten words, including null and empty ones, and texts with
    over 20% of their words in repeated 5-grams. The rest are kept if their perplexity is within the
    bounds (inclusive). By default, the model is trained on ``docs``. Perplexity is per word, with the
    end of the text counted as a word. For scripts without spaces, set ``per_word=False`` to get it per byte.

    A language's bounds come from ``bands`` or are estimated from all its documents that pass the base
    rules, as ``stddevs_below`` and ``stddevs_above`` robust standard deviations from the median log
    perplexity. Estimated bounds are wider for texts shorter than the median, whose mean is noisier.
    No bounds are estimated for a language with too few documents. Null is treated as its own language.
    """
    model = model or train_kneser_ney(docs)
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    units = F.col("n_words") + 1 if per_word else F.col("n_predicted")
    derived_cols = {
        "base_failed": base_failed,
        "units": units,
        "log_perplexity": F.col("surprisal") / units,
    }
    scored_df = with_surprisal(
        docs.select("doc_id", "lang", "text"),
        model,
        TextCounter(COUNTS, _compute_text_counts),
    )
    metrics_df = materialize(scored_df.withColumns(derived_cols), "perplexities")
    lang_stats = materialize_lookup_table(
        _perplexity_quantiles(metrics_df.filter("NOT base_failed")), "perplexity-bands"
    )

    def build_bound(bound_index: int, z_score: float) -> Column:
        overrides = (
            F.when(F.col("lang").eqNullSafe(lang), float(band[bound_index]))
            for lang, band in (bands or {}).items()
        )
        adjusted_stddev = F.col("spread") * F.sqrt(
            F.greatest(F.lit(1), F.col("usual_length") / F.col("units"))
        )
        return F.coalesce(
            *overrides, F.exp(F.col("centre") + z_score * adjusted_stddev)
        )

    lower = build_bound(0, -stddevs_below)
    upper = build_bound(1, stddevs_above)
    perplexity = F.exp("log_perplexity")
    return metrics_df.join(lang_stats, F.expr("lang <=> usual_lang"), "left").select(
        "doc_id",
        *COUNTS,
        "base_failed",
        (
            ~F.col("base_failed")
            & F.coalesce(perplexity.between(lower, upper), F.lit(True))
        ).alias("kept"),
        "lang",
        perplexity.alias("perplexity"),
        lower.alias("min_perplexity"),
        upper.alias("max_perplexity"),
    )


def _perplexity_quantiles(metrics_df: DataFrame) -> DataFrame:
    """Compute each language's median log perplexity, its robust standard deviation and the median text length.

    Values are rounded first so that exact percentiles need little memory for a language of any size.
    """
    quartiles = F.percentile(F.round("log_perplexity", 3), [0.25, 0.5, 0.75])
    lang_stats = metrics_df.groupBy(F.col("lang").alias("usual_lang")).agg(
        F.count("*").alias("documents"),
        quartiles[1].alias("centre"),
        F.greatest((quartiles[2] - quartiles[0]) / NORMAL_IQR, F.lit(MIN_SPREAD)).alias(
            "spread"
        ),
        F.exp(F.median(F.round(F.log("units"), 2))).alias("usual_length"),
    )
    return lang_stats.filter(F.col("documents") >= MIN_DOCUMENTS_FOR_BAND)


def _compute_text_counts(texts: pa.Array) -> list[np.ndarray]:
    vocabulary, word_ids, row_ids = split_words(texts)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(row_ids, word_values, len(texts)).astype(np.int64)

    return [
        np.bincount(row_ids, minlength=len(texts)),
        sum_per_text(np.asarray(pc.utf8_length(vocabulary))[word_ids]),
        sum_per_text(
            np.asarray(pc.count_substring_regex(vocabulary, SYMBOL))[word_ids]
        ),
        np.fromiter(map(_count_duplicate_lines, as_bytes(texts)), np.int64),
        sum_per_text(_in_repeated_window(word_ids, row_ids)),
    ]


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _in_repeated_window(word_ids: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram of ``REPEAT_WINDOW`` words that repeats within its text.

    N-grams are extended one word at a time, pruning those that no longer repeat.
    """
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(row_ids[last_offset:] == row_ids[:-last_offset])
    ngram_ids = row_ids[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids = factorize(ngram_ids << 32 | word_ids[starts + offset])[1]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered
