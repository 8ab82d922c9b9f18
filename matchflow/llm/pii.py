"""Detect and mask personal data (PII) with weak supervision, using only built-in Spark functions.

Regexes extract candidate spans. Email addresses, IP addresses, card numbers and international phone
numbers are validated by rules. For all other kinds, regex, gazetteer and context labelers vote on each
span (``pii_labelers``). Spark aggregates vote counts over the corpus, expectation-maximization estimates
each labeler's reliability from those counts, and the resulting soft labels train one classifier per kind
that also uses span shape features (``label_model``). The classifier is applied as a column expression.

Spans are stored in an array column on the document's row, so no text is shuffled. Offsets are
zero-based code point positions, and end offsets are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.functions.rows import named_struct, bind_once
from matchflow.llm.corpus import pack_documents, sanitized_text
from matchflow.llm.label_model import (
    SpanClassifier,
    fit_label_model,
    fit_span_classifier,
)
from matchflow.llm.pii_labelers import (
    CONTEXT_CHARS,
    KINDS,
    LABELERS,
    VOTED_KINDS,
    PiiKind,
)
from matchflow.session import materialize

# Span features: each labeler's vote plus one, the length bucket, and whether a field label or quote precedes the span.
LENGTH_CLASSES = 4
FEATURE_LEVELS = [3] * len(LABELERS) + [LENGTH_CLASSES, 2]
CANDIDATES = (
    "array<struct<start: int, rank: int, end: int, kind: string, features: array<int>>>"
)
PAGE_CHARS = 512


def find_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans``, with fields ``kind, start, end, certain, probability``.

    Spans are ordered by start, then by kind. All rule-based spans are included, even if they overlap.
    A classifier-scored span is included if its probability is at least ``threshold`` and it is not
    contained in an earlier span. Null or empty texts have no spans.
    """
    candidates_df = materialize(
        _with_candidates(docs.select("doc_id", sanitized_text())).drop("text"),
        "span-candidates",
    )
    return candidates_df.select(
        "doc_id",
        _accepted_spans(_train_classifiers(candidates_df), threshold).alias("spans"),
    )


def mask_personal_data(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a tag such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged under the first span's tag. Null texts and texts without spans are unchanged.
    """
    candidates_df = materialize(
        _with_candidates(pack_documents(docs, sanitized_text())).drop("text"),
        "span-candidates",
    )
    spans_df = candidates_df.select(
        "document",
        _accepted_spans(_train_classifiers(candidates_df), threshold).alias("spans"),
    )
    text = F.col("document.text")
    masked_text = F.when(
        F.size("spans") > 0, _mask_spans(F.make_valid_utf8(text), F.col("spans"))
    ).otherwise(text)
    return spans_df.select(
        F.col("document").withField("text", masked_text).alias("document")
    ).select("document.*")


def _with_candidates(df: DataFrame) -> DataFrame:
    text = F.col("text")
    empty_array = F.array().cast(CANDIDATES)
    candidate_arrays = (
        F.when(
            kind.hint(text) if kind.hint else F.col("has_digit"),
            _find_candidates(text, kind, rank),
        ).otherwise(empty_array)
        for rank, kind in enumerate(KINDS)
    )
    df = df.withColumn("has_digit", text.rlike("[0-9]"))
    return df.withColumn("candidates", F.sort_array(F.concat(*candidate_arrays))).drop(
        "has_digit"
    )


def _find_candidates(text: Column, kind: PiiKind, rank: int) -> Column:
    """Extract candidate spans of one kind, deriving offsets from the lengths of the matches and the gaps between them."""

    def build_candidate(span: Column, gap: Column, end: Column) -> Column:
        left_context = F.right(gap, F.lit(CONTEXT_CHARS))
        features = (
            F.lit(None).cast("array<int>")
            if kind.rule
            else _span_features(kind, span, left_context)
        )
        candidate = named_struct(
            start=end - F.length(span),
            rank=F.lit(rank),
            end=end,
            kind=F.lit(kind.name),
            features=features,
        )
        return F.when(kind.rule(span), candidate) if kind.rule else candidate

    def locate_candidates(spans: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            spans, lambda span, i: F.length(gaps[i]) + F.length(span)
        )
        return bind_once(
            _prefix_scan(segment_lengths, lambda a, b: a + b),
            lambda ends: F.array_compact(
                F.transform(
                    spans, lambda span, i: build_candidate(span, gaps[i], ends[i])
                )
            ),
        )

    def candidates_or_empty(spans: Column) -> Column:
        candidates = bind_once(
            F.split(text, kind.pattern), lambda gaps: locate_candidates(spans, gaps)
        )
        return F.when(F.size(spans) > 0, candidates).otherwise(
            F.array().cast(CANDIDATES)
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0), candidates_or_empty
    )


def _span_features(kind: PiiKind, span: Column, left_context: Column) -> Column:
    length_bucket = F.least(
        F.floor(F.length(span) / 12), F.lit(LENGTH_CLASSES - 1)
    ).cast("int")
    follows_delimiter = left_context.rlike(r"""[:="']\s*$""").cast("int")
    return F.concat(
        F.transform(kind.votes(span, left_context), lambda vote: vote + 1),
        F.array(length_bucket, follows_delimiter),
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sums or maxima with a Hillis-Steele scan, avoiding quadratic cost in the span count."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            acc,
            lambda value, i: F.when(
                i >= stride, combine(acc[i - stride], value)
            ).otherwise(value),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return bind_once(values, scan)


def _train_classifiers(candidates_df: DataFrame) -> dict[str, SpanClassifier]:
    """Train one classifier per voted kind.

    Collects at most one row per kind and feature combination to the driver, regardless of corpus size.
    """
    voted_df = candidates_df.select(F.inline("candidates")).dropna(subset=["features"])
    feature_counts = {
        (kind, *features): count
        for kind, features, count in voted_df.groupBy("kind", "features")
        .count()
        .collect()
    }
    features = np.array(list(product(*map(range, FEATURE_LEVELS))))
    votes = features[:, : len(LABELERS)] - 1
    classifiers = {}
    for kind in VOTED_KINDS:
        counts = np.array(
            [feature_counts.get((kind.name, *row), 0) for row in features.tolist()]
        )
        soft_labels = fit_label_model(votes, counts).posterior(votes)
        # Smooth the weights so that rare feature combinations follow the label model.
        weights = 100 * counts / max(counts.sum(), 1) + 0.1
        classifiers[kind.name] = fit_span_classifier(
            features, FEATURE_LEVELS, soft_labels, weights
        )
    return classifiers


def _accepted_spans(
    classifiers: Mapping[str, SpanClassifier], threshold: float
) -> Column:
    def predict_probability(candidate: Column) -> Column:
        cases = []
        for kind, model in classifiers.items():
            terms = (
                F.lit(weights)[candidate["features"][i]]
                for i, weights in enumerate(model.weights)
            )
            cases.append(
                F.when(
                    candidate["kind"] == kind,
                    1 / (1 + F.exp(-sum(terms, F.lit(model.intercept)))),
                )
            )
        return F.coalesce(*cases, F.lit(1.0))

    def score_candidate(candidate: Column) -> Column:
        span_fields = {name: candidate[name] for name in ("kind", "start", "end")}
        return named_struct(
            **span_fields,
            certain=candidate["features"].isNull(),
            probability=predict_probability(candidate),
        )

    def drop_nested_spans(spans: Column) -> Column:
        return bind_once(
            _max_preceding_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
            ),
        )

    return bind_once(
        F.filter(
            F.transform("candidates", score_candidate),
            lambda span: span["probability"] >= threshold,
        ),
        drop_nested_spans,
    )


def _max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the maximum over all spans."""
    return _prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with tags. Indexing into UTF-8 takes linear time, so the text is first split into fixed-size pages."""

    def slice_text(pages: Column, start: Column, end: Column) -> Column:
        first_page = F.floor(start / PAGE_CHARS).cast("int")
        last_page = F.floor(end / PAGE_CHARS).cast("int")
        page_text = F.array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return F.substring(page_text, start % PAGE_CHARS + 1, end - start)

    def build_masked_text(pages: Column, max_ends: Column) -> Column:
        def mask_span(span: Column, i: Column) -> Column:
            tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(pages, max_ends[i], span["start"]), tag),
            )

        return F.concat_ws(
            "",
            F.transform(spans, mask_span),
            slice_text(pages, F.element_at(max_ends, -1), F.length(text)),
        )

    pages_expr = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PAGE_CHARS}}}+"), 0)
    return bind_once(
        pages_expr,
        lambda pages: bind_once(
            _max_preceding_ends(spans),
            lambda max_ends: build_masked_text(pages, max_ends),
        ),
    )
