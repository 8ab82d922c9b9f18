"""Tests for the quality classifier's held-out accuracy and site-level priors."""

from __future__ import annotations

from statistics import mean

import pytest

from matchflow.llm.corpus import read_documents, read_labels
from matchflow.llm.quality_classifier import (
    filter_quality_documents,
    score_quality,
    parse_url_site,
    with_site_priors,
)
from matchflow.schemas import BOOLEAN, DOUBLE, TEXT, schema
from tests.llm.support import LABELS, EDGE_CASE_ROWS, documents, generate_text
from tests.support import to_multiset, make_df, read_python_rows

SCORED_PAGES = schema(host=TEXT, path=TEXT, has_words=BOOLEAN, text_score=DOUBLE)


def make_site_rows(host: str, path: str, n_good: int, n_bad: int) -> list[tuple]:
    return [
        (host, f"{host}/{path}", True, score)
        for score in [1.0] * n_good + [0.0] * n_bad
    ]


def test_accuracy_on_held_out_labels(spark, large_sample):
    train_labels_df = read_labels(spark, large_sample).filter("doc_id % 2 = 0")
    kept_by_id = dict(
        score_quality(read_documents(spark, large_sample), train_labels_df)
        .select("doc_id", "kept")
        .collect()
    )
    held_out = [
        row
        for row in read_python_rows(large_sample, "labels", "doc_id", "quality")
        if row[0] % 2
    ]
    assert (
        mean(
            kept_by_id[doc_id]
            for doc_id, is_high_quality in held_out
            if is_high_quality
        )
        >= 0.99
    )
    assert (
        mean(
            kept_by_id[doc_id]
            for doc_id, is_high_quality in held_out
            if not is_high_quality
        )
        <= 0.05
    )


def test_sparse_site_priors_shrink_toward_parent_prior(spark):
    rows = [
        *make_site_rows("spam", "a", 2, 48),
        *make_site_rows("spam", "b", 3, 47),
        *make_site_rows("spam", "new", 1, 0),
        *make_site_rows("tiny", "a", 0, 2),
    ]
    rows += [
        *make_site_rows("news", "a", 98, 2),
        *make_site_rows("news", "b", 97, 3),
        *make_site_rows("news", "ads", 10, 40),
    ]
    rows += make_site_rows("lone", "a", 0, 1)
    priors = dict(
        with_site_priors(make_df(spark, SCORED_PAGES, rows))
        .select("path", "path_quality")
        .collect()
    )
    global_mean = mean(row[3] for row in rows)
    assert priors["lone/a"] == pytest.approx(global_mean)
    assert priors["spam/a"] < priors["tiny/a"] < global_mean < priors["news/a"]
    assert priors["spam/new"] < 0.1 and priors["news/ads"] < 0.3


def test_sites_within_sampling_noise_share_prior(spark):
    rows = [
        row
        for host in "abcdef"
        for row in make_site_rows(host, "x", 16, 4) + make_site_rows(host, "y", 15, 5)
    ]
    priors = (
        with_site_priors(make_df(spark, SCORED_PAGES, rows))
        .select("path_quality")
        .collect()
    )
    assert all(prior == pytest.approx(31 / 40, abs=0.001) for (prior,) in priors)


def test_parse_url_site_extracts_host_and_path_prefix(spark):
    urls = [
        "https://WWW.Example.org/en/1?a=/b/",
        "http://m.example.org/1.html",
        "not a url",
        None,
    ]
    sites_df = make_df(spark, schema(url=TEXT), zip(urls)).select(
        *parse_url_site("url")
    )
    assert to_multiset(sites_df) == to_multiset(
        [("example.org", "en"), ("m.example.org", ""), (None, None), (None, None)]
    )


def test_filter_drops_low_quality_and_blank_rows_and_preserves_others(spark):
    high_quality = [
        (doc_id, generate_text(doc_id, 20 + 9 * doc_id)) for doc_id in range(40)
    ]
    low_quality = [
        (doc_id, generate_text(doc_id).replace(" ", "### ")) for doc_id in range(40, 60)
    ]
    labels = [
        *((doc_id, int(doc_id < 40)) for doc_id in range(0, 60, 2)),
        (0, 0),
        (1, None),
        (None, 0),
        (777, 1),
    ]
    edge_cases = [row for row in EDGE_CASE_ROWS if row[0] not in (9004, 9005)]
    docs = documents(
        spark, [*high_quality, *low_quality, *edge_cases, (9007, low_quality[0][1])]
    )
    expected_df = documents(
        spark, [*high_quality, *(row for row in edge_cases if (row[1] or "").strip())]
    )
    assert to_multiset(
        filter_quality_documents(docs, make_df(spark, LABELS, labels))
    ) == to_multiset(expected_df)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_keeps_all_non_blank_documents_without_labels(spark, rows):
    scored_df = score_quality(documents(spark, rows), make_df(spark, LABELS, []))
    assert to_multiset(scored_df.select("doc_id", "kept")) == to_multiset(
        (row[0], bool((row[1] or "").strip())) for row in rows
    )
