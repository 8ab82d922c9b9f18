"""Tests for PII detection and masking. All names, numbers, addresses and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np

from matchflow.llm.label_model import fit_label_model
from matchflow.llm.pii import mask_personal_data
from matchflow.llm.queries import personal_data_report
from tests.llm.support import LONG_TEXT, EDGE_CASE_ROWS, documents, write_corpus
from tests.support import to_multiset, physical_plan


def digits(span: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_card(span: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits(span)))
    )
    return 12 <= len(digits(span)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda span: all(int(octet) <= 255 for octet in span.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda span: 9 <= len(digits(span)) <= 15),
}


def find_high_confidence_spans(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), priority, f"{pii_type}:{match.start()}:{match.end()}")
        for priority, (pii_type, (pattern, is_valid)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    return [span for *_, span in matches]


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*"@..  -+a1😀\n_", "a@b.c", "1.2.3.4", "256", "00255"]
    fragments += ["4111 1111 1111 1111", "+1 (555) 010-9999", "0" * 12]
    texts = [
        *("".join(rng.choices(fragments, k=25)) for _ in range(600)),
        *(row[1] for row in EDGE_CASE_ROWS),
    ]
    report = personal_data_report(
        spark, write_corpus(tmp_path, enumerate(texts))
    ).collect()
    assert len(report) == len(texts)
    for doc_id, *counts, digest, spans in report:
        expected = find_high_confidence_spans(texts[doc_id])
        assert [
            span for span in spans.split(",") if span.split(":")[0] in RULES
        ] == expected
        assert counts == [
            sum(span.startswith(pii_type) for span in expected) for pii_type in RULES
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()


def test_masks_only_pii_detected_by_rules_or_label_model(spark):
    masked_by_input = {
        "😀 ann@example.org, 10.0.0.1\n+44 20 7946 0000.": "😀 <EMAIL>, <IP>\n<PHONE>.",
        "1.2.3.4@example.org 4111-1111-1111-1111": "<EMAIL> <CARD>",
        "+1 (555) 010-9999 or call (555) 010-4477": "<PHONE> or call <LOCAL_PHONE>",
        "Dear Mary Smith, you live at 12 Elm Street.": "Dear <PERSON>, you live at <ADDRESS>.",
        "SSN 123-45-6789, born 01/02/1980": "SSN <NATIONAL_ID>, born <BIRTH_DATE>",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "<SECRET>"',
        "my card 4111 1111 1111 1112": "my card <ACCOUNT>",
        "mail ann [at] example [dot] org": "mail <SPELLED_EMAIL>",
        "IBAN DE00123456780000000001": "IBAN <IBAN>",
        f"{LONG_TEXT} a@b.c end": f"{LONG_TEXT} <EMAIL> end",
        "é a@b.c " * 20_000: "é <EMAIL> " * 20_000,
    }
    clean_texts = [
        "The Apache License, Version 2.0 of 01/02/2004.",
        "order 1234567812345678",
        "Green Tea",
        "1.2.3.999",
    ]
    clean_texts += [
        "commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9",
        "7" * 300_000,
        "1 " * 100_000,
        "a." * 100_000 + " @",
    ]
    input_rows = [*enumerate([*masked_by_input, *clean_texts]), *EDGE_CASE_ROWS]
    expected_rows = [
        *enumerate([*masked_by_input.values(), *clean_texts]),
        *EDGE_CASE_ROWS,
    ]
    masked_df = mask_personal_data(documents(spark, input_rows))
    actual = to_multiset(masked_df)
    expected = to_multiset(documents(spark, expected_rows))
    assert [row[1][-90:] for row in actual - expected] == [] and actual == expected
    assert not re.search("Python|Arrow|Pandas|Exchange", physical_plan(masked_df))


def test_expectation_maximisation_recovers_labeler_reliability():
    strong = [[0.6, 0.38, 0.02], [0.02, 0.08, 0.9]]
    moderate = [[0.3, 0.6, 0.1], [0.1, 0.3, 0.6]]
    uninformative = [[0.1, 0.4, 0.5]] * 2
    true_reliability = np.array([strong, moderate, moderate, uninformative])
    votes = np.array(list(product((-1, 0, 1), repeat=4)))
    counts = (
        1e7 * true_reliability[np.arange(4), :, votes + 1].prod(axis=1) @ [0.8, 0.2]
    )
    model = fit_label_model(votes, counts, prior_share=0)
    assert abs(model.prevalence - 0.2) < 0.02 and np.allclose(
        model.reliability, true_reliability, atol=0.05
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert personal_data_report(spark, write_corpus(tmp_path)).collect() == []
