"""The encoder's short cuts spare the library work and never change an id. All words are made up for the tests."""

from __future__ import annotations

from itertools import product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from matchflow.llm import tokenizing
from matchflow.llm.corpus import resolve_tokenizer_path
from matchflow.llm.queries import WORD_TOKENIZER
from tests.llm.support import generate_text

WORDS = ["".join(letters) for letters in product("aeéinorstü", repeat=4)]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


def assert_same_ids(encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, lengths = encoder.encode(pa.array(texts))
    rows = [row.tolist() for row in np.split(ids, np.cumsum(lengths)[:-1])]
    assert rows == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def capture_tokenizer_inputs(encoder, tokenizer: Tokenizer, text: str) -> list[str]:
    """Encode ``text`` and return the sequences the underlying tokenizer must individually normalise and split."""
    encoder._tokenizer = spy = Mock(wraps=tokenizer)
    assert_same_ids(encoder, tokenizer, [text])
    return [sequence for call in spy.method_calls for sequence in call.args[0]]


def test_uncached_words_are_batched_into_few_sequences(library):
    encoder = tokenizing._Encoder(library.to_str())
    assert (
        len(capture_tokenizer_inputs(encoder, library, " ".join(WORDS)))
        < len(WORDS) / 100
    )


def test_one_megabyte_cache_holds_most_of_ten_thousand_words(library, monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 1 << 20)
    encoder = tokenizing._Encoder(library.to_str())
    assert_same_ids(encoder, library, [" ".join(WORDS)])
    cache_misses = capture_tokenizer_inputs(encoder, library, " ".join(reversed(WORDS)))
    assert len(" ".join(cache_misses).split()) < len(WORDS) / 5


@pytest.mark.parametrize("max_bytes", [256, 16_384])
def test_cache_pressure_does_not_change_token_ids(library, monkeypatch, max_bytes):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", max_bytes)
    encoder = tokenizing._Encoder(library.to_str())
    for seed, lang in enumerate(["en", "de", "ru"] * 20):
        assert_same_ids(
            encoder,
            library,
            [generate_text(seed, 5 * seed, lang), "", generate_text(seed % 4, 20)],
        )
        for text in ("", "a", "a\x00", "a\x00\x00", "\x00", "...", "x" * 5000):
            assert_same_ids(encoder, library, [text])


@pytest.mark.parametrize(
    "alphabet", ["abé", bytes(range(33, 256)).decode("latin-1")], ids=["few", "all"]
)
def test_token_ids_stay_aligned_when_tokenizer_splits_or_drops_words(alphabet):
    vocabulary = {
        letter + suffix: token_id
        for token_id, (letter, suffix) in enumerate(product(alphabet, ["", "</w>"]))
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [], end_of_word_suffix="</w>"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(
        Regex(r"[a-z]+|\S"), "removed", invert=True
    )
    encoder = tokenizing._Encoder(tokenizer.to_str())
    assert encoder._by_piece
    assert_same_ids(encoder, tokenizer, ["abé", "zz", "ba"])
