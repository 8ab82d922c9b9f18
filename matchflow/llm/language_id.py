"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) hypervector. A trigram is encoded by binding: the
element-wise product of its letter vectors, each rotated by its position. Texts and language profiles
are encoded by bundling: the sum of their trigram vectors, weighted by the square root of the count so
that frequent words do not dominate. The prediction is the language with the highest cosine similarity.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.arrays import (
    Batches,
    replace_text_column,
    letter_code_points,
    lists_to_matrix,
    matrix_to_lists,
    factorize,
    slice_text_batches,
)
from matchflow.llm.corpus import sanitized_text

DIMENSIONS = 2048
GRAM_LETTERS = 3
LETTER_BITS = 21
UNDETERMINED = "und"
MAX_LANGUAGES = 2000
GRAM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and their L2-normalized profile vectors, one row per language."""

    languages: list[str]
    vectors: np.ndarray


def train_profiles(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageProfiles:
    """Train one profile per ``lang`` from the trigrams in ``text``, ignoring rows with no language or no letters."""

    def count_trigrams(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            trigrams, row_ids = _extract_trigrams(batch["text"])
            unique_trigrams, trigram_ids = factorize(trigrams)
            languages = batch["lang"].dictionary_encode()
            packed_keys, counts = pc.value_counts(
                trigram_ids << 32 | np.asarray(languages.indices)[row_ids]
            ).flatten()
            trigram_idx, lang_idx = np.divmod(np.asarray(packed_keys), 1 << 32)
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(lang_idx),
                    "gram": unique_trigrams[trigram_idx],
                    "n": counts,
                }
            )

    def bundle_trigrams(batches: Batches) -> Batches:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            lang_ids = np.asarray(languages.indices)
            shape = (len(languages.dictionary), dimensions)
            vectors = _bundle(
                lang_ids,
                *factorize(np.asarray(batch["gram"])),
                np.asarray(batch["n"]),
                shape,
                np.float64,
            )
            yield pa.record_batch(
                {"lang": languages.dictionary, "vector": matrix_to_lists(vectors)}
            )

    texts = docs.select(F.col("lang").cast("string"), sanitized_text()).dropna()
    counts = texts.mapInArrow(count_trigrams, "lang string, gram long, n long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    partial_sums = counts.mapInArrow(
        bundle_trigrams, "lang string, vector array<double>"
    ).select("lang", F.posexplode("vector"))
    sums = partial_sums.groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    profiles = sums.groupBy("lang").agg(
        F.expr("sort_array(collect_list(struct(pos, value))).value AS vector")
    )
    table = profiles.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow()
    if len(table) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values.")
    return LanguageProfiles(
        table["lang"].to_pylist(),
        _l2_normalize(lists_to_matrix(table["vector"], dimensions)),
    )


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each document's language using only its full text, returning ``doc_id, lang_pred, score``.

    The score is the cosine similarity, clipped at zero. Ties resolve to the first language. Texts without
    letters are labeled ``und`` with score zero, as are all texts if ``profiles`` is empty.
    """
    labels = [*profiles.languages, UNDETERMINED]
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles.vectors)

    def predict(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            vectors = vectorize_texts(batch["text"], profiles_bc.value.shape[1])
            # Append a sentinel column outside the cosine range, so argmax selects "und" for texts without letters.
            similarities = np.column_stack(
                [
                    _l2_normalize(vectors) @ profiles_bc.value.T,
                    np.where(vectors.any(axis=1), -2, 2),
                ]
            )
            best_idx = similarities.argmax(axis=1)
            score = similarities[:, :-1].max(axis=1, initial=0).clip(max=1)
            yield replace_text_column(
                batch, lang_pred=pa.array(labels).take(best_idx), score=score.round(9)
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def vectorize_texts(texts: pa.Array, dimensions: int = DIMENSIONS) -> np.ndarray:
    """Encode each text as the weighted sum of its trigram vectors. Texts without letters get a zero vector."""
    trigrams, row_ids = _extract_trigrams(texts)
    unique_trigrams, trigram_ids = factorize(trigrams)
    packed_keys, counts = np.unique(trigram_ids << 32 | row_ids, return_counts=True)
    return _bundle(
        packed_keys & 0xFFFFFFFF,
        unique_trigrams,
        packed_keys >> 32,
        counts,
        (len(texts), dimensions),
        np.float32,
    )


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return bit-packed trigrams of letters and separators (last character in the low bits) and their row indices."""
    code_points, row_ids = letter_code_points(texts)
    num_trigrams = len(code_points) - GRAM_LETTERS + 1
    trigrams = code_points[:num_trigrams].copy()
    for offset in range(1, GRAM_LETTERS):
        trigrams <<= LETTER_BITS
        trigrams |= code_points[offset : offset + num_trigrams]
    in_same_text = row_ids[:num_trigrams] == row_ids[GRAM_LETTERS - 1 :]
    return trigrams[in_same_text], row_ids[:num_trigrams][in_same_text]


def _bind(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as binary hypervectors. A set bit represents -1, so multiplication becomes XOR."""
    positions = np.arange(GRAM_LETTERS)
    alphabet, letter_ids = np.unique(
        trigrams >> LETTER_BITS * positions[:, None] & (1 << LETTER_BITS) - 1,
        return_inverse=True,
    )
    hash_bytes = b"".join(
        hashlib.shake_128(b"%d" % letter).digest(dimensions // 8) for letter in alphabet
    )
    letter_vectors = np.frombuffer(hash_bytes, np.uint8).reshape(len(alphabet), -1)
    rotated = [
        np.roll(letter_vectors, position, axis=1)[letter_ids[position]]
        for position in positions
    ]
    return np.unpackbits(np.bitwise_xor.reduce(rotated), axis=1)


def _bundle(
    row_ids: np.ndarray,
    trigrams: np.ndarray,
    trigram_ids: np.ndarray,
    counts: np.ndarray,
    shape: tuple[int, int],
    dtype: type,
) -> np.ndarray:
    """Sum the weighted trigram vectors for each row. Weights are rounded to integers to make sums order-independent."""
    order = np.argsort(trigram_ids, kind="stable")
    row_ids = row_ids[order]
    trigram_ids = trigram_ids[order]
    weights = np.round(8 * np.sqrt(counts[order]))
    bit_sums = np.zeros(shape)
    for start in range(0, len(trigrams), GRAM_BATCH_SIZE):
        bits = _bind(trigrams[start : start + GRAM_BATCH_SIZE], shape[1])
        batch_slice = slice(
            *np.searchsorted(trigram_ids, [start, start + GRAM_BATCH_SIZE])
        )
        unique_row_ids, local_row_ids = np.unique(
            row_ids[batch_slice], return_inverse=True
        )
        weight_matrix = np.zeros((len(unique_row_ids), len(bits)), dtype)
        weight_matrix[local_row_ids, trigram_ids[batch_slice] - start] = weights[
            batch_slice
        ]
        bit_sums[unique_row_ids] += weight_matrix @ bits.astype(dtype)
    return np.bincount(row_ids, weights, shape[0])[:, None] - 2 * bit_sums


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-30)
