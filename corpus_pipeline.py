"""Convert raw documents to training token IDs: filter, deduplicate, mask, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last preserve the columns of ``docs``. The first stage drops null and empty texts, and the second
removes duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import bpe
from matchflow.llm.corpus import read_documents, read_labels, resolve_tokenizer_path
from matchflow.llm.mixing import mix
from matchflow.llm.pii import mask_personal_data
from matchflow.llm.quality_classifier import filter_quality_documents
from matchflow.llm.queries import BYTE_RANKS, RECIPE
from matchflow.llm.simhash import drop_near_duplicates
from matchflow.session import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return filter_quality_documents(docs, read_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (SimHash of four-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags without dropping any documents."""
    return _recompute_n_chars(mask_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return _recompute_n_chars(mix(docs, RECIPE))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id, token_ids, n_tokens`` and the SHA-256 of the decoded text."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS))
    return bpe.encode(docs, ranks, and_decode=True).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` for rows with non-null text, since the text may have changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_masking", mask),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
