"""Queries that run each operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import bpe
from matchflow.llm.corpus import (
    read_documents,
    read_embeddings,
    read_labels,
    resolve_tokenizer_path,
)
from matchflow.llm.embedding_dedup import find_near_duplicate_vectors
from matchflow.llm.language_id import identify_language, train_profiles
from matchflow.llm.mixing import Recipe, plan_mix
from matchflow.llm.pii import find_personal_data
from matchflow.llm.pii_labelers import RULE_BASED_KINDS
from matchflow.llm.quality_classifier import score_quality
from matchflow.llm.quality_rules import apply_quality_rules
from matchflow.llm.simhash import find_near_duplicate_groups
from matchflow.llm.token_files import read_token_files, write_token_files
from matchflow.llm.tokenizing import tokenizer_step
from matchflow.llm.toxicity import (
    select_labelled_texts,
    score_toxicity,
    split_into_categories,
    train_chain,
)
from matchflow.session import new_run_path

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
RECIPE = Recipe(weights=(5, 2, 1), scale=1.5, max_epochs=2)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group, with one per group marked ``kept``."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicate_groups(read_documents(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id", "kept"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, based on its text and source prior, and its ``kept`` flag."""
    return score_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    ).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's insult, contempt, threat and overall toxicity probabilities, and its ``toxic`` flag."""
    docs = read_documents(spark, data_dir)
    examples = split_into_categories(
        select_labelled_texts(docs, read_labels(spark, data_dir), ["toxic"])
    )
    return score_toxicity(docs, train_chain(examples))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files, then read back each document's location and checksum."""
    output_dir = new_run_path(spark, "token-files")
    tokenizer = tokenizer_step(spark, resolve_tokenizer_path(WORD_TOKENIZER), END_ID)
    write_token_files(read_documents(spark, data_dir), output_dir, tokenizer)
    return read_token_files(spark, output_dir).drop("token_ids")


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, its perplexity, and whether it passes the quality rules."""
    return apply_quality_rules(read_documents(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label near-duplicate count and group, with one per group marked ``kept``."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(BYTE_RANKS))
    return bpe.encode(read_documents(spark, data_dir), ranks, and_decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of rule-based PII spans, plus all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind.name) for kind in RULE_BASED_KINDS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["certain"])), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are marked ``held_out`` and excluded from training for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_language(docs, train_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the production recipe samples from each document, with its source's size and target."""
    return plan_mix(read_documents(spark, data_dir), RECIPE)
