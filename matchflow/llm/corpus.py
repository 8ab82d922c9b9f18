"""Corpus table readers, and helpers for filtering documents without shuffling their text."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.operators.joins import without_keys_in
from matchflow.operators.partitioning import spread
from matchflow.session import materialize
from matchflow.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Composite key that distinguishes documents even when ids are null or duplicated.
IDENTITY = ["doc_id", "text_hash"]

MAX_BROADCAST_BYTES = 32 << 20
BYTES_PER_FIELD = 24


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(spark.read.parquet(table_path(data_dir, "documents")), "doc_id")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` or ``$TOKENIZER_DIR``. Only the driver reads it."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")


def identity_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def pack_documents(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest the input columns in a ``document`` struct to avoid name collisions, and select ``columns`` alongside it."""
    return docs.select(F.struct("*").alias("document"), *columns)


def materialize_lookup_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize a lookup table of scalar columns, adding a broadcast hint if its estimated size is small enough."""
    table = materialize(df, label)
    lengths = (
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    )
    estimated_bytes = (
        table.select(
            F.sum(sum(lengths, F.lit(BYTES_PER_FIELD * len(table.columns))))
        ).first()[0]
        or 0
    )
    return F.broadcast(table) if estimated_bytes <= MAX_BROADCAST_BYTES else table


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``IDENTITY``, leaving the remaining rows unchanged."""
    keys = materialize_lookup_table(excluded.select(*IDENTITY), "unwanted-documents")
    return without_keys_in(
        pack_documents(docs, *identity_columns()), keys, IDENTITY
    ).select("document.*")


def labelled_sample(labels: DataFrame, columns: list[str], max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` document ids by hash and return them with their 0/1 labels.

    Conflicting labels resolve to the maximum. Ids that are null or missing any label are dropped.
    """
    merged = (
        labels.groupBy("doc_id")
        .agg(*(F.max(F.col(name).cast("int")).alias(name) for name in columns))
        .dropna()
    )
    return materialize_lookup_table(
        merged.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows),
        "labelled-sample",
    )
