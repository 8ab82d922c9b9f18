"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from matchflow.schemas import BIGINT, INT, TEXT, schema
from matchflow.sources.tables import table_path
from tests.support import Rows, make_arrow_table, make_df

DOCUMENTS = schema(doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT)
LABELS = schema(doc_id=BIGINT, quality=INT, toxic=INT)
EMBEDDINGS = schema(vec_id=BIGINT, embedding=ArrayType(FloatType()), label=INT)

SYLLABLES = {
    "en": "th er on an ing ed st wh ly",
    "de": "sch ei ung keit pf ü ach tz",
    "ru": "ов ра ни ст ко ще ый",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block bucket candidates count cut_key decoded document epochs features fingerprint has_digit has_words host kept key
    language n_words path repeat root row score size spans surprisal target text_hash token_ids whole words a.b
""".split()


def generate_text(seed: int, num_words: int = 80, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice(["", "", "", "", "", ",", "."])
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(-1, 200_000)

# Nulls in every column, empty and very long texts, a duplicate row, and a duplicate ID with different text.
EDGE_CASE_ROWS = [
    (9001, None, "en", "a"),
    (9002, "", None, None),
    (9003, " \t\r\n\x0b\x0c", "en", "a"),
    (9004, "One", "en", None),
    (
        9005,
        "İ ÀB 𝒳😀 a b\x00c\x1cd é ΟΔΟΣ 中文 it's <|endoftext|> 12  \n\n x ",
        None,
        "b",
    ),
    (9006, LONG_TEXT, "en", "b"),
    (9007, generate_text(-2), "en", "b"),
    (9007, generate_text(-2), "en", "b"),
    (9007, generate_text(-3), "en", "b"),
    (None, generate_text(-4), "en", "a"),
    (None, None, None, None),
    (-(2**63), generate_text(-5), "en", ""),
]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a documents DataFrame of up to three partitions, with extra columns that collide with internal names."""
    return (
        make_df(spark, DOCUMENTS, rows)
        .coalesce(3)
        .select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
    )


def write_corpus(
    folder: Path, documents: Rows = (), labels: Rows = (), embeddings: Rows = ()
) -> str:
    tables = {
        "documents": (DOCUMENTS, documents),
        "labels": (LABELS, labels),
        "embeddings": (EMBEDDINGS, embeddings),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), table_path(folder, name))
    return str(folder)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}
