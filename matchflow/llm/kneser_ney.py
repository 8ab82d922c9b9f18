"""Interpolated modified Kneser-Ney models (Chen and Goodman, 1998), trained per language with Spark.

The symbols are the bytes of the UTF-8 text, so no vocabulary is needed and scripts without spaces
need no special handling. Each n-gram is packed into one integer, with its last byte least significant.
All n-grams are counted, without pruning. The model is a table of shards, each a sorted array of hashes
with an array of values: the discounted probability for an n-gram, and the backoff weight
for a context.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchflow.llm.arrays import (
    Batches,
    as_bytes,
    hash_longs,
    factorize,
    offsets,
    slice_text_batches,
)
from matchflow.llm.corpus import materialize_lookup_table, sanitized_text
from matchflow.operators.joins import hint_shuffle_join
from matchflow.schemas import BIGINT, DOUBLE, schema
from matchflow.session import materialize

ORDER = 5
MAX_ORDER = 7
# Start- and end-of-text markers: two bytes that never occur in UTF-8.
BEGIN, END = b"\xfe", b"\xff"
SYMBOLS = 256
# Discounts for counts of 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

SHARD_ENTRIES = 1 << 16
MAX_BROADCAST_ENTRIES = 8_000_000
GROUP_BYTES = 16 << 20
MAX_PENDING_COUNTS = 1 << 20


@dataclass(frozen=True)
class KneserNeyModel:
    """A model with ``entries`` keys. ``shards`` has ``shard, keys, values``; ordering by ``shard`` sorts all keys."""

    shards: DataFrame
    entries: int
    order: int


@dataclass(frozen=True)
class TextCounter:
    """Additional per-text counts computed during scoring, to avoid sending the text to a second worker."""

    names: Sequence[str] = ()
    count: Callable[[pa.Array], Sequence[np.ndarray]] | None = None


def train_kneser_ney(docs: DataFrame, order: int = ORDER) -> KneserNeyModel:
    """Train a model for each ``lang`` in the documents, treating null as its own language."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}.")
    partial_counts = docs.select(_language_hash(), sanitized_text()).mapInArrow(
        partial(_count_ngrams, order=order), "language long, gram long, count long"
    )
    raw_counts = materialize(
        partial_counts.groupBy("language", "gram").agg(F.sum("count").alias("count")),
        "ngrams",
    )
    counts = materialize(_count_all_orders(raw_counts, order), "adjusted-counts")
    shard_bits = max(1, math.ceil(math.log2(1 + 2 * counts.count() / SHARD_ENTRIES)))
    shards = _build_model_entries(counts).groupBy(
        F.shiftright("key", 64 - shard_bits).alias("shard")
    )
    shards = shards.agg(
        F.sort_array(F.collect_list(F.struct("key", "value"))).alias("entry")
    )
    shards = materialize(
        shards.selectExpr("shard", "entry.key AS keys", "entry.value AS values"),
        "language-model",
    )
    return KneserNeyModel(
        shards, shards.select(F.sum(F.size("keys"))).first()[0] or 0, order
    )


def with_surprisal(
    docs: DataFrame,
    model: KneserNeyModel,
    counter: TextCounter = TextCounter(),
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Replace ``text`` with ``n_predicted`` (its bytes plus the end marker) and their total ``surprisal`` in nats.

    Each text is scored with the model for its ``lang``; unknown languages use a uniform distribution over
    all 256 bytes. A model with at most ``max_broadcast_entries`` (12 bytes each) is broadcast. For larger
    models, each group of documents fetches only the entries it needs with a join, giving the same results.
    """
    count_cols = [*counter.names, "n_predicted"]
    other_cols = docs.drop("text", *count_cols, "surprisal").columns
    df = docs.select(
        F.struct(*(f"`{name}`" for name in other_cols)).alias("row"),
        _language_hash(),
        sanitized_text(),
    )
    columns = schema(
        df.select("row").schema.toNullable(),
        **dict.fromkeys(count_cols, BIGINT),
        surprisal=DOUBLE,
    )
    if model.entries > max_broadcast_entries:
        scored = _score_by_join(df, model, counter, columns)
    else:
        table = model.shards.toArrow().sort_by("shard")
        order = model.order
        arrays = [
            np.asarray(pc.list_flatten(table[name])) for name in ("keys", "values")
        ]
        broadcast_model = docs.sparkSession.sparkContext.broadcast(arrays)
        scored = df.mapInArrow(
            lambda batches: _score_batches(
                batches, _HashArrays(*broadcast_model.value), order, counter
            ),
            columns,
        )
    return scored.select("row.*", *count_cols, "surprisal")


def _language_hash() -> Column:
    return F.xxhash64("lang").alias("language")


def _entry_tag(order, is_context: bool):
    """Return the high bits that encode an entry's order and type. ``order`` may be an integer or a Spark column."""
    return (2 * order + int(is_context)) * (1 << 8 * MAX_ORDER)


def _count_all_orders(raw_counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""
    highest_order = raw_counts.select(
        "language", F.lit(order).alias("order"), "gram", "count"
    )
    if order == 1:
        return highest_order
    exploded = raw_counts.select(
        "language", "gram", F.explode(F.lit(list(range(1, order)))).alias("order")
    )
    suffixes = exploded.selectExpr(
        "language", "order", "gram & ((1L << 8 * (order + 1)) - 1) AS gram"
    ).distinct()
    lower_orders = suffixes.groupBy(
        "language", "order", F.expr("gram & ((1L << 8 * order) - 1) AS gram")
    ).count()
    return highest_order.unionByName(lower_orders)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the three discounts per language and order from the number of n-grams with counts 1 to 4."""
    n = {count: F.count_if(F.col("count") == count) for count in range(1, 5)}
    ratio = F.try_divide(n[1], n[1] + 2 * n[2])
    estimates = {
        count: count - (count + 1) * ratio * F.try_divide(n[count + 1], n[count])
        for count in (1, 2, 3)
    }
    valid = reduce(
        lambda a, b: a & b,
        ((estimate > 0) & (estimate < count) for count, estimate in estimates.items()),
    )
    discounts = F.when(valid, F.array(*estimates.values())).otherwise(
        F.lit(list(FALLBACK_DISCOUNTS))
    )
    return counts.groupBy("language", "order").agg(discounts.alias("discounts"))


def _build_model_entries(counts: DataFrame) -> DataFrame:
    # A context has at most 256 continuations, so window partitions stay small even for frequent contexts.
    context_window = Window.partitionBy("language", "order", "context")
    discounted = counts.join(
        materialize_lookup_table(_estimate_discounts(counts), "discounts"),
        ["language", "order"],
    ).withColumns(
        {
            "context": F.shiftright("gram", 8),
            "discount": F.expr("discounts[int(least(count, 3)) - 1]"),
        }
    )
    probabilities = discounted.withColumns(
        {
            "own": (F.col("count") - F.col("discount"))
            / F.sum("count").over(context_window),
            "left": F.sum("discount").over(context_window)
            / F.sum("count").over(context_window),
            "is_first": F.col("gram") == F.min("gram").over(context_window),
        }
    )

    def build_entry(gram_col: str, value_col: str, is_context: bool) -> Column:
        key = F.xxhash64(
            (F.col(gram_col) + _entry_tag(F.col("order"), is_context)).bitwiseXOR(
                F.col("language")
            )
        )
        return F.struct(key.alias("key"), F.col(value_col).cast("float").alias("value"))

    entries = F.array(
        build_entry("gram", "own", False),
        F.when(F.col("is_first"), build_entry("context", "left", True)),
    )
    return probabilities.select(F.inline(entries)).dropna()


def _split_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for language in pc.unique(batch["language"]).to_pylist():
            for rows in slice_text_batches(
                [batch.filter(pc.equal(batch["language"], language))]
            ):
                yield language, rows


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams ending at each byte and end marker, and the number of n-grams per text."""
    stream = np.frombuffer(
        b"".join(BEGIN * (order - 1) + text + END for text in as_bytes(texts)), np.uint8
    )
    size = len(stream) - order + 1
    grams = stream[:size].astype(np.int64)
    for shift in range(1, order):
        grams <<= 8
        grams |= stream[shift : shift + size]
    return (
        grams[stream[order - 1 :] != BEGIN[0]],
        np.asarray(pc.binary_length(texts)).astype(np.int64) + 1,
    )


def _count_ngrams(batches: Batches, order: int) -> Batches:
    """Pre-aggregate n-gram counts in a bounded map-side buffer to reduce shuffle volume."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by(["language", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return sums.rename_columns({"count_sum": "count"})

    pending = []
    for language, rows in _split_by_language(batches):
        grams, counts = pc.value_counts(
            _extract_ngrams(rows["text"], order)[0]
        ).flatten()
        pending.append(
            pa.table(
                {
                    "language": np.full(len(grams), language),
                    "gram": grams,
                    "count": counts,
                }
            )
        )
        if sum(map(len, pending)) > MAX_PENDING_COUNTS:
            pending = [merge_counts(pending)]
            if len(pending[0]) > MAX_PENDING_COUNTS // 2:
                yield from pending.pop().to_batches()
    if pending:
        yield from merge_counts(pending).to_batches()


@dataclass(frozen=True)
class _HashArrays:
    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        # Searching for keys in sorted order improves cache locality, which makes the lookup several times faster.
        sort_order = np.argsort(keys)
        indices = np.empty(len(keys), np.intp)
        indices[sort_order] = np.minimum(
            np.searchsorted(self.keys, keys[sort_order]), len(self.keys) - 1
        )
        return np.where(
            self.keys[indices] == keys, self.values[indices].astype(float), default
        )


def _iter_lookup_keys(
    grams: np.ndarray, language: int, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the distinct n-gram keys, their context keys and the inverse indices for each order, highest first."""
    for length in range(order, 0, -1):
        grams, inverse = factorize(grams & (1 << 8 * length) - 1)
        tagged_grams = grams + _entry_tag(length, False)
        tagged_contexts = (grams >> 8) + _entry_tag(length, True)
        yield hash_longs(tagged_grams ^ language), hash_longs(
            tagged_contexts ^ language
        ), inverse


def _score_batches(
    batches: Iterable[pa.RecordBatch],
    model: _HashArrays,
    order: int,
    counter: TextCounter,
) -> Batches:
    for language, rows in _split_by_language(batches):
        grams, lengths = _extract_ngrams(rows["text"], order)
        probability = 1 / SYMBOLS
        for gram_keys, context_keys, inverse in reversed(
            list(_iter_lookup_keys(grams, language, order))
        ):
            probability = (
                model.get(gram_keys, 0.0) + model.get(context_keys, 1.0) * probability
            )[inverse]
        surprisal = -np.add.reduceat(np.log(probability), offsets(lengths)[:-1])
        counts = (
            dict(zip(counter.names, counter.count(rows["text"])))
            if counter.count
            else {}
        )
        yield pa.record_batch(
            {
                "row": rows["row"],
                **counts,
                "n_predicted": lengths,
                "surprisal": surprisal,
            }
        )


def _score_by_join(
    df: DataFrame, model: KneserNeyModel, counter: TextCounter, columns: StructType
) -> DataFrame:
    df = materialize(
        df.withColumn("serial", F.monotonically_increasing_id()), "texts-to-score"
    )
    order = model.order
    num_groups = (
        df.select(F.sum(F.octet_length("text") + order)).first()[0] or 0
    ) // GROUP_BYTES + 1
    grouped = df.withColumn(
        "group", F.pmod(F.xxhash64("serial"), F.lit(num_groups))
    ).groupBy("group")

    def collect_lookup_keys(group: pa.Table) -> pa.Table:
        keys = np.empty(0, np.int64)
        for language, texts in _split_by_language(group.to_batches()):
            gram_keys, context_keys, _ = zip(
                *_iter_lookup_keys(
                    _extract_ngrams(texts["text"], order)[0], language, order
                )
            )
            keys = np.asarray(
                pc.unique(np.concatenate([keys, *gram_keys, *context_keys]))
            )
        return pa.table(
            {"asker": np.full(len(keys), group["group"][0].as_py()), "key": keys}
        )

    def score_group(group: pa.Table, group_entries: pa.Table) -> pa.Table:
        group_entries = group_entries.sort_by("key")
        model_subset = _HashArrays(
            group_entries["key"].to_numpy(), group_entries["value"].to_numpy()
        )
        return pa.Table.from_batches(
            _score_batches(group.to_batches(), model_subset, order, counter)
        )

    entries = hint_shuffle_join(
        model.shards.select(F.inline(F.arrays_zip("keys", "values"))).toDF(
            "key", "value"
        )
    )
    matched_entries = grouped.applyInArrow(
        collect_lookup_keys, "asker long, key long"
    ).join(entries, "key")
    return grouped.cogroup(matched_entries.groupBy("asker")).applyInArrow(
        score_group, columns
    )
