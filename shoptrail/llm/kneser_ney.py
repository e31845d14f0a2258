"""Per-language interpolated modified Kneser-Ney models over UTF-8 byte n-grams.

Byte n-grams need no word segmentation or vocabulary, so every text is counted in full. An n-gram is
packed into a bigint with its last byte least significant. Spark estimates the model, and tasks query
it as sorted arrays of hashes.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.llm.corpus import doc_id
from shoptrail.llm.numbering import factorize
from shoptrail.llm.tasks import (
    Columns,
    map_group_pairs,
    map_groups,
    map_slices,
    map_tasks,
    slice_batches,
)
from shoptrail.llm.words import lengths_to_offsets, mix64, utf8_buffers
from shoptrail.llm.working import store

MAX_ORDER = 7
# Two bytes that UTF-8 never uses mark the start and the end of a text.
_START, _END = 0xFE, 0xFF
# Discounts for counts of 1, 2 and 3+, used when a language has too few n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_PENDING_GRAMS = 2**21
# Typical number of occurrences of an n-gram in a slice of prose.
_USUAL_REPEATS = 8
# Bytes per n-gram: a hash and a double, plus the amortized hash and float of its context.
_ENTRY_BYTES = 24
_STEPS_BEFORE_SEARCH = 3


def _extract_ngrams(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end marker, and each text's offsets into them."""
    data, bounds = utf8_buffers(texts)
    terminated = np.insert(data, bounds[1:], _END)
    lengths = np.diff(bounds) + 1
    padded = np.concatenate([np.zeros(7, np.uint8), terminated])
    offsets = lengths_to_offsets(lengths)
    ngrams = np.ndarray(len(terminated), ">i8", padded, strides=(1,)).astype(np.int64)
    ngrams &= 256**order - 1
    # A text's first n-grams overlap the previous text, so replace those bytes with start markers.
    for n in range(1, order):
        indices = offsets[:-1][lengths >= n] + n - 1
        ngrams[indices] = (
            ngrams[indices] & 256**n - 1
            | int.from_bytes([_START] * (order - n)) << 8 * n
        )
    return ngrams, offsets


def _group_by_language(languages: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    languages = languages.to_numpy()
    for language in np.unique(languages):
        yield int(language), np.flatnonzero(languages == language)


def _count_ngrams(slices: Iterator[pa.RecordBatch], order: int) -> Iterator[Columns]:
    """Yield (language, gram, count) one language at a time, pre-aggregating slices in a bounded buffer."""

    def merge_counts(
        parts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = map(np.concatenate, zip(*parts))
        codes, unique_indices = factorize(ngrams, len(ngrams) // 2)
        return ngrams[unique_indices], np.bincount(codes, counts).astype(np.int64)

    def flush() -> Iterator[Columns]:
        while buffer:
            language, parts = buffer.popitem()
            ngrams, counts = merge_counts(parts)
            yield np.full(len(ngrams), language), ngrams, counts

    def count_buffered() -> int:
        return sum(len(ngrams) for parts in buffer.values() for ngrams, _ in parts)

    buffer = defaultdict(list)
    for docs in slices:
        for language, rows in _group_by_language(docs["language"]):
            ngrams = _extract_ngrams(docs["text"].take(rows), order)[0]
            codes, unique_indices = factorize(ngrams, len(ngrams) // _USUAL_REPEATS)
            buffer[language].append((ngrams[unique_indices], np.bincount(codes)))
        if count_buffered() > _PENDING_GRAMS:
            for parts in buffer.values():
                parts[:] = [merge_counts(parts)]
            if count_buffered() > _PENDING_GRAMS // 2:
                yield from flush()
    yield from flush()


def language_hash() -> Column:
    return xxhash64("lang").alias("language")


def _last_bytes(ngram_col: str, count: str) -> Column:
    return expr(f"{ngram_col} & (shiftleft(1L, 8 * ({count})) - 1)")


def discounts_by_order(counts: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Estimate Chen and Goodman's three discounts per language and order from the counts of counts n1 to n4.

    Each row represents `weight` distinct n-grams.
    """
    n = {
        count: F.sum(when(col("count") == count, weight).otherwise(0))
        for count in (1, 2, 3, 4)
    }
    y = try_divide(n[1], n[1] + 2 * n[2])
    estimates = {
        count: count - (count + 1) * y * try_divide(n[count + 1], n[count])
        for count in (1, 2, 3)
    }
    is_valid = lit(True)
    for count, discount in estimates.items():
        is_valid &= (discount > 0) & (discount < count)
    discounts = when(is_valid, array(*estimates.values())).otherwise(
        lit(list(_FALLBACK_DISCOUNTS))
    )
    return counts.groupBy("language", "order").agg(discounts.alias("discounts"))


def discount_for_count(
    trust_singletons: bool, count: str = "count", discounts: str = "discounts"
) -> Column:
    """Select the element of `discounts` that applies to each row's `count`."""
    discount = element_at(discounts, least(count, lit(3)).cast("int"))
    return (
        discount if trust_singletons else when(col(count) == 1, 1.0).otherwise(discount)
    )


def estimate(
    docs: DataFrame, order: int, foreign: bytes = b"", trust_singletons: bool = True
) -> DataFrame:
    """Estimate models (language, order, gram, own, backoff) from (text, lang) rows. NULL is a separate language.

    The probability of an n-gram's last byte is `own` plus `backoff` times its probability at the next lower order.
    The `foreign` bytes are out of vocabulary and get the same probability as unseen bytes.
    If `trust_singletons` is false, singletons are fully discounted so a text cannot inflate its own likelihood.
    """
    if not 1 < order <= MAX_ORDER:
        raise ValueError(f"the order must be from 2 to {MAX_ORDER}")
    count_fn = partial(_count_ngrams, order=order)
    partials = map_tasks(
        docs.select(language_hash(), "text"),
        count_fn,
        "language bigint, gram bigint, count bigint",
    )
    partials = partials.filter(~_last_bytes("gram", "1").isin(list(foreign)))
    # Counts are already aggregated per task, so repartition first to skip Spark's map-side aggregation.
    partials = partials.repartition("language", "gram")
    top_order = store(
        partials.groupBy("language", "gram").agg(F.sum("count").alias("count")), "grams"
    )
    # Lower orders use continuation counts: the number of distinct bytes preceding each n-gram.
    suffixes = top_order.withColumn("length", explode(sequence(lit(2), lit(order))))
    suffixes = suffixes.select(
        "language", "length", _last_bytes("gram", "length").alias("gram")
    ).distinct()
    lower_ngram = _last_bytes("gram", "length - 1").alias("gram")
    lower_orders = suffixes.groupBy(
        "language", expr("length - 1 as order"), lower_ngram
    )
    counts = store(
        lower_orders.count().unionByName(top_order.withColumn("order", lit(order))),
        "adjusted-counts",
    )

    # At most 256 n-grams share a context. It goes first because sorting is fastest with a selective leading key.
    context_window = Window.partitionBy(shiftright("gram", 8), "language", "order")
    discount = discount_for_count(trust_singletons)
    total = F.sum("count").over(context_window)
    model = counts.join(
        store(discounts_by_order(counts), "discounts"), ["language", "order"]
    ).select(
        "language",
        "order",
        "gram",
        ((col("count") - discount) / total).cast("float").alias("own"),
        (F.sum(discount).over(context_window) / total).cast("float").alias("backoff"),
    )
    # A context whose n-grams are all discounted to zero backs off fully, just like an unseen context.
    return store(model.filter("own > 0"), "language-model")


def _hash_ngrams(
    language: np.ndarray, order: np.ndarray | int, ngrams: np.ndarray
) -> np.ndarray:
    """Hash n-grams to 64-bit keys that are collision-free within a language."""
    return mix64((ngrams | np.int64(order) << 56).view(np.uint64)) ^ language.view(
        np.uint64
    )


@dataclass(frozen=True)
class HashArray:
    """A lookup table stored as parallel arrays of sorted 64-bit hashes and their values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes, unique_indices = np.unique(hashes, return_index=True)
        return cls(hashes, values[unique_indices])

    @cached_property
    def _first_places(self) -> tuple[int, np.ndarray]:
        """The right shift that extracts a hash's prefix, and the start offset of each prefix."""
        bits = len(self.hashes).bit_length()
        offsets = lengths_to_offsets(
            np.bincount((self.hashes >> 64 - bits).view(np.int64), minlength=2**bits)
        )
        return 64 - bits, offsets.clip(max=len(self.hashes) - 1, out=offsets).astype(
            np.int32
        )

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), float(default))
        # Hashes are uniformly distributed, so a few linear probes from the prefix offset resolve nearly all lookups.
        shift, prefix_offsets = self._first_places
        indices = prefix_offsets.take((hashes >> shift).view(np.int64)).astype(np.int64)
        candidates = self.hashes.take(indices)
        unresolved = np.flatnonzero(candidates < hashes)
        for _ in range(_STEPS_BEFORE_SEARCH):
            indices[unresolved] += 1
            candidates[unresolved] = self.hashes.take(indices[unresolved], mode="clip")
            unresolved = unresolved[candidates[unresolved] < hashes[unresolved]]
        indices[unresolved] = np.searchsorted(self.hashes, hashes[unresolved])
        candidates[unresolved] = self.hashes.take(indices[unresolved], mode="clip")
        return np.where(
            candidates == hashes,
            self.values.take(indices, mode="clip"),
            np.float64(default),
        )


class HashedModel:
    """The output of `estimate` as in-memory lookup tables. Unknown languages get a uniform byte distribution."""

    def __init__(self, rows: pa.Table, order: int):
        language, orders, ngram = (
            rows[name].to_numpy().astype(np.int64)
            for name in ("language", "order", "gram")
        )
        self.order = order
        self.known = {}
        self.backoff = {}
        # Interpolate known n-grams up front, lowest order first. Only unseen n-grams back off at query time.
        for length in range(1, order + 1):
            indices = np.flatnonzero(orders == length)
            discounted_probs, backoff = (
                rows[name].to_numpy()[indices] for name in ("own", "backoff")
            )
            languages = language[indices]
            ngrams = ngram[indices]
            probs = discounted_probs + backoff * self._lower_chances(
                languages, ngrams, length
            )
            self.known[length] = HashArray.of(
                _hash_ngrams(languages, length, ngrams), probs
            )
            self.backoff[length] = HashArray.of(
                _hash_ngrams(languages, length, ngrams >> 8), backoff
            )

    def _lower_chances(
        self, languages: np.ndarray, ngrams: np.ndarray, order: int
    ) -> np.ndarray:
        return self._chances(languages, ngrams & 256 ** (order - 1) - 1, order - 1)

    def _chances(
        self, languages: np.ndarray, ngrams: np.ndarray, order: int
    ) -> np.ndarray:
        if not order or not len(ngrams):
            return np.full(len(ngrams), 1 / 256)
        probs = self.known[order].get(_hash_ngrams(languages, order, ngrams), -1)
        unseen = np.flatnonzero(probs < 0)
        languages = languages[unseen]
        ngrams = ngrams[unseen]
        backoff = self.backoff[order].get(
            _hash_ngrams(languages, order, ngrams >> 8), 1
        )
        probs[unseen] = backoff * self._lower_chances(languages, ngrams, order)
        return probs

    def chances(self, language: int, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the conditional probability of each n-gram's last byte given its context."""
        return self._chances(np.full(len(ngrams), language), ngrams, order)

    def perplexities(self, docs: pa.RecordBatch) -> np.ndarray:
        """Return per-byte perplexity for (language, text) rows. The end marker counts as a byte, and NULL as empty."""
        result = np.empty(len(docs))
        for language, rows in _group_by_language(docs["language"]):
            ngrams, offsets = _extract_ngrams(docs["text"].take(rows), self.order)
            codes, unique_indices = factorize(ngrams, len(ngrams) // _USUAL_REPEATS)
            log_probs = np.log(
                self.chances(language, ngrams[unique_indices], self.order)
            ).take(codes)
            result[rows] = np.exp(
                -np.add.reduceat(log_probs, offsets[:-1]) / np.diff(offsets)
            )
        return result


def _required_ngrams(block: pa.Table, order: int) -> Columns:
    """Return (block, language, order, gram) for the block's distinct n-grams of all orders."""
    ngrams_by_language = defaultdict(list)
    for languages, ngrams, _ in _count_ngrams(slice_batches(block.to_batches()), order):
        ngrams_by_language[languages[0]].append(ngrams)
    required = []
    for language, parts in ngrams_by_language.items():
        ngrams = np.concatenate(parts)
        for length in range(order, 0, -1):
            ngrams = pa.array(ngrams & 256**length - 1).unique().to_numpy()
            required.append(
                np.stack(
                    np.broadcast_arrays(
                        block["block"][0].as_py(), language, length, ngrams
                    )
                )
            )
    return list(np.concatenate(required, axis=1))


def map_with_model(
    docs: DataFrame,
    model: DataFrame,
    batch_fn: Callable[[pa.RecordBatch, HashedModel], Columns],
    schema: str,
    broadcast_bytes: int = 2**26,
    block_bytes: int = 2**25,
) -> DataFrame:
    """Apply `batch_fn` to batches of (doc_id, lang, language, text), passing the model entries each needs.

    A model of up to `broadcast_bytes` is broadcast. A larger one stays distributed: the documents are
    hash-partitioned into blocks, and each block is joined with the entries for its distinct n-grams.
    Both strategies produce the same probabilities.
    """
    docs = docs.select(doc_id(), "lang", language_hash(), "text")
    num_entries, order = model.agg(
        F.count("*"), coalesce(F.max("order"), lit(1))
    ).first()
    if num_entries * _ENTRY_BYTES <= broadcast_bytes:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            HashedModel(model.toArrow(), order)
        )
        return map_slices(
            docs, lambda batch: batch_fn(batch, broadcast_model.value), schema
        )

    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + _ENTRY_BYTES)).first()[
            0
        ]
        or 0
    )
    docs = docs.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(total_bytes // block_bytes + 1))
    )
    extract_fn = partial(_required_ngrams, order=order)
    required = map_groups(
        docs,
        ["block"],
        extract_fn,
        "block bigint, language bigint, order int, gram bigint",
    )
    required = store(required, "wanted-grams")
    context = shiftright("gram", 8).alias("context")
    backoffs = store(
        model.select("language", "order", context, "backoff").distinct(), "backoffs"
    )
    shards = required.select("*", context).join(
        backoffs, ["language", "order", "context"]
    )
    shards = shards.join(
        model.drop("backoff"), ["language", "order", "gram"], "left"
    ).fillna(0, ["own"])

    def process_block(block: pa.Table, shard: pa.Table) -> Iterator[Columns]:
        block_model = HashedModel(shard, order)
        return (
            batch_fn(batch, block_model) for batch in slice_batches(block.to_batches())
        )

    return map_group_pairs(
        docs, store(shards, "block-models"), "block", process_block, schema
    )
