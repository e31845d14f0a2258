"""Per-language interpolated modified Kneser-Ney models over all unigrams and bigrams.

Words are 64-bit hashes, and a context hash also encodes the language. A text's log probability is a
sum: its language's log floor probability for every word, plus a term for each unigram and bigram in
the model. Texts are therefore never shuffled. Instead, lists of their hashes are sent to the shards of
the model, which grows with the corpus and stays distributed. Each list is packed into one binary value,
which Spark copies in a single operation.

Hashes take more space than compressed text, so a large corpus is read in several passes (waves). Each
wave shuffles a subset of the hashes and frees its shuffle files before the next one starts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    log,
    octet_length,
    pmod,
    shiftright,
    struct,
    when,
)

from shoptrail.llm.kneser_ney import (
    discount_for_count,
    discounts_by_order,
    language_hash,
)
from shoptrail.llm.numbering import factorize
from shoptrail.llm.tasks import (
    Columns,
    map_group_pairs,
    map_groups,
    map_slices,
    map_tasks,
)
from shoptrail.llm.words import Words, lengths_to_offsets, text_digests, utf8_buffers
from shoptrail.llm.working import store, materialize_parts
from shoptrail.operators.skew import broadcast_if_small

# Sentinel word hash that marks the start and end of a text.
_BOUNDARY_HASH = 0x243F6A8885A308D3
_ROW_BYTES = 24
_WAVE_BITS = 2
_MAX_SINGLE_WAVE_SHARDS = 16
_SLICES_PER_CHUNK = 8
# Number of most frequent words tracked per shard. No other word can fill more than an eighth of a shard.
_COMMON_PER_SHARD = 8
# Models indexed by order: unigram frequency, continuation count (distinct preceding words) and bigram.
_ORDERS = ("frequency", "continuation", "pair")
_TERMS = ("in_order", "alone")
_SUMS_SCHEMA = "lang string, digest binary, words bigint, in_order double, alone double"
_CELL_SCHEMA = f"chunk bigint, texts array<struct<{_SUMS_SCHEMA}>>, row binary"


@dataclass(frozen=True)
class _Wave:
    """One pass over the hashes whose lowest `bits` equal `number`. The other bits partition them into `shards`."""

    number: int
    bits: int
    shards: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return hashes & (2**self.bits - 1) == self.number

    def shard(self, hashes: np.ndarray | int) -> np.ndarray | int:
        return (hashes >> self.bits) % self.shards

    def of(self, df: DataFrame, key: str) -> DataFrame:
        """Filter to the rows in this wave and add a `shard` column."""
        shard = pmod(shiftright(key, self.bits), lit(self.shards))
        return df.where(
            col(key).bitwiseAND(2**self.bits - 1) == self.number
        ).withColumn("shard", shard)


def _plan_waves(docs: DataFrame, shard_bytes: int) -> list[_Wave]:
    """Plan waves that together have one shard per `shard_bytes` of text."""
    total_bytes = (
        docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + _ROW_BYTES)).first()[0]
        or 0
    )
    bits = _WAVE_BITS if total_bytes > _MAX_SINGLE_WAVE_SHARDS * shard_bytes else 0
    return [
        _Wave(index, bits, total_bytes // (shard_bytes << bits) + 1)
        for index in range(2**bits)
    ]


def _chunks(slices: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    while chunk := list(islice(slices, _SLICES_PER_CHUNK)):
        yield chunk


def _argsort_groups(group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort `group_ids`, and each group's offsets in the sorted order."""
    # Downcast because narrow integers sort in linear time.
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    return order, np.append(
        np.flatnonzero(np.diff(group_ids[order], prepend=-1) > 0), len(order)
    )


def _pack_arrays(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the values between consecutive offsets into one binary value each."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _unpack_arrays(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.require(utf8_buffers(packed)[0].view(dtype), requirements="A")


def _lengths(packed_hashes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(packed_hashes).to_numpy() // 8


def _bigram_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return context << 1 ^ word


def _extract_bigrams(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return (language, context, word) arrays covering every word and end-of-text marker, plus per-text offsets."""
    words = Words.of(batch["text"])
    hashes = words.hashes().view(np.int64)
    language = np.repeat(batch["language"].to_numpy(), words.counts + 1)
    context = np.insert(hashes, words.offsets[:-1], _BOUNDARY_HASH) ^ language
    return (
        language,
        context,
        np.insert(hashes, words.offsets[1:], _BOUNDARY_HASH),
        lengths_to_offsets(words.counts + 1),
    )


def _sample_frequent_words(docs: DataFrame, num_shards: int) -> np.ndarray:
    """Return the most frequent words in a roughly shard-sized sample. They affect partitioning, never counts."""

    def count_words(batch: pa.RecordBatch) -> Columns:
        return np.unique(_extract_bigrams(batch)[2], return_counts=True)

    sample = docs.sample(1 / num_shards, seed=0)
    counts = (
        map_slices(sample, count_words, "word bigint, count bigint")
        .groupBy("word")
        .sum("count")
    )
    return (
        counts.orderBy(desc("sum(count)"))
        .limit(_COMMON_PER_SHARD * num_shards)
        .toArrow()["word"]
        .to_numpy()
    )


def _partition_bigrams(
    slices: Iterator[pa.RecordBatch], common: np.ndarray, wave: _Wave
) -> Iterator[Columns]:
    """Yield packed bigram counts sharded by word. `common` words are salted with their context to avoid skew."""
    common = pd.Index(common)

    def extract_wave_bigrams(batch: pa.RecordBatch) -> list[np.ndarray]:
        language, context, word, _ = _extract_bigrams(batch)
        partition_key = np.where(
            common.get_indexer(word) < 0, word, word ^ context >> 1
        )
        in_wave = np.flatnonzero(wave.holds(partition_key))
        return [
            wave.shard(partition_key[in_wave]),
            language[in_wave],
            context[in_wave],
            word[in_wave],
        ]

    for chunk in _chunks(slices):
        shard, language, context, word = map(
            np.concatenate, zip(*map(extract_wave_bigrams, chunk))
        )
        codes, indices = factorize(_bigram_keys(context, word), len(word))
        # Counts of rare bigrams compress better in text order.
        indices = np.flatnonzero(indices[codes] == np.arange(len(codes)))
        order, offsets = _argsort_groups(
            pd.factorize(language[indices], size_hint=1)[0] * wave.shards
            + shard[indices]
        )
        indices = indices[order]
        counts, first_indices = (
            np.bincount(codes)[codes[indices]].astype(np.int32),
            indices[offsets[:-1]],
        )
        packed = (
            _pack_arrays(values, offsets)
            for values in (context[indices], word[indices], counts)
        )
        yield shard[first_indices], language[first_indices], *packed


def _count_shard(cells: pa.Table, least: int) -> Columns:
    """Return counts for bigrams seen `least` or more times, followed by all unigrams with a NULL context.

    Each row also has the number of distinct contexts of its word in this shard.
    """
    language = np.repeat(cells["language"].to_numpy(), _lengths(cells["word"]))
    context, word = (
        _unpack_arrays(cells[name], np.int64) for name in ("context", "word")
    )
    codes, bigram_indices = factorize(_bigram_keys(context, word), len(word))
    bigram_counts = np.bincount(codes, _unpack_arrays(cells["count"], np.int32)).astype(
        np.int64
    )
    language = language[bigram_indices]
    context = context[bigram_indices]
    word = word[bigram_indices]
    codes, unigram_indices = factorize(word ^ language, len(word) // 4)
    frequent_indices = np.flatnonzero(bigram_counts >= least)
    # Bigrams compress better when grouped by word.
    frequent_indices = frequent_indices[np.argsort(codes[frequent_indices])]
    rows = np.concatenate([frequent_indices, unigram_indices])
    counts = np.concatenate(
        [
            bigram_counts[frequent_indices],
            np.bincount(codes, bigram_counts).astype(np.int64),
        ]
    )
    contexts = pa.array(
        context[rows], mask=np.arange(len(rows)) >= len(frequent_indices)
    )
    return language[rows], contexts, word[rows], counts, np.bincount(codes)[codes[rows]]


def _count(
    docs: DataFrame, waves: list[_Wave], least: int
) -> tuple[DataFrame, DataFrame]:
    """Return all unigrams, and the bigrams seen `least` or more times.

    Both have a `count` and the word's number of distinct `contexts`.
    """
    frequent_words = _sample_frequent_words(docs, sum(wave.shards for wave in waves))
    wave_counts = []
    packed_schema = (
        "shard bigint, language bigint, context binary, word binary, count binary"
    )
    counts_schema = (
        "language bigint, context bigint, word bigint, count bigint, contexts bigint"
    )
    for wave in waves:
        packed = map_tasks(
            docs,
            partial(_partition_bigrams, common=frequent_words, wave=wave),
            packed_schema,
        )
        wave_counts.append(
            store(
                map_groups(
                    packed, ["shard"], partial(_count_shard, least=least), counts_schema
                ),
                "word-pairs",
            )
        )
    counts = reduce(DataFrame.union, wave_counts)
    aggregates = (
        F.sum("count").alias("count"),
        F.sum("contexts").alias("contexts"),
        F.count("*").alias("shards"),
    )
    unigrams = store(
        counts.where("context is null").groupBy("language", "word").agg(*aggregates),
        "words",
    )
    salted_words = store(
        unigrams.where("shards > 1").selectExpr(
            "language", "word", "contexts as in_all"
        ),
        "common-words",
    )
    bigrams = counts.where("context is not null").join(
        broadcast_if_small(salted_words), ["language", "word"], "left"
    )
    return unigrams, bigrams.withColumn("contexts", coalesce("in_all", "contexts"))


def _compute_language_stats(
    unigrams: DataFrame, bigrams: DataFrame, trust_singletons: bool
) -> DataFrame:
    """Compute `discounts`, `total` count and out-of-vocabulary `floor` probability per language and order."""
    aliases = "as (order, count, kinds)"
    # Count every bigram as a singleton first, then move those in `bigrams` to their actual count.
    base_counts = unigrams.selectExpr(
        "language",
        f"stack(3, 0, count, 1L, 1, contexts, 1L, 2, 1L, contexts) {aliases}",
    )
    bigram_histogram = bigrams.groupBy("language", "count").agg(F.count("*").alias("n"))
    counts = base_counts.union(
        bigram_histogram.selectExpr(
            "language", f"stack(2, 2, count, n, 2, 1L, -n) {aliases}"
        )
    )
    counts = store(
        counts.groupBy("language", "order", "count").agg(F.sum("kinds").alias("kinds")),
        "word-counts",
    )
    num_types = col("kinds")
    total = expr("sum(kinds * count)")
    floor = (
        F.sum(num_types * discount_for_count(trust_singletons))
        / total
        / (F.sum(num_types) + 1)
    )
    stats = counts.join(discounts_by_order(counts, num_types), ["language", "order"])
    stats = stats.groupBy("language", "order", "discounts").agg(
        total.alias("total"), floor.alias("floor")
    )
    stats_struct = struct("discounts", "total", "floor")
    columns = (
        F.max(when(col("order") == order, stats_struct)).alias(name)
        for order, name in enumerate(_ORDERS)
    )
    return store(stats.groupBy("language").agg(*columns), "word-discounts")


def _entries(
    docs: DataFrame, trust_singletons: bool, shard_bytes: int
) -> Iterator[DataFrame]:
    """Yield the model entries for `estimate`, one part at a time."""

    def apply_discount(order: str, count_col: str) -> Column:
        return col(count_col) - discount_for_count(
            trust_singletons, count_col, f"{order}.discounts"
        )

    def ratio_to_floor(order: str, count_col: str) -> Column:
        return 1 + apply_discount(order, count_col) / col(f"{order}.total") / col(
            f"{order}.floor"
        )

    def build_entries(df: DataFrame, key_expr: str, *factors: Column) -> DataFrame:
        terms = (
            log(factor).cast("float").alias(name)
            for name, factor in zip(_TERMS, factors)
        )
        return df.select(expr(key_expr).alias("key"), "count", *terms)

    # Fully discounted n-grams add nothing to a text's log probability, so they need no entry.
    waves = _plan_waves(docs, shard_bytes)
    min_count = 1 if trust_singletons else 2
    unigrams, bigrams = _count(docs, waves, min_count)
    language_stats = _compute_language_stats(unigrams, bigrams, trust_singletons)
    floors = language_stats.withColumn("count", expr("0L"))
    yield build_entries(
        floors, "language", col("continuation.floor"), col("frequency.floor")
    )

    language_stats = broadcast_if_small(language_stats)
    discounted_totals = (
        bigrams.join(language_stats, "language")
        .groupBy("context")
        .agg(F.sum(apply_discount("pair", "count")).alias("claimed"))
    )
    unigrams = unigrams.where(col("count") >= min_count).withColumn(
        "context", expr("word ^ language")
    )
    backoff_mass = expr("count - coalesce(claimed, 0) as spare")
    unigrams = unigrams.join(discounted_totals, "context", "left").select(
        "language", "context", "count", "contexts", backoff_mass
    )
    unigrams = store(unigrams, "word-contexts")
    # Each word is also the context of the next, so its term includes that context's backoff weight.
    continuation_ratio = ratio_to_floor("continuation", "contexts")
    word_factor = continuation_ratio * col("spare") / col("count")
    yield build_entries(
        unigrams.join(language_stats, "language"),
        "context",
        word_factor,
        ratio_to_floor("frequency", "count"),
    )

    ratio_to_backoff = 1 + apply_discount("pair", "count") / col(
        "spare"
    ) / continuation_ratio / col("continuation.floor")
    for wave in waves:
        part = wave.of(bigrams, "context").join(
            wave.of(unigrams, "context").select("context", "spare"), "context"
        )
        yield build_entries(
            part.join(language_stats, "language"),
            "shiftleft(context, 1) ^ word",
            ratio_to_backoff,
            lit(1),
        )


def estimate(
    docs: DataFrame, trust_singletons: bool = True, shard_bytes: int = 2**22
) -> DataFrame:
    """Fit and materialize the models (key, count, in_order, alone), scanning `docs` (text, lang) several times.

    `in_order` is a log term of the bigram model, and `alone` of the smoothed unigram model. A key identifies
    a unigram or bigram or, when `count` is 0, a language, whose terms are its log floor probabilities.
    """
    docs = docs.select(language_hash(), "text")
    return materialize_parts(
        docs.sparkSession,
        lambda: _entries(docs, trust_singletons, shard_bytes),
        "word-model",
    )


class _TermLookup:
    """In-memory index of entries from `estimate`, for lookups inside tasks."""

    def __init__(self, entries: pa.Table):
        keys = pd.Index(entries["key"].to_numpy())
        is_first = ~keys.duplicated()
        self.keys = keys[is_first]
        self.terms = [entries[name].to_numpy()[is_first] for name in _TERMS]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return a mask of the keys that were found, and the terms for those keys."""
        indices = self.keys.get_indexer(keys)
        found = indices >= 0
        indices = indices.compress(found)
        return found, [terms[indices] for terms in self.terms]


def _most_frequent_entries(model: DataFrame, max_entries: int) -> DataFrame:
    """Return at most `max_entries` entries with the highest counts.

    The collected histogram stays small: a corpus of N words has at most 2 * sqrt(N) distinct counts.
    """
    min_count = 1
    for count, num_entries in sorted(
        model.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if (max_entries := max_entries - num_entries) < 0:
            min_count = count + 1
            break
    return model.where(col("count") >= min_count)


def _build_lookup_requests(
    slices: Iterator[pa.RecordBatch], commonest: Broadcast, wave: _Wave
) -> Iterator[Columns]:
    """For each chunk, yield per-text sums of the broadcast terms, then the remaining keys packed by shard."""
    for chunk_index, chunk in enumerate(_chunks(slices)):
        text_sums = []
        requests = []
        hasher = xxhash.xxh3_64(
            seed=TaskContext.get().partitionId() << 32 | chunk_index
        )
        for batch in chunk:
            _, context, word, offsets = _extract_bigrams(batch)
            keys, word_counts = np.concatenate(
                [context, _bigram_keys(context, word)]
            ), np.diff(offsets)
            in_wave = np.flatnonzero(wave.holds(keys))
            keys, rows = (
                keys[in_wave],
                np.tile(
                    np.repeat(np.arange(len(batch), dtype=np.int32), word_counts), 2
                )[in_wave],
            )
            found, terms = commonest.value.find(keys)
            matched_rows = rows.compress(found)
            sums = [
                pa.array(np.bincount(matched_rows, values, len(batch)), pa.float64())
                for values in terms
            ]
            unmatched = np.flatnonzero(~found)
            requests.append(
                (keys[unmatched], rows[unmatched] + sum(map(len, text_sums)))
            )
            digests = text_digests(batch["text"])
            hasher.update(b"".join(digests) + batch["language"].to_numpy().tobytes())
            columns = [batch["lang"], digests, word_counts * (wave.number == 0), *sums]
            text_sums.append(
                pa.StructArray.from_arrays(
                    columns, ["lang", "digest", "words", *_TERMS]
                )
            )
        chunk_id = hasher.intdigest() >> 1
        text_sums = pa.concat_arrays(text_sums)
        yield [wave.shard(chunk_id)], [b""], [chunk_id], pa.ListArray.from_arrays(
            [0, len(text_sums)], text_sums
        ), [b""]
        keys, rows = map(np.concatenate, zip(*requests))
        order, offsets = _argsort_groups(wave.shard(keys))
        shards = wave.shard(keys[order[offsets[:-1]]])
        keys, rows = (_pack_arrays(values[order], offsets) for values in (keys, rows))
        yield shards, keys, [chunk_id] * len(shards), [[]] * len(shards), rows


def _serve_lookup_requests(asked: pa.Table, entries: pa.Table) -> Iterator[Columns]:
    lookup = _TermLookup(entries)
    for batch in asked.to_batches():
        found, terms = lookup.find(_unpack_arrays(batch["key"], np.int64))
        offsets = lengths_to_offsets(found)[lengths_to_offsets(_lengths(batch["key"]))]
        packed = (
            _pack_arrays(values, offsets)
            for values in (
                _unpack_arrays(batch["row"], np.int32).compress(found),
                *terms,
            )
        )
        yield batch["chunk"], batch["texts"], *packed


def _sum_lookup_results(cells: pa.Table) -> Columns:
    *text_columns, bigram_sums, unigram_sums = (
        pc.list_flatten(cells["texts"]).combine_chunks().flatten()
    )
    sums = [np.array(bigram_sums), np.array(unigram_sums)]
    rows = _unpack_arrays(cells["row"], np.int32)
    for name, totals in zip(_TERMS, sums):
        np.add.at(totals, rows, _unpack_arrays(cells[name], np.float32).astype(float))
    return *text_columns, *sums


def perplexities(
    docs: DataFrame,
    model: DataFrame,
    shard_bytes: int = 2**22,
    broadcast_entries: int = 2**20,
) -> DataFrame:
    """Return (lang, digest, word_perplexity, unigram_perplexity) for each distinct text in `docs` (text, lang).

    Both perplexities are per word, counting the end-of-text marker as a word. `unigram_perplexity` uses
    word frequencies only. The most frequent entries are broadcast to avoid skewed lookups across shards.
    Scores do not depend on `broadcast_entries`.
    """
    docs = docs.select("lang", language_hash(), "text")
    wave_sums = []
    top_entries = _most_frequent_entries(model, broadcast_entries).drop("count")
    top_entries = docs.sparkSession.sparkContext.broadcast(
        _TermLookup(top_entries.toArrow())
    )
    request_schema = f"shard bigint, key binary, {_CELL_SCHEMA}"
    response_schema = f"{_CELL_SCHEMA}, in_order binary, alone binary"
    for wave in _plan_waves(docs, shard_bytes):
        requests = map_tasks(
            docs,
            partial(_build_lookup_requests, commonest=top_entries, wave=wave),
            request_schema,
        )
        responses = map_group_pairs(
            requests,
            wave.of(model.drop("count"), "key"),
            "shard",
            _serve_lookup_requests,
            response_schema,
        )
        wave_sums.append(
            store(
                map_groups(responses, ["chunk"], _sum_lookup_results, _SUMS_SCHEMA),
                "word-sums",
            )
        )
    top_entries.destroy()
    # Duplicate texts scale the sums and word counts equally, so the means are unaffected.
    means = (expr(f"sum({name}) / sum(words) as mean_{name}") for name in _TERMS)
    scores = (
        reduce(DataFrame.union, wave_sums)
        .groupBy("lang", "digest")
        .agg(*means)
        .select("*", language_hash())
    )
    floors = broadcast_if_small(
        model.where("count = 0").withColumnRenamed("key", "language")
    )
    return scores.join(floors, "language", "left").selectExpr(
        "lang",
        "digest",
        "exp(-mean_in_order - zeroifnull(in_order)) as word_perplexity",
        "exp(-mean_alone - zeroifnull(alone)) as unigram_perplexity",
    )
