"""Quality filtering by n-gram perplexity, applied after two heuristic rules on length and repetition.

Under a language's model, gibberish and markup have much higher perplexity than prose, and keyword stuffing
much lower, so each language gets an accepted band around its typical perplexity. Markup symbols are excluded
from the models' alphabet so that a markup-heavy corpus does not make them look normal.

A byte-level model cannot detect junk made of ordinary words, so a word-level model adds its own thresholds.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile,
    when,
    xxhash64,
)

from shoptrail.llm import kneser_ney, word_model
from shoptrail.llm.numbering import factorize
from shoptrail.llm.tasks import Columns
from shoptrail.llm.words import Words, ngram_hashes, text_digests
from shoptrail.llm.working import store, materialize_result
from shoptrail.operators.skew import broadcast_if_small

SYMBOLS = b"#*$%&|<>"
_NON_SYMBOL_BYTES = bytes(byte for byte in range(256) if byte not in SYMBOLS)
_REPEAT_WORDS = 3
_METRICS_SCHEMA = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, lang string, digest binary, perplexity double"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A language's band runs from Q1 - `below` * IQR to Q3 + `above` * IQR of its log perplexity. Widespread
    boilerplate inflates the IQR, so the lower bound is at least `min_ratio` times the median perplexity and
    the upper bound is at most `max_ratio` times the upper quartile. A language has no band if fewer than
    `least_documents` distinct texts pass the heuristic rules.

    A text's order gain is its unigram perplexity divided by its word perplexity. A gain below one means its
    words are more likely as independent draws than in their actual order. Such a text is rejected if the
    language's lower-quartile gain is at least `telling_gain`. A text is also rejected if its unigram perplexity
    is below `min_unigram_ratio` times the median, which means it contains only the most frequent words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    below: float = 6.0
    above: float = 15.0
    max_ratio: float = 2.0
    least_documents: int = 20
    min_ratio: float = 0.5
    telling_gain: float = 1.2
    min_unigram_ratio: float = 0.1


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram occurring more than once in that text."""
    starts = words.window_starts(_REPEAT_WORDS)
    keys = (
        ngram_hashes(words.hashes(), _REPEAT_WORDS)
        + words.text_numbers().astype(np.uint64)
    )[starts]
    codes, _ = factorize(keys, len(keys))
    covered = np.zeros(len(words.starts), bool)
    covered[starts[np.bincount(codes)[codes] > 1, None] + np.arange(_REPEAT_WORDS)] = (
        True
    )
    return words.sum_by_text(covered)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _compute_batch_metrics(
    docs: pa.RecordBatch, model: kneser_ney.HashedModel
) -> Columns:
    words = Words.of(docs["text"])
    texts = docs["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
    whitespace_counts = np.array([len(text) for text in texts]) - words.sum_by_text(
        words.ends - words.starts
    )
    return (
        docs["doc_id"],
        words.counts,
        pc.utf8_length(docs["text"]).fill_null(0).to_numpy() - whitespace_counts,
        [len(text.translate(None, _NON_SYMBOL_BYTES)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
        docs["lang"],
        text_digests(docs["text"]),
        model.perplexities(docs),
    )


def compute_metrics(docs: DataFrame, model: DataFrame, **limits: int) -> DataFrame:
    """Compute text statistics and perplexity for each row. `limits` are passed to `kneser_ney.map_with_model`."""
    return kneser_ney.map_with_model(
        docs, model, _compute_batch_metrics, _METRICS_SCHEMA, **limits
    )


def perplexity_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the perplexity bounds (lang, lowest, highest) from all input rows.

    Rounding keeps the histogram used for the exact quartiles small.
    """
    quartiles = percentile(F.round(log("perplexity"), 4), [0.25, 0.5, 0.75])
    lang_stats = metrics.groupBy("lang").agg(
        quartiles.alias("quartiles"), count("*").alias("documents")
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    iqr = greatest(q3 - q1, lit(0.01))
    return lang_stats.filter(col("documents") >= rules.least_documents).select(
        "lang",
        greatest(exp(q1 - rules.below * iqr), rules.min_ratio * exp(median)).alias(
            "lowest"
        ),
        least(exp(q3 + rules.above * iqr), rules.max_ratio * exp(q3)).alias("highest"),
    )


def word_bands(scores: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the word-model thresholds (lang, lowest_gain, lowest_unigram) from all input rows."""
    q1_gain = exp(percentile(F.round(log("order_gain"), 4), 0.25))
    median_unigram = exp(percentile(F.round(log("unigram_perplexity"), 4), 0.5))
    lang_stats = scores.groupBy("lang").agg(
        when(q1_gain >= rules.telling_gain, 1.0).otherwise(0.0).alias("lowest_gain"),
        (rules.min_unigram_ratio * median_unigram).alias("lowest_unigram"),
        count("*").alias("documents"),
    )
    return lang_stats.filter(col("documents") >= rules.least_documents).drop(
        "documents"
    )


def _join_by_language(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left join on `keys` and `lang` using null-safe equality."""
    # `lang` goes last because the join sorts fastest when its first key is the most selective.
    aliases = {key: f"other_{key}" for key in (*keys, "lang")}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return the distinct (lang, text) pairs.

    Only texts with a duplicate hash are compared and materialized; the rest are read directly from the source.
    """
    hashed = docs.select("lang", "text", xxhash64("lang", "text").alias("hash"))
    dup_hashes = hashed.groupBy("hash").count().filter("count > 1").select("hash")
    dup_hashes = broadcast_if_small(store(dup_hashes, "repeated-hashes"))
    deduped = store(
        hashed.join(dup_hashes, "hash", "left_semi").select("lang", "text").distinct(),
        "copied-texts",
    )
    return (
        hashed.join(dup_hashes, "hash", "left_anti")
        .select("lang", "text")
        .union(deduped)
    )


def evaluate_quality(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = 5,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the quality metrics, language band and `kept` flag for each row of `docs` (doc_id, text, lang).

    The models are trained on all of `reference`, which defaults to `docs`. `base_failed` flags texts
    that are too short or too repetitive, which always includes NULL and empty texts. A NULL `lang` is
    treated as its own language, and other columns are ignored. Duplicate texts are each evaluated but
    count only once in their language's model and band, so they do not affect which texts are kept.
    """
    has_reference = reference is not None
    spark = docs.sparkSession
    texts = _deduplicate_texts(reference if has_reference else docs)
    fit_byte_lm = partial(
        kneser_ney.estimate, texts, order, SYMBOLS, trust_singletons=has_reference
    )
    byte_lm = materialize_result(spark, fit_byte_lm, "byte-model")
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | too_repetitive
    metrics = store(
        compute_metrics(docs, byte_lm).withColumn("base_failed", base_failed),
        "measures",
    )
    word_lm = word_model.estimate(texts, trust_singletons=has_reference)
    scores = materialize_result(
        spark, lambda: word_model.perplexities(docs, word_lm), "word-scores"
    )
    scores = scores.withColumn(
        "order_gain", col("unigram_perplexity") / col("word_perplexity")
    )
    metrics = _join_by_language(metrics, scores, "digest")
    score_aggs = (
        F.min(name).alias(name)
        for name in ("perplexity", "order_gain", "unigram_perplexity")
    )
    baseline = store(
        metrics.filter("not base_failed").groupBy("lang", "digest").agg(*score_aggs),
        "usual",
    )
    bands = store(
        _join_by_language(
            perplexity_bands(baseline, rules), word_bands(baseline, rules)
        ),
        "bands",
    )
    in_band = col("perplexity").between(col("lowest"), col("highest"))
    in_band &= (col("order_gain") >= col("lowest_gain")) & (
        col("unigram_perplexity") >= col("lowest_unigram")
    )
    with_bands = _join_by_language(metrics, bands).drop("digest")
    return with_bands.withColumn(
        "kept", ~col("base_failed") & coalesce(in_band, lit(True))
    )
