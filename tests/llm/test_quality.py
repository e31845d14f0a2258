"""All natural-looking and low-quality text in these tests is synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shoptrail.llm import kneser_ney, word_model, working
from shoptrail.llm.quality import (
    QualityRules,
    evaluate_quality,
    compute_metrics,
    perplexity_bands,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def expected_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def extract_byte_ngrams(text: str | None, order: int) -> list[bytes]:
    padded = b"\xfe" * (order - 1) + (text or "").encode() + b"\xff"
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def fit_reference_ngram_model(texts: list[str], order: int):
    """Fit an interpolated modified Kneser-Ney model and return a function that computes a text's perplexity."""
    counts = {
        order: Counter(
            ngram for text in texts for ngram in extract_byte_ngrams(text, order)
        )
    }
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])
    discounts = {}
    counts_by_context = defaultdict(list)
    for length, ngrams in counts.items():
        n = Counter(ngrams.values())
        estimates = [
            (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[1] and n[k]
                else 0
            )
            for k in (1, 2, 3)
        ]
        discounts[length] = (
            [0, *estimates]
            if all(0 < d < k for k, d in enumerate(estimates, 1))
            else [0, 0.5, 1, 1.5]
        )
        for ngram, count in ngrams.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        backoff = probability(ngram[1:]) if len(ngram) > 1 else 1 / 256
        if not (observed := counts_by_context[ngram[:-1]]):
            return backoff
        count = counts[len(ngram)][ngram]
        discount = discounts[len(ngram)]
        return (
            count
            - discount[min(count, 3)]
            + backoff * sum(discount[min(c, 3)] for c in observed)
        ) / sum(observed)

    return lambda text: math.exp(
        -np.mean(
            [math.log(probability(ngram)) for ngram in extract_byte_ngrams(text, order)]
        )
    )


def extract_word_bigrams(text: str | None) -> list[tuple[str, str]]:
    words = ["", *split_words(text), ""]
    return list(zip(words, words[1:]))


def fit_reference_word_model(texts: list[str], trust_singletons: bool):
    """Return a function that computes a text's Kneser-Ney word bigram and smoothed unigram perplexities."""

    def fit_smoothed(counts):
        n = Counter(counts.values())
        estimates = [
            (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[1] and n[k]
                else 0
            )
            for k in (1, 2, 3)
        ]
        discount = (
            [0, *estimates]
            if all(0 < d < k for k, d in enumerate(estimates, 1))
            else [0, 0.5, 1, 1.5]
        )
        discount[1] = discount[1] if trust_singletons else 1
        totals, backoff_mass = Counter(), Counter()
        for (context, _), count in counts.items():
            totals[context] += count
            backoff_mass[context] += discount[min(count, 3)]

        def probability(context, word, backoff=1 / (len(counts) + 1)):
            discounted = counts[context, word] - discount[min(counts[context, word], 3)]
            return (
                (discounted + backoff * backoff_mass[context]) / totals[context]
                if totals[context]
                else backoff
            )

        return probability

    bigrams = [bigram for text in texts for bigram in extract_word_bigrams(text)]
    p_bigram = fit_smoothed(Counter(bigrams))
    p_continuation, p_unigram = (
        fit_smoothed(Counter((None, word) for _, word in pairs))
        for pairs in (set(bigrams), bigrams)
    )

    def compute_perplexities(text):
        probs = [
            (p_bigram(context, word, p_continuation(None, word)), p_unigram(None, word))
            for context, word in extract_word_bigrams(text)
        ]
        return tuple(np.exp(-np.log(probs).mean(axis=0)))

    return compute_perplexities


@pytest.fixture(scope="module")
def corpora():
    rng = random.Random(1)
    noise = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé ", k=400)) for _ in range(30)
    ]
    return {
        "en": [" ".join(generate_words(rng, 60)) for _ in range(30)] + EDGE_CASE_TEXTS,
        None: noise,
    }


@pytest.fixture(scope="module")
def model(spark, corpora):
    rows = [
        {"text": text, "lang": lang}
        for lang, texts in corpora.items()
        for text in texts
    ]
    return kneser_ney.estimate(documents(spark, rows), order=3)


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 0, "block_bytes": 3000}])
def test_metrics_match_reference_model_and_counts(spark, corpora, model, limits):
    texts = [*corpora["en"][-20:], corpora[None][0], "Unseen ¶ text"]
    rows = [
        {"text": text, "lang": lang}
        for lang in ("en", None, "unknown")
        for text in texts
    ]
    models = {
        lang: fit_reference_ngram_model(texts, 3) for lang, texts in corpora.items()
    } | {"unknown": lambda text: 256}
    actual = collect_by_id(
        compute_metrics(documents(spark, rows), model, **limits),
        *COUNT_COLUMNS,
        "perplexity",
    )
    for doc_id, row in enumerate(rows):
        assert actual[doc_id] == (
            *expected_counts(row["text"]),
            pytest.approx(models[row["lang"]](row["text"]), rel=1e-5),
        )


def test_probabilities_sum_to_one_for_each_context(model):
    table = model.toArrow()
    for context in (b"ka", b"a ", b"\xfe\xfe", b"??"):
        ngrams = int.from_bytes(context) * 256 + np.arange(256)
        assert kneser_ney.HashedModel(table, 3).chances(
            table["language"][0].as_py(), ngrams, 3
        ).sum() == pytest.approx(1)


def test_known_ngram_requires_one_lookup(corpora, model, monkeypatch):
    table = model.filter("language = xxhash64('en')").toArrow()
    text = corpora["en"][0]
    hashed_model = kneser_ney.HashedModel(table, 3)
    lookups = []
    original_get = kneser_ney.HashArray.get

    def spy_get(array, hashes, default):
        lookups.extend(hashes)
        return original_get(array, hashes, default)

    monkeypatch.setattr(kneser_ney.HashArray, "get", spy_get)
    actual = hashed_model.perplexities(
        pa.record_batch({"language": [table["language"][0].as_py()], "text": [text]})
    )
    assert actual[0] == pytest.approx(
        fit_reference_ngram_model(corpora["en"], 3)(text), rel=1e-5
    )
    assert len(lookups) == len(set(extract_byte_ngrams(text, 3)))


@pytest.mark.parametrize(
    "held", [[], [0], [2**64 - 1], [*range(0, 200, 2), 2**63], range(5, 2**64, 2**58)]
)
def test_hash_lookup_handles_any_key_distribution(held):
    values = {key: float(i) for i, key in enumerate(held)}
    array = kneser_ney.HashArray.of(
        np.array(list(values), np.uint64), np.array(list(values.values()))
    )
    lookup_keys = [*values, *range(210), 2**63 + 1, 2**64 - 1]
    assert array.get(np.array(lookup_keys, np.uint64), -1).tolist() == [
        values.get(key, -1) for key in lookup_keys
    ]


@pytest.mark.parametrize("order", range(2, kneser_ney.MAX_ORDER + 1))
def test_ngram_counts_are_complete_across_buffer_flushes(corpora, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "_PENDING_GRAMS", 1000)
    texts = [*corpora[None], "a", "", None, "é", "abc", *corpora["en"]]
    rows = [{"language": i % 2, "text": text} for i, text in enumerate(texts)]
    batches = (
        pa.RecordBatch.from_pylist(rows[start : start + 6])
        for start in range(0, len(rows), 6)
    )
    actual = Counter()
    for columns in kneser_ney._count_ngrams(batches, order):
        actual.update(
            {
                (language, ngram): count
                for language, ngram, count in np.stack(columns, axis=1).tolist()
            }
        )
    ngrams = (
        (row["language"], int.from_bytes(ngram))
        for row in rows
        for ngram in extract_byte_ngrams(row["text"], order)
    )
    assert actual == Counter(ngrams)


def test_perplexity_band_is_two_sided_and_per_language(spark):
    rng = random.Random(2)

    def generate_noise():
        return " ".join("".join(rng.choices("bcfghjqwxz", k=6)) for _ in range(100))

    typical = [" ".join(generate_words(rng, 200)) for _ in range(100)] + [
        {"text": generate_noise(), "lang": None} for _ in range(100)
    ]
    stuffed = " ".join(f"{'buycheap' * 8}{word}" for word in generate_words(rng, 60))
    outliers = [
        generate_noise(),
        " | ".join(generate_words(rng, 100)),
        stuffed,
        " ".join(generate_words(rng, 49)),
        " ".join(generate_words(rng, 40) * 2),
        None,
    ]
    actual = collect_by_id(
        evaluate_quality(documents(spark, typical + outliers)),
        "base_failed",
        "kept",
        "perplexity",
        "lowest",
    )
    assert all(actual[doc_id][:2] == (False, True) for doc_id in range(200))
    assert [actual[200 + i][:2] for i in range(6)] == [(False, False)] * 3 + [
        (True, False)
    ] * 3
    assert [actual[doc_id][2] < actual[doc_id][3] for doc_id in (200, 201, 202)] == [
        False,
        False,
        True,
    ]


def test_boilerplate_does_not_loosen_upper_perplexity_bound(spark):
    rows = [("en", 2.0)] * 15 + [("en", 4.0)] * 25 + [("rare", 4.0)] * 19
    bands = perplexity_bands(
        spark.createDataFrame(rows, "lang string, perplexity double"), QualityRules()
    )
    # Quartiles are computed on log perplexities rounded to four decimal places.
    assert dict(bands.select("lang", "highest").collect()) == {
        "en": pytest.approx(8.0, rel=1e-4)
    }


def test_boilerplate_does_not_loosen_lower_perplexity_bound(spark):
    rows = [("en", 1.2)] * 15 + [("en", 5.0)] * 30
    bands = perplexity_bands(
        spark.createDataFrame(rows, "lang string, perplexity double"), QualityRules()
    )
    assert bands.first().lowest == pytest.approx(2.5, rel=1e-4)


def test_verdicts_are_unchanged_when_a_third_of_rows_are_duplicates(spark):
    rng = random.Random(3)
    # Synthetic examples of gibberish and keyword stuffing.
    gibberish = " ".join("".join(rng.choices("bcfghjqwxz", k=6)) for _ in range(100))
    stuffed = " ".join(f"{'buycheap' * 8}{word}" for word in generate_words(rng, 60))
    texts = [
        *(" ".join(generate_words(rng, 200)) for _ in range(100)),
        gibberish,
        stuffed,
    ]
    columns = ("kept", "perplexity", "lowest", "highest")
    baseline = collect_by_id(evaluate_quality(documents(spark, texts)), *columns)
    assert [baseline[doc_id][0] for doc_id in range(102)] == [True] * 100 + [False] * 2
    assert baseline[100][1] > baseline[100][3] and baseline[101][1] < baseline[101][2]
    for duplicated_id in (0, 100):
        actual = collect_by_id(
            evaluate_quality(documents(spark, texts + [texts[duplicated_id]] * 51)),
            *columns,
        )
        for doc_id, original_id in enumerate([*range(102), *[duplicated_id] * 51]):
            assert actual[doc_id] == pytest.approx(baseline[original_id])


def test_rejects_text_with_shuffled_words(spark):
    rng = random.Random(4)
    # Build a synthetic language from fixed phrases, then shuffle the words of one document.
    phrases = [
        " ".join(f"{word}dorren" for word in generate_words(rng, 3)) for _ in range(300)
    ]
    typical = [
        " ".join([*rng.choices(phrases, k=40), *generate_words(rng, rng.randrange(80))])
        for _ in range(100)
    ]
    shuffled = " ".join(rng.sample(words := typical[0].split(), len(words)))
    actual = collect_by_id(
        evaluate_quality(documents(spark, [*typical, shuffled])),
        "kept",
        "lowest",
        "perplexity",
        "highest",
    )
    assert [actual[doc_id][0] for doc_id in range(101)] == [True] * 100 + [False]
    assert actual[100][1] < actual[100][2] < actual[100][3]


@pytest.mark.parametrize(
    ("trust_singletons", "shard_bytes", "entries"),
    [(False, 1500, 50), (True, 2**24, 0)],
)
def test_word_perplexities_match_reference_model_regardless_of_sharding(
    spark, corpora, trust_singletons, shard_bytes, entries
):
    train_texts = {
        lang: [*texts, *(text[:200] for text in texts[:9])]
        for lang, texts in corpora.items()
    }
    train_df = documents(
        spark,
        [
            {"text": text, "lang": lang}
            for lang, texts in train_texts.items()
            for text in texts
        ],
    )
    texts = [*corpora["en"], corpora["en"][0], corpora[None][0], "Unseen ¶ text"]
    rows = [
        {"text": text, "lang": lang}
        for lang in ("en", None, "unknown")
        for text in texts
    ]
    fitted_model = word_model.estimate(train_df, trust_singletons, shard_bytes)
    scores = word_model.perplexities(
        documents(spark, rows), fitted_model, shard_bytes, entries
    ).collect()
    actual = {
        (lang, bytes(digest)): tuple(perplexities)
        for lang, digest, *perplexities in scores
    }
    models = {
        lang: fit_reference_word_model(texts, trust_singletons)
        for lang, texts in train_texts.items()
    }
    assert len(actual) == len(scores)
    for row in rows:
        expected = models[row["lang"]](row["text"]) if row["lang"] in models else (1, 1)
        digest = xxhash.xxh3_128_digest((row["text"] or "").encode())
        assert actual[row["lang"], digest] == pytest.approx(expected, rel=1e-5)


def test_bigram_counting_handles_a_pass_with_no_bigrams_from_a_task():
    batch = pa.record_batch({"language": [7], "text": ["one one one"]})
    bigram_counts = []
    for pass_index in range(4):
        (columns,) = word_model._partition_bigrams(
            iter([batch]), np.array([], np.int64), word_model._Wave(pass_index, 2, 1)
        )
        shard_table = pa.table(
            list(columns), ["shard", "language", "context", "word", "count"]
        )
        _, contexts, _, counts, _ = word_model._count_shard(shard_table, least=1)
        bigram_counts.extend(counts[np.array(contexts.is_valid())])
    assert sorted(bigram_counts) == [1, 1, 2]


def test_singleton_bigrams_are_not_written_to_intermediate_tables(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(f"w{rng.randrange(300)}" for _ in range(200)) for _ in range(100)]
    row_counts = []
    original_write = working.write_table

    def spy_write(rows, path):
        row_counts.append((stored_df := original_write(rows, path)).count())
        return stored_df

    monkeypatch.setattr(working, "write_table", spy_write)
    assert (
        evaluate_quality(documents(spark, texts), order=2)
        .filter("kept and word_perplexity > 1")
        .count()
        == 100
    )
    assert (
        max(row_counts)
        < len({bigram for text in texts for bigram in extract_word_bigrams(text)}) / 4
    )
