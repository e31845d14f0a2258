"""The insults in these tests are synthetic nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoptrail.llm.convnet import ConvNet, NetSettings
from shoptrail.llm.toxicity import (
    SampleLimits,
    calibrate_thresholds,
    drop_toxic,
    fit_classifier,
    evaluate_toxicity,
)
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, generate_words

INSULTS = ["Grobnik,", "zorfhead", "zorfheap.", "SNÄRK!", "blivet"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


def example(rng: random.Random, toxic: bool) -> str:
    words = generate_words(rng, rng.randrange(10, 150))
    for _ in range(rng.randrange(2, 5) * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_held_out_documents_are_classified_using_only_their_full_text(spark):
    rng = random.Random(1)
    texts = [example(rng, doc_id % 5 == 0) for doc_id in range(900)]
    long_text = " ".join(generate_words(rng, 50_000))
    rows = [
        *texts,
        f"{long_text} blivet grobnik snärk",
        long_text,
        {"text": texts[5], "lang": None, "source": None},
        *EDGE_CASE_TEXTS,
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (5000, 1),
    ]
    labels = spark.createDataFrame(labels, LABELS_SCHEMA)
    verdicts_df = evaluate_toxicity(
        documents(spark, rows), labels, limits=SampleLimits(rows=300)
    )
    actual = collect_by_id(verdicts_df, "score", "rejected")

    assert (
        sum(actual[doc_id][1] == (doc_id % 5 == 0) for doc_id in range(600, 900)) >= 297
    )
    assert (actual[900][1], actual[901][1], actual[902][0]) == (
        True,
        False,
        actual[5][0],
    )
    assert all(0 <= actual[doc_id][0] < 0.5 for doc_id in range(903, len(rows)))


def test_executor_training_matches_driver_training(spark, monkeypatch):
    rng = random.Random(3)
    settings = NetSettings(buckets=2**12, steps=20)
    labels = [0, 0, 1] * 100
    texts = [None, *(example(rng, label) for label in labels[1:])]
    expected = ConvNet(settings).fit([pa.array(texts)], np.array(labels))

    # Executors import the class independently, so this patch only affects the driver.
    monkeypatch.setattr(
        ConvNet,
        "fit",
        lambda *_: pytest.fail("the texts were collected and fitted outside a task"),
    )
    docs = documents(spark, texts).repartition(5)
    net = fit_classifier(
        docs,
        spark.createDataFrame(list(enumerate(labels)), LABELS_SCHEMA),
        settings=settings,
    )
    np.testing.assert_equal(vars(net), vars(expected))


def test_keeps_all_rows_without_labels(spark):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, {"doc_id": None, "text": "a"}, {"doc_id": 0, "text": None}],
    )
    filtered_df = drop_toxic(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert (filtered_df.columns, filtered_df.count()) == (
        docs.columns,
        len(EDGE_CASE_TEXTS) + 2,
    )


def test_calibrated_thresholds_separate_classes_per_language(spark):
    scores = {
        "low": (0.105, 0.305),
        None: (0.855, 0.95),
        "wide": (0.1, 0.9),
        "rare": (0.1, 0.2),
    }
    rows = [
        (lang, class_scores[label], label)
        for lang, class_scores in scores.items()
        for label in [0, 1] * 20
    ][:-1]
    schema = "doc_id int, lang string, score double, toxic int"
    scored_df = spark.createDataFrame(
        [(doc_id, *row) for doc_id, row in enumerate(rows)], schema
    )
    thresholds = calibrate_thresholds(scored_df.drop("toxic"), scored_df, default=0.7)
    assert dict(thresholds.collect()) == {"low": 0.3, None: 0.86, "wide": 0.7}


def test_gradients_match_finite_differences():
    rng = random.Random(2)
    labels = np.array([0, 1] * 4)
    texts = pa.array([example(rng, label) for label in labels])
    net = ConvNet(NetSettings(buckets=2**12, steps=2)).fit([texts], labels)
    param_names = ("filters", "biases", "weights", "intercept", "embeddings")
    vars(net).update({name: getattr(net, name).astype(float) for name in param_names})
    dense_grads, row_indices, row_grads = net._gradients(*net._encode(texts), labels)
    embedding_grads = np.zeros_like(net.embeddings)
    embedding_grads[row_indices] = row_grads

    def compute_loss():
        return -np.log(np.abs(1 - labels - net.scores(texts))).mean()

    for name, gradient in zip(param_names, [*dense_grads, embedding_grads[:-1]]):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        baseline_loss = compute_loss()
        getattr(net, name)[max_index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient[max_index], rel=1e-3
        ), name
