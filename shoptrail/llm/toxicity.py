"""Toxicity filtering with a supervised convolutional classifier and per-language thresholds."""

import pickle
import zlib
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    explode,
    floor,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from shoptrail.llm.convnet import ConvNet, NetSettings
from shoptrail.llm.corpus import doc_id
from shoptrail.llm.tasks import Columns, map_groups, map_slices
from shoptrail.llm.working import store
from shoptrail.operators.skew import broadcast_if_small

_THRESHOLD_STEPS = 100
_TEXTS_PER_SLICE = 128


@dataclass(frozen=True)
class SampleLimits:
    """Per-class size limits for the training sample. Labelled rows are sampled by hash."""

    rows: int = 5000
    text_bytes: int = 12 * 2**20
    longest_text_bytes: int = 2**18


def is_held_out() -> Column:
    """Return a predicate selecting the third of the documents held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join documents to their valid `toxic` labels (0 or 1). Conflicting labels resolve to toxic."""
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return docs.join(valid_labels, "doc_id")


def _fit_sample(sample: pa.Table, settings: NetSettings) -> Columns:
    """Fit the model and pickle it into one value, compressed because unused embedding buckets are all zeros."""
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    slices = [batch["text"] for batch in sample.to_batches(_TEXTS_PER_SLICE)]
    model = ConvNet(settings).fit(slices, sample["toxic"].to_numpy())
    return [[zlib.compress(pickle.dumps(model), zlib.Z_BEST_SPEED)]]


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: NetSettings = NetSettings(),
) -> ConvNet:
    """Train on the full texts of a bounded sample of the documents in `labels` (doc_id, toxic).

    Training needs several times the sample's size in memory, so it runs on an executor and only the
    weights are collected.
    """
    labelled = _join_labels(docs.select("doc_id"), labels).distinct()
    sort_key = xxhash64("doc_id", lit(settings.seed))
    window = Window.partitionBy("toxic").orderBy(sort_key)
    clean, toxic = (
        labelled.filter(col("toxic") == label).orderBy(sort_key).limit(limits.rows)
        for label in (0, 1)
    )
    size = coalesce(octet_length("text"), lit(0)) + 1
    candidates = docs.select("doc_id", "text").join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    candidates = (
        candidates.filter(size <= limits.longest_text_bytes)
        .distinct()
        .withColumn("so_far", F.sum(size).over(window))
    )
    sample = candidates.filter(col("so_far") <= limits.text_bytes).drop("so_far")
    model_rows = map_groups(
        sample, [], partial(_fit_sample, settings=settings), "net binary"
    ).collect()
    return (
        pickle.loads(zlib.decompress(model_rows[0].net))
        if model_rows
        else ConvNet(settings)
    )


def score_texts(docs: DataFrame, model: ConvNet) -> DataFrame:
    """Return (doc_id, lang, score) for every row. Scores depend only on the text, with NULL treated as empty."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch):
        return (
            batch["doc_id"],
            batch["lang"],
            broadcast_model.value.scores(batch["text"]),
        )

    return map_slices(
        docs.select(doc_id(), "lang", "text"),
        score_batch,
        "doc_id bigint, lang string, score double",
    )


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, default: float, min_examples: int = 20
) -> DataFrame:
    """Return the (lang, threshold) that maximizes F1 over all labelled rows of each language.

    Ties go to the threshold closest to `default`. Languages with fewer than `min_examples` of either
    class are omitted.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS)
    is_toxic = col("toxic") == 1
    histogram = _join_labels(scored, labels).groupBy("lang", score_bin.alias("step"))
    histogram = histogram.agg(
        count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean")
    )
    candidates = histogram.withColumn(
        "bar", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    is_rejected = (col("step") >= col("bar")).cast("int")
    true_positives = F.sum(is_rejected * col("toxic"))
    false_positives = F.sum(is_rejected * col("clean"))
    metrics = candidates.groupBy(
        "lang", (col("bar") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        try_divide(
            2 * true_positives, true_positives + false_positives + F.sum("toxic")
        ).alias("f1"),
        least(F.sum("toxic"), F.sum("clean")).alias("examples"),
    )
    best_threshold = max_by(
        "threshold", struct("f1", -F.abs(col("threshold") - default), "threshold")
    )
    return (
        metrics.filter(col("examples") >= min_examples)
        .groupBy("lang")
        .agg(best_threshold.alias("threshold"))
    )


def evaluate_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    default_threshold: float = 0.7,
    limits: SampleLimits = SampleLimits(),
) -> DataFrame:
    """Train on `labels` and return (doc_id, score, threshold, rejected) for each row of `docs` (doc_id, text, lang).

    A NULL `lang` is treated as a separate language, and languages with too few labels use the default
    threshold. Nothing is rejected unless both classes have labels. Other columns are ignored.
    """
    scored = store(score_texts(docs, fit_classifier(docs, labels, limits)), "toxicity")
    thresholds = store(
        calibrate_thresholds(scored, labels, default_threshold).withColumnRenamed(
            "lang", "of"
        ),
        "thresholds",
    )
    joined = scored.join(thresholds, col("lang").eqNullSafe(col("of")), "left")
    joined = joined.fillna(default_threshold, ["threshold"])
    return joined.select(
        "doc_id",
        "score",
        "threshold",
        (col("score") >= col("threshold")).alias("rejected"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop every row whose `doc_id` is rejected by `evaluate_toxicity`, preserving all columns."""
    rejected = broadcast_if_small(
        store(
            evaluate_toxicity(docs, labels).filter("rejected").select("doc_id"),
            "rejected",
        )
    )
    return docs.join(
        rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]), "left_anti"
    )
