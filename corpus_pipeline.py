"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and processes
the full output of the previous stage. Every stage except the last preserves its input columns.
See each stage's operator for how it handles NULLs, duplicate rows and empty tables.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import length, row_number, xxhash64

from shoptrail.llm import exact_duplicates, mixing, near_duplicates, queries, toxicity
from shoptrail.llm.corpus import read_corpus_table
from shoptrail.llm.working import materialize_result
from shoptrail.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the `labels` table, with per-language thresholds."""
    return toxicity.drop_toxic(docs, queries.training_labels(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of texts connected by 80% overlap of their five-word shingles."""
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its word budget. A document appears once per epoch, with its original id."""
    mixed = mixing.apply_mix_plan(docs, queries.training_mix(docs))
    return mixed.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack rows in a deterministic pseudorandom order to interleave sources and spread out a document's epochs."""
    epoch = row_number().over(Window.partitionBy("doc_id").orderBy(xxhash64("text")))
    return queries.training_pieces(docs, order=xxhash64("doc_id", epoch))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
