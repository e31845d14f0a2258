"""Corpus table schemas and the document and word definitions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    regexp_count,
    struct,
    to_json,
)

from shoptrail.operators.ranking import get_top_n_per_group

# Words are separated by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators whose results are keyed by it.

    Rows with a NULL id are dropped. Among rows that share an id, the one whose text sorts last
    is kept. Only ids are shuffled unless duplicates exist.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if (
        docs.groupBy("doc_id")
        .agg(count("*").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    ):
        return docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    return get_top_n_per_group(
        rows, ["doc_id"], [desc("row.text"), to_json("row")], 1
    ).select("row.*")
