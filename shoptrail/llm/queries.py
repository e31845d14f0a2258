"""Full-table corpus queries that run each operator with its production settings, given (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, trim

from shoptrail.llm import (
    exact_duplicates,
    mixing,
    near_duplicates,
    packing,
    quality,
    substrings,
    token_files,
    toxicity,
    urls,
)
from shoptrail.llm.corpus import WHITESPACE_PATTERN, read_corpus_table, text_or_empty
from shoptrail.llm.tokens import tokenizer_path
from shoptrail.sources.workspace import create_work_path

SOURCE_WEIGHTS = (3, 1, 2)
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def training_mix(docs: DataFrame) -> DataFrame:
    """Plan a training mix 1.5 times the size of the corpus, with at most two epochs per source."""
    sizes = mixing.document_sizes(docs)
    return mixing.plan_mix(
        sizes,
        mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS),
        share=1.5,
        max_epochs=2,
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~toxicity.is_held_out())


def training_pieces(docs: DataFrame, order: Column | None = None) -> DataFrame:
    """Pack documents into sequences of 2,048 byte-level BPE tokens, with a checksum of each piece's token ids."""
    pieces = packing.pack(
        docs, tokenizer_path("byte_bpe_50k.json"), end_id=1, window=2048, order=order
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "sequence_tokens",
        "ids",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix."""
    return training_mix(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 20+ words and return each document's word counts and cleaned-text digest."""
    cleaned = substrings.remove_repeated_passages(
        _read_documents(spark, data_dir), window=20
    )
    digest = sha2(trim(regexp_replace(text_or_empty(), WHITESPACE_PATTERN, " ")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and compare it with the global and per-language thresholds."""
    scored = toxicity.evaluate_toxicity(
        _read_documents(spark, data_dir),
        training_labels(spark, data_dir),
        TOXICITY_THRESHOLD,
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    held_out = toxicity.is_held_out().alias("held_out")
    return scored.select(
        "doc_id", held_out, "score", predicted, "threshold", "rejected"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(_read_documents(spark, data_dir)).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the heuristic rules and its language's perplexity band."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = quality.evaluate_quality(_read_documents(spark, data_dir))
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "perplexity", "lowest", "highest"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those whose word bigrams have at least 80% Jaccard similarity."""
    return near_duplicates.near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=2, percent=80
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the allow and block rules to each page's URL and its aliases."""
    return urls.evaluate_pages(
        read_corpus_table(spark, data_dir, "pages"),
        urls.create_rules_df(spark, URL_RULES),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back to get each document's offset and checksum."""
    path = create_work_path(spark, "tokens")
    token_files.write_token_files(
        _read_documents(spark, data_dir),
        path,
        tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    tokenized = token_files.read_token_files(spark, path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return exact_duplicates.exact_duplicate_groups(_read_documents(spark, data_dir))
