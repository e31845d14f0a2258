"""Tests for the built-in corpus queries and the pipeline, on sample tables and empty tables."""

import hashlib
import random
import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.llm import queries, queries_sql
from shoptrail.llm.corpus import TABLE_SCHEMAS, read_corpus_table
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.working import store
from tests.llm.test_exact_duplicates import expected_exact_duplicates
from tests.llm.test_near_duplicates import expected_clusters
from tests.llm.test_quality import COUNT_COLUMNS, expected_counts
from tests.llm.test_substrings import expected_retained_words
from tests.llm.test_tokens import BYTE_LEVEL, WORD_LEVEL, expected_token_ids
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    split_words,
)

QUERIES = [
    corpus_pipeline.run,
    queries.repeated_passages,
    queries.near_copies,
    queries.exact_copies,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.packed_sequences,
    queries.token_file_index,
    queries.source_mix,
    queries.url_verdicts,
]


def checksum(ids: list[int]) -> int:
    return zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))


def read_column_by_id(sample_dir: str, table: str, column: str) -> dict:
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{sample_dir}/{table}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_id(sample_dir, "documents", "text")


@pytest.fixture(scope="module")
def rows_of(background, spark, sample_dir):
    """Return a function that fetches a query's result rows for the sample tables."""
    futures = {
        query: background.submit(
            lambda query_fn: query_fn(spark, sample_dir).collect(), query
        )
        for query in QUERIES[1:]
    }
    return lambda query: futures[query].result()


def test_repeated_passages(rows_of, texts):
    expected = [
        (
            doc_id,
            (count := len(split_words(texts[doc_id]))),
            count - len(retained),
            hashlib.sha256(" ".join(retained).encode()),
        )
        for doc_id, retained in expected_retained_words(texts, 20).items()
    ]
    assert sorted(rows_of(queries.repeated_passages)) == [
        (*row[:3], row[3].hexdigest()) for row in expected
    ]


def test_exact_and_near_duplicates(rows_of, texts):
    assert {
        row[0]: row[1:] for row in rows_of(queries.exact_copies)
    } == expected_exact_duplicates(texts)
    assert {
        row[0]: row[1:3] for row in rows_of(queries.near_copies)
    } == expected_clusters(texts, 2)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages, queries_sql.REPEATED_PASSAGES),
        (queries.near_copies, queries_sql.NEAR_DUPLICATES),
        (queries.exact_copies, queries_sql.EXACT_DUPLICATES),
    ],
    ids=["repeated_passages", "near_copies", "exact_copies"],
)
def test_query_matches_reference_sql(rows_of, sample_dir, query, statement):
    connection = duckdb.connect()
    connection.register("documents", pq.read_table(f"{sample_dir}/documents.parquet"))
    expected = connection.sql(statement)
    rows = rows_of(query)
    assert list(rows[0].asDict()) == expected.columns
    assert sorted(rows) == sorted(expected.fetchall())


def test_quality_verdicts_match_held_out_labels(rows_of, texts, sample_dir):
    actual = {row.doc_id: row for row in rows_of(queries.quality_verdicts)}
    assert all(
        tuple(actual[doc_id][name] for name in COUNT_COLUMNS) == expected_counts(text)
        for doc_id, text in texts.items()
    )
    labels = read_column_by_id(sample_dir, "labels", "quality")
    correct = [
        actual[doc_id].kept == label
        for doc_id, label in labels.items()
        if not actual[doc_id].base_failed
    ]
    assert sum(correct) > 0.98 * len(correct)


def test_toxicity_is_predicted_for_held_out_documents(rows_of, sample_dir):
    rows = rows_of(queries.toxicity_scores)
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    outcomes = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert outcomes[1, 1] > 4 * outcomes[1, 0] and outcomes[0, 0] > 50 * outcomes[0, 1]


def test_packed_segment_and_token_file_checksums(rows_of, texts):
    ids = {
        doc_id: expected_token_ids(BYTE_LEVEL, text, 1)
        for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for segment in rows_of(queries.packed_sequences):
        assert segment.ids_crc32 == checksum(
            ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
        sequence_lengths[segment.sequence_id] += segment.length
    assert (
        sequence_lengths.total()
        == sum(map(len, ids.values()))
        > 0.98 * 2048 * len(sequence_lengths)
    )
    checksums = {row.doc_id: row.ids_crc32 for row in rows_of(queries.token_file_index)}
    assert checksums == {
        doc_id: checksum(expected_token_ids(WORD_LEVEL, text, 2))
        for doc_id, text in texts.items()
    }


def test_source_mix_and_url_verdicts_cover_all_input_rows(rows_of, texts, sample_dir):
    mix = rows_of(queries.source_mix)
    assert {row.doc_id: row.size for row in mix} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    assert sum(row.taken for row in mix) == pytest.approx(
        1.5 * sum(row.size for row in mix), abs=10
    )
    verdicts = rows_of(queries.url_verdicts)
    assert len(verdicts) == pq.read_table(f"{sample_dir}/pages.parquet").num_rows
    for row in verdicts:
        tld, path_prefix = row.host[-4:], row.path[:4]
        blocked = (
            tld == ".net"
            and path_prefix != "/en/"
            or (tld, path_prefix) == (".com", "/de/")
        )
        assert (row.verdict == "block") == blocked


def test_each_pipeline_stage_processes_previous_stage_output(spark, sample_dir):
    edge_cases = [
        {"doc_id": 10**6 + n, "text": text, "lang": None, "source": None}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = documents(
        spark, [*edge_cases, *edge_cases, {"doc_id": None, "text": "no id"}]
    )
    docs = docs.unionByName(
        read_corpus_table(spark, sample_dir, "documents"), allowMissingColumns=True
    )
    tables = [docs]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(store(stage(spark, tables[-1], sample_dir), name))
    assert all(table.dtypes == docs.dtypes for table in tables[:-1])

    non_toxic, exact_deduped, near_deduped = (
        collect_by_id(table.dropna(subset="doc_id").distinct(), "text")
        for table in tables[1:4]
    )
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    outcomes = Counter((toxic, doc_id in non_toxic) for doc_id, toxic in labels.items())
    assert (
        outcomes[1, False] > 9 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )
    assert exact_deduped.keys() == {
        group[0] for group in expected_exact_duplicates(non_toxic).values()
    }
    assert near_deduped.keys() == {
        group[1] for group in expected_clusters(exact_deduped, 5).values()
    }
    mixed_rows = tables[4].collect()
    token_counts = Counter()
    for row in mixed_rows:
        assert near_deduped[row.doc_id].startswith(row.text) and row.n_chars == len(
            row.text
        )
        token_counts[row.doc_id] += len(expected_token_ids(BYTE_LEVEL, row.text, 1))
    total_words = sum(len(split_words(text)) for text in near_deduped.values())
    assert sum(len(split_words(row.text)) for row in mixed_rows) == pytest.approx(
        1.5 * total_words, abs=11
    )
    assert dict(tables[5].groupBy("doc_id").sum("length").collect()) == token_counts


def test_queries_handle_huge_texts_and_extreme_ids(background, spark, tmp_path):
    # Synthetic texts and pages that stress regular expressions, recursion and fixed-size buffers.
    long_text = " ".join(generate_words(random.Random(1), 200_000, vocabulary=10**5))
    pathological_texts = [
        "x" * 10**6,
        " " * 10**6,
        "a " * 200_000,
        "\n" * 300_000 + "end",
        "漢字" * 200_000,
    ]
    texts = {
        -(2**63): long_text,
        2**63 - 1: f"{long_text} tail",
        **dict(enumerate(pathological_texts)),
    }
    urls = [
        "http://" + "a." * 200_000 + "net/",
        "http://a.org/" + "x/" * 200_000,
        "x" * 10**6,
    ]
    markup = [
        "<link " * 200_000,
        '<link rel=canonical href="' + "../" * 100_000 + '">',
        "<!--" * 200_000,
    ]
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"page_id": [0, 1, 2], "url": urls, "html": markup}),
        tmp_path / "pages.parquet",
    )
    pq.write_table(pa.table({"doc_id": [0]}), tmp_path / "labels.parquet")
    results = dict(
        zip(
            QUERIES[1:],
            background.map(
                lambda query: query(spark, str(tmp_path)).collect(), QUERIES[1:]
            ),
        )
    )

    assert [row.verdict for row in sorted(results.pop(queries.url_verdicts))] == [
        "block",
        "allow",
        "allow",
    ]
    assert all(
        {row.doc_id for row in rows} == texts.keys() for rows in results.values()
    )
    assert {
        row[0]: row[1:] for row in results[queries.exact_copies]
    } == expected_exact_duplicates(texts)
    assert [row.doc_id for row in results[queries.near_copies] if not row.kept] == [
        2**63 - 1
    ]
    removed_counts = {
        row.doc_id: row.n_removed
        for row in results[queries.repeated_passages]
        if row.n_removed
    }
    assert removed_counts == {2**63 - 1: 200_000, 2: 199_999}
    assert all(
        row[1:6] == expected_counts(texts[row.doc_id])
        for row in results[queries.quality_verdicts]
    )


def test_empty_tables_return_empty_results(background, spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert list(
        background.map(lambda query: query(spark, str(tmp_path)).collect(), QUERIES)
    ) == [[]] * len(QUERIES)
    assert scan_licenses(
        spark.createDataFrame([], "doc_id bigint, path string, text string")
    ).isEmpty()
