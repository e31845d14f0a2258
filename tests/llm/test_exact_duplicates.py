import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import shiftleft, xxhash64

from shoptrail.llm.exact_duplicates import TextIndex, drop_exact_duplicates
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    split_words,
)


def expected_exact_duplicates(texts: dict[int, str | None]) -> dict[int, tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups["".join(split_words(text))].append(doc_id)
    expected = {}
    for normalized_text, member_ids in groups.items():
        keep_id = min(
            member_ids, key=lambda member_id: (-len(texts[member_id] or ""), member_id)
        )
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected |= {
            member_id: (keep_id, len(member_ids), member_id == keep_id, digest)
            for member_id in member_ids
        }
    return expected


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    texts = [
        rng.choice([" ", "\t", " \n", ""]).join(generate_words(rng, 2, vocabulary=20))
        for _ in range(600)
    ]
    return (
        texts
        + ["hot  copy", "ho tcopy", "hotcopy"] * 100
        + EDGE_CASE_TEXTS
        + ["🙂 ", " 🙂", "🙂"]
    )


@pytest.mark.parametrize("colliding", [False, True])
def test_duplicate_groups_match_brute_force(
    spark_without_broadcasts, tmp_path, texts, colliding
):
    hasher = (
        (lambda content: shiftleft(xxhash64(content), 61)) if colliding else xxhash64
    )
    index = TextIndex(spark_without_broadcasts, str(tmp_path), hasher=hasher)
    groups = index.build(
        documents(spark_without_broadcasts, texts), bucket_bytes=2000
    ).groups()
    assert collect_by_id(
        groups, "keep_id", "group_size", "kept", "text_sha256"
    ) == expected_exact_duplicates(dict(enumerate(texts)))


def test_buckets_split_and_hot_key_uses_overflow_pages(spark, tmp_path, texts):
    entries = (
        TextIndex(spark, str(tmp_path))
        .build(documents(spark, texts), bucket_bytes=2000)
        .directory()
        .collect()
    )
    global_depth = max(entry.depth for entry in entries)
    assert sorted(entry.slot for entry in entries) == list(range(2**global_depth))
    assert min(entry.depth for entry in entries) < global_depth < 12
    assert all(
        entry.bucket == 2**entry.depth + (entry.slot >> global_depth - entry.depth)
        for entry in entries
    )
    assert max(entry.pages for entry in entries) >= 8

    matches = TextIndex(spark, str(tmp_path)).find(
        documents(spark, ["h o t copy", "never seen", None])
    )
    assert collect_by_id(matches, "keep_id") == {0: 600, 1: None, 2: 902}


def test_extend_doubles_directory_and_groups_duplicates_across_loads(
    spark_without_broadcasts, tmp_path, texts
):
    spark = spark_without_broadcasts
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    random.Random(2).shuffle(rows)
    index_v1 = TextIndex(spark, str(tmp_path / "first load")).build(
        documents(spark, rows[:200]), bucket_bytes=2000
    )
    index_v2 = index_v1.extend(
        documents(spark, rows[150:-2]), str(tmp_path / "second load")
    )
    index_v3 = index_v2.extend(
        documents(spark, [*rows[-2:], rows[0] | {"text": "changed"}]),
        str(tmp_path / "third"),
    )

    columns = ("keep_id", "group_size", "kept", "text_sha256")
    assert collect_by_id(index_v3.groups(), *columns) == expected_exact_duplicates(
        dict(enumerate(texts))
    )
    assert collect_by_id(index_v1.groups(), *columns) == expected_exact_duplicates(
        {row["doc_id"]: row["text"] for row in rows[:200]}
    )
    assert index_v2.directory().count() >= 2 * index_v1.directory().count()


def test_extend_with_small_batch_writes_only_affected_bucket(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path / "empty")).build(
        documents(spark, []), bucket_bytes=2000
    )
    index = index.extend(
        documents(spark, [f"text {i}" for i in range(1000)]), str(tmp_path / "large")
    )
    index = index.extend(
        documents(spark, [{"doc_id": 5000, "text": "text  7"}]), str(tmp_path / "small")
    )
    index = index.extend(documents(spark, []), str(tmp_path / "nothing"))
    assert spark.read.parquet(str(tmp_path / "small" / "pages")).count() <= 21
    assert collect_by_id(
        index.find(documents(spark, ["text7", "text8", "text"])), "keep_id"
    ) == {0: 5000, 1: 8, 2: None}


def test_page_sized_duplicates_form_one_group(spark, tmp_path):
    texts = ["long " * 100] * 3000 + ["long  " * 100, "other"]
    groups = (
        TextIndex(spark, str(tmp_path))
        .build(documents(spark, texts), bucket_bytes=300)
        .groups()
    )
    assert collect_by_id(
        groups, "keep_id", "group_size", "kept", "text_sha256"
    ) == expected_exact_duplicates(dict(enumerate(texts)))


def test_drop_exact_duplicates_preserves_columns_and_deduplicates_identical_rows(spark):
    docs = documents(
        spark,
        [
            "a b",
            "a  b",
            {"doc_id": 1, "text": "a  b"},
            {"doc_id": None, "text": "c"},
            "d",
        ],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_by_id(deduplicated, "text") == {1: "a  b", 4: "d"}
