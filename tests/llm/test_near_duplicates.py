import random
from itertools import combinations

import numpy as np
import pytest

from shoptrail.llm.components import find_connected_components
from shoptrail.llm.near_duplicates import (
    HammingIndex,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    least_reachable,
    generate_words,
    split_words,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def expected_clusters(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, tuple[int, int]]:
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def meets_jaccard_threshold(left, right):
        passes_length_filter = (
            100 * min(len(left), len(right)) >= 80 * max(len(left), len(right)) > 0
        )
        return passes_length_filter and 180 * len(left & right) >= 80 * (
            len(left) + len(right)
        )

    component_ids = least_reachable(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
        ],
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    }


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return words


@pytest.mark.parametrize(("size", "block_bytes"), [(2, 2**21), (5, 30_000)])
def test_near_duplicate_groups_match_brute_force(
    spark_without_broadcasts, size, block_bytes
):
    rng = random.Random(size)
    base_words = generate_words(rng, 50 * size)
    # Cover many pairs just above and below the similarity threshold, a transitive chain, and many exact duplicates.
    texts = [
        apply_random_edits(rng, base_words, rng.randrange(2, 7)) for _ in range(150)
    ]
    texts.append(generate_words(rng, 50 * size))
    for _ in range(40):
        texts.append(apply_random_edits(rng, texts[-1], 5))
    texts += [generate_words(rng, 30)] * 90 + [
        generate_words(rng, rng.randrange(1, 80)) for _ in range(40)
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2 + ["É b", "é b"]
    rng.shuffle(texts)

    result = near_duplicate_groups(
        documents(spark_without_broadcasts, texts), size, block_bytes=block_bytes
    )
    assert collect_by_id(result, "n_shingles", "component_id") == expected_clusters(
        dict(enumerate(texts)), size
    )


def test_signatures_within_hamming_radius_share_a_bucket(spark):
    index = HammingIndex.for_similarity(0.8)
    rng = np.random.default_rng(0)
    base_signature = np.pad(
        rng.integers(0, 256, (index.chunks, 6), np.uint8), [(0, 0), (0, 2)]
    )
    rows = [(0, base_signature.view("<i8").ravel().tolist())]
    # Worst case: spread the mismatches evenly so that only one chunk is close enough to match.
    for doc_id, distance in enumerate(
        [index.radius] * 30 + [index.radius + 1], start=1
    ):
        signature = base_signature.copy()
        chunk_order = rng.permutation(index.chunks)
        for i in range(distance):
            signature[
                chunk_order[i % index.chunks], (doc_id + i // index.chunks) % 6
            ] ^= 0x80
        rows.append((doc_id, signature.view("<i8").ravel().tolist()))
    entries = index.entries(
        spark.createDataFrame(rows, "doc_id bigint, signature array<bigint>")
    ).collect()
    base_buckets = {row.bucket for row in entries if row.doc_id == 0}
    assert {row.doc_id for row in entries if row.bucket in base_buckets} == set(
        range(31)
    )


def test_drop_near_duplicates_preserves_columns_and_keeps_one_row_per_group(spark):
    words = generate_words(random.Random(0), 14)
    rows = [" ".join(words[:count]) for count in (14, 12, 9)] + [
        {"doc_id": 0, "text": " ".join(words)},
        None,
        None,
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_by_id(deduplicated, "lang").keys() == {0, 2, 4, 5}


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    result = dict(
        find_connected_components(
            spark.createDataFrame([*edges, (None, 1)], "node int, other int")
        ).collect()
    )
    assert result == least_reachable(
        {node for edge in edges[:-1] for node in edge}, edges[:-1]
    )
