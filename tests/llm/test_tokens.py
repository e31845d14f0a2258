"""Tests for encoding, packing and token files, using whole-text tokenization as the reference."""

import json
import random
from functools import cache
from itertools import combinations, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm.elias_fano import EliasFano
from shoptrail.llm.packing import find_optimal_cuts, pack, build_sequences
from shoptrail.llm.token_files import TokenShard, read_token_files, write_token_files
from shoptrail.llm.tokens import Encoder, tokenizer_path
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r.,'!aZ7é×ΣΟ\u0301\u00a0\u0085\u2003\x1c漢",
    "'s",
    "'ll",
    "word",
    "  ",
    "<|endoftext|>",
]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))


def expected_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sentences = [
        " ".join(generate_words(rng, rng.randrange(1, 6))) + "." for _ in range(300)
    ]
    texts = [
        " ".join(rng.choices(sentences, k=rng.randrange(40))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-(2**50), 2**50), len(texts) - 2)]
    return [{"doc_id": doc_id, "text": text} for doc_id, text in zip(doc_ids, texts)]


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(deadline=None, database=None, max_examples=500)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_chunked_encoding_matches_tokenizer(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()), end_id=1)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        expected_token_ids(name, text, 1) for text in texts
    ]


def test_unrecognized_tokenizer_falls_back_to_whole_text_encoding():
    config = json.loads(tokenizer(BYTE_LEVEL).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    fallback = Encoder(json.dumps(config))
    assert fallback.encode(pa.array(["a, b.\nc"]), 1)[0].tolist() == [
        *fallback.tokenizer.encode("a, b.\nc").ids,
        1,
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_optimal_cuts_minimize_cost(steps):
    positions = [0, *np.cumsum([step for step, _ in steps]).tolist()]
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def cost(cuts):
        return sum(
            10 - (end - start) + penalties[end] if end - start <= 10 else 1e9
            for start, end in pairwise(cuts)
        )

    candidates = (
        subset
        for count in range(len(steps))
        for subset in combinations(positions[1:-1], count)
    )
    min_cost = min(cost([0, *subset, positions[-1]]) for subset in candidates)
    assert cost(find_optimal_cuts(positions, list(penalties.values()), 10)) == min_cost


def test_packing_preserves_all_tokens_in_order_with_little_padding(spark, rows, capsys):
    rows = [*rows, rows[5], {"doc_id": None, "text": "Without an id."}]
    packed_df = pack(
        documents(spark, rows),
        tokenizer_path(BYTE_LEVEL),
        1,
        window=256,
        stretch_bytes=30_000,
    )
    packed_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    segments = sorted(
        packed_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    sorted_rows = sorted(rows, key=lambda row: row["doc_id"] or 0)
    expected = [
        (row["doc_id"], *token)
        for row in sorted_rows
        for token in enumerate(expected_token_ids(BYTE_LEVEL, row["text"], 1))
    ]
    assert [
        (s.doc_id, *token)
        for s in segments
        for token in enumerate(unpack_token_ids(s.ids), s.start)
    ] == expected

    padded = dict(
        build_sequences(packed_df, 256, pad_id=0).select("sequence_id", "ids").collect()
    )
    for sequence_id, sequence_segments in groupby(
        segments, lambda segment: segment.sequence_id
    ):
        ids = []
        for segment in sequence_segments:
            assert (segment.offset, segment.length) == (len(ids), len(segment.ids) // 4)
            ids += unpack_token_ids(segment.ids)
        assert len(ids) == segment.sequence_tokens <= 256
        assert unpack_token_ids(padded[sequence_id]) == ids + [0] * (256 - len(ids)) * (
            len(ids).bit_count() > 1
        )
    assert len(expected) > 0.93 * 256 * len(padded)
    sentence_doc_ids = {row["doc_id"] for row in rows[:400]}
    boundary_tokens = [
        unpack_token_ids(s.ids)[-1]
        for s in segments
        if s.doc_id in sentence_doc_ids and s.start + s.length < s.doc_tokens
    ]
    assert boundary_tokens.count(tokenizer(BYTE_LEVEL).token_to_id(".")) > 0.95 * len(
        boundary_tokens
    )

    repacked_df = pack(
        documents(spark, rows[::-1]).repartition(3),
        tokenizer_path(BYTE_LEVEL),
        1,
        256,
        stretch_bytes=30_000,
    )
    assert (
        sorted(
            repacked_df.collect(),
            key=lambda segment: (segment.sequence_id, segment.offset),
        )
        == segments
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1).map(
        sorted
    )
)
def test_elias_fano_round_trip(values):
    assert (
        EliasFano.from_bytes(EliasFano.of(values).to_bytes())
        .select(0, len(values))
        .tolist()
        == values
    )


def test_elias_fano_supports_random_access_in_near_optimal_space():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2000, 3000))
    encoded = EliasFano.of(values)
    assert [encoded.select(i, i + 1)[0] for i in range(3000)] == values.tolist()
    assert 8 * len(encoded.to_bytes()) / 3000 < 2.25 + np.log2(values[-1] / 3000)


def test_token_files_round_trip(spark, rows, tmp_path):
    output_dir = tmp_path / "token files"
    docs = documents(spark, [*rows, rows[5], {"doc_id": None, "text": "left out"}])
    manifest = write_token_files(
        docs, str(output_dir), tokenizer_path(WORD_LEVEL), 2, shard_bytes=9000
    )
    expected, start = [], 0
    for row in sorted(rows, key=lambda row: row["doc_id"]):
        ids = expected_token_ids(WORD_LEVEL, row["text"], 2)
        expected.append((row["doc_id"], start, len(ids), ids))
        start += len(ids)
    assert (
        sorted(
            (*row[:3], unpack_token_ids(row.ids))
            for row in read_token_files(spark, str(output_dir)).collect()
        )
        == expected
    )

    shards = [
        TokenShard(pa.memory_map(str(output_dir / entry.file)))
        for entry in manifest.orderBy("start").collect()
    ]
    assert len(shards) > 10
    assert [shard[i].tolist() for shard in shards for i in range(len(shard))] == [
        row[3] for row in expected
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), tokenizer_path(WORD_LEVEL), 2)
    with pytest.raises(ValueError, match="incomplete"):
        TokenShard(pa.BufferReader(next(output_dir.glob("*.tokens")).read_bytes()[:-2]))
