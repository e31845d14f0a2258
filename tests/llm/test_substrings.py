import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.substrings import remove_repeated_passages
from shoptrail.llm.suffix_automaton import SuffixAutomaton
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    split_words,
)


def expected_retained_words(
    texts: dict[int, str | None], window: int
) -> dict[int, list[str]]:
    seen, retained = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=12), max_size=3), st.text("abc", max_size=15))
def test_matching_statistics_return_longest_suffix_match_lengths(passages, text):
    def longest_match(end):
        return max(
            (
                end - start
                for start in range(end)
                if any(text[start:end] in p for p in passages)
            ),
            default=0,
        )

    assert SuffixAutomaton(passages).matching_statistics(text).tolist() == [
        longest_match(n + 1) for n in range(len(text))
    ]


@pytest.mark.parametrize("limits", [{}, {"broadcast_bytes": 300, "task_bytes": 2000}])
def test_passage_removal_matches_brute_force(spark_without_broadcasts, limits):
    rng = random.Random(1)
    passage = generate_words(rng, 60)
    snippet = generate_words(rng, 25)
    texts = [
        " ".join(
            generate_words(rng, rng.randrange(30))
            + passage[rng.randrange(45) :]
            + generate_words(rng, 9)
        )
        for _ in range(60)
    ]
    # With a two-word vocabulary, windows often share an anchor with a text that does not contain them.
    texts += [
        " ".join(rng.choices("ab", [5, 1], k=rng.randrange(90))) for _ in range(60)
    ]
    texts += [
        " ".join(snippet[:19]),
        "\t".join(snippet[:19]),
        " ".join(snippet[:20]),
        "\n".join(snippet[:20]).upper(),
    ]
    long_passage = generate_words(rng, 70_000)
    texts += [
        " ".join(long_passage + snippet + long_passage[65_000:66_000]),
        "\r\n ".join(snippet * 2),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))

    docs = documents(
        spark_without_broadcasts,
        [{"doc_id": key, "text": text} for key, text in texts.items()],
    )
    actual = collect_by_id(
        remove_repeated_passages(docs, **limits), "text", "n_words", "n_removed"
    )
    assert actual.keys() == texts.keys()
    for doc_id, retained in expected_retained_words(texts, 20).items():
        text, n_words, n_removed = actual[doc_id]
        assert (split_words(text), n_words, n_words - n_removed) == (
            retained,
            len(split_words(texts[doc_id])),
            len(retained),
        )
        assert n_removed or text == texts[doc_id]


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        "a b c d",
        "x\ty\na b c d a b c\nz",
        {"doc_id": 0, "text": "a b c d"},
        {"doc_id": None, "text": "x y a"},
    ]
    actual = collect_by_id(
        remove_repeated_passages(documents(spark, rows), window=3), "text", "spans"
    )
    assert actual == {0: ("a b c d", []), 1: ("x\ty\nz", [(2, 9)])}
