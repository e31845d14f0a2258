import random
from collections import Counter

import pytest

from shoptrail.llm.mixing import (
    document_sizes,
    apply_mix_plan,
    plan_mix,
    assign_cyclic_weights,
    source_targets,
)
from tests.llm.texts import collect_by_id, documents, split_words

SIZES_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sizes = spark.createDataFrame(
        [(0, source, 1) for source in ["b", None, "B", "🙂", "\uffff", "", "b"]],
        SIZES_SCHEMA,
    )
    result = dict(assign_cyclic_weights(sizes, (3, 1, 2)).collect())
    assert result == {"": 3, "B": 1, "b": 2, "\uffff": 3, "🙂": 1, None: 2}


@pytest.mark.parametrize(
    ("share", "expected"),
    [
        (0.03, {"a": 15, "b": 5, None: 10}),
        (1.2, {"a": 200, "b": 1000 / 3, None: 2000 / 3}),
        (1.5, {"a": 200, "b": 400, None: 900}),
        (5.0, {"a": 200, "b": 400, None: 1300}),
    ],
)
def test_excess_budget_from_capped_sources_is_redistributed(spark, share, expected):
    sizes = spark.createDataFrame(
        [(0, "a", 100), (1, "b", 200), (2, None, 650), (3, "void", 0), (4, "out", 50)],
        SIZES_SCHEMA,
    )
    weights = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0), (None, 2.0), ("void", 9.0)], WEIGHTS_SCHEMA
    )
    targets = source_targets(sizes, weights, share, max_epochs=2)
    assert dict(targets.select("source", "target").collect()) == pytest.approx(
        expected | {"void": 0, "out": 0}
    )


def test_word_budgets_are_met_exactly_regardless_of_partitioning(
    spark_without_broadcasts,
):
    spark = spark_without_broadcasts
    rng = random.Random(1)
    rows = [
        {
            "text": " w\n" * rng.randrange(40),
            "source": rng.choice(["hot"] * 3 + ["a", None]),
        }
        for _ in range(9000)
    ]
    docs = documents(
        spark, [*rows, {"text": None, "source": "a"}, {"doc_id": 0, **rows[0]}]
    )
    sizes = document_sizes(docs)
    weights = spark.createDataFrame(
        [("hot", 1.0), ("a", 1.0), (None, 2.0)], WEIGHTS_SCHEMA
    )
    plan = plan_mix(sizes, weights, share=1.0, max_epochs=2)
    plan_rows = plan.collect()

    assert len(plan_rows) == 9001
    for source in ("hot", "a", None):
        source_rows = [row for row in plan_rows if row.source == source and row.size]
        full_epochs = round(source_rows[0].target) // source_rows[0].source_size
        assert sum(row.taken for row in source_rows) == int(source_rows[0].target + 0.5)
        assert all(
            full_epochs * row.size <= row.taken <= min(full_epochs + 1, 2) * row.size
            for row in source_rows
        )
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1
    planned_word_counts = {row.doc_id: row.taken for row in plan_rows}
    assert (
        collect_by_id(plan_mix(sizes.repartition(3), weights, 1.0, 2), "taken")
        == planned_word_counts
    )
    assert (
        collect_by_id(plan_mix(sizes, weights, 1.0, 2, seed=1), "taken")
        != planned_word_counts
    )

    mixed_docs = apply_mix_plan(docs, plan)
    word_counts = Counter()
    assert mixed_docs.columns == docs.columns
    for row in mixed_docs.collect():
        assert rows[row.doc_id]["text"].startswith(row.text)
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == Counter(planned_word_counts)
