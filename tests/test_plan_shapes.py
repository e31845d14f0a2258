"""Test the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest

from shoptrail.operators.parsing import get_valid_actions, parse_lines
from shoptrail.plans import get_query_catalog
from shoptrail.sources.tables import read_table

SESSION_QUERIES = [
    "hop_counts",
    "session_hops",
    "session_paths",
    "strict_path_funnel",
    "ordered_path_funnel",
    "category_funnel",
    "page_engagement",
    "top_page_sequences",
    "late_action_audit",
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(query, session=spark):
        (
            get_query_catalog()[query](session, sample_dir)
            if isinstance(query, str)
            else query
        ).explain()
        return capsys.readouterr().out

    return explain_query


def test_top_categories_uses_one_pruned_scan_and_one_shuffle(plan_of):
    plan = plan_of("top_categories")
    assert (
        plan.count("FileScan")
        == plan.count("Exchange")
        == plan.count("TakeOrderedAndProject")
        == 1
    )
    assert (
        "struct<click_category_id:bigint,order_category_ids:string,pay_category_ids:string>"
        in plan
    )


def test_join_category_counts_aggregates_before_shuffle(plan_of):
    plan = plan_of("join_category_counts")
    assert plan.count("FileScan") == plan.count("partial_count") == 3


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        ("click_counts", "Not(EqualTo(click_category_id,-1))"),
        ("order_actions", "Not(EqualTo(order_category_ids,null))"),
        ("page_views", "In(page_id, [1,2,3,4,5,6])"),
    ],
)
def test_predicate_pushdown(plan_of, query, pushed):
    assert pushed in plan_of(query)


def test_parser_splits_each_line_once(spark, sample_dir, plan_of):
    assert (
        plan_of(
            get_valid_actions(parse_lines(read_table(spark, sample_dir, "action_log")))
        ).count("split(")
        == 1
    )


@pytest.mark.parametrize("query", SESSION_QUERIES)
def test_session_queries_partition_by_segment_and_run_in_jvm(plan_of, query):
    plan = plan_of(query)
    assert re.search(
        r"Exchange hashpartitioning\(session_id#\d+, (category_id#\d+L, )?_segment",
        plan,
    )
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize("query", ["session_hops", "session_paths"])
def test_session_numbering_scans_once_for_sample_and_once_for_data(
    spark, sample_dir, plan_of, query
):
    df = get_query_catalog()[query](spark, sample_dir)
    df.collect()
    plan = plan_of(df).partition("\n+- == Initial Plan ==")[0]
    # The row-count scan reads no columns, so this pattern excludes it.
    assert len(re.findall(r"FileScan parquet \[\w", plan)) == 2
    assert re.search(
        r"ReusedExchange .*Exchange hashpartitioning\(session_id#\d+, _segment", plan
    )


def test_plan_size_is_bounded_with_many_shuffle_partitions(spark, sample_dir):
    spark_with_many_partitions = spark.newSession()
    spark_with_many_partitions.conf.set("spark.sql.shuffle.partitions", "20000")
    plan_sizes = [
        len(
            get_query_catalog()["strict_path_funnel"](session, sample_dir)
            ._jdf.queryExecution()
            .optimizedPlan()
            .toJSON()
        )
        for session in (spark, spark_with_many_partitions)
    ]
    assert plan_sizes[1] < 3 * plan_sizes[0]
