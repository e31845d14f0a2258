"""Test that memory-intensive stages scale their task count with data volume, regardless of input partitioning."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from shoptrail.jobs import exports, loading, upkeep
from shoptrail.models.recommendations import recommend_products
from shoptrail.operators import categories, conversion, quality, sessions, skew
from shoptrail.sources import workspace
from tests.builders import (
    make_action,
    make_actions_df,
    assert_same_rows,
    format_log_line,
)

ROWS, ROWS_PER_TASK = 230, 10


@pytest.fixture
def clicks(spark, monkeypatch):
    """Return distinct clicks in a single partition that holds 23 times the per-task row limit."""
    monkeypatch.setattr(skew, "_ROWS_IN_MEMORY", ROWS_PER_TASK)
    rows = [
        make_action(
            n,
            session_id=f"s{n // 2}",
            user_id=n // 2,
            page_id=1 + n % 2,
            click_category_id=7,
            click_product_id=n,
        )
        for n in range(ROWS)
    ]
    return make_actions_df(spark, rows).coalesce(1)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each intermediate table as it is written."""
    plans, original_write = [], workspace.write_table
    monkeypatch.setattr(
        workspace,
        "write_table",
        lambda df, path: plans.append(get_executed_plan(df))
        or original_write(df, path),
    )
    return plans


def get_shuffle_partition_counts(plan, first_key):
    """Return the partition count of each shuffle whose first partitioning key is `first_key`."""
    return [
        int(n)
        for n in re.findall(
            rf"Exchange hashpartitioning\({first_key}#[^)]*, (\d+)\)", plan
        )
    ]


def test_deduplication_balances_partitions_and_counts_duplicates(spark, clicks):
    duplicates_df = make_actions_df(
        spark, [make_action(seq=1000 + n, user_id=None) for n in range(100)]
    )
    deduplicated_df = quality.first_deliveries(clicks.union(duplicates_df))
    assert (
        max(
            n
            for _, n in deduplicated_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 2 * ROWS_PER_TASK
    )
    assert_same_rows(
        deduplicated_df.select("seq", "copy_count"),
        [(1000, 100), *((n + 1, 1) for n in range(ROWS))],
    )


def test_clean_categories_are_deduplicated_in_bounded_tasks(clicks, stored_plans):
    assert_same_rows(
        categories.get_clean_top_categories(clicks), [(1, "7", ROWS, 0, 0, 0)]
    )
    assert get_shuffle_partition_counts(stored_plans[0], "action_date") == [
        ROWS // ROWS_PER_TASK
    ]


def test_clean_conversion_is_deduplicated_in_bounded_tasks(clicks, stored_plans):
    assert_same_rows(
        conversion.compute_clean_path_conversion(clicks),
        [(1, 2, ROWS // 2, ROWS // 2, 1.0)],
    )
    assert get_shuffle_partition_counts(stored_plans[0], "action_date") == [
        ROWS // ROWS_PER_TASK
    ]


@pytest.fixture
def crawled(spark_without_broadcasts, clicks):
    """Return `clicks` plus a crawler session with 70 clicks within one minute."""
    crawler_rows = [
        make_action(
            n // 2,
            seq=1000 + n,
            session_id="bot",
            page_id=1 + n % 2,
            click_category_id=7,
        )
        for n in range(70)
    ]
    return make_actions_df(
        spark_without_broadcasts,
        [row.asDict() for row in clicks.collect()] + crawler_rows,
    ).coalesce(1)


def test_crawlers_are_detected_and_flagged_in_bounded_tasks(crawled, stored_plans):
    assert_same_rows(
        categories.get_clean_top_categories(crawled), [(1, "7", ROWS, 0, 0, 70)]
    )
    assert (ROWS + 70) // ROWS_PER_TASK in get_shuffle_partition_counts(
        stored_plans[1], "session_id"
    )
    assert_same_rows(
        sessions.detect_crawler_sessions(crawled).drop("peak_minute"), [("bot", 70, 1)]
    )


def test_clean_conversion_sorts_sessions_in_bounded_tasks(crawled):
    conversion_df = conversion.compute_clean_path_conversion(crawled)
    partition_counts = re.findall(
        r"hashpartitioning\(session_id#\d+, _segment#\d+, (\d+)\)",
        get_executed_plan(conversion_df),
    )
    assert partition_counts == [str((ROWS + 70) // ROWS_PER_TASK)]
    assert_same_rows(conversion_df, [(1, 2, ROWS // 2, ROWS // 2, 1.0)])


def test_cube_shuffles_sessions_once_before_expanding_grouping_sets(spark, clicks):
    cube_df = categories.category_cube(
        clicks, spark.createDataFrame([(1, "north")], "city_id bigint, area string")
    )
    assert get_shuffle_partition_counts(get_executed_plan(cube_df), "session_id") == [
        4 * ROWS // ROWS_PER_TASK
    ]
    assert len(re.findall(r"Exchange .*session_id", get_executed_plan(cube_df))) == 1
    expected = [(code, ROWS, ROWS // 2) for code in range(8)]
    assert_same_rows(
        cube_df.select("rollup_code", "click_count", "session_count"), expected
    )


def test_compaction_uses_one_task_per_output_file(spark, tmp_path):
    table = upkeep.DatePartitionedActions(spark, str(tmp_path))
    actions_df = make_actions_df(
        spark, [make_action(86_400 * (n // 2)) for n in range(24)]
    )
    table.add(actions_df.withColumn("log_file", expr("string(seq % 2)")))
    table.compact()
    assert sorted(
        int(file.name.split("-")[1]) for file in tmp_path.glob("actions/**/*.parquet")
    ) == list(range(12))
    assert_same_rows(table.actions().select(actions_df.columns), actions_df)


def test_feed_export_avoids_sort_and_does_not_overwrite(clicks, tmp_path, monkeypatch):
    partition_columns = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        partition_columns.extend(options.get("partitionBy") or [])
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    feeds_df = exports.export_feeds(clicks, str(tmp_path / "feeds"))
    assert_same_rows(
        feeds_df.select("seq", "feed", "product_ids"),
        [(n + 1, "click", str(n)) for n in range(ROWS)],
    )
    assert not partition_columns
    with pytest.raises(FileExistsError):
        exports.export_feeds(clicks, str(tmp_path))


def test_action_table_is_written_and_merged_in_bounded_tasks(
    spark, clicks, stored_plans, tmp_path
):
    table = loading.ActionTable(spark, str(tmp_path))
    table.create(clicks)
    assert len(list(tmp_path.glob("actions/**/*.parquet"))) == ROWS // ROWS_PER_TASK
    lines = [
        (1, "a.log", format_log_line(clicks.first().asDict())),
        (2, "a.log", format_log_line(make_action())),
    ]
    table.merge(
        spark.createDataFrame(lines, "seq bigint, log_file string, line string")
    )
    assert get_shuffle_partition_counts(stored_plans[1], "action_date") == [
        ROWS // ROWS_PER_TASK + 1
    ]
    assert_same_rows(
        table.actions().groupBy("merged_in").count(), [(False, ROWS), (True, 1)]
    )


def test_recommendations_are_ranked_in_bounded_tasks(clicks):
    recommendations_df = recommend_products(clicks, "2024-03-04", n=1)
    # Each user has clicked two products, so the top three from each of two candidate lists are considered.
    assert 6 * (ROWS // 2) // ROWS_PER_TASK in get_shuffle_partition_counts(
        get_executed_plan(recommendations_df), "user_id"
    )
    assert_same_rows(
        recommendations_df.select("user_id", "product_id"),
        [(user, 0 if user else 2) for user in range(ROWS // 2)],
    )
