"""Test that incremental aggregates match a full recomputation, regardless of how the input is split into loads."""

import pytest
from pyspark.sql.functions import col

from shoptrail.jobs.backfill import split_loads_by_arrival, split_loads_by_file
from shoptrail.jobs.hop_counts import HopCounts
from shoptrail.jobs.totals import CategoryTotals, UserProfiles
from shoptrail.operators.categories import sum_category_counts, category_counts
from shoptrail.sources.tables import read_actions
from tests.builders import (
    make_action,
    make_actions_df,
    assert_same_rows,
    numbered,
    collect_rows,
)

SECONDS_PER_DAY = 86_400


def test_late_actions_retract_the_hop_they_split(spark, tmp_path):
    hop_counts = HopCounts(spark, str(tmp_path))
    loads = [
        (
            {
                0: 1,
                10: 2,
                20: 3,
                5 * SECONDS_PER_DAY: 4,
                5 * SECONDS_PER_DAY + 10: 5,
                5 * SECONDS_PER_DAY + 20: 6,
            },
            [1, 2, 3, 4, 5, 6],
        ),
        ({2 * SECONDS_PER_DAY: 7}, [1, 2, 3, 7, 4, 5, 6]),
        (
            {15: 8, -SECONDS_PER_DAY: 9, 9 * SECONDS_PER_DAY: 10},
            [9, 1, 2, 8, 3, 7, 4, 5, 6, 10],
        ),
    ]
    for load_index, (pages_by_second, expected_path) in enumerate(loads):
        rows = numbered(
            [
                make_action(second, page_id=page)
                for second, page in pages_by_second.items()
            ],
            first=100 * load_index,
        )
        for _ in range(2):
            hop_counts.add_load(make_actions_df(spark, rows), f"load {load_index}")
        assert_same_rows(
            hop_counts.counts(),
            [
                (start, end, 1)
                for start, end in zip(expected_path, expected_path[1:], strict=False)
            ],
        )


def test_add_days_is_idempotent_per_date(spark, tmp_path):
    daily_actions = [
        make_action(day * SECONDS_PER_DAY, click_category_id=category)
        for day, category in enumerate([1, 1, 2])
    ]
    category_totals = CategoryTotals(spark, str(tmp_path))
    for batch in (daily_actions[:2], daily_actions[1:], daily_actions):
        category_totals.add_days(make_actions_df(spark, batch))
    assert_same_rows(category_totals.totals(), [("1", 2, 0, 0, 2), ("2", 1, 0, 0, 1)])
    assert category_totals.store.commit_count() == 2


def test_late_load_does_not_overwrite_newer_profile_values(spark, tmp_path):
    user_profiles = UserProfiles(spark, str(tmp_path))
    user_profiles.add_load(
        make_actions_df(
            spark, [make_action(60, city_id=5), make_action(120, city_id=None)]
        ),
        "recent",
    )
    user_profiles.add_load(
        make_actions_df(spark, [make_action(0, seq=9, city_id=6, search_keyword="")]),
        "late",
    )
    assert collect_rows(user_profiles.profiles()) == [
        (1, "2024-03-01 10:00:00", "2024-03-01 10:02:00", 5, 1, 0, 0, 0)
    ]


def test_partial_counts_sum_to_full_counts(spark, awkward_dir):
    actions_df = read_actions(spark, awkward_dir)
    assert_same_rows(
        sum_category_counts(
            *map(category_counts, split_loads_by_arrival(actions_df, 4))
        ),
        category_counts(actions_df),
    )


@pytest.mark.parametrize(("files", "sizes"), [(0, [0, 0]), (1, [0, 1]), (5, [2, 3])])
def test_split_by_file_rounds_first_load_size_down(spark, files, sizes):
    archive_df = spark.range(files).select(col("id").cast("string").alias("log_file"))
    assert [load.count() for load in split_loads_by_file(archive_df, 2)] == sizes
