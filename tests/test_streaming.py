"""Test streaming jobs with restarts, replayed batches and late data. Final results are checked in test_plans.py."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from shoptrail.streaming.base import stream_actions
from shoptrail.streaming.categories import HotCategoriesJob, SlidingHotCategoriesJob
from shoptrail.streaming.conversion import PathConversionJob
from shoptrail.streaming.orders import OrderPaymentMatchJob
from shoptrail.streaming.users import ClickFloodJob, UserVisitsJob
from tests.builders import (
    make_action,
    assert_same_rows,
    numbered,
    collect_rows,
    write_actions,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Write actions to the landing directory, run the job from its checkpoint, and return its result."""
    landing_dir = tmp_path / "landing"

    def run_job(job, *rows):
        file_index = len(list(landing_dir.glob("*")))
        if rows:
            write_actions(
                landing_dir / f"{file_index}.parquet",
                numbered(rows, first=100 * file_index),
            )
        job.catch_up(stream_actions(spark, str(landing_dir)))
        return job.result()

    return run_job


def clicks(category, count, second=0):
    return [
        make_action(second, click_category_id=category, click_product_id=category)
    ] * count


def test_category_counts_persist_outside_top_n(spark, tmp_path, deliver):
    job = HotCategoriesJob(spark, f"{tmp_path}/job", n=1)
    assert collect_rows(deliver(job, *clicks(1, 2), *clicks(2, 3))) == [
        (1, "2", 3, 0, 0)
    ]
    assert collect_rows(deliver(job, *clicks(1, 2))) == [(1, "1", 4, 0, 0)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_action_updates_past_windows(spark, tmp_path, deliver):
    job = SlidingHotCategoriesJob(spark, f"{tmp_path}/job", n=1, slide="1 hour")
    deliver(job, *clicks(1, 2), *clicks(2, 1), *clicks(3, 1, second=400 * 86_400))
    expected = [
        ("2024-03-01 10:00:00", 1, "2", 3, 0, 0),
        ("2025-04-05 10:00:00", 1, "3", 1, 0, 0),
    ]
    assert_same_rows(deliver(job, *clicks(2, 2)), expected)


def test_late_action_retracts_published_hop(spark, tmp_path, deliver):
    job = PathConversionJob(spark, f"{tmp_path}/job")
    assert collect_rows(
        deliver(job, make_action(0, page_id=1), make_action(20, page_id=2))
    ) == [(1, 2, 1, 1, 1.0)]
    assert collect_rows(
        deliver(job, make_action(10, page_id=9), make_action(30, page_id=3))
    ) == [(2, 3, 1, 1, 1.0)]


def test_late_action_merges_two_visits(spark, tmp_path, deliver):
    job = UserVisitsJob(spark, f"{tmp_path}/job")
    assert (
        deliver(job, make_action(0), make_action(3600, order_category_ids="1")).count()
        == 2
    )
    merged_df = deliver(job, make_action(1800), make_action(3600), make_action(-1800))
    assert collect_rows(merged_df) == [
        (1, "2024-03-01 09:30:00", "2024-03-01 11:00:00", 5, 1)
    ]


def test_matches_payment_that_arrives_before_its_order(spark, tmp_path, deliver):
    job = OrderPaymentMatchJob(spark, f"{tmp_path}/job")
    ordered_at = 7000
    payments = [
        make_action(ordered_at + delay, pay_product_ids="5,5")
        for delay in (-1, 0, 1800, 1801)
    ]
    assert deliver(job, *payments).isEmpty()
    matches_df = deliver(job, make_action(ordered_at, order_product_ids="5,6"))
    assert_same_rows(matches_df, [(100, 1, 5, 1, 0), (100, 2, 5, 1, 1800)])


@pytest.fixture(
    params=["update", "_apply_once"], ids=["before the commit", "after the commit"]
)
def deliver_and_stop(request, deliver, monkeypatch):
    """Like `deliver`, but inject a failure before Spark commits the batch to its checkpoint."""

    def run_job(job, *rows):
        original_method = getattr(job, request.param)

        def call_then_fail(*args):
            original_method(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(job, request.param, call_then_fail)
            deliver(job, *rows)

    return run_job


def test_interrupted_batch_is_applied_exactly_once(
    spark, tmp_path, deliver, deliver_and_stop
):
    job = ClickFloodJob(spark, f"{tmp_path}/job", min_clicks=3)
    deliver_and_stop(job, *clicks(7, 3), *clicks(8, 2))
    assert_same_rows(
        deliver(job, *clicks(8, 2)), [("2024-03-01", 1, 7, 3), ("2024-03-01", 1, 8, 4)]
    )
    assert job.store.commit_count() == 2


def test_stream_deletes_results_beyond_retention_limit(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr("shoptrail.streaming.base._BATCHES_KEPT", 2)
    job = HotCategoriesJob(spark, f"{tmp_path}/job")
    results = [deliver(job, *clicks(1, 1)) for _ in range(3)]
    assert [result.first().click_count for result in results[1:]] == [2, 3]
    assert len(list(tmp_path.glob("job/ranking/commit=*"))) == 2


def test_late_action_merges_visits_across_midnight(spark, tmp_path, deliver):
    job = UserVisitsJob(spark, f"{tmp_path}/job")
    midnight = 14 * 3600
    deliver(
        job,
        *(make_action(second) for second in range(-86_400, midnight, 1000)),
        make_action(midnight + 1700),
    )
    merged_df = deliver(job, make_action(midnight + 10))
    assert collect_rows(merged_df.drop("action_count")) == [
        (1, "2024-02-29 10:00:00", "2024-03-02 00:28:20", 0)
    ]


def test_file_with_old_modification_time_is_ingested(spark, tmp_path, deliver):
    job = HotCategoriesJob(spark, f"{tmp_path}/job")
    deliver(job, *clicks(1, 1))
    backlog_path = tmp_path / "landing/backlog.parquet"
    write_actions(backlog_path, numbered(clicks(1, 2), first=500))
    one_year_ago = time.time() - 365 * 86_400
    os.utime(backlog_path, (one_year_ago, one_year_ago))
    assert collect_rows(deliver(job)) == [(1, "1", 3, 0, 0)]
