"""Check that a job's I/O scales with its input size rather than its stored history."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, md5, pmod, xxhash64

from shoptrail.functions.times import format_epoch_seconds
from shoptrail.jobs.hop_counts import HopCounts
from shoptrail.jobs.reports import report_page_conversion
from shoptrail.jobs.totals import UserProfiles
from shoptrail.operators.parsing import format_lines
from shoptrail.schema import ACTIONS_SCHEMA
from shoptrail.sources.workspace import create_work_path, working_scope
from shoptrail.streaming.categories import SlidingHotCategoriesJob
from shoptrail.streaming.conversion import PathConversionJob
from shoptrail.streaming.users import UserVisitsJob
from tests.builders import make_action, make_actions_df, numbered, make_session


@pytest.fixture(scope="module")
def counted(spark):
    """Return a session with vectored I/O disabled so that Hadoop's statistics include every read."""
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    return session


@contextmanager
def traffic(spark):
    def get_io_totals():
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return {
            "read": sum(s.getBytesRead() for s in fs_stats),
            "written": sum(s.getBytesWritten() for s in fs_stats),
        }

    io_bytes = get_io_totals()
    yield io_bytes
    io_bytes.update(
        {name: total - io_bytes[name] for name, total in get_io_totals().items()}
    )


def get_total_file_size(folder, pattern="**/part-*"):
    return sum(
        file.stat().st_size
        for file in Path(str(folder).removeprefix("file:")).glob(pattern)
    )


def history(spark, num_rows=200_000):
    """Generate clicks spread over 60 days starting on 2024-02-01."""
    column_overrides = {
        "seq": col("id"),
        "user_id": xxhash64(expr("id div 2")),
        "session_id": md5(expr("string(id div 4)")),
        "page_id": pmod(xxhash64("id"), lit(2000)),
        "click_category_id": pmod(xxhash64("id"), lit(7)),
        "action_time": format_epoch_seconds(
            expr(f"1706745600 + id * 60 * 86400 div {num_rows}")
        ),
    }
    return (
        spark.range(num_rows)
        .withColumns(
            {name: lit(value) for name, value in make_action().items()}
            | column_overrides
        )
        .to(ACTIONS_SCHEMA)
    )


@pytest.mark.parametrize(
    "job_type",
    [
        HopCounts,
        UserProfiles,
        PathConversionJob,
        UserVisitsJob,
        SlidingHotCategoriesJob,
    ],
)
def test_incremental_load_reads_and_writes_small_fraction_of_store(
    counted, tmp_path, job_type
):
    job = job_type(counted, str(tmp_path))

    def load_batch(actions, name):
        if hasattr(job, "add_load"):
            return job.add_load(actions, name)
        with job.store.commit(name) as commit:
            job.update(job.transform(actions), commit)

    load_batch(history(counted), "history")
    existing_row = history(counted).filter("seq = 98000").first()
    late_rows = make_session(
        existing_row.session_id,
        range(10),
        user_id=existing_row.user_id,
        click_category_id=1,
    )
    with traffic(counted) as io_bytes:
        load_batch(
            make_actions_df(counted, numbered(late_rows, first=10**9)).coalesce(1),
            "late",
        )
    assert (
        0 < io_bytes["read"] < get_total_file_size(tmp_path) / 5 > io_bytes["written"]
    )


def test_conversion_report_scans_log_and_intermediate_steps_once(counted, tmp_path):
    format_lines(history(counted)).select("line").write.text(f"{tmp_path}/log")
    with working_scope(counted):
        with traffic(counted) as io_bytes:
            report_page_conversion(counted, f"{tmp_path}/log", f"{tmp_path}/out")
        intermediate_bytes = get_total_file_size(
            create_work_path(counted, "any").rpartition("/")[0], "log-pass*/**/part-*"
        )
    assert (
        0.8 * intermediate_bytes
        < io_bytes["read"] - get_total_file_size(tmp_path / "log")
        < 1.5 * intermediate_bytes
    )
