"""Test the report jobs on a handwritten log against manually calculated results."""

import gzip

import pytest
from pyspark.errors import AnalysisException

from shoptrail.jobs.reports import (
    report_hot_categories,
    report_hot_categories_by_file,
    report_page_conversion,
)
from shoptrail.operators.conversion import (
    compute_rates_from_counts,
    compute_path_conversion,
    compute_session_conversion,
)
from shoptrail.operators.hops import session_paths
from shoptrail.operators.parsing import get_valid_actions, parse_lines
from shoptrail.sources.textlog import read_lines
from tests.builders import (
    make_action,
    make_actions_df,
    assert_same_rows,
    format_log_line,
    read_text_lines,
    make_session,
)

# Synthetic log covering out-of-order lines, a duplicate list entry, an off-path page, a reload,
# a session that crosses midnight and a keyword that starts with a quote.
LOG = """\
2024-01-01_1_s1_1_2024-01-01 10:00:00_laptop_-1_-1_null_null_null_null_3
2024-01-01_1_s1_3_2024-01-01 10:00:20_null_2_20_null_null_null_null_3
2024-01-01_1_s1_2_2024-01-01 10:00:10_null_1_10_null_null_null_null_3
2024-01-01_1_s1_1_2024-01-01 10:00:30_null_-1_-1_1,2,2_10,20,21_null_null_3
2024-01-01_1_s1_2_2024-01-01 10:00:40_null_-1_-1_null_null_1,3_10,30_3
2024-01-01_2_s2_1_2024-01-01 11:00:00_null_1_11_null_null_null_null_7
2024-01-01_2_s2_9_2024-01-01 11:00:10_null_2_20_null_null_null_null_7
2024-01-01_2_s2_2_2024-01-01 11:00:20_null_3_30_null_null_null_null_7
2024-01-01_2_s2_2_2024-01-01 11:00:30_null_4_40_null_null_null_null_7
2024-01-01_2_s2_3_2024-01-01 11:00:40_null_-1_-1_3,4,9,10_30,40,90,100_null_null_7
2024-01-01_2_s3_4_2024-01-01 11:00:50_null_-1_-1_null_null_5,5,7,8,11_50,51,70,80,110_7
2024-01-02_3_s4_7_2024-01-02 00:00:05_null_6_60_null_null_null_null_9
2024-01-01_3_s4_6_2024-01-01 23:59:55_"55 tv_-1_-1_null_null_null_null_9
"""
TRUNCATED_LINE = "2024-01-01_1_s1_1_2024-01-01 10:00:05_null_7_70"


@pytest.fixture
def write_log(tmp_path):
    def write(**files: str) -> str:
        (tmp_path / "log").mkdir()
        for name, text in files.items():
            (tmp_path / "log" / f"{name}.log").write_text(text)
        return str(tmp_path / "log")

    return write


def format_log_text(rows):
    return "".join(format_log_line(row) + "\n" for row in rows)


def test_hot_categories_report(spark, write_log, tmp_path):
    report_hot_categories(
        spark,
        write_log(web=f"{LOG}{TRUNCATED_LINE}\n{TRUNCATED_LINE}\n"),
        f"{tmp_path}/out",
    )
    assert read_text_lines(tmp_path / "out/report") == [
        "(2,(2,2,0))",
        "(1,(2,1,1))",
        "(3,(1,1,1))",
        "(4,(1,1,0))",
        "(6,(1,0,0))",
        "(10,(0,1,0))",
        "(9,(0,1,0))",
        "(5,(0,0,2))",
        "(11,(0,0,1))",
        "(7,(0,0,1))",
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected").select(
        "log_file", "line", "reason"
    )
    assert_same_rows(rejected_df, [("web.log", TRUNCATED_LINE, "too_few_fields")] * 2)


@pytest.mark.parametrize(
    ("exclusive", "expected"),
    [(True, ["(01,(1,0,0))"]), (False, ["(01,(1,0,0))", "(2,(0,1,1))", "(1,(0,1,0))"])],
)
def test_exclusive_flag_controls_counting_of_multi_behavior_lines(
    spark, write_log, tmp_path, exclusive, expected
):
    line = format_log_text(
        [
            make_action(
                user_id="guest",
                click_category_id="01",
                order_category_ids="1,2",
                pay_category_ids="2",
            )
        ]
    )
    report_hot_categories(
        spark, write_log(web=line), f"{tmp_path}/out", exclusive=exclusive
    )
    assert read_text_lines(tmp_path / "out/report") == expected


def test_partial_counts_are_stored_and_merged(spark, write_log, tmp_path):
    log_dir = write_log(a=LOG)
    (tmp_path / "log/b.log.gz").write_bytes(
        gzip.compress(LOG.replace("\n", "\r\n").encode())
    )
    ranking_df = report_hot_categories_by_file(spark, log_dir, f"{tmp_path}/out", n=2)
    assert read_text_lines(tmp_path / "out/report") == [
        "BehaviorCnt(2,4,4,0)",
        "BehaviorCnt(1,4,2,2)",
    ]
    assert [row.file_count for row in ranking_df.collect()] == [2, 2]
    partials_df = spark.read.parquet(f"{tmp_path}/out/partials").filter(
        "category_id = '5'"
    )
    assert_same_rows(partials_df, [("a.log", "5", 0, 0, 2), ("b.log.gz", "5", 0, 0, 2)])


def test_page_conversion_report(spark, write_log, tmp_path):
    report_page_conversion(
        spark, write_log(web=LOG + TRUNCATED_LINE), f"{tmp_path}/out"
    )
    assert read_text_lines(tmp_path / "out/report") == [
        "Page 1 - 2 Conversion Rate is:0.6666666666666666",
        "Page 2 - 3 Conversion Rate is:0.5",
        "Page 6 - 7 Conversion Rate is:1.0",
    ]
    assert spark.read.parquet(f"{tmp_path}/out/rejected").count() == 1


def test_timestamp_ties_break_by_file_then_line_and_small_rates_use_scientific_notation(
    spark, write_log, tmp_path
):
    files = {
        "b": format_log_text([make_action(page_id=9), make_action(page_id=1)]),
        "a": format_log_text([make_action(page_id=5)] * 2000),
    }
    report_page_conversion(
        spark, write_log(**files), f"{tmp_path}/out", path=[5, 9, 1, 5]
    )
    expected = [
        "Page 5 - 9 Conversion Rate is:5.0E-4",
        "Page 9 - 1 Conversion Rate is:1.0",
    ]
    assert read_text_lines(tmp_path / "out/report") == expected


@pytest.mark.parametrize(
    "job",
    [report_hot_categories, report_hot_categories_by_file, report_page_conversion],
)
def test_fail_mode_raises_without_writing_output(spark, write_log, tmp_path, job):
    with pytest.raises(Exception, match="too_few_fields"):
        job(
            spark,
            write_log(web=LOG + TRUNCATED_LINE),
            f"{tmp_path}/out",
            on_error="fail",
        )
    assert not (tmp_path / "out").exists()


def test_existing_report_is_not_overwritten(spark, write_log, tmp_path):
    log_dir = write_log(web=LOG)
    report_hot_categories(spark, log_dir, f"{tmp_path}/out", n=1)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        report_hot_categories(spark, log_dir, f"{tmp_path}/out", n=2)
    assert read_text_lines(tmp_path / "out/report") == ["(2,(2,2,0))"]


def test_operators_accept_parsed_lines_directly(spark, write_log):
    actions_df = get_valid_actions(parse_lines(read_lines(spark, write_log(web=LOG))))
    expected_paths = [
        ("s1", 1, [1, 2, 3, 1, 2]),
        ("s2", 1, [1, 9, 2, 2, 3]),
        ("s3", 1, [4]),
        ("s4", 1, [6, 7]),
    ]
    assert_same_rows(session_paths(actions_df), expected_paths)
    assert_same_rows(
        compute_session_conversion(actions_df),
        [(1, 2, 1, 3, 1 / 3), (2, 3, 2, 4, 0.5), (6, 7, 1, 1, 1.0)],
    )


def test_path_conversion_supports_repeated_pages_and_64_bit_ids(spark):
    large_id = 2**32 + 1
    actions_df = make_actions_df(spark, make_session("s", [1, 2, 1, large_id, 2, 1]))
    expected = [(1, 2, 1, 3, 1 / 3), (2, 1, 2, 2, 1.0), (1, large_id, 1, 3, 1 / 3)]
    assert_same_rows(
        compute_path_conversion(actions_df, [1, 2, 1, 2, 1, large_id]), expected
    )
    with pytest.raises(ValueError, match="two pages"):
        compute_path_conversion(actions_df, [1])


def test_missing_page_view_count_defaults_to_one(spark):
    counts_df = spark.createDataFrame(
        [(1, 2, 3), (8, 9, 2)], "from_page long, to_page long, hop_count long"
    )
    views_df = spark.createDataFrame([(1, 4)], "page_id long, page_views long")
    assert_same_rows(
        compute_rates_from_counts(counts_df, views_df),
        [(1, 2, 3, 4, 0.75), (8, 9, 2, 1, 2.0)],
    )
