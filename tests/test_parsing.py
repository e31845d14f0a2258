"""Test parsing of log lines, ID lists and timestamps. Malformed inputs are synthetic."""

import pytest
from pyspark.sql.functions import col

from shoptrail.functions.behaviors import with_marker
from shoptrail.functions.text import split_id_list, parse_id_list, parse_strict_bigint
from shoptrail.functions.times import epoch_seconds, format_epoch_seconds
from shoptrail.jobs.exports import export_feeds, export_log
from shoptrail.operators.parsing import (
    get_valid_actions,
    apply_error_policy,
    parse_lines,
    get_rejected_lines,
    split_lines,
)
from shoptrail.schema import FIELDS
from shoptrail.sources.tables import read_actions
from shoptrail.sources.textlog import read_lines
from tests.builders import (
    make_action,
    make_actions_df,
    assert_same_rows,
    format_log_line,
    collect_rows,
)


def evaluate_expression(spark, expression, inputs, column_name="text"):
    df = spark.createDataFrame([(text,) for text in inputs], f"{column_name} string")
    return dict(collect_rows(df.select(column_name, expression)))


def make_log_lines_df(spark, *lines):
    rows = [(seq, "web.log", line) for seq, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq bigint, log_file string, line string")


def test_split_id_list_preserves_raw_entries(spark):
    expected = {
        "2,2": ["2", "2"],
        "1,2,": ["1", "2"],
        "1,,2": ["1", "", "2"],
        ",": [],
        "": [""],
        "01, 2": ["01", " 2"],
        "NULL": ["NULL"],
        "null": None,
        None: None,
    }
    assert (
        evaluate_expression(
            spark, split_id_list("order_category_ids"), expected, "order_category_ids"
        )
        == expected
    )


def test_parse_id_list_keeps_only_valid_numeric_ids(spark):
    expected = {
        "01, 2,3": [1, 3],
        "1,-1,,4x,5\n": [1],
        "9" * 19: [],
        "9" * 18: [10**18 - 1],
        "": [],
        "null": None,
    }
    assert (
        evaluate_expression(
            spark, parse_id_list("pay_product_ids"), expected, "pay_product_ids"
        )
        == expected
    )


def test_strict_bigint_parsing(spark):
    valid = {"+4": 4, "007": 7, "-1": -1, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    invalid = dict.fromkeys([" 4", "4 ", "4\n", "4.0", "1e3", "", "+", "٣", str(2**63)])
    assert (
        evaluate_expression(spark, parse_strict_bigint(col("text")), valid | invalid)
        == valid | invalid
    )


def test_timestamps_parse_as_utc_and_round_trip(spark):
    valid = {
        "1970-01-01 00:00:01": 1,
        "1969-12-31 23:59:59": -1,
        "2024-03-10 02:30:00": 1_710_037_800,
    }
    invalid = dict.fromkeys(
        [
            "2023-02-29 00:00:00",
            "2024-03-01 24:00:00",
            "2024-03-01T10:00:00",
            "2024-03-01",
            "",
        ]
    )
    assert (
        evaluate_expression(spark, epoch_seconds(col("text")), valid | invalid)
        == valid | invalid
    )
    assert evaluate_expression(
        spark, format_epoch_seconds(epoch_seconds(col("text"))), valid
    ) == {text: text for text in valid}


def test_malformed_lines_report_first_rejection_reason(spark):
    lines_df = make_log_lines_df(
        spark,
        format_log_line(make_action(search_keyword='"55 tv')) + "__",
        format_log_line(make_action(search_keyword="usb_hub")),
        "___",
        format_log_line(make_action(page_id="x", city_id="y")),
        format_log_line(make_action(city_id="")),
    )
    assert collect_rows(
        get_rejected_lines(parse_lines(lines_df)).select(
            "seq", "field_count", "reason", "bad_field"
        )
    ) == [
        (1, 14, "too_many_fields", None),
        (2, 0, "too_few_fields", None),
        (3, 13, "bad_number", "page_id"),
        (4, 12, "too_few_fields", None),
    ]
    untyped_df = get_valid_actions(split_lines(lines_df)).select(
        "page_id", "search_keyword"
    )
    assert collect_rows(untyped_df) == [("1", '"55 tv'), ("x", "null")]


def test_fail_policy_raises_despite_column_pruning(spark):
    parsed_df = parse_lines(
        make_log_lines_df(spark, format_log_line(make_action(user_id="guest")))
    )
    with pytest.raises(Exception, match=r"rejected log line \(bad_number\) in web.log"):
        apply_error_policy(parsed_df, "fail").count()
    with pytest.raises(ValueError, match="on_error"):
        apply_error_policy(parsed_df, "ignore")


def test_log_export_round_trip_preserves_actions_and_order(
    spark, awkward_dir, tmp_path
):
    actions = read_actions(spark, awkward_dir)
    export_log(actions, str(tmp_path))
    rejected_df = spark.read.parquet(f"{tmp_path}/held_back")
    expected_df = (
        actions.join(rejected_df, "seq", "left_anti")
        .orderBy("seq")
        .select(*map(with_marker, FIELDS))
    )
    parsed_df = apply_error_policy(
        parse_lines(read_lines(spark, f"{tmp_path}/log")), "fail"
    )
    assert collect_rows(parsed_df.orderBy("seq").select(*FIELDS)) == collect_rows(
        expected_df
    )
    assert {row.problem for row in rejected_df.collect()} == {"missing_id", "separator"}


def test_export_partitions_by_feed_and_preserves_all_columns(spark, tmp_path):
    rows = [
        make_action(click_category_id=1, order_category_ids="2"),
        make_action(),
        make_action(pay_category_ids=""),
    ]
    actions = make_actions_df(spark, rows)
    export_feeds(actions, f"{tmp_path}/feeds")
    for feed, seq in {"click": 1, "order": 1, "payment": 3}.items():
        feed_df = spark.read.parquet(f"{tmp_path}/feeds/feed={feed}")
        assert_same_rows(
            feed_df.select(*actions.columns), actions.filter(col("seq") == seq)
        )
