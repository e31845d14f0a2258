"""Test log ingestion: input order, strict file validation, incremental loads and merges. Malformed lines are synthetic."""

import gzip

import pytest

from shoptrail.jobs.loading import (
    ActionTable,
    LogLoader,
    load_valid_files,
    load_log,
)
from shoptrail.jobs.reports import report_hot_categories_by_file
from shoptrail.plans import logs
from shoptrail.sources.textlog import read_lines
from tests.builders import (
    make_action,
    make_actions_df,
    assert_same_rows,
    format_log_line,
    collect_rows,
    write_tables,
)


def write_log_file(folder, name, *lines):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(
        "".join(
            (line if isinstance(line, str) else format_log_line(line)) + "\n"
            for line in lines
        )
    )


@pytest.fixture
def spark_with_small_blocks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    return session


def test_load_partitions_by_date_and_preserves_input_order(
    spark_with_small_blocks, tmp_path
):
    write_log_file(
        tmp_path / "log",
        "b.log",
        make_action(page_id=500, action_date="../junk"),
        "broken",
        make_action(page_id=501),
    )
    write_log_file(
        tmp_path / "log", "a.log", *(make_action(page_id=page) for page in range(500))
    )
    actions = load_log(spark_with_small_blocks, f"{tmp_path}/log", f"{tmp_path}/out")
    assert collect_rows(actions.orderBy("seq").select("page_id")) == [
        (page,) for page in range(502)
    ]
    partitions = {path.name for path in (tmp_path / "out/outcome=loaded").iterdir()}
    assert partitions == {"action_day=2024-03-01", "action_day=undated"}
    quarantine_df = spark_with_small_blocks.read.parquet(
        f"{tmp_path}/out/outcome=rejected"
    )
    assert collect_rows(quarantine_df.select("log_file", "line")) == [
        ("b.log", "broken")
    ]


def test_first_malformed_line_number_is_correct_across_splits(
    spark_with_small_blocks, tmp_path
):
    write_log_file(
        tmp_path / "log",
        "bad.log",
        *[make_action()] * 433,
        "",
        *[make_action()] * 200,
        "broken",
    )
    write_log_file(tmp_path / "log", "good.log", make_action(), make_action())
    validation_df = load_valid_files(
        spark_with_small_blocks, f"{tmp_path}/log", f"{tmp_path}/out"
    )
    assert_same_rows(
        validation_df,
        [("bad.log", 635, 2, 434, False, 0), ("good.log", 2, 0, None, True, 2)],
    )


def test_read_lines_opens_only_requested_files(spark, tmp_path):
    write_log_file(tmp_path / "log", "a.log", "wanted")
    # Deliberately invalid gzip, so opening this file would fail.
    write_log_file(tmp_path / "log", "b.log.gz", "corrupt")
    assert collect_rows(
        read_lines(spark, f"{tmp_path}/log", only=["a.log"]).select("line")
    ) == [("wanted",)]


def test_merge_inserts_each_missing_action_once(spark, tmp_path):
    existing_rows = [
        make_action(page_id=1, search_keyword=None, click_product_id=None)
    ] * 2 + [make_action(page_id=2, city_id=None)]
    lines = [
        make_action(page_id="+1"),
        make_action(page_id=2),
        make_action(page_id=3),
        make_action(page_id="003"),
        "broken",
        "broken",
    ]
    write_log_file(tmp_path / "log", "a.log", *lines)
    table = ActionTable(spark, f"{tmp_path}/store")
    table.create(make_actions_df(spark, existing_rows))
    for _ in range(2):
        table.merge(read_lines(spark, f"{tmp_path}/log"))
        merged_df = table.actions().select("seq", "page_id", "merged_in")
        assert_same_rows(
            merged_df,
            [(1, 1, False), (2, 1, False), (3, 2, False), (4, 2, True), (5, 3, True)],
        )
        assert table.rejected().count() == 2


@pytest.mark.parametrize("pattern", ["landing", "landing/*/web.log"])
def test_same_filename_in_different_directories_is_tracked_separately(
    spark, tmp_path, pattern
):
    log_path = f"{tmp_path}/{pattern}"
    loader = LogLoader(spark, f"{tmp_path}/store")
    write_log_file(
        tmp_path / "landing/day=1", "web.log", make_action(click_category_id=4)
    )
    loader.load_new_files(log_path, run_no=1)
    write_log_file(
        tmp_path / "landing/day 2+é",
        "web.log",
        make_action(click_category_id=4),
        "broken",
    )
    loader.load_new_files(log_path, run_no=2)
    assert_same_rows(
        loader.files(), [("day=1/web.log", 1, 1, 0), ("day 2+é/web.log", 2, 1, 1)]
    )
    validation_df = load_valid_files(spark, log_path, f"{tmp_path}/strict").select(
        "log_file", "accepted"
    )
    assert_same_rows(
        validation_df, [("day=1/web.log", True), ("day 2+é/web.log", False)]
    )
    assert (
        report_hot_categories_by_file(spark, log_path, f"{tmp_path}/report")
        .first()
        .file_count
        == 2
    )


def test_single_file_is_identified_by_basename(spark, tmp_path):
    write_log_file(tmp_path / "log", "a.log", "line")
    assert read_lines(spark, f"{tmp_path}/log/a.log").first().log_file == "a.log"


@pytest.mark.parametrize("query", [logs.parse_actions])
def test_byte_order_mark_is_preserved_on_any_line(spark, tmp_path, query):
    spark_without_coalescing = spark.newSession()
    spark_without_coalescing.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    rows = [
        make_action(page_id=page, action_date="\ufeff" * (page % 3) + "2024-03-01")
        for page in range(1, 100)
    ]
    lines = [
        {"seq": seq, "log_file": f"{seq % 7}.log", "line": format_log_line(row)}
        for seq, row in enumerate(rows)
    ]
    loaded_df = query(
        spark_without_coalescing, write_tables(tmp_path, action_log=lines)
    )
    assert_same_rows(
        loaded_df.select("page_id", "action_date"),
        [(row["page_id"], row["action_date"]) for row in rows],
    )


def test_sparse_date_partition_is_written_as_one_file(
    spark_with_small_blocks, tmp_path
):
    write_log_file(
        tmp_path / "log",
        "a.log",
        *(
            make_action(-(10**8) * (page % 50 == 0), page_id=page)
            for page in range(500)
        ),
    )
    load_log(spark_with_small_blocks, f"{tmp_path}/log", f"{tmp_path}/out")
    assert (
        len(list(tmp_path.glob("out/outcome=loaded/action_day=2020*/*.parquet"))) == 1
    )
