import pytest

from shoptrail.cli import main
from shoptrail.jobs.hop_counts import HopCounts
from shoptrail.jobs.loading import ActionTable, LogLoader
from shoptrail.jobs.totals import CategoryTotals, UserProfiles
from shoptrail.plans import get_query_catalog
from shoptrail.streaming.categories import HotCategoriesJob
from tests.builders import numbered, collect_rows, make_session, write_actions

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def actions(tmp_path):
    write_actions(
        tmp_path / "actions/1.parquet",
        numbered(make_session("s", [8, 9, 8], click_category_id=4)),
    )
    return f"{tmp_path}/actions"


@pytest.fixture
def log(actions, tmp_path):
    main(["export-log", actions, f"{tmp_path}/export"])
    return f"{tmp_path}/export/log"


def test_reports_are_printed(log, tmp_path, capsys):
    main(["hot-categories", log, f"{tmp_path}/hot", "--top", "3", "--on-error", "fail"])
    main(["hot-categories", log, f"{tmp_path}/by-file", "--by-file", "--all-behaviors"])
    main(["page-conversion", log, f"{tmp_path}/conversion", "--path", "8,9"])
    expected = [
        "(4,(3,0,0))",
        "BehaviorCnt(4,3,0,0)",
        "Page 8 - 9 Conversion Rate is:0.5",
    ]
    assert capsys.readouterr().out.splitlines() == expected


def test_loading_commands(spark, log, tmp_path):
    main(["load", log, f"{tmp_path}/loaded"])
    main(["load-flawless", log, f"{tmp_path}/flawless"])
    main(["load-new", log, f"{tmp_path}/loader", "--run-no", "7"])
    main(["merge-log", log, f"{tmp_path}/table"])
    assert spark.read.parquet(f"{tmp_path}/loaded/outcome=loaded").count() == 3
    assert spark.read.parquet(f"{tmp_path}/flawless/actions").count() == 3
    assert collect_rows(
        LogLoader(spark, f"{tmp_path}/loader").files().drop("log_file")
    ) == [(7, 3, 0)]
    assert ActionTable(spark, f"{tmp_path}/table").actions().count() == 3


def test_merges_log_into_existing_action_table(spark, actions, log, tmp_path):
    main(["create-table", actions, f"{tmp_path}/table"])
    main(["merge-log", log, f"{tmp_path}/table"])
    assert (
        collect_rows(
            ActionTable(spark, f"{tmp_path}/table").actions().select("merged_in")
        )
        == [(False,)] * 3
    )


def test_stateful_commands(spark, actions, tmp_path):
    main(["add-category-days", actions, f"{tmp_path}/totals"])
    main(["add-profiles", actions, f"{tmp_path}/profiles"])
    main(["add-hops", actions, f"{tmp_path}/hops"])
    main(["stream", actions, f"{tmp_path}/live", "--job", "hot-categories"])
    assert collect_rows(CategoryTotals(spark, f"{tmp_path}/totals").totals()) == [
        ("4", 3, 0, 0, 1)
    ]
    assert (
        UserProfiles(spark, f"{tmp_path}/profiles").profiles().first().click_count == 3
    )
    assert sorted(collect_rows(HopCounts(spark, f"{tmp_path}/hops").counts())) == [
        (8, 9, 1),
        (9, 8, 1),
    ]
    assert collect_rows(HotCategoriesJob(spark, f"{tmp_path}/live").result()) == [
        (1, "4", 3, 0, 0)
    ]


def test_stream_reads_text_log(spark, log, tmp_path):
    main(["stream", log, f"{tmp_path}/live", "--job", "hot-categories", "--from-log"])
    assert collect_rows(HotCategoriesJob(spark, f"{tmp_path}/live").result()) == [
        (1, "4", 3, 0, 0)
    ]
    with pytest.raises(SystemExit, match="order of arrival"):
        main(
            [
                "stream",
                log,
                f"{tmp_path}/rates",
                "--job",
                "page-conversion",
                "--from-log",
            ]
        )


def test_forecast_accepts_custom_cutoff_date(spark, sample_dir, tmp_path):
    main(
        [
            "query",
            sample_dir,
            f"{tmp_path}/out",
            "--name",
            "category_click_forecast",
            "--cutoff",
            "2024-03-11",
        ]
    )
    dates = {row.action_date for row in spark.read.parquet(f"{tmp_path}/out").collect()}
    assert dates == {f"2024-03-{day}" for day in range(11, 18)}


def test_lists_and_runs_built_in_queries(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_query_catalog())
    main(["query", sample_dir, f"{tmp_path}/out", "--name", "top_categories"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10


def test_rejects_single_page_path():
    with pytest.raises(SystemExit):
        main(["page-conversion", "log", "out", "--path", "1"])
