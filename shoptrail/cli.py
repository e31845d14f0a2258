"""Command-line interface. See `python -m shoptrail --help`."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import exports, loading, reports
from shoptrail.jobs.hop_counts import HopCounts
from shoptrail.jobs.totals import CategoryTotals, UserProfiles
from shoptrail.operators.parsing import ERROR_POLICIES
from shoptrail.plans import get_query_catalog
from shoptrail.schema import MAIN_PATH
from shoptrail.session import build_session
from shoptrail.sources.textlog import read_lines, stream_lines
from shoptrail.streaming.base import stream_actions, stream_log_actions
from shoptrail.streaming.categories import HotCategoriesJob, SlidingHotCategoriesJob
from shoptrail.streaming.conversion import PathConversionJob
from shoptrail.streaming.ingest import FirstDeliveries, LogIngest
from shoptrail.streaming.orders import OrderPaymentMatchJob
from shoptrail.streaming.users import ClickFloodJob, UserVisitsJob

_STREAMS = {
    "log-ingest": LogIngest,
    "dedupe": FirstDeliveries,
    "hot-categories": HotCategoriesJob,
    "sliding-hot-categories": SlidingHotCategoriesJob,
    "page-conversion": PathConversionJob,
    "user-visits": UserVisitsJob,
    "order-payment-match": OrderPaymentMatchJob,
    "click-floods": ClickFloodJob,
}
_PATH_ARG_HELP = {
    "log": "a text log: one file, a folder or a glob",
    "actions": "a Parquet table of typed actions",
    "landing": "the folder in which new files land",
    "output": "a folder that does not exist yet",
    "store": "the folder that holds this job's state and results",
    "data_dir": "the folder of the input tables",
}


def _print_report(report: DataFrame, *order: str) -> None:
    for row in report.orderBy(*order).select("report_line").toLocalIterator():
        print(row.report_line)


def _run_hot_categories(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the log's categories by clicks, then orders, then payments."""
    job = (
        reports.report_hot_categories_by_file
        if args.by_file
        else reports.report_hot_categories
    )
    _print_report(
        job(
            spark,
            args.log,
            args.output,
            args.top,
            not args.all_behaviors,
            args.on_error,
        ),
        "place",
    )


def _run_page_conversion(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report the conversion rate of each step of a page path."""
    report = reports.report_page_conversion(
        spark, args.log, args.output, args.path, args.on_error
    )
    _print_report(report, "from_page", "to_page")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a text log into a typed table and a quarantine."""
    loading.load_log(spark, args.log, args.output, args.on_error)


def _load_valid_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load only the log files in which every line parses."""
    loading.load_valid_files(spark, args.log, args.output)


def _load_new_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the log files that earlier runs have not loaded."""
    loading.LogLoader(spark, args.store).load_new_files(args.landing, args.run_no)


def _create_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create an action table from existing actions, as a target for `merge-log`."""
    loading.ActionTable(spark, args.store).create(spark.read.parquet(args.actions))


def _merge_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a log into an action table, inserting only the missing actions."""
    loading.ActionTable(spark, args.store).merge(read_lines(spark, args.log))


def _export_log(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write typed actions in the log's text format."""
    exports.export_log(spark.read.parquet(args.actions), args.output)


def _add_category_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add complete days to the stored category totals."""
    CategoryTotals(spark, args.store).add_days(spark.read.parquet(args.actions))


def _add_profiles(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a batch, identified by its path, to the stored user profiles."""
    UserProfiles(spark, args.store).add_load(
        spark.read.parquet(args.actions), args.actions
    )


def _add_hops(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a batch, identified by its path, to the stored page transition counts."""
    HopCounts(spark, args.store).add_load(
        spark.read.parquet(args.actions), args.actions
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job_type = _STREAMS[args.job]
    if args.from_log and job_type in (PathConversionJob, OrderPaymentMatchJob):
        raise SystemExit(
            f"{args.job} needs typed actions with their order of arrival, not a text log"
        )
    source = (
        stream_lines
        if job_type is LogIngest
        else stream_log_actions if args.from_log else stream_actions
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    stream = source(spark, args.landing, args.files_per_batch)
    job_type(spark, args.store).start(stream, **trigger).awaitTermination()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query and write its result as Parquet."""
    options = {"cutoff": args.cutoff} if args.cutoff else {}
    get_query_catalog()[args.name](spark, args.data_dir, **options).write.parquet(
        args.output
    )


def _parse_page_path(text: str) -> list[int]:
    pages = [int(page) for page in text.split(",")]
    if len(pages) < 2:
        raise argparse.ArgumentTypeError("a path needs at least two pages")
    return pages


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Clickstream analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., None], *path_args: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        return command

    hot = add_command("hot-categories", _run_hot_categories, "log", "output")
    hot.add_argument(
        "--top", type=int, default=10, help="how many categories to report"
    )
    hot.add_argument(
        "--all-behaviors",
        action="store_true",
        help="count a line under each behaviour it shows",
    )
    hot.add_argument(
        "--by-file", action="store_true", help="also store the counts of each log file"
    )
    conversion = add_command("page-conversion", _run_page_conversion, "log", "output")
    conversion.add_argument(
        "--path",
        type=_parse_page_path,
        default=MAIN_PATH,
        help="page ids, separated by commas",
    )
    for command in (hot, conversion, add_command("load", _load, "log", "output")):
        command.add_argument(
            "--on-error",
            choices=ERROR_POLICIES,
            default="quarantine",
            help="for bad lines",
        )
    add_command("load-flawless", _load_valid_files, "log", "output")
    load_new = add_command("load-new", _load_new_files, "landing", "store")
    load_new.add_argument(
        "--run-no",
        type=int,
        required=True,
        help="recorded with the files that this run takes",
    )
    add_command("create-table", _create_table, "actions", "store")
    add_command("merge-log", _merge_log, "log", "store")
    add_command("export-log", _export_log, "actions", "output")
    add_command("add-category-days", _add_category_days, "actions", "store")
    add_command("add-profiles", _add_profiles, "actions", "store")
    add_command("add-hops", _add_hops, "actions", "store")
    stream = add_command("stream", _run_stream, "landing", "store")
    stream.add_argument("--job", choices=_STREAMS, required=True)
    stream.add_argument(
        "--from-log",
        action="store_true",
        help="the landing files are text logs, not Parquet",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; else catch up and stop",
    )
    stream.add_argument("--files-per-batch", type=int)
    query = add_command("query", _run_query, "data_dir", "output")
    query.add_argument(
        "--name",
        choices=get_query_catalog(),
        required=True,
        metavar="NAME",
        help="see the command `list`",
    )
    query.add_argument(
        "--cutoff",
        help="for queries that split the log at a date: that date, as yyyy-MM-dd",
    )
    commands.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_query_catalog().items():
            print(f"{name}: {query.__doc__}")
    else:
        args.run(build_session(), args)
