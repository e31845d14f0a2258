"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shoptrail.schema import ACTIONS_SCHEMA, FIELDS
from shoptrail.sources.tables import TABLE_SCHEMAS

START_TIME = datetime(2024, 3, 1, 10)
_ARROW_TYPES = {"bigint": pa.int64(), "string": pa.string()}


def make_action(second: int = 0, **overrides) -> dict:
    """Build an action `second` seconds after `START_TIME`. Behavior fields are unset unless overridden."""
    event_time = START_TIME + timedelta(seconds=second)
    return {
        **dict.fromkeys(FIELDS, "null"),
        "action_date": f"{event_time:%Y-%m-%d}",
        "action_time": f"{event_time:%Y-%m-%d %H:%M:%S}",
        "user_id": 1,
        "session_id": "s",
        "page_id": 1,
        "click_category_id": -1,
        "click_product_id": -1,
        "city_id": 1,
        **overrides,
    }


def make_session(
    session_id: str, page_ids: Iterable[int], start: int = 0, **overrides
) -> list[dict]:
    """Build a session with one action per page, spaced ten seconds apart."""
    return [
        make_action(start + 10 * i, session_id=session_id, page_id=page_id, **overrides)
        for i, page_id in enumerate(page_ids)
    ]


def numbered(rows: Iterable[dict], first: int = 1) -> list[dict]:
    """Assign sequential `seq` values starting at `first`, preserving any existing `seq`."""
    return [{"seq": seq, **row} for seq, row in enumerate(rows, start=first)]


def group_by_session(rows: Iterable[dict]) -> dict[str, list[dict]]:
    """Group rows by session ID, sorted by `action_time` and `seq`."""
    sessions = {}
    for row in sorted(rows, key=lambda row: (row["action_time"], row["seq"])):
        sessions.setdefault(row["session_id"], []).append(row)
    return sessions


def is_order(row: dict) -> bool:
    return row["order_category_ids"] not in (None, "null")


def format_log_line(row: dict) -> str:
    return "_".join(str(row[name]) for name in FIELDS)


def _make_arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    schema = TABLE_SCHEMAS[table_name]
    column_defs = (
        schema.split(",")
        if isinstance(schema, str)
        else [f.simpleString().replace(":", " ") for f in schema]
    )
    fields = [
        (column, _ARROW_TYPES[data_type])
        for column, data_type in map(str.split, column_defs)
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_actions_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        _make_arrow_table("visit_actions", numbered(rows)), ACTIONS_SCHEMA
    )


def write_actions(path: Path, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table("visit_actions", rows), path)


def write_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write every table to `folder` as Parquet and return the path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            _make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for table_name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def read_text_lines(folder: Path) -> list[str]:
    """Read the lines of all part files in `folder`, in filename order."""
    return [
        line
        for part_file in sorted(folder.glob("part-*"))
        for line in part_file.read_text("utf-8").split("\n")[:-1]
    ]


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(left, right) -> bool:
    both_floats = isinstance(left, float) and isinstance(right, float)
    return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: DataFrame | Sequence[tuple]
) -> None:
    """Assert that both inputs have the same rows, ignoring order and allowing for floating-point rounding."""
    row_lists = [
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    sorted_rows = [sorted(rows, key=_sort_key) for rows in row_lists]
    for actual_row, expected_row in zip(*sorted_rows, strict=False):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"
    assert len(sorted_rows[0]) == len(
        sorted_rows[1]
    ), f"{len(sorted_rows[0])} rows instead of {len(sorted_rows[1])}"
