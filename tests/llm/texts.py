"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "no\u00a0break\u2003space\x1c\x85here",
    "tab\tand\x0bvertical\r\nreturn  twice \n",
    "é e\u0301 ß İ ΟΔΟΣ 漢字。かな 🙂🙂 \x00 nul",
    "it's  <|endoftext|> isn't,it.3.14,x ÷ y ×. \u00a0 end.\n\n\nnext",
    "x" * 5000,
    "again " * 300,
    "a b\na b\n\n\na b \n \na b\r\n# * $ % & | < >",
]
# Extra input columns whose names collide with columns that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "size",
    "score",
    "bucket",
    "kept",
    "row",
    "rows",
    "place",
    "component",
    "shard",
    "toxic",
    "position",
]

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int, vocabulary: int = 3000) -> list[str]:
    syllables = ["ka", "lo", "mi", "ren", "tu", "sé", "va", "ni", "dor", "pe"]
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(count)
    ]


def documents(spark: SparkSession, rows: Iterable[dict | str | None]) -> DataFrame:
    """Build a DataFrame from dicts or texts, adding `CONFLICTING_COLUMNS`. IDs default to the zero-based row index."""
    rows = [row if isinstance(row, dict) else {"text": row} for row in rows]
    records = [
        {"doc_id": doc_id, "lang": "en", "source": "web", **row}
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect one column, or a tuple of several, into a dict keyed by `doc_id`, which must be unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def least_reachable(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}
