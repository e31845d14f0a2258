"""Generators for small edge-case tables with heavy skew and dirty but schema-valid data.

All data is synthetic, including the deliberately corrupted lines and values.
"""

import random
from pathlib import Path

from shoptrail.schema import NUMERIC_FIELDS
from tests.builders import make_action, format_log_line, write_tables

_SECONDS_PER_DAY = 86_400
_LONG_MAX = 2**63 - 1
_EDGE_CASE_TIMES = [
    "",
    "null",
    "2024-02-30 10:00:00",
    "2024-03-01T10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01 10:00:00 ",
    "2024-03-01 10:00:00\n",
    "2024-3-1 10:00:00",
    "2024-03-10 02:30:00",
    "2024-11-03 01:30:00",
    "1969-12-31 23:59:59",
    "1582-10-10 12:00:00",
    "9999-06-30 12:00:00",
]
_EDGE_CASE_DATES = [
    "",
    "null",
    "0000-00-00",
    "2023-02-29",
    "2024-03-01 ",
    "../x=y",
    "1969-12-31",
    "x" * 400,
    "2031-01-01",
]
_EDGE_CASE_LISTS = [
    "",
    ",",
    ",,",
    "1,2,",
    "1,,2",
    ",1",
    "01",
    " 1, 2",
    "1,-1",
    "NULL",
    "2,2,2",
    "9" * 19,
    "1\n",
    "٣",
    None,
]
_KEYWORDS = [
    "lamp",
    "Lamp ",
    " red\tlamp",
    "RED  LAMP",
    "",
    " ",
    "NULL",
    "usb_hub",
    '"55 tv',
]
_KEYWORDS += ["caf\u00e9", "cafe\u0301", "😀"]
_EDGE_CASE_SESSION_IDS = ["", "null", "S1", " s1", "😀", "￥"]
_EDGE_CASE_NUMBERS = [
    "guest",
    " 4",
    "4 ",
    "4.0",
    "+4",
    "007",
    "-0",
    "",
    "1e3",
    "٣",
    str(_LONG_MAX + 1),
    str(-_LONG_MAX - 1),
]
_LOG_FILES = [
    "a",
    "a.log",
    "a b%20.log",
    "007",
    "",
    "_hidden",
    "web/é.log",
    "x*[1]{2}",
    "B=1",
]


def _generate_id_lists(
    rng: random.Random, product_ids: list[int]
) -> tuple[str | None, str | None]:
    category_ids = ",".join(str(product_id % 12) for product_id in product_ids)
    id_lists = [category_ids, ",".join(map(str, product_ids))]
    return tuple(
        rng.choice(_EDGE_CASE_LISTS) if rng.random() < 0.1 else id_list
        for id_list in id_lists
    )


def _generate_behavior_fields(rng: random.Random, product_ids: list[int]) -> dict:
    fields = {}
    for behavior in rng.choices(
        ["click", "search", "order", "pay"],
        [6, 2, 2, 2],
        k=rng.choice([0, 2, *[1] * 10]),
    ):
        if behavior == "click":
            product_id = rng.choice(product_ids)
            fields["click_product_id"] = rng.choice([-1, None, *[product_id] * 30])
            fields["click_category_id"] = rng.choice(
                [-1, None, -7, *[product_id % 12] * 30]
            )
        elif behavior == "search":
            fields["search_keyword"] = rng.choice([None, *_KEYWORDS])
        else:
            id_lists = _generate_id_lists(
                rng, rng.choices(product_ids, k=rng.randint(1, 4))
            )
            fields[f"{behavior}_category_ids"], fields[f"{behavior}_product_ids"] = (
                id_lists
            )
    return fields


def _generate_session(
    rng: random.Random,
    session_id: str,
    num_actions: int,
    gaps: list[int],
    product_ids: list[int],
) -> list[dict]:
    offset_seconds = rng.randrange(-6 * _SECONDS_PER_DAY, 9 * _SECONDS_PER_DAY, 900)
    page_id = rng.choice([1, 1, 2, 9])
    user_ids = [rng.choice([_LONG_MAX, -3, *range(40)])] * 40 + [
        None,
        None,
        rng.randrange(200),
    ]
    rows = []
    for _ in range(num_actions):
        city_id = rng.choice([None, 0, 1, 1, 2, 3, 4])
        fields = {
            "session_id": session_id,
            "user_id": rng.choice(user_ids),
            "page_id": page_id,
            "city_id": city_id,
        }
        if rng.random() < 0.04:
            fields["action_time"] = rng.choice(_EDGE_CASE_TIMES)
        if rng.random() < 0.03:
            fields["action_date"] = rng.choice(_EDGE_CASE_DATES)
        rows.append(
            make_action(
                offset_seconds, **fields, **_generate_behavior_fields(rng, product_ids)
            )
        )
        offset_seconds += rng.choice(gaps)
        follows_path = 0 < page_id < 7 and rng.random() < 0.75
        page_id = (
            page_id + 1
            if follows_path
            else rng.choice([page_id, 1, 1, 1, 3, 9, -2, 2**32 + 1, _LONG_MAX])
        )
    return rows


def _generate_bulk_orders(rng: random.Random) -> list[dict]:
    shared_product_ids = rng.sample(range(1000, 1300), 60)
    baskets = [rng.sample(range(1300), 150) for _ in range(4)] + [
        [*shared_product_ids, 2000 + n] for n in range(3)
    ]
    baskets += [baskets[0], *(rng.sample(range(3000, 3050), 45) for _ in range(4))]
    return [
        make_action(session_id="bulk", order_product_ids=",".join(map(str, basket)))
        for basket in baskets
    ]


def generate_edge_case_actions(seed: int = 7) -> list[dict]:
    """Generate about 3,000 actions, with a third from one crawler session and one action duplicated 100 times."""
    rng = random.Random(seed)
    rows = _generate_session(
        rng, "crawler", 1000, [0] * 40 + [1] * 20 + [40_000], list(range(300))
    )
    for n in range(3):
        rows += _generate_session(
            rng, f"scraper{n}", 120, [2, 3], list(range(100, 170))
        )
    for session_id in _EDGE_CASE_SESSION_IDS + [f"s{n}" for n in range(160)]:
        min_product_id = rng.randrange(0, 120, 3)
        gaps = [0, 5, 5, 20, 20, 60, 899, 1799, 1800, 1801, _SECONDS_PER_DAY]
        rows += _generate_session(
            rng,
            session_id,
            rng.choice([1, 1, 2, 4, 8, 12, 30]),
            gaps,
            list(range(min_product_id, min_product_id + 4)),
        )
    rows += _generate_bulk_orders(rng) + rng.sample(rows, 60)
    rows += [
        make_action(
            click_category_id=3,
            click_product_id=3,
            order_category_ids="3",
            order_product_ids="3,4",
        )
    ] * 100
    searches = (row for row in rows if row["search_keyword"] == "lamp")
    for row, typo in zip(searches, ["lam", "lämp", "lamp2", "😀😀", "red lam p"]):
        row["search_keyword"] = typo
    rng.shuffle(rows)
    seq_numbers = sorted(rng.sample(range(-(2**40), 2**40), len(rows)))
    return rng.sample(
        [{"seq": seq, **row} for seq, row in zip(seq_numbers, rows, strict=True)],
        len(rows),
    )


def _generate_edge_case_line(rng: random.Random, row: dict) -> str:
    row = {
        name: (-1 if name.endswith("_id") else "null") if value is None else value
        for name, value in row.items()
    }
    if rng.random() < 0.08:
        row[rng.choice(NUMERIC_FIELDS)] = rng.choice(_EDGE_CASE_NUMBERS)
    line = format_log_line(row).replace("\n", " ")
    return rng.choice(
        [
            "",
            "___",
            "# rotated",
            line[:40],
            line + "_",
            line + "_x",
            line * 2,
            *[line] * 90,
        ]
    )


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    actions = generate_edge_case_actions(seed)
    logged_actions = actions[:300] + generate_edge_case_actions(seed + 1)[:1200]
    lines = [
        (rng.choice(_LOG_FILES + ["hot.log"] * 5), _generate_edge_case_line(rng, row))
        for row in logged_actions
    ]
    lines += [("clean.log", format_log_line(make_action(n))) for n in range(5)] + [
        ("blank.log", "")
    ]
    paths = {1: [1, 2, 3], 2: [9], 3: [1, 2, 1, 2], 4: [3, 3, 404], 5: [9, _LONG_MAX]}
    return write_tables(
        folder,
        visit_actions=actions,
        action_log=[
            {"seq": -3 * n, "log_file": name, "line": line}
            for n, (name, line) in enumerate(lines)
        ],
        products=[
            {
                "product_id": n,
                "category_id": rng.choice([None, 99, *[n % 12] * 9]),
                "product_name": rng.choice([None, "p"]),
            }
            for n in range(2, 280)
        ],
        categories=[
            {"category_id": n, "category_name": rng.choice([None, "home", f"c{n}"])}
            for n in range(1, 11)
        ],
        cities=[
            {"city_id": n, "city_name": "Twin", "area": area}
            for n, area in enumerate(["north", "north", None, "unknown"], 1)
        ],
        page_paths=[
            {
                "path_id": path_id,
                "path_name": None,
                "step_no": step * step - 1,
                "page_id": page_id,
            }
            for path_id, page_ids in paths.items()
            for step, page_id in enumerate(page_ids)
        ],
    )
