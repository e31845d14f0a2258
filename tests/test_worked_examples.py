"""Test queries on small synthetic tables against manually calculated results."""

import random
from dataclasses import dataclass

import pytest

from shoptrail.operators.conversion import conversion_intervals
from shoptrail.plans import get_query_catalog
from shoptrail.schema import FIELDS, NUMERIC_FIELDS
from tests.builders import (
    make_action,
    make_actions_df,
    assert_same_rows,
    numbered,
    collect_rows,
    make_session,
    write_tables,
)
from tests.test_reports import LOG

SECONDS_PER_DAY = 86_400
LOOKUP_TABLES = {
    "products": [
        {"product_id": product, "category_id": category, "product_name": f"p{product}"}
        for product, category in {10: 1, 11: 1, 20: 1, 30: None}.items()
    ],
    "categories": [{"category_id": 1, "category_name": "lamps"}],
    "cities": [
        {"city_id": city, "city_name": f"c{city}", "area": area}
        for city, area in {1: "N", 3: "N", 7: "S", 8: None}.items()
    ],
    "page_paths": [
        {"path_id": path, "step_no": step, "page_id": page}
        for path, step, page in [
            (1, 30, 2),
            (1, 5, 3),
            (1, 10, 1),
            (2, 1, 1),
            (3, 1, 2),
            (3, 2, 2),
            (3, 3, 9),
        ]
    ],
}
# Pages by session: s1: 1, 2, 3, 1, 2; s2: 1, 9, 2, 2, 3; s3: 4; s4: 6, 7. `seq` is the log line number.
SHOP_ACTIONS = [
    {
        name: int(value) if name in NUMERIC_FIELDS else value
        for name, value in zip(FIELDS, line.split("_"))
    }
    for line in LOG.splitlines()
]
SHOP_CATEGORY_COUNTS = [
    ("2", 2, 2, 0),
    ("1", 2, 1, 1),
    ("3", 1, 1, 1),
    ("4", 1, 1, 0),
    ("6", 1, 0, 0),
    ("10", 0, 1, 0),
    ("9", 0, 1, 0),
    ("5", 0, 0, 2),
    ("11", 0, 0, 1),
    ("7", 0, 0, 1),
    ("8", 0, 0, 1),
]


@dataclass
class Example:
    """Input actions and the expected result, optionally restricted to the space-separated `columns`."""

    actions: list[dict]
    result: list[tuple]
    columns: str = "*"


def click(category, second=0, **fields):
    return make_action(second, click_category_id=category, **fields)


def search(keyword, num_sessions=1):
    return [
        make_action(search_keyword=keyword, session_id=f"s{i}")
        for i in range(num_sessions)
    ]


def make_action_burst(session_id, count, **fields):
    """Build `count` distinct actions within one minute, the first on page 1 and the rest on page 2."""
    return [
        make_action(second, session_id=session_id, page_id=1 + bool(second), **fields)
        for second in range(count)
    ]


def at(time_of_day):
    return f"2024-03-01 {time_of_day}"


def to_single_column_rows(*values):
    return [(value,) for value in values]


EXAMPLES = {
    "classify_actions": Example(
        [
            click(1, order_category_ids="1"),
            make_action(order_category_ids="", pay_category_ids="1"),
        ]
        + [
            make_action(pay_category_ids="NULL", search_keyword="a"),
            make_action(search_keyword=""),
        ]
        + [click(None, click_product_id=1)],
        [(1, "click"), (2, "order"), (3, "payment"), (4, "search"), (5, None)],
        "seq behavior",
    ),
    "click_actions": Example(
        SHOP_ACTIONS, to_single_column_rows(2, 3, 6, 7, 8, 9, 12), "seq"
    ),
    "order_actions": Example(SHOP_ACTIONS, to_single_column_rows(4, 10), "seq"),
    "payment_actions": Example(SHOP_ACTIONS, to_single_column_rows(5, 11), "seq"),
    "order_categories": Example(
        SHOP_ACTIONS,
        [(4, "1"), (4, "2"), (4, "2"), (10, "3"), (10, "4"), (10, "9"), (10, "10")],
        "seq category_id",
    ),
    "payment_categories": Example(
        SHOP_ACTIONS,
        [(5, "1"), (5, "3"), (11, "5"), (11, "5"), (11, "7"), (11, "8"), (11, "11")],
        "seq category_id",
    ),
    "click_counts": Example(
        SHOP_ACTIONS, [("1", 2), ("2", 2), ("3", 1), ("4", 1), ("6", 1)]
    ),
    "order_counts": Example(
        SHOP_ACTIONS, [("1", 1), ("2", 2), ("3", 1), ("4", 1), ("9", 1), ("10", 1)]
    ),
    "payment_counts": Example(
        SHOP_ACTIONS, [("1", 1), ("3", 1), ("5", 2), ("7", 1), ("8", 1), ("11", 1)]
    ),
    "join_category_counts": Example(SHOP_ACTIONS, SHOP_CATEGORY_COUNTS),
    "union_category_counts": Example(SHOP_ACTIONS, SHOP_CATEGORY_COUNTS),
    "sort_categories": Example(
        SHOP_ACTIONS,
        [
            (rank, key, {"1": "lamps"}.get(key), *counts)
            for rank, (key, *counts) in enumerate(SHOP_CATEGORY_COUNTS, 1)
        ],
    ),
    "session_hops": Example(
        SHOP_ACTIONS,
        [
            ("s1", 1, 1, 3, 1, 2),
            ("s1", 2, 3, 2, 2, 3),
            ("s1", 3, 2, 4, 3, 1),
            ("s1", 4, 4, 5, 1, 2),
        ]
        + [
            ("s2", 1, 6, 7, 1, 9),
            ("s2", 2, 7, 8, 9, 2),
            ("s2", 3, 8, 9, 2, 2),
            ("s2", 4, 9, 10, 2, 3),
        ]
        + [("s4", 1, 13, 12, 6, 7)],
    ),
    "path_hops": Example(
        SHOP_ACTIONS,
        [
            ("s1", 1, 1, 2),
            ("s1", 3, 2, 3),
            ("s1", 4, 1, 2),
            ("s2", 9, 2, 3),
            ("s4", 13, 6, 7),
        ],
    ),
    "path_page_actions": Example(
        SHOP_ACTIONS, to_single_column_rows(1, 2, 3, 4, 5, 6, 8, 9, 10, 11, 13), "seq"
    ),
    "page_views": Example(SHOP_ACTIONS, [(1, 3), (2, 4), (3, 2), (4, 1), (6, 1)]),
    "hop_counts": Example(
        SHOP_ACTIONS,
        [(1, 2, 2), (2, 3, 2), (3, 1, 1), (1, 9, 1), (9, 2, 1), (2, 2, 1), (6, 7, 1)],
    ),
    "hot_categories_by_users": Example(
        [click(1)] * 9 + [click(2, user_id=2), click(2, user_id=3)],
        [(1, "2"), (2, "1")],
        "place category_id",
    ),
    "hot_categories_without_crawlers": Example(
        make_action_burst("bot", 30, click_category_id=1)
        + [click(1)] * 3
        + [click(2), click(2, 5)],
        [(1, "2", 2), (2, "1", 1)],
        "place category_id click_count",
    ),
    "conversion_intervals": Example(
        make_session("a", [1, 2]) + make_session("b", [1]),
        [(1, 2, 0.5, 0.5, 0.0, 1.0)],
        "from_page to_page conversion_rate standard_error rate_low rate_high",
    ),
    "conversion_ignoring_reloads": Example(
        SHOP_ACTIONS, [(1, 2, 2, 3, 2 / 3), (2, 3, 2, 3, 2 / 3), (6, 7, 1, 1, 1.0)]
    ),
    "purchase_entries": Example(
        [
            make_action(
                order_category_ids="1,, 2,",
                order_product_ids="10,11,12",
                pay_category_ids="3",
                pay_product_ids=",",
            )
        ],
        [
            (1, "order", 1, 1, "1", "10"),
            (1, "order", 2, 1, "", "11"),
            (1, "order", 3, 1, " 2", "12"),
        ]
        + [(1, "payment", 1, 1, "3", None)],
    ),
    "dedupe_actions": Example(
        [click(None), click(-1), click(None), click(-1, session_id="S")],
        [(1, 2), (2, 1), (4, 1)],
        "seq copy_count",
    ),
    "action_rule_audit": Example(
        [
            make_action(),
            click(1, search_keyword=""),
            make_action(order_category_ids="1,2,", order_product_ids="5,6"),
        ]
        + [
            make_action(search_keyword="a", action_time="2024-02-30 10:00:00"),
            make_action(search_keyword="a", action_date="x"),
        ],
        [
            (1, "no_behavior"),
            (2, "several_behaviors"),
            (2, "half_click"),
            (3, "bad_list"),
            (3, "unpaired_lists"),
        ]
        + [(4, "bad_time"), (5, "date_mismatch")],
    ),
    "late_action_audit": Example(
        [
            make_action(60),
            make_action(60),
            make_action(10),
            make_action(action_time="junk"),
            make_action(59),
            make_action(0, session_id="t"),
        ],
        [
            (3, "s", at("10:00:10"), at("10:01:00"), 50),
            (5, "s", at("10:00:59"), at("10:01:00"), 1),
        ],
    ),
    "catalog_mismatches": Example(
        SHOP_ACTIONS,
        [(20, 2, 1, "other_category", 2, 2), (30, 3, None, "no_category", 1, 8)]
        + [
            (40, 4, None, "unknown_product", 1, 9),
            (60, 6, None, "unknown_product", 1, 12),
        ],
    ),
    "hot_products_per_category": Example(
        SHOP_ACTIONS,
        [
            (1, 1, 20, "p20", 2, 1, 0),
            (1, 2, 10, "p10", 1, 1, 1),
            (1, 3, 11, "p11", 1, 0, 0),
        ],
    ),
    "area_top_products": Example(
        [
            *SHOP_ACTIONS,
            make_action(click_product_id=10, city_id=1),
            make_action(click_product_id=10, city_id=8),
        ],
        [("N", 1, 10, "p10", 2, 1, 0.5), ("N", 2, 20, "p20", 1, 3, 1.0)]
        + [
            ("S", 1, 11, "p11", 1, 7, 1.0),
            ("S", 2, 20, "p20", 1, 7, 1.0),
            ("S", 3, 30, "p30", 1, 7, 1.0),
        ],
    ),
    "unpaid_orders": Example(
        [make_action(order_product_ids="5,4,3,2,1,1", pay_product_ids="1")]
        + [
            make_action(SECONDS_PER_DAY, pay_product_ids="02", session_id="t"),
            make_action(SECONDS_PER_DAY + 1, pay_product_ids="3"),
        ]
        + [
            make_action(-1, pay_product_ids="4"),
            make_action(pay_product_ids="5", user_id=2),
        ],
        [(1, 1, at("10:00:00"), 5, [3, 4, 5])],
    ),
    "order_click_attribution": Example(
        [
            make_action(0, click_product_id=5),
            make_action(10, click_product_id=5, page_id=8, session_id="t"),
        ]
        + [
            make_action(30, order_product_ids="5,6,5", click_product_id=6),
            make_action(30, click_product_id=5),
        ],
        [(3, 5, 1, 2, 8, 20), (3, 6, 1, None, None, None)],
    ),
    "daily_hot_categories": Example(
        [
            *SHOP_ACTIONS,
            click(8, action_date="2024-01-02"),
            click(8, action_date="2024-01-04"),
        ],
        [
            ("2024-01-01", rank, key, None)
            for rank, key in enumerate("2 1 3 4 10 9 5 11 7 8".split(), 1)
        ]
        + [
            ("2024-01-02", 1, "6", None),
            ("2024-01-02", 2, "8", 10),
            ("2024-01-04", 1, "8", None),
        ],
        "action_date place category_id previous_place",
    ),
    "daily_hot_categories, from below the tenth place": Example(
        [*map(click, range(10, 22)), click(21, SECONDS_PER_DAY)],
        [*((str(key), None) for key in range(10, 20)), ("21", 12)],
        "category_id previous_place",
    ),
    "city_hot_categories": Example(
        [click(9), click(10), click(9, city_id=99), click(1, city_id=None)],
        [
            (1, "c1", 1, "10", 1, 0, 0),
            (1, "c1", 2, "9", 1, 0, 0),
            (99, None, 1, "9", 1, 0, 0),
        ],
    ),
    "hot_category_top_sessions": Example(
        [
            *(click(1, session_id=session) for session in "ccba"),
            make_action(order_category_ids="2"),
        ],
        [
            (1, "1", 1, "c", 2, 0.5),
            (1, "1", 2, "a", 1, 0.25),
            (1, "1", 3, "b", 1, 0.25),
        ],
    ),
    "category_cube": Example(
        [click(1), make_action(order_category_ids="1,1", city_id=8)],
        [(code, "N", 1, 0, 1) for code in (0, 1, 4, 5)]
        + [(code, "unknown", 0, 2, 1) for code in (0, 1, 4, 5)]
        + [(code, None, 1, 2, 1) for code in (2, 3, 6, 7)],
        "rollup_code area click_count order_count session_count",
    ),
    "category_trend": Example(
        [
            click(1),
            click(1),
            click(1, 7 * SECONDS_PER_DAY),
            click(2, 13 * SECONDS_PER_DAY),
        ],
        [
            (1, "2024-03-01", 2, 2, 0, None),
            (1, "2024-03-08", 1, 1, 2, 0.5),
            (1, "2024-03-14", 0, 1, 2, 0.5),
        ]
        + [
            (2, "2024-03-01", 0, 0, 0, None),
            (2, "2024-03-08", 0, 0, 0, None),
            (2, "2024-03-14", 1, 1, 0, None),
        ],
    ),
    "category_funnel": Example(
        SHOP_ACTIONS,
        [
            (1, 2, 1, 1, 0.5, 1.0),
            (2, 2, 1, 0, 0.5, 0.0),
            (3, 1, 1, 0, 1.0, 0.0),
            (4, 1, 1, 0, 1.0, 0.0),
        ]
        + [(6, 1, 0, 0, 0.0, None)],
    ),
    "frequent_category_sets": Example(
        [
            make_action(order_category_ids=ids)
            for ids in ["10,9,9"] * 5 + ["3,9"] * 4 + ["4", "x"]
        ],
        [("9", 1, 9, 0.9), ("10", 1, 5, 0.5), ("9,10", 2, 5, 0.5)],
    ),
    "conversion_without_crawlers": Example(
        make_action_burst("bot", 30)
        + make_action_burst("quick", 29) * 2
        + make_session("slow", [1]),
        [(1, 2, 1, 2, 0.5)],
    ),
    "hot_category_conversion": Example(
        SHOP_ACTIONS,
        [
            (1, "2", 1, 2, 2, 3, 2 / 3),
            (1, "2", 2, 3, 2, 4, 0.5),
            (2, "1", 1, 2, 2, 3, 2 / 3),
            (2, "1", 2, 3, 2, 4, 0.5),
        ]
        + [
            (3, "3", 2, 3, 1, 2, 0.5),
            (4, "4", 2, 3, 1, 2, 0.5),
            (5, "6", 6, 7, 1, 1, 1.0),
        ],
    ),
    "stored_path_conversion": Example(
        SHOP_ACTIONS,
        [(1, 5, 3, 1, 1, 2, 0.5), (1, 10, 1, 2, 2, 3, 2 / 3), (3, 1, 2, 2, 1, 4, 0.25)],
    ),
    "daily_page_conversion": Example(
        make_session("a", [1, 2] * 9 + [1])
        + make_session("b", [1, 1], 7 * SECONDS_PER_DAY)
        + make_session("c", [1], 15 * SECONDS_PER_DAY),
        [
            ("2024-03-01", 1, 2, 9, 10, 0.9, None, False),
            ("2024-03-01", 2, 3, 0, 9, 0.0, None, False),
        ]
        + [
            ("2024-03-08", 1, 2, 0, 2, 0.0, 0.9, True),
            ("2024-03-16", 1, 2, 0, 1, 0.0, None, False),
        ],
    ),
    "area_page_conversion": Example(
        SHOP_ACTIONS,
        [
            ("N", 1, 2, 2, 2, 1.0, 2 / 3),
            ("N", 2, 3, 1, 2, 0.5, 0.5),
            ("S", 2, 3, 1, 2, 0.5, 0.5),
        ]
        + [("unknown", 6, 7, 1, 1, 1.0, 1.0)],
    ),
    "path_dropoff_destinations": Example(
        SHOP_ACTIONS,
        [
            (1, 1, 9, 1, 1.0),
            (2, 1, None, 1, 0.5),
            (2, 2, 2, 1, 0.5),
            (3, 1, None, 1, 0.5),
            (3, 2, 1, 1, 0.5),
        ]
        + [(4, 1, None, 1, 1.0)],
    ),
    "page_engagement": Example(
        [
            make_action(0),
            make_action(0),
            make_action(1800, page_id=2),
            make_action(3601, page_id=3),
            make_action(session_id="t"),
        ],
        [
            (1, 3, 2, 2, 1, 1, 0.5, 900.0),
            (2, 1, 1, 0, 0, 0, None, None),
            (3, 1, 1, 0, 1, 0, None, None),
        ],
    ),
    "top_page_sequences": Example(
        make_session("a", [1, 2, 2, 1, 2, 1, 2])
        + make_session("b", [2, 1, 2, 1, 1])
        + make_session("c", [1, 2, 2, 1]),
        [(1, 2, 1, 2, 1, 2, 2), (2, 1, 2, 1, 2, 1, 2)],
    ),
    "session_summary": Example(
        [
            *SHOP_ACTIONS[:5],
            make_action(user_id=None, session_id="s1", page_id=8, action_time=""),
            make_action(action_time="junk"),
        ],
        [
            (
                "s1",
                1,
                8,
                2,
                6,
                1,
                2,
                1,
                1,
                "2024-01-01 10:00:00",
                "2024-01-01 10:00:40",
                40,
            )
        ]
        + [("s", 1, 1, 1, 1, 0, 0, 0, 0, None, None, None)],
    ),
    "session_length_distribution": Example(
        SHOP_ACTIONS,
        [
            (1, 1, 1, 0.25, 1 / 13, 0.0),
            (2, 1, 2, 0.25, 2 / 13, 0.0),
            (4, 2, 10, 0.5, 10 / 13, 1.0),
        ],
    ),
    "crawler_sessions": Example(
        make_action_burst("bot", 30)
        + make_action_burst("quick", 29)
        + [make_action(60, session_id=session) for session in ("bot", "quick")],
        [("bot", 31, 2, 30, at("10:00"), 1)],
    ),
    "visits_by_inactivity": Example(
        [make_action(0), make_action(1800, page_id=2), make_action(3601, page_id=3)],
        [
            ("s", 1, at("10:00:00"), at("10:30:00"), 1, 2, 2),
            ("s", 2, at("11:00:01"), at("11:00:01"), 3, 3, 1),
        ],
    ),
    "peak_concurrent_sessions": Example(
        [
            make_action(second, session_id=session)
            for second, session in [(0, "a"), (1800, "b"), (3599, "c"), (5399, "d")]
        ],
        [(at("10:00:00"), 2, at("10:59:59")), (at("11:00:00"), 1, at("11:00:00"))],
    ),
    "search_click_through": Example(
        [
            make_action(0, search_keyword=" Red\tLAMP"),
            click(7, 1),
            make_action(2, search_keyword="red  lamp"),
            click(4, 3),
        ]
        + search("red lamp", 2)
        + search(" "),
        [("red lamp", 4, 3, 2, 0.5, 4)],
    ),
    "active_users": Example(
        [
            make_action(day * SECONDS_PER_DAY, user_id=user)
            for day, user in [(0, 1), (6, 2), (7, 2), (29, 3), (30, 3), (9, None)]
        ],
        [
            ("2024-03-01", 1, 1, 1, 1),
            ("2024-03-07", 1, 2, 2, 1),
            ("2024-03-08", 1, 1, 2, 0),
        ]
        + [("2024-03-30", 1, 1, 3, 1), ("2024-03-31", 1, 1, 2, 0)],
    ),
    "retention_cohorts": Example(
        [
            make_action(0),
            make_action(2 * SECONDS_PER_DAY, user_id=2),
            make_action(3 * SECONDS_PER_DAY, order_category_ids="1"),
            make_action(3 * SECONDS_PER_DAY, user_id=3),
        ],
        [
            ("2024-02-26", 0, 2, 2, 0, 1.0),
            ("2024-02-26", 1, 2, 1, 1, 0.5),
            ("2024-03-04", 0, 1, 1, 0, 1.0),
        ],
    ),
    "keyword_corrections": Example(
        [
            row
            for common in ("lamp", "camp", "x12", "long " * 900 + "a")
            for row in search(common, 5)
        ]
        + [
            row
            for rare in (
                "AMP",
                "lam🙂",
                "lampp",
                "lapm",
                "x1",
                "lam5",
                "long " * 900 + "b",
            )
            for row in search(rare)
        ]
        + search("lump", 2),
        [("amp", 1, "camp", 5), ("lam🙂", 1, "lamp", 5), ("lampp", 1, "lamp", 5)]
        + [("long " * 900 + "b", 1, "long " * 900 + "a", 5)],
    ),
    "stitch_guest_actions": Example(
        [make_action(user_id=user) for user in (None, 5, None, 8)]
        + [make_action(user_id=user, session_id="") for user in (5, None)],
        [
            (1, 5, "later"),
            (2, 5, "own"),
            (3, 5, "earlier"),
            (4, 8, "own"),
            (5, 5, "own"),
            (6, None, "none"),
        ],
        "seq resolved_user_id resolved_from",
    ),
}


@pytest.fixture(scope="module")
def results(background, spark, tmp_path_factory):
    def run_example(name, example, input_dir):
        data_dir = write_tables(
            input_dir, visit_actions=numbered(example.actions), **LOOKUP_TABLES
        )
        return collect_rows(
            get_query_catalog()[name.partition(",")[0]](spark, data_dir).select(
                example.columns.split()
            )
        )

    return {
        name: background.submit(run_example, name, case, tmp_path_factory.mktemp("in"))
        for name, case in EXAMPLES.items()
    }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_expected_result(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].result)


def test_conversion_intervals_cover_true_rate_with_heterogeneous_sessions(spark):
    rng, num_steps, rows = random.Random(1), 100, []
    for step in range(num_steps):
        for session in range(60):
            conversion_prob = rng.choice([0.1, 0.7])
            pages = [
                page
                for _ in range(5)
                for page in (
                    2 * step,
                    2 * step + 1 if rng.random() < conversion_prob else -5,
                )
            ]
            rows += make_session(f"{step}/{session}", pages)
    intervals = conversion_intervals(
        make_actions_df(spark, rows), range(2 * num_steps)
    ).collect()
    assert len(intervals) == num_steps
    assert 89 <= sum(row.rate_low <= 0.4 <= row.rate_high for row in intervals) <= 99
