"""DuckDB reference SQL for the action-level queries."""

from shoptrail.plans.shared_sql import (
    FIELD_LIST,
    EPOCH_SECONDS,
    VALID_TIME_ACTIONS,
    entries,
    events,
)
from shoptrail.schema import LIST_FIELDS

CLASSIFY_ACTIONS = """
SELECT seq, session_id, page_id,
    CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids <> 'null' THEN 'order'
        WHEN pay_category_ids <> 'null' THEN 'payment' WHEN search_keyword <> 'null' THEN 'search' END AS behavior
FROM visit_actions"""

CLICK_ACTIONS = "SELECT * FROM visit_actions WHERE click_category_id <> -1"

ORDER_ACTIONS = "SELECT * FROM visit_actions WHERE order_category_ids <> 'null'"

PAYMENT_ACTIONS = "SELECT * FROM visit_actions WHERE pay_category_ids <> 'null'"

ORDER_CATEGORIES = f"""
SELECT seq, {FIELD_LIST}, entry_no, category_id FROM {events(exclusive=False)} WHERE behavior = 'order'"""

PAYMENT_CATEGORIES = f"""
SELECT seq, {FIELD_LIST}, entry_no, category_id FROM {events(exclusive=False)} WHERE behavior = 'payment'"""

SPLIT_ACTIONS_BY_BEHAVIOR = f"""
SELECT seq, 'click' AS feed, session_id, click_category_id::VARCHAR AS category_ids,
    click_product_id::VARCHAR AS product_ids FROM ({CLICK_ACTIONS})
UNION ALL SELECT seq, 'order', session_id, order_category_ids, order_product_ids FROM ({ORDER_ACTIONS})
UNION ALL SELECT seq, 'payment', session_id, pay_category_ids, pay_product_ids FROM ({PAYMENT_ACTIONS})"""

CATEGORY_EVENTS = f"SELECT seq, entry_no, behavior, category_id FROM {events()}"

PURCHASE_ENTRIES = f"""
SELECT seq, behavior, entry_no, user_id, category_id,
    if(len(goods) = len(listed), goods[entry_no], NULL) AS product_id
FROM (SELECT *, if(behavior = 'order', {entries("order_product_ids")}, {entries("pay_product_ids")}) AS goods
    FROM {events(exclusive=False)} WHERE behavior <> 'click')"""

DEDUPE_ACTIONS = f"SELECT min(seq) AS seq, {FIELD_LIST}, count(*) AS copy_count FROM visit_actions GROUP BY ALL"

ACTION_RULE_AUDIT = f"""
WITH facts AS (
    SELECT *, {EPOCH_SECONDS} AS t,
        [nullif(l, 'null') FOR l IN [{", ".join(LIST_FIELDS)}]] AS lists,
        [len(string_split(l, ',')) FOR l IN lists] AS sizes,
        list_count([nullif(search_keyword, 'null'), nullif(click_category_id, -1)::VARCHAR, lists[1], lists[3]])
            AS shown
    FROM visit_actions)
SELECT seq, 'no_behavior' AS rule_name FROM facts WHERE shown = 0
UNION ALL SELECT seq, 'several_behaviors' FROM facts WHERE shown > 1
UNION ALL SELECT seq, 'half_click' FROM facts
    WHERE (coalesce(click_category_id, -1) = -1) <> (coalesce(click_product_id, -1) = -1)
UNION ALL SELECT seq, 'bad_list' FROM facts
    WHERE list_contains([regexp_full_match(l, '[0-9]+(,[0-9]+)*') FOR l IN lists], false)
UNION ALL SELECT seq, 'unpaired_lists' FROM facts
    WHERE sizes[1] IS DISTINCT FROM sizes[2] OR sizes[3] IS DISTINCT FROM sizes[4]
UNION ALL SELECT seq, 'bad_time' FROM facts WHERE t IS NULL
UNION ALL SELECT seq, 'date_mismatch' FROM facts WHERE t IS NOT NULL AND action_time[:10] <> action_date"""

LATE_ACTION_AUDIT = f"""
SELECT seq, session_id, action_time, max(action_time) OVER earlier AS newest_time,
    max(t) OVER earlier - t AS seconds_behind
FROM {VALID_TIME_ACTIONS}
WINDOW earlier AS (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY seconds_behind > 0"""

CATALOG_MISMATCHES = """
SELECT click_product_id AS product_id, click_category_id AS logged_category_id, category_id AS catalog_category_id,
    CASE WHEN p.product_id IS NULL THEN 'unknown_product' WHEN category_id IS NULL THEN 'no_category'
        ELSE 'other_category' END AS problem,
    count(*) AS click_count, min(seq) AS first_seq
FROM visit_actions LEFT JOIN products p ON click_product_id = p.product_id
WHERE click_product_id <> -1 AND click_category_id <> -1 AND category_id IS DISTINCT FROM click_category_id
GROUP BY ALL"""
