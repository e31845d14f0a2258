"""DuckDB reference SQL for the streaming jobs' results after all input has been processed."""

from shoptrail.plans.categories_sql import TOP_CATEGORIES
from shoptrail.plans.logs_sql import PARSE_ACTIONS
from shoptrail.plans.products_sql import explode_product_ids
from shoptrail.plans.shared_sql import (
    FIELD_LIST,
    ON_PATH,
    PRODUCT_CLICKS,
    VALID_TIME_ACTIONS,
    counts,
    moves,
    ranked,
    rates,
    slot_start,
    format_epoch_seconds,
)

STREAM_LOG_INGEST = PARSE_ACTIONS

STREAM_DEDUPE_ACTIONS = f"SELECT DISTINCT {FIELD_LIST} FROM visit_actions"

STREAM_HOT_CATEGORIES = TOP_CATEGORIES

STREAM_SLIDING_HOT_CATEGORIES = f"""
WITH windowed AS (
    SELECT *, {format_epoch_seconds(slot_start("t", 900) + " - back")} AS window_start
    FROM (SELECT *, unnest([0, 900, 1800, 2700]) AS back FROM {VALID_TIME_ACTIONS}))
SELECT window_start, place, category_id, click_count, order_count, payment_count
FROM {ranked(counts("windowed", "window_start, category_id"), "window_start")} WHERE place <= 3"""

STREAM_PAGE_CONVERSION = f"SELECT * FROM {rates(moves())} WHERE {ON_PATH}"

STREAM_USER_VISITS = f"""
SELECT user_id, min(action_time) AS start_time, max(action_time) AS end_time, count(*) AS action_count,
    count(*) FILTER (order_category_ids <> 'null') AS order_count
FROM (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY t, seq) AS visit
    FROM (SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t, seq) AS gap FROM {VALID_TIME_ACTIONS})
    WHERE user_id IS NOT NULL)
GROUP BY user_id, visit"""

STREAM_ORDER_PAYMENT_MATCH = f"""
SELECT o.seq AS order_seq, p.seq AS payment_seq, product_id, user_id, p.t - o.t AS seconds_to_pay
FROM {explode_product_ids("order_product_ids")} o JOIN {explode_product_ids("pay_product_ids")} p USING (user_id, product_id)
WHERE p.t - o.t BETWEEN 0 AND 1800"""

STREAM_CLICK_FLOODS = f"""
SELECT action_date, user_id, product_id, count(*) AS click_count FROM {PRODUCT_CLICKS}
WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 20"""
