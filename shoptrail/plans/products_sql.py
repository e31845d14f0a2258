"""DuckDB reference SQL for the product queries."""

from shoptrail.plans.shared_sql import (
    EVENT_COUNTS,
    POPULARITY_ORDER,
    PRODUCT_CLICKS,
    VALID_TIME_ACTIONS,
    ids,
)


def explode_product_ids(column: str) -> str:
    """Build a subquery that explodes `column` into distinct product IDs per action with a user ID and valid time."""
    return f"""(SELECT DISTINCT seq, user_id, action_time, t, unnest({ids(column)}) AS product_id
        FROM {VALID_TIME_ACTIONS} WHERE user_id IS NOT NULL)"""


HOT_PRODUCTS_PER_CATEGORY = f"""
WITH shown AS (
    SELECT 'click' AS behavior, product_id FROM {PRODUCT_CLICKS}
    UNION ALL SELECT 'order', unnest({ids("order_product_ids")}) FROM visit_actions
    UNION ALL SELECT 'payment', unnest({ids("pay_product_ids")}) FROM visit_actions)
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY {POPULARITY_ORDER}, product_id)::INT AS place,
    product_id, product_name, click_count, order_count, payment_count
FROM (SELECT product_id, {EVENT_COUNTS} FROM shown GROUP BY product_id) JOIN products USING (product_id)
WHERE category_id IS NOT NULL QUALIFY place <= 10"""

AREA_TOP_PRODUCTS = f"""
WITH per_city AS (
    SELECT area, product_id, city_id, count(*) AS n FROM {PRODUCT_CLICKS} JOIN cities USING (city_id)
    WHERE area IS NOT NULL GROUP BY ALL)
SELECT area, row_number() OVER (PARTITION BY area ORDER BY sum(n) DESC, product_id)::INT AS place,
    product_id, product_name, sum(n)::BIGINT AS click_count,
    first(city_id ORDER BY n DESC, city_id) AS top_city_id, max(n) / sum(n) AS top_city_share
FROM per_city LEFT JOIN products USING (product_id) GROUP BY area, product_id, product_name QUALIFY place <= 3"""

PRODUCTS_ORDERED_TOGETHER = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS n
    FROM (SELECT DISTINCT seq, unnest({ids("order_product_ids")}) AS item FROM visit_actions))
SELECT *, pair_count / count_a AS confidence_ab, pair_count / count_b AS confidence_ba,
    pair_count * (SELECT count(DISTINCT seq) FROM items) / (count_a * count_b) AS lift
FROM (
    SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_count, a.n AS count_a, b.n AS count_b
    FROM items a JOIN items b ON a.seq = b.seq AND a.item < b.item GROUP BY ALL)
WHERE pair_count >= 2"""

SIMILAR_PRODUCTS = f"""
WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (SELECT DISTINCT product_id, session_id FROM {PRODUCT_CLICKS}) QUALIFY n >= 5)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_sessions,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.session_id = b.session_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING similarity >= 0.25"""

UNPAID_ORDERS = f"""
WITH settled AS (
    SELECT *, EXISTS (
        SELECT 1 FROM {explode_product_ids("pay_product_ids")} p
        WHERE p.user_id = o.user_id AND p.product_id = o.product_id AND p.t - o.t BETWEEN 0 AND 86400) AS paid
    FROM {explode_product_ids("order_product_ids")} o)
SELECT seq, user_id, action_time, count(*)::INT AS product_count,
    list(product_id ORDER BY product_id) FILTER (NOT paid) AS unpaid_products
FROM settled GROUP BY seq, user_id, action_time HAVING NOT bool_and(paid)"""

ORDER_CLICK_ATTRIBUTION = f"""
SELECT o.seq AS order_seq, o.product_id, o.user_id, c.seq AS click_seq, c.page_id AS click_page,
    o.t - c.t AS seconds_before
FROM {explode_product_ids("order_product_ids")} o
LEFT JOIN {VALID_TIME_ACTIONS} c ON c.user_id = o.user_id AND c.click_product_id = o.product_id AND (c.t, c.seq) < (o.t, o.seq)
QUALIFY row_number() OVER (PARTITION BY o.seq, o.product_id ORDER BY c.t DESC, c.seq DESC) = 1"""
