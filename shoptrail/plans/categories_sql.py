"""DuckDB reference SQL for the category queries."""

from shoptrail.plans.shared_sql import (
    NON_CRAWLER_ACTIONS,
    SESSION_WINDOW,
    VALID_DATE_ACTIONS,
    EVENT_COUNTS,
    CATEGORY_REPORT_LINE,
    WITH_AREA,
    counts,
    events,
    ids,
    ranked,
)

_COUNT_COLUMNS = "click_count, order_count, payment_count"

CLICK_COUNTS = f"SELECT category_id, click_count FROM {counts(exclusive=False)} WHERE click_count > 0"

ORDER_COUNTS = f"SELECT category_id, order_count FROM {counts(exclusive=False)} WHERE order_count > 0"

PAYMENT_COUNTS = f"SELECT category_id, payment_count FROM {counts(exclusive=False)} WHERE payment_count > 0"

CATEGORY_COUNTS = f"SELECT * FROM {counts()}"

JOIN_CATEGORY_COUNTS = f"SELECT * FROM {counts(exclusive=False)}"

UNION_CATEGORY_COUNTS = JOIN_CATEGORY_COUNTS

SORT_CATEGORIES = f"""
SELECT place::BIGINT AS place, r.category_id, category_name, {_COUNT_COLUMNS}
FROM {ranked(counts())} r LEFT JOIN categories c ON r.category_id = c.category_id::VARCHAR"""

TOP_CATEGORIES = f"SELECT * FROM {ranked(counts())} WHERE place <= 10"

CATEGORY_REPORT = (
    f"SELECT *, {CATEGORY_REPORT_LINE} AS report_line FROM ({TOP_CATEGORIES})"
)

MERGE_CATEGORY_COUNTS = f"""
SELECT category_id, {EVENT_COUNTS}, count(DISTINCT action_date) AS date_count FROM {events()} GROUP BY ALL"""

HOT_CATEGORIES_BY_USERS = f"""
WITH reach AS (
    SELECT category_id, {EVENT_COUNTS}
    FROM (SELECT DISTINCT category_id, behavior, user_id FROM {events()} WHERE user_id IS NOT NULL) GROUP BY ALL)
SELECT place, category_id, click_count AS click_users, order_count AS order_users, payment_count AS payment_users
FROM {ranked("reach")} WHERE place <= 10"""

HOT_CATEGORIES_WITHOUT_CRAWLERS = f"""
SELECT clean.*, logged.click_count - clean.click_count AS removed_clicks
FROM {ranked(counts(NON_CRAWLER_ACTIONS))} clean JOIN {counts()} logged USING (category_id) WHERE place <= 10"""

DAILY_HOT_CATEGORIES = f"""
WITH days AS {ranked(counts(VALID_DATE_ACTIONS, "action_date, d, category_id"), "d")}
SELECT action_date, place, category_id, {_COUNT_COLUMNS}, previous_place
FROM days LEFT JOIN (SELECT d + 1 AS d, category_id, place AS previous_place FROM days) USING (d, category_id)
WHERE place <= 10"""

CITY_HOT_CATEGORIES = f"""
SELECT city_id, city_name, place, category_id, {_COUNT_COLUMNS}
FROM {ranked(counts(by="city_id, category_id"), "city_id")} LEFT JOIN cities USING (city_id)
WHERE place <= 10 AND city_id IS NOT NULL"""

HOT_CATEGORY_TOP_SESSIONS = f"""
SELECT place AS category_place, category_id,
    row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INT AS session_place,
    session_id, count(*) AS session_clicks, count(*) / click_count AS click_share
FROM ({TOP_CATEGORIES}) JOIN visit_actions ON category_id = click_category_id::VARCHAR AND click_category_id <> -1
GROUP BY place, category_id, click_count, session_id
QUALIFY session_place <= 10"""

CATEGORY_CUBE = f"""
SELECT grouping(action_date, area, category_id)::INT AS rollup_code, action_date, area, category_id, {EVENT_COUNTS},
    count(DISTINCT session_id) AS session_count
FROM {events(WITH_AREA)} GROUP BY CUBE (action_date, area, category_id) HAVING count(*) > 0"""

CATEGORY_TREND = f"""
WITH daily AS (
    SELECT click_category_id AS category_id, d, count(*) AS n FROM {VALID_DATE_ACTIONS} WHERE click_category_id <> -1 GROUP BY ALL)
SELECT category_id, shown::VARCHAR AS action_date,
    sum(if(d = shown, n, 0))::BIGINT AS click_count,
    sum(if(shown - d BETWEEN 0 AND 6, n, 0))::BIGINT AS week_clicks,
    sum(if(shown - d BETWEEN 7 AND 13, n, 0))::BIGINT AS prior_week_clicks,
    week_clicks / nullif(prior_week_clicks, 0) AS week_ratio
FROM daily, (SELECT DISTINCT d AS shown FROM daily) GROUP BY category_id, shown"""

CATEGORY_FUNNEL = f"""
WITH steps AS (SELECT *, row_number() OVER {SESSION_WINDOW} AS n FROM visit_actions),
clicked AS (
    SELECT session_id, click_category_id AS category_id, min(n) AS since
    FROM steps WHERE click_category_id <> -1 GROUP BY ALL),
ordered AS (
    SELECT session_id, category_id, min(n) AS since
    FROM (SELECT session_id, n, unnest({ids("order_category_ids")}) AS category_id FROM steps)
    JOIN clicked USING (session_id, category_id) WHERE n > clicked.since GROUP BY session_id, category_id),
paid AS (
    SELECT DISTINCT session_id, category_id
    FROM (SELECT session_id, n, unnest({ids("pay_category_ids")}) AS category_id FROM steps)
    JOIN ordered USING (session_id, category_id) WHERE n > since)
SELECT category_id, count(*) AS click_sessions, count(ordered.session_id) AS order_sessions,
    count(paid.session_id) AS payment_sessions, order_sessions / click_sessions AS order_rate,
    payment_sessions / nullif(order_sessions, 0) AS payment_rate
FROM clicked LEFT JOIN ordered USING (session_id, category_id) LEFT JOIN paid USING (session_id, category_id)
GROUP BY category_id"""

FREQUENT_CATEGORY_SETS = f"""
WITH RECURSIVE items AS (SELECT DISTINCT seq, unnest({ids("order_category_ids")}) AS item FROM visit_actions),
total AS (SELECT count(DISTINCT seq) AS baskets FROM items),
sets AS (
    SELECT seq, [item] AS members FROM items
    UNION ALL
    SELECT seq, list_append(members, item)
    FROM (SELECT * FROM sets QUALIFY count(*) OVER (PARTITION BY members) >= 5) JOIN items USING (seq)
    WHERE item > members[-1] AND len(members) < 4)
SELECT array_to_string(members, ',') AS category_ids, len(members)::INT AS set_size, count(*) AS basket_count,
    count(*) / baskets AS support
FROM sets, total GROUP BY members, baskets HAVING count(*) >= 5 AND count(*) * 500 >= baskets"""

FREQUENT_CATEGORY_JOURNEYS = f"""
WITH clicks AS (
    SELECT session_id, click_category_id AS c, row_number() OVER {SESSION_WINDOW} AS n
    FROM visit_actions WHERE click_category_id <> -1),
spans AS (SELECT session_id, c, min(n) AS first_n, max(n) AS last_n FROM clicks GROUP BY ALL),
pairs AS (
    SELECT session_id, spans.c AS a, clicks.c AS b, min(n) AS done
    FROM spans JOIN clicks USING (session_id) WHERE n > first_n AND spans.c <> clicks.c GROUP BY ALL),
journeys AS (
    SELECT [a, b] AS steps FROM pairs
    UNION ALL SELECT [a, b, c] FROM pairs JOIN spans USING (session_id) WHERE last_n > done AND c NOT IN (a, b)),
total AS (SELECT count(DISTINCT session_id) AS sessions FROM clicks)
SELECT array_to_string(steps, '>') AS journey, len(steps)::INT AS journey_length, count(*) AS session_count,
    count(*) / sessions AS support
FROM journeys, total GROUP BY steps, sessions HAVING count(*) >= 5 AND count(*) * 500 >= sessions"""
