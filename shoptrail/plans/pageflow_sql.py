"""DuckDB reference SQL for the page flow queries."""

from shoptrail.plans.categories_sql import TOP_CATEGORIES
from shoptrail.plans.shared_sql import (
    NON_CRAWLER_ACTIONS,
    SESSION_WINDOW,
    CONVERSION_REPORT_LINE,
    PARSED_DATE,
    ON_PATH,
    EPOCH_SECONDS,
    WITH_AREA,
    moves,
    rates,
)

# Encode each session as a string with one digit per action: the page ID if it is on the main path, otherwise 0.
_SESSION_PAGE_SEQUENCES = """(SELECT string_agg(if(page_id BETWEEN 1 AND 7, page_id, 0)::VARCHAR, '' ORDER BY action_time, seq) AS trail
    FROM visit_actions GROUP BY session_id)"""
_STEPS = "(SELECT unnest(range(1, 8))::INT AS step_no)"
_WITHOUT_RELOADS = f"(SELECT * FROM visit_actions QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER {SESSION_WINDOW})"

SESSION_PATHS = f"""
SELECT session_id, (n - 1) // 1000 + 1 AS piece_no, list(page_id ORDER BY n) AS pages
FROM (SELECT *, row_number() OVER {SESSION_WINDOW} AS n FROM visit_actions) GROUP BY session_id, piece_no"""

SESSION_HOPS = f"""
SELECT session_id, row_number() OVER w AS hop_no, seq AS from_seq, lead(seq) OVER w AS to_seq,
    page_id AS from_page, lead(page_id) OVER w AS to_page
FROM visit_actions WINDOW w AS {SESSION_WINDOW} QUALIFY to_page IS NOT NULL"""

PATH_HOPS = f"SELECT session_id, seq, from_page, to_page FROM {moves()} WHERE {ON_PATH}"

PATH_PAGE_ACTIONS = "SELECT * FROM visit_actions WHERE page_id BETWEEN 1 AND 6"

PAGE_VIEWS = f"SELECT page_id, count(*) AS page_views FROM ({PATH_PAGE_ACTIONS}) GROUP BY page_id"

HOP_COUNTS = f"SELECT from_page, to_page, hop_count FROM {rates(moves())}"

HOP_RATES = f"SELECT * FROM {rates(moves())}"

CONVERSION_REPORT = f"SELECT *, {CONVERSION_REPORT_LINE} AS report_line FROM {rates(moves())} WHERE {ON_PATH}"

SESSION_CONVERSION = f"""
SELECT from_page, to_page, count(DISTINCT session_id) AS session_count, page_views,
    session_count / page_views AS conversion_rate
FROM {moves()} JOIN ({PAGE_VIEWS}) USING (page_id) WHERE {ON_PATH} GROUP BY from_page, to_page, page_views"""

INCREMENTAL_HOP_COUNTS = f"""
WITH first_load AS (
    SELECT * FROM visit_actions WHERE 2 * seq::HUGEINT <= (SELECT min(seq)::HUGEINT + max(seq) FROM visit_actions))
SELECT from_page, to_page, coalesce(early.hop_count, 0) AS first_count, coalesce(whole.hop_count, 0) AS hop_count
FROM {rates(moves("first_load"))} early FULL JOIN {rates(moves())} whole USING (from_page, to_page)"""

CONVERSION_WITHOUT_CRAWLERS = (
    f"SELECT * FROM {rates(moves(NON_CRAWLER_ACTIONS))} WHERE {ON_PATH}"
)

CONVERSION_INTERVALS = f"""
WITH viewers AS (
    SELECT from_page, count(*) FILTER ({ON_PATH}) AS hops, count(*) AS seen FROM {moves()}
    GROUP BY from_page, session_id)
SELECT from_page, to_page, hop_count, page_views, count(*) AS viewing_sessions, conversion_rate,
    sqrt(count(*) * var_samp(hops - conversion_rate * seen)) / page_views AS standard_error,
    if(count(*) > 1, greatest(conversion_rate - 1.96 * standard_error, 0), NULL) AS rate_low,
    if(count(*) > 1, least(conversion_rate + 1.96 * standard_error, 1), NULL) AS rate_high
FROM {rates(moves())} JOIN viewers USING (from_page) WHERE {ON_PATH}
GROUP BY from_page, to_page, hop_count, page_views, conversion_rate"""

CONVERSION_IGNORING_RELOADS = (
    f"SELECT * FROM {rates(moves(_WITHOUT_RELOADS))} WHERE {ON_PATH}"
)

HOT_CATEGORY_CONVERSION = f"""
WITH audiences AS (
    SELECT DISTINCT place, category_id, session_id
    FROM ({TOP_CATEGORIES}) JOIN visit_actions ON category_id = click_category_id::VARCHAR AND click_category_id <> -1),
audience_moves AS (SELECT * FROM {moves()} JOIN audiences USING (session_id))
SELECT * FROM {rates("audience_moves", "place, category_id, from_page")} WHERE {ON_PATH}"""

STORED_PATH_CONVERSION = f"""
SELECT * FROM (
    SELECT path_id, step_no, page_id AS from_page, lead(page_id) OVER (PARTITION BY path_id ORDER BY step_no) AS to_page
    FROM page_paths)
JOIN {rates(moves())} USING (from_page, to_page)"""

DAILY_PAGE_CONVERSION = f"""
WITH daily AS (
    SELECT action_date, {PARSED_DATE} AS d, from_page, count(*) FILTER ({ON_PATH}) AS hop_count, count(*) AS page_views
    FROM {moves()} WHERE from_page BETWEEN 1 AND 6 AND d IS NOT NULL GROUP BY ALL),
rated AS (
    SELECT action_date, from_page, from_page + 1 AS to_page, hop_count, page_views,
        hop_count / page_views AS conversion_rate, sum(hop_count) OVER w / sum(page_views) OVER w AS baseline_rate
    FROM daily
    WINDOW w AS (PARTITION BY from_page ORDER BY d RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT *, coalesce(baseline_rate - conversion_rate > 3 * sqrt(baseline_rate * (1 - baseline_rate) / page_views), false)
    AS dropped
FROM rated"""

AREA_PAGE_CONVERSION = f"""
SELECT areas.*, site.conversion_rate AS site_rate
FROM {rates(moves(WITH_AREA), "area, from_page")} areas JOIN {rates(moves())} site USING (from_page, to_page)
WHERE {ON_PATH}"""

STRICT_PATH_FUNNEL = f"""
SELECT *, run_count / nullif(lag(run_count) OVER (ORDER BY step_no), 0) AS step_rate FROM (
    SELECT step_no, coalesce(sum(len(string_split(trail, '1234567'[:step_no])) - 1), 0)::BIGINT AS run_count,
        count(trail) AS session_count
    FROM {_STEPS} LEFT JOIN {_SESSION_PAGE_SEQUENCES} ON contains(trail, '1234567'[:step_no]) GROUP BY step_no)"""

ORDERED_PATH_FUNNEL = f"""
SELECT *, session_count / nullif(lag(session_count) OVER (ORDER BY step_no), 0) AS step_rate,
    session_count / nullif(first_value(session_count) OVER (ORDER BY step_no), 0) AS overall_rate
FROM (
    SELECT step_no, count(trail) AS session_count
    FROM {_STEPS} LEFT JOIN {_SESSION_PAGE_SEQUENCES} ON trail LIKE '%1%2%3%4%5%6%7%'[:2 * step_no + 1] GROUP BY step_no)"""

PATH_DROPOFF_DESTINATIONS = f"""
SELECT from_page, row_number() OVER (PARTITION BY from_page ORDER BY count(*) DESC, to_page NULLS FIRST)::INT AS place,
    to_page, count(*) AS dropoff_count, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS dropoff_share
FROM {moves()} WHERE from_page BETWEEN 1 AND 6 AND {ON_PATH} IS NOT TRUE
GROUP BY from_page, to_page QUALIFY place <= 5"""

PAGE_ENGAGEMENT = f"""
SELECT page_id, count(*) AS page_views, count(DISTINCT session_id) AS session_count,
    count(*) FILTER (enters) AS entry_count, count(*) FILTER (exits) AS exit_count,
    count(*) FILTER (enters AND exits) AS bounce_count, bounce_count / nullif(entry_count, 0) AS bounce_rate,
    avg(gap) FILTER (gap <= 1800) AS mean_dwell_seconds
FROM (
    SELECT *, lag(seq) OVER w IS NULL AS enters, lead(seq) OVER w IS NULL AS exits, lead(t) OVER w - t AS gap
    FROM (SELECT *, {EPOCH_SECONDS} AS t FROM visit_actions) WINDOW w AS {SESSION_WINDOW})
GROUP BY page_id"""

TOP_PAGE_SEQUENCES = f"""
WITH routes AS (
    SELECT session_id, page_id AS page_1, lead(page_id, 1) OVER w AS page_2, lead(page_id, 2) OVER w AS page_3,
        lead(page_id, 3) OVER w AS page_4
    FROM {_WITHOUT_RELOADS}
    WINDOW w AS {SESSION_WINDOW})
SELECT row_number() OVER (ORDER BY session_count DESC, route_count DESC, page_1, page_2, page_3, page_4)::INT AS place,
    *
FROM (SELECT page_1, page_2, page_3, page_4, count(DISTINCT session_id) AS session_count, count(*) AS route_count
    FROM routes WHERE page_4 IS NOT NULL GROUP BY ALL)
QUALIFY place <= 100"""
