"""DuckDB reference SQL for the session and user queries."""

from shoptrail.plans.shared_sql import (
    BEHAVIOR_COUNTS,
    SESSION_WINDOW,
    VALID_DATE_ACTIONS,
    EPOCH_SECONDS,
    VALID_TIME_ACTIONS,
    slot_start,
    format_epoch_seconds,
)

SESSION_SUMMARY = f"""
SELECT session_id, first(user_id ORDER BY action_time, seq) FILTER (user_id IS NOT NULL) AS user_id,
    first(page_id ORDER BY action_time, seq) AS entry_page, last(page_id ORDER BY action_time, seq) AS exit_page,
    count(*) AS action_count, {BEHAVIOR_COUNTS},
    arg_min(action_time, t) AS start_time, arg_max(action_time, t) AS end_time, max(t) - min(t) AS duration_seconds
FROM (SELECT *, {EPOCH_SECONDS} AS t FROM visit_actions) GROUP BY session_id"""

SESSION_LENGTH_DISTRIBUTION = """
SELECT pow(2, floor(log2(n)))::BIGINT AS min_length, count(*) AS session_count, sum(n)::BIGINT AS action_count,
    count(*) / sum(count(*)) OVER () AS session_share, sum(n) / sum(sum(n)) OVER () AS action_share,
    count(*) FILTER (ordered) / count(*) AS order_rate
FROM (SELECT count(*) AS n, bool_or(order_category_ids <> 'null') AS ordered FROM visit_actions GROUP BY session_id)
GROUP BY min_length"""

CRAWLER_SESSIONS = f"""
SELECT session_id, count(*) AS action_count, count(DISTINCT page_id) AS page_count, max(n) AS peak_count,
    first(clock ORDER BY n DESC, clock) AS peak_minute, count(DISTINCT clock) FILTER (n >= 30) AS fast_minutes
FROM (SELECT *, action_time[:16] AS clock, count(*) OVER (PARTITION BY session_id, action_time[:16]) AS n FROM {VALID_TIME_ACTIONS})
GROUP BY session_id HAVING peak_count >= 30"""

VISITS_BY_INACTIVITY = f"""
SELECT session_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time,
    first(page_id ORDER BY t, seq) AS entry_page, last(page_id ORDER BY t, seq) AS exit_page, count(*) AS action_count
FROM (
    SELECT *, 1 + count(*) FILTER (gap > 1800) OVER {SESSION_WINDOW} AS visit_no
    FROM (SELECT *, t - lag(t) OVER {SESSION_WINDOW} AS gap FROM {VALID_TIME_ACTIONS}))
GROUP BY session_id, visit_no"""

PEAK_CONCURRENT_SESSIONS = f"""
WITH acts AS (SELECT DISTINCT session_id, t FROM {VALID_TIME_ACTIONS}),
moments AS (SELECT DISTINCT unnest([t, {slot_start("t", 3600)}]) AS moment FROM acts),
levels AS (
    SELECT moment, count(DISTINCT session_id) AS n FROM moments JOIN acts ON t <= moment AND t > moment - 1800
    GROUP BY moment)
SELECT {format_epoch_seconds(slot_start("moment", 3600))} AS hour_start, max(n) AS peak_sessions,
    {format_epoch_seconds("first(moment ORDER BY n DESC, moment)")} AS peak_time
FROM levels GROUP BY hour_start"""

SEARCH_CLICK_THROUGH = f"""
WITH steps AS (
    SELECT session_id,
        trim(regexp_replace(lower(nullif(search_keyword, 'null')), '[ \\t\\r\\n]+', ' ', 'g'), ' ') AS keyword,
        nullif(lead(click_category_id) OVER {SESSION_WINDOW}, -1) AS clicked
    FROM visit_actions)
SELECT keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count, count(clicked) AS click_count,
    count(clicked) / count(*) AS click_rate, first(clicked ORDER BY n DESC, clicked) AS top_category_id
FROM (SELECT *, count(clicked) OVER (PARTITION BY keyword, clicked) AS n FROM steps WHERE keyword <> '')
GROUP BY keyword"""

ACTIVE_USERS = f"""
WITH seen AS (
    SELECT DISTINCT user_id, d, min(d) OVER (PARTITION BY user_id) AS since FROM {VALID_DATE_ACTIONS} WHERE user_id IS NOT NULL)
SELECT shown::VARCHAR AS action_date, count(*) FILTER (d = shown) AS daily_users,
    count(DISTINCT user_id) FILTER (shown - d < 7) AS weekly_users, count(DISTINCT user_id) AS monthly_users,
    count(*) FILTER (since = shown) AS new_users
FROM (SELECT DISTINCT d AS shown FROM seen) JOIN seen ON shown - d BETWEEN 0 AND 29 GROUP BY shown"""

RETENTION_COHORTS = f"""
WITH acts AS (
    SELECT *, date_trunc('week', d)::DATE AS monday,
        date_trunc('week', min(d) OVER (PARTITION BY user_id))::DATE AS cohort
    FROM {VALID_DATE_ACTIONS} WHERE user_id IS NOT NULL)
SELECT cohort::VARCHAR AS cohort_week, ((monday - cohort) // 7)::INT AS week_no, cohort_size,
    count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (order_category_ids <> 'null') AS ordering_users,
    active_users / cohort_size AS retention
FROM acts JOIN (SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM acts GROUP BY cohort) USING (cohort)
GROUP BY cohort, monday, cohort_size"""

UPSERT_USER_PROFILES = f"""
SELECT user_id, min(action_time) AS first_time, max(action_time) AS last_time,
    last(city_id ORDER BY t, seq) FILTER (city_id IS NOT NULL) AS last_city_id, {BEHAVIOR_COUNTS}
FROM {VALID_TIME_ACTIONS} WHERE user_id IS NOT NULL GROUP BY user_id"""

KEYWORD_CORRECTIONS = """
WITH counted AS (
    SELECT trim(regexp_replace(lower(nullif(search_keyword, 'null')), '[ \\t\\r\\n]+', ' ', 'g'), ' ') AS keyword,
        count(DISTINCT session_id) AS sessions
    FROM visit_actions WHERE keyword <> '' GROUP BY keyword),
holes AS (
    SELECT keyword, sessions, left(keyword, i) AS head, substr(keyword, i + 1 + width) AS tail
    FROM (SELECT *, unnest(range(length(keyword) + 1)) AS i FROM counted), (VALUES (0), (1)) widths(width)
    WHERE width = 0 OR regexp_full_match(substr(keyword, i + 1, 1), '[^0-9]'))
SELECT rare.keyword, rare.sessions AS session_count,
    first(common.keyword ORDER BY common.sessions DESC, common.keyword) AS correction,
    max(common.sessions) AS correction_sessions
FROM holes rare JOIN holes common USING (head, tail) WHERE common.sessions >= 5 * rare.sessions GROUP BY ALL"""

STITCH_GUEST_ACTIONS = f"""
SELECT seq, session_id, coalesce(user_id, earlier, later) AS resolved_user_id,
    CASE WHEN user_id IS NOT NULL THEN 'own' WHEN earlier IS NOT NULL THEN 'earlier'
        WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS resolved_from
FROM (SELECT *, lag(lent IGNORE NULLS) OVER {SESSION_WINDOW} AS earlier, lead(lent IGNORE NULLS) OVER {SESSION_WINDOW} AS later
    FROM (SELECT *, if(session_id IN ('', 'null'), NULL, user_id) AS lent FROM visit_actions))"""

ERASE_DORMANT_USERS = f"""
WITH theirs AS (
    SELECT * FROM visit_actions
    WHERE user_id IN (SELECT user_id FROM {VALID_DATE_ACTIONS} GROUP BY ALL HAVING max(d) < '2024-02-19'))
SELECT action_date, count(*) FILTER (seq IN (SELECT seq FROM theirs)) AS erased_user_count,
    count(*) FILTER (user_id IS NULL AND session_id NOT IN ('', 'null')
        AND session_id IN (SELECT session_id FROM theirs)) AS erased_guest_count,
    count(*) FILTER (seq NOT IN (SELECT seq FROM theirs) AND (user_id IS NOT NULL OR session_id IN ('', 'null')
        OR session_id NOT IN (SELECT session_id FROM theirs))) AS kept_count
FROM visit_actions GROUP BY action_date"""
