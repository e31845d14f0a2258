"""DuckDB reference SQL for the graph queries that have exact results."""

from shoptrail.plans.shared_sql import moves

LINKED_ACCOUNTS = """
WITH RECURSIVE logins AS (SELECT DISTINCT session_id, user_id FROM visit_actions WHERE user_id IS NOT NULL),
links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM logins a JOIN logins b USING (session_id)
    WHERE session_id NOT IN ('', 'null')),
reach AS (
    SELECT user_id, user_id AS reached FROM logins
    UNION SELECT user_id, other FROM reach JOIN links ON reached = one)
SELECT user_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size FROM reach GROUP BY user_id"""

PAGE_CLICK_DEPTH = f"""
WITH RECURSIVE links AS (SELECT DISTINCT from_page, to_page FROM {moves()} WHERE to_page IS NOT NULL),
reach (page_id, depth, via_page) USING KEY (page_id) AS (
    SELECT DISTINCT page_id, 0, NULL::BIGINT FROM visit_actions WHERE page_id = 1
    UNION ALL
    SELECT to_page, min(depth) + 1, min(from_page) FROM reach JOIN links ON page_id = from_page
    WHERE to_page NOT IN (SELECT page_id FROM recurring.reach) GROUP BY to_page)
SELECT * FROM (SELECT DISTINCT page_id FROM visit_actions) LEFT JOIN reach USING (page_id)"""
