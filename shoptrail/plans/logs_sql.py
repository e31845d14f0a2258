"""DuckDB reference SQL for the text log queries."""

from shoptrail.plans.shared_sql import (
    VALIDATED_LINES,
    CONVERSION_REPORT_LINE,
    EVENT_COUNTS,
    FIELD_LIST,
    LOGGED_ACTIONS,
    ON_PATH,
    CATEGORY_REPORT_LINE,
    COMPLETE_LINES,
    counts,
    events,
    moves,
    ranked,
    rates,
)

_FIELDS_WITH_SENTINELS = """action_date, user_id, session_id, page_id, action_time, coalesce(search_keyword, 'null'),
    coalesce(click_category_id, -1), coalesce(click_product_id, -1),
    coalesce(order_category_ids, 'null'), coalesce(order_product_ids, 'null'),
    coalesce(pay_category_ids, 'null'), coalesce(pay_product_ids, 'null'), city_id"""

HOT_CATEGORIES = f"SELECT *, {CATEGORY_REPORT_LINE} AS report_line FROM {ranked(counts(COMPLETE_LINES))} WHERE place <= 10"

HOT_CATEGORIES_ALL_BEHAVIORS = f"""
SELECT *, {CATEGORY_REPORT_LINE} AS report_line FROM {ranked(counts(COMPLETE_LINES, exclusive=False))} WHERE place <= 10"""

HOT_CATEGORIES_FROM_PARTIALS = f"""
WITH totals AS (
    SELECT category_id, {EVENT_COUNTS}, count(DISTINCT log_file) AS file_count
    FROM {events(COMPLETE_LINES)} GROUP BY ALL)
SELECT *, 'BehaviorCnt(' || concat_ws(',', category_id, click_count, order_count, payment_count) || ')' AS report_line
FROM {ranked("totals")} WHERE place <= 10"""

PAGE_CONVERSION = f"""
SELECT *, {CONVERSION_REPORT_LINE} AS report_line
FROM {rates(moves(LOGGED_ACTIONS, "action_time, log_file, seq"))} WHERE {ON_PATH}"""

READ_ACTION_LOG = f"SELECT {FIELD_LIST} FROM {COMPLETE_LINES}"

PARSE_ACTIONS = f"SELECT {FIELD_LIST} FROM {LOGGED_ACTIONS}"

REJECTED_LINES = f"""
SELECT seq, log_file, line, field_count,
    CASE WHEN field_count < 13 THEN 'too_few_fields' WHEN field_count > 13 THEN 'too_many_fields'
        ELSE 'bad_number' END AS reason,
    bad_field
FROM {VALIDATED_LINES} WHERE NOT good"""

VALIDATE_LOG_FILES = f"""
SELECT log_file, count(*) AS line_count, count(*) FILTER (NOT good) AS bad_count,
    min(line_no) FILTER (NOT good) AS first_bad_line, bool_and(good) AS accepted,
    if(bool_and(good), count(*), 0) AS loaded_count
FROM (SELECT *, row_number() OVER (PARTITION BY log_file ORDER BY seq) AS line_no FROM {VALIDATED_LINES})
GROUP BY log_file"""

RESUME_LOG_LOAD = f"""
SELECT log_file, if(row_number() OVER (ORDER BY log_file) <= count(*) OVER () // 2, 1, 2) AS run_no,
    count(*) FILTER (good) AS loaded_count, count(*) FILTER (NOT good) AS rejected_count
FROM {VALIDATED_LINES} GROUP BY log_file"""

MERGE_LOG_INTO_ACTIONS = f"""
WITH inserted AS ({PARSE_ACTIONS} EXCEPT SELECT {_FIELDS_WITH_SENTINELS} FROM visit_actions)
SELECT action_date, count(*) FILTER (existed) AS existing_count, count(*) FILTER (NOT existed) AS inserted_count,
    count(*) AS total_count
FROM (SELECT action_date, true AS existed FROM visit_actions UNION ALL SELECT action_date, false FROM inserted)
GROUP BY action_date"""

EXPORT_ACTION_LOG = f"""
SELECT seq, if(problem IS NULL, line, NULL) AS line, problem FROM (
    SELECT seq, concat_ws('_', {_FIELDS_WITH_SENTINELS}) AS line,
        CASE WHEN user_id IS NULL OR city_id IS NULL THEN 'missing_id'
            WHEN regexp_matches(concat({FIELD_LIST}), '[_\\r\\n]') THEN 'separator' END AS problem
    FROM visit_actions)"""

# Assumes every date partition is small enough to compact into a single file.
COMPACT_ACTION_TABLE = f"""
SELECT action_date, count(DISTINCT log_file) AS log_file_count, count(*) AS action_count,
    count(DISTINCT session_id) AS session_count, 1::BIGINT AS file_count
FROM {LOGGED_ACTIONS} GROUP BY action_date"""
