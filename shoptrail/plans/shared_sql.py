"""Shared fragments for the DuckDB reference SQL that defines each query's expected result."""

from shoptrail.schema import FIELDS, NUMERIC_FIELDS

FIELD_LIST = ", ".join(FIELDS)
SESSION_WINDOW = "(PARTITION BY session_id ORDER BY action_time, seq)"
POPULARITY_ORDER = "click_count DESC, order_count DESC, payment_count DESC"
ON_PATH = "(from_page BETWEEN 1 AND 6 AND to_page = from_page::HUGEINT + 1)"
BEHAVIOR_COUNTS = """
    count(*) FILTER (search_keyword <> 'null') AS search_count,
    count(*) FILTER (click_category_id <> -1) AS click_count,
    count(*) FILTER (order_category_ids <> 'null') AS order_count,
    count(*) FILTER (pay_category_ids <> 'null') AS payment_count"""
EVENT_COUNTS = """
    count(*) FILTER (behavior = 'click') AS click_count,
    count(*) FILTER (behavior = 'order') AS order_count,
    count(*) FILTER (behavior = 'payment') AS payment_count"""


def _parse_timestamp_strict(column: str, fmt: str) -> str:
    parsed = f"try_strptime({column}, '{fmt}')"
    return f"CASE WHEN strftime({parsed}, '{fmt}') = {column} AND year({parsed}) > 0 THEN {parsed} END"


def format_epoch_seconds(seconds: str) -> str:
    return f"strftime(make_timestamp(({seconds}) * 1000000), '%Y-%m-%d %H:%M:%S')"


def slot_start(seconds: str, window_seconds: int) -> str:
    return f"(floor({seconds} / {window_seconds})::BIGINT * {window_seconds})"


def entries(column: str) -> str:
    """Build SQL that splits an ID list into its raw string entries."""
    return f"""CASE WHEN {column} = '' THEN [''] WHEN coalesce({column}, 'null') = 'null' OR rtrim({column}, ',') = ''
        THEN []::VARCHAR[] ELSE string_split(rtrim({column}, ','), ',') END"""


def ids(column: str) -> str:
    """Build SQL that parses an ID list into BIGINTs, keeping only entries of 1 to 18 digits."""
    return f"[e::BIGINT FOR e IN string_split({column}, ',') IF regexp_full_match(e, '[0-9]{{1,18}}')]"


def events(source: str = "visit_actions", exclusive: bool = True) -> str:
    """Build a subquery that explodes actions into one row per click, order entry or payment entry."""
    is_click = "coalesce(click_category_id::VARCHAR <> '-1', false)"
    is_order = "coalesce(order_category_ids <> 'null', false)"
    return f"""(SELECT *, unnest(listed) AS category_id, generate_subscripts(listed, 1)::INT AS entry_no FROM (
        SELECT *, 'click' AS behavior, [click_category_id::VARCHAR] AS listed FROM {source} WHERE {is_click}
        UNION ALL SELECT *, 'order', {entries("order_category_ids")} FROM {source}
            WHERE NOT ({exclusive} AND {is_click})
        UNION ALL SELECT *, 'payment', {entries("pay_category_ids")} FROM {source}
            WHERE NOT ({exclusive} AND ({is_click} OR {is_order}))))"""


def counts(
    source: str = "visit_actions", by: str = "category_id", exclusive: bool = True
) -> str:
    return (
        f"(SELECT {by}, {EVENT_COUNTS} FROM {events(source, exclusive)} GROUP BY ALL)"
    )


def ranked(counts_sql: str, partition_by: str = "") -> str:
    partition_clause = f"PARTITION BY {partition_by}" if partition_by else ""
    return f"(SELECT row_number() OVER ({partition_clause} ORDER BY {POPULARITY_ORDER}, category_id)::INT AS place, * FROM {counts_sql})"


def moves(source: str = "visit_actions", order: str = "action_time, seq") -> str:
    """Build a subquery of page transitions, pairing each action with the next page in its session."""
    return f"""(SELECT *, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY {order}) AS to_page FROM {source})"""


def rates(transitions_sql: str, by: str = "from_page") -> str:
    """Build a subquery with the count, page views and conversion rate for each page transition."""
    return f"""(SELECT *, hop_count / page_views AS conversion_rate FROM (
        SELECT {by}, to_page, count(*) AS hop_count, sum(count(*)) OVER (PARTITION BY {by})::BIGINT AS page_views
        FROM {transitions_sql} GROUP BY {by}, to_page) WHERE to_page IS NOT NULL)"""


EPOCH_SECONDS = (
    f"epoch({_parse_timestamp_strict('action_time', '%Y-%m-%d %H:%M:%S')})::BIGINT"
)
PARSED_DATE = f"({_parse_timestamp_strict('action_date', '%Y-%m-%d')})::DATE"
VALID_TIME_ACTIONS = (
    f"(SELECT *, {EPOCH_SECONDS} AS t FROM visit_actions WHERE t IS NOT NULL)"
)
VALID_DATE_ACTIONS = (
    f"(SELECT *, {PARSED_DATE} AS d FROM visit_actions WHERE d IS NOT NULL)"
)
WITH_AREA = "(SELECT a.*, coalesce(area, 'unknown') AS area FROM visit_actions a LEFT JOIN cities USING (city_id))"
PRODUCT_CLICKS = "(SELECT *, click_product_id AS product_id FROM visit_actions WHERE click_product_id <> -1)"
DEDUPLICATED_ACTIONS = (
    f"(SELECT min(seq) AS seq, {FIELD_LIST} FROM visit_actions GROUP BY ALL)"
)
NON_CRAWLER_ACTIONS = f"""(SELECT * FROM {DEDUPLICATED_ACTIONS} WHERE session_id NOT IN (
    SELECT session_id FROM {DEDUPLICATED_ACTIONS} WHERE {EPOCH_SECONDS} IS NOT NULL
    GROUP BY session_id, action_time[:16] HAVING count(*) >= 30))"""

_SPLIT_FIELDS = ", ".join(
    f"pieces[{position}] AS {name}" for position, name in enumerate(FIELDS, start=1)
)
_INVALID_NUMBER_CASES = " ".join(
    f"WHEN NOT regexp_full_match({name}, '[+-]?[0-9]+') OR try_cast({name} AS BIGINT) IS NULL THEN '{name}'"
    for name in NUMERIC_FIELDS
)
_NUMERIC_CASTS = ", ".join(
    f"try_cast({name} AS BIGINT) AS {name}" for name in NUMERIC_FIELDS
)
VALIDATED_LINES = f"""(SELECT *, CASE WHEN field_count <> 13 THEN NULL {_INVALID_NUMBER_CASES} END AS bad_field,
        field_count = 13 AND bad_field IS NULL AS good
    FROM (SELECT *, string_split(rtrim(line, '_'), '_') AS pieces,
        if(rtrim(line, '_') = '', 0, len(pieces))::INT AS field_count, {_SPLIT_FIELDS} FROM action_log))"""
COMPLETE_LINES = f"(SELECT * FROM {VALIDATED_LINES} WHERE field_count = 13)"
LOGGED_ACTIONS = (
    f"(SELECT * REPLACE ({_NUMERIC_CASTS}) FROM {VALIDATED_LINES} WHERE good)"
)

CATEGORY_REPORT_LINE = (
    "format('({},({},{},{}))', category_id, click_count, order_count, payment_count)"
)
# Rates below 0.001 are formatted in scientific notation, e.g. 5.0E-4.
_DIGITS = "ltrim(replace(split_part(conversion_rate::VARCHAR, 'e', 1), '.', ''), '0')"
_RATE_TEXT = f"""if(conversion_rate >= 0.001, conversion_rate::VARCHAR, format('{{}}.{{}}E{{}}',
    {_DIGITS}[1], coalesce(nullif({_DIGITS}[2:], ''), '0'), floor(log10(conversion_rate))::INT))"""
CONVERSION_REPORT_LINE = f"format('Page {{}} - {{}} Conversion Rate is:{{}}', from_page, to_page, {_RATE_TEXT})"
