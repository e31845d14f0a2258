"""URL filtering that follows redirects and canonical links, using only DataFrame operations.

Rules match URLs by host and path. URLs connected by redirects or canonical links are aliases of the
same page, so a block on one propagates to aliases with no matching rule, unless a rule explicitly
allows one of the aliases.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    startswith,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from shoptrail.llm.components import find_connected_components
from shoptrail.llm.working import store

ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path and query.
_URL = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Matching stops at the next `<` or `>` so that malformed markup is scanned only once.
_CANONICAL_TAG = r"""(?i)<link\s(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*>"""
_REFRESH_TAG = r"""(?i)<meta\s(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*>"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s>]+)"""
_REFRESH_URL = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""
_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
_TRACKING_PARAMETER = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"
_MIRROR_PREFIX = r"^(?:www|m|amp)\.(?=[^.]+\.)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few (verdict, host, path) rules. Prefer reading large blocklists from files."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(rows.cast("array<struct<verdict: string, host: string, path: string>>"))
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL, group), lit(""))


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first `://` and the path, or an empty string if absent."""
    return translate(_extract_url_part(url, 1), _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to its host, path and query.

    Return NULL if the host is missing, so that malformed URLs do not become aliases of each other.
    """
    path = when(url_path(url) == "", "/").otherwise(url_path(url))
    return when(
        _extract_url_part(url, 1) != "",
        concat(url_host(url), path, _extract_url_part(url, 3)),
    )


def _resolve_url(target: Column, base_url: Column) -> Column:
    """Resolve `target` to an absolute URL against `base_url`."""
    site_root = concat(lit("://"), url_host(base_url))
    base_dirs = array_remove(
        split(regexp_replace(url_path(base_url), r"(?<=/)[^/]*\z", ""), "/"), ""
    )
    dot_prefix = regexp_extract(target, r"^(?:\.\.?/)*+", 0)
    parent_dirs = F.slice(
        base_dirs,
        1,
        greatest(size(base_dirs) - regexp_count(dot_prefix, lit(r"\.\./")), lit(0)),
    )
    return (
        when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(lit(":"), target))
        .when(target.startswith("/"), concat(site_root, target))
        .when(target.startswith("?"), concat(site_root, url_path(base_url), target))
        .when(target.startswith("#"), base_url)
        .when(
            target != "",
            concat_ws(
                "/", site_root, parent_dirs, substr(target, length(dot_prefix) + 1)
            ),
        )
    )


def page_links(pages: DataFrame) -> DataFrame:
    """Extract (url, target) pairs from each page's meta refresh redirect and canonical link.

    If a page declares no canonical URL, fall back to its own URL stripped of tracking parameters and
    host prefixes such as `www.` or `m.`.
    """
    url = col("url")
    html = regexp_replace("html", _COMMENT, "")
    declared_links = pages.select(
        "url",
        regexp_extract(regexp_extract(html, _REFRESH_TAG, 0), _REFRESH_URL, 1).alias(
            "refresh"
        ),
        regexp_extract(regexp_extract(html, _CANONICAL_TAG, 0), _HREF, 1).alias(
            "canonical"
        ),
    )
    links = declared_links.selectExpr(
        "url", "stack(2, false, refresh, true, canonical) as (is_canonical, target)"
    )
    query = regexp_replace(
        regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAMETER, ""),
        r"[?&]\z",
        "",
    )
    fallback_url = concat(
        lit("://"),
        regexp_replace(url_host(url), _MIRROR_PREFIX, ""),
        url_path(url),
        query,
    )
    target = _resolve_url(replace("target", lit("&amp;"), lit("&")), url)
    return links.select(
        "url", coalesce(target, when(col("is_canonical"), fallback_url)).alias("target")
    ).dropna()


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (url, rule, verdict) for each distinct `url` that matches a rule.

    A rule (verdict, host, path) matches URLs on its host or any subdomain by path prefix. The longest
    rule takes precedence, with ties resolved in favour of allow rules.
    """
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK)).fillna("", ["path"])
    rules = store(
        rules.select(
            "verdict", translate("host", _UPPER, _UPPER.lower()).alias("host"), "path"
        ),
        "rules",
    )
    max_depth = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    parsed = urls.select(
        "url",
        url_host(col("url")).alias("own_host"),
        url_path(col("url")).alias("own_path"),
    )
    domains = array_distinct(
        array(*(substring_index("own_host", ".", -n) for n in range(1, max_depth + 1)))
    )
    matches = (
        parsed.withColumn("host", explode(domains))
        .join(rules, "host")
        .filter(startswith("own_path", "path"))
    )
    rule = concat("host", "path")
    best_match = F.min(struct(-length(rule), "verdict", rule.alias("rule")))
    return (
        matches.groupBy("url")
        .agg(best_match.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def evaluate_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Apply the URL rules to every row of `pages` (page_id, url, html).

    Return (page_id, host, path, rule, verdict, alias_group, alias_rule). `redirects` optionally adds
    the (url, target) pairs that a crawler followed.

    A page that matches a rule gets that rule's verdict. Otherwise it inherits from `alias_rule`, a rule
    matching one of its aliases, crawled or not; among aliases, allow takes precedence over block. Pages
    with neither are allowed, as are NULL or malformed URLs, which get an empty host and path. Duplicate
    rows are each evaluated, and other columns are ignored.
    """
    url = col("url")
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = store(links, "page-links").filter("url != target")
    urls = pages.select("url").union(
        links.selectExpr("explode(array(url, target)) as url")
    )
    matches = store(match_rules(urls, rules), "ruled")
    components = find_connected_components(
        links.select(
            _normalize_url(url).alias("node"),
            _normalize_url(col("target")).alias("other"),
        )
    )

    def add_alias_group(df: DataFrame) -> DataFrame:
        joined = df.withColumn("node", _normalize_url(url)).join(
            components, "node", "left"
        )
        return joined.withColumn("alias_group", coalesce("component", "node"))

    group_verdicts = (
        add_alias_group(matches)
        .groupBy("alias_group")
        .agg(F.min(struct("verdict", "rule")).alias("ruling"))
    )
    page_verdicts = add_alias_group(
        pages.select("page_id", "url").join(matches, "url", "left")
    )
    return page_verdicts.join(
        store(group_verdicts, "rulings"), "alias_group", "left"
    ).select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        coalesce("verdict", "ruling.verdict", lit(ALLOW)).alias("verdict"),
        "alias_group",
        when(isnull("rule"), col("ruling.rule")).alias("alias_rule"),
    )
