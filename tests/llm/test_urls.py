"""All sites and pages in these tests are synthetic."""

from shoptrail.llm.urls import evaluate_pages, page_links, create_rules_df
from tests.builders import assert_same_rows

RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "tie.org", "/"),
    ("allow", "tie.org", "/"),
]


def pages(spark, rows):
    page_rows = [
        (page_id, url, html, "extra", "extra")
        for page_id, (url, html) in enumerate(rows)
    ]
    return spark.createDataFrame(
        page_rows, "page_id bigint, url string, html string, rule string, host string"
    )


def canonical(url):
    return f'<head><LINK href="{url}" rel="canonical"></head>'


def refresh(url):
    return f"<meta http-equiv=Refresh content='0; URL={url}'>"


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/1?x=/y#z": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://other.net?x=/en/": ("other.net", "", None, "allow"),
        "https://planet/": ("planet", "/", None, "allow"),
        "x://Ä.com/to://b.net/\n": ("Ä.com", "/to://b.net/\n", None, "allow"),
        "https://tie.org/a": ("tie.org", "/a", "tie.org/", "allow"),
        "example.net/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = pages(spark, [(url, None) for url in cases])
    verdicts_df = evaluate_pages(
        pages_df.union(pages_df), create_rules_df(spark, RULES)
    )
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"), 2 * list(cases.values())
    )


def test_blocks_propagate_to_aliases_unless_one_is_allowed(spark_without_broadcasts):
    spark = spark_without_broadcasts
    redirect_chain = [
        (f"https://hop{n}.com/", refresh(f"http://hop{n + 1}.com"), "block")
        for n in range(40)
    ]
    cases = redirect_chain + [
        ("https://hop40.com/", canonical("https://never-crawled.net/x"), "block"),
        ("https://m.hop7.com/?utm_source=feed#top", "", "block"),
        ("https://hop7.com/?page=2", "<link " * 20_000, "allow"),
        ("https://short.com/1", None, "block"),
        (
            "https://commented.com/",
            f"<!-- {canonical('https://spam.net/')} -->",
            "allow",
        ),
        ("https://mirror.com/", canonical("https://old.net/page"), "allow"),
        ("https://old.net/page", refresh("https://example.net/en/page"), "block"),
        ("broken", canonical("https://spam.net/"), "allow"),
    ]
    redirects = spark.createDataFrame(
        [("http://short.com/1", "https://hop3.com/")], "url string, target string"
    )
    verdicts_df = evaluate_pages(
        pages(spark, [case[:2] for case in cases]),
        create_rules_df(spark, RULES),
        redirects,
    )
    actual = {row.page_id: row for row in verdicts_df.collect()}
    assert [actual[page_id].verdict for page_id in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert (actual[0].alias_rule, actual[45].alias_rule) == ("net/", "example.net/en/")


def test_relative_links_are_resolved(spark):
    targets = {
        "//b.com/x": "://b.com/x",
        "/x?a=1&amp;b=2": "://a.com/x?a=1&b=2",
        "x": "://a.com/one/two/x",
        "./../x": "://a.com/one/x",
        "../../../x": "://a.com/x",
        "?q": "://a.com/one/two/page?q",
    }
    links = page_links(
        pages(
            spark,
            [("https://a.com/one/two/page?p", canonical(target)) for target in targets],
        )
    )
    assert_same_rows(links.select("target"), [(target,) for target in targets.values()])
