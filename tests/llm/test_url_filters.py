"""Tests for URL rule matching against brute force, and for URL templates on synthetic sites."""

import re

from pyspark.sql.functions import col, lit

from chartwork.llm import plans
from chartwork.llm.url_filters import TemplateTreeConfig, classify_urls
from tests.llm.support import collect_by_id, read_table_rows
from tests.support import sort_rows, create_df, rows_of

RULES_SCHEMA = "host string, path string, verdict string"


def ruling(url):
    """Return the URL's host and path, and the name and verdict of the longest matching standard rule."""
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in plans.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_crawl_verdicts_match_brute_force(spark, typical):
    result = collect_by_id(plans.url_verdicts(spark, typical), "page_id")
    pages = read_table_rows(typical, "pages", "page_id", "url")
    assert len(result) == len(pages)
    for page_id, url in pages:
        row = result[page_id]
        assert (row.host, row.path, row.rule, row.rule and row.verdict) == ruling(url)
        assert row.rule or row.verdict == ("block" if row.purity >= 0.8 else "allow")


def test_handles_host_with_one_rule_per_page(spark):
    ids_df = spark.range(20_000)
    rules_df = ids_df.selectExpr(
        "'a.test' AS host", "concat('/', id) AS path", "'block' AS verdict"
    )
    result_df = classify_urls(
        ids_df.selectExpr("id", "concat('http://www.a.test/', id, '/x') AS url"),
        rules_df,
    )
    assert (
        result_df.filter("rule = concat('a.test/', id) AND verdict = 'block'").count()
        == 20_000
    )


def test_templates_propagate_labels_to_unseen_pages(spark):
    def generate_pages(host, section, is_spam):
        return [
            (f"http://{host}/{section}/{a}{b}-story", is_spam(a))
            for a in "ghijklmnop"
            for b in "qrs"
        ]

    pages = [
        *generate_pages("a.test", "news", lambda letter: letter == "g"),
        *generate_pages("a.test", "blog", lambda letter: False),
        *generate_pages("a.test", "promo", lambda letter: letter != "g"),
        *generate_pages("a.test", "archive", lambda letter: None),
        *generate_pages("b.test", "promo", lambda letter: False),
        ("http://c.test/once/17", True),
    ]
    expected_unseen = {
        "http://a.test/promo/fresh": ("/promo/*", "block"),
        "http://a.test/news/fresh": ("/{blog+1}/*", "allow"),
        "http://a.test/archive/fresh": ("/archive/*", "allow"),
        "http://a.test/promo/charity": ("/promo/*", "allow"),
        "http://b.test/promo/fresh": ("/promo/*", "allow"),
        "http://c.test/once/18": ("/*/*", "allow"),
    }
    input_df = create_df(
        spark,
        "url string, spam boolean",
        [*pages, *((url, None) for url in expected_unseen)],
    )
    rules_df = create_df(spark, RULES_SCHEMA, [("a.test", "/promo/charity", "allow")])
    result = collect_by_id(classify_urls(input_df, rules_df, col("spam")), "url")
    assert {
        url: (result[url].template, result[url].verdict) for url in expected_unseen
    } == expected_unseen
    assert result["http://a.test/promo/fresh"].purity == (27 + 1) / (31 + 2)


def test_handles_edge_case_rows(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "x://",
        "://ORG/",
        "http://org",
        "http://notexample.org/es/a",
    ]
    urls += ["http://É.Example.ORG/en/12?a=/b#c", "http://example.org:80/es/"]
    urls += ["http://a.com?x=http://b.com/de/"]
    urls += [
        "http://a.com/de/\n",
        "http://a.com/DE/",
        "http://a.com/DE/",
        "http://a.com/fr" + "/x" * 50_000,
    ]
    input_df = create_df(spark, "url string", [(url,) for url in urls])
    input_df = input_df.withColumns(
        {name: lit(7) for name in ("host", "label", "row", "verdict")}
    )
    rules_df = create_df(
        spark,
        RULES_SCHEMA,
        [*plans.URL_RULES, (None, "/", "block"), ("com", "/de/", "allow")],
    )
    result_df = classify_urls(input_df, rules_df, tree=TemplateTreeConfig(depth=2))
    expected = [
        (host, path, rule, verdict or "allow", 7)
        for host, path, rule, verdict in map(ruling, urls)
    ]
    assert rows_of(result_df, "host path rule verdict label") == sort_rows(expected)


def test_handles_empty_input_and_rules(spark):
    assert classify_urls(
        create_df(spark, "url string", []), create_df(spark, RULES_SCHEMA, [])
    ).isEmpty()
