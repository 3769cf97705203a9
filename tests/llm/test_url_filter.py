"""Address rules on odd urls, and the model on labelled urls that it has not seen."""

import pytest

from tablewright.llm import url_filter

SCHEMA = "page_id long, url string, host string, score string"


def test_hosts_paths_and_rules(spark):
    cases = {
        None: ("", "", None), "": ("", "", None), "no address": ("", "", None),
        "http://Shop.Example.NET/EN/1?x=/y": ("shop.example.net", "/EN/1", "net/"),
        "https://a.example.net/en/1#top": ("a.example.net", "/en/1", "example.net/en/"),
        "https://example.net/en/": ("example.net", "/en/", "example.net/en/"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/"),
        "https://subnet/": ("subnet", "/", None), "https://net": ("net", "", None),
        "https://net/": ("net", "/", "net/"),
        "http://x.example.com/de/7": ("x.example.com", "/de/7", "example.com/de/"),
        "http://x.example.com?u=http://y.net/de/": ("x.example.com", "", None),
        "ftp://ä.ORG/fr/\n?": ("ä.org", "/fr/\n", "org/fr/"), "://Ä.org#/fr/": ("Ä.org", "", None),
    }
    rows = [(k, url, "x", None) for k, url in enumerate(cases)] * 2
    pages = spark.createDataFrame(rows, SCHEMA)
    found = url_filter.judge_urls(pages, url_filter.labelled_urls(spark)).collect()
    assert len(found) == 2 * len(cases)
    for row in found:
        host, path, rule = list(cases.values())[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert rule is None or row.verdict == url_filter.RULES[rule]
        assert row.verdict in ("allow", "block")
    assert url_filter.judge_urls(pages.limit(0), url_filter.labelled_urls(spark)).count() == 0


def test_very_long_url(spark):
    pages = spark.createDataFrame([(1, "http://a.example/" + "casino" * 100_000, None, None)], SCHEMA)
    row = url_filter.judge_urls(pages, url_filter.labelled_urls(spark), {}).first()
    assert len(row.path) == 600_001 and row.rule is None


def test_accuracy_on_held_out_urls(spark):
    rows = url_filter.labelled_urls(spark).collect()
    right = 0
    for fold in range(2):
        held = [row for k, row in enumerate(rows) if k % 2 == fold]
        fitted = spark.createDataFrame([row for k, row in enumerate(rows) if k % 2 != fold])
        pages = spark.createDataFrame([(k, row.url, None, None) for k, row in enumerate(held)], SCHEMA)
        for one in url_filter.judge_urls(pages, fitted, {}).collect():
            right += one.verdict == held[one.page_id].verdict
    assert right >= 0.9 * len(rows)


@pytest.mark.parametrize("rules", [{}, {"example/": "block"}])
def test_own_rules(spark, rules):
    pages = spark.createDataFrame([(1, "https://www.riverside-library.example/hours", None, None)], SCHEMA)
    row = url_filter.judge_urls(pages, url_filter.labelled_urls(spark), rules).first()
    assert row.verdict == ("block" if rules else "allow")
