import pytest
from pyspark.sql import functions as F

from chipledger.llm import url_filter

RULES = {"block": ["net/", "example.com/de/"], "allow": ["example.net/en/", "org/fr/"]}


@pytest.mark.parametrize(
    ("url", "host", "path", "rule"),
    [
        ("http://A.Example.NET/en/1?x=/#y", "a.example.net", "/en/1", "example.net/en/"),
        ("http://a.example.net/de/1", "a.example.net", "/de/1", "net/"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
        ("http://net?a", "net", "", None),
        ("x://example.com/de/#", "example.com", "/de/", "example.com/de/"),
        ("http://example.com/de", "example.com", "/de", None),
        ("http://É.org/fr/\n//x://b.net/", "É.org", "/fr/\n//x://b.net/", "org/fr/"),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        (None, "", "", None),
    ],
)
def test_rules(spark, url, host, path, rule):
    pages = spark.createDataFrame([(1, url, "x")], "page_id long, url string, host string")
    row = url_filter.judge(pages, **RULES).first()
    assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
    if rule:
        assert row["verdict"] == ("block" if rule in RULES["block"] else "allow")


def test_trees_learn_from_labelled_urls(spark):
    """Made-up spam hosts have hyphens and digits, others don't."""
    good = [f"https://site{chr(97 + i % 26)}.example.org/page/{chr(97 + i % 7)}" for i in range(300)]
    bad = [f"http://buy-cheap-{i}-now-{i * 7}.example.org/?id={i}&ref={i * 3}" for i in range(300)]
    rows = [(i, url, float(url in set(bad))) for i, url in enumerate(good + bad)]
    urls = spark.createDataFrame(rows, "page_id long, url string, label double")
    seen, unseen = urls.where("page_id % 3 > 0"), urls.where("page_id % 3 = 0")
    verdicts = url_filter.judge(unseen, [], [], labelled=seen).join(unseen.select("page_id", "label"), "page_id").collect()
    assert len(verdicts) == 200
    assert sum((row["verdict"] == "block") == (row["label"] == 1) for row in verdicts) >= 190


def test_a_rare_class_is_drawn(spark):
    """Two made-up spam URLs among 3,000, and a sample of about 30 per class."""
    rows = [(f"https://site.example.org/page/{i}", 0.0) for i in range(3000)]
    rows += [(f"http://buy-cheap-{i}-now.example.org/?id={i}&ref={i}", 1.0) for i in range(2)]
    urls = spark.createDataFrame(rows, "url string, label double")
    url = F.col("url")
    model = url_filter.train(url_filter.lexical(urls.withColumns({"host": url_filter.host(url), "path": url_filter.path(url)})), rows=30)
    assert model is not None
    pages = spark.createDataFrame([(1, rows[0][0]), (2, rows[-1][0])], "page_id long, url string")
    verdicts = url_filter.judge(pages, [], [], labelled=urls).collect()
    assert {row["page_id"]: row["verdict"] for row in verdicts} == {1: "allow", 2: "block"}


def test_empty_table(spark):
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string"), **RULES).count() == 0
