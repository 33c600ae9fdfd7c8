"""Url rules and host reputation. All hosts and outcomes are made up for tests."""

from mycoflow.llm.url_filter import Rule, judge_pages

RULES = [Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/")]


def judge(spark, urls, outcomes=()):
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, host string")
    found = judge_pages(pages, spark.createDataFrame(list(outcomes), "url string, good int"), RULES)
    return {r.url: r for r in found.collect()}


def test_addresses_and_rules(spark):
    found = judge(spark, ["HTTP://WWW.Example.com/en/x?q#f", "https://a.example.com/en/", "https://example.com/EN/", "https://notexample.com/en/",
                          "http://example.com", "//x", None, "a://b://c/d", "http://É.com?x"])
    assert {u: (r.host, r.path, r.rule, r.verdict) for u, r in found.items()} == {
        "HTTP://WWW.Example.com/en/x?q#f": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "//x": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "a://b://c/d": ("b:", "//c/d", None, "allow"), "http://É.com?x": ("É.com", "", None, "allow")}


def test_reputation_shrinks_towards_the_levels_above(spark):
    outcomes = [(f"https://s{i % 4}.bad.org/{i}", int(i % 12 == 0)) for i in range(240)]
    outcomes += [(f"https://s{i % 6}.good.org/{i}", int(i % 12 != 0)) for i in range(240)] + [("https://one.good.org/", 0)]
    found = judge(spark, ["https://s1.bad.org/", "https://new.bad.org/", "https://one.good.org/", "https://new.net/", "http://s.co.uk/"], outcomes)
    assert found["https://s1.bad.org/"].verdict == "block"
    assert found["https://new.bad.org/"].verdict == "block"  # judged by its domain
    assert found["https://one.good.org/"].verdict == "allow"  # one bad page is not enough
    assert found["https://new.bad.org/"].reputation < found["https://new.net/"].reputation < found["https://one.good.org/"].reputation


def test_empty_table(spark):
    assert judge(spark, []) == {}
