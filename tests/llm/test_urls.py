import re

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from strata.llm import urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
BAD, GOOD = ["casino", "pills", "xxx", "warez"], ["museum", "school", "garden", "weather"]

# Made up for the tests: addresses that break the usual shape.
ODD = [None, "", "no scheme/x", "://", "http://", "HTTP://WWW.Example.NET/en/a?b://c", "https://example.net/EN/", "https://notexample.net/en/1",
       "http://net?q=/", "http://a.org/fr/\nnext", "http://example.com#/de/", "http://ÄB.example.com/de/ü", "x://" + "a" * 100_000]


@pytest.fixture(scope="module")
def judge(spark):
    # A session that has observed a metric keeps a listener for it, which a model must not drag along.
    spark.range(3).observe(Observation("seen"), F.count(F.lit(1)).alias("rows")).collect()
    rows = [(f"http://{w}{i}.example/{p}", y) for w, y in [(w, 1.0) for w in BAD] + [(w, 0.0) for w in GOOD]
            for i in range(4) for p in ("", "a/b", "page?x=1")]
    return urls.train_url_judge(spark.createDataFrame([*rows, (None, 0.0), ("http://x", None)], "url string, blocked double"))


def plain(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best and best[0] + best[1], best and best[2]


def test_the_longest_rule_decides_and_odd_urls_are_judged(spark, judge):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(ODD)], "page_id int, url string, host string, features string")
    got = {r.id: r for r in urls.judge_urls(pages, judge, RULES).collect()}
    for i, url in enumerate(ODD):
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule)
        assert got[i].verdict == (verdict or got[i].verdict) and got[i].verdict in ("allow", "block")
    assert urls.judge_urls(pages.limit(0), judge, RULES).collect() == []


def test_hosts_not_seen_in_training_are_told_apart(spark, judge):
    rows = [(f"https://the-{w}-{i}.test/other/{i}", v) for w, v in [(w, "block") for w in BAD] + [(w, "allow") for w in GOOD] for i in range(5)]
    pages = spark.createDataFrame(rows, "url string, want string").selectExpr("want AS page_id", "url")
    got = urls.judge_urls(pages, judge, RULES).collect()
    assert sum(r.id == r.verdict for r in got) >= 0.9 * len(rows)
