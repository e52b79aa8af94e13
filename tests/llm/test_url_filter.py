"""URL rules against shell-style matching, one glob at a time."""

import random
import re

import numpy as np
import pyarrow as pa

from ratingrift.llm.url_filter import BLOCKED, Globs, judge
from ratingrift.llm.words import as_bytes


def pattern(glob):
    return re.compile("".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in glob), re.S)


def test_globs_match_as_patterns_do():
    rng = random.Random(2)
    globs = ["".join(rng.choices("ab*?/", k=rng.choice([1, 2, 5, 9]))) for _ in range(80)] + ["", "*", "a" * 100]
    rows = ["".join(rng.choices("ab/", k=rng.randrange(12))) for _ in range(400)] + ["", "a" * 100, "a" * 101]
    found = Globs([g.encode() for g in globs]).match(*as_bytes(pa.array(rows), ""))
    assert (found == np.array([[pattern(g).fullmatch(r) is not None for g in globs] for r in rows])).all()


def test_rules_and_verdicts(spark):
    urls = {"http://a.example.net/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
            "HTTPS://Example.NET/En/1": ("example.net", "/En/1", "net/", "block"),
            "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
            "http://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
            "http://x.org/fr/ads/1": ("x.org", "/fr/ads/1", "org/fr/", "allow"),
            "http://x.org/ads/1": ("x.org", "/ads/1", None, "block"),
            "http://x.com/www.net/": ("x.com", "/www.net/", None, "allow"),
            "http://net?a/b": ("net", "", None, "allow"),
            "x.net/en": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
            "a://b://c": ("b:", "//c", None, "allow"), "http://é.org/" + "é" * 5000: ("é.org", "/" + "é" * 5000, None, "allow")}
    pages = spark.createDataFrame([(u, 1) for u in urls] * 2, "url string, host int")
    got = judge(pages).collect()
    assert len(got) == 2 * len(urls)
    assert {r.page.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls
    assert judge(pages.limit(0)).count() == 0 and BLOCKED


def test_hosts_are_blocked_by_what_they_offer(spark):
    # All hosts are made up for the test.
    blocked = ["m.ads-track.example.com/en/1", "free-bets.example.com", "www.spam-farm.example.com/x", "cheap-pills.example.com",
               "casino-win.example.com", "adult-x.example.com", "x.bet", "ad-server.example.com", "example.com/a.jpg", "example.com/a.JPG",
               "example.com/Login"]
    allowed = ["alphabets.example.com", "govern.ad/", "specialist.example.com", "roads.example.com", "example.com/free-bets", "example.com/a",
               "oil-spills.example.org", "bug-tracker.example.org", "parcel-tracking.example.com", "adult-education.example.org",
               "sex-education.example.edu", "pharmacy.example.edu", "caterpillar.example.com", "time-slots.example.com", "spam-research.example.edu",
               "problem-gambling-help.example.org", "banners.example.org"]
    pages = spark.createDataFrame([("http://" + u,) for u in blocked + allowed], "url string")
    assert {r.page.url[7:] for r in judge(pages).collect() if r.verdict == "block"} == set(blocked)
