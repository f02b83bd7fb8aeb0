import re
from collections import defaultdict

import pytest

from wxetl.llm import host_trust
from wxetl.llm.host_trust import Rule

RULES = [
    Rule("allow", "com/"),
    Rule("block", "shop.com/en/"),
    Rule("allow", "www.shop.com/en/"),
    Rule("block", "net/"),
]

# Addresses made up for the tests.
URLS = [
    "http://www.shop.com/en/1?x=/de/",
    "http://WWW.Shop.com/EN/1",
    "https://m.shop.com/en/1#top",
    "https://m.shop.com/en",
    "https://notshop.com/en/2",
    "https://a.com",
    "https://a.com?u=http://b.net/",
    "http://b.net/x",
    "http://c.org/see/http://b.net/",
    "mailto:someone",
    "",
    None,
]


def pages(spark, urls, html=None):
    rows = [(i, u, html[i] if html else None, "x", 0) for i, u in enumerate(urls)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, verdict string, trust int")


def expected_rule(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = host.lower()
    fitting = [r for r in RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: len(r.prefix), default=None)
    return host, path, best and best.prefix, best and best.verdict


def test_the_longest_fitting_rule_decides(spark):
    got = {r.page_id: tuple(r)[1:] for r in host_trust.apply_rules(pages(spark, URLS), RULES).collect()}
    assert got == {i: expected_rule(u) for i, u in enumerate(URLS)}


def brute_force(links, seeds, damping, rounds):
    """Personalised PageRank with dictionaries; seeds map hosts to weights."""
    total = sum(seeds.values())
    start = {h: w / total for h, w in seeds.items()}
    out = defaultdict(float)
    for (src, _), w in links.items():
        out[src] += w
    share = dict(start)
    for _ in range(rounds):
        fresh = defaultdict(float, {h: s * (1 - damping) for h, s in start.items()})
        for (src, dst), w in links.items():
            fresh[dst] += damping * share.get(src, 0.0) * w / out[src]
        share = fresh
    return share


def test_trust_follows_links_and_distrust_goes_against_them(spark, monkeypatch):
    monkeypatch.setattr(host_trust, "SLICE", 2)  # so that the hub's links are sliced
    links = {("hub", f"h{i}"): float(i + 1) for i in range(7)}
    links |= {("h1", "h2"): 1.0, ("h2", "hub"): 3.0, ("h5", "bad"): 2.0, ("h6", "h5"): 1.0, ("bad", "bad2"): 1.0}
    rows = spark.createDataFrame([(a, b, w) for (a, b), w in links.items()], "src string, dst string, weight double")
    seeds = spark.createDataFrame([("hub", 2.0, 0.0), ("h2", 1.0, 0.0), ("bad", 0.0, 1.0)], "host string, trust double, distrust double")
    got = {r.host: r for r in host_trust.propagate(rows, seeds, rounds=5, every=2).collect()}
    trust = brute_force(links, {"hub": 2.0, "h2": 1.0}, 0.85, 5)
    distrust = brute_force({(b, a): w for (a, b), w in links.items()}, {"bad": 1.0}, 0.85, 5)
    for host in set(trust) | set(distrust):
        if trust.get(host) or distrust.get(host):
            assert got[host].trust == pytest.approx(trust.get(host, 0.0))
            assert got[host].distrust == pytest.approx(distrust.get(host, 0.0))


def test_hosts_without_a_rule_follow_their_neighbours(spark):
    urls = ["http://good.com/", "http://bad.net/", "http://friend.org/", "http://farm.org/", "http://alone.org/", None]
    html = [
        '<a href="http://friend.org/a">a</a>',
        None,
        "<p>no links</p>",
        "<A class=x HREF='//BAD.net/x'>b</A> <a href=/own>c</a>",
        None,
        '<a href="http://bad.net/">d</a>',
    ]
    judged = host_trust.judge_urls(pages(spark, urls, html), RULES)
    got = {r.page_id: (r.rule, r.verdict) for r in judged.collect()}
    assert got == {0: ("com/", "allow"), 1: ("net/", "block"), 2: (None, "allow"), 3: (None, "block"), 4: (None, "allow"), 5: (None, "allow")}


def test_subdomains_share_the_standing_of_their_site(spark):
    urls = ["http://bad.host.org/x", "http://other.host.org/x", "http://far.away.org/x"]
    rules = [Rule("block", "bad.host.org/")]
    got = {r.page_id: r.distrust for r in host_trust.judge_urls(pages(spark, urls), rules).collect()}
    assert got[0] > got[1] > 0 == got[2]


def test_no_pages(spark):
    assert host_trust.judge_urls(pages(spark, []), RULES).count() == 0
