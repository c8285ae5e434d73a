"""Trust between hosts against a plain PageRank, and hosts that have nothing to do with each other."""

import pytest

from decimal_analytics.llm.url_trust import DAMPING, host_links, judge_pages, spread


def test_unrelated_hosts_are_left_alone(spark):
    # Made-up pages; co.uk and com.au are no hosts themselves, site.org is.
    urls = ["http://bad.co.uk/", "http://good.co.uk/", "http://10.0.0.7/", "http://99.1.0.7/", "http://blog.site.org/x", "http://site.org/", "http://a.b.c.site.org/"]
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], "page_id long, url string, html string")
    rules = [("bad.co.uk/", "block"), ("10.0.0.7/", "block"), ("site.org/x", "block")]
    verdicts = {r.host: r.verdict for r in judge_pages(pages, rules).collect()}
    assert verdicts == {
        "bad.co.uk": "block", "good.co.uk": "allow", "10.0.0.7": "block", "99.1.0.7": "allow",
        "blog.site.org": "block", "site.org": "block", "a.b.c.site.org": "block",
    }
    links = {tuple(r) for r in host_links(pages).collect()}
    assert links == {(a, b) for a in ("site.org",) for b in ("blog.site.org", "a.b.c.site.org")} | {
        (b, "site.org") for b in ("blog.site.org", "a.b.c.site.org")
    }


def test_ranks_equal_plain_pagerank(spark):
    links = [("k", a, b) for a, b in ["ab", "ba", "bc", "cd", "da", "ea", "fe", "ef", "cg"]] + [("m", "a", "b")]
    seeds = [("k", "a", 3.0), ("k", "e", 1.0), ("m", "a", 2.0)]
    got = {(r.kind, r.host): r.rank for r in spread(
        spark.createDataFrame(links, "kind string, src string, dst string"),
        spark.createDataFrame(seeds, "kind string, host string, weight double"), settled=1e-7).collect()}
    want = {}
    for kind in "km":
        start = {h: w / sum(w for k, _, w in seeds if k == kind) for k, h, w in seeds if k == kind}
        rank = dict(start)
        for _ in range(300):
            new = {h: (1 - DAMPING) * w for h, w in start.items()}
            for host, value in rank.items():
                out = [b for k, a, b in links if (k, a) == (kind, host)]
                for b in out:
                    new[b] = new.get(b, 0) + DAMPING * value / len(out)
            rank = new
        want |= {(kind, host): value for host, value in rank.items()}
    assert got == pytest.approx(want, abs=1e-6)
