import re

from salesmart.llm.urls import RULES, host_reputation, judge_urls

URLS = [
    None, "", "no scheme", "http://", "http://A.Example.ORG/es/x?q#f", "http://example.org/es", "https://example.org/en/12",
    "https://x.notexample.org/es/1", "http://é.com/de/", "http://w.com:80/fr/", "ftp://w.com/fr/a://b", "http://W.com/FR/",
    "http://org/", "http://org", "x://y.net?a/b", "http://a.net#/fr/", "http://w.com/de/\n?x"]


def by_hand(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=lambda r: len(r[0]), default=None)


def test_rules_as_applied_by_hand(spark):
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(URLS * 2)], "page_id long, url string, rate string")
    none = spark.createDataFrame([], "page_id long, bad int")
    rows = {r.page_id: r for r in judge_urls(pages, none).collect()}
    assert len(rows) == 2 * len(URLS)
    for k, url in enumerate(URLS * 2):
        host, path, rule = by_hand(url)
        assert (rows[k].host, rows[k].path) == (host, path)
        assert (rows[k].rule, rows[k].verdict) == (rule or (None, "allow"))


def test_bad_hosts_are_blocked_and_small_ones_shrink(spark):
    hosts = {"spam.x.net": (60, 58), "good.x.net": (60, 2), "tiny.x.net": (1, 1), "fine.y.net": (50, 1), "one.y.net": (1, 1)}
    pages, labels = [], []
    for host, (n, bad) in hosts.items():
        for i in range(n + 1):  # one page of each host has no label
            pages.append((len(pages), f"http://{host}/{i}"))
            if i < n:
                labels.append((len(pages) - 1, int(i < bad)))
    pages = spark.createDataFrame(pages, "page_id long, url string")
    labels = spark.createDataFrame(labels, "page_id long, bad int")
    verdicts = {}
    for r in judge_urls(pages, labels).collect():
        verdicts.setdefault(r.host, set()).add(r.verdict)
        rate = r.host_bad_share
        n, bad = hosts[r.host]
        assert 0 < rate < 1 and (rate < bad / n if bad / n > 0.5 else rate > bad / n)
    assert verdicts == {h: {"block" if h == "spam.x.net" else "allow"} for h in hosts}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    labels = spark.createDataFrame([(1, 1)], "page_id long, bad int")
    assert judge_urls(pages, labels).count() == 0
    assert host_reputation(spark.createDataFrame([], "host string, bad int")).count() == 0
