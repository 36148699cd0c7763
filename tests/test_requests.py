"""Latency report of the request log, and a busy endpoint over many tasks."""

import datetime as dt
import random

import pytest

from salesmart.operators import rankings
from salesmart.operators.requests import fetch_latency_report
from salesmart.queries import requests as queries
from tests.oracle import assert_matches_sql

SCHEMA = "request_id long, run_date date, url string, started_at timestamp, ended_at timestamp, status int"
NOON = dt.datetime(2019, 12, 20, 12)


@pytest.mark.parametrize("root", ["small_root", "medium_root", "odd_root"])
def test_report_matches_sql(spark, root, request):
    root = request.getfixturevalue(root)
    assert_matches_sql(queries.fetch_latency_report(spark, root), root, queries.FETCH_LATENCY_REPORT_SQL)


def test_report_against_every_moment(spark, monkeypatch):
    rng = random.Random(2)
    rows = []
    for k in range(400):  # invented requests; times in milliseconds
        start, length = rng.randrange(300), rng.choice([None, 0, 5, -3, rng.randrange(1, 90)])
        rows.append((k, NOON.date(), f"http://a/{k % 50 == 0}?id={k}", start, length, rng.choice([200, 404, 503, None])))
    at = lambda ms: NOON + dt.timedelta(milliseconds=ms)
    log = [(k, day, url, at(s), None if n is None else at(s + n), status) for k, day, url, s, n, status in rows]
    log += [(999, NOON.date(), "http://b", at(0), None, None), *log[:20]]  # never answered; logged twice

    slices, original = [], rankings.ordered_running_totals
    monkeypatch.setattr("salesmart.operators.requests.ordered_running_totals",
                        lambda *a, **b: slices.append(1) or original(*a, **b, slices=7))
    found = {r.endpoint: r for r in fetch_latency_report(spark.createDataFrame(log, SCHEMA)).collect()}
    assert slices == [1, 1]
    for url in ("http://a/True", "http://a/False"):
        own = [r for r in rows if r[2].startswith(url)]
        timed = sorted(n for *_, n, _ in own if n is not None and n >= 0)
        r = found[url]
        assert (r.requests, r.unanswered) == (len(own), sum(x[4] is None for x in own))
        assert r.errors == sum((x[5] or 0) >= 400 for x in own)
        for p, value in ((50, r.p50_ms), (95, r.p95_ms), (99, r.p99_ms), (100, r.max_ms)):
            assert value == next(x for x in timed if 100 * sum(y <= x for y in timed) >= p * len(timed))
        assert r.peak_open == max(sum(s <= now < s + (n or 0) for *_, s, n, _ in own) for now in range(400))
    r = found["http://b"]
    assert (r.requests, r.unanswered, r.p50_ms, r.max_ms, r.peak_open) == (1, 1, None, None, 0)
