"""The download plan against hour-by-hour planning."""

import datetime as dt
from collections import defaultdict

import pytest

from conftest import data_dir
from tickwise.plans import load_jobs
from tickwise.sources.downloads import download_plan

HOUR = dt.timedelta(hours=1)


def plain_plan(requests, stored, page):
    have, wanted = {(r["symbol"], r["timestamp"]) for r in stored}, defaultdict(set)
    earliest = min((t for _, t in have), default=None)
    for r in requests:
        first, last = r["start_at"] or earliest, r["end_at"] or r["requested_at"]
        if r["interval"] != "1h" or first is None:
            continue
        at = first.replace(minute=0, second=0, microsecond=0)
        at += HOUR if at < first else dt.timedelta()
        while at <= last:
            wanted[r["symbol"]].add(at)
            at += HOUR
    plan = set()
    for symbol, hours in wanted.items():
        missing = sorted(h for h in hours if (symbol, h) not in have)
        while missing:
            covered = [h for h in missing if h < missing[0] + page * HOUR]
            plan.add((symbol, covered[0], covered[-1], len(covered)))
            missing = missing[len(covered):]
    return plan


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("page", [7, 1000])
def test_plan_covers_every_missing_hour_once(spark, sf, page):
    requests, stored = (spark.read.parquet(f"{data_dir(sf)}/{t}.parquet") for t in ("load_requests", "bronze_candles"))
    want = plain_plan(requests.collect(), stored.select("symbol", "timestamp").collect(), page)
    found = [tuple(r) for r in download_plan(requests, stored, page).collect()]
    assert want and len(found) == len(want) and set(found) == want
    if page == 1000:
        assert {tuple(r) for r in load_jobs.download_plan(spark, data_dir(sf)).collect()} == want


def test_odd_bounds_and_an_empty_table(spark):
    t = dt.datetime(2025, 1, 1)
    requests = spark.createDataFrame(
        [("a", "1h", t + HOUR / 2, t + 5 * HOUR / 2, t), ("a", "1h", None, t + HOUR, t), ("b", "1h", t + HOUR, t, t), ("c", "4h", t, t, t),
         ("d", "1h", t, None, t + HOUR / 3)],
        "symbol string, interval string, start_at timestamp, end_at timestamp, requested_at timestamp")
    none = spark.createDataFrame([], "symbol string, timestamp timestamp")
    assert {tuple(r) for r in download_plan(requests, none).collect()} == {("a", t + HOUR, t + 2 * HOUR, 2), ("d", t, t, 1)}
