"""Quarantine, catching up, reconciliation and longer intervals, against plain Python over the given tables and made-up pages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tickwise.plans import load_jobs
from tickwise.plans.backtest import backtest_bars
from tickwise.schema import BRONZE_CANDLES, LANDED_PAGES, LOAD_REQUESTS, PRICE_COLUMNS
from tickwise.sources import candles, pages
from tickwise.sources.tables import read_table

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, tzinfo=UTC)
HOUR = dt.timedelta(hours=1)


def bar(hour, close="1.5", n=8, time=None):
    fields = [int((T0 + hour * HOUR).timestamp() * 1000) if time is None else time, "1", "2", "0.5", close, "10", 0, "x"]
    return fields[:n]


def page(page_id, symbol, payload, fetched=500, interval="1h"):
    return page_id, symbol, interval, None, None, T0 + fetched * HOUR, payload if isinstance(payload, str) else json.dumps(payload)


def row(symbol, hour, close="1.5"):
    return T0 + hour * HOUR, "1", "2", "0.5", close, "10", symbol


@pytest.fixture()
def root(spark, tmp_path):
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    # Deliberately malformed responses among sound ones, made up for the test.
    write("landed_pages", [
        page(1, "A", [bar(h) for h in range(1, 12)]), page(2, "A", [bar(5, "9.0"), bar(5, "8.0")], 400), page(3, "B", [bar(h) for h in range(9)]),
        page(4, "A", '{"code": -1121, "msg": "Invalid symbol."}'), page(5, "A", "[[1,"), page(6, "B", '[["\\ud800", "1"]]'),
        page(7, "B", '[["\\ud83d\\ude00 \\\\ud800"]]'), page(8, "C", []), page(9, "C", [bar(2), 7]), page(10, "C", "[NaN]"), page(11, "C", "null"),
        page(12, "D", [bar(3, n=5), bar(4, "n/a"), bar(5, time="soon"), bar(6), []]), page(13, "B", [bar(20)], 20), page(14, "B", [bar(20)], 20, "4h"),
        page(15, "A", " [ [ ] ] "), page(16, "A", '["[]"]'), page(17, "E", [bar(7)])], LANDED_PAGES)
    write("bronze_candles", [row("A", 1), row("A", 2), row("A", 4), row("A", 5, "9"), row("A", 6, "bad"), row("A", 6, "bad"), row("F", 3)], BRONZE_CANDLES)
    write("load_requests", [(1, "A", "1h", None, T0 + 8 * HOUR, T0), (2, "A", "1h", T0, T0 + 9 * HOUR, T0), (3, "B", "1h", T0 + 3 * HOUR, None, T0),
                            (4, "B", "1h", T0 + 6 * HOUR, T0, T0), (5, "a", "1h", None, None, T0), (6, "F", "1h", None, T0 + 3 * HOUR, T0),
                            (7, "E", "4h", None, None, T0), (8, "D", "1h", T0 + 6 * HOUR, T0 + 9 * HOUR, T0)], LOAD_REQUESTS)
    return str(tmp_path)


def hours(value):
    return None if value is None else (value.replace(tzinfo=UTC) - T0) // HOUR


def test_every_fault_is_reported(spark, root):
    found = sorted(tuple(r) for r in load_jobs.page_quarantine(spark, root).collect())
    assert found == sorted([(4, 0, "A", "not_bars"), (5, 0, "A", "not_json"), (6, 0, "B", "not_json"), (7, 1, "B", "bad_time"),
                            (9, 0, "C", "not_bars"), (10, 0, "C", "not_json"), (11, 0, "C", "not_bars"), (12, 1, "D", "truncated"), (12, 2, "D", "bad_number"),
                            (12, 3, "D", "bad_time"), (12, 5, "D", "bad_time"), (15, 1, "A", "bad_time"), (16, 0, "A", "not_bars")])


def test_catching_up_twice_adds_nothing(spark, root, tmp_path):
    table, quarantine = str(tmp_path / "table"), str(tmp_path / "quarantine")
    first = load_jobs.catch_up_load(spark, root, table, quarantine).collect()
    assert sorted((r[0], hours(r[1]), r[2], hours(r[3]), hours(r[4]), r[5]) for r in first) == [
        ("A", 9, 8, 1, 9, True), ("B", None, 7, 3, 20, None), ("D", 9, 1, 6, 6, False), ("F", 3, 1, 3, 3, True), ("a", None, 0, None, None, None)]
    size = spark.read.parquet(table).count()
    assert sorted(load_jobs.catch_up_load(spark, root, table, quarantine).collect()) == sorted(first)
    assert spark.read.parquet(table).count() == size == 7 + 3 + 7 + 1
    assert spark.read.parquet(quarantine).where("payload IS NOT NULL").count() == 7


def test_reconciliation_by_hand(spark, root):
    found = {(r["symbol"], hours(r["timestamp"])): (r["status"], r["fields"], r["close"]) for r in load_jobs.candle_reconciliation(spark, root).collect()}
    assert found == {("A", 3): ("missing", [], 1.5), ("A", 5): ("differs", ["close"], 1.5), ("A", 6): ("differs", ["close"], 1.5)}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_reconciliation_over_the_tables(spark, sf):
    root = data_dir(sf)
    stored = {(r["symbol"], r["timestamp"]): r for r in candles.typed_candles(read_table(spark, root, "bronze_candles")).collect()}
    last = {}
    for symbol, time in stored:
        last[symbol] = max(time, last.get(symbol, time))
    typed = pages.landed_bars(read_table(spark, root, "landed_pages")).select(
        "symbol", "timestamp", "fetched_at", "page_id", "pos", *[candles.parse_decimal(c).alias(c) for c in PRICE_COLUMNS])
    newest = {}
    for r in typed.collect():
        key = r["symbol"], r["timestamp"]
        if r["fetched_at"] >= r["timestamp"] + HOUR and r["symbol"] in last and r["timestamp"] <= last[r["symbol"]]:
            newest[key] = max(newest.get(key, r), r, key=lambda x: (x["fetched_at"], x["page_id"], x["pos"]))
    want = []
    for key, r in newest.items():
        if key not in stored:
            want.append((*key, "missing", []))
        elif fields := [c for c in PRICE_COLUMNS if r[c] is not None and r[c] != stored[key][c]]:
            want.append((*key, "differs", fields))
    assert want and sorted(tuple(r)[:4] for r in load_jobs.candle_reconciliation(spark, root).collect()) == sorted(want)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_longer_candles(spark, sf):
    bars = candles.typed_candles(read_table(spark, data_dir(sf), "bronze_candles")).cache()
    periods = {}
    for r in bars.orderBy("timestamp").collect():
        for interval, n in (("4h", 4), ("1d", 24)):
            start = r["timestamp"].replace(hour=r["timestamp"].hour // n * n, minute=0, second=0, microsecond=0)
            periods.setdefault((r["symbol"], interval, start), []).append(r)

    def known(rows, column):
        return [r[column] for r in rows if r[column] is not None] or [None]

    found = load_jobs.resample_candles(spark, data_dir(sf)).collect()
    assert len(found) == len(periods)
    for r in found:
        rows = periods[r["symbol"], r["interval"], r["timestamp"]]
        assert (r["open"], r["close"], r["bar_count"]) == (known(rows, "open")[0], known(rows, "close")[-1], len(rows))
        assert (r["high"], r["low"]) == (max(known(rows, "high")), min(known(rows, "low")))
        volumes = known(rows, "volume")
        assert r["volume"] == (None if volumes == [None] else pytest.approx(sum(volumes)))
    longer = candles.resample_candles(bars, ["4h"]).drop("interval", "bar_count")
    assert backtest_bars(longer).bars.where(F.col("value").isNotNull()).count() > 0
