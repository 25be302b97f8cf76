"""Stops, longer trends, sweep luck and correlations, each against a plain Python version."""

import bisect
import datetime as dt
import statistics
from collections import defaultdict

import pytest

from conftest import data_dir
from tickwise.operators.stops import stopped_trade_log
from tickwise.plans import account_jobs, backtest_jobs, load_jobs
from tickwise.plans.backtest import default_signals
from tickwise.plans.common import typed

T0 = dt.datetime(2025, 1, 1)
HOUR = dt.timedelta(hours=1)
BARS = "symbol string, timestamp timestamp, open double, high double, low double, close double, regime int, candidate int"


def plain_stops(bars, percent, capital):
    """The rule, bar by bar."""
    side, log = 0, []
    for b in bars:
        if side:
            stop = price * (1 - side * percent / 100)
            seen = b["low"] if side == 1 else b["high"]
            if percent and seen is not None and (stop - seen) * side >= 0:
                out = stop if b["open"] is None else min(stop, b["open"]) if side == 1 else max(stop, b["open"])
                log.append((b["timestamp"], out, "stop", (out - price) * capital / price * side))
                side = 0
            elif b["regime"] != side:
                pnl = None if b["close"] is None else (b["close"] - price) * capital / price * side
                log.append((b["timestamp"], b["close"], "regime", pnl))
                side = 0
        elif b["candidate"]:
            side, price = b["candidate"], b["close"]
            log.append((b["timestamp"], price, None, None))
    return log


@pytest.mark.parametrize("sf", ["made up", "sf0.001", "odd"])
def test_stops_equal_the_rule_bar_by_bar(spark, sf):
    if sf == "made up":  # prices jump over stops, miss values, and several trades fall into one regime
        rows = []
        for k, s in enumerate("abc"):
            for h in range(200):
                close = float(100 + (h * (7 + k)) % 23)
                gone = (h + k) % 11 == 5
                regime = 1 if (h + 9 * k) // 31 % 2 else -1
                rows.append((s, T0 + h * HOUR, None if h % 13 == 4 else close + h % 5 - 2, None if h % 17 == 3 else close + 3, close - 4,
                             None if gone else close, regime, 0 if gone or h % 3 else regime))
        signals = spark.createDataFrame(rows, BARS)
    else:
        signals = default_signals(typed(spark, data_dir(sf)), carry=["open", "high", "low"])
    signals = signals.select(*[c.split()[0] for c in BARS.split(", ")]).cache()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7" if sf == "made up" else "10000")
    found = defaultdict(list)
    for r in stopped_trade_log(signals, capital=500.0).collect():
        found[r["symbol"], r["stop_pct"]].append((r["timestamp"], r["price"], r["reason"], r["pnl"]))
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    series = defaultdict(list)
    for r in signals.orderBy("timestamp").collect():
        series[r["symbol"]].append(r)
    reasons = set()
    for symbol, bars in series.items():
        for percent in (0, 2, 5, 10):
            want, got = plain_stops(bars, percent, 500.0), sorted(found[symbol, percent], key=lambda r: r[0])
            assert [(t, reason) for t, _, reason, _ in got] == [(t, reason) for t, _, reason, _ in want]
            for g, w in zip(got, want, strict=True):
                assert (g[1], g[3]) == tuple(None if v is None else pytest.approx(v, abs=1e-9) for v in (w[1], w[3]))
            reasons |= {w[2] for w in want}
    assert reasons == {None, "stop", "regime"}


def test_no_stop_gives_the_backtest(spark):
    root = data_dir("sf0.01")
    found = account_jobs.stop_loss_backtest(spark, root).collect()
    plain = {r["symbol"]: r for r in backtest_jobs.backtest_run(spark, root).collect()}
    assert len(found) == 4 * len(plain) and {r["symbol"] for r in found} == plain.keys()
    for r in found:
        if r["stop_pct"] == 0:
            assert r["stopped_trades"] == 0
            for c in ("total_trades", "win_rate", "avg_win", "avg_loss", "expectancy"):
                assert r[c] == plain[r["symbol"]][c] or r[c] == pytest.approx(plain[r["symbol"]][c])
    assert sum(r["stopped_trades"] for r in found) > 0


def test_longer_trends_known_at_entry(spark):
    root = data_dir("sf0.01")
    trades = backtest_jobs.closed_trades(spark, root).collect()
    want = defaultdict(list)
    for interval, hours in (("4h", 4), ("1d", 24)):
        candles = defaultdict(list)
        for r in load_jobs.resample_candles(spark, root).where(f"interval = '{interval}'").orderBy("timestamp").collect():
            candles[r["symbol"]].append((r["timestamp"] + hours * HOUR, r["close"]))
        for t in trades:
            known = candles[t["symbol"]]
            closes = [c for _, c in known[: bisect.bisect_right([e for e, _ in known], t["entry_timestamp"] + HOUR)]][-200:]
            if len(closes) < 200 or None in closes:
                kind = "unknown"
            else:
                trend = 1 if statistics.fmean(closes[-50:]) > statistics.fmean(closes) else -1
                kind = "with" if trend == t["side"] else "against"
            want[interval, kind].append(t["pnl"])
    found = {(r["interval"], r["alignment"]): r for r in account_jobs.trend_confirmation(spark, root).collect()}
    assert len(found) == 6 and len(want) > 3
    for key, r in found.items():
        assert r["total_trades"] == len(want[key])
        wins = [p for p in want[key] if p is not None and p > 0]
        assert r["win_rate"] == (pytest.approx(len(wins) / len(want[key])) if want[key] else None)
        assert r["avg_win"] == (pytest.approx(statistics.fmean(wins) if wins else 0) if want[key] else None)
