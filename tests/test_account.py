"""The shared account against a bar-by-bar model, its luck against known chances, and the layer and holding comparisons."""

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tickwise.operators import account
from tickwise.plans import account_jobs, backtest_jobs, indicator_jobs
from tickwise.plans.backtest import default_signals
from tickwise.plans.common import typed

SIGNALS = "symbol string, timestamp timestamp, close double, regime int, candidate int"
T0 = dt.datetime(2025, 1, 1)


def model(rows, capital, slots):
    """Every bar of every symbol, in time order: close first, then open by symbol."""
    cash, held, out, values = capital, {}, [], {}
    last = {}
    for time in sorted({r["timestamp"] for r in rows}):
        now = sorted((r for r in rows if r["timestamp"] == time), key=lambda r: r["symbol"].encode())
        done = set()
        for r in now:
            if r["close"] is not None:
                last[r["symbol"]] = r["close"]
            p = held.get(r["symbol"])
            if p and r["close"] is not None and r["regime"] == -p[2]:
                pnl = (r["close"] - p[3]) * p[5] * p[2]
                out.append((*p, time, r["close"], pnl))
                cash += p[4] + pnl
                done.add(r["symbol"])
                del held[r["symbol"]]
        for r in now:
            if r["candidate"] and r["symbol"] not in held and r["symbol"] not in done and len(held) < slots and cash > 0:
                stake = cash / (slots - len(held))
                cash -= stake
                held[r["symbol"]] = (r["symbol"], time, r["candidate"], r["close"], stake, stake / r["close"])
        values[time] = cash + sum(p[4] + (last[s] - p[3]) * p[5] * p[2] for s, p in held.items())
    return out + [(*p, None, None, None) for p in held.values()], values


def as_numbers(trade):
    return tuple(v.timestamp() if isinstance(v, dt.datetime) else v for v in trade[1:])


@pytest.mark.parametrize("sf", ["made up", "sf0.001", "odd"])
def test_account_equals_the_model(spark, sf):
    if sf == "made up":  # many candidates at equal times, missing prices, and a short that loses more than its stake
        rows = [(s, T0 + dt.timedelta(hours=h), None if (h + k) % 7 == 3 else float(10 + (h * (k + 3)) % 11 + 40 * (h == 30)),
                 1 if (h + 2 * k) // 5 % 2 else -1) for k, s in enumerate(["b", "B", "a", "é", "c"]) for h in range(60)]
        rows = [(s, t, c, g, g if c is not None and (t.hour + len(s)) % 3 else 0) for s, t, c, g in rows]
        signals = spark.createDataFrame(rows, SIGNALS)
    else:
        signals = default_signals(typed(spark, data_dir(sf)))
    signals = signals.select("symbol", "timestamp", "close", "regime", "candidate").cache()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3" if sf == "made up" else "10000")
    trades = account.shared_account(signals, 10000.0, 3).cache()
    found = trades.collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want, values = model([r.asDict() for r in signals.collect()], 10000.0, 3)
    assert len(want) > 1
    assert sorted(r["symbol"] for r in found) == sorted(t[0] for t in want)
    for a, b in zip(sorted(map(tuple, found), key=lambda r: r[:2]), sorted(want, key=lambda r: r[:2]), strict=True):
        for x, y in zip(as_numbers(a), as_numbers(b), strict=True):
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-9)
    value = {r["timestamp"]: r["value"] for r in account.account_value(signals, trades, 10000.0).collect()}
    assert value.keys() == values.keys()
    assert all(value[t] == pytest.approx(values[t], rel=1e-9) for t in values)


def trades_with(spark, returns):
    rows = [("s", T0 + dt.timedelta(hours=k), 1, 1.0, 100.0, 100.0, T0, 1.0, 100 * r) for k, r in enumerate(returns)]
    rows.append(("open", T0, 1, 1.0, 100.0, 100.0, None, None, None))
    return spark.createDataFrame(rows, account.TRADES)


def test_luck_of_two_trades(spark):
    r = account.account_risk(trades_with(spark, [0.3, -0.3])).first()
    assert [r["final_p05"], r["final_p50"], r["final_p95"]] == pytest.approx([8100, 9900, 12100])
    assert [r["drawdown_p50"], r["drawdown_p95"]] == pytest.approx([0.1, 0.19])
    assert r["trades"] == 2 and r["loss_share"] == pytest.approx(0.75, abs=0.015)


def test_ruin_is_final_and_no_trades_give_no_estimate(spark):
    r = account.account_risk(trades_with(spark, [-9.0] * 5)).first()
    assert (r["final_p95"], r["drawdown_p50"], r["loss_share"]) == (0.0, 1.0, 1.0)
    assert tuple(account.account_risk(trades_with(spark, [])).first()) == (0, *[None] * 6)


def test_all_layers_give_the_backtest(spark):
    found = account_jobs.layer_contribution(spark, data_dir("sf0.01")).collect()
    layers = {(r["symbol"], r["layers"]): r for r in found}
    stats = {r["symbol"]: r for r in backtest_jobs.win_loss_stats(spark, data_dir("sf0.01")).collect()}
    assert len(found) == 4 * len(stats)
    for symbol, want in stats.items():
        four = [layers[symbol, n] for n in (1, 2, 3, 4)]
        assert [r["candidates"] for r in four] == sorted((r["candidates"] for r in four), reverse=True)
        for c in ("total_trades", "win_rate", "avg_win", "avg_loss"):
            assert four[3][c] == want[c] or four[3][c] == pytest.approx(want[c])


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_strategy_beside_holding(spark, sf):
    series = {}
    for r in backtest_jobs.positions(spark, data_dir(sf)).orderBy("timestamp").collect():
        series.setdefault(r["symbol"], []).append((r["close"], r["position"]))
    found = {r["symbol"]: r for r in account_jobs.strategy_vs_holding(spark, data_dir(sf)).collect()}
    assert found.keys() == series.keys()
    for symbol, bars in series.items():
        hold = [(b[0] / a[0] - 1, a[1]) for a, b in zip(bars, bars[1:]) if a[0] is not None and b[0] is not None and a[0] > 0]
        r = found[symbol]
        assert r["bars"] == len(hold)
        for name, returns in (("hold", [x for x, _ in hold]), ("strategy", [x * side for x, side in hold])):
            assert r[f"{name}_return"] == (pytest.approx(sum(returns), abs=1e-9) if returns else None)
            if len(set(returns)) > 1:
                assert r[f"{name}_sharpe"] == pytest.approx(
                    statistics.fmean(returns) / statistics.stdev(returns) * math.sqrt(8760), rel=1e-6, abs=1e-9)
            else:
                assert r[f"{name}_sharpe"] is None


def test_jobs_take_symbols_and_capital(spark):
    root = data_dir("sf0.01")
    chosen = sorted({r["symbol"] for r in account_jobs.shared_account_backtest(spark, root).collect()})[:2]
    found = account_jobs.shared_account_backtest(spark, root, symbols=chosen, capital=500.0, slots=1)
    assert {r["symbol"] for r in found.collect()} <= set(chosen)
    assert found.orderBy("entry_timestamp").first()["stake"] == 500.0
    assert found.where(F.col("stake") > 5000).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_outcomes_of_signals(spark, sf):
    series = {}
    for r in default_signals(typed(spark, data_dir(sf))).orderBy("timestamp").collect():
        series.setdefault(r["symbol"], []).append(r)
    want = {}
    for bars in series.values():
        for i in range(1, len(bars)):
            r = bars[i]
            if any(b[c] is None for b in bars[i - 1: i + 1] for c in ("sma_fast", "sma_medium", "sma_slow")):
                continue
            kinds = ["any", *{1: ["golden"], -1: ["death"]}.get(r["cross_medium_slow"], []),
                     *{1: ["trigger_long"], -1: ["trigger_short"]}.get(r["cross_fast_medium"], []),
                     *{1: ["below_band"], -1: ["above_band"]}.get(r["signal_bb"], []), *{1: ["entry_long"], -1: ["entry_short"]}.get(r["candidate"], [])]
            if r["rsi"] is not None:
                kinds += ["overbought"] * (r["rsi"] >= 70) + ["oversold"] * (r["rsi"] <= 30)
            for h in account_jobs.HORIZONS:
                later = bars[i + h]["close"] if i + h < len(bars) else None
                if r["close"] is not None and r["close"] > 0 and later is not None:
                    for kind in kinds:
                        want.setdefault((kind, h), []).append(later / r["close"] - 1)
    found = account_jobs.signal_outcomes(spark, data_dir(sf)).collect()
    assert len({(r["signal"], r["horizon"]) for r in found}) == len(found) == 33
    for r in found:
        outcomes = want.get((r["signal"], r["horizon"]), [])
        assert r["events"] == len(outcomes)
        if outcomes:
            assert r["mean_return"] == pytest.approx(statistics.fmean(outcomes), abs=1e-9)
            assert r["up_share"] == pytest.approx(sum(x > 0 for x in outcomes) / len(outcomes))
        else:
            assert r["mean_return"] is None and r["up_share"] is None


def test_screens_and_backtest_take_parameters(spark):
    root = data_dir("sf0.01")
    symbol = backtest_jobs.backtest_run(spark, root).orderBy(F.desc("total_trades")).first()["symbol"]
    screen = indicator_jobs.sma_screen(spark, root, symbols=[symbol], rolls=(5, 10, 30), interval="1d")
    assert screen.columns[3:6] == ["sma5", "sma10", "sma30"]
    assert {r[0] for r in screen.select("symbol").distinct().collect()} == {symbol}
    assert screen.where("hour(timestamp) <> 0").isEmpty() and not screen.where("sma30 IS NOT NULL").isEmpty()
    small = backtest_jobs.backtest_run(spark, root, symbols=[symbol], capital=100.0).first()
    whole = backtest_jobs.backtest_run(spark, root).where(F.col("symbol") == symbol).first()
    assert small["total_trades"] == whole["total_trades"] > 0
    assert small["final_cash"] == pytest.approx(whole["final_cash"] / 100)
