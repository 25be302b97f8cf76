"""Statistics, reports and sketches equal brute-force computations over the sequential model."""

import math

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from model import backtest, series, typed
from tickwise.plans import backtest_jobs, load_jobs
from tickwise.streaming import jobs as stream_jobs

CAP = 10000.0


def utc(ts):
    t = pd.Timestamp(ts)
    return t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")


def near(a, b, tol=1e-6):
    na = a is None or (isinstance(a, float) and math.isnan(a))
    nb = b is None or (isinstance(b, float) and math.isnan(b))
    if na or nb:
        return na and nb
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol * max(1.0, abs(a))


@pytest.fixture(scope="module")
def model():
    root = data_dir("sf0.01")
    b = pd.read_parquet(f"{root}/bronze_candles.parquet")
    b["timestamp"] = pd.to_datetime(b["timestamp"], utc=True)
    t = typed(b)
    bars, trades = {}, {}
    for s, g in t.groupby("symbol"):
        bt, ev = backtest(series(g.reset_index(drop=True)))
        bars[s] = bt
        ex = ev[ev["action"].isin(["sell", "cover"])].copy()
        ent = ev[ev["action"].isin(["buy", "short"])].reset_index(drop=True)
        ex["entry_price"] = ent["price"].iloc[: len(ex)].values
        ex["qty"] = ent["qty"].iloc[: len(ex)].values
        trades[s] = ex.reset_index(drop=True)
    return root, t, bars, trades


def check_statistics(got, pnl):
    """Holds reported statistics against totals and means of the profits; an unknown profit is neither win nor loss."""
    pnl = np.asarray(pnl, dtype=float)
    known = pnl[~np.isnan(pnl)]
    assert got["total_trades"] == len(pnl)
    cash = got["final_cash"]
    assert near(CAP + pnl.sum(), cash) if len(known) == len(pnl) else pd.isna(cash)
    ratios = ["win_rate", "avg_win", "avg_loss", "risk_reward", "expectancy"]
    if not len(pnl):
        assert all(pd.isna(got[k]) for k in ratios)
        return
    gain, loss = known.clip(min=0).sum(), -known.clip(max=0).sum()
    assert near((known > 0).sum() / len(pnl), got["win_rate"])
    # Averages times their counts give back the totals.
    assert near(gain, got["avg_win"] * (known > 0).sum()) and near(loss, got["avg_loss"] * (known <= 0).sum())
    assert near(gain / len(pnl) - (1 - got["win_rate"]) * got["avg_loss"], got["expectancy"])
    assert math.isinf(got["risk_reward"]) if loss == 0 else near(got["avg_win"], got["risk_reward"] * got["avg_loss"])


def test_per_symbol_statistics_and_report(spark, model):
    root, _, _, trades = model
    got = backtest_jobs.backtest_run(spark, root).toPandas().set_index("symbol")
    assert set(got.index) == set(trades)
    for s, tr in trades.items():
        check_statistics(got.loc[s], tr["pnl"])
    report = backtest_jobs.backtest_report(spark, root).first().asDict()
    check_statistics(report, [p for tr in trades.values() for p in tr["pnl"]])


def test_drawdown_costs_snapshot(spark, model):
    root, _, bars, trades = model
    dd = backtest_jobs.max_drawdown(spark, root).toPandas().set_index("symbol")["max_drawdown"]
    for s, b in bars.items():
        v = b["value"].to_numpy(float)
        ok = ~np.isnan(v)
        want = None if not ok.any() else float(np.max(1 - v[ok] / np.maximum.accumulate(v[ok])))
        assert near(want, None if pd.isna(dd[s]) else dd[s]), s
    costs = backtest_jobs.trade_costs(spark, root).toPandas()
    for s, tr in trades.items():
        mine = costs[costs["symbol"] == s].sort_values("timestamp").reset_index(drop=True)
        assert len(mine) == len(tr)
        for r, m in zip(tr.itertuples(), mine.itertuples()):
            side = r.side
            e_fill = r.entry_price * (1.0005 if side == 1 else 0.9995)
            x_fill = r.price * (0.9995 if side == 1 else 1.0005)
            net = (x_fill - e_fill) * r.qty * side - 0.001 * r.qty * (e_fill + x_fill)
            assert near(net, m.net_pnl) and near(r.pnl - net, m.costs)
    snap = backtest_jobs.signal_snapshot(spark, root).toPandas().set_index("symbol")
    for s, b in bars.items():
        last = b.iloc[-1]
        assert utc(snap.at[s, "timestamp"]) == utc(last["timestamp"])
        assert snap.at[s, "position"] == last["position"] and snap.at[s, "candidate"] == last["candidate"]


def test_leaderboard(spark, model):
    root, _, _, _ = model
    traded = backtest_jobs.backtest_run(spark, root).toPandas().dropna(subset=["expectancy"])
    want = list(traded.sort_values(["expectancy", "symbol"], ascending=[False, True])["symbol"][:10])
    got = backtest_jobs.symbol_leaderboard(spark, root).orderBy("rank").toPandas()
    assert list(got["symbol"]) == want and list(got["rank"]) == list(range(1, len(want) + 1))


def test_sketches_within_their_error(spark, model):
    root, t, _, _ = model
    vq = load_jobs.approx_volume_quantiles(spark, root).toPandas().set_index("symbol")
    for s, g in t.groupby("symbol"):
        v = np.sort(g["volume"].dropna().to_numpy())
        assert vq.at[s, "n"] == len(v)
        for q, c in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            got = vq.at[s, c]
            ranks = np.flatnonzero(v == got) + 1
            assert len(ranks) and np.min(np.abs(ranks - q * len(v))) <= 0.01 * len(v) + 1, (s, c)
    rq = load_jobs.approx_return_quantiles(spark, root).toPandas().set_index("symbol")
    for s, g in t.groupby("symbol"):
        c = g["close"].to_numpy(float)
        prev, cur = c[:-1], c[1:]
        ok = ~np.isnan(prev) & ~np.isnan(cur) & (prev > 0)
        r = np.sort(cur[ok] / prev[ok] - 1)
        assert rq.at[s, "n"] == len(r)
        for q, col in [(0.01, "q01"), (0.05, "q05")]:
            ranks = np.flatnonzero(np.isclose(r, rq.at[s, col], rtol=1e-12, atol=0)) + 1
            assert len(ranks) and np.min(np.abs(ranks - q * len(r))) <= 0.005 * len(r) + 1, (s, col)
    ad = load_jobs.approx_distinct_bars(spark, root).toPandas().set_index("symbol")
    raw = pd.read_parquet(f"{root}/bronze_candles.parquet")
    for s, g in raw.groupby("symbol"):
        exact = g["timestamp"].nunique()
        assert ad.at[s, "row_count"] == len(g)
        assert abs(ad.at[s, "approx_bars"] - exact) <= math.ceil(0.05 * exact)


def test_stream_summary_and_live_signals(spark, model):
    root, t, _, _ = model
    summary = stream_jobs.stream_load_summary(spark, root).toPandas().set_index("symbol")
    pages = load_jobs.payload_parse(spark, root)
    clean = load_jobs.candle_clean(spark, root).toPandas()
    meta = pd.read_parquet(f"{root}/landed_pages.parquet")
    hourly = meta[meta["interval"] == "1h"]
    clean = clean[clean["page_id"].isin(hourly["page_id"]) & clean["timestamp"].notna()]
    assert set(summary.index) == set(hourly["symbol"])
    for s in summary.index:
        c = clean[clean["symbol"] == s]
        assert summary.at[s, "pages"] == (hourly["symbol"] == s).sum()
        assert summary.at[s, "bars_landed"] == len(c) and summary.at[s, "distinct_bars"] == c["timestamp"].nunique()
    assert pages.count() >= len(clean)
    live = stream_jobs.live_signals(spark, root).toPandas()
    added = stream_jobs.stream_ingest(spark, root).toPandas()
    assert len(live) == len(added)
    full = t.copy()
    add = added.copy()
    from model import parse
    for col in ["open", "high", "low", "close", "volume"]:
        add[col] = add[col].map(parse)
    add["timestamp"] = pd.to_datetime(add["timestamp"], utc=True)
    full = pd.concat([full, add[full.columns]]).sort_values(["symbol", "timestamp"])
    want = {}
    for s, g in full.groupby("symbol"):
        b, _ = backtest(series(g.reset_index(drop=True)))
        for r in b.itertuples():
            want[(s, utc(r.timestamp))] = (r.regime, r.candidate, r.position)
    for r in live.itertuples():
        assert want[(r.symbol, utc(r.timestamp))] == (r.regime, r.candidate, r.position)
