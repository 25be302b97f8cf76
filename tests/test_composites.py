"""Portfolio, chained-account and per-run results equal brute-force versions built on the sequential model."""

import math

import pandas as pd
import pytest

from conftest import data_dir
from model import backtest, series, typed
from tickwise.plans import backtest_jobs


@pytest.fixture(scope="module")
def model_runs():
    root = data_dir("sf0.01")
    b = pd.read_parquet(f"{root}/bronze_candles.parquet")
    b["timestamp"] = pd.to_datetime(b["timestamp"], utc=True)
    t = typed(b)
    out = {}
    for s, g in t.groupby("symbol"):
        out[s] = series(g.reset_index(drop=True))
    return root, out


def utc(ts):
    t = pd.Timestamp(ts)
    return t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")


def _same(a, b, tol=1e-6):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not (isinstance(b, float) and math.isnan(b)) and abs(a - b) <= tol * max(1, abs(a))


def test_portfolio_equity_brute_force(spark, model_runs):
    root, per_symbol = model_runs
    curves = {s: backtest(df)[0][["timestamp", "value"]] for s, df in per_symbol.items()}
    for c in curves.values():
        c["timestamp"] = [utc(x) for x in c["timestamp"]]
    times = sorted({ts for c in curves.values() for ts in c["timestamp"]})
    want = {}
    for ts in times:
        total, started, missing = 0.0, 0, False
        for c in curves.values():
            before = c[c["timestamp"] <= ts]
            if before.empty:
                total += 10000.0
            else:
                started += 1
                v = before["value"].iloc[-1]
                missing |= math.isnan(v)
                total += 0.0 if math.isnan(v) else v
        want[utc(ts)] = (None if missing else total, started)
    got = backtest_jobs.portfolio_equity(spark, root).toPandas()
    got["timestamp"] = pd.to_datetime(got["timestamp"], utc=True)
    assert len(got) == len(want)
    for r in got.itertuples():
        v, n = want[r.timestamp]
        assert r.symbols_started == n
        assert _same(v, None if pd.isna(r.total_value) else r.total_value), (r, v)


def _trades(df, capital):
    _, ev = backtest(df, capital)
    return [p for a, p in zip(ev["action"], ev["pnl"]) if a in ("sell", "cover")]
