"""The Spark operators agree with the sequential model on the stored test tables."""

import math

import numpy as np
import pandas as pd
import pytest

from conftest import data_dir
from model import backtest, series, typed

from tickwise.operators.ledger import trade_log
from tickwise.plans.backtest import backtest_bars
from tickwise.sources.candles import typed_candles
from tickwise.sources.tables import read_table
from tickwise.operators import indicators as ind


def close_enough(a, b, tol=1e-7):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, float) or isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def compare(got: pd.DataFrame, want: pd.DataFrame, keys, cols):
    got, want = got.copy(), want.copy()
    for frame in (got, want):
        if "timestamp" in frame:
            frame["timestamp"] = pd.to_datetime(frame["timestamp"], utc=True)
    m = want.merge(got, on=keys, how="outer", suffixes=("_w", "_g"), indicator=True)
    assert (m["_merge"] == "both").all(), m[m["_merge"] != "both"].head()
    bad = []
    for c in cols:
        for w_, g_, k in zip(m[c + "_w"], m[c + "_g"], m[keys].itertuples(index=False)):
            w_ = None if w_ is pd.NA else w_
            g_ = None if g_ is pd.NA else g_
            w_ = float(w_) if isinstance(w_, (np.floating, np.integer)) else w_
            g_ = float(g_) if isinstance(g_, (np.floating, np.integer)) else g_
            if isinstance(w_, (int, float)) and isinstance(g_, (int, float)):
                w_, g_ = float(w_), float(g_)
            if not close_enough(w_, g_):
                bad.append((c, tuple(k), w_, g_))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    root = data_dir(request.param) if request.param != "odd" else data_dir("odd")
    bronze_pd = pd.read_parquet(f"{root}/bronze_candles.parquet")
    bronze_pd["timestamp"] = pd.to_datetime(bronze_pd["timestamp"], utc=True)
    t = typed(bronze_pd)
    per_symbol = {s: series(g.reset_index(drop=True)) for s, g in t.groupby("symbol")}
    return spark, root, t, per_symbol


def _spark_pd(df):
    p = df.toPandas()
    p["timestamp"] = pd.to_datetime(p["timestamp"], utc=True)
    return p


def test_typed_candles(tables):
    spark, root, t, _ = tables
    got = _spark_pd(typed_candles(read_table(spark, root, "bronze_candles")))
    compare(got, t, ["symbol", "timestamp"], ["open", "high", "low", "close", "volume"])


def test_indicators(tables):
    spark, root, _, per_symbol = tables
    want = pd.concat(per_symbol.values(), ignore_index=True)
    tc = typed_candles(read_table(spark, root, "bronze_candles"))
    got = ind.sma_crossovers(ind.sma_signals(tc))
    got = ind.bollinger_signal(ind.bollinger_bands(got))
    got = ind.rsi(got)
    got = ind.volume_spread(got)
    cols = ["sma20", "sma50", "sma200", "signal_fast_medium", "signal_medium_slow", "cross_fast_medium",
            "cross_medium_slow", "change", "gain", "loss", "avg_gain", "avg_loss", "rsi", "bb_mid", "bb_std",
            "bb_upper", "bb_lower", "signal_bb", "spread", "close_loc", "spread_z", "volume_z", "health",
            "health_smooth", "close_ewm", "trend_direction", "vsa_momentum"]
    compare(_spark_pd(got.select("symbol", "timestamp", *cols)), want, ["symbol", "timestamp"], cols)


def test_backtest(tables):
    spark, root, _, per_symbol = tables
    bars_w, events_w = [], []
    for s, df in per_symbol.items():
        b, e = backtest(df)
        bars_w.append(b)
        e["symbol"] = s
        events_w.append(e)
    want = pd.concat(bars_w, ignore_index=True)
    tc = typed_candles(read_table(spark, root, "bronze_candles"))
    bars = backtest_bars(tc).bars
    cols = ["regime", "candidate", "position", "entry_price", "qty", "value"]
    compare(_spark_pd(bars.select("symbol", "timestamp", *cols)), want, ["symbol", "timestamp"], cols)
    ev_w = pd.concat(events_w, ignore_index=True)
    ev_w["timestamp"] = pd.to_datetime(ev_w["timestamp"], utc=True)
    compare(_spark_pd(trade_log(bars)), ev_w, ["symbol", "timestamp"], ["action", "price", "qty", "pnl"])


def test_event_bars_keep_every_trade(tables):
    spark, root, _, per_symbol = tables
    events_w = []
    for s, df in per_symbol.items():
        _, e = backtest(df)
        e["symbol"] = s
        events_w.append(e)
    ev_w = pd.concat(events_w, ignore_index=True)
    tc = typed_candles(read_table(spark, root, "bronze_candles"))
    bars = backtest_bars(tc, events_only=True).bars
    compare(_spark_pd(trade_log(bars)), ev_w, ["symbol", "timestamp"], ["action", "price", "qty", "pnl"])
