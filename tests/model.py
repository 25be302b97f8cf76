"""A plain sequential model of the indicator and backtest rules, for testing.

Written bar by bar from the rules, independent of the window formulation
used by the library, and run on small tables with pandas.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd

DECIMAL = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def parse(text):
    if text is None or (isinstance(text, float) and math.isnan(text)):
        return math.nan
    t = str(text).strip(" \t\n\r\f\v")
    return float(t) if DECIMAL.fullmatch(t) else math.nan


def typed(bronze: pd.DataFrame) -> pd.DataFrame:
    df = bronze.copy()
    for c in ["open", "high", "low", "close", "volume"]:
        df[c] = df[c].map(parse)
    rank_cols = ["volume", "close", "high", "low", "open"]
    keyed = df.copy()
    for c in rank_cols:
        keyed[c + "_k"] = keyed[c].fillna(-np.inf)
    keyed = keyed.sort_values(["symbol", "timestamp"] + [c + "_k" for c in rank_cols])
    best = keyed.groupby(["symbol", "timestamp"], as_index=False).tail(1)
    return best[["symbol", "timestamp", "open", "high", "low", "close", "volume"]].sort_values(
        ["symbol", "timestamp"]).reset_index(drop=True)


def _mean_window(x, i, n):
    if i + 1 < n:
        return math.nan
    w = x[i - n + 1 : i + 1]
    if any(math.isnan(v) for v in w):
        return math.nan
    if min(w) == max(w):
        return w[0]
    return sum(w) / n


def _std_window(x, i, n):
    if i + 1 < n:
        return math.nan
    w = x[i - n + 1 : i + 1]
    if any(math.isnan(v) for v in w):
        return math.nan
    if min(w) == max(w):
        return 0.0
    m = sum(w) / n
    return math.sqrt(sum((v - m) ** 2 for v in w) / (n - 1))


def _z(x, i, n):
    s = _std_window(x, i, n)
    if math.isnan(s) or s == 0:
        return math.nan
    w = x[i - n + 1 : i + 1]
    return (x[i] - sum(w) / n) / s


def _ewm(x, span):
    a = 2.0 / (span + 1.0)
    out, y, g = [], math.nan, 0
    for v in x:
        if math.isnan(y):
            if not math.isnan(v):
                y, g = v, 0
        else:
            g += 1
            if not math.isnan(v):
                d = (1 - a) ** g
                y = (d * y + a * v) / (d + a) if y != v else y
                g = 0
        out.append(y)
    return out


def series(df: pd.DataFrame, rolls=(20, 50, 200), bb_len=20, bb_k=2.0, vsa_len=20, n_rsi=14) -> pd.DataFrame:
    """All indicators and the backtest columns of one symbol's series (sorted by time)."""
    r = sorted(rolls)
    fast, medium, slow = r[0], r[-2], r[-1]
    close = df["close"].tolist()
    high, low, vol = df["high"].tolist(), df["low"].tolist(), df["volume"].tolist()
    n = len(close)
    out = pd.DataFrame({"symbol": df["symbol"].values, "timestamp": df["timestamp"].values, "close": close})
    sm = {L: [_mean_window(close, i, L) for i in range(n)] for L in set(r) | {bb_len}}
    for L in (20, 50, 200):
        if L in sm:
            out[f"sma{L}"] = sm[L]
    gt = lambda a, b: 1 if (not math.isnan(a) and not math.isnan(b) and a > b) else 0
    sfm = [gt(sm[fast][i], sm[medium][i]) for i in range(n)]
    sms = [gt(sm[medium][i], sm[slow][i]) for i in range(n)]
    out["signal_fast_medium"], out["signal_medium_slow"] = sfm, sms
    out["cross_fast_medium"] = [math.nan] + [sfm[i] - sfm[i - 1] for i in range(1, n)]
    out["cross_medium_slow"] = [math.nan] + [sms[i] - sms[i - 1] for i in range(1, n)]
    change = [math.nan] + [close[i] - close[i - 1] for i in range(1, n)]
    gain = [max(c, 0.0) if not math.isnan(c) else math.nan for c in change]
    loss = [-min(c, 0.0) if not math.isnan(c) else math.nan for c in change]
    out["change"], out["gain"], out["loss"] = change, gain, loss
    ag, al = [math.nan] * n, [math.nan] * n
    if n > n_rsi:
        seg_g = [v for v in gain[1 : n_rsi + 1] if not math.isnan(v)]
        seg_l = [v for v in loss[1 : n_rsi + 1] if not math.isnan(v)]
        ag[n_rsi] = sum(seg_g) / len(seg_g) if seg_g else math.nan
        al[n_rsi] = sum(seg_l) / len(seg_l) if seg_l else math.nan
        for i in range(n_rsi + 1, n):
            ag[i] = (ag[i - 1] * (n_rsi - 1) + gain[i]) / n_rsi
            al[i] = (al[i - 1] * (n_rsi - 1) + loss[i]) / n_rsi
    out["avg_gain"], out["avg_loss"] = ag, al
    rsi = []
    for g_, l_ in zip(ag, al):
        rsi.append(100 * g_ / (g_ + l_) if not (math.isnan(g_) or math.isnan(l_)) and (g_ + l_) != 0 else math.nan)
    out["rsi"] = rsi
    mid = sm[bb_len]
    sd = [_std_window(close, i, bb_len) for i in range(n)]
    out["bb_mid"], out["bb_std"] = mid, sd
    up = [m + bb_k * s for m, s in zip(mid, sd)]
    lo = [m - bb_k * s for m, s in zip(mid, sd)]
    out["bb_upper"], out["bb_lower"] = up, lo
    sbb = []
    for c, l_, u in zip(close, lo, up):
        sbb.append(1 if (c < l_) else (-1 if c > u else 0))
    out["signal_bb"] = sbb
    spread = [h - l_ for h, l_ in zip(high, low)]
    out["spread"] = spread
    out["close_loc"] = [(c - l_) / s if not math.isnan(s) and s != 0 else math.nan
                        for c, l_, s in zip(close, low, spread)]
    sz = [_z(spread, i, vsa_len) for i in range(n)]
    vz = [_z(vol, i, vsa_len) for i in range(n)]
    out["spread_z"], out["volume_z"] = sz, vz
    health = [(a + b) / math.sqrt(2) for a, b in zip(sz, vz)]
    out["health"] = health
    hs = _ewm(health, vsa_len)
    ce = _ewm(close, 2 * vsa_len)
    td = [math.nan] + [float(np.sign(ce[i] - ce[i - 1])) for i in range(1, n)]
    out["health_smooth"], out["close_ewm"], out["trend_direction"] = hs, ce, td
    mom = [a * b for a, b in zip(hs, td)]
    out["vsa_momentum"] = mom
    return out


def candidates(s: pd.DataFrame) -> list[int]:
    out = []
    for row in s.itertuples():
        regime = 1 if row.signal_medium_slow == 1 else -1
        tl, ts_ = row.cross_fast_medium == 1, row.cross_fast_medium == -1
        r = row.rsi
        ok_l = (not math.isnan(r) and r < 70) or row.signal_bb == 1
        ok_s = (not math.isnan(r) and r > 30) or row.signal_bb == -1
        m = row.vsa_momentum
        cl, cs = (not math.isnan(m) and m > 0), (not math.isnan(m) and m < 0)
        priced = not math.isnan(row.close) and row.close > 0
        if priced and regime == 1 and tl and ok_l and cl:
            out.append(1)
        elif priced and regime == -1 and ts_ and ok_s and cs:
            out.append(-1)
        else:
            out.append(0)
    return out


def backtest(s: pd.DataFrame, capital=10000.0):
    """Step-by-step ledger of one symbol: per-bar position, equity and trade events."""
    s = s.copy()
    s["regime"] = [1 if v == 1 else -1 for v in s["signal_medium_slow"]]
    s["candidate"] = candidates(s)
    pos, price, qty, cash_pnl, poisoned = 0, math.nan, math.nan, 0.0, False
    rows, events = [], []
    for row in s.itertuples():
        if pos == 0:
            if row.candidate != 0:
                pos, price, qty = row.candidate, row.close, capital / row.close
                events.append((row.timestamp, "buy" if pos == 1 else "short", row.close, qty, math.nan, None, 0))
        elif row.regime != pos:
            pnl = (row.close - price) * qty * pos
            events.append((row.timestamp, "sell" if pos == 1 else "cover", row.close, math.nan, pnl, None, pos))
            if math.isnan(pnl):
                poisoned = True
            else:
                cash_pnl += pnl
            pos, price, qty = 0, math.nan, math.nan
        unreal = (row.close - price) * qty * pos if pos != 0 else 0.0
        value = math.nan if poisoned else capital + cash_pnl + unreal
        rows.append((pos, price if pos else math.nan, qty if pos else math.nan, value))
    s["position"] = [r[0] for r in rows]
    s["entry_price"] = [r[1] for r in rows]
    s["qty"] = [r[2] for r in rows]
    s["value"] = [r[3] for r in rows]
    ev = pd.DataFrame(events, columns=["timestamp", "action", "price", "qty", "pnl", "_", "side"])
    return s, ev.drop(columns="_")
