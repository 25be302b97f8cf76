"""Worked examples of the indicator, strategy and ledger rules on tiny series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickwise.functions.numeric import parse_decimal
from tickwise.operators import indicators as ind
from tickwise.operators import metrics as m
from tickwise.operators.ledger import closed_trades, equity_curve, ledger_events, positions, trade_log
from tickwise.operators.recurrence import Ewma, smooth_series
from tickwise.operators.strategy import timing_filter

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def bars(spark, closes, symbol="QTESTUSDT", **cols):
    rows = []
    for i, c in enumerate(closes):
        extra = tuple(cols[k][i] for k in cols)
        rows.append((symbol, T0 + dt.timedelta(hours=i), None if c is None else float(c)) + extra)
    schema = "symbol string, timestamp timestamp, close double" + "".join(
        f", {k} {'double' if isinstance(next((x for x in v if x is not None), 0.0), float) else 'int'}"
        for k, v in cols.items()
    )
    return spark.createDataFrame(rows, schema)


def col(df, name):
    return [r[0] for r in df.orderBy("timestamp").select(name).collect()]


def approx(xs, ys, tol=1e-6):
    assert len(xs) == len(ys)
    for x, y in zip(xs, ys):
        if y is None:
            assert x is None, (xs, ys)
        else:
            assert x is not None and abs(x - y) <= tol, (xs, ys)


def test_parse_decimal(spark):
    texts = ["1.5", "x", "", " 2 ", "1e3", "NaN", "1d", "Infinity", "0x1F", "-", None, "+.5", "3."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [1.5, None, None, 2.0, 1000.0, None, None, None, None, None, None, 0.5, 3.0]


def test_sma_with_gap(spark):
    df = ind.sma(bars(spark, [1, 2, None, 4, 5, 6]), [2])
    approx(col(df, "sma2"), [None, 1.5, None, None, 4.5, 5.5])


def test_crosses_at_end_of_warmup(spark):
    df = ind.sma_crossovers(ind.sma_signals(bars(spark, list(range(1, 251)))))
    cfm, cms = col(df, "cross_fast_medium"), col(df, "cross_medium_slow")
    assert cfm[0] is None and cms[0] is None
    assert [i + 1 for i, v in enumerate(cfm) if v] == [50] and cfm[49] == 1
    assert [i + 1 for i, v in enumerate(cms) if v] == [200] and cms[199] == 1


def test_flat_series_never_signals(spark):
    df = ind.bollinger_signal(ind.bollinger_bands(ind.sma_signals(bars(spark, [0.1] * 250))))
    assert set(col(df, "signal_fast_medium")) == {0}
    assert set(col(df, "signal_medium_slow")) == {0}
    assert set(col(df, "signal_bb")) == {0}
    assert col(df, "bb_std")[19:] == [0.0] * 231


def test_rsi_alternating(spark):
    closes = [100.0]
    for i in range(14):
        closes.append(closes[-1] + (2 if i % 2 == 0 else -1))
    closes.append(closes[-1] + 3)
    r = col(ind.rsi(bars(spark, closes)), "rsi")
    assert r[:14] == [None] * 14
    approx(r[14:], [66.666667, 71.111111])


@pytest.mark.parametrize("closes,expected", [
    (list(range(1, 21)), 100.0), (list(range(20, 0, -1)), 0.0), ([5.0] * 20, None),
])
def test_rsi_limits(spark, closes, expected):
    r = col(ind.rsi(bars(spark, closes)), "rsi")
    assert r[14:] == [expected] * 6


def test_rsi_short_series_is_null(spark):
    assert col(ind.rsi(bars(spark, list(range(14)))), "rsi") == [None] * 14


def test_bands(spark):
    df = ind.bollinger_signal(ind.bollinger_bands(bars(spark, [100.0] * 19 + [120.0])))
    last = df.orderBy(F.col("timestamp").desc()).first()
    approx([last.bb_mid, last.bb_std, last.bb_upper, last.bb_lower], [101, 4.472136, 109.944272, 92.055728])
    assert last.signal_bb == -1


def test_ewma_holds_across_gaps(spark):
    df = smooth_series(bars(spark, [None, 1, None, None, 5, 2]), ewmas=[Ewma("close", "e", 4)])
    approx(col(df, "e"), [None, 1, 1, 1, 3.597403, 2.958442])


def test_bar_geometry(spark):
    df = spark.createDataFrame([(12.0, 8.0, 11.0), (5.0, 5.0, 5.0)], "high double, low double, close double")
    rows = ind.bar_geometry(df).collect()
    assert (rows[0].spread, rows[0].close_loc, rows[0].direction) == (4.0, 0.75, 0.5)
    assert (rows[1].spread, rows[1].close_loc, rows[1].direction) == (0.0, None, None)


def test_effort_result(spark):
    df = spark.createDataFrame([(3.0, 4.0)], "spread_z double, volume_z double")
    r = ind.effort_result(df).first()
    approx([r.intensity, r.health, r.churn], [5.0, 4.949747, 0.707107])


def test_timing_filter_band_only_allows(spark):
    df = spark.createDataFrame([(1, 70.0, 0), (2, 75.0, 1), (3, None, 0), (4, 69.0, -1)],
                               "i int, rsi double, signal_bb int")
    assert [r.timing_long for r in timing_filter(df).orderBy("i").collect()] == [False, True, False, True]


def ledger(spark, regimes, cands, closes):
    df = bars(spark, closes, regime=regimes, candidate=cands)
    return ledger_events(positions(df))


def test_exit_bar_cannot_open(spark):
    ev = ledger(spark, [1, -1, 1, -1], [1, -1, 1, -1], [10.0, 11.0, 12.0, 13.0])
    assert col(ev, "position") == [1, 0, 1, 0]


LEDGER = dict(
    regimes=[1, 1, 1, -1, -1, -1, 1, 1, 1],
    cands=[0, 1, 1, -1, -1, 0, 0, 1, 0],
    closes=[100, 100, 110, 120, 125, 100, 137.5, 50, 55],
)


def test_ledger_case(spark):
    ev = ledger(spark, LEDGER["regimes"], LEDGER["cands"], [float(c) for c in LEDGER["closes"]])
    assert col(ev, "position") == [0, 1, 1, 0, -1, -1, 0, 1, 1]
    log = trade_log(ev).orderBy("timestamp").collect()
    assert [r.action for r in log] == ["buy", "sell", "short", "cover", "buy"]
    approx([r.qty for r in log], [100, None, 80, None, 200])
    approx([r.pnl for r in log], [None, 2000, None, -1000, None])
    approx(col(equity_curve(ev), "value"), [10000, 10000, 11000, 12000, 12000, 14000, 11000, 11000, 12000])
    stats = m.overall_statistics(closed_trades(ev)).first()
    approx([stats.final_cash, stats.win_rate, stats.avg_win, stats.avg_loss, stats.risk_reward, stats.expectancy],
           [11000, 0.5, 2000, 1000, 2, 500])
    assert stats.total_trades == 2
    dd = m.max_drawdown(equity_curve(ev)).first().max_drawdown
    approx([dd], [3000 / 14000])


def test_zero_pnl_is_a_loss(spark):
    trades = spark.createDataFrame([("A", 100.0), ("A", 0.0)], "symbol string, pnl double")
    r = m.statistics(m.trade_aggregates(trades)).first()
    assert (r.win_rate, r.avg_win, r.avg_loss) == (0.5, 100.0, 0.0)
    assert math.isinf(r.risk_reward)


def test_no_trades_gives_capital_and_null_stats(spark):
    trades = spark.createDataFrame([], "symbol string, pnl double")
    r = m.overall_statistics(trades).first()
    assert (r.final_cash, r.total_trades, r.win_rate, r.expectancy) == (10000.0, 0, None, None)


def test_cheap_gate_equals_strict_rule(spark):
    from tickwise.functions.numeric import DECIMAL_TEXT

    texts = ["1.5", "x", "", " 2 ", "1e3", "NaN", "1d", "Infinity", "0x1F", "-", None, "+.5", "3.", "\t2\n",
             "1 2", "1e", "e5", ".", "+", "-.5e-3", "1..2", "1e+", "--1", "1e3.5", " ", "+-1", "1E5", "00012",
             "9.279460e+03", " 384.04300000 ", "n/a", "null", "1f", "-0.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    strict = F.when(F.col("t").rlike(DECIMAL_TEXT), F.regexp_extract("t", DECIMAL_TEXT, 1).try_cast("double"))
    rows = df.select(parse_decimal("t").alias("a"), strict.alias("b")).collect()
    assert all((r.a is None and r.b is None) or r.a == r.b for r in rows), rows


def test_drawdown_periods_and_exposure(spark):
    ev = equity_curve(ledger(spark, LEDGER["regimes"], LEDGER["cands"], [float(c) for c in LEDGER["closes"]]))
    periods = m.drawdown_periods(ev).collect()
    assert len(periods) == 1
    p = periods[0]
    assert (p.peak_value, p.trough_value, p.bars, p.recovery_timestamp) == (14000.0, 11000.0, 3, None)
    assert p.peak_timestamp == (T0 + dt.timedelta(hours=5)).replace(tzinfo=None)
    assert p.trough_timestamp == (T0 + dt.timedelta(hours=6)).replace(tzinfo=None)
    approx([p.depth], [3000 / 14000])
    e = m.exposure_stats(ev).first()
    # Holding bars: rows 2-3 (long), 5-6 (short), 8-9 (open long).
    assert (e.bars, e.bars_in_position, e.closed_trades) == (9, 6, 2)
    approx([e.exposure, e.avg_holding_bars], [6 / 9, 2.0])


def test_drawdown_recovery(spark):
    df = bars(spark, [0.0] * 6, value=[100.0, 90.0, 95.0, 100.0, 80.0, 120.0])
    rows = sorted(m.drawdown_periods(df).collect(), key=lambda r: r.peak_timestamp)
    assert [(r.trough_value, r.bars) for r in rows] == [(90.0, 2), (80.0, 1)]
    assert rows[0].recovery_timestamp == (T0 + dt.timedelta(hours=3)).replace(tzinfo=None)
    assert rows[1].recovery_timestamp == (T0 + dt.timedelta(hours=5)).replace(tzinfo=None)
