"""Jobs that combine others hold what those give, and the columns that nothing else checks are right."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tickwise.plans import backtest_jobs, indicator_jobs, load_jobs
from tickwise.schema import BRONZE_CANDLES, LANDED_PAGES, STRATEGY_PARAMS
from tickwise.sources.tables import read_table

KEY = ["symbol", "timestamp"]
ROOT = "sf0.001"


def by_key(df, columns=None):
    columns = columns or [c for c in df.columns if c not in KEY]
    rows = {(r["symbol"], r["timestamp"]): tuple(r[c] for c in columns) for r in df.collect()}
    return rows


@pytest.mark.parametrize("screen,parts", [
    ("sma_screen", ["sma_signals", "sma_crossovers"]), ("rsi_screen", ["gain_loss", "wilder_smooth", "rsi"]),
    ("bollinger_screen", ["bollinger_bands", "bollinger_signal"]),
    ("vsa_screen", ["typed_candles", "bar_geometry", "rolling_zscore", "effort_result", "vsa_momentum"]),
    ("indicator_frame", ["sma_signals", "sma_crossovers", "rsi", "bollinger_signal", "vsa_momentum"])])
def test_screens_hold_what_their_parts_give(spark, screen, parts):
    whole = getattr(indicator_jobs, screen)(spark, data_dir(ROOT)).cache()
    seen = set(KEY)
    for name in parts:
        part = getattr(load_jobs if name == "typed_candles" else indicator_jobs, name)(spark, data_dir(ROOT))
        columns = [c for c in part.columns if c in whole.columns and c not in KEY]
        got, want = by_key(whole, columns), by_key(part, columns)
        assert got.keys() == want.keys()
        for key, values in want.items():
            assert all(a == b or a == pytest.approx(b, rel=1e-9, abs=1e-12) for a, b in zip(got[key], values, strict=True)), (name, key)
        seen.update(columns)
    if screen == "indicator_frame":
        first = whole.where("is_warm").groupBy("symbol").agg(F.min("timestamp").alias("t")).collect()
        for r in first:
            assert whole.where((F.col("symbol") == r["symbol"]) & (F.col("timestamp") < r["t"])).count() == 199
        seen.add("is_warm")
    assert seen == set(whole.columns)


def test_rsi_zones(spark):
    zones = by_key(indicator_jobs.rsi_zones(spark, data_dir(ROOT)))
    for rsi, zone in zones.values():
        assert zone == (None if rsi is None else "overbought" if rsi >= 70 else "oversold" if rsi <= 30 else "neutral")
    assert {z for _, z in zones.values()} == {None, "overbought", "oversold", "neutral"}


def test_closed_trades_pair_the_log(spark):
    log = backtest_jobs.trade_log(spark, data_dir("sf0.01")).orderBy(*KEY).collect()
    want, opened = {}, {}
    for r in log:
        if r["action"] in ("buy", "short"):
            opened[r["symbol"]] = r
        else:
            first = opened.pop(r["symbol"])
            side = 1 if r["action"] == "sell" else -1
            assert first["action"] == ("buy" if side == 1 else "short")
            pnl = None if r["price"] is None else (r["price"] - first["price"]) * first["qty"] * side
            want[r["symbol"], r["timestamp"]] = (first["timestamp"], side, pnl)
    found = by_key(backtest_jobs.closed_trades(spark, data_dir("sf0.01")), ["entry_timestamp", "side", "pnl", "return"])
    assert want and found.keys() == want.keys()
    for key, (entry, side, pnl) in want.items():
        assert found[key][:2] == (entry, side)
        assert found[key][2:] == ((None, None) if pnl is None else pytest.approx((pnl, pnl / 10000)))


def test_appending_keeps_every_row(spark):
    stored = read_table(spark, data_dir("odd"), "bronze_candles")
    hourly = read_table(spark, data_dir("odd"), "landed_pages").where("interval = '1h'").select("page_id").distinct()
    cleaned = load_jobs.candle_clean(spark, data_dir("odd")).join(hourly, "page_id", "left_semi").select(*stored.columns)
    want = Counter(map(tuple, stored.collect())) + Counter(map(tuple, cleaned.collect()))
    assert Counter(map(tuple, load_jobs.candle_append(spark, data_dir("odd")).collect())) == want


@pytest.fixture()
def empty_tables(spark, tmp_path):
    for name, schema in (("bronze_candles", BRONZE_CANDLES), ("landed_pages", LANDED_PAGES), ("strategy_params", STRATEGY_PARAMS)):
        rows = [(1, [20], 20, 2.0, 20)] if name == "strategy_params" else []
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)
