"""Each job with reference SQL returns what DuckDB computes from the same tables."""

import math
import os

import duckdb
import pandas as pd
import pytest

from conftest import data_dir
from tickwise.plans import indicator_jobs, load_jobs

CASES = {
    "coerce_types": (load_jobs.coerce_types, load_jobs.COERCE_TYPES_SQL),
    "typed_candles": (load_jobs.typed_candles, load_jobs.TYPED_CANDLES_SQL),
    "load_summary": (load_jobs.load_summary, load_jobs.LOAD_SUMMARY_SQL),
    "high_water_mark": (load_jobs.high_water_mark, load_jobs.HIGH_WATER_MARK_SQL),
    "backfill_status": (load_jobs.backfill_status, load_jobs.BACKFILL_STATUS_SQL),
    "candle_scan": (load_jobs.candle_scan, load_jobs.CANDLE_SCAN_SQL),
    "bar_gaps": (load_jobs.bar_gaps, load_jobs.BAR_GAPS_SQL),
    "candle_range_page": (load_jobs.candle_range_page, load_jobs.CANDLE_RANGE_PAGE_SQL),
    "sma": (indicator_jobs.sma, indicator_jobs.SMA_SQL),
    "sma_crossovers": (indicator_jobs.sma_crossovers, indicator_jobs.SMA_CROSSOVERS_SQL),
    "gain_loss": (indicator_jobs.gain_loss, indicator_jobs.GAIN_LOSS_SQL),
    "bar_geometry": (indicator_jobs.bar_geometry, indicator_jobs.BAR_GEOMETRY_SQL),
    "bollinger_bands": (indicator_jobs.bollinger_bands, indicator_jobs.BOLLINGER_BANDS_SQL),
    "cross_events": (indicator_jobs.cross_events, indicator_jobs.CROSS_EVENTS_SQL),
    "sma_signals": (indicator_jobs.sma_signals, indicator_jobs.SMA_SIGNALS_SQL),
    "regime": (indicator_jobs.regime, indicator_jobs.REGIME_SQL),
    "trigger": (indicator_jobs.trigger, indicator_jobs.TRIGGER_SQL),
    "bollinger_signal": (indicator_jobs.bollinger_signal, indicator_jobs.BOLLINGER_SIGNAL_SQL),
    "rolling_zscore": (indicator_jobs.rolling_zscore, indicator_jobs.ROLLING_ZSCORE_SQL),
    "effort_result": (indicator_jobs.effort_result, indicator_jobs.EFFORT_RESULT_SQL),
    "vsa_vectors": (indicator_jobs.vsa_vectors, indicator_jobs.VSA_VECTORS_SQL),
    "recent_vectors": (indicator_jobs.recent_vectors, indicator_jobs.RECENT_VECTORS_SQL),
    "vsa_bounds": (indicator_jobs.vsa_bounds, indicator_jobs.VSA_BOUNDS_SQL),
    "candle_validation": (load_jobs.candle_validation, load_jobs.CANDLE_VALIDATION_SQL),
}
TABLES = ["bronze_candles", "landed_pages", "load_requests", "strategy_params", "backtest_runs"]


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con.execute(sql).df()


def normal(df):
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = (pd.to_datetime(df[c], utc=True) - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(microseconds=1)
    df = df.astype(object).where(pd.notna(df), None)
    return df.sort_values(list(df.columns), key=lambda s: s.map(lambda v: (v is None, str(v) if isinstance(v, str) else v if v is not None else 0))).reset_index(drop=True)


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, sf):
    root = data_dir(sf)
    job, sql = CASES[name]
    got = job(spark, root).toPandas()
    want = duck(root, sql)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    g, w = normal(got), normal(want)
    bad = [(i, c, g.at[i, c], w.at[i, c]) for i in range(len(g)) for c in g.columns if not same(g.at[i, c], w.at[i, c])]
    assert not bad, bad[:5]
