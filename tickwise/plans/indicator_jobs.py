"""Indicator jobs: each reads the stored candles and returns one row per typed bar.

Indicators run over each symbol's whole series; time filters, if any, belong
after them, because filtering first would change warm-up and seeds.

The screens take ``symbols`` (all stored ones by default), the ``interval`` of their candles ('1h', '4h' or '1d') and the
lengths and widths of their indicators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import indicators as ind
from tickwise.operators.frame import DEFAULT_PARAMS, indicator_superset, strategy_frame
from tickwise.operators.strategy import conviction as conviction_layer
from tickwise.operators.strategy import entry_signals as entry_layers
from tickwise.operators.strategy import regime as regime_layer
from tickwise.operators.strategy import timing_filter as timing_layer
from tickwise.operators.strategy import trigger as trigger_layer
from tickwise.plans.common import bronze, typed
from tickwise.session import Workspace
from tickwise.sources.candles import typed_candles

KEY = ["symbol", "timestamp"]
DEFAULT_ROLLS = (20, 50, 200)
RECENT_VECTORS = 60


def _sma_signals_frame(t: DataFrame) -> DataFrame:
    return ind.sma_crossovers(ind.sma_signals(t, DEFAULT_ROLLS))


def sma(spark: SparkSession, root: str) -> DataFrame:
    """20, 50 and 200-bar moving averages of the close."""
    return ind.sma(typed(spark, root), DEFAULT_ROLLS).select(*KEY, "close", "sma20", "sma50", "sma200")


def sma_signals(spark: SparkSession, root: str) -> DataFrame:
    """Averages and the fast/medium and medium/slow trend flags."""
    return ind.sma_signals(typed(spark, root), DEFAULT_ROLLS).select(
        *KEY, "close", "sma20", "sma50", "sma200", "signal_fast_medium", "signal_medium_slow"
    )


def sma_crossovers(spark: SparkSession, root: str) -> DataFrame:
    """Flags and their one-bar changes (+1 upward, -1 downward)."""
    return _sma_signals_frame(typed(spark, root)).select(
        *KEY, "signal_fast_medium", "cross_fast_medium", "signal_medium_slow", "cross_medium_slow"
    )


def sma_screen(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, rolls: Sequence[int] = DEFAULT_ROLLS,
               interval: str = "1h") -> DataFrame:
    """Moving-average screen of every symbol, written as a table, with the averages of lengths ``rolls``."""
    bars = ind.sma_crossovers(ind.sma_signals(typed(spark, root, symbols, interval), rolls))
    out = bars.select(*KEY, "close", *[f"sma{n}" for n in sorted(set(rolls))], "signal_fast_medium", "cross_fast_medium",
                      "signal_medium_slow", "cross_medium_slow")
    return Workspace(spark).write(out, "sma_screen")


def gain_loss(spark: SparkSession, root: str) -> DataFrame:
    """One-bar change of the close, split into gain and loss."""
    return ind.gain_loss(typed(spark, root)).select(*KEY, "close", "change", "gain", "loss")


def _rsi_frame(spark, root) -> DataFrame:
    return ind.rsi(typed(spark, root).select(*KEY, "close"))


def wilder_smooth(spark: SparkSession, root: str) -> DataFrame:
    """Wilder's 14-bar smoothing of gains and losses."""
    return _rsi_frame(spark, root).select(*KEY, "gain", "loss", "avg_gain", "avg_loss")


def rsi(spark: SparkSession, root: str) -> DataFrame:
    """14-bar relative strength index."""
    return _rsi_frame(spark, root).select(*KEY, "close", "rsi")


def rsi_screen(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, length: int = 14, interval: str = "1h") -> DataFrame:
    """RSI screen of every symbol, written as a table."""
    bars = ind.rsi(typed(spark, root, symbols, interval).select(*KEY, "close"), length)
    out = bars.select(*KEY, "close", "change", "gain", "loss", "avg_gain", "avg_loss", "rsi")
    return Workspace(spark).write(out, "rsi_screen")


RSI_ZONE_HIGH = 70.0
RSI_ZONE_LOW = 30.0


def rsi_zones(spark: SparkSession, root: str) -> DataFrame:
    """RSI labelled overbought (>= 70), oversold (<= 30) or neutral; NULL stays NULL."""
    r = F.col("rsi")
    zone = (F.when(r >= RSI_ZONE_HIGH, F.lit("overbought")).when(r <= RSI_ZONE_LOW, F.lit("oversold"))
            .when(r.isNotNull(), F.lit("neutral")))
    return _rsi_frame(spark, root).select(*KEY, "rsi", zone.alias("zone"))


def _bands(spark, root) -> DataFrame:
    return ind.bollinger_signal(ind.bollinger_bands(typed(spark, root).select(*KEY, "close"), 20, 2.0))


def bollinger_bands(spark: SparkSession, root: str) -> DataFrame:
    """20-bar bands at two sample deviations."""
    return _bands(spark, root).select(*KEY, "close", "bb_mid", "bb_std", "bb_upper", "bb_lower")


def bollinger_signal(spark: SparkSession, root: str) -> DataFrame:
    """Rebound signal: +1 below the lower band, -1 above the upper."""
    return _bands(spark, root).select(*KEY, "close", "signal_bb")


def bollinger_screen(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, length: int = 20, width: float = 2.0,
                     interval: str = "1h") -> DataFrame:
    """Bollinger screen of every symbol, written as a table; the bands are ``width`` deviations wide on each side."""
    bars = ind.bollinger_signal(ind.bollinger_bands(typed(spark, root, symbols, interval).select(*KEY, "close"), length, width))
    out = bars.select(*KEY, "close", "bb_mid", "bb_std", "bb_upper", "bb_lower", "signal_bb")
    return Workspace(spark).write(out, "bollinger_screen")


def _scores(spark, root) -> DataFrame:
    return ind.rolling_zscores(ind.bar_geometry(typed(spark, root)), 20)


def bar_geometry(spark: SparkSession, root: str) -> DataFrame:
    """Bar range, close location in the range, and that location on a -1..+1 scale."""
    return ind.bar_geometry(typed_candles(bronze(spark, root))).select(*KEY, "spread", "close_loc", "direction")


def rolling_zscore(spark: SparkSession, root: str) -> DataFrame:
    """Range and volume scored against the last 20 bars."""
    return _scores(spark, root).select(*KEY, "spread", "volume", "spread_z", "volume_z")


def effort_result(spark: SparkSession, root: str) -> DataFrame:
    """Intensity, health and churn of the range and volume scores."""
    return ind.effort_result(_scores(spark, root)).select(
        *KEY, "spread_z", "volume_z", "intensity", "health", "churn"
    )


def _vsa(spark, root) -> DataFrame:
    return ind.volume_spread(typed(spark, root), 20)


def ewma(spark: SparkSession, root: str) -> DataFrame:
    """Exponential averages of health (span 20) and close (span 40)."""
    return _vsa(spark, root).select(*KEY, "health", "health_smooth", "close", "close_ewm")


def trend_direction(spark: SparkSession, root: str) -> DataFrame:
    """Sign of the one-bar change of the 40-span close average."""
    return _vsa(spark, root).select(*KEY, "close_ewm", "trend_direction")


def vsa_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed health signed by the trend direction."""
    return _vsa(spark, root).select(*KEY, "health_smooth", "trend_direction", "vsa_momentum")


VSA_SCREEN_COLUMNS = ["open", "high", "low", "close", "volume", "spread", "close_loc", "direction", "spread_z",
                      "volume_z", "intensity", "health", "churn", "health_smooth", "trend_direction",
                      "vsa_momentum"]


def vsa_screen(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, length: int = 20, interval: str = "1h") -> DataFrame:
    """Volume spread screen of every symbol with all candle columns, written as a table."""
    out = ind.volume_spread(typed(spark, root, symbols, interval), length).select(*KEY, *VSA_SCREEN_COLUMNS)
    return Workspace(spark).write(out, "vsa_screen")


def cross_events(spark: SparkSession, root: str) -> DataFrame:
    """Golden (+1) and death (-1) crosses of the 50 and 200-bar averages, priced at the 50-bar average."""
    c = F.col("cross_medium_slow")
    kind = F.when(c == 1, F.lit("golden")).otherwise(F.lit("death"))
    return _sma_signals_frame(typed(spark, root)).where((c == 1) | (c == -1)).select(
        *KEY, kind.alias("kind"), F.col("sma50").alias("price")
    )


def _vectors(spark, root) -> DataFrame:
    return _scores(spark, root).where(
        F.col("spread_z").isNotNull() & F.col("volume_z").isNotNull() & F.col("close_loc").isNotNull()
    ).select(*KEY, "spread_z", "volume_z", "close_loc")


def vsa_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Bars whose range score, volume score and close location are all defined."""
    return _vectors(spark, root)


def _recent(spark, root) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy(F.col("timestamp").desc())
    rn = F.row_number().over(w)
    v = _vectors(spark, root).withColumn("rn", rn)
    return v.where(F.col("rn") <= RECENT_VECTORS)


def recent_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's 60 latest complete vectors, rn 1 being the latest."""
    return _recent(spark, root).select("symbol", "rn", "timestamp", "spread_z", "volume_z", "close_loc")


def vsa_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Least and greatest range and volume scores over each symbol's recent vectors."""
    return _recent(spark, root).groupBy("symbol").agg(
        F.min("spread_z").alias("spread_z_min"),
        F.max("spread_z").alias("spread_z_max"),
        F.min("volume_z").alias("volume_z_min"),
        F.max("volume_z").alias("volume_z_max"),
    )


def _frame(spark, root) -> DataFrame:
    t = typed(spark, root)
    return strategy_frame(indicator_superset(t, (DEFAULT_PARAMS,)), (DEFAULT_PARAMS,)).withColumnsRenamed(
        {"sma_fast": "sma20", "sma_medium": "sma50", "sma_slow": "sma200"}
    )


INDICATOR_FRAME_COLUMNS = ["close", "sma20", "sma50", "sma200", "signal_fast_medium", "cross_fast_medium",
                           "signal_medium_slow", "cross_medium_slow", "rsi", "signal_bb", "vsa_momentum",
                           "is_warm"]


def indicator_frame(spark: SparkSession, root: str) -> DataFrame:
    """Every indicator the strategy reads, on one row per bar, without joins."""
    return _frame(spark, root).select(*KEY, *INDICATOR_FRAME_COLUMNS)


def regime(spark: SparkSession, root: str) -> DataFrame:
    """Trend regime: +1 when the 50-bar average is above the 200-bar one, else -1."""
    return regime_layer(ind.sma_signals(typed(spark, root), DEFAULT_ROLLS)).select(
        *KEY, "signal_medium_slow", "regime"
    )


def trigger(spark: SparkSession, root: str) -> DataFrame:
    """Long and short triggers from the 20/50-bar cross."""
    return trigger_layer(_sma_signals_frame(typed(spark, root))).select(
        *KEY, "cross_fast_medium", "trigger_long", "trigger_short"
    )


def timing_filter(spark: SparkSession, root: str) -> DataFrame:
    """Whether RSI and the band signal allow a long or a short entry."""
    return timing_layer(_frame(spark, root)).select(*KEY, "rsi", "signal_bb", "timing_long", "timing_short")


def conviction(spark: SparkSession, root: str) -> DataFrame:
    """Whether volume spread momentum agrees with a long or a short."""
    return conviction_layer(_vsa(spark, root)).select(
        *KEY, "vsa_momentum", "conviction_long", "conviction_short"
    )


def entry_signals(spark: SparkSession, root: str) -> DataFrame:
    """Entry candidates: +1 or -1 where all four layers agree with the regime, else 0."""
    return entry_layers(_frame(spark, root)).select(*KEY, "close", "regime", "candidate")


# Reference SQL (DuckDB) for the window-only indicator jobs above, used to
# test them.  A rolling mean needs all L closes and returns the value itself
# on a flat frame.

def _rolling_mean_sql(x: str, n: int) -> str:
    w = f"(PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return (f"CASE WHEN count({x}) OVER {w} = {n} THEN CASE WHEN min({x}) OVER {w} = max({x}) OVER {w} "
            f"THEN min({x}) OVER {w} ELSE avg({x}) OVER {w} END END")


def _typed_sql() -> str:
    from tickwise.plans.load_jobs import TYPED_CANDLES_SQL

    return TYPED_CANDLES_SQL


SMA_SQL = f"""
SELECT symbol, timestamp, close, {_rolling_mean_sql('close', 20)} AS sma20, {_rolling_mean_sql('close', 50)} AS sma50,
       {_rolling_mean_sql('close', 200)} AS sma200
FROM ({_typed_sql()})
"""

SMA_CROSSOVERS_SQL = f"""
SELECT symbol, timestamp, signal_fast_medium,
       signal_fast_medium - lag(signal_fast_medium) OVER (PARTITION BY symbol ORDER BY timestamp) AS cross_fast_medium,
       signal_medium_slow,
       signal_medium_slow - lag(signal_medium_slow) OVER (PARTITION BY symbol ORDER BY timestamp) AS cross_medium_slow
FROM (SELECT *, CASE WHEN sma20 > sma50 THEN 1 ELSE 0 END AS signal_fast_medium,
             CASE WHEN sma50 > sma200 THEN 1 ELSE 0 END AS signal_medium_slow FROM ({SMA_SQL}))
"""

GAIN_LOSS_SQL = f"""
SELECT symbol, timestamp, close, change,
       CASE WHEN change IS NOT NULL THEN CASE WHEN change > 0 THEN change ELSE 0.0 END END AS gain,
       CASE WHEN change IS NOT NULL THEN CASE WHEN change < 0 THEN -change ELSE 0.0 END END AS loss
FROM (SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY timestamp) AS change FROM ({_typed_sql()}))
"""

BAR_GEOMETRY_SQL = f"""
SELECT symbol, timestamp, spread, close_loc, 2 * close_loc - 1 AS direction
FROM (SELECT *, high - low AS spread, (close - low) / nullif(high - low, 0) AS close_loc FROM ({_typed_sql()}))
"""

BOLLINGER_BANDS_SQL = f"""
SELECT symbol, timestamp, close, bb_mid, bb_std, bb_mid + 2 * bb_std AS bb_upper, bb_mid - 2 * bb_std AS bb_lower
FROM (SELECT symbol, timestamp, close, {_rolling_mean_sql('close', 20)} AS bb_mid,
        CASE WHEN count(close) OVER w = 20 THEN CASE WHEN min(close) OVER w = max(close) OVER w THEN 0.0
             ELSE stddev_samp(close) OVER w END END AS bb_std
      FROM ({_typed_sql()})
      WINDOW w AS (PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
"""

CROSS_EVENTS_SQL = f"""
SELECT s.symbol, s.timestamp, CASE WHEN c.cross_medium_slow = 1 THEN 'golden' ELSE 'death' END AS kind, s.sma50 AS price
FROM ({SMA_SQL}) s JOIN ({SMA_CROSSOVERS_SQL}) c USING (symbol, timestamp)
WHERE c.cross_medium_slow IN (1, -1)
"""


def _zscore_sql(x: str, n: int) -> str:
    w = f"(PARTITION BY symbol ORDER BY timestamp ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return (f"CASE WHEN count({x}) OVER {w} = {n} AND min({x}) OVER {w} <> max({x}) OVER {w} "
            f"AND stddev_samp({x}) OVER {w} <> 0 "
            f"THEN ({x} - avg({x}) OVER {w}) / stddev_samp({x}) OVER {w} END")


SMA_SIGNALS_SQL = f"""
SELECT symbol, timestamp, close, sma20, sma50, sma200,
       CASE WHEN sma20 > sma50 THEN 1 ELSE 0 END AS signal_fast_medium,
       CASE WHEN sma50 > sma200 THEN 1 ELSE 0 END AS signal_medium_slow
FROM ({SMA_SQL})
"""

REGIME_SQL = f"""
SELECT symbol, timestamp, signal_medium_slow, CASE WHEN signal_medium_slow = 1 THEN 1 ELSE -1 END AS regime
FROM ({SMA_SIGNALS_SQL})
"""

TRIGGER_SQL = f"""
SELECT symbol, timestamp, cross_fast_medium, coalesce(cross_fast_medium = 1, false) AS trigger_long,
       coalesce(cross_fast_medium = -1, false) AS trigger_short
FROM ({SMA_CROSSOVERS_SQL})
"""

BOLLINGER_SIGNAL_SQL = f"""
SELECT symbol, timestamp, close,
       CASE WHEN close < bb_lower THEN 1 WHEN close > bb_upper THEN -1 ELSE 0 END AS signal_bb
FROM ({BOLLINGER_BANDS_SQL})
"""

_SCORES_SQL = f"""
SELECT *, {_zscore_sql('spread', 20)} AS spread_z, {_zscore_sql('volume', 20)} AS volume_z
FROM (SELECT *, high - low AS spread, (close - low) / nullif(high - low, 0) AS close_loc FROM ({_typed_sql()}))
"""

ROLLING_ZSCORE_SQL = f"SELECT symbol, timestamp, spread, volume, spread_z, volume_z FROM ({_SCORES_SQL})"

EFFORT_RESULT_SQL = f"""
SELECT symbol, timestamp, spread_z, volume_z, sqrt(spread_z * spread_z + volume_z * volume_z) AS intensity,
       (spread_z + volume_z) / sqrt(2) AS health, (volume_z - spread_z) / sqrt(2) AS churn
FROM ({_SCORES_SQL})
"""

VSA_VECTORS_SQL = f"""
SELECT symbol, timestamp, spread_z, volume_z, close_loc FROM ({_SCORES_SQL})
WHERE spread_z IS NOT NULL AND volume_z IS NOT NULL AND close_loc IS NOT NULL
"""

RECENT_VECTORS_SQL = f"""
SELECT symbol, rn, timestamp, spread_z, volume_z, close_loc FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC) AS INTEGER) AS rn
  FROM ({VSA_VECTORS_SQL})
) WHERE rn <= {RECENT_VECTORS}
"""

VSA_BOUNDS_SQL = f"""
SELECT symbol, min(spread_z) AS spread_z_min, max(spread_z) AS spread_z_max,
       min(volume_z) AS volume_z_min, max(volume_z) AS volume_z_max
FROM ({RECENT_VECTORS_SQL}) GROUP BY symbol
"""
