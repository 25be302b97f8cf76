"""Window indicators over per-symbol series: averages, RSI inputs, bands, volume spread.

Each function takes a frame of bars and returns it with columns added.  All
windows share one partitioning (the series keys) and one order (time), so a
chain of them costs one exchange and one sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numeric import safe_div
from tickwise.functions.series import (
    drop_frame_counts,
    flag,
    rolling_mean,
    rolling_std,
    rolling_zscore,
    series_window,
    with_frame_counts,
)
from tickwise.operators.recurrence import Ewma, Wilder, smooth_series
from tickwise.schema import SYMBOL

SQRT2 = math.sqrt(2.0)


def ordered_lengths(rolls: Sequence[int]) -> tuple[int, int, int]:
    """(fast, medium, slow) from moving-average lengths in any order.

    Sorted ascending: fast is the smallest, medium the second largest, slow
    the largest; repeats are kept, so two lengths give fast == medium.
    """
    r = sorted(int(x) for x in rolls)
    if len(r) < 2:
        raise ValueError(f"need at least two moving-average lengths, got {list(rolls)}")
    return r[0], r[-2], r[-1]


def sma(df: DataFrame, lengths: Sequence[int] = (20, 50, 200), keys: Sequence[str] = (SYMBOL,),
        source: str = "close") -> DataFrame:
    """Adds ``sma{L}``: mean of the last L values of ``source``.

    NULL until row L and whenever one of those L values is NULL.
    """
    w = series_window(keys)
    base = with_frame_counts(df, [source], keys)
    out = base.withColumns({f"sma{n}": rolling_mean(source, w, n) for n in dict.fromkeys(lengths)})
    return drop_frame_counts(out)


def sma_signals(df: DataFrame, rolls: Sequence[int] = (20, 50, 200),
                keys: Sequence[str] = (SYMBOL,)) -> DataFrame:
    """Adds the averages and the two trend flags.

    ``signal_fast_medium`` is 1 when the fast average is strictly above the
    medium one, ``signal_medium_slow`` when medium is above slow; a missing
    average makes the flag 0.
    """
    fast, medium, slow = ordered_lengths(rolls)
    out = sma(df, sorted(set(int(r) for r in rolls)), keys)
    return out.withColumns(
        {
            "signal_fast_medium": flag(F.col(f"sma{fast}") > F.col(f"sma{medium}")),
            "signal_medium_slow": flag(F.col(f"sma{medium}") > F.col(f"sma{slow}")),
        }
    )


def sma_crossovers(df: DataFrame, keys: Sequence[str] = (SYMBOL,)) -> DataFrame:
    """Adds ``cross_fast_medium`` and ``cross_medium_slow``: each flag minus its previous value.

    NULL on a series' first row, else -1, 0 or 1.
    """
    w = series_window(keys)
    return df.withColumns(
        {
            "cross_fast_medium": F.col("signal_fast_medium") - F.lag("signal_fast_medium").over(w),
            "cross_medium_slow": F.col("signal_medium_slow") - F.lag("signal_medium_slow").over(w),
        }
    )


def gain_loss(df: DataFrame, keys: Sequence[str] = (SYMBOL,), source: str = "close") -> DataFrame:
    """Adds ``change`` (close minus the previous row's close), ``gain`` and ``loss``.

    gain is the positive part of change and loss the negative part negated;
    all three are NULL when change is.
    """
    w = series_window(keys)
    change = F.col(source) - F.lag(source).over(w)
    return df.withColumn("change", change).withColumns(
        {
            "gain": F.when(F.col("change").isNotNull(), F.greatest(F.col("change"), F.lit(0.0))),
            "loss": F.when(F.col("change").isNotNull(), -F.least(F.col("change"), F.lit(0.0))),
        }
    )


def rsi_from_averages(avg_gain: str = "avg_gain", avg_loss: str = "avg_loss"):
    """100 * avg_gain / (avg_gain + avg_loss): 100 with no losses, NULL with neither."""
    g, lo = F.col(avg_gain), F.col(avg_loss)
    return safe_div(100.0 * g, g + lo)


def bollinger_bands(df: DataFrame, n: int = 20, k: float = 2.0, keys: Sequence[str] = (SYMBOL,),
                    source: str = "close") -> DataFrame:
    """Adds ``bb_mid``, ``bb_std`` (sample, divisor n - 1), ``bb_upper`` and ``bb_lower``."""
    w = series_window(keys)
    base = with_frame_counts(df, [source], keys)
    return drop_frame_counts(base.withColumns(
        {"bb_mid": rolling_mean(source, w, n), "bb_std": rolling_std(source, w, n)}
    )).withColumns(
        {
            "bb_upper": F.col("bb_mid") + F.lit(float(k)) * F.col("bb_std"),
            "bb_lower": F.col("bb_mid") - F.lit(float(k)) * F.col("bb_std"),
        }
    )


def band_signal(close, lower, upper):
    """+1 strictly below the lower band, -1 strictly above the upper, else 0 (never NULL)."""
    return F.when(close < lower, F.lit(1)).when(close > upper, F.lit(-1)).otherwise(F.lit(0))


def bollinger_signal(df: DataFrame) -> DataFrame:
    """Adds ``signal_bb`` from ``close``, ``bb_lower`` and ``bb_upper``."""
    return df.withColumn("signal_bb", band_signal(F.col("close"), F.col("bb_lower"), F.col("bb_upper")))


def bar_geometry(df: DataFrame) -> DataFrame:
    """Adds ``spread`` (high - low), ``close_loc`` ((close - low) / spread) and ``direction``.

    close_loc is NULL on a zero spread; spread may be negative on a malformed bar.
    """
    spread = F.col("high") - F.col("low")
    return df.withColumn("spread", spread).withColumn(
        "close_loc", safe_div(F.col("close") - F.col("low"), F.col("spread"))
    ).withColumn("direction", 2.0 * F.col("close_loc") - 1.0)


def rolling_zscores(df: DataFrame, n: int = 20, keys: Sequence[str] = (SYMBOL,),
                    suffix: str = "") -> DataFrame:
    """Adds ``spread_z`` and ``volume_z`` over the last ``n`` rows, current row included.

    Needs ``spread`` (see ``bar_geometry``).
    """
    w = series_window(keys)
    base = with_frame_counts(df, ["spread", "volume"], keys, summed=())
    return drop_frame_counts(base.withColumns(
        {
            f"spread_z{suffix}": rolling_zscore("spread", w, n),
            f"volume_z{suffix}": rolling_zscore("volume", w, n),
        }
    ))


def effort_result(df: DataFrame, suffix: str = "", with_all: bool = True) -> DataFrame:
    """Adds ``health`` and, with ``with_all``, ``intensity`` and ``churn``.

    intensity is the length of (spread_z, volume_z); health and churn are that
    vector rotated by 45 degrees, so health^2 + churn^2 = intensity^2.
    """
    s, v = F.col(f"spread_z{suffix}"), F.col(f"volume_z{suffix}")
    cols = {f"health{suffix}": (s + v) / SQRT2}
    if with_all:
        cols = {
            f"intensity{suffix}": F.sqrt(s * s + v * v),
            f"health{suffix}": (s + v) / SQRT2,
            f"churn{suffix}": (v - s) / SQRT2,
        }
    return df.withColumns(cols)


def vsa_momentum(health_smooth, trend_direction):
    """Smoothed health signed by the trend: NULL when either is NULL."""
    return health_smooth * trend_direction


def volume_spread(df: DataFrame, n: int = 20, keys: Sequence[str] = (SYMBOL,)) -> DataFrame:
    """The whole volume spread analysis on bars with all candle columns.

    Adds bar geometry, range and volume scores, intensity, health, churn,
    ``health_smooth`` (span n), ``close_ewm`` (span 2n), ``trend_direction``
    and ``vsa_momentum``.
    """
    scored = effort_result(rolling_zscores(bar_geometry(df), n, keys))
    smoothed = smooth_series(
        scored,
        ewmas=[
            Ewma("health", "health_smooth", n),
            Ewma("close", "close_ewm", 2 * n, sign_target="trend_direction"),
        ],
        keys=keys,
    )
    return smoothed.withColumn(
        "vsa_momentum", vsa_momentum(F.col("health_smooth"), F.col("trend_direction"))
    )


def rsi(df: DataFrame, n: int = 14, keys: Sequence[str] = (SYMBOL,)) -> DataFrame:
    """Adds change, gain, loss, Wilder ``avg_gain`` / ``avg_loss`` (length n) and ``rsi``."""
    gl = gain_loss(df, keys)
    sm = smooth_series(gl, wilders=[Wilder("gain", "avg_gain", n), Wilder("loss", "avg_loss", n)],
                       keys=keys)
    return sm.withColumn("rsi", rsi_from_averages())


def row_number(df: DataFrame, keys: Sequence[str] = (SYMBOL,), name: str = "rn") -> DataFrame:
    """Adds the 1-based row number of each bar within its series."""
    return df.withColumn(name, F.row_number().over(series_window(keys)))
