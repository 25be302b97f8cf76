"""Trends of longer intervals beside the trades of hourly bars, using only candles that were finished at entry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.series import cumulative, series_window
from tickwise.operators.indicators import sma
from tickwise.schema import SYMBOL, TIMESTAMP
from tickwise.sources.candles import INTERVAL_SECONDS

WITH, AGAINST, UNKNOWN = "with", "against", "unknown"
ALIGNMENTS = (WITH, AGAINST, UNKNOWN)


def _later(column: str, seconds: F.Column) -> F.Column:
    return F.timestamp_micros(F.unix_micros(column) + seconds.cast("bigint") * 1_000_000)


def trends(candles: DataFrame, medium: int = 50, slow: int = 200) -> DataFrame:
    """The ``trend`` of every candle of ``resample_candles`` and the time ``known_at`` at which its period has ended.

    1 when the mean of the last ``medium`` closes is above that of the last ``slow``, else -1; NULL until all of them exist.
    """
    keys = [SYMBOL, "interval"]
    averages = sma(candles.select(*keys, TIMESTAMP, "close"), [medium, slow], keys)
    fast, long = F.col(f"sma{medium}"), F.col(f"sma{slow}")
    lengths = F.create_map(*[F.lit(x) for pair in INTERVAL_SECONDS.items() for x in pair])
    return averages.select(*keys, _later(TIMESTAMP, lengths[F.col("interval")]).alias("known_at"),
                           F.when(fast > long, 1).when(fast <= long, -1).alias("trend"))


def trend_alignment(trades: DataFrame, trend: DataFrame, intervals: Sequence[str], bar_seconds: int = 3600) -> DataFrame:
    """One row per closed trade and interval: its ``pnl`` and ``alignment``, 'with', 'against' or 'unknown'.

    The trend is that of the latest candle that had ended when the entry bar closed. Trades and candles are merged in
    time order, so no trade meets more than one candle.
    """
    of_trades = trades.select(SYMBOL, F.explode(F.array(*map(F.lit, intervals))).alias("interval"),
                              _later("entry_timestamp", F.lit(bar_seconds)).alias("known_at"), "side", "pnl", F.lit(1).alias("is_trade"))
    of_candles = trend.select(SYMBOL, "interval", "known_at", F.struct("trend").alias("latest"), F.lit(0).alias("is_trade"))
    merged = of_candles.unionByName(of_trades, allowMissingColumns=True)
    # A candle that ends exactly when the entry bar closes stands before the trade.
    w = cumulative(series_window([SYMBOL, "interval"], "known_at").orderBy("known_at", "is_trade"))
    trend_then = F.last("latest", ignorenulls=True).over(w)["trend"]
    alignment = F.when(F.col("trend") == F.col("side"), WITH).when(F.col("trend") != F.col("side"), AGAINST).otherwise(UNKNOWN)
    placed = merged.withColumn("trend", trend_then).where("is_trade = 1")
    return placed.select(SYMBOL, "interval", alignment.alias("alignment"), "pnl")
