"""Shared inputs of the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.series import by_series
from tickwise.schema import SYMBOL
from tickwise.sources.candles import resample_candles, typed_candles
from tickwise.sources.tables import read_table


def bronze(spark: SparkSession, root: str) -> DataFrame:
    """The stored candle table, read with its declared schema."""
    return read_table(spark, root, "bronze_candles")


def stored(spark: SparkSession, root: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """The stored candles of the given symbols, all by default; the filter reaches the scan."""
    rows = bronze(spark, root)
    return rows if symbols is None else rows.where(F.col(SYMBOL).isin(list(symbols)))


def typed(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, interval: str = "1h") -> DataFrame:
    """Typed, deduplicated candles built from the stored table, partitioned by symbol.

    ``symbols`` keeps those symbols only, all by default. A longer ``interval`` than the stored one, '4h' or '1d',
    resamples the candles.
    """
    bars = typed_candles(stored(spark, root, symbols))
    if interval != "1h":
        bars = resample_candles(bars, [interval]).select(bars.columns)
    return by_series(bars)
