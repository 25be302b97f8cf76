"""Stored candles: scan, type coercion, the deduplicated typed table, validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.numeric import parse_decimal
from tickwise.schema import PRICE_COLUMNS, SYMBOL, TIMESTAMP


def candle_scan(bronze: DataFrame, symbols: str | Sequence[str]) -> DataFrame:
    """Every stored row of the given symbols, as stored text, in time order.

    The symbol filter is pushed to the Parquet scan; the sort is the only
    shuffle (a range exchange on timestamp).
    """
    wanted = [symbols] if isinstance(symbols, str) else list(symbols)
    return bronze.where(F.col(SYMBOL).isin(wanted)).orderBy(TIMESTAMP)


def coerce_types(bronze: DataFrame) -> DataFrame:
    """Parse the five numeric text columns into doubles; bad text becomes NULL.

    One row per input row, repeats kept.  See ``parse_decimal`` for the rule.
    """
    return bronze.select(
        TIMESTAMP, *[parse_decimal(c).alias(c) for c in PRICE_COLUMNS], SYMBOL
    )


def dedupe_bars(coerced: DataFrame) -> DataFrame:
    """One row per (symbol, timestamp) from parsed rows.

    When a key has several rows, the one with the greatest volume wins, then
    greatest close, high, low and open, NULL ranking below every number.  This
    is a hash aggregate: repeats are collapsed map-side before the shuffle, so
    a symbol that holds most of the repeated rows does not overload a task.
    """
    best = F.max(F.struct("volume", "close", "high", "low", "open")).alias("_best")
    return coerced.groupBy(SYMBOL, TIMESTAMP).agg(best).select(
        SYMBOL, TIMESTAMP, *[F.col(f"_best.{c}").alias(c) for c in PRICE_COLUMNS]
    )


def typed_candles(bronze: DataFrame) -> DataFrame:
    """The typed, deduplicated candle table every indicator reads."""
    return dedupe_bars(coerce_types(bronze))


# Bar intervals and their length in seconds; periods are aligned to midnight UTC.
INTERVAL_SECONDS = {"1h": 3600, "4h": 4 * 3600, "1d": 24 * 3600}


def resample_candles(typed: DataFrame, intervals: Sequence[str] = ("4h", "1d")) -> DataFrame:
    """Candles of longer intervals: one row per symbol, ``interval`` and period with at least one bar.

    The open is the period's first one and the close its last, skipping NULLs; ``bar_count`` tells incomplete periods.
    Every bar is sent to all intervals at once, and partial aggregates are all that is shuffled.
    """
    time = F.unix_seconds(TIMESTAMP)
    periods = F.array(*[F.struct(F.lit(i).alias("interval"), F.timestamp_seconds(time - F.pmod(time, F.lit(INTERVAL_SECONDS[i]))).alias("period"))
                        for i in intervals])
    bars = typed.select("*", F.inline(periods))

    def at_value(pick, column: str) -> F.Column:
        return pick(column, F.when(F.col(column).isNotNull(), F.col(TIMESTAMP))).alias(column)

    return bars.groupBy(SYMBOL, "interval", F.col("period").alias(TIMESTAMP)).agg(
        at_value(F.min_by, "open"), F.max("high").alias("high"), F.min("low").alias("low"), at_value(F.max_by, "close"),
        F.sum("volume").alias("volume"), F.count("*").alias("bar_count"))


# Reasons a stored row is quarantined, checked in this order.
BAD_NUMBER = "bad_number"
HIGH_BELOW_LOW = "high_below_low"
OUTSIDE_RANGE = "outside_range"


def validation_reason(typed: DataFrame) -> DataFrame:
    """Adds ``reason``: the first failed check of a parsed row, NULL when sound."""
    o, h, l, c, v = (F.col(x) for x in PRICE_COLUMNS)
    any_null = o.isNull() | h.isNull() | l.isNull() | c.isNull() | v.isNull()
    outside = (o < l) | (o > h) | (c < l) | (c > h)
    reason = (
        F.when(any_null, F.lit(BAD_NUMBER))
        .when(h < l, F.lit(HIGH_BELOW_LOW))
        .when(outside, F.lit(OUTSIDE_RANGE))
    )
    return typed.withColumn("reason", reason)


def candle_validation(bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into (quarantined, passed).

    Quarantined rows keep the stored text as ``raw_*`` with their reason;
    passed rows are the bronze rows unchanged.  Both come from one projection,
    so a caller that persists it scans the table once.
    """
    parsed = bronze.select(
        SYMBOL,
        TIMESTAMP,
        *[F.col(c).alias(f"raw_{c}") for c in PRICE_COLUMNS],
        *[parse_decimal(c).alias(c) for c in PRICE_COLUMNS],
    )
    checked = validation_reason(parsed)
    quarantined = checked.where(F.col("reason").isNotNull()).select(
        SYMBOL, TIMESTAMP, *[f"raw_{c}" for c in PRICE_COLUMNS], "reason"
    )
    passed = checked.where(F.col("reason").isNull()).select(
        TIMESTAMP, *[F.col(f"raw_{c}").alias(c) for c in PRICE_COLUMNS], SYMBOL
    )
    return quarantined, passed
