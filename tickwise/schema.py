"""Declared schemas of the stored and landed tables, and shared column names."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SYMBOL = "symbol"
TIMESTAMP = "timestamp"
PRICE_COLUMNS = ("open", "high", "low", "close", "volume")

# The append-only candle table: prices as received, as text.
BRONZE_CANDLES = StructType(
    [
        StructField("timestamp", TimestampType()),
        StructField("open", StringType()),
        StructField("high", StringType()),
        StructField("low", StringType()),
        StructField("close", StringType()),
        StructField("volume", StringType()),
        StructField("symbol", StringType()),
    ]
)

# Typed candles: one row per (symbol, timestamp), numbers parsed.
TYPED_CANDLES = StructType(
    [
        StructField("symbol", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("open", DoubleType()),
        StructField("high", DoubleType()),
        StructField("low", DoubleType()),
        StructField("close", DoubleType()),
        StructField("volume", DoubleType()),
    ]
)

# Raw responses of the candle endpoint, one row per page.
LANDED_PAGES = StructType(
    [
        StructField("page_id", LongType()),
        StructField("symbol", StringType()),
        StructField("interval", StringType()),
        StructField("requested_start", TimestampType()),
        StructField("requested_end", TimestampType()),
        StructField("fetched_at", TimestampType()),
        StructField("payload", StringType()),
    ]
)

LOAD_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("symbol", StringType()),
        StructField("interval", StringType()),
        StructField("start_at", TimestampType()),
        StructField("end_at", TimestampType()),
        StructField("requested_at", TimestampType()),
    ]
)

STRATEGY_PARAMS = StructType(
    [
        StructField("param_id", LongType()),
        StructField("rolls", ArrayType(IntegerType())),
        StructField("bb_len", IntegerType()),
        StructField("bb_k", DoubleType()),
        StructField("vsa_len", IntegerType()),
    ]
)

BACKTEST_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("param_id", LongType()),
        StructField("symbols", ArrayType(StringType())),
        StructField("capital", DoubleType()),
        StructField("split_at", TimestampType()),
        StructField("requested_at", TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "bronze_candles": BRONZE_CANDLES,
    "landed_pages": LANDED_PAGES,
    "load_requests": LOAD_REQUESTS,
    "strategy_params": STRATEGY_PARAMS,
    "backtest_runs": BACKTEST_RUNS,
}
