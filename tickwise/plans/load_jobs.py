"""Loading jobs: landed pages into the candle table, load status and table profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tickwise.schema import SYMBOL, TIMESTAMP, TYPED_CANDLES
from tickwise.session import Workspace, path_exists
from tickwise.sources import loading as ld
from tickwise.sources import pages as pg
from tickwise.sources.candles import candle_scan as scan_symbols
from tickwise.sources.candles import candle_validation as validate
from tickwise.sources.candles import coerce_types as coerce
from tickwise.sources.candles import resample_candles as resample
from tickwise.sources.candles import typed_candles as build_typed
from tickwise.sources.downloads import download_plan as plan_downloads
from tickwise.sources.tables import read_table
from tickwise.plans.common import bronze, typed

# Last bar time wanted by the incremental load, inclusive.
LOAD_END = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
SCAN_SYMBOL = "VRKZUSDT"
INTERVAL = "1h"


def _pages(spark, root) -> DataFrame:
    return read_table(spark, root, "landed_pages")


def payload_parse(spark: SparkSession, root: str) -> DataFrame:
    """One row per bar of every landed page, fields kept as text."""
    return pg.payload_parse(_pages(spark, root))


def candle_clean(spark: SparkSession, root: str) -> DataFrame:
    """Parsed bars named as candles, open time converted from epoch ms."""
    return pg.candle_clean(pg.payload_parse(_pages(spark, root)))


def candle_append(spark: SparkSession, root: str) -> DataFrame:
    """Appends every cleaned 1h page bar to a copy of the candle table, as it is."""
    ws = Workspace(spark)
    path = ws.path("bronze_candles")
    ld.append_candles(bronze(spark, root), path)
    pages = _pages(spark, root).where(F.col("interval") == INTERVAL)
    ld.append_candles(pg.candle_clean(pg.payload_parse(pages)), path)
    return ld.read_candles(spark, path)


def initial_load(spark: SparkSession, root: str) -> DataFrame:
    """First load of requested symbols into an empty candle table; rerunning adds nothing."""
    ws = Workspace(spark)
    path = ws.path("bronze_candles")
    requests = read_table(spark, root, "load_requests")
    load_requested(spark, _pages(spark, root), requests, path)
    return ld.read_candles(spark, path)


def load_requested(spark: SparkSession, pages: DataFrame, requests: DataFrame, path: str) -> DataFrame:
    """Appends to the table at ``path`` the freshest requested bars whose key it lacks; returns them."""
    fresh = pg.freshest(ld.in_requests(pg.landed_bars(pages, INTERVAL), requests, INTERVAL))
    if path_exists(spark, path):
        fresh = ld.keys_not_stored(fresh, ld.read_candles(spark, path))
    # Materialize before appending: the rows are computed against the table
    # they are appended to.
    new = fresh.checkpoint()
    ld.append_candles(new, path)
    return new


def incremental_rows(stored: DataFrame, pages: DataFrame, end: dt.datetime | None = LOAD_END) -> DataFrame:
    """Landed bars newer than their symbol's stored mark, up to ``end``, one per key (freshest page)."""
    bars = ld.newer_than_marks(pg.landed_bars(pages, INTERVAL), ld.high_water_mark(stored), end)
    return pg.freshest(bars)


def candle_table(spark: SparkSession, root: str, table: str | None) -> str:
    """The path of the candle table to load into: ``table``, or one for this run. An absent one starts with the stored candles."""
    table = table or Workspace(spark).path("bronze_candles")
    if not path_exists(spark, table):
        ld.append_candles(bronze(spark, root), table)
    return table


def incremental_load(spark: SparkSession, root: str, table: str | None = None, end: dt.datetime | None = LOAD_END) -> DataFrame:
    """Appends landed bars newer than each symbol's last stored one, up to ``end``; returns exactly the rows appended now.

    A later call on the same ``table`` goes on from what it holds (see ``candle_table``), so a second one adds nothing.
    """
    table = candle_table(spark, root, table)
    # Written first, because the rows are computed from the table they are appended to.
    new = Workspace(spark).write(incremental_rows(ld.read_candles(spark, table), _pages(spark, root), end), "appended")
    ld.append_candles(new, table)
    return new


def catch_up_load(spark: SparkSession, root: str, table: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Brings every requested symbol up to its end, and reports what the candle table then holds of it.

    A symbol goes on after its last stored bar; one without bars starts at its earliest request. Later calls on the same
    ``table`` go on from what it holds (see ``candle_table``). Malformed pages and bars are written to ``quarantine``.
    """
    ws = Workspace(spark)
    table = candle_table(spark, root, table)
    pages = _pages(spark, root).where(F.col("interval") == INTERVAL)
    pg.page_faults(pages).write.mode("overwrite").parquet(quarantine or ws.path("quarantine"))
    ranges = ld.wanted_ranges(read_table(spark, root, "load_requests"), INTERVAL)
    marks = ld.high_water_mark(ld.read_candles(spark, table))
    new = ws.write(pg.freshest(ld.bars_to_catch_up(pg.landed_bars(pages, INTERVAL), ranges, marks)), "appended")
    ld.append_candles(new, table)
    return ld.range_report(ranges, ld.read_candles(spark, table))


def page_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every malformed landed page and bar with the reason; the written table also has their payload and fields."""
    return Workspace(spark).write(pg.page_faults(_pages(spark, root)), "quarantine").select("page_id", "pos", "symbol", "reason")


def candle_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Finished landed bars that the candle table lacks, or holds half-formed or since restated."""
    landed = pg.landed_bars(_pages(spark, root), INTERVAL)
    finished = landed.where(F.col("fetched_at") >= F.col(TIMESTAMP) + F.expr("INTERVAL 1 HOUR"))
    return ld.reconcile(ld.landed_as_typed(pg.freshest(finished)), bronze(spark, root))


def resample_candles(spark: SparkSession, root: str, intervals: tuple[str, ...] = ("4h", "1d")) -> DataFrame:
    """4-hour and daily candles of every symbol."""
    return resample(build_typed(bronze(spark, root)), intervals).select(
        SYMBOL, "interval", TIMESTAMP, "open", "high", "low", "close", "volume", "bar_count")


def candle_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merges landed 1h bars into the typed candle table; landed versions replace stored ones.

    The typed table is partitioned by bar month and only the months touched
    by landed bars are rewritten (dynamic partition overwrite), after the
    merge result is checkpointed to cut its lineage from the files it
    replaces.
    """
    ws = Workspace(spark)
    path = ws.path("typed_candles")
    write_typed(build_typed(bronze(spark, root)), path)
    merge_landed(spark, _pages(spark, root), path)
    return read_typed(spark, path).select(*TYPED_CANDLES.names)


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    """Typed candles with their ``bar_month``; none if nothing was written yet."""
    return spark.read.schema(StructType([*TYPED_CANDLES.fields, StructField("bar_month", DateType())])).parquet(path)


def bar_month(ts: str = TIMESTAMP):
    """First day of the bar's month: the partition of the typed table."""
    return F.trunc(F.col(ts), "month")


def write_typed(t: DataFrame, path: str) -> None:
    """Writes typed candles partitioned by bar month."""
    (t.withColumn("bar_month", bar_month()).hint("rebalance", "bar_month").write.mode("overwrite")
     .partitionBy("bar_month").parquet(path))


def merge_landed(spark: SparkSession, pages: DataFrame, path: str) -> None:
    """Upserts the freshest landed bars into the typed table at ``path``; idempotent."""
    landed = ld.landed_as_typed(pg.freshest(pg.landed_bars(pages, INTERVAL))).withColumn("bar_month", bar_month())
    stored = read_typed(spark, path)
    touched = landed.select("bar_month").distinct()
    affected = stored.join(touched, "bar_month", "left_semi")
    merged = ld.upsert_typed(affected, landed).withColumn("bar_month", bar_month()).checkpoint()
    (merged.hint("rebalance", "bar_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bar_month").parquet(path))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored bar per symbol and the epoch-ms start of its next load."""
    return ld.high_water_mark(bronze(spark, root))


def backfill_status(spark: SparkSession, root: str) -> DataFrame:
    """Per 1h request, the last stored bar of its symbol and whether loading reached its end."""
    return ld.backfill_status(read_table(spark, root, "load_requests"), bronze(spark, root))


def download_plan(spark: SparkSession, root: str) -> DataFrame:
    """The downloads that fill every gap in what 1h requests want, at most 1000 bars each."""
    return plan_downloads(read_table(spark, root, "load_requests"), bronze(spark, root))


def candle_range_page(spark: SparkSession, root: str) -> DataFrame:
    """Per 1h request, the first 1000 typed bars of its symbol within its bounds."""
    requests = read_table(spark, root, "load_requests")
    wanted = bronze(spark, root).join(ld.wanted_ranges(requests, INTERVAL), SYMBOL, "left_semi")
    return ld.candle_range_page(requests, build_typed(wanted))


def load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct bars and time range per stored symbol."""
    return ld.load_summary(bronze(spark, root))


def candle_scan(spark: SparkSession, root: str) -> DataFrame:
    """One symbol's stored rows in time order."""
    return scan_symbols(bronze(spark, root), SCAN_SYMBOL)


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    """Every stored row with its five numbers parsed (bad text as NULL)."""
    return coerce(bronze(spark, root))


def typed_candles(spark: SparkSession, root: str) -> DataFrame:
    """The typed, deduplicated candle table, written and read back."""
    return Workspace(spark).write(build_typed(bronze(spark, root)), "typed_candles")


def candle_validation(spark: SparkSession, root: str) -> DataFrame:
    """Writes quarantined rows with their reason and the passing rows; returns the quarantine."""
    ws = Workspace(spark)
    quarantined, passed = validate(bronze(spark, root))
    ws.write(passed, "sound_candles")
    return ws.write(quarantined, "quarantine")


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes in each symbol's hourly series."""
    return ld.bar_gaps(typed(spark, root))


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_bars(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct bar times per symbol (HyperLogLog++), with the exact row count."""
    return bronze(spark, root).groupBy(SYMBOL).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(TIMESTAMP, DISTINCT_RSD).cast("bigint").alias("approx_bars"),
    )


def approx_volume_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile hourly volume per symbol."""
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = build_typed(bronze(spark, root)).groupBy(SYMBOL).agg(F.count("volume").alias("n"), q.alias("_q"))
    return agg.select(SYMBOL, "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p50", "p90", "p99"])])


def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated 1% and 5% quantiles of one-bar returns per symbol."""
    w = Window.partitionBy(SYMBOL).orderBy(TIMESTAMP)
    prev = F.lag("close").over(w)
    ret = F.when(F.col("close").isNotNull() & (prev > 0), F.col("close") / prev - 1)
    r = typed(spark, root).select(SYMBOL, ret.alias("ret"))
    q = F.percentile_approx("ret", [0.01, 0.05], QUANTILE_ACCURACY)
    agg = r.groupBy(SYMBOL).agg(F.count("ret").alias("n"), q.alias("_q"))
    return agg.select(SYMBOL, "n", F.col("_q")[0].alias("q01"), F.col("_q")[1].alias("q05"))



# Reference SQL (DuckDB, tables as views under their names) for the loading
# and profiling jobs above, used to test them.

DECIMAL_TEXT_SQL = r"'\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*'"


def _parsed_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, {DECIMAL_TEXT_SQL}) "
            f"THEN CAST(regexp_extract({c}, {DECIMAL_TEXT_SQL}, 1) AS DOUBLE) END")


COERCE_TYPES_SQL = (
    "SELECT timestamp, " + ", ".join(f"{_parsed_sql(c)} AS {c}" for c in ["open", "high", "low", "close", "volume"])
    + ", symbol FROM bronze_candles"
)

TYPED_CANDLES_SQL = f"""
SELECT symbol, timestamp, open, high, low, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY volume DESC NULLS LAST,
    close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) AS _r
  FROM ({COERCE_TYPES_SQL})
) WHERE _r = 1
"""

LOAD_SUMMARY_SQL = """
SELECT symbol, count(*) AS row_count, count(DISTINCT timestamp) AS bar_count,
       min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM bronze_candles GROUP BY symbol
"""

HIGH_WATER_MARK_SQL = """
SELECT symbol, max(timestamp) AS last_timestamp, epoch_ms(max(timestamp)) + 1 AS next_start_ms
FROM bronze_candles GROUP BY symbol
"""

BACKFILL_STATUS_SQL = """
SELECT r.request_id, r.symbol, r.end_at, m.last_timestamp,
       CASE WHEN r.end_at IS NULL THEN NULL
            WHEN m.last_timestamp IS NULL THEN false
            ELSE m.last_timestamp >= r.end_at END AS reached_end
FROM load_requests r
LEFT JOIN (SELECT symbol, max(timestamp) AS last_timestamp FROM bronze_candles GROUP BY symbol) m
  ON m.symbol = r.symbol
WHERE r.interval = '1h'
"""

CANDLE_SCAN_SQL = f"SELECT * FROM bronze_candles WHERE symbol = '{SCAN_SYMBOL}'"

BAR_GAPS_SQL = f"""
SELECT symbol, gap_start, gap_end,
       CAST(floor((epoch_us(gap_end) - 1) / 3600000000) - floor(epoch_us(gap_start) / 3600000000) AS BIGINT)
         AS missing_bars
FROM (SELECT symbol, timestamp AS gap_start, lead(timestamp) OVER (PARTITION BY symbol ORDER BY timestamp) AS gap_end
      FROM ({TYPED_CANDLES_SQL}))
WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
"""

CANDLE_RANGE_PAGE_SQL = f"""
SELECT request_id, rn, symbol, timestamp, open, high, low, close, volume FROM (
  SELECT r.request_id, t.*, CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY t.timestamp) AS INTEGER) AS rn
  FROM load_requests r JOIN ({TYPED_CANDLES_SQL}) t
    ON t.symbol = r.symbol AND (r.start_at IS NULL OR t.timestamp >= r.start_at)
   AND (r.end_at IS NULL OR t.timestamp <= r.end_at)
  WHERE r.interval = '1h'
) WHERE rn <= {ld.PAGE_LIMIT}
"""

CANDLE_VALIDATION_SQL = f"""
SELECT symbol, timestamp, raw_open, raw_high, raw_low, raw_close, raw_volume,
  CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'bad_number'
       WHEN high < low THEN 'high_below_low'
       WHEN open < low OR open > high OR close < low OR close > high THEN 'outside_range' END AS reason
FROM (SELECT symbol, timestamp, open AS raw_open, high AS raw_high, low AS raw_low, close AS raw_close,
             volume AS raw_volume, {", ".join(f"{_parsed_sql(c)} AS {c}" for c in ["open", "high", "low", "close", "volume"])}
      FROM bronze_candles)
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL OR high < low
   OR open < low OR open > high OR close < low OR close > high
"""
