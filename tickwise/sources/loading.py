"""Loading candles: marks, first and incremental loads, appends, upserts, load status.

The candle table has no key of its own; loads make ``(symbol, timestamp)``
unique by choosing one landed version per key and anti-joining against the
keys already stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.schema import BRONZE_CANDLES, PRICE_COLUMNS, SYMBOL, TIMESTAMP
from tickwise.sources.candles import coerce_types, dedupe_bars

BRONZE_COLUMNS = [f.name for f in BRONZE_CANDLES.fields]
PAGE_LIMIT = 1000
HOUR_MICROS = 3_600_000_000


def as_bronze(df: DataFrame) -> DataFrame:
    """Projects and casts rows to the candle table's schema and column order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BRONZE_CANDLES.fields])


def append_candles(rows: DataFrame, path: str) -> None:
    """Appends rows as they are to the candle table at ``path``, creating it if absent."""
    as_bronze(rows).write.mode("append").parquet(path)


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    """The candle table at ``path``, with its declared schema."""
    return spark.read.schema(BRONZE_CANDLES).parquet(path)


def high_water_mark(bronze: DataFrame) -> DataFrame:
    """Latest stored bar time per symbol and the epoch-ms start of its next load (one ms later)."""
    return bronze.groupBy(SYMBOL).agg(F.max(TIMESTAMP).alias("last_timestamp")).withColumn(
        "next_start_ms", F.unix_millis("last_timestamp") + F.lit(1)
    )


def keys_not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows whose (symbol, timestamp) is not yet among ``stored``'s keys (left anti join)."""
    keys = stored.select(SYMBOL, TIMESTAMP).distinct()
    return rows.join(keys, [SYMBOL, TIMESTAMP], "left_anti")


def in_requests(bars: DataFrame, requests: DataFrame, interval: str = "1h") -> DataFrame:
    """Bars that some request of ``interval`` names (exact symbol) within its inclusive bounds."""
    r = requests.where(F.col("interval") == interval).select(
        F.col("symbol").alias("_rs"), F.col("start_at").alias("_lo"), F.col("end_at").alias("_hi")
    )
    cond = (
        (F.col(SYMBOL) == F.col("_rs"))
        & (F.col("_lo").isNull() | (F.col(TIMESTAMP) >= F.col("_lo")))
        & (F.col("_hi").isNull() | (F.col(TIMESTAMP) <= F.col("_hi")))
    )
    return bars.join(r, cond, "left_semi")


def wanted_ranges(requests: DataFrame, interval: str = "1h") -> DataFrame:
    """One row for every requested symbol: its earliest ``start_at`` and latest ``end_at``, NULL if one is open."""
    def bound(column: str, pick) -> F.Column:
        return F.when(F.count(column) == F.count("*"), pick(column)).alias(column)

    return requests.where(F.col("interval") == interval).groupBy(SYMBOL).agg(bound("start_at", F.min), bound("end_at", F.max))


def bars_to_catch_up(bars: DataFrame, ranges: DataFrame, marks: DataFrame) -> DataFrame:
    """Landed bars that a symbol lacks up to its end: those after its last stored bar, or from its start if none is stored."""
    bounds = ranges.join(marks.select(SYMBOL, "last_timestamp"), SYMBOL, "left")
    time = F.col(TIMESTAMP)
    after = F.when(F.col("last_timestamp").isNotNull(), time > F.col("last_timestamp")).otherwise(
        F.col("start_at").isNull() | (time >= F.col("start_at")))
    wanted = bars.join(bounds, SYMBOL).where(after & (F.col("end_at").isNull() | (time <= F.col("end_at"))))
    return wanted.drop("start_at", "end_at", "last_timestamp")


def range_report(ranges: DataFrame, stored: DataFrame) -> DataFrame:
    """What the candle table holds of every requested symbol, and whether it has reached the wanted end."""
    held = load_summary(stored.join(ranges.select(SYMBOL), SYMBOL, "left_semi"))
    last, end = F.col("last_timestamp"), F.col("end_at")
    return ranges.join(held, SYMBOL, "left").select(
        SYMBOL, "end_at", F.coalesce("bar_count", F.lit(0)).cast("bigint").alias("bar_count"), "first_timestamp", "last_timestamp",
        F.when(end.isNotNull(), F.coalesce(last >= end, F.lit(False))).alias("reached_end"))


def newer_than_marks(bars: DataFrame, marks: DataFrame, end: dt.datetime | None) -> DataFrame:
    """Bars later than their symbol's mark (any time without one) and at or before ``end``.

    ``marks`` is one row per stored symbol; Spark broadcasts it when its size
    is under the broadcast threshold and shuffles otherwise.
    """
    m = marks.select(SYMBOL, F.col("last_timestamp").alias("_mark"))
    out = bars.join(m, SYMBOL, "left").where(F.col("_mark").isNull() | (F.col(TIMESTAMP) > F.col("_mark")))
    if end is not None:
        out = out.where(F.col(TIMESTAMP) <= F.lit(end))
    return out.drop("_mark")


def upsert_typed(typed: DataFrame, landed_typed: DataFrame) -> DataFrame:
    """Typed candles with landed versions replacing stored ones and new keys inserted."""
    cols = [SYMBOL, TIMESTAMP, *PRICE_COLUMNS]
    kept = typed.join(landed_typed.select(SYMBOL, TIMESTAMP), [SYMBOL, TIMESTAMP], "left_anti")
    return kept.select(*cols).unionByName(landed_typed.select(*cols))


def landed_as_typed(fresh: DataFrame) -> DataFrame:
    """Freshest landed bars with their numbers parsed by the stored-row rule."""
    return coerce_types(as_bronze(fresh)).select(SYMBOL, TIMESTAMP, *PRICE_COLUMNS)


def backfill_status(requests: DataFrame, bronze: DataFrame, interval: str = "1h") -> DataFrame:
    """Per request: its symbol's last stored bar and whether loading has reached ``end_at``.

    ``reached_end`` is NULL for an open-ended request and false for a symbol
    with nothing stored.
    """
    marks = high_water_mark(bronze).select(SYMBOL, "last_timestamp")
    r = requests.where(F.col("interval") == interval).select("request_id", SYMBOL, "end_at")
    joined = r.join(marks, SYMBOL, "left")
    reached = F.when(F.col("end_at").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(F.col("last_timestamp") >= F.col("end_at"), F.lit(False))
    )
    return joined.select("request_id", SYMBOL, "end_at", "last_timestamp", reached.alias("reached_end"))


def candle_range_page(requests: DataFrame, typed: DataFrame, limit: int = PAGE_LIMIT,
                      interval: str = "1h") -> DataFrame:
    """Per request, the ``limit`` earliest typed bars of its symbol within its bounds, ranked ``rn``.

    The rank filter becomes a per-request group limit, so at most ``limit``
    rows per request survive the sort.
    """
    r = requests.where(F.col("interval") == interval).select(
        "request_id", F.col("symbol").alias("_rs"), F.col("start_at").alias("_lo"), F.col("end_at").alias("_hi")
    )
    cond = (
        (F.col(SYMBOL) == F.col("_rs"))
        & (F.col("_lo").isNull() | (F.col(TIMESTAMP) >= F.col("_lo")))
        & (F.col("_hi").isNull() | (F.col(TIMESTAMP) <= F.col("_hi")))
    )
    joined = typed.join(r, cond, "inner")
    rn = F.row_number().over(Window.partitionBy("request_id").orderBy(TIMESTAMP))
    return joined.withColumn("rn", rn).where(F.col("rn") <= limit).select(
        "request_id", F.col("rn").cast("int").alias("rn"), SYMBOL, TIMESTAMP, *PRICE_COLUMNS
    )


def reconcile(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed bars that the candle table lacks or holds with other values, with the landed values.

    ``landed`` has finished bars, ``stored`` stored rows. Bars later than their symbol's last stored one are no finding:
    they are still to be loaded. ``status`` is 'missing', or 'differs' with the differing ``fields``; a value that is NULL
    in the landed bar never differs.
    """
    marks = high_water_mark(stored).select(SYMBOL, F.col("last_timestamp").alias("_last"))
    due = landed.join(marks, SYMBOL).where(F.col(TIMESTAMP) <= F.col("_last"))
    candles = dedupe_bars(coerce_types(stored)).select(
        SYMBOL, TIMESTAMP, F.lit(True).alias("_stored"), *[F.col(c).alias(f"_{c}") for c in PRICE_COLUMNS])
    both = due.join(candles, [SYMBOL, TIMESTAMP], "left")
    differing = F.array(*[F.when(F.col("_stored") & F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_{c}")), c) for c in PRICE_COLUMNS])
    found = both.withColumn("fields", F.array_compact(differing)).where(F.col("_stored").isNull() | (F.size("fields") > 0))
    return found.select(SYMBOL, TIMESTAMP, F.when(F.col("_stored"), "differs").otherwise("missing").alias("status"), "fields", *PRICE_COLUMNS)


def load_summary(bronze: DataFrame) -> DataFrame:
    """Per symbol: rows, distinct bar times, first and last bar time.

    Two hash aggregates (per key, then per symbol) give the exact distinct
    count without holding a symbol's timestamps in one place.
    """
    per_key = bronze.groupBy(SYMBOL, TIMESTAMP).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy(SYMBOL).agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(TIMESTAMP).cast("bigint").alias("bar_count"),
        F.min(TIMESTAMP).alias("first_timestamp"),
        F.max(TIMESTAMP).alias("last_timestamp"),
    )


def bar_gaps(typed: DataFrame) -> DataFrame:
    """Consecutive bars of a symbol more than one hour apart, with the whole hours missing between."""
    w = Window.partitionBy(SYMBOL).orderBy(TIMESTAMP)
    nxt = F.lead(TIMESTAMP).over(w)
    g = typed.select(SYMBOL, F.col(TIMESTAMP).alias("gap_start"), nxt.alias("gap_end"))
    a, b = F.unix_micros("gap_start"), F.unix_micros("gap_end")
    missing = F.floor((b - 1) / HOUR_MICROS) - F.floor(a / HOUR_MICROS)
    return g.where(F.col("gap_end").isNotNull() & ((b - a) > HOUR_MICROS)).select(
        SYMBOL, "gap_start", "gap_end", missing.cast("bigint").alias("missing_bars")
    )
