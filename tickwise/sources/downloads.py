"""Planning the downloads that complete a candle table."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.series import by_series, cumulative, series_window
from tickwise.schema import SYMBOL, TIMESTAMP

PAGE_BARS = 1000


def _hour(time: F.Column | str) -> F.Column:
    return F.unix_micros(time) / 3_600_000_000


def missing_stretches(requests: DataFrame, bronze: DataFrame) -> DataFrame:
    """The hours that requests want and the table lacks, as stretches from hour ``first`` up to before hour ``end``.

    Hours are counted from the epoch. Wanted and stored hours become steps up and down on one time line per symbol.
    Steps between neighbouring bars cancel out, so only the edges of gaps reach the window.
    """
    earliest = bronze.agg(F.min(TIMESTAMP)).scalar()
    wanted = requests.where("interval = '1h'").select(
        SYMBOL, F.ceil(_hour(F.coalesce("start_at", earliest))).alias("first"), F.floor(_hour(F.coalesce("end_at", "requested_at"))).alias("last"))
    wanted = wanted.where("first <= last")
    hour = F.floor(_hour(TIMESTAMP))
    held = bronze.join(wanted.select(SYMBOL).distinct(), SYMBOL, "left_semi").where(_hour(TIMESTAMP) == hour).select(SYMBOL, hour.alias("first"), hour.alias("last"))

    def steps(stretches: DataFrame, column: str) -> DataFrame:
        edges = F.array(F.struct(F.col("first").alias("hour"), F.lit(1).alias(column)), F.struct((F.col("last") + 1).alias("hour"), F.lit(-1).alias(column)))
        return stretches.select(SYMBOL, F.inline(edges))

    edges = steps(wanted, "wanted").unionByName(steps(held, "held"), allowMissingColumns=True)
    edges = edges.groupBy(SYMBOL, "hour").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("wanted", "held")])
    w = series_window(order="hour")
    line = by_series(edges.where("wanted != 0 OR held != 0")).select(
        SYMBOL, F.col("hour").alias("first"), F.lead("hour").over(w).alias("end"),
        *[F.sum(c).over(cumulative(w)).alias(c) for c in ("wanted", "held")])
    return line.where("wanted > 0 AND held = 0").select(SYMBOL, "first", "end")


class Downloads:
    """The download being planned for one symbol; all times are hours from the epoch."""

    def __init__(self, page_bars: int):
        self.page_bars = page_bars
        self.start, self.last, self.missing = None, None, 0

    def add(self, first: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Covers the missing hours from ``first`` up to before ``end``; gives the downloads that are complete."""
        while first < end:
            if self.start is None or first >= self.start + self.page_bars:
                yield from self.done()
                self.start = first
            reached = min(end, self.start + self.page_bars)
            self.missing += reached - first
            self.last, first = reached - 1, reached

    def done(self) -> Iterator[tuple[int, int, int]]:
        if self.start is not None:
            yield self.start, self.last, self.missing
        self.start, self.missing = None, 0


def download_plan(requests: DataFrame, bronze: DataFrame, page_bars: int = PAGE_BARS) -> DataFrame:
    """The downloads that fetch every hour which a request wants and the candle table lacks.

    Each starts at its symbol's earliest missing hour that no earlier download covers and reaches over ``page_bars`` hours.
    ``to_at`` is the last missing hour in its reach, ``missing_bars`` their number. Only requests for '1h' bars count. An
    open end means the time of the request; an open start means the first bar stored for any symbol.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names = [SYMBOL, "from_hour", "to_hour", "missing_bars"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        downloads, symbol = Downloads(page_bars), None
        for batch in batches:
            symbol = batch.column(SYMBOL)[0].as_py() if batch.num_rows else symbol
            stretches = zip(batch.column("first").to_pylist(), batch.column("end").to_pylist(), strict=True)
            yield table(symbol, [d for stretch in stretches for d in downloads.add(*stretch)])
        yield table(symbol, list(downloads.done()))

    def table(symbol: str | None, found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        numbers = zip(*found, strict=True) if found else [()] * 3
        return pa.RecordBatch.from_arrays([pa.array([symbol] * len(found), pa.string()), *(pa.array(c, pa.int64()) for c in numbers)], names)

    planned = missing_stretches(requests, bronze).groupBy(SYMBOL).applyInArrow(
        plan, f"{SYMBOL} string, from_hour bigint, to_hour bigint, missing_bars bigint")
    return planned.select(SYMBOL, *[F.timestamp_seconds(F.col(f"{c}_hour") * 3600).alias(f"{c}_at") for c in ("from", "to")], "missing_bars")
