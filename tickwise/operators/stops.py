"""The entry and exit rule with a protective stop.

A stop can end a trade in the middle of a regime, after which the same regime may open another. What a bar does then
depends on every trade before it, so the rule is a fold over each symbol's bars in time order. The fold jumps from event
to event within a batch, and between batches it remembers only the open position of each stop level.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.series import by_series, series_window
from tickwise.operators.ledger import DEFAULT_CAPITAL
from tickwise.schema import SYMBOL, TIMESTAMP

STOP_PERCENTS = (0, 2, 5, 10)
BARS = ["open", "high", "low", "close", "regime", "candidate"]
STOP, REGIME = "stop", "regime"
LOG = (f"{SYMBOL} string, stop_pct int, {TIMESTAMP} timestamp, action string, price double, qty double, reason string, "
       "pnl double")


class StoppedPosition:
    """The position of one series under one stop level; ``side`` is 0 while flat."""

    def __init__(self, percent: int, capital: float):
        self.percent, self.capital = percent, capital
        self.side, self.price, self.qty = 0, math.nan, math.nan

    def exit_bar(self, bars: dict[str, np.ndarray], first: int, turns: np.ndarray) -> tuple[int, float, str] | None:
        """Bar, price and reason of the exit, looked for from the bar ``first`` on; ``turns`` are the bars of other regimes."""
        turned = turns[np.searchsorted(turns, first):][:1]
        if self.percent:
            stop = self.price * (1 - self.side * self.percent / 100)
            reach = slice(first, int(turned[0]) + 1 if len(turned) else None)
            touched = bars["low"][reach] <= stop if self.side == 1 else bars["high"][reach] >= stop
            if touched.any():
                at = first + int(touched.argmax())
                gap = bars["open"][at]
                # A bar that opens beyond the stop fills at its open.
                return at, gap if (stop - gap) * self.side > 0 else stop, STOP
        if len(turned):
            at = int(turned[0])
            return at, bars["close"][at], REGIME
        return None

    def trade(self, bars: dict[str, np.ndarray]) -> Iterator[tuple]:
        """(bar, action, price, qty, reason, pnl) of everything bought or sold on a batch of bars."""
        candidates, at = np.flatnonzero(bars["candidate"]), 0
        turns = {side: np.flatnonzero(bars["regime"] != side) for side in (1, -1)}
        while True:
            if not self.side:
                k = np.searchsorted(candidates, at)
                if k == len(candidates):
                    return
                at = int(candidates[k])
                self.side, self.price = int(bars["candidate"][at]), float(bars["close"][at])
                self.qty = self.capital / self.price
                yield at, "buy" if self.side == 1 else "short", self.price, self.qty, None, None
            else:
                found = self.exit_bar(bars, at, turns[self.side])
                if found is None:
                    return
                at, price, reason = found
                pnl = (price - self.price) * self.qty * self.side
                yield at, "sell" if self.side == 1 else "cover", price, None, reason, pnl
                self.side = 0
            at += 1


def stopped_trade_log(signals: DataFrame, percents: Sequence[int] = STOP_PERCENTS, capital: float = DEFAULT_CAPITAL) -> DataFrame:
    """Every buy, short, sell and cover of each symbol under each stop level, a level of 0 being no stop.

    A long is stopped on the first bar after its entry whose low reaches ``entry price * (1 - percent / 100)``, a short in
    mirror image; it fills at that price, or at the bar's open where that is worse. The stop is looked at before the
    regime. A bar that closes a trade opens none. A missing price never stops; an exit at a missing close has a NULL pnl.
    ``reason`` tells stops from regime exits and is NULL on entries.
    """
    # Python workers need not have this package installed, so the fold travels with the task.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names = [c.split()[0] for c in LOG.split(", ")]

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = [StoppedPosition(percent, capital) for percent in percents]
        for batch in batches:
            bars = {c: batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in BARS}
            for level in levels:
                done = list(level.trade(bars))
                at, action, price, qty, reason, pnl = zip(*done, strict=True) if done else [()] * 6
                rows = pa.array(at, pa.int64())
                yield pa.RecordBatch.from_arrays([
                    batch.column(SYMBOL).take(rows), pa.array([level.percent] * len(at), pa.int32()), batch.column(TIMESTAMP).take(rows),
                    pa.array(action, pa.string()), pa.array(price, pa.float64(), from_pandas=True), pa.array(qty, pa.float64()),
                    pa.array(reason, pa.string()), pa.array(pnl, pa.float64(), from_pandas=True)], names)

    # The window sorts every series by time; the grouping keeps its partitioning and order.
    bars = by_series(signals.select(SYMBOL, TIMESTAMP, *BARS))
    in_order = bars.withColumn("_order", F.row_number().over(series_window()))
    return in_order.groupBy(SYMBOL).applyInArrow(fold, LOG)
