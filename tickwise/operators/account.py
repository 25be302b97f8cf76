"""One account that trades many symbols at the same time, and how much of its result was luck.

Cash and slots are shared, so each trade depends on all trades before it, whatever their symbol. Indicators and signals
are still computed symbol by symbol in parallel. Only the few bars on which the account could act go through one ordered
fold, batch by batch, and the fold remembers nothing but cash and open positions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.functions.series import cumulative, series_window
from tickwise.operators.ledger import DEFAULT_CAPITAL
from tickwise.schema import SYMBOL, TIMESTAMP

DEFAULT_SLOTS = 3
TRADES = (StructType().add(SYMBOL, "string").add("entry_timestamp", "timestamp").add("side", "integer").add("entry_price", "double")
          .add("stake", "double").add("qty", "double").add("exit_timestamp", "timestamp").add("exit_price", "double").add("pnl", "double"))


def account_events(signals: DataFrame) -> DataFrame:
    """The bars on which an account could act: candidates, and the first priced bar after the regime has turned."""
    priced = signals.where(F.col("close").isNotNull()).select(SYMBOL, TIMESTAMP, "close", "regime", "candidate")
    before = F.lag("regime").over(series_window())
    return priced.withColumn("_turned", before != F.col("regime")).where(F.col("_turned") | (F.col("candidate") != 0)).drop("_turned")


class SharedAccount:
    """Free cash and open positions between two bar times."""

    def __init__(self, capital: float, slots: int):
        self.cash, self.slots = capital, slots
        self.open: dict[str, dict] = {}

    def trade(self, bars: list[dict]) -> list[dict]:
        """Acts on all bars of one time, in order of symbol: first closes, then opens. Returns the closed positions."""
        closed = {}
        for bar in bars:
            held = self.open.get(bar[SYMBOL])
            if held and bar["regime"] == -held["side"]:
                pnl = (bar["close"] - held["entry_price"]) * held["qty"] * held["side"]
                closed[bar[SYMBOL]] = held | {"exit_timestamp": bar[TIMESTAMP], "exit_price": bar["close"], "pnl": pnl}
        for symbol, trade in closed.items():
            del self.open[symbol]
            self.cash += trade["stake"] + trade["pnl"]
        for bar in bars:
            symbol, free = bar[SYMBOL], self.slots - len(self.open)
            if bar["candidate"] and symbol not in self.open and symbol not in closed and free and self.cash > 0:
                stake = self.cash / free
                self.cash -= stake
                self.open[symbol] = {SYMBOL: symbol, "entry_timestamp": bar[TIMESTAMP], "side": bar["candidate"],
                                     "entry_price": bar["close"], "stake": stake, "qty": stake / bar["close"]}
        return list(closed.values())


def shared_account(signals: DataFrame, capital: float = DEFAULT_CAPITAL, slots: int = DEFAULT_SLOTS) -> DataFrame:
    """One row for every position that an account opens when all symbols trade from it at the same time.

    The account holds at most ``slots`` positions, one a symbol. A candidate gets an equal part of the free cash for each
    free slot; without a slot or cash it is lost. A position closes on the first priced bar of the opposite regime, before
    anything opens at that time; its symbol waits for a later bar. Exit columns are NULL while a position is open.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    time = pa.timestamp("us", "UTC")
    schema = pa.schema([(SYMBOL, pa.string()), ("entry_timestamp", time), ("side", pa.int32()), ("entry_price", pa.float64()),
                        ("stake", pa.float64()), ("qty", pa.float64()), ("exit_timestamp", time), ("exit_price", pa.float64()),
                        ("pnl", pa.float64())])

    def table(trades: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{c: t.get(c) for c in schema.names} for t in trades], schema=schema)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        account, waiting = SharedAccount(capital, slots), []
        for batch in batches:
            times = [list(bars) for _, bars in groupby(waiting + batch.to_pylist(), itemgetter(TIMESTAMP))]
            # The last time may go on in the next batch.
            waiting = times.pop() if times else []
            yield table([trade for bars in times for trade in account.trade(bars)])
        yield table(account.trade(waiting) + list(account.open.values()))

    in_order = account_events(signals).repartition(1).sortWithinPartitions(TIMESTAMP, SYMBOL)
    return in_order.mapInArrow(fold, TRADES)


def account_value(bars: DataFrame, trades: DataFrame, capital: float = DEFAULT_CAPITAL) -> DataFrame:
    """The account's ``value`` at every bar time: cash and stakes, open positions at their latest close."""
    closes = bars.select(SYMBOL, TIMESTAMP, "close")
    held = closes.join(trades, SYMBOL).where(
        (F.col(TIMESTAMP) >= F.col("entry_timestamp")) & (F.col("exit_timestamp").isNull() | (F.col(TIMESTAMP) <= F.col("exit_timestamp"))))
    gain = (F.col("close") - F.col("entry_price")) * F.col("qty") * F.col("side")
    w = series_window([SYMBOL, "entry_timestamp"])
    marked = held.withColumn("gain", F.last(gain, ignorenulls=True).over(cumulative(w)))
    steps = marked.select(TIMESTAMP, (F.col("gain") - F.lag("gain", 1, 0.0).over(w)).alias("step"))
    by_time = closes.select(TIMESTAMP, F.lit(0.0).alias("step")).unionByName(steps).groupBy(TIMESTAMP).agg(F.sum("step").alias("step"))
    return by_time.select(TIMESTAMP, (F.lit(float(capital)) + F.sum("step").over(cumulative(Window.orderBy(TIMESTAMP)))).alias("value"))


def resampled_paths(returns: np.ndarray, seed: int, path: int, share: float) -> tuple[float, float]:
    """End value and greatest drawdown of one path, from a start of 1; each path has a random stream of its own."""
    drawn = returns[np.random.default_rng([seed, path]).integers(len(returns), size=len(returns))]
    value = np.cumprod(np.maximum(1 + share * drawn, 0.0))
    return value[-1], (1 - value / np.maximum(np.maximum.accumulate(value), 1.0)).max()


def account_risk(trades: DataFrame, capital: float = DEFAULT_CAPITAL, slots: int = DEFAULT_SLOTS, paths: int = 20_000,
                 seed: int = 7) -> DataFrame:
    """One row: how final value and drawdown spread when the account's closed trades are redrawn at random.

    A path draws as many returns (pnl / stake) as there were trades, with replacement; each moves the value by its part
    of the account. With 20,000 paths, every estimated share is within 0.015 of the true one (in 99.9 % of all runs).
    Without closed trades all estimates are NULL.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark = trades.sparkSession
    # One account closes at most ``slots`` trades at a time, so these are few, however many symbols it trades.
    closed = trades.where("pnl IS NOT NULL").select((F.col("pnl") / F.col("stake")).alias("r")).toArrow()["r"].to_numpy()
    returns = spark.sparkContext.broadcast(np.sort(closed))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [resampled_paths(returns.value, seed, path, 1 / slots) for path in batch.column(0).to_pylist()]
            final, drawdown = (pa.array(column, pa.float64()) for column in zip(*ends, strict=True))
            yield pa.RecordBatch.from_arrays([final, drawdown], ["final", "drawdown"])

    n_paths = paths if len(closed) else 0
    walked = spark.range(0, n_paths, 1, spark.sparkContext.defaultParallelism).mapInArrow(walk, "final double, drawdown double")
    final = F.percentile_approx("final", [0.05, 0.5, 0.95], paths)
    drawdown = F.percentile_approx("drawdown", [0.5, 0.95], paths)
    found = walked.agg(final.alias("f"), drawdown.alias("d"), F.avg((F.col("final") < 1).cast("double")).alias("loss_share"))
    return found.select(
        F.lit(len(closed)).cast("bigint").alias("trades"),
        *[(F.col("f")[i] * capital).alias(f"final_{name}") for i, name in enumerate(["p05", "p50", "p95"])],
        *[F.col("d")[i].alias(f"drawdown_{name}") for i, name in enumerate(["p50", "p95"])], "loss_share")
