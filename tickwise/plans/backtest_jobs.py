"""Backtest jobs: positions, ledger, equity and statistics under the default strategy.

Each symbol trades alone with capital 10,000: no position or cash passes
between symbols.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import ledger
from tickwise.operators import metrics as m
from tickwise.operators.frame import DEFAULT_PARAMS, StrategyParams
from tickwise.plans.backtest import backtest_bars, closed_trade_rows
from tickwise.plans.common import bronze, typed
from tickwise.session import Workspace

KEY = ["symbol", "timestamp"]
CAPITAL = 10000.0
LEADERBOARD_SIZE = 10


def _bars(spark, root, events_only=False):
    return backtest_bars(typed(spark, root), capital=CAPITAL, events_only=events_only)


def positions(spark: SparkSession, root: str) -> DataFrame:
    """Position held after every bar, with its entry price and quantity."""
    return _bars(spark, root).bars.select(*KEY, "close", "position", "entry_price", "qty")


def trade_log(spark: SparkSession, root: str) -> DataFrame:
    """Every buy, short, sell and cover."""
    return ledger.trade_log(_bars(spark, root, events_only=True).bars)


def closed_trades(spark: SparkSession, root: str) -> DataFrame:
    """One row per closed trade at its exit bar."""
    return ledger.closed_trades(_bars(spark, root, events_only=True).bars, CAPITAL)


def equity_curve(spark: SparkSession, root: str) -> DataFrame:
    """Account value of each symbol on every bar."""
    return _bars(spark, root).bars.select(*KEY, "value")


def _stats(spark, root) -> DataFrame:
    t = typed(spark, root)
    bars = backtest_bars(t, capital=CAPITAL, events_only=True).bars
    # Every stored symbol has typed bars, so listing symbols needs no typing.
    return m.per_series_statistics(bronze(spark, root), closed_trade_rows(bars, ["symbol"]), CAPITAL)


def final_cash(spark: SparkSession, root: str) -> DataFrame:
    """Cash after all closed trades, and their number, per symbol."""
    return _stats(spark, root).select("symbol", "final_cash", "total_trades")


def win_loss_stats(spark: SparkSession, root: str) -> DataFrame:
    """Share of winning trades, average win and average loss size per symbol."""
    return _stats(spark, root).select("symbol", "total_trades", "win_rate", "avg_win", "avg_loss")


def risk_reward(spark: SparkSession, root: str) -> DataFrame:
    """Average win over average loss per symbol (infinity without losses)."""
    return _stats(spark, root).select("symbol", "avg_win", "avg_loss", "risk_reward")


def expectancy(spark: SparkSession, root: str) -> DataFrame:
    """Expected profit per trade per symbol."""
    return _stats(spark, root).select("symbol", "win_rate", "avg_win", "avg_loss", "expectancy")


def backtest_report(spark: SparkSession, root: str) -> DataFrame:
    """Overall result across all symbols, each traded alone."""
    bars = _bars(spark, root, events_only=True).bars
    return m.overall_statistics(closed_trade_rows(bars, ["symbol"]), CAPITAL)


STAT_COLUMNS = ["final_cash", "total_trades", "win_rate", "avg_win", "avg_loss", "risk_reward", "expectancy"]


def backtest_run(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, params: StrategyParams = DEFAULT_PARAMS,
                 capital: float = CAPITAL, interval: str = "1h") -> DataFrame:
    """The full backtest: writes the trade log, closed trades and equity curve, returns per-symbol statistics.

    ``symbols`` (all stored ones by default) trade alone with ``capital`` each, on candles of ``interval``.

    The bar table is written once and every output is derived from it, so
    the indicator chain runs a single time.
    """
    ws = Workspace(spark)
    t = typed(spark, root, symbols, interval)
    bars = ws.write(backtest_bars(t, [params], capital).bars, "backtest_bars")
    ws.write(ledger.trade_log(bars), "trade_log")
    trades = ws.write(ledger.closed_trades(bars, capital), "closed_trades")
    ws.write(bars.select(*KEY, "value"), "equity_curve")
    traded = bars.select("symbol").distinct()
    return m.statistics(traded.join(m.trade_aggregates(trades), ["symbol"], "left"), capital).select(
        "symbol", *STAT_COLUMNS
    )


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Largest fall of each symbol's equity from its running peak, as a fraction."""
    return m.max_drawdown(_bars(spark, root).bars)


def trade_costs(spark: SparkSession, root: str) -> DataFrame:
    """Closed trades charged 0.1% per fill and 0.05% slippage."""
    trades = closed_trade_rows(_bars(spark, root, events_only=True).bars, ["symbol"])
    return m.trade_costs(trades).select(*KEY, "pnl", "costs", "net_pnl")


def symbol_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The ten symbols with the highest expectancy per trade (ties by symbol)."""
    s = _stats(spark, root).where((F.col("total_trades") > 0) & F.col("expectancy").isNotNull())
    top = s.orderBy(F.col("expectancy").desc(), F.col("symbol").asc()).limit(LEADERBOARD_SIZE)
    w = Window.orderBy(F.col("expectancy").desc(), F.col("symbol").asc())
    return top.select(F.row_number().over(w).alias("rank"), "symbol", "expectancy", "total_trades", "win_rate")


SNAPSHOT_COLUMNS = ["close", "signal_medium_slow", "cross_fast_medium", "rsi", "signal_bb", "vsa_momentum",
                    "regime", "candidate", "position"]


def signal_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's latest bar with its indicators, candidate and position."""
    bars = _bars(spark, root).bars
    latest = F.max_by(F.struct("timestamp", *SNAPSHOT_COLUMNS), "timestamp").alias("_l")
    return bars.groupBy("symbol").agg(latest).select("symbol", "_l.*")


def portfolio_equity(spark: SparkSession, root: str) -> DataFrame:
    """Sum of all symbols' equity at every bar time; symbols not yet started count their capital."""
    from tickwise.plans.portfolio import portfolio_value

    # Every stored symbol has typed candles, so the stored symbol column gives the count cheaply.
    n_symbols = bronze(spark, root).select("symbol").distinct().count()
    return portfolio_value(_bars(spark, root).bars, CAPITAL, n_symbols)


def drawdown_periods(spark: SparkSession, root: str) -> DataFrame:
    """Every peak-to-recovery stretch of each symbol's equity curve, with its depth and length."""
    return m.drawdown_periods(_bars(spark, root).bars)


def exposure_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol, the share of bars in the market and the mean holding time of closed trades."""
    return m.exposure_stats(_bars(spark, root).bars)
