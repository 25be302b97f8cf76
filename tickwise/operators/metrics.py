"""Trade statistics: final cash, win/loss, risk-reward, expectancy, drawdown, costs.

All are partial-plus-final hash aggregates over closed trades, per group
(``keys``) or over everything (``keys=()``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.series import cumulative, series_window
from tickwise.schema import SYMBOL, TIMESTAMP

DEFAULT_FEE_RATE = 0.001
DEFAULT_SLIPPAGE = 0.0005


def trade_aggregates(trades: DataFrame, keys: Sequence[str] = (SYMBOL,)) -> DataFrame:
    """Sums and counts of closed trades per group, the inputs of every statistic.

    ``total_trades``, ``pnl_sum`` (NULL if any pnl is NULL), ``wins``,
    ``losses``, ``win_sum`` and ``loss_sum``.  A zero pnl is a loss; a NULL
    pnl counts in ``total_trades`` only.
    """
    pnl = F.col("pnl")
    aggs = [
        F.count(F.lit(1)).alias("total_trades"),
        F.when(F.count_if(pnl.isNull()) == 0, F.sum(pnl)).alias("pnl_sum"),
        F.count_if(pnl > 0).alias("wins"),
        F.count_if(pnl <= 0).alias("losses"),
        F.sum(F.when(pnl > 0, pnl)).alias("win_sum"),
        F.sum(F.when(pnl <= 0, pnl)).alias("loss_sum"),
    ]
    return trades.groupBy(*keys).agg(*aggs)


def statistics(agg: DataFrame, capital: float | str = 10000.0) -> DataFrame:
    """Adds ``final_cash``, ``win_rate``, ``avg_win``, ``avg_loss``, ``risk_reward``, ``expectancy``.

    Works on ``trade_aggregates`` output, with missing groups' counts taken
    as 0.  ``final_cash`` is capital plus all pnl (exactly capital with no
    trades).  With no trades the other five are NULL.  avg_win and avg_loss
    are 0 for an empty side; avg_loss is the absolute mean losing pnl;
    risk_reward is +infinity when avg_loss is 0; expectancy is
    ``win_rate * avg_win - (1 - win_rate) * avg_loss``.
    """
    cap = F.col(capital) if isinstance(capital, str) else F.lit(float(capital))
    n = F.coalesce(F.col("total_trades"), F.lit(0))
    has = n > 0
    wins, losses = F.coalesce(F.col("wins"), F.lit(0)), F.coalesce(F.col("losses"), F.lit(0))
    win_rate = F.when(has, wins / n)
    avg_win = F.when(has, F.when(wins > 0, F.col("win_sum") / wins).otherwise(F.lit(0.0)))
    avg_loss = F.when(has, F.when(losses > 0, F.abs(F.col("loss_sum") / losses)).otherwise(F.lit(0.0)))
    out = agg.withColumns(
        {
            "total_trades": n.cast("bigint"),
            "final_cash": F.when(~has, cap).otherwise(cap + F.col("pnl_sum")),
            "win_rate": win_rate,
            "avg_win": avg_win,
            "avg_loss": avg_loss,
        }
    )
    rr = F.when(F.col("avg_loss") > 0, F.col("avg_win") / F.col("avg_loss")).when(
        F.col("avg_loss") == 0, F.lit(float("inf"))
    )
    exp = F.col("win_rate") * F.col("avg_win") - (1 - F.col("win_rate")) * F.col("avg_loss")
    return out.withColumns({"risk_reward": rr, "expectancy": exp})


STAT_COLUMNS = ("final_cash", "total_trades", "win_rate", "avg_win", "avg_loss", "risk_reward", "expectancy")


def per_series_statistics(series: DataFrame, trades: DataFrame, capital: float = 10000.0,
                          keys: Sequence[str] = (SYMBOL,)) -> DataFrame:
    """Statistics for every series in ``series`` (distinct ``keys``), trades or not.

    The left join matches series against their (much smaller) aggregated trades.
    """
    agg = trade_aggregates(trades, keys)
    return statistics(series.select(*keys).distinct().join(agg, list(keys), "left"), capital)


def overall_statistics(trades: DataFrame, capital: float = 10000.0) -> DataFrame:
    """One row over all trades together."""
    return statistics(trade_aggregates(trades, ()), capital).select(*STAT_COLUMNS)


def max_drawdown(equity: DataFrame, keys: Sequence[str] = (SYMBOL,), ts: str = TIMESTAMP) -> DataFrame:
    """Largest fall of ``value`` from its running peak, as a fraction of the peak, per series.

    0 when the curve never falls; NULL when every value is NULL.
    """
    peak = F.max("value").over(cumulative(series_window(keys, ts)))
    dd = equity.withColumn("_dd", F.when(F.col("value").isNotNull(), 1 - F.col("value") / peak))
    return dd.groupBy(*keys).agg(F.max("_dd").alias("max_drawdown"))


def trade_costs(trades: DataFrame, fee_rate: float = DEFAULT_FEE_RATE,
                slippage: float = DEFAULT_SLIPPAGE) -> DataFrame:
    """Adds ``costs`` and ``net_pnl`` to closed trades with ``trade_entry_price``, ``close`` and ``trade_side``.

    Fills are worse than the close by the slippage fraction (buy and cover
    above, short and sell below), and each fill pays ``fee_rate`` on its
    traded value.
    """
    side = F.col("trade_side")
    qty = F.col("trade_qty")
    up, down = F.lit(1.0 + slippage), F.lit(1.0 - slippage)
    entry_fill = F.when(side == 1, F.col("trade_entry_price") * up).otherwise(F.col("trade_entry_price") * down)
    exit_fill = F.when(side == 1, F.col("close") * down).otherwise(F.col("close") * up)
    net = (exit_fill - entry_fill) * qty * side - F.lit(fee_rate) * qty * (entry_fill + exit_fill)
    net = F.when(F.col("pnl").isNotNull(), net)
    return trades.withColumn("net_pnl", net).withColumn("costs", F.col("pnl") - F.col("net_pnl"))


def drawdown_periods(equity: DataFrame, keys: Sequence[str] = (SYMBOL,), ts: str = TIMESTAMP) -> DataFrame:
    """Each stretch where ``value`` stays below its running peak, per series.

    Columns: keys, ``peak_timestamp`` and ``peak_value`` (the last bar at the
    peak before the fall), ``trough_timestamp`` and ``trough_value`` (the
    first lowest bar), ``depth`` (1 - trough / peak), ``bars`` below the peak,
    and ``recovery_timestamp``: the first bar back at or above the peak,
    NULL while the curve has not recovered.  Bars with NULL value are skipped.
    """
    keys = list(keys)
    w = series_window(keys, ts)
    cum = cumulative(w)
    v = equity.where(F.col("value").isNotNull()).select(*keys, ts, "value")
    at_peak = F.col("value") >= F.max("value").over(cum)
    marked = v.withColumn("_at_peak", at_peak).withColumn(
        "_period", F.sum(F.col("_at_peak").cast("int")).over(cum)
    )
    # A period is one bar at the peak and the bars below it that follow; the next period starts with the recovery.
    at_peak, row = F.col("_at_peak"), F.struct("value", ts)
    periods = marked.groupBy(*keys, "_period").agg(
        F.max(F.when(at_peak, row)).alias("_peak"), F.min(F.when(~at_peak, row)).alias("_trough"), F.count_if(~at_peak).alias("bars"))
    recovery = F.lead(f"_peak.{ts}").over(series_window(keys, "_period"))
    out = periods.withColumn("recovery_timestamp", recovery).where(F.col("bars") > 0)
    return out.select(
        *keys,
        F.col(f"_peak.{ts}").alias("peak_timestamp"),
        F.col("_peak.value").alias("peak_value"),
        F.col(f"_trough.{ts}").alias("trough_timestamp"),
        F.col("_trough.value").alias("trough_value"),
        (1 - F.col("_trough.value") / F.col("_peak.value")).alias("depth"),
        F.col("bars").cast("bigint"),
        "recovery_timestamp",
    )


def exposure_stats(bars: DataFrame, keys: Sequence[str] = (SYMBOL,)) -> DataFrame:
    """Per series: bars, bars holding a position, their share, and the mean bars held per closed trade.

    A trade holds from its entry bar to the bar before its exit; a position
    still open at the end counts toward exposure but not toward holding time.
    """
    holding, is_exit = F.col("position") != 0, F.col("exit_side").isNotNull()
    # Every bar belongs to one trade at most: it holds the position or closes it.
    trade = F.when(is_exit, F.col("trade_entry_ts")).otherwise(F.col("entry_ts")).alias("_trade")
    per_trade = bars.groupBy(*keys, trade).agg(
        F.count(F.lit(1)).alias("_bars"), F.count_if(holding).alias("_held"), F.count_if(is_exit).alias("_exits"))
    closed = (F.col("_exits") > 0) & (F.col("_held") > 0)
    out = per_trade.groupBy(*keys).agg(
        F.sum("_bars").alias("bars"), F.sum("_held").alias("bars_in_position"),
        F.count_if(closed).alias("closed_trades"), F.avg(F.when(closed, F.col("_held"))).alias("avg_holding_bars"))
    return out.select(
        *keys,
        F.col("bars").cast("bigint"),
        F.col("bars_in_position").cast("bigint"),
        (F.col("bars_in_position") / F.col("bars")).alias("exposure"),
        "closed_trades",
        "avg_holding_bars",
    )
