"""Jobs that judge the strategy as a whole: one shared account, its luck, its layers, its signals, stops, and simply holding instead.

All take the symbols to trade (every stored one by default) and the starting capital.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.series import by_series, series_window
from tickwise.operators import account
from tickwise.operators import metrics as m
from tickwise.operators.confirmation import ALIGNMENTS, trend_alignment, trends
from tickwise.operators.frame import DEFAULT_PARAMS, StrategyParams, indicator_superset, strategy_frame
from tickwise.operators.ledger import DEFAULT_CAPITAL, closed_trades, ledger_events, positions
from tickwise.operators.stops import STOP, STOP_PERCENTS, stopped_trade_log
from tickwise.operators.strategy import RSI_OVERBOUGHT, RSI_OVERSOLD, entry_signals
from tickwise.plans.backtest import backtest_bars, closed_trade_rows, default_signals
from tickwise.plans.common import stored, typed
from tickwise.schema import SYMBOL, TIMESTAMP
from tickwise.session import Workspace
from tickwise.sources.candles import resample_candles

HOURS_A_YEAR = 8760


def shared_account_backtest(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, capital: float = DEFAULT_CAPITAL,
                            slots: int = account.DEFAULT_SLOTS) -> DataFrame:
    """Every position of one account that trades all symbols; also writes the account's value at every bar time."""
    ws = Workspace(spark)
    signals = ws.write(default_signals(typed(spark, root, symbols)).select(SYMBOL, TIMESTAMP, "close", "regime", "candidate"), "signals")
    trades = ws.write(account.shared_account(signals, capital, slots), "trades")
    ws.write(account.account_value(signals, trades, capital), "account_value")
    return trades


def account_risk_simulation(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, capital: float = DEFAULT_CAPITAL,
                            slots: int = account.DEFAULT_SLOTS) -> DataFrame:
    """How far luck could have carried the shared account: its end and drawdown over randomly redrawn trades."""
    return account.account_risk(shared_account_backtest(spark, root, symbols, capital, slots), capital, slots)


def layer_contribution(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, capital: float = DEFAULT_CAPITAL) -> DataFrame:
    """Each symbol's trades with the regime alone, then with trigger, timing and conviction added in turn."""
    side = F.col("regime")
    agree = [F.lit(True)] + [F.when(side == 1, F.col(f"{layer}_long")).otherwise(F.col(f"{layer}_short"))
                             for layer in ("trigger", "timing", "conviction")]
    passed, variants = F.col("close") > 0, []
    for n, layer in enumerate(agree, 1):
        passed = passed & layer
        variants.append(F.struct(F.lit(n).alias("layers"), F.when(passed, side).otherwise(0).alias("candidate")))
    signals = default_signals(typed(spark, root, symbols)).select(SYMBOL, TIMESTAMP, "close", "regime", F.inline(F.array(*variants)))
    keys = [SYMBOL, "layers"]
    traded = ledger_events(positions(by_series(signals), capital, keys), keys)
    closed = F.col("exit_side").isNotNull()
    pnl = F.when(closed, F.col("pnl"))
    # One aggregate over all bars, so that symbols without trades stay and the chain runs once.
    found = traded.groupBy(*keys).agg(
        F.count_if(F.col("candidate") != 0).alias("candidates"), F.count_if(closed).alias("total_trades"), F.sum(pnl).alias("pnl_sum"),
        F.count_if(pnl > 0).alias("wins"), F.count_if(pnl <= 0).alias("losses"), F.sum(F.when(pnl > 0, pnl)).alias("win_sum"),
        F.sum(F.when(pnl <= 0, pnl)).alias("loss_sum"))
    return m.statistics(found, capital).select(*keys, "candidates", "total_trades", "win_rate", "avg_win", "avg_loss", "expectancy")


def strategy_vs_holding(spark: SparkSession, root: str, symbols: Sequence[str] | None = None) -> DataFrame:
    """The strategy's hourly returns beside those of holding each symbol all the time, in sum and per unit of risk."""
    w = series_window()
    before = F.lag("close").over(w)
    bars = backtest_bars(typed(spark, root, symbols)).bars.select(
        SYMBOL, F.when(before > 0, F.col("close") / before - 1).alias("hold"), F.lag("position").over(w).alias("side"))
    bars = bars.withColumn("strategy", F.col("hold") * F.col("side"))

    def sharpe(column: str) -> F.Column:
        varies = (F.count(column) > 1) & (F.min(column) != F.max(column))
        return F.when(varies, F.avg(column) / F.stddev_samp(column) * HOURS_A_YEAR**0.5).alias(f"{column}_sharpe")

    return bars.groupBy(SYMBOL).agg(
        F.count("hold").alias("bars"), F.sum("strategy").alias("strategy_return"), F.sum("hold").alias("hold_return"),
        sharpe("strategy"), sharpe("hold"))


HORIZONS = (1, 24, 168)


def signal_kinds() -> dict[str, F.Column]:
    """When a bar of the strategy frame carries each kind of signal."""
    cross, trigger, rsi, band, entry = (F.col(c) for c in ("cross_medium_slow", "cross_fast_medium", "rsi", "signal_bb", "candidate"))
    return {"any": F.lit(True), "golden": cross == 1, "death": cross == -1, "trigger_long": trigger == 1, "trigger_short": trigger == -1,
            "overbought": rsi >= RSI_OVERBOUGHT, "oversold": rsi <= RSI_OVERSOLD, "below_band": band == 1, "above_band": band == -1,
            "entry_long": entry == 1, "entry_short": entry == -1}


def signal_outcomes(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, params: StrategyParams = DEFAULT_PARAMS,
                    horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """What prices did after each kind of signal, some bars later, beside the average bar; over all symbols together.

    Bars count once all averages are defined on them and on the bar before, so that no cross comes from warm-up.
    """
    w = series_window()
    frame = by_series(entry_signals(strategy_frame(indicator_superset(typed(spark, root, symbols), [params]), [params])))
    warm = F.col("sma_fast").isNotNull() & F.col("sma_medium").isNotNull() & F.col("sma_slow").isNotNull()
    outcome = {f"_{h}": F.when(F.col("close") > 0, F.lead("close", h).over(w) / F.col("close") - 1) for h in horizons}
    bars = frame.withColumns(outcome | {"_warm": warm, "_was_warm": F.lag(warm, 1, False).over(w)}).where("_warm AND _was_warm")
    kinds = signal_kinds()
    carried = F.array_compact(F.array(*[F.when(is_one, name) for name, is_one in kinds.items()]))
    figures = [F.struct(F.lit(h).alias("horizon"), F.count(f"_{h}").alias("events"), F.avg(f"_{h}").alias("mean_return"),
                        F.avg((F.col(f"_{h}") > 0).cast("double")).alias("up_share")) for h in horizons]
    found = bars.select(F.explode(carried).alias("signal"), *outcome).groupBy("signal").agg(F.array(*figures).alias("_found"))
    none = F.array(*[F.struct(F.lit(h).alias("horizon"), F.lit(0).cast("bigint").alias("events"), F.lit(None).cast("double").alias("mean_return"),
                              F.lit(None).cast("double").alias("up_share")) for h in horizons])
    names = spark.createDataFrame([(name,) for name in kinds], "signal string")
    return names.join(found, "signal", "left").select("signal", F.inline(F.coalesce("_found", none)))


def stop_loss_backtest(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, capital: float = DEFAULT_CAPITAL,
                       percents: Sequence[int] = STOP_PERCENTS) -> DataFrame:
    """What a protective stop does to the strategy: each symbol's statistics under every stop level, 0 being no stop.

    Also writes the trade log of all levels, in which ``reason`` tells stops from regime exits.
    """
    signals = default_signals(typed(spark, root, symbols), carry=["open", "high", "low"])
    log = Workspace(spark).write(stopped_trade_log(signals, percents, capital), "stopped_trade_log")
    keys = [SYMBOL, "stop_pct"]
    exits = log.where(F.col("reason").isNotNull())
    stops = exits.groupBy(*keys).agg(F.count_if(F.col("reason") == STOP).alias("stopped_trades"), F.min("pnl").alias("worst_pnl"))
    levels = F.explode(F.array(*map(F.lit, percents))).alias("stop_pct")
    series = stored(spark, root, symbols).select(SYMBOL).distinct().select(SYMBOL, levels)
    found = series.join(m.trade_aggregates(exits, keys), keys, "left").join(stops, keys, "left")
    return m.statistics(found, capital).select(
        *keys, "total_trades", F.coalesce("stopped_trades", F.lit(0)).cast("bigint").alias("stopped_trades"),
        "win_rate", "avg_win", "avg_loss", "expectancy", "worst_pnl")


def trend_confirmation(spark: SparkSession, root: str, symbols: Sequence[str] | None = None, capital: float = DEFAULT_CAPITAL,
                       intervals: Sequence[str] = ("4h", "1d")) -> DataFrame:
    """Whether trades do better when the trend of a longer interval pointed the same way at entry; over all symbols."""
    bars = typed(spark, root, symbols)
    trades = closed_trades(backtest_bars(bars, capital=capital, events_only=True).bars, capital)
    aligned = trend_alignment(trades, trends(resample_candles(bars, intervals)), intervals)
    keys = ["interval", "alignment"]
    every = spark.createDataFrame([(i, a) for i in intervals for a in ALIGNMENTS], "interval string, alignment string")
    found = every.join(m.trade_aggregates(aligned, keys), keys, "left")
    return m.statistics(found, capital).select(*keys, "total_trades", "win_rate", "avg_win", "avg_loss", "expectancy")
