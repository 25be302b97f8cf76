"""The backtest chain as one plan: indicators, layered signals, positions, ledger."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.series import by_series
from tickwise.operators.frame import DEFAULT_PARAMS, StrategyParams, indicator_superset, strategy_frame
from tickwise.operators.ledger import DEFAULT_CAPITAL, equity_curve, ledger_events, positions
from tickwise.operators.strategy import entry_signals
from tickwise.schema import SYMBOL


@dataclass
class BacktestBars:
    """Every bar of every series with signals, position, closed trade and equity.

    ``keys`` name a series: ``[symbol]``, or ``[param_id, symbol]`` in a sweep.
    """

    bars: DataFrame
    keys: list[str]


def event_bars(signals: DataFrame) -> DataFrame:
    """Only the bars where the ledger can change: a regime run's first bar or an entry candidate.

    A position opens only on a candidate and closes only on the first bar of
    the next regime run, so the trades of this reduced series equal those of
    the full one.  The regime changes exactly where ``cross_medium_slow`` is
    non-zero, and a series' first row has no cross, so no window is needed.
    """
    c = F.col("cross_medium_slow")
    return signals.where(c.isNull() | (c != 0) | (F.col("candidate") != 0))


def default_signals(typed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Every bar with the default strategy's indicators, layers and candidate, and the columns ``carry`` of ``typed``."""
    return entry_signals(strategy_frame(indicator_superset(typed, carry=carry), carry=carry))


def backtest_bars(typed: DataFrame, params: Sequence[StrategyParams] = (DEFAULT_PARAMS,),
                  capital: float = DEFAULT_CAPITAL, explode: bool | None = None,
                  events_only: bool = False, series: DataFrame | None = None) -> BacktestBars:
    """Runs the whole chain for each symbol (and parameter set) alone.

    Exchanges: one by series for the windows and recurrences, one after the
    recurrence pass for the ledger windows.  With several parameter sets, the
    indicators are computed once per bar for all sets.  With ``events_only``
    the ledger runs on ``event_bars`` alone: trades are unchanged, but only
    those bars are shuffled and the per-bar equity covers only them.
    ``series`` may list the series to trade (their keys), all by default.
    """
    params = list(params)
    explode = len(params) > 1 if explode is None else explode
    superset = indicator_superset(typed, params, (SYMBOL,))
    frame = strategy_frame(superset, params, (SYMBOL,), explode, events_only=events_only)
    keys = ["param_id", SYMBOL] if explode else [SYMBOL]
    signals = entry_signals(frame)
    if events_only:
        signals = event_bars(signals)
    if series is not None:
        signals = signals.join(series, keys, "left_semi")
    # The recurrence pass hides the symbol partitioning from the planner;
    # the ledger windows need it again.
    signals = by_series(signals, [SYMBOL])
    events = ledger_events(positions(signals, capital, keys), keys)
    return BacktestBars(equity_curve(events, capital, keys), keys)


def closed_trade_rows(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exit bars only, with the trade's entry, side, qty and pnl."""
    return bars.where(F.col("exit_side").isNotNull()).select(
        *keys, "timestamp", "close", "pnl", "trade_entry_ts", "trade_entry_price", "trade_qty", "trade_side"
    )
