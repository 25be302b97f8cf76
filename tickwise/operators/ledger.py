"""Positions, trade log, closed trades and equity, as window operators.

The entry/exit rule looks sequential but reduces to windows, because a
position always ends when its regime run ends:

* bars are grouped into runs of equal regime; a run holds at most one entry,
  and a position opened in a run closes on the first bar of the next run;
* a run ends holding a position (``held``) when a bar other than its first
  is a candidate, and ends flat when no bar is.  If only its first bar is a
  candidate, it holds exactly when the previous run did not, because that
  first bar is the previous position's exit bar and cannot open a new one;
* so ``held`` is the latest such decided run's value, flipped once for each
  first-bar-only run since: a running ``last`` plus a parity count.

Every window is partitioned by the series keys (or keys plus run), so after
the series exchange the whole ledger adds sorts but no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.series import cumulative, series_window
from tickwise.schema import SYMBOL, TIMESTAMP

DEFAULT_CAPITAL = 10000.0


def positions(df: DataFrame, capital: float = DEFAULT_CAPITAL, keys: Sequence[str] = (SYMBOL,),
              ts: str = TIMESTAMP) -> DataFrame:
    """Runs the entry and exit rule over each series.

    Needs ``regime`` (+1/-1), ``candidate`` (+1/-1/0, only on the regime's
    side) and ``close``.  Starting flat: when flat, a candidate opens its side
    at the bar's close with ``qty = capital / close``; when holding, the
    first bar whose regime differs closes the position at its close, and
    that bar never opens another; candidates while holding are ignored; a
    position open at the end stays open.

    Adds ``position`` (side held after the bar), ``entry_price``, ``qty``
    (NULL when flat), ``entry_ts``, ``run_start`` and ``exit_side`` (the side
    closed on this bar, NULL when none), which the ledger operators use.
    """
    keys = list(keys)
    w = series_window(keys, ts)
    cum = cumulative(w)
    run = Window.partitionBy(*keys, "_run").orderBy(ts).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cand = F.col("candidate") != 0
    prev_regime = F.lag("regime").over(w)
    step1 = df.withColumn("run_start", prev_regime.isNull() | (prev_regime != F.col("regime"))).withColumn(
        "_run", F.sum(F.col("run_start").cast("int")).over(cum)
    )
    step2 = step1.withColumns(
        {
            "_first_cand_ts": F.min(F.when(cand, F.col(ts))).over(run),
            "_later_ts": F.min(F.when(cand & ~F.col("run_start"), F.col(ts))).over(run),
        }
    )
    later = F.col("_later_ts").isNotNull()
    first_only = ~later & F.col("_first_cand_ts").isNotNull()
    start = F.col("run_start")
    # Flip runs so far, and the latest decided ("anchor") run's value and flip count.
    step3 = step2.withColumn("_flips", F.sum(F.when(start & first_only, 1).otherwise(0)).over(cum))
    anchor = F.when(start & ~first_only, F.struct(F.col("_flips").alias("f"), later.alias("v")))
    step3b = step3.withColumn("_anchor", F.last(anchor, ignorenulls=True).over(cum)).withColumn(
        "_anchor_flips", F.col("_flips") - F.coalesce(F.col("_anchor.f"), F.lit(0))
    )
    anchor_v = F.coalesce(F.col("_anchor.v"), F.lit(False))
    odd = (F.col("_anchor_flips") % 2) == 1
    step4 = step3b.withColumn("_held", anchor_v != odd)
    step5 = step4.withColumn("_prev_held_at", F.when(start, F.coalesce(F.lag("_held").over(w), F.lit(False))))
    step6 = step5.withColumn("_prev_held", F.last("_prev_held_at", ignorenulls=True).over(cum))
    entry_ts = F.when(
        F.col("_held"), F.when(F.col("_prev_held"), F.col("_later_ts")).otherwise(F.col("_first_cand_ts"))
    )
    step7 = step6.withColumn("entry_ts", entry_ts).withColumn(
        "position",
        F.when(F.col("entry_ts").isNotNull() & (F.col(ts) >= F.col("entry_ts")), F.col("regime")).otherwise(
            F.lit(0)
        ),
    )
    entry_close = F.last(F.when(F.col(ts) == F.col("entry_ts"), F.col("close")), ignorenulls=True).over(cum)
    step8 = step7.withColumn("entry_price", F.when(F.col("position") != 0, entry_close)).withColumn(
        "qty", F.lit(float(capital)) / F.col("entry_price")
    ).withColumn("entry_ts", F.when(F.col("position") != 0, F.col("entry_ts")))
    exit_side = F.when(start & F.col("_prev_held"), -F.col("regime"))
    out = step8.withColumn("exit_side", exit_side)
    return out.drop(
        "_run", "_first_cand_ts", "_later_ts", "_flips", "_anchor", "_anchor_flips", "_held",
        "_prev_held_at", "_prev_held",
    )


def ledger_events(pos: DataFrame, keys: Sequence[str] = (SYMBOL,), ts: str = TIMESTAMP) -> DataFrame:
    """Adds, on exit bars, the closed trade: ``pnl``, ``trade_entry_ts``, ``trade_side``.

    ``pnl = (exit close - entry price) * qty * side``; NULL when the exit close is NULL.
    """
    w = series_window(keys, ts)
    is_exit = F.col("exit_side").isNotNull()
    return pos.withColumns(
        {
            "pnl": F.when(
                is_exit,
                (F.col("close") - F.lag("entry_price").over(w)) * F.lag("qty").over(w) * F.col("exit_side"),
            ),
            "trade_entry_ts": F.when(is_exit, F.lag("entry_ts").over(w)),
            "trade_entry_price": F.when(is_exit, F.lag("entry_price").over(w)),
            "trade_qty": F.when(is_exit, F.lag("qty").over(w)),
            "trade_side": F.when(is_exit, F.col("exit_side")),
        }
    )


def trade_log(events: DataFrame, keys: Sequence[str] = (SYMBOL,), ts: str = TIMESTAMP) -> DataFrame:
    """One row per buy, short, sell or cover: ``action``, ``price``, ``qty`` (entries), ``pnl`` (exits)."""
    is_entry = (F.col("entry_ts") == F.col(ts)) & (F.col("position") != 0)
    is_exit = F.col("exit_side").isNotNull()
    action = (
        F.when(is_entry & (F.col("position") == 1), F.lit("buy"))
        .when(is_entry, F.lit("short"))
        .when(is_exit & (F.col("exit_side") == 1), F.lit("sell"))
        .when(is_exit, F.lit("cover"))
    )
    return events.where(is_entry | is_exit).select(
        *keys,
        ts,
        action.alias("action"),
        F.col("close").alias("price"),
        F.when(is_entry, F.col("qty")).alias("qty"),
        F.when(is_exit, F.col("pnl")).alias("pnl"),
    )


def closed_trades(events: DataFrame, capital: float = DEFAULT_CAPITAL, keys: Sequence[str] = (SYMBOL,),
                  ts: str = TIMESTAMP) -> DataFrame:
    """One row per closed trade at its exit bar: entry time, side, pnl and return on capital."""
    return events.where(F.col("exit_side").isNotNull()).select(
        *keys,
        ts,
        F.col("trade_entry_ts").alias("entry_timestamp"),
        F.col("trade_side").cast("int").alias("side"),
        F.col("pnl"),
        (F.col("pnl") / F.lit(float(capital))).alias("return"),
    )


def equity_curve(events: DataFrame, capital: float = DEFAULT_CAPITAL, keys: Sequence[str] = (SYMBOL,),
                 ts: str = TIMESTAMP) -> DataFrame:
    """Adds ``value``: capital plus realized pnl so far plus the open position marked at the close.

    A NULL pnl makes this and every later value of the series NULL; a NULL
    close while holding makes that bar's value NULL.
    """
    cum = cumulative(series_window(keys, ts))
    is_exit = F.col("exit_side").isNotNull()
    realized = F.coalesce(F.sum("pnl").over(cum), F.lit(0.0))
    poisoned = F.sum(F.when(is_exit & F.col("pnl").isNull(), 1).otherwise(0)).over(cum) > 0
    unrealized = F.when(
        F.col("position") != 0, (F.col("close") - F.col("entry_price")) * F.col("qty") * F.col("position")
    ).otherwise(F.lit(0.0))
    value = F.when(~poisoned, F.lit(float(capital)) + realized + unrealized)
    return events.withColumn("value", value)
