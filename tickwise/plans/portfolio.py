"""Portfolio equity: every symbol's latest equity summed at each bar time.

Each symbol contributes its capital until its first bar, then the value of
its latest bar.  Instead of pairing every time with every symbol, each bar
emits the change of its symbol's contribution, and a running sum over time
adds the changes up.  The running sum is blocked by month: per-month totals
are summed in a (tiny) month table, and each month's rows are summed in
their own window partition, so no single task holds all times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.schema import SYMBOL, TIMESTAMP


def portfolio_value(bars: DataFrame, capital: float, n_symbols: int) -> DataFrame:
    """One row per distinct bar time: ``total_value`` (NULL while any contribution is NULL), ``symbols_started``.

    ``n_symbols`` is the number of symbols in the portfolio, each starting with ``capital``.
    """
    cap = float(capital)
    w = Window.partitionBy(SYMBOL).orderBy(TIMESTAMP)
    contrib = F.coalesce(F.col("value"), F.lit(0.0))
    missing = F.col("value").isNull().cast("int")
    prev_c = F.lag(contrib, 1, cap).over(w)
    prev_m = F.lag(missing, 1, 0).over(w)
    first = F.lag(TIMESTAMP).over(w).isNull().cast("int")
    deltas = bars.select(
        TIMESTAMP, (contrib - prev_c).alias("_dv"), (missing - prev_m).alias("_dm"), first.alias("_ds")
    )
    per_time = deltas.groupBy(TIMESTAMP).agg(
        F.sum("_dv").alias("_dv"), F.sum("_dm").alias("_dm"), F.sum("_ds").alias("_ds")
    ).withColumn("_month", F.date_trunc("month", TIMESTAMP))
    month_tot = per_time.groupBy("_month").agg(
        F.sum("_dv").alias("_mv"), F.sum("_dm").alias("_mm"), F.sum("_ds").alias("_ms")
    )
    before = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)
    offsets = month_tot.select(
        "_month",
        F.coalesce(F.sum("_mv").over(before), F.lit(0.0)).alias("_ov"),
        F.coalesce(F.sum("_mm").over(before), F.lit(0)).alias("_om"),
        F.coalesce(F.sum("_ms").over(before), F.lit(0)).alias("_os"),
    )
    within = Window.partitionBy("_month").orderBy(TIMESTAMP).rowsBetween(Window.unboundedPreceding, 0)
    run = per_time.join(offsets, "_month").select(
        TIMESTAMP,
        (F.col("_ov") + F.sum("_dv").over(within)).alias("_v"),
        (F.col("_om") + F.sum("_dm").over(within)).alias("_m"),
        (F.col("_os") + F.sum("_ds").over(within)).alias("_s"),
    )
    total = F.when(F.col("_m") == 0, F.lit(n_symbols * cap) + F.col("_v"))
    return run.select(TIMESTAMP, total.alias("total_value"), F.col("_s").cast("bigint").alias("symbols_started"))
