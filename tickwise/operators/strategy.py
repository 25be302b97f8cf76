"""Layered entry rule: regime, trigger, timing filter, conviction, candidate.

All layers are row-local projections over the indicator frame (no windows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.series import is_true

# RSI bounds of the timing filter: a long needs RSI below the upper one, a
# short RSI above the lower one, unless the band signal allows the entry.
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0


def regime(df: DataFrame) -> DataFrame:
    """Adds ``regime``: +1 when ``signal_medium_slow`` is 1, otherwise -1 (also in warm-up)."""
    return df.withColumn(
        "regime", F.when(F.col("signal_medium_slow") == 1, F.lit(1)).otherwise(F.lit(-1))
    )


def trigger(df: DataFrame) -> DataFrame:
    """Adds ``trigger_long`` / ``trigger_short``: the fast/medium cross is +1 / -1."""
    c = F.col("cross_fast_medium")
    return df.withColumns({"trigger_long": is_true(c == 1), "trigger_short": is_true(c == -1)})


def timing_filter(df: DataFrame) -> DataFrame:
    """Adds ``timing_long`` and ``timing_short``.

    A long passes when RSI is below 70 **or** the band signal is +1; a short
    when RSI is above 30 or the band signal is -1.  The band can only allow
    an entry that RSI would block; a NULL RSI leaves the band to decide.
    """
    r, b = F.col("rsi"), F.col("signal_bb")
    return df.withColumns(
        {
            "timing_long": is_true(r < RSI_OVERBOUGHT) | is_true(b == 1),
            "timing_short": is_true(r > RSI_OVERSOLD) | is_true(b == -1),
        }
    )


def conviction(df: DataFrame) -> DataFrame:
    """Adds ``conviction_long`` (momentum > 0) and ``conviction_short`` (< 0); NULL passes neither."""
    m = F.col("vsa_momentum")
    return df.withColumns({"conviction_long": is_true(m > 0), "conviction_short": is_true(m < 0)})


def candidate_expr():
    """+1, -1 or 0 from the four layers; a NULL or non-positive close is never a candidate."""
    priced = is_true(F.col("close") > 0)
    long_ = (F.col("regime") == 1) & F.col("trigger_long") & F.col("timing_long") & F.col("conviction_long")
    short = (F.col("regime") == -1) & F.col("trigger_short") & F.col("timing_short") & F.col(
        "conviction_short"
    )
    return F.when(priced & long_, F.lit(1)).when(priced & short, F.lit(-1)).otherwise(F.lit(0))


def entry_signals(df: DataFrame) -> DataFrame:
    """Adds every layer and ``candidate``: the side all layers agree on, else 0."""
    layered = conviction(timing_filter(trigger(regime(df))))
    return layered.withColumn("candidate", candidate_expr())
