"""The indicator frame: every indicator the strategy reads, on one row per bar.

``indicator_superset`` computes, in one window pass and one recurrence pass,
the indicators for every parameter set to be evaluated (each distinct
average length, band length and volume spread length once).
``strategy_frame`` then selects each parameter set's columns; with several
sets it explodes one row per (set, bar), so a whole parameter sweep is a
single scan and shuffle of the bars instead of one per set.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.functions.series import series_window
from tickwise.operators.indicators import band_signal, ordered_lengths, rsi_from_averages
from tickwise.operators.recurrence import Cross, Deviation, Ewma, Health, Means, Wilder, smooth_series
from tickwise.schema import SYMBOL, TIMESTAMP


@dataclass(frozen=True)
class StrategyParams:
    """One parameter set of the indicator chain.

    ``rolls`` are the moving-average lengths in any order (see
    ``ordered_lengths``); ``vsa_len`` is both the score window and the health
    span, and the close average uses span ``2 * vsa_len``.
    """

    param_id: int = 1
    rolls: tuple[int, ...] = (20, 50, 200)
    bb_len: int = 20
    bb_k: float = 2.0
    vsa_len: int = 20
    rsi_len: int = 14

    @property
    def lengths(self) -> tuple[int, int, int]:
        return ordered_lengths(self.rolls)


DEFAULT_PARAMS = StrategyParams()


def params_from_rows(rows: Iterable) -> list[StrategyParams]:
    """Valid parameter sets from ``strategy_params`` rows; sets with fewer than two lengths are skipped."""
    out = []
    for r in rows:
        rolls = tuple(int(x) for x in (r["rolls"] or []) if x is not None)
        if len(rolls) < 2:
            continue
        out.append(StrategyParams(int(r["param_id"]), rolls, int(r["bb_len"]), float(r["bb_k"]),
                                  int(r["vsa_len"])))
    return out


def load_params(strategy_params: DataFrame) -> list[StrategyParams]:
    """Collects the parameter table. It is configuration: a row for each set that somebody wants tried."""
    return params_from_rows(strategy_params.select("param_id", "rolls", "bb_len", "bb_k", "vsa_len").collect())


def distinct_params(params: Sequence[StrategyParams]) -> tuple[list[StrategyParams], dict[int, int]]:
    """The sets that differ in what they compute, and for every id the lowest id of an equal set."""
    def content(p: StrategyParams) -> StrategyParams:
        return replace(p, param_id=0, rolls=p.lengths)

    first: dict[StrategyParams, StrategyParams] = {}
    for p in sorted(params, key=lambda p: p.param_id):
        first.setdefault(content(p), p)
    return list(first.values()), {p.param_id: first[content(p)].param_id for p in params}


def _pairs(params: Sequence[StrategyParams]) -> list[tuple[int, int]]:
    pairs: dict[tuple[int, int], None] = {}
    for p in params:
        f, m, s = p.lengths
        pairs[(f, m)] = None
        pairs[(m, s)] = None
    return list(pairs)


def superset_recurrences(params: Sequence[StrategyParams], resumable: bool = False) -> tuple[list[Wilder], list[Ewma]]:
    """The recurrences of the indicator superset; ``resumable`` ones also put out what a later fold goes on from."""
    n = params[0].rsi_len
    lens = sorted({p.vsa_len for p in params})

    def ewma(source: str, target: str, span: int, sign: str | None = None) -> Ewma:
        return Ewma(source, target, span, sign, f"{target}_weight" if resumable else None)

    return ([Wilder("gain", "avg_gain", n), Wilder("loss", "avg_loss", n)],
            [ewma(f"health{v}", f"hs{v}", v) for v in lens] + [ewma("close", f"cewm{2 * v}", 2 * v, f"td{2 * v}") for v in lens])


def indicator_superset(typed: DataFrame, params: Sequence[StrategyParams] = (DEFAULT_PARAMS,),
                       keys: Sequence[str] = (SYMBOL,), resume: str | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Bars with the indicators of every given parameter set.

    Window pass (one exchange by series, one sort): row number, change, gain
    and loss, spread.  Recurrence pass: ``sma{L}``, trend flags and crosses
    per length pair, ``bbsd{L}``, Wilder averages and RSI, and per volume
    spread length ``health{v}``, ``hs{v}`` (health span v), ``cewm{2v}`` and
    ``td{2v}`` (close average and its trend sign).

    Series may go on from an earlier pass: ``resume`` names a column with the recurrences' state on the last bar that
    pass saw (see ``smooth_series``). Such a series starts early enough before that bar for the windows to be full.

    ``carry`` names further columns of ``typed`` to keep.
    """
    keys = list(keys)
    w = series_window(keys)
    sma_lens = sorted({n for p in params for n in p.lengths} | {p.bb_len for p in params})
    bb_lens = sorted({p.bb_len for p in params})
    vsa_lens = sorted({p.vsa_len for p in params})
    rsi_lens = sorted({p.rsi_len for p in params})
    if len(rsi_lens) != 1:
        raise ValueError("all parameter sets must share one RSI length")
    # Only the columns the chain reads go through the window passes.
    narrow = typed.select(*keys, TIMESTAMP, "close", "volume", (F.col("high") - F.col("low")).alias("spread"),
                          *([resume] if resume else []), *carry)
    change = F.col("change")
    stage = narrow.withColumns({"rn": F.row_number().over(w), "change": F.col("close") - F.lag("close").over(w)}).withColumns(
        {
            "gain": F.when(change.isNotNull(), F.greatest(change, F.lit(0.0))),
            "loss": F.when(change.isNotNull(), -F.least(change, F.lit(0.0))),
        }
    )
    crosses = [Cross(f"sma{a}", f"sma{b}", f"flag_{a}_{b}", f"cross_{a}_{b}") for a, b in _pairs(params)]
    frames = [Means("close", "sma", tuple(sma_lens)), *crosses, *(Deviation("close", f"bbsd{n}", n) for n in bb_lens),
              *(Health("spread", "volume", f"health{v}", v) for v in vsa_lens)]
    wilders, ewmas = superset_recurrences(params, resumable=resume is not None)
    smoothed = smooth_series(stage, wilders, ewmas, keys, resume=resume, frames=frames)
    return smoothed.withColumns({"rsi": rsi_from_averages()} | {c: F.col(c).cast("int") for x in crosses for c in x.targets})


def _param_struct(p: StrategyParams, with_id: bool):
    fast, medium, slow = p.lengths
    mid, sd = F.col(f"sma{p.bb_len}"), F.col(f"bbsd{p.bb_len}")
    k = F.lit(float(p.bb_k))
    fields = [
        F.col(f"sma{fast}").alias("sma_fast"),
        F.col(f"sma{medium}").alias("sma_medium"),
        F.col(f"sma{slow}").alias("sma_slow"),
        F.col(f"flag_{fast}_{medium}").alias("signal_fast_medium"),
        F.col(f"cross_{fast}_{medium}").alias("cross_fast_medium"),
        F.col(f"flag_{medium}_{slow}").alias("signal_medium_slow"),
        F.col(f"cross_{medium}_{slow}").alias("cross_medium_slow"),
        band_signal(F.col("close"), mid - k * sd, mid + k * sd).alias("signal_bb"),
        (F.col(f"hs{p.vsa_len}") * F.col(f"td{2 * p.vsa_len}")).alias("vsa_momentum"),
        (F.col("rn") >= F.lit(slow)).alias("is_warm"),
    ]
    if with_id:
        fields.insert(0, F.lit(p.param_id).cast("bigint").alias("param_id"))
    return fields


def may_trade(p: StrategyParams) -> F.Column:
    """Whether a position may open or close on a bar of the superset: a pair of averages crossed, or the series starts."""
    fast, medium, slow = p.lengths
    turn = F.col(f"cross_{medium}_{slow}")
    return turn.isNull() | (turn != 0) | (F.col(f"cross_{fast}_{medium}") != 0)


def strategy_frame(superset: DataFrame, params: Sequence[StrategyParams] = (DEFAULT_PARAMS,),
                   keys: Sequence[str] = (SYMBOL,), explode: bool | None = None, carry: Sequence[str] = (),
                   events_only: bool = False) -> DataFrame:
    """The strategy input of each parameter set.

    Columns: keys, ``timestamp``, ``close``, ``rsi``, the set's averages
    (``sma_fast``, ``sma_medium``, ``sma_slow``), both flags and crosses,
    ``signal_bb``, ``vsa_momentum`` and ``is_warm``.  With several sets (or
    ``explode=True``) a ``param_id`` column leads and each bar appears once
    per set.  ``carry`` names further columns of the superset to keep.
    ``events_only`` leaves out a set's bars on which it can't trade (see
    ``may_trade``), before any row is repeated.
    """
    explode = len(params) > 1 if explode is None else explode
    base = [*keys, TIMESTAMP, "close", "rsi", *carry]
    if events_only:
        superset = superset.where(reduce(or_, [may_trade(p) for p in params]))
    if not explode:
        return superset.select(*base, *_param_struct(params[0], False))
    rows = [F.struct(*_param_struct(p, True)) for p in params]
    if events_only:
        rows = [F.when(may_trade(p), row) for p, row in zip(params, rows, strict=True)]
    sets = F.explode(F.array_compact(F.array(*rows)) if events_only else F.array(*rows)).alias("_p")
    exploded = superset.select(*base, sets).select(*base, "_p.*")
    return exploded.select("param_id", *[c for c in exploded.columns if c != "param_id"])
