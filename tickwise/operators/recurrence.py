"""Ordered recurrences over a series: Wilder smoothing and exponential averages, and means and deviations of its last values.

A recurrence feeds each output into the next, which no window frame can express. Spark shuffles and sorts the rows by
series, and a Python task folds them batch by batch: between batches it keeps only the last values, so a series may be
of any length. All recurrences of a series run in this one pass. Means and deviations of the last n values need those values
only, and numpy finds them for a whole batch at once, where a window frame would visit n rows for every bar.

The last values are also all that is needed to continue: a fold that is given them on some row goes on from there as if
it had seen every row before (``resume``).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwise.functions.series import series_window
from tickwise.schema import SYMBOL, TIMESTAMP

_ORDER = "_fold_order"
# Frame values held at once while deviations are computed, however long the frames are.
FRAME_VALUES = 1_000_000
SQRT2 = math.sqrt(2.0)
# Units in which values may be whole numbers, as parts of 1; the last one serves for all values.
UNITS = (1, 10**2, 10**4, 10**6, 10**8, 10**10)
LAST_UNIT = 10**18
# Whole numbers up to the first are exact in a double; decimals of up to 15 digits are told apart by it.
EXACT_WHOLE = 2**53
FIFTEEN_DIGITS = 10**15


@dataclass(frozen=True)
class Means:
    """Mean of the last ``n`` values of ``source`` into ``{prefix}{n}``, for every ``n`` in ``lengths``.

    NULL unless all ``n`` exist. Values are summed exactly, as decimals, and a mean is rounded once, so means that are equal
    compare equal, whatever their lengths. The mean of equal values is that value.
    """

    source: str
    prefix: str
    lengths: tuple[int, ...]

    @property
    def sources(self) -> list[str]:
        return [self.source]

    @property
    def targets(self) -> list[str]:
        return [f"{self.prefix}{n}" for n in self.lengths]

    @property
    def state(self) -> list[str]:
        """Nothing: a later fold is given the last rows again."""
        return []

    def fold(self) -> _MeansFold:
        return _MeansFold(self.lengths)


@dataclass(frozen=True)
class Cross:
    """Whether ``fast`` is above ``slow``, 1 or 0, into ``flag``, and its change since the row before into ``cross``.

    An undefined value is above nothing. The first row has no change.
    """

    fast: str
    slow: str
    flag: str
    cross: str

    @property
    def sources(self) -> list[str]:
        return [self.fast, self.slow]

    @property
    def targets(self) -> list[str]:
        return [self.flag, self.cross]

    @property
    def state(self) -> list[str]:
        """Nothing: a later fold is given the last rows again."""
        return []

    def fold(self) -> _CrossFold:
        return _CrossFold()


@dataclass(frozen=True)
class Deviation:
    """Sample standard deviation (divisor n - 1) of the last ``n`` values of ``source`` into ``target``.

    NULL unless all ``n`` exist; exactly 0 when they are equal.
    """

    source: str
    target: str
    n: int

    @property
    def sources(self) -> list[str]:
        return [self.source]

    @property
    def targets(self) -> list[str]:
        return [self.target]

    @property
    def state(self) -> list[str]:
        """Nothing: a later fold is given the last rows again."""
        return []

    def fold(self) -> _DeviationFold:
        return _DeviationFold(self.n)


@dataclass(frozen=True)
class Health:
    """Bar health into ``target``: the scores of ``spread`` and ``volume`` together, over the square root of 2.

    A score is the distance from the mean of the last ``n`` values, in sample standard deviations. Health is NULL unless
    all ``n`` values of both exist, and when those of one are all equal.
    """

    spread: str
    volume: str
    target: str
    n: int

    @property
    def sources(self) -> list[str]:
        return [self.spread, self.volume]

    @property
    def targets(self) -> list[str]:
        return [self.target]

    @property
    def state(self) -> list[str]:
        """Nothing: a later fold is given the last rows again."""
        return []

    def fold(self) -> _HealthFold:
        return _HealthFold(self.n)


@dataclass(frozen=True)
class Wilder:
    """Wilder smoothing of ``source`` into ``target`` with length ``n``.

    Row n + 1 (1-based) is the mean of the non-NULL inputs of rows 2 to
    n + 1; after that each value is ``((n - 1) * previous + x) / n``.  A NULL
    input after the seed makes every later value NULL.  Rows before the seed,
    and every row of a series shorter than n + 1 rows, are NULL.
    """

    source: str
    target: str
    n: int = 14

    @property
    def sources(self) -> list[str]:
        return [self.source]

    @property
    def targets(self) -> list[str]:
        return [self.target]

    @property
    def state(self) -> list[str]:
        """The outputs that let a later fold go on after a row, once the seed is passed."""
        return [self.target]

    def fold(self) -> _WilderFold:
        return _WilderFold(self.n)


@dataclass(frozen=True)
class Ewma:
    """Unadjusted exponential mean of ``source`` into ``target``.

    ``alpha = 2 / (span + 1)``.  NULL until the first non-NULL input, which
    it equals; a NULL input repeats the last value.  At the next input, g rows
    after the last one, the value is ``(d * previous + alpha * x) / (d + alpha)``
    with ``d = (1 - alpha) ** g``.  If ``sign_target`` is set, it receives the
    sign of the one-row change of the average (NULL on the first row), and
    ``weight_target`` the weight ``(1 - alpha) ** (g - 1)`` that the average
    still has after the row.
    """

    source: str
    target: str
    span: float
    sign_target: str | None = None
    weight_target: str | None = None

    @property
    def sources(self) -> list[str]:
        return [self.source]

    @property
    def targets(self) -> list[str]:
        return [t for t in (self.target, self.sign_target, self.weight_target) if t]

    @property
    def state(self) -> list[str]:
        """The outputs that let a later fold go on after a row; needs ``weight_target``."""
        return [self.target, self.weight_target]

    def fold(self) -> _EwmaFold:
        return _EwmaFold(self.span, bool(self.sign_target), bool(self.weight_target))


def _as_whole(values: np.ndarray, longest: int) -> tuple[np.ndarray, int]:
    """Values as whole numbers of some unit, in which ``longest`` of them add up exactly."""
    limit = min(EXACT_WHOLE // longest, FIFTEEN_DIGITS)
    with np.errstate(over="ignore"):
        for unit in UNITS:
            whole = np.rint(values * unit)
            if np.abs(whole).max(initial=0.0) > limit:
                break
            if (whole / unit == values).all():
                return whole.astype(np.int64), unit
    # Python's integers have room for everything.
    shifted = (Decimal(repr(v)).scaleb(18).to_integral_value(ROUND_HALF_UP) for v in values.tolist())
    return np.array([*map(int, shifted)], dtype=object), LAST_UNIT


class _MeansFold:
    def __init__(self, lengths: Sequence[int]):
        self.lengths, self.tail = lengths, np.full(max(lengths), math.nan)

    def resume(self, state: list[float]) -> None:
        pass

    def run(self, x: np.ndarray) -> list[np.ndarray]:
        values = np.concatenate([self.tail, x])
        longest, self.tail = len(self.tail), values[len(x):]
        known = np.isfinite(values)
        whole, unit = _as_whole(np.where(known, values, 0.0), longest)
        # Running totals; those of a frame are the difference of two.
        total, present = np.cumsum(whole), np.cumsum(known)
        changed = np.cumsum(np.diff(values, prepend=math.nan) != 0)
        found = []
        for n in self.lengths:
            before = slice(longest - n, len(values) - n)
            mean = ((total[longest:] - total[before]) / (n * unit)).astype(float)
            flat = changed[longest:] == changed[longest - n + 1: len(values) - n + 1]
            found.append(np.where(present[longest:] - present[before] == n, np.where(flat, x, mean), math.nan))
        return found


class _CrossFold:
    def __init__(self):
        self.before = math.nan

    def resume(self, state: list[float]) -> None:
        pass

    def run(self, fast: np.ndarray, slow: np.ndarray) -> list[np.ndarray]:
        flags = np.concatenate([[self.before], fast > slow])
        self.before = flags[-1]
        return [flags[1:], np.diff(flags)]


class _Frames:
    """The last ``n`` values at every row of a series that arrives in parts."""

    def __init__(self, n: int):
        self.n, self.tail = n, np.full(n - 1, math.nan)

    def moments(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean and sample deviation of every row's frame; NaN where a value is missing."""
        n = self.n
        values = np.concatenate([self.tail, x])
        self.tail = values[len(x):]
        mean, deviation = np.empty(len(x)), np.empty(len(x))
        step = max(FRAME_VALUES // n, 1)
        with np.errstate(all="ignore"):
            for a in range(0, len(x), step):
                frames = np.lib.stride_tricks.sliding_window_view(values[a: a + step + n - 1], n).T
                mean[a: a + step] = center = frames.mean(axis=0)
                spread = np.sqrt(((frames - center) ** 2).sum(axis=0) / (n - 1))
                deviation[a: a + step] = np.where((frames == frames[0]).all(axis=0), 0.0, spread)
        return mean, deviation


class _DeviationFold:
    def __init__(self, n: int):
        self.frames = _Frames(n)

    def resume(self, state: list[float]) -> None:
        pass

    def run(self, x: np.ndarray) -> list[np.ndarray]:
        return [self.frames.moments(x)[1]]


class _HealthFold:
    def __init__(self, n: int):
        self.frames = [_Frames(n), _Frames(n)]

    def resume(self, state: list[float]) -> None:
        pass

    def run(self, *sources: np.ndarray) -> list[np.ndarray]:
        scores = []
        for x, frames in zip(sources, self.frames, strict=True):
            mean, deviation = frames.moments(x)
            scores.append((x - mean) / np.where(deviation == 0, math.nan, deviation))
        return [(scores[0] + scores[1]) / SQRT2]


class _WilderFold:
    def __init__(self, n: int):
        self.n, self.seen, self.total, self.valid, self.y = n, 0, 0.0, 0, math.nan

    def resume(self, state: list[float]) -> None:
        (self.y,), self.seen = state, self.n + 1

    def run(self, values: np.ndarray) -> list[list[float]]:
        x = values.tolist()
        out = [math.nan] * len(x)
        n, y = self.n, self.y
        seeding = min(max(n + 1 - self.seen, 0), len(x))
        for i in range(seeding):
            if self.seen > 0 and x[i] == x[i]:
                self.total += x[i]
                self.valid += 1
            self.seen += 1
            if self.seen == n + 1:
                # Mean of the defined values; NaN when there are none.
                out[i] = y = self.total / self.valid if self.valid else math.nan
        for i in range(seeding, len(x)):
            out[i] = y = (y * (n - 1) + x[i]) / n
        self.y = y
        return [out]


class _EwmaFold:
    def __init__(self, span: float, with_sign: bool, with_weight: bool):
        self.alpha = 1.0 / (1.0 + (span - 1.0) / 2.0)
        self.with_sign, self.with_weight = with_sign, with_weight
        self.y, self.old = math.nan, 1.0

    def resume(self, state: list[float]) -> None:
        self.y, self.old = state

    def run(self, values: np.ndarray) -> list[list[float]]:
        x = values.tolist()
        alpha, keep = self.alpha, 1.0 - self.alpha
        before, y, old = self.y, self.y, self.old
        out, weights = [math.nan] * len(x), []
        for i, cur in enumerate(x):
            if y == y:
                old *= keep
                if cur == cur:
                    if y != cur:
                        y = (old * y + alpha * cur) / (old + alpha)
                    old = 1.0
            elif cur == cur:
                y = cur
            out[i] = y
            if self.with_weight:
                weights.append(old)
        self.y, self.old = y, old
        found = [out]
        if self.with_sign:
            found.append(np.sign(np.diff(np.array([before, *out]))))
        return found + ([weights] if self.with_weight else [])


def _numbers(column: pa.Array) -> np.ndarray:
    return column.cast(pa.float64()).to_numpy(zero_copy_only=False)


def _folded(batch: pa.RecordBatch, specs: Sequence, folds: Sequence, resume: str | None) -> dict[str, np.ndarray]:
    """The outputs of all recurrences on a batch, by target; the folds move on. A source may be an earlier target."""
    states = batch.column(resume) if resume else None
    at = [i for i, given in enumerate(states.is_valid().to_pylist()) if given] if resume else []
    out: dict[str, np.ndarray] = {}
    used = 0
    for spec, fold in zip(specs, folds, strict=True):
        inputs = [out[c] if c in out else _numbers(batch.column(c)) for c in spec.sources]
        parts, first = [], 0
        for i in at:
            parts.append(fold.run(*(x[first: i + 1] for x in inputs)))
            state = [math.nan if v is None else v for v in states[i].as_py()]
            fold.resume(state[used: used + len(spec.state)])
            first = i + 1
        parts.append(fold.run(*(x[first:] for x in inputs)))
        used += len(spec.state)
        out.update(zip(spec.targets, (np.concatenate(column) for column in zip(*parts, strict=True)), strict=True))
    return out


def smooth_series(
    df: DataFrame,
    wilders: Sequence[Wilder] = (),
    ewmas: Sequence[Ewma] = (),
    keys: Sequence[str] = (SYMBOL,),
    order: str = TIMESTAMP,
    resume: str | None = None,
    frames: Sequence[Means | Cross | Deviation | Health] = (),
) -> DataFrame:
    """Adds the outputs of the given recurrences, computed per series.

    ``keys`` name a series and ``order`` sorts it.  All input columns pass
    through; outputs are nullable doubles, NULL where undefined.  ``frames`` are computed first, so the recurrences may
    read them.

    ``resume`` may name an array column that is NULL except on rows whose state is known from an earlier pass (see
    ``resume_state``). Rows after such a row are computed from that state; outputs up to it are to be ignored.
    """
    specs = [*frames, *wilders, *ewmas]
    added = [t for s in specs for t in s.targets]
    schema = StructType(list(df.schema.fields) + [StructField(c, DoubleType(), True) for c in added])

    # Python workers need not have this package installed: the fold and its
    # helpers travel with the task, pickled by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folds = [s.fold() for s in specs]
        for batch in batches:
            found = _folded(batch, specs, folds, resume)
            kept = batch.drop_columns([_ORDER])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, *(pa.array(found[c], pa.float64(), from_pandas=True) for c in added)], [*kept.schema.names, *added])

    # The window sorts every series by time; the grouping keeps its partitioning and order.
    in_order = df.withColumn(_ORDER, F.row_number().over(series_window(keys, order)))
    return in_order.groupBy(*keys).applyInArrow(fold, schema)


def resume_state(wilders: Sequence[Wilder], ewmas: Sequence[Ewma]) -> Column:
    """The array by which ``smooth_series`` can go on after a row of its own output (more than ``n`` rows into the series)."""
    return F.array(*(F.col(c) for s in (*wilders, *ewmas) for c in s.state))
