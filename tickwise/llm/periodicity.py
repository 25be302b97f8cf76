"""Finding runs: stretches of a text that repeat with a period, such as looping phrases and tables of copies.

A run is a stretch of words whose smallest period is ``q`` (words ``q`` apart are equal), at least ``max(12, 2q)``
words long, that cannot grow on either side. All runs of a text are found, whatever their period:

* Periods below 32 are read off directly: words are compared with those ``q`` places on.
* Longer periods are searched scale by scale. At scale ``P``, for periods from ``P`` to ``2P - 1``, every word starts a
  gram of ``P / 2`` words, and of ``P / 2`` neighbouring grams the one with the smallest hash is a minimizer. Inside a
  run the words of any such window come again one period later, and so does its minimizer. Equal minimizers at a
  distance in the scale's range are therefore seeds, and each seed is extended as far as the words agree.
* Grams that repeat within themselves would tie without end, so they are no minimizers. Where they fill a whole period,
  the run spans two neighbouring runs of one shorter period, whose possible distances are known from their phases.

A text is one row, handled by one task in memory of about a hundred bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.llm.words import Words, mix, text_chunks

SHORTEST = 12
FIRST_SCALE = 32
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_NONE = np.iinfo(np.uint64).max
_BASE = 0xB5297A4D3F84D5B5


def exact_bytes() -> np.ndarray:
    """Maps ASCII white space to 0 and every other byte to a number of its own, so that words compare exactly."""
    table = np.zeros(256, dtype=np.uint8)
    inside = np.setdiff1d(np.arange(256), [32, *range(9, 14)])
    table[inside] = np.arange(1, len(inside) + 1)
    return table


class Stretches:
    """Hashes of any stretch of a sequence, from running sums."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        up, self.down = (np.full(n + 1, b, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
        for powers in (up, self.down):
            powers[:1] = 1
            np.cumprod(powers, out=powers)
        self.total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * up[:n], out=self.total[1:])
        self.n = n

    def grams(self, size: int) -> np.ndarray:
        """A hash of the ``size`` values from every position on."""
        return mix((self.total[size:] - self.total[:-size]) * self.down[: self.n + 1 - size])

    def equal(self, a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        """Whether the ``size`` values from ``a`` on equal those from ``b`` on; no stretch passes the end."""
        fits = np.minimum(a, b) >= 0
        fits &= np.maximum(a, b) + size <= self.n
        a, b = np.where(fits, a, 0), np.where(fits, b, 0)
        size = np.where(fits, size, 0)
        return fits & ((self.total[a + size] - self.total[a]) * self.down[a]
                       == (self.total[b + size] - self.total[b]) * self.down[b])

    def extend(self, at: np.ndarray, period: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """The greatest stretch around ``at`` whose values equal those one period on: its first position and its end."""
        first, end = at.copy(), at.copy()
        for step in (1 << k for k in reversed(range(longest.bit_length()))):
            end += step * self.equal(end, end + period, step)
            first -= step * self.equal(first - step, first - step + period, step)
        return first, end


def window_extreme(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or greatest of each ``width`` consecutive values; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _distinct(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period), once for every stretch: a stretch's smallest period stays."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    return runs[new]


def _short_periods(seq: np.ndarray) -> np.ndarray:
    found = [np.zeros((0, 3), dtype=np.int64)]
    for q in range(1, min(FIRST_SCALE, len(seq))):
        same = np.flatnonzero(seq[q:] == seq[:-q])
        if len(same):
            breaks = np.flatnonzero(np.diff(same) != 1)
            first, last = same[np.r_[0, breaks + 1]], same[np.r_[breaks, len(same) - 1]]
            long = last - first + 1 >= max(SHORTEST - q, q)
            found.append(np.stack([first[long], last[long] + 1 + q, np.full(long.sum(), q)], axis=1))
    return _distinct(np.concatenate(found))


def _minimizer_seeds(stretches: Stretches, runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of equal minimizers at a distance from ``scale`` to twice that: first position and distance."""
    size = scale // 2
    rank = stretches.grams(size)
    inner = runs[(runs[:, 2] <= size // 2) & (runs[:, 1] - runs[:, 0] >= size)]
    if len(inner):
        level = np.zeros(len(rank) + 1, dtype=np.int32)
        np.add.at(level, inner[:, 0], 1)
        np.add.at(level, inner[:, 1] - size + 1, -1)
        rank[np.cumsum(level[:-1]) > 0] = _NONE
    least = window_extreme(rank, size, np.minimum)
    edge = np.zeros(size - 1, dtype=np.uint64)
    chosen = np.flatnonzero((window_extreme(np.concatenate([edge, least, edge]), size, np.maximum) == rank) & (rank != _NONE))
    value = rank[chosen]
    order = np.argsort(value, kind="stable")
    value, chosen = value[order], chosen[order]
    again = np.flatnonzero(value[1:] == value[:-1])
    at, distance = [], []
    step = 1
    while len(again):  # grams that don't repeat within themselves come few times in a scale's range
        gap = chosen[again + step] - chosen[again]
        at.append(chosen[again][(gap >= scale) & (gap < 2 * scale)])
        distance.append(gap[(gap >= scale) & (gap < 2 * scale)])
        again = again[gap < 2 * scale]
        step += 1
        again = again[again + step < len(value)]
        again = again[value[again + step] == value[again]]
    return (np.concatenate(at), np.concatenate(distance)) if at else (chosen[:0], chosen[:0])


def _phase_seeds(stretches: Stretches, runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of runs that span two touching runs of one period, at most a quarter of the scale."""
    long = runs[(runs[:, 2] <= scale // 4) & (runs[:, 1] - runs[:, 0] >= scale)]
    long = long[np.lexsort((long[:, 0], long[:, 2]))]
    touching = np.flatnonzero((long[1:, 2] == long[:-1, 2]) & (long[1:, 0] <= long[:-1, 1]) & (long[1:, 0] > long[:-1, 0]))
    at, distance = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for (a, a_end, q), (b, b_end, _) in zip(long[touching], long[touching + 1], strict=True):
        phases = a + np.arange(q)
        match = phases[stretches.equal(phases, np.full(q, b), int(q))]
        if len(match):
            most = min(a_end - a, b_end - b, 2 * scale - 1)
            periods = np.arange(scale + (b - match[0] - scale) % q, most + 1, q)
            at.append(np.maximum(a, b - periods))
            distance.append(periods)
    return np.concatenate(at), np.concatenate(distance)


def find_runs(seq: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence of 64-bit values, as rows (start, end, period) in order of start, then end.

    No run may be longer than ``longest``. Several texts can be searched at once, parted by values of their own.
    """
    runs = _short_periods(seq)
    if longest < 2 * FIRST_SCALE:
        return runs
    stretches = Stretches(seq)
    scale = FIRST_SCALE
    while 2 * scale <= longest:
        seeds = (_minimizer_seeds(stretches, runs, scale), _phase_seeds(stretches, runs, scale))
        at, period = (np.concatenate(part) for part in zip(*seeds, strict=True))
        if len(at):
            first, end = stretches.extend(at, period, longest)
            new = np.stack([first, end + period, period], axis=1)[end - first >= period]
            runs = _distinct(np.concatenate([runs, new]))
        scale *= 2
    return runs


def _text_runs(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of some texts: the number of each run's text, and (start, length, period) by start, then period."""
    words = Words(data, offsets, table)
    n = len(offsets) - 1
    place = np.arange(len(words.hashes)) + np.repeat(np.arange(n), words.counts)
    seq = mix(np.arange(1, len(words.hashes) + n + 1, dtype=np.uint64))  # values that part the texts
    seq[place] = words.hashes
    runs = find_runs(seq, int(words.counts.max(initial=0)))
    heads = words.bounds[:-1] + np.arange(n)
    owner = np.searchsorted(heads, runs[:, 0], side="right") - 1
    found = np.stack([runs[:, 0] - heads[owner], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    order = np.lexsort((found[:, 2], found[:, 0], owner))
    return owner[order], found[order]


def _collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text, joined by one space, without those that repeat an earlier period of a run."""
    words = text.split()
    if len(runs):
        level = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(level, runs[:, 0] + runs[:, 2], 1)
        np.add.at(level, runs[:, 0] + runs[:, 1], -1)
        words = [words[k] for k in np.flatnonzero(np.cumsum(level[:-1]) == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with ``runs`` and ``collapsed``.

    ``runs`` lists every run as (start, length, period), counted in words from 0, by start, then period. ``collapsed``
    is the text without the words that a run repeats: each run keeps its first period. Words are parted by ASCII white
    space and compared exactly. A text that is NULL, empty or blank has no runs and collapses to an empty text; repeated
    rows each get their own result.
    """
    table = exact_bytes()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                owner, found = _text_runs(data, offsets, table)
                ends = np.searchsorted(owner, np.arange(last - first + 1)).astype(np.int32)
                runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(
                    [pa.array(found[:, k]) for k in range(3)], fields=list(_run_type)))
                short = [_collapse(data[a:b].tobytes(), found[x:y])
                         for a, b, x, y in zip(offsets[:-1], offsets[1:], ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), runs, pa.array(short, pa.binary()).cast(pa.string())],
                    ["kept", "runs", "collapsed"])

    source = docs.select(F.struct(*keep).alias("kept"), F.col(text).cast("string").alias("text"))
    schema = StructType(source.select("kept").schema.fields + StructType.fromDDL(f"runs {RUNS}, collapsed string").fields)
    return source.mapInArrow(read, schema).select("kept.*", "runs", "collapsed")
