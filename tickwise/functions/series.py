"""Window helpers for per-symbol, time-ordered series of bars.

Windows count rows, not time: a series is a symbol's bars in timestamp order,
and nothing fills missing bars.  Every frame is trailing.

A rolling value is defined only when all ``n`` values of its frame exist,
and a flat frame returns its value exactly.  Both guards come from running
integer counts (values present, value changes) differenced ``n`` rows apart,
and a rolling mean from a running sum in DECIMAL differenced the same way.
Decimal addition is exact, so the difference is the exact sum of the frame (no
drift on long series, unlike running sums of doubles), and each costs O(1) per
row where a sliding frame costs O(n).  Call ``with_frame_counts`` on a frame
before using the rolling helpers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickwise.schema import SYMBOL, TIMESTAMP


# Series partitions per core: whole series cannot be split across tasks, so
# several partitions per core even out the hash placement of uneven series.
PARTITIONS_PER_CORE = 4


def series_partitions(spark: SparkSession) -> int:
    """Number of partitions for the series exchange: the shuffle setting or 4 per core, if more."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)


def by_series(df: DataFrame, keys: Sequence[str] = (SYMBOL,)) -> DataFrame:
    """Hash-partitions bars by series with an explicit partition count.

    Every later window, recurrence and aggregate keyed by (a superset of) the
    series keys reuses this exchange.  The explicit count also keeps adaptive
    execution from coalescing a small but window-heavy stage onto a few tasks.
    """
    return df.repartition(series_partitions(df.sparkSession), *keys)


def series_window(keys: Sequence[str] = (SYMBOL,), order: str = TIMESTAMP) -> WindowSpec:
    """Rows of one series (one value of ``keys``) in time order."""
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The last ``n`` rows up to and including the current one."""
    return w.rowsBetween(-(n - 1), 0)


def cumulative(w: WindowSpec) -> WindowSpec:
    """All rows up to and including the current one."""
    return w.rowsBetween(Window.unboundedPreceding, 0)


def _present(src: str) -> str:
    return f"_present_{src}"


def _changed(src: str) -> str:
    return f"_changed_{src}"


def _sum(src: str) -> str:
    return f"_sum_{src}"


def _high(src: str) -> str:
    return f"_high_{src}"


def _huge(src: str) -> str:
    return f"_huge_{src}"


ROW = "_row"

# Exact running sums: one of 20 integer and 18 fractional digits for values below 1e12 and the fractions of larger
# ones, and one of 38 integer digits for the rest. Values from 1e34 on are summed in double, apart from all others.
EXACT_SUM = "decimal(38,18)"
EXACT_BELOW = 1e12
HIGH_SUM = "decimal(38,0)"
HIGH_BELOW = 1e34


def with_frame_counts(df: DataFrame, sources: Sequence[str], keys: Sequence[str] = (SYMBOL,),
                      summed: Sequence[str] | None = None) -> DataFrame:
    """Adds, per source column, the running count of present values and a flag for a value that
    differs from the previous row's; the exact running sums; and the row number.

    All of them are one window pass over raw columns, so the rolling helpers
    that read them fit in a single second pass. ``summed`` lists the sources
    whose means are wanted (all by default).
    """
    w = series_window(keys)
    cum = cumulative(w)
    cols = {ROW: F.row_number().over(w)}
    for s in dict.fromkeys(sources):
        x = F.col(s)
        cols[_present(s)] = F.count(x).over(cum)
        cols[_changed(s)] = ~F.lag(x).over(w).eqNullSafe(x)
    for s in dict.fromkeys(sources if summed is None else summed):
        x = F.col(s)
        high = F.when((F.abs(x) >= EXACT_BELOW) & (F.abs(x) < HIGH_BELOW), x).cast(HIGH_SUM)
        low = F.when(F.abs(x) < HIGH_BELOW, x - F.coalesce(high.cast("double"), F.lit(0.0))).cast(EXACT_SUM)
        cols[_sum(s)] = F.sum(F.coalesce(low, F.lit(0).cast(EXACT_SUM))).over(cum)
        cols[_high(s)] = F.sum(F.coalesce(high, F.lit(0).cast(HIGH_SUM))).over(cum)
        cols[_huge(s)] = F.sum(F.when(F.abs(x) >= HIGH_BELOW, x).otherwise(F.lit(0.0))).over(cum)
    return df.withColumns(cols)


def drop_frame_counts(df: DataFrame) -> DataFrame:
    """Removes the helper columns added by ``with_frame_counts``."""
    return df.drop(*[c for c in df.columns if c == ROW or c.startswith(("_present_", "_changed_", "_sum_", "_high_", "_huge_"))])


def frame_full(src: str, w: WindowSpec, n: int) -> Column:
    """True when the last ``n`` rows all hold a value of ``src``."""
    p = F.col(_present(src))
    return (p - F.lag(p, n, 0).over(w)) == n


def frame_flat(src: str, w: WindowSpec, n: int) -> Column:
    """True when no value of ``src`` changes within the last ``n`` rows."""
    last_change = F.max(F.when(F.col(_changed(src)), F.col(ROW))).over(cumulative(w))
    return F.coalesce(last_change, F.lit(0)) <= F.col(ROW) - n + 1


def exact_mean(src: str, w: WindowSpec, n: int) -> Column:
    """Mean of the last ``n`` values: the exact frame sum over ``n``, rounded to double at the end.

    The division is exact to 22 digits after the point or more, so means that are equal compare equal, whatever
    their lengths.
    """
    def of_frame(total: str) -> Column:
        return F.col(total) - F.coalesce(F.lag(total, n).over(w), F.lit(0))

    digits = len(str(n))
    low = of_frame(_sum(src)).try_cast(f"decimal({37 - digits},18)") / F.lit(n).cast(f"decimal({digits},0)")
    # Without a huge value in the frame, both running sums are the same double, and nothing is added.
    high = (of_frame(_high(src)).cast("double") + of_frame(_huge(src))) / F.lit(float(n))
    return low.cast("double") + high


def rolling_mean(src: str, w: WindowSpec, n: int) -> Column:
    """Mean of the last ``n`` values; NULL unless all ``n`` exist.

    A flat frame returns its value exactly: plain summation of a constant 0.1
    would not return 0.1, so equal averages of a flat series would not
    compare equal.
    """
    return F.when(frame_full(src, w, n), F.when(frame_flat(src, w, n), F.col(src)).otherwise(exact_mean(src, w, n)))


def rolling_std(src: str, w: WindowSpec, n: int) -> Column:
    """Sample standard deviation (divisor n - 1) of the last ``n`` values; exactly 0 on a flat frame."""
    x = F.col(src)
    return F.when(
        frame_full(src, w, n),
        F.when(frame_flat(src, w, n), F.lit(0.0)).otherwise(F.stddev_samp(x).over(trailing(w, n))),
    )


def rolling_zscore(src: str, w: WindowSpec, n: int) -> Column:
    """(x - mean) / sample deviation over the last ``n`` rows, current row included.

    NULL when fewer than ``n`` values exist or the deviation is 0.
    """
    x = F.col(src)
    f = trailing(w, n)
    sd = F.stddev_samp(x).over(f)
    ok = frame_full(src, w, n) & ~frame_flat(src, w, n) & (sd != 0)
    return F.when(ok, (x - F.avg(x).over(f)) / sd)


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def is_true(cond: Column) -> Column:
    """Boolean that is never NULL: NULL counts as false."""
    return F.coalesce(cond, F.lit(False))
