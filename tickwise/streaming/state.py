"""What a stream remembers of every symbol, so that new bars need no history.

Indicators look back a fixed number of bars, and recurrences and positions depend on their last values only. A symbol's
state is therefore its last bars, the values its recurrences go on from, and the position it holds. Every micro-batch
writes the states it changed to its own ``batch_id=`` folder and reads those of earlier batches only, so a replayed batch
gives the same result.

A symbol is rebuilt from its whole history where no state fits: the first time, and when a bar arrives that is older than
the last one seen.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tickwise.operators.frame import DEFAULT_PARAMS, indicator_superset, superset_recurrences
from tickwise.operators.recurrence import resume_state
from tickwise.schema import SYMBOL, TIMESTAMP
from tickwise.session import path_exists

BATCH = "batch_id"
# The bar that a symbol's state describes; NULL where the whole history is given.
SINCE = "since"
SERIES = [SYMBOL, SINCE]
# The longest average, and one bar more to tell whether it was crossed.
TAIL_BARS = max(DEFAULT_PARAMS.lengths) + 1

TAIL = ArrayType(StructType().add(TIMESTAMP, "timestamp").add("close", "double").add("volume", "double").add("spread", "double"))
STATE = (StructType().add(SYMBOL, "string").add(SINCE, "timestamp").add("tail", TAIL).add("resume", ArrayType(DoubleType()))
         .add("position", "integer").add("entry_price", "double").add("entry_ts", "timestamp"))


def latest_versions(spark: SparkSession, path: str, schema: StructType, keys: list[str], before: int | None = None) -> DataFrame:
    """The latest row for every key among those that batches wrote under ``path`` (batches before ``before`` only)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType())])).parquet(path)
    if before is not None:
        rows = rows.where(F.col(BATCH) < before)
    values = [f.name for f in schema.fields if f.name not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH).alias("_row")).select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}") for c in schema.names])


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH}={batch_id}"))


def known_states(spark: SparkSession, path: str, new: DataFrame, batch_id: int) -> DataFrame:
    """One row for every symbol with new bars: its state, all NULL where the symbol has to be rebuilt."""
    first = new.groupBy(SYMBOL).agg(F.min(TIMESTAMP).alias("_first"))
    states = latest_versions(spark, path, STATE, [SYMBOL], before=batch_id)
    goes_on = F.col(SINCE) < F.col("_first")
    joined = first.join(states, SYMBOL, "left")
    return joined.select(SYMBOL, *[F.when(goes_on, F.col(c)).alias(c) for c in STATE.names[1:]]).checkpoint()


def live_series(known: DataFrame, new: DataFrame, history: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The bars that judging the new ones takes: the last bars and the new ones, or the whole series of rebuilt symbols.

    ``new`` has typed candles, ``page_id`` and perhaps more rows than a symbol's state needs. ``history`` gives the whole
    series, new bars included, of the symbols it is handed; it isn't called when every symbol goes on from its state.
    """
    columns = [*SERIES, TIMESTAMP, "close", "volume", "high", "low", "page_id", "resume"]
    goes_on = known.where(F.col(SINCE).isNotNull())
    tail = goes_on.select(*SERIES, "resume", F.inline("tail")).withColumns({
        # Only high - low is read of a bar's range.
        "high": F.col("spread"), "low": F.lit(0.0), "page_id": F.lit(None).cast("bigint"),
        "resume": F.when(F.col(TIMESTAMP) == F.col(SINCE), F.col("resume"))})
    later = new.join(goes_on.select(*SERIES), SYMBOL).withColumn("resume", F.lit(None).cast("array<double>"))
    series = tail.select(*columns).unionByName(later.select(*columns))
    rebuilt = known.where(F.col(SINCE).isNull()).select(SYMBOL)
    if rebuilt.isEmpty():
        return series
    whole = history(rebuilt).withColumns({SINCE: F.lit(None).cast("timestamp"), "resume": F.lit(None).cast("array<double>")})
    return series.unionByName(whole.select(*columns))


def live_indicators(series: DataFrame, keys: list[str]) -> DataFrame:
    """The indicator superset of live series, going on from their states."""
    return indicator_superset(series, (DEFAULT_PARAMS,), keys, resume="resume")


def states_after(bars: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """The state of every symbol after the last of its ``bars``, which are ``live_indicators``.

    ``held`` has the position after the last bar of each symbol; without it none is remembered.
    """
    back = F.row_number().over(Window.partitionBy(SYMBOL).orderBy(F.desc(TIMESTAMP)))
    last = bars.withColumn("_back", back).where(F.col("_back") <= TAIL_BARS)
    # A shorter series is remembered whole and starts anew.
    resume = F.when(F.col("rn") > TAIL_BARS, resume_state(*superset_recurrences((DEFAULT_PARAMS,), resumable=True)))
    states = last.groupBy(SYMBOL).agg(
        F.max(TIMESTAMP).alias(SINCE), F.sort_array(F.collect_list(F.struct(TIMESTAMP, "close", "volume", "spread"))).alias("tail"),
        F.max_by(resume, TIMESTAMP).alias("resume"))
    if held is None:
        held = states.select(SYMBOL, *[F.lit(None).alias(c) for c in STATE.names[4:]])
    return states.join(held, SYMBOL, "left").select(*[F.col(f.name).cast(f.dataType) for f in STATE.fields])
