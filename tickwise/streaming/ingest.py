"""Streaming load of landed pages into the candle table, exactly once.

Each micro-batch is written to its own ``batch_id=<n>`` folder of the
output table with overwrite semantics, and new keys are found by an
anti-join against the stored keys and the folders of *earlier* batches
only.  A batch replayed after a failure therefore rewrites the same rows,
and a restart resumes from the stream checkpoint with no loss and no
duplicate key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickwise.schema import BRONZE_CANDLES, LANDED_PAGES, SYMBOL, TIMESTAMP
from tickwise.session import path_exists
from tickwise.sources.loading import as_bronze
from tickwise.sources.pages import earliest_page, landed_bars

BATCH = "batch_id"
ADDED_ROWS = StructType([*BRONZE_CANDLES.fields, StructField("page_id", LongType())])


def read_added(spark: SparkSession, path: str) -> DataFrame:
    """All rows that a stream added under ``path``, with their page and batch."""
    return spark.read.schema(StructType([*ADDED_ROWS.fields, StructField(BATCH, LongType())])).parquet(path)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file as an exact glob."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        head, tail = os.path.split(path)
        return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")
    return path


def page_stream(spark: SparkSession, pages_path: str, max_files: int | None = None) -> DataFrame:
    """Landed pages read as a stream with their declared schema, from a folder or one file."""
    reader = spark.readStream.schema(LANDED_PAGES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(spark, pages_path))


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (partition-pruned), or None if there are none."""
    if not path_exists(spark, path):
        return None
    return read_added(spark, path).where(F.col(BATCH) < batch_id)


def _stored_keys_in_range(stored: DataFrame, bars: DataFrame) -> DataFrame:
    """Stored keys of the batch's symbols and time range; the bounds reach the Parquet scan."""
    lo, hi = bars.agg(F.min(TIMESTAMP), F.max(TIMESTAMP)).first()
    keys = stored.select(SYMBOL, TIMESTAMP)
    if lo is None:
        return keys.limit(0)
    return keys.where((F.col(TIMESTAMP) >= F.lit(lo)) & (F.col(TIMESTAMP) <= F.lit(hi)))


def new_bars_of_batch(spark: SparkSession, bars: DataFrame, stored: DataFrame, out_path: str, batch_id: int) -> DataFrame:
    """Those of a batch's bars whose key is neither stored nor added by an earlier batch."""
    known = _stored_keys_in_range(stored, bars)
    prev = earlier_batches(spark, out_path, batch_id)
    if prev is not None:
        known = known.unionByName(prev.select(SYMBOL, TIMESTAMP))
    return bars.join(known.distinct(), [SYMBOL, TIMESTAMP], "left_anti")


def run_stream(spark: SparkSession, stream: DataFrame, checkpoint: str,
               handle: Callable[[DataFrame, int], None]) -> None:
    """Runs ``handle`` on every available micro-batch, then stops (``availableNow``)."""
    q = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_ingest(spark: SparkSession, pages_path: str, stored: DataFrame, out_path: str, checkpoint: str,
                  max_files: int | None = None, on_batch: Callable[[DataFrame, int], None] | None = None) -> None:
    """Streams landed pages into ``out_path`` (bronze schema plus ``page_id`` and ``batch_id``).

    ``stored`` gives the keys already in the candle table.  ``on_batch``, if
    given, runs after each batch is written with that batch's added rows.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Of a key that the batch brings several times, the first arrival (lowest page_id) counts.
        bars = earliest_page(landed_bars(batch)).persist()
        new = new_bars_of_batch(spark, bars, stored, out_path, batch_id)
        target = os.path.join(out_path, f"{BATCH}={batch_id}")
        new.select(*[F.col(f.name).cast(f.dataType) for f in ADDED_ROWS.fields]).write.mode("overwrite").parquet(target)
        bars.unpersist()
        added = spark.read.schema(ADDED_ROWS).parquet(target)
        if on_batch is not None and not added.isEmpty():
            on_batch(added, batch_id)

    run_stream(spark, page_stream(spark, pages_path, max_files), checkpoint, handle)


def added_rows(spark: SparkSession, out_path: str) -> DataFrame:
    """All rows added by the stream so far, in the bronze schema."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], BRONZE_CANDLES)
    return as_bronze(read_added(spark, out_path))


def page_facts(batch: DataFrame, interval: str = "1h") -> tuple[DataFrame, DataFrame]:
    """(pages, bar keys with counts) of one batch, for the running load summary."""
    pages = batch.where(F.col("interval") == interval).select(SYMBOL, "page_id")
    bars = landed_bars(batch, interval).groupBy(SYMBOL, TIMESTAMP).agg(F.count(F.lit(1)).alias("n"))
    return pages, bars


def stream_load_summary(spark: SparkSession, pages_path: str, state_path: str, checkpoint: str,
                        max_files: int | None = None) -> None:
    """Keeps per-batch page and bar facts under ``state_path``; see ``load_summary_of_state``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pages, bars = page_facts(batch)
        pages.write.mode("overwrite").parquet(os.path.join(state_path, "pages", f"{BATCH}={batch_id}"))
        bars.write.mode("overwrite").parquet(os.path.join(state_path, "bars", f"{BATCH}={batch_id}"))

    run_stream(spark, page_stream(spark, pages_path, max_files), checkpoint, handle)


def load_summary_of_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Per symbol with a page: pages, bars landed, distinct bar times, first and last bar time."""
    pages = spark.read.parquet(os.path.join(state_path, "pages")).groupBy(SYMBOL).agg(
        F.count(F.lit(1)).alias("pages")
    )
    bars_path = os.path.join(state_path, "bars")
    bars = spark.read.parquet(bars_path).groupBy(SYMBOL, TIMESTAMP).agg(F.sum("n").alias("n")).groupBy(
        SYMBOL
    ).agg(
        F.sum("n").alias("bars_landed"),
        F.count(F.lit(1)).alias("distinct_bars"),
        F.min(TIMESTAMP).alias("first_timestamp"),
        F.max(TIMESTAMP).alias("last_timestamp"),
    )
    out = pages.join(bars, SYMBOL, "left")
    return out.select(
        SYMBOL,
        F.col("pages").cast("bigint"),
        F.coalesce("bars_landed", F.lit(0)).cast("bigint").alias("bars_landed"),
        F.coalesce("distinct_bars", F.lit(0)).cast("bigint").alias("distinct_bars"),
        "first_timestamp",
        "last_timestamp",
    )
