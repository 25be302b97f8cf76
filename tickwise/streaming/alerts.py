"""Entry alerts: a streamed bar that is an entry candidate when its page arrives.

A bar is judged on its symbol's series as it stood right after the page that
added it: stored candles plus the bars of that page and earlier ones.  Every
indicator is trailing, so a bar's candidate depends only on the series up to
its own time.  That prefix is the same in the batch's final series unless a
later page of the batch inserted an earlier bar of the symbol, so:

* most bars are judged once, on the batch's final series;
* a bar followed by such a late insert is judged on the series version of
  its page (rows of pages up to it, up to its time), one version per
  (symbol, page) that needs it.

Both kinds of series go on from the symbol's state (``tickwise.streaming.state``), so they start shortly before the
batch's first bar. Alerts of a batch are written to its own ``batch_id=`` folder, so a replayed
batch rewrites the same alerts and a restart emits none twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.numeric import parse_decimal
from tickwise.operators.frame import strategy_frame
from tickwise.operators.strategy import entry_signals
from tickwise.schema import PRICE_COLUMNS, SYMBOL, TIMESTAMP
from tickwise.sources.candles import typed_candles
from tickwise.streaming import ingest as si
from tickwise.streaming import state as st


def typed_bars(added: DataFrame) -> DataFrame:
    """Added rows with their numbers parsed, and the page that added them."""
    return added.select(SYMBOL, TIMESTAMP, *[parse_decimal(c).alias(c) for c in PRICE_COLUMNS], "page_id")


def stored_bars(stored: DataFrame, symbols: DataFrame) -> DataFrame:
    """The typed candles of some symbols, without a page."""
    return typed_candles(stored.join(symbols, SYMBOL, "left_semi")).withColumn("page_id", F.lit(None).cast("bigint"))


def added_until(spark: SparkSession, added_path: str, batch_id: int) -> DataFrame:
    """All rows that the stream added up to a batch."""
    return si.read_added(spark, added_path).where(F.col(si.BATCH) <= batch_id).drop(si.BATCH)


def candidates(bars: DataFrame, keys: list[str]) -> DataFrame:
    """Default-strategy candidate of every bar with indicators."""
    return entry_signals(strategy_frame(bars, keys=keys)).select(*keys, TIMESTAMP, "close", "candidate")


def page_versions(series: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The new bars to judge on the final series, and a series of its own for every page whose bars come too late for that.

    Versions have the page as ``version``, and hold the rows of pages up to it, up to its last bar.
    """
    # Earliest bar time inserted by any later page, per (symbol, page) of the batch.
    per_page = new.groupBy(SYMBOL, "page_id").agg(F.min(TIMESTAMP).alias("_page_min"))
    later = Window.partitionBy(SYMBOL).orderBy(F.col("page_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_page = per_page.withColumn("_later_min", F.min("_page_min").over(later)).drop("_page_min")
    judged = new.select(SYMBOL, TIMESTAMP, "page_id").join(per_page, [SYMBOL, "page_id"])
    late = F.coalesce(F.col("_later_min") < F.col(TIMESTAMP), F.lit(False))
    plain = judged.where(~late).select(SYMBOL, TIMESTAMP, "page_id")
    versions = judged.where(late).groupBy(SYMBOL, F.col("page_id").alias("version")).agg(F.max(TIMESTAMP).alias("_upto"))
    rows = series.join(versions, SYMBOL).where(
        (F.col("page_id").isNull() | (F.col("page_id") <= F.col("version"))) & (F.col(TIMESTAMP) <= F.col("_upto")))
    return plain, rows.drop("_upto")


def alerts_of_batch(bars: DataFrame, series: DataFrame, new: DataFrame) -> DataFrame:
    """Alerts for ``new`` bars, given the batch's live ``series`` and their indicators, ``bars``."""
    plain, versions = page_versions(series, new)
    final = candidates(bars, st.SERIES).join(plain, [SYMBOL, TIMESTAMP])
    keys = [*st.SERIES, "version"]
    own = new.select(SYMBOL, TIMESTAMP, F.col("page_id").alias("version"))
    early = candidates(st.live_indicators(versions, keys), keys).join(own, [SYMBOL, TIMESTAMP, "version"])
    columns = [SYMBOL, TIMESTAMP, "page_id", "close", "candidate"]
    both = final.select(*columns).unionByName(early.withColumnRenamed("version", "page_id").select(*columns))
    return both.where(F.col("candidate") != 0).select(
        SYMBOL, TIMESTAMP, F.col("page_id").alias("alert_page_id"), "close", F.col("candidate").cast("int")
    )


def entry_alert_stream(spark: SparkSession, pages_path: str, stored: DataFrame, added_path: str, alerts_path: str,
                       states_path: str, checkpoint: str, max_files: int | None = None) -> None:
    """Streams pages into ``added_path`` and writes each batch's alerts under ``alerts_path``."""

    def on_batch(added_now: DataFrame, batch_id: int) -> None:
        def history(symbols: DataFrame) -> DataFrame:
            added = added_until(spark, added_path, batch_id).join(symbols, SYMBOL, "left_semi")
            return stored_bars(stored, symbols).unionByName(typed_bars(added))

        new = typed_bars(added_now)
        known = st.known_states(spark, states_path, new, batch_id)
        series = st.live_series(known, new, history)
        bars = st.live_indicators(series, st.SERIES).checkpoint()
        st.write_batch(alerts_of_batch(bars, series, new), alerts_path, batch_id)
        st.write_batch(st.states_after(bars), states_path, batch_id)

    si.stream_ingest(spark, pages_path, stored, added_path, checkpoint, max_files=max_files, on_batch=on_batch)
