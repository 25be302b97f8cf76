"""Streams that go on from stored state give what recomputing everything gives, also after a restart and with late pages."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tickwise.plans.backtest import backtest_bars
from tickwise.schema import LANDED_PAGES
from tickwise.sources.candles import coerce_types, typed_candles
from tickwise.sources.tables import read_table
from tickwise.streaming import ingest as si
from tickwise.streaming import jobs
from tickwise.streaming import state as st


@pytest.fixture()
def tables(spark, tmp_path):
    """Stored candles, and landed pages to deliver one by one: most in order, two kept back till the end."""
    pages = read_table(spark, data_dir("sf0.001"), "landed_pages").orderBy("page_id").collect()
    late = pages[3::len(pages) // 2]
    in_time = [p for p in pages if p not in late]
    third = len(in_time) // 3
    read_table(spark, data_dir("sf0.001"), "bronze_candles").write.parquet(str(tmp_path / "bronze_candles.parquet"))
    return str(tmp_path), [in_time[:third], in_time[third: 2 * third], [], in_time[2 * third:], late]


def deliver(spark, root, rows):
    spark.createDataFrame(rows, LANDED_PAGES).coalesce(1).write.mode("append").parquet(os.path.join(root, "landed_pages.parquet"))


def test_signals_after_every_restart(spark, tables, monkeypatch):
    root, deliveries = tables
    run = f"live-{id(tables)}"
    read = []
    stored_bars = jobs.sa.stored_bars
    monkeypatch.setattr(jobs.sa, "stored_bars", lambda stored, symbols: read.append(symbols.count()) or stored_bars(stored, symbols))
    for rows in deliveries:
        deliver(spark, root, rows)
        signals = jobs.live_signals(spark, root, run)
    added = si.added_rows(spark, jobs.Workspace(spark, run=run).path("stream_added"))
    base = typed_candles(read_table(spark, root, "bronze_candles"))
    series = base.unionByName(coerce_types(added).select(*base.columns))
    want = backtest_bars(series).bars.join(added.select("symbol", "timestamp"), ["symbol", "timestamp"], "left_semi")
    columns = ["symbol", "timestamp", "close", "regime", "candidate", "position"]
    assert sorted(map(tuple, signals.collect()), key=str) == sorted(map(tuple, want.select(*columns).collect()), key=str)
    touched = added.select("symbol").distinct().count()
    assert sum(read) < touched * 3, "symbols that go on from their state must not read their history"


def test_new_bars_read_no_history(spark, tables):
    """In-order bars are judged without the whole series, and the next state equals that of a rebuilt series."""
    root, _ = tables
    name, path = F.col("symbol") == "one", os.path.join(root, "states")
    close = 100 + 10 * F.sin(F.col("id") / 30) + F.col("id") % 7
    bars = spark.range(700).select(F.lit("one").alias("symbol"), F.timestamp_seconds(F.col("id") * 3600).alias("timestamp"),
                                   close.alias("open"), (close + 1).alias("high"), (close - 1).alias("low"), close.alias("close"),
                                   (F.col("id") % 13 + 1.0).alias("volume"), F.col("id").alias("page_id"))

    def unread(symbols):
        raise AssertionError("read the history")

    for batch, (first, last) in enumerate([(0, 500), (500, 501), (501, 640), (640, 700)]):
        new = bars.where(F.col("page_id").between(first, last - 1))
        known = st.known_states(spark, path, new, batch)
        series = st.live_series(known, new, unread if batch else lambda symbols: new)
        found = st.live_indicators(series, st.SERIES)
        st.write_batch(st.states_after(found), path, batch)
        whole = st.live_indicators(st.live_series(known.select("symbol", *[F.lit(None).cast(f.dataType).alias(f.name) for f in st.STATE[1:]]),
                                                  new, lambda symbols: bars.where(F.col("page_id") < last)), st.SERIES)
        assert [tuple(r) for r in st.latest_versions(spark, path, st.STATE, ["symbol"]).where(name).collect()] == [
            tuple(r) for r in st.states_after(whole).collect()]
