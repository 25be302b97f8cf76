"""Page parsing, idempotent loads and exactly-once streaming, on pages the tests build."""

import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
from pyspark.sql import functions as F

from tickwise.plans.load_jobs import incremental_rows, load_requested, merge_landed, write_typed
from tickwise.schema import BRONZE_CANDLES, LANDED_PAGES, LOAD_REQUESTS
from tickwise.sources import loading as ld
from tickwise.sources import pages as pg
from tickwise.streaming import ingest as si

H = 3_600_000
T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
MS0 = int(T0.timestamp() * 1000)
NAIVE0 = T0.replace(tzinfo=None)  # collected timestamps are naive, in the session zone (UTC)


def page(page_id, symbol, hours, fetched_h=100, interval="1h", close="1.00"):
    # Made-up bars for the test: open time, then five prices as text, then extra fields.
    bars = [[MS0 + h * H, "1.00", "2.00", "0.50", close, "10.0", 0, "x"] for h in hours]
    fetched = T0 + dt.timedelta(hours=fetched_h)
    return (page_id, symbol, interval, None, None, fetched, json.dumps(bars))


def stored(spark, rows):
    data = [(T0 + dt.timedelta(hours=h), "1", "2", "0.5", "1", "10", s) for s, h in rows]
    return spark.createDataFrame(data, BRONZE_CANDLES)


def test_payload_keeps_literals(spark):
    payload = '[[1767225600000, "100.00", 1.50, 1e3, null], []]'
    pages = spark.createDataFrame([(1, "A", "1h", None, None, T0, payload), (2, "A", "1h", None, None, T0, "[]")],
                                  LANDED_PAGES)
    rows = pg.payload_parse(pages).orderBy("page_id", "pos").collect()
    assert [(r.page_id, r.pos) for r in rows] == [(1, 1), (1, 2)]
    assert rows[0].fields == ["1767225600000", "100.00", "1.50", "1e3", None]
    assert rows[1].fields == []
    clean = pg.candle_clean(pg.payload_parse(pages)).orderBy("pos").collect()
    assert clean[0].timestamp == NAIVE0 and clean[0].open == "100.00" and clean[0].volume is None
    assert clean[1].timestamp is None and clean[1].open is None


def test_marks_are_per_symbol_and_reload_adds_nothing(spark):
    bronze = stored(spark, [("A", h) for h in range(1, 6)] + [("B", h) for h in range(1, 4)])
    offered = [page(i + 1, s, range(1, 7)) for i, s in enumerate("ABC")]
    pages = spark.createDataFrame(offered, LANDED_PAGES)
    new = incremental_rows(bronze, pages, end=None)
    got = sorted((r.symbol, int((r.timestamp - NAIVE0).total_seconds() // 3600)) for r in new.collect())
    assert got == [("A", 6), ("B", 4), ("B", 5), ("B", 6)] + [("C", h) for h in range(1, 7)]
    again = incremental_rows(bronze.unionByName(new), pages, end=None)
    assert again.count() == 0


def test_freshest_page_wins(spark):
    pages = spark.createDataFrame([page(1, "A", [1], fetched_h=10, close="1.0"),
                                   page(2, "A", [1], fetched_h=20, close="2.0"),
                                   page(3, "A", [1], fetched_h=20, close="3.0"),
                                   page(4, "A", [1], fetched_h=5, close="4.0")], LANDED_PAGES)
    assert [r.close for r in pg.freshest(pg.landed_bars(pages)).collect()] == ["3.0"]


def test_initial_load_twice_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="load-")
    path = os.path.join(root, "candles")
    pages = spark.createDataFrame([page(1, "A", range(5)), page(2, "B", range(3)), page(3, "A", range(3, 8))],
                                  LANDED_PAGES)
    reqs = spark.createDataFrame([(1, "A", "1h", None, T0 + dt.timedelta(hours=6), T0),
                                  (2, "b", "1h", None, None, T0)], LOAD_REQUESTS)
    load_requested(spark, pages, reqs, path)
    first = ld.read_candles(spark, path)
    assert first.count() == 7 and first.select("symbol").distinct().count() == 1
    load_requested(spark, pages, reqs, path)
    assert ld.read_candles(spark, path).count() == 7


def test_upsert_is_idempotent(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    path = os.path.join(root, "typed")
    typed = spark.createDataFrame([("A", T0 + dt.timedelta(hours=h), 1.0, 2.0, 0.5, 1.0, 5.0) for h in range(3)],
                                  "symbol string, timestamp timestamp, open double, high double, low double, "
                                  "close double, volume double")
    write_typed(typed, path)
    pages = spark.createDataFrame([page(1, "A", [2, 3], close="7.0")], LANDED_PAGES)
    merge_landed(spark, pages, path)
    one = sorted((r.timestamp, r.close) for r in spark.read.parquet(path).collect())
    merge_landed(spark, pages, path)
    two = sorted((r.timestamp, r.close) for r in spark.read.parquet(path).collect())
    assert one == two and [c for _, c in one] == [1.0, 1.0, 7.0, 7.0]


def test_stream_restart_gives_the_uninterrupted_result(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(base, "pages")
    bronze = stored(spark, [("A", 0)])
    rows = [page(1, "A", range(0, 4)), page(2, "B", range(2)), page(3, "A", range(2, 6), close="9"),
            page(4, "B", [5, 1]), page(5, "A", [])]
    for r in rows:
        spark.createDataFrame([r], LANDED_PAGES).write.mode("append").parquet(src)

    def run(out, ck, limit):
        si.stream_ingest(spark, src, bronze, out, ck, max_files=limit)

    whole = os.path.join(base, "whole")
    run(whole, os.path.join(base, "ck1"), None)
    split = os.path.join(base, "split")
    ck = os.path.join(base, "ck2")
    run(split, ck, 2)
    run(split, ck, 2)
    a = si.added_rows(spark, whole)
    b = si.added_rows(spark, split)
    key = lambda df: sorted((r.symbol, r.timestamp, r.close) for r in df.collect())
    assert key(a) == key(b)
    assert b.groupBy("symbol", "timestamp").count().where(F.col("count") > 1).count() == 0
    assert ("A", NAIVE0, "1.00") not in key(b)
    assert len(key(b)) == 5 + 3


def test_pages_are_decoded_a_few_at_a_time():
    payloads = pa.array(['[[1,"2"]]', None, "[]"] * 100)
    decoded = list(pg._decode_batches(iter([payloads])))
    assert max(len(part) for part in decoded) <= pg.PAGES_AT_ONCE
    found = [page for part in decoded for page in part.to_pylist()]
    assert found == [{"reason": None, "bars": [["1", "2"]]}, {"reason": "not_json", "bars": None}, {"reason": None, "bars": []}] * 100
