"""Entry alerts equal a page-by-page replay that recomputes the whole series after every page."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from tickwise.functions.numeric import parse_decimal
from tickwise.operators.frame import indicator_superset
from tickwise.schema import PRICE_COLUMNS
from tickwise.sources.candles import typed_candles
from tickwise.sources.tables import read_table, table_path
from tickwise.streaming import alerts as sa
from tickwise.streaming import ingest as si


def test_alerts_match_page_by_page_replay(spark):
    root = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="alerts-")
    stored = read_table(spark, root, "bronze_candles")
    typed = typed_candles(stored)
    added_path, alerts_path = os.path.join(work, "added"), os.path.join(work, "alerts")
    sa.entry_alert_stream(spark, table_path(root, "landed_pages"), stored, added_path, alerts_path,
                          os.path.join(work, "states"), os.path.join(work, "ck"))
    got = sorted(tuple(r) for r in spark.read.parquet(alerts_path).drop(si.BATCH).collect())

    added = spark.read.parquet(added_path).drop(si.BATCH)
    parsed = added.select("symbol", "timestamp", *[parse_decimal(c).alias(c) for c in PRICE_COLUMNS], "page_id")
    want = []
    for (p,) in added.select("page_id").distinct().orderBy("page_id").collect():
        series = typed.unionByName(parsed.where(F.col("page_id") <= p).drop("page_id"))
        cand = sa.candidates(indicator_superset(series), ["symbol"])
        mine = parsed.where(F.col("page_id") == p).select("symbol", "timestamp")
        rows = cand.join(mine, ["symbol", "timestamp"]).where(F.col("candidate") != 0).collect()
        want += [(r.symbol, r.timestamp, p, r.close, r.candidate) for r in rows]
    assert got == sorted(want)
