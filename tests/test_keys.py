"""Loads and typed tables hold each (symbol, bar time) once, with no NULL key."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from tickwise.plans import load_jobs
from tickwise.streaming import jobs as stream_jobs

JOBS = {
    "typed_candles": load_jobs.typed_candles,
    "initial_load": load_jobs.initial_load,
    "incremental_load": load_jobs.incremental_load,
    "candle_upsert": load_jobs.candle_upsert,
    "stream_ingest": stream_jobs.stream_ingest,
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_one_row_per_key(spark, name, sf):
    df = JOBS[name](spark, data_dir(sf))
    assert df.where(F.col("symbol").isNull() | F.col("timestamp").isNull()).count() == 0
    assert df.count() == df.select("symbol", "timestamp").distinct().count()
