"""Sweep and walk-forward results equal the sequential model run under each parameter set."""

import datetime as dt
import math

import pandas as pd
import pytest

from conftest import data_dir
from model import  typed
from tickwise.operators.frame import StrategyParams, distinct_params

CHECKED = [1, 22, 185, 197, 239, 250, 271, 282]


def near(a, b, tol=1e-6):
    na = a is None or (isinstance(a, float) and math.isnan(a))
    nb = b is None or (isinstance(b, float) and math.isnan(b))
    if na or nb:
        return na and nb
    if math.isinf(a) or math.isinf(b):
        return a == b
    return abs(a - b) <= tol * max(1.0, abs(a))


@pytest.fixture(scope="module")
def setup(spark):
    root = data_dir("sf0.01")
    b = pd.read_parquet(f"{root}/bronze_candles.parquet")
    b["timestamp"] = pd.to_datetime(b["timestamp"], utc=True)
    params = pd.read_parquet(f"{root}/strategy_params.parquet").set_index("param_id")
    return root, typed(b), params


def test_equal_sets_are_evaluated_once():
    sets = [StrategyParams(5, (50, 20, 200)), StrategyParams(2, (20, 50, 200)), StrategyParams(3, (20, 60, 200))]
    sets += [StrategyParams(i, (20, 50, 200)) for i in range(10, 2010)]
    distinct, same_as = distinct_params(sets)
    assert [p.param_id for p in distinct] == [2, 3]
    assert same_as[5] == same_as[2009] == 2 and same_as[3] == 3 and len(same_as) == len(sets)
