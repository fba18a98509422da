"""Tests for resampling, forward filling and growth rates, using worked examples and pandas."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from panelcast.operators.resample import resample
from panelcast.spec import AREA_MONTHS
from tests.builders import collect_column, month, table

DATES = st.builds(
    dt.date, st.integers(1968, 1971), st.integers(1, 12), st.sampled_from([1, 2, 28])
)
SERIES = st.dictionaries(DATES, st.none() | st.floats(1, 100), min_size=1, max_size=12)


def resample_panel(spark, panel):
    rows = [
        (area_id, *point)
        for area_id, series in enumerate(panel)
        for point in series.items()
    ]
    observations_df = spark.createDataFrame(
        rows, "area_id bigint, obs_date date, level double"
    )
    return resample(observations_df, AREA_MONTHS, "obs_date")


def test_forward_fill_propagates_observed_nulls(spark):
    resampled_df = resample_panel(
        spark, [{month(0): 1.0, month(2): None, month(4): 5.0}]
    )
    assert collect_column(resampled_df, "level") == [1.0, 1.0, None, None, 5.0]


def test_mid_month_value_first_appears_in_next_month(spark):
    days = [(1, 15), (1, 20), (2, 10), (3, 5)]
    resampled_df = resample_panel(
        spark, [{dt.date(2020, *day): float(n) for n, day in enumerate(days, 1)}]
    )
    assert collect_column(resampled_df, "level") == [None, 2.0, 3.0]


@pytest.fixture
def flawed_levels(spark):
    rows = [(1, month(i), 100.0 + i * i % 7, math.nan, None, None) for i in range(30)]
    rows += [
        (1, month(0), 100.0, None, math.inf, None),
        (1, None, 5.0, None, None, None),
    ]
    rows += [(2, month(i // 2), float(i), None, None, None) for i in range(3)]
    return table(spark, "area_levels", rows)
