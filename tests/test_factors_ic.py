"""Time-series factors and the rolling IC on hand-sized series and on a real panel."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrank.operators.factors import FACTOR_COLUMNS, add_daily_return, factor_table, moving_average, prev_return
from panelrank.operators.ic import rolling_ic, trailing_pearson
from panelrank.plans import etf
from tests.conftest import data_dir
from tests.frames import assert_same_rows


def _series(spark, closes, extra=None):
    day0 = dt.date(2024, 1, 1)
    rows = [("T", day0 + dt.timedelta(days=i), c) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "ts_code string, trade_date date, close double")


def test_prev_return_and_filled_return(spark):
    df = add_daily_return(_series(spark, [1.0, None, 3.0, 4.0]))
    got = df.select(prev_return().alias("w1"), "daily_return").orderBy("trade_date").collect()
    w1 = [r[0] for r in got]
    w2 = [r[1] for r in got]
    assert w1[:3] == [None, None, None] and math.isclose(w1[3], 1 / 3)
    assert w2[0] is None and w2[1] == 0.0 and w2[2] == 2.0 and math.isclose(w2[3], 1 / 3)


def test_moving_average_needs_full_window(spark):
    df = _series(spark, [1.0, None, 3.0, 4.0])
    got = [r[0] for r in df.select(moving_average("close", 2)).orderBy(F.col("trade_date")).collect()]
    assert got == [None, None, None, 3.5]


def test_flat_bar_volatility_ratio_is_null(spark):
    bars = spark.createDataFrame(
        [("T", dt.date(2024, 1, 1), 10.0, 10.0, 10.0, 9.9, 1.0, 100.0)],
        "ts_code string, trade_date date, close double, high double, low double, pre_close double, pct_chg double, vol double",
    )
    assert factor_table(bars).first()["volatility_ratio"] is None


def test_trailing_pearson_hand_case():
    x = np.array([1, 2, np.nan, 4, 5, 7], dtype=float)
    y = np.array([2, np.nan, 1, 3, 9, 8], dtype=float)
    r = trailing_pearson(x, y, 5, 3)
    assert np.isnan(r[:4]).all()
    assert math.isclose(r[4], 0.782467, abs_tol=1e-6) and math.isclose(r[5], 0.644902, abs_tol=1e-6)
    const = trailing_pearson(np.ones(30), np.arange(30, dtype=float), 10, 3)
    assert np.isnan(const).all()


def _ic_input(spark, x, y):
    day0 = dt.date(2024, 1, 1)
    rows = [("T", day0 + dt.timedelta(days=i), None if math.isnan(a) else float(a), None if math.isnan(b) else float(b))
            for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "ts_code string, trade_date date, f double, next_return double")


@pytest.mark.parametrize("method", ["series", "window"])
def test_rolling_ic_hand_case_both_plans(spark, method):
    df = _ic_input(spark, [1, 2, np.nan, 4, 5, 7], [2, np.nan, 1, 3, 9, 8])
    got = [r[0] for r in rolling_ic(df, ["f"], window=5, min_periods=3, method=method).orderBy("trade_date").select("f_ic").collect()]
    assert got[:4] == [None] * 4
    assert math.isclose(got[4], 0.782467, abs_tol=1e-6) and math.isclose(got[5], 0.644902, abs_tol=1e-6)


@pytest.mark.parametrize("method", ["series", "window"])
def test_rolling_ic_constant_window_is_null(spark, method):
    df = _ic_input(spark, [0.1] * 30, list(np.linspace(0, 1, 30)))
    got = rolling_ic(df, ["f"], window=10, min_periods=3, method=method).select("f_ic").collect()
    assert all(r[0] is None for r in got)


def test_series_and_window_plans_agree_on_panel(spark):
    factors = etf.etf_factors(spark, data_dir("odd"))
    a = rolling_ic(factors, FACTOR_COLUMNS, method="series").toPandas()
    b = rolling_ic(factors, FACTOR_COLUMNS, method="window").toPandas()
    assert_same_rows(a, b[list(a.columns)], key=["ts_code", "trade_date"], rel=1e-9, abs_tol=1e-9)
    lagged = rolling_ic(factors, FACTOR_COLUMNS, ic_lag=1, method="series").toPandas()
    lagged_w = rolling_ic(factors, FACTOR_COLUMNS, ic_lag=1, method="window").toPandas()
    assert_same_rows(lagged, lagged_w[list(lagged.columns)], key=["ts_code", "trade_date"], rel=1e-9, abs_tol=1e-9)


def test_ic_values_bounded_and_no_nan(spark):
    ic = etf.factor_ic_table(spark, data_dir("odd"))
    stats = ic.agg(F.max(F.abs("ts_ic")), F.count_if(F.isnan("ts_ic"))).first()
    assert stats[0] <= 1.0 and stats[1] == 0


def test_causal_scores_ignore_later_bars(spark):
    """Adding bars after a date never changes a causal score on or before it."""
    folder = data_dir("sf0.001")
    full = etf.causal_daily_scores(spark, folder)
    from panelrank.operators.cleaning import clean_fund_bars
    from panelrank.operators.ic import rolling_ic as ric
    from panelrank.operators.scoring import daily_scores
    from panelrank.sources.landed import LandedTables

    cut = dt.date(2025, 6, 30)
    bars = clean_fund_bars(LandedTables(spark, folder).fund_bars).where(F.col("trade_date") <= F.lit(cut))
    early = daily_scores(ric(factor_table(bars), FACTOR_COLUMNS, ic_lag=1), FACTOR_COLUMNS)
    a = full.where(F.col("trade_date") <= F.lit(cut)).toPandas()
    b = early.toPandas()
    assert_same_rows(a, b[list(a.columns)], key=["ts_code", "trade_date"], rel=1e-9, abs_tol=1e-12)


def test_results_ignore_row_order_and_partitioning(spark, scratch_dir):
    """The landed ETF bars written back shuffled into other files give the same outputs."""
    import os

    from panelrank.sources.landed import TABLES

    source = data_dir("odd")
    shuffled = os.path.join(scratch_dir, "shuffled")
    for name in TABLES:
        df = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        if name == "fund_bars":
            df = df.orderBy(F.rand(17)).repartition(7)
        df.write.parquet(os.path.join(shuffled, f"{name}.parquet"))
    for query in (etf.fund_bars_clean, etf.etf_factor_table, etf.robust_scores_signals):
        a = query(spark, source).toPandas()
        b = query(spark, shuffled).toPandas()
        assert_same_rows(b, a, key=["ts_code", "trade_date"], rel=1e-12, abs_tol=1e-12)


def test_ic_long_and_wide_round_trip(spark):
    from panelrank.operators.ic import ic_long, ic_wide, wide_ic_rows

    wide = rolling_ic(etf.etf_factors(spark, data_dir("sf0.001")), FACTOR_COLUMNS)
    direct = wide_ic_rows(wide, FACTOR_COLUMNS).toPandas()
    back = ic_wide(ic_long(wide, FACTOR_COLUMNS), FACTOR_COLUMNS).toPandas()
    assert_same_rows(back, direct[list(back.columns)], key=["ts_code", "trade_date"], rel=1e-15, abs_tol=0)
