"""Adjusted prices, missing ranges, factor premia and the luck test against plain recomputations."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelrank.operators.evaluation import factor_premia, selection_luck
from panelrank.operators.history import adjusted_prices, market_calendar, missing_ranges
from panelrank.operators.ic import attach_ic
from panelrank.operators.industry import tag_constituents
from panelrank.operators.panel import sort_panel
from panelrank.plans import evaluation

DAYS = [dt.date(2024, 3, k) for k in range(1, 13)]
BARS = "ts_code string, trade_date date, pre_close double, open double, high double, low double, close double"


def test_payout_scales_earlier_prices(spark):
    closes = [10.0, 11.0, 9.0, 9.9, None, 12.0, 6.0]
    pre = [9.0, 10.0, 8.8, 9.0, 9.9, 5.0, 12.0]  # 2.2 paid out on the third day; no close before the sixth
    rows = [("a", d, p, c, c, c, c) for d, p, c in zip(DAYS, pre, closes)]
    rows += [("b", DAYS[0], 1.0, 4.0, 4.0, 4.0, 4.0), ("b", DAYS[2], 2.0, 4.0, 4.0, 4.0, 4.0)]  # a gap hides a move
    bars = spark.createDataFrame(rows, BARS)
    found = {(r.ts_code, r.trade_date): r for r in adjusted_prices(bars, market_calendar(bars)).collect()}
    own = [found["a", d] for d in DAYS[:7]]
    assert [r.adj_factor for r in own] == pytest.approx([0.8, 0.8, 1, 1, 1, 1, 1])
    assert own[0].adj_close == pytest.approx(8) and own[4].adj_close is None
    assert [r.adj_return for r in own] == [None, 0.1, round(9 / 8.8 - 1, 10), 0.1, None, None, -0.5]
    assert [found["b", d].adj_factor for d in (DAYS[0], DAYS[2])] == [1, 1]


def test_ranges_hold_every_missing_day_once(spark):
    held = {"a": [0, 1, 4, 5, 9], "b": list(range(10)), "c": [3], "d": [2, 9]}
    bars = spark.createDataFrame([(c, DAYS[k], 1.0, 1.0, 1.0, 1.0, None if (c, k) == ("d", 2) else 1.0 + (k == 5)) for c, ks in held.items() for k in ks], BARS)
    landed = spark.createDataFrame([("a", DAYS[2]), ("a", DAYS[2]), ("a", DAYS[7]), ("a", DAYS[10]), ("b", DAYS[3])], "ts_code string, trade_date date")
    found = sorted(tuple(r) for r in missing_ranges(bars, market_calendar(bars), landed).collect())
    assert found == [("a", DAYS[2], DAYS[3], 2, 1, False), ("a", DAYS[6], DAYS[8], 3, 1, True), ("d", DAYS[3], DAYS[8], 6, 0, None)]


def test_premia_are_daily_regressions(spark):
    rng = np.random.default_rng(8)
    frame = pd.DataFrame(rng.normal(size=(12 * 30, 3)), columns=["x", "y", "next_return"]).assign(trade_date=np.repeat(DAYS, 30))
    frame["next_return"] += 0.5 * frame["x"]
    frame.loc[3, "y"] = np.nan
    frame.loc[30:45, "x"] = np.nan  # too few rows
    frame.loc[60:89, "y"] = frame.loc[60:89, "x"] * 2  # no single solution
    rows = spark.createDataFrame(frame.astype(object).where(frame.notna(), None), "x double, y double, next_return double, trade_date date")
    premia, single = [], []
    for day, own in frame.dropna().groupby("trade_date"):
        if day in DAYS[1:3]:
            continue
        design = np.column_stack([np.ones(len(own)), own["x"], own["y"]])
        premia.append(np.linalg.solve(design.T @ design, design.T @ own["next_return"])[1])
        single.append(np.polyfit(own["x"], own["next_return"], 1)[0])
    found = {r.factor: r for r in factor_premia(rows, ["x", "y"]).collect()}
    assert tuple(found["x"])[1:] == pytest.approx((10, np.mean(premia), np.mean(premia) / (np.std(premia, ddof=1) / np.sqrt(10)), np.mean(np.array(premia) > 0), np.mean(single)))
    scaled = {r.factor: r for r in factor_premia(rows.withColumn("y", F.col("y") * 4), ["x", "y"]).collect()}
    assert tuple(scaled["x"])[1:] == pytest.approx(tuple(found["x"])[1:])
    assert tuple(factor_premia(rows.limit(5), ["x"]).first()) == ("x", 0, None, None, None, None)


def test_luck_of_a_selection(spark):
    pools = [[0.1, 0.0], [0.2, -0.1], [0.3, 0.1]]
    days = [(d, p, p[:1]) for d, p in zip(DAYS, pools)] + [(DAYS[5], [9.0], [])]
    days = spark.createDataFrame(days, "trade_date date, pool array<double>, chosen array<double>")
    row = selection_luck(days.repartition(3)).first()
    assert (row.n_days, row.n_runs) == (3, 10000)
    assert row.strategy_return == pytest.approx(1.1 * 1.2 * 1.3 - 1) and row.expected_return == pytest.approx(1.05 * 1.05 * 1.2 - 1)
    assert row.p_value == pytest.approx(1 / 8, abs=0.015) and row.random_mean == pytest.approx(row.expected_return, abs=0.015)
    assert tuple(selection_luck(days.coalesce(1)).first()) == pytest.approx(tuple(row))
    none = selection_luck(days.where(F.size("chosen") == 0)).first()
    assert none.n_days == 0 and none.strategy_return is None and none.p_value is None


def test_luck_test_of_the_strategy(spark):
    from tests.conftest import data_dir

    row = evaluation.selection_luck_test(spark, data_dir("sf0.001"), runs=2000).first()
    assert row.n_days > 100 and abs(row.random_mean - row.expected_return) < 0.1 * (row.random_p95 - row.random_p05)


def test_a_stock_in_two_etfs_keeps_one_row(spark):
    bars = spark.createDataFrame([("1", 1.0), ("2", 2.0)], "ts_code string, close double")
    mapping = spark.createDataFrame([("1", "B"), ("1", "A"), ("3", "C")], "con_code string, etf_code string")
    assert sorted(map(tuple, tag_constituents(bars, mapping).collect())) == [("1", 1.0, "A"), ("2", 2.0, None)]


def test_stored_ics_join_their_factors_and_panels_sort(spark):
    factors = spark.createDataFrame([("b", DAYS[0], 1.0), ("a", DAYS[1], 2.0), ("a", DAYS[0], 3.0)], "ts_code string, trade_date date, x double")
    wide = spark.createDataFrame([("a", DAYS[1], 0.5)], "ts_code string, trade_date date, x_ic double")
    joined = attach_ic(factors, wide)
    assert [tuple(r) for r in sort_panel(joined).collect()] == [("a", DAYS[0], 3.0, None), ("a", DAYS[1], 2.0, 0.5), ("b", DAYS[0], 1.0, None)]
    within = sort_panel(joined.repartition(1), within_partitions=True).collect()
    assert [r.ts_code for r in within] == ["a", "a", "b"]
