"""Cross-sectional robust scores and the strategy ledger on hand-sized inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from panelrank.operators.backtest import equity_curve, instrument_performance, top_n_signals
from panelrank.operators.scoring import robust_scores

V = [1.0, 2.0, 2.0, 4.0, 7.0, 11.0, 30.0]
DAY = dt.date(2024, 1, 2)


def _scores(spark, values):
    rows = [(f"E{i}", DAY, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "ts_code string, trade_date date, etf_score double")


def test_robust_scores_worked_values(spark):
    got = robust_scores(_scores(spark, V)).orderBy("ts_code").collect()
    z = [-0.674491, -0.458837, -0.458837, 0.0, 0.688256, 1.605930, 5.703347]
    rank = [-0.714286, -0.285714, -0.285714, 0.142857, 0.428571, 0.714286, 1.0]
    for row, ez, er in zip(got, z, rank):
        assert math.isclose(row["robust_z"], ez, abs_tol=1e-6)
        assert math.isclose(row["score_rank"], er, abs_tol=1e-6)
    assert [r["signal"] for r in got] == [0, 0, 0, 0, 0, 0, 1]
    assert [r["etf_score"] for r in got] == V


def test_one_missing_score_blanks_the_day(spark):
    got = robust_scores(_scores(spark, V + [None])).orderBy("ts_code").collect()
    assert all(r["robust_z"] is None and r["signal"] == 0 for r in got)
    assert math.isclose(got[-2]["score_rank"], 1.0) and got[-1]["score_rank"] is None
    ignore = robust_scores(_scores(spark, V + [None]), skip_missing=True).orderBy("ts_code").collect()
    assert math.isclose(ignore[0]["robust_z"], -0.674491, abs_tol=1e-6) and ignore[-1]["robust_z"] is None


def test_short_signals(spark):
    values = [-50.0] + [float(v) for v in range(1, 20)]
    got = robust_scores(_scores(spark, values), short_value=-1).orderBy("etf_score").collect()
    shorts = [r["robust_z"] <= -0.8 and r["score_rank"] <= -0.8 for r in got]
    longs = [r["robust_z"] >= 0.8 and r["score_rank"] >= 0.8 for r in got]
    assert shorts[0] and [r["signal"] for r in got] == [-1 if s else (1 if g else 0) for s, g in zip(shorts, longs)]
    longs = robust_scores(_scores(spark, values)).collect()
    assert all(r["signal"] in (0, 1) for r in longs)


def test_top_n_ties(spark):
    df = spark.createDataFrame([(f"E{i}", DAY, v) for i, v in enumerate([5.0, 4.0, 4.0, 4.0, None])],
                               "ts_code string, trade_date date, score_rank double")
    assert top_n_signals(df, 2).where("entry").count() == 1
    assert top_n_signals(df, 3).where("entry").count() == 4


def _grid(spark, code, closes, entries):
    rows = [(code, DAY + dt.timedelta(days=i), c, e) for i, (c, e) in enumerate(zip(closes, entries))]
    return spark.createDataFrame(rows, "ts_code string, trade_date date, close double, entry boolean")


def test_equity_worked_example(spark):
    curve = equity_curve(_grid(spark, "E", [10.0, 11.0, 9.9, 12.0], [True, True, False, False]))
    eq = [r["equity"] for r in curve.orderBy("trade_date").collect()]
    for a, b in zip(eq, [999900.01, 1099890.011, 989802.0198, 989802.0198]):
        assert math.isclose(a, b, abs_tol=1e-4)
    perf = instrument_performance(curve).first()
    assert math.isclose(perf["total_return"], -0.010198, abs_tol=1e-6)
    assert math.isclose(perf["max_drawdown"], -0.10009, abs_tol=1e-5)


def _ledger(closes, entries, cash=1_000_000.0, fee=1e-4):
    """A plain cash-and-shares account, written for the test."""
    shares, pos, last_px, out = 0.0, 0, None, []
    for c, e in zip(closes, entries):
        if c is not None:
            last_px = c
            want = 1 if e else 0
            if want == 1 and pos == 0:
                shares, cash, pos = cash / (1 + fee) / c, 0.0, 1
            elif want == 0 and pos == 1:
                cash, shares, pos = shares * c * (1 - fee), 0.0, 0
        out.append(cash + shares * (last_px or 0.0))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equity_matches_ledger_with_missing_prices(spark, seed):
    rnd = random.Random(seed)
    closes, entries, px = [], [], 10.0
    for _ in range(80):
        px *= math.exp(rnd.gauss(0, 0.03))
        closes.append(None if rnd.random() < 0.15 else px)
        entries.append(rnd.random() < 0.5)
    curve = equity_curve(_grid(spark, "E", closes, entries)).orderBy("trade_date").collect()
    ledger = _ledger(closes, entries)
    for row, ref in zip(curve, ledger):
        if ref:
            assert math.isclose(row["equity"], ref, rel_tol=1e-9)
