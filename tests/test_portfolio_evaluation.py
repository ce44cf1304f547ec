"""The shared account against a loop over cash and shares; scores within industries, the
parameter sweep, predictive power and tracking against plain recomputations."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelrank.operators import backtest as bt
from panelrank.operators.cleaning import clean_fund_bars, clean_stock_daily
from panelrank.operators.evaluation import predictive_power, tracking_quality
from panelrank.operators.portfolio import account_curve, account_weights, rebalance_orders
from panelrank.plans import backtest, etf
from panelrank.plans.stocks import stock_scores
from panelrank.sources.landed import LandedTables
from tests.conftest import data_dir
from tests.frames import assert_same_rows

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=k) for k in range(40)]


def random_panel(seed, codes=6):
    """Closes (some missing) and entry flags (some days without any)."""
    rng = random.Random(seed)
    price = {f"{k}.SH": 10.0 + k for k in range(codes)}
    rows = []
    for day in DAYS:
        quiet = rng.random() < 0.2
        for code in price:
            price[code] *= 1 + rng.uniform(-0.05, 0.05)
            rows.append((code, day, None if rng.random() < 0.15 else price[code], not quiet and rng.random() < 0.4))
    return rows


def account_by_hand(rows, fee=0.0001):
    """Buy and sell shares of one account at each close (written for the test)."""
    table = {(c, d): (p, e) for c, d, p, e in rows}
    codes = sorted({r[0] for r in rows})
    last, chosen, shares, cash, out, orders = {}, dict.fromkeys(codes, False), {}, 1e6, [], []
    market, before = 1e6, {}
    for day in DAYS:
        for c in codes:
            price, entry = table[c, day]
            if price is not None:
                last[c], chosen[c] = price, entry
        moves = [last[c] / before[c] - 1 for c in before]
        market *= 1 + (sum(moves) / len(moves) if moves else 0)
        before = dict(last)
        value = cash + sum(n * last[c] for c, n in shares.items())
        picked = [c for c in codes if chosen[c]]
        old = {c: n * last[c] / value for c, n in shares.items()}
        new = {c: 1 / len(picked) for c in picked}
        traded = sum(abs(new.get(c, 0) - old.get(c, 0)) for c in codes)
        value *= 1 - fee * traded
        shares = {c: w * value / last[c] for c, w in new.items()}
        cash = 0 if picked else value
        out.append((day, len(picked), traded, value, market))
        orders += [(day, c, "buy" if c not in old else "adjust" if c in new else "sell", old.get(c, 0), new.get(c, 0)) for c in {*old, *new}]
    return out, sorted(orders)


@pytest.mark.parametrize("seed", [1, 2])
def test_shared_account_matches_cash_and_shares(spark, seed):
    rows = random_panel(seed)
    weights = account_weights(spark.createDataFrame(rows, "ts_code string, trade_date date, close double, entry boolean"))
    days, orders = account_by_hand(rows)
    curve = account_curve(weights).orderBy("trade_date").collect()
    assert [r.n_held for r in curve] == [d[1] for d in days]
    for column, k in (("turnover", 2), ("equity", 3), ("benchmark_equity", 4)):
        assert np.allclose([r[column] for r in curve], [d[k] for d in days], rtol=1e-9, atol=1e-9), column
    equity = np.array([d[3] for d in days])
    assert np.allclose([r.drawdown for r in curve], equity / np.maximum.accumulate(equity) - 1)
    plan = sorted(tuple(r) for r in rebalance_orders(weights).collect())
    assert [r[:3] for r in plan] == [o[:3] for o in orders]
    assert np.allclose([r[3:5] for r in plan], [o[3:5] for o in orders])
    for day in DAYS:
        total = sum(r[4] for r in plan if r[0] == day)
        assert total == pytest.approx(1) or total == 0


def test_portfolio_reads_csv_files(spark, scratch_dir):
    frame = pd.DataFrame(random_panel(3), columns=["ts_code", "trade_date", "close", "entry"])
    frame["score_rank"] = np.where(frame["entry"], 2.0, np.nan)
    text = [d.strftime("%Y%m%d" if k % 3 else "%Y-%m-%d") for k, d in enumerate(frame["trade_date"])]
    paths = []
    for name, column in (("prices", "close"), ("scores", "score_rank")):
        paths.append(os.path.join(scratch_dir, f"{name}.csv"))
        frame.assign(trade_date=text)[["trade_date", column, "ts_code"]].to_csv(paths[-1], index=False)
    found = backtest.portfolio_curve_from_csv(spark, *paths, n=50)
    grid = spark.createDataFrame(frame[["ts_code", "trade_date", "close", "entry"]].astype(object).where(lambda x: x.notna(), None), "ts_code string, trade_date date, close double, entry boolean")
    assert_same_rows(found.toPandas(), account_curve(account_weights(grid)).toPandas(), key=["trade_date"])


def test_sweep_gives_each_strategy_on_its_own(spark):
    folder = data_dir("sf0.001")
    found = {(r.ic_window, r.top_n): tuple(r)[2:] for r in backtest.strategy_parameter_sweep(spark, folder, (40, 60), (5, 10)).collect()}
    assert sorted(found) == [(40, 5), (40, 10), (60, 5), (60, 10)]
    bars = clean_fund_bars(LandedTables(spark, folder).fund_bars)
    scores = etf.robust_scores(etf.causal_daily_scores(spark, folder))
    for n in (5, 10):
        grid = bt.align_panels(bars, bt.top_n_signals(scores, n))
        alone = bt.performance_summary(bt.instrument_performance(bt.equity_curve(grid))).first()
        assert found[60, n] == pytest.approx(tuple(alone), abs=2e-4)


def test_stocks_are_scored_within_their_industry_only(spark):
    bars = clean_stock_daily(LandedTables(spark, data_dir("odd")).stock_daily)
    etfs = [r[0] for r in bars.where("etf_code is not null").groupBy("etf_code").agg(F.countDistinct("ts_code").alias("n")).orderBy(F.desc("n"), "etf_code").limit(2).collect()]
    every = stock_scores(bars).where(F.col("etf_code") == etfs[0]).toPandas()
    other = bars.where(F.col("etf_code") == etfs[1]).select("ts_code").distinct()
    mine = bars.where(F.col("etf_code") == etfs[0]).select("ts_code").distinct()
    fewer = stock_scores(bars.join(other.exceptAll(mine), "ts_code", "left_anti")).where(F.col("etf_code") == etfs[0]).toPandas()
    assert len(every) == bars.where(F.col("etf_code") == etfs[0]).count() > 0
    assert_same_rows(every, fewer, key=["ts_code", "trade_date"], rel=0, abs_tol=0)
    assert set(every["signal"]) <= {0, 1}


def test_lone_stock_has_no_score(spark):
    bars = [(f"{k}.SZ", day, *[10.0 + ((j * (k + 3)) % 7)] * 4, 1.0, 5.0 + j, "A" if k < 3 else "B") for k in range(4) for j, day in enumerate(DAYS)]
    bars = spark.createDataFrame(bars, "ts_code string, trade_date date, close double, high double, low double, pre_close double, pct_chg double, vol double, etf_code string")
    found = stock_scores(bars).groupBy("etf_code").agg(F.count("*").alias("n"), F.count("stock_score").alias("scored"), F.max("signal").alias("s")).orderBy("etf_code").collect()
    assert (found[0].n, found[1].n, found[1].scored, found[1].s) == (120, 40, 0, 0) and found[0].scored > 0


def test_predictive_power_uses_ranks_only(spark):
    rng = np.random.default_rng(4)
    frame = pd.DataFrame({"trade_date": np.repeat(DAYS[:6], 11), "etf_score": rng.integers(-4, 5, 66) / 2.0, "next_return": rng.normal(size=66).round(1)})
    frame.loc[::9, "etf_score"] = np.nan
    frame.loc[frame["trade_date"] == DAYS[4], "etf_score"] = 1.0
    frame = frame[(frame["trade_date"] != DAYS[5]) | (frame.index == 60)]
    rows = spark.createDataFrame(frame.astype(object).where(frame.notna(), None), "trade_date date, etf_score double, next_return double")
    found = {r.trade_date: r for r in predictive_power(rows).collect()}
    for day, own in frame.dropna().groupby("trade_date"):
        rank, n = own["etf_score"].rank(), len(own)
        ic = rank.corr(own["next_return"].rank()) if rank.nunique() > 1 else None
        assert found[day].n == n
        assert found[day].rank_ic == (None if ic is None else pytest.approx(ic, abs=1e-9))
        for column, part in (("top_return", own[5 * rank > 4 * n]), ("bottom_return", own[5 * rank <= n])):
            assert found[day][column] == (pytest.approx(part["next_return"].mean()) if len(part) else None)
    assert len(found) == frame.dropna()["trade_date"].nunique()
    changed = predictive_power(rows.withColumn("etf_score", F.exp("etf_score") * 3 - 1))
    assert_same_rows(changed.toPandas(), predictive_power(rows).toPandas(), key=["trade_date"])


def test_tracking_uses_common_days(spark):
    rng = np.random.default_rng(6)
    index = pd.DataFrame({"ts_code": "1.SI", "trade_date": DAYS, "close": 100 * np.exp(np.cumsum(rng.normal(0, 0.02, 40)))})
    fund = index.assign(ts_code="1.SH", close=index["close"] / 50 * np.exp(rng.normal(0, 0.001, 40)))
    index.loc[[3, 4], "close"] = np.nan
    fund = fund.drop(index=[4, 9, 20])
    pairs = spark.createDataFrame([("1.SI", "1.SH"), ("2.SI", "2.SH")], "sw string, etf_code string")
    schema = "ts_code string, trade_date date, close double"
    frames = [spark.createDataFrame(f.astype(object).where(f.notna(), None), schema) for f in (fund, index)]
    found = {r.sw: r for r in tracking_quality(pairs, *frames).collect()}
    both = fund.merge(index.dropna(), on="trade_date")
    e, i = both["close_x"].pct_change().dropna(), both["close_y"].pct_change().dropna()
    assert tuple(found["1.SI"])[2:] == pytest.approx((
        len(both), e.cov(i) / i.var(), e.corr(i), (e - i).std(),
        both["close_x"].iloc[-1] / both["close_x"].iloc[0] - both["close_y"].iloc[-1] / both["close_y"].iloc[0],
    ))
    assert tuple(found["2.SI"]) == ("2.SI", "2.SH", 0, None, None, None, None)
