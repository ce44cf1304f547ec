"""Releases of stored tables, the market load and the stock sync: stopped writes, restarts and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from panelrank.operators.loads import merged_bars
from panelrank.plans import jobs, loads
from tests.conftest import data_dir

D = [dt.date(2024, 7, k) for k in range(1, 29)]


def test_changes_between_releases(spark):
    schema = "ts_code string, trade_date date, v double, s string"
    old = spark.createDataFrame([("a", D[0], 1.0, "x"), ("b", D[0], 1.0, "x"), ("c", D[0], None, None), ("d", D[0], None, "x"), ("e", D[5], 2.0, "x")], schema)
    new = spark.createDataFrame([("a", D[0], 1.0 + 1e-12, "x"), ("b", D[0], 1.0, "y"), ("c", D[0], None, None), ("d", D[0], 3.0, "x"), ("f", D[1], 2.0, "x")], schema)
    assert tuple(jobs.table_changes(old, new, ["ts_code", "trade_date"]).first()) == (1, 1, 2, 2, D[1])


COLUMNS = ["open", "high", "low", "close", "pre_close", "change", "pct_chg", "vol", "amount"]


def bar(code, day, close, *rest, vol=1.0):
    return (code, day, 1.0, 1.0, 1.0, close, 1.0, 1.0, 1.0, vol, 1.0, *rest)


def test_merge_takes_corrections_column_by_column(spark):
    schema = "ts_code string, trade_date date, " + ", ".join(f"{c} double" for c in COLUMNS) + ", etf_code string"
    stored = [bar("1", D[0], 5.0, "E"), bar("1", D[1], 5.0, None), bar("1", D[2], None, "E"), bar("2", D[0], 5.0, "F")]
    feed = [bar("1", D[0], None, "X", vol=None), bar("1", D[1], 6.0, "X", vol=None), bar("1", D[2], 7.0, "X"), bar("3", D[0], None, "G")]
    merged = merged_bars(spark.createDataFrame(stored, schema), spark.createDataFrame(feed, schema), COLUMNS)
    found = {(r.ts_code, r.trade_date): (r.close, r.vol, r.etf_code, r.status) for r in merged.collect()}
    assert found == {
        ("1", D[0]): (5.0, 1.0, "E", "kept"), ("1", D[1]): (6.0, 1.0, None, "corrected"), ("1", D[2]): (7.0, 1.0, "E", "corrected"),
        ("2", D[0]): (5.0, 1.0, "F", "kept"), ("3", D[0]): (None, 1.0, "G", "added"),
    }


def test_sync_loses_no_stored_day(spark):
    folder = data_dir("odd")
    merged = jobs.stock_table_sync(spark, folder)
    stored = loads.stock_daily_clean(spark, folder)
    assert stored.join(merged, ["ts_code", "trade_date"], "left_anti").isEmpty()
    assert merged.count() == merged.select("ts_code", "trade_date").distinct().count()
    assert {r.status for r in merged.select("status").distinct().collect()} == {"added", "corrected", "kept"}
