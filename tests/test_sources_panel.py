"""Sources and sinks round trips, and the general panel operators."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelrank.operators.backtest import panel_matrix
from panelrank.operators.panel import (
    common_keys,
    conform_columns,
    dedupe,
    drop_missing,
    fill_code,
    finite_columns,
    preview,
    self_mapped_rows,
    union_batches,
    universe,
)
from panelrank.session import clear_scratch, materialize

DAY = dt.date(2024, 1, 2)


def test_materialize_reads_back_the_same_rows(spark):
    df = spark.range(100).withColumn("sq", F.col("id") * F.col("id"))
    out = materialize(df, "test-materialize")
    assert out.count() == 100 and out.agg(F.sum("sq")).first()[0] == sum(i * i for i in range(100))


def test_panel_helpers(spark):
    df = spark.createDataFrame(
        [("A", DAY, 1.0, 10), ("A", DAY, 2.0, 5), ("B", DAY, float("nan"), 7), (None, DAY, None, 8)],
        "ts_code string, trade_date date, close double, arrival_id int",
    )
    first = dedupe(df.where(F.col("ts_code").isNotNull()), ["ts_code", "trade_date"], ["arrival_id"])
    assert sorted((r["ts_code"], r["arrival_id"]) for r in first.collect()) == [("A", 5), ("B", 7)]
    assert finite_columns(df, ["close"]).where(F.col("close").isNull()).count() == 2
    assert drop_missing(df, ["ts_code", "close"]).count() == 2
    assert conform_columns(df, {"close": "px"}, ["ts_code", "px"]).columns == ["ts_code", "px"]
    assert universe(df, "ts_code", "code").count() == 2
    assert fill_code(df.drop("ts_code"), "Z").select("ts_code").distinct().first()[0] == "Z"
    assert self_mapped_rows(df).count() == 0
    mapped = df.withColumn("etf_code", F.lit("A"))
    assert self_mapped_rows(mapped).count() == 2
    both = union_batches(df.select("ts_code"), df.select("ts_code", "close"))
    assert both.columns == ["ts_code", "close"] and both.count() == 8
    assert common_keys(df, df.where("ts_code = 'A'"), "ts_code").count() == 1
    assert [r["arrival_id"] for r in preview(df.where("ts_code is not null"), 2, ["ts_code", "arrival_id"]).collect()] == [5, 10]


def test_panel_matrix_rejects_duplicate_keys(spark):
    df = spark.createDataFrame([("A", DAY, 1.0), ("B", DAY, 2.0)], "ts_code string, trade_date date, close double")
    wide = panel_matrix(df, "close", ["A", "B"]).first()
    assert (wide["A"], wide["B"]) == (1.0, 2.0)
    with pytest.raises(PySparkException):
        panel_matrix(df.unionByName(df), "close", ["A", "B"]).collect()


def test_scratch_tables_are_removed(spark):
    path = materialize(spark.range(3), "short-lived").inputFiles()[0]
    folder = os.path.dirname(path.removeprefix("file://"))
    assert os.path.isdir(folder)
    clear_scratch(spark)
    assert not os.path.exists(folder)
