"""Column functions: date parsing, normal quantiles/tails, average ranks."""

from __future__ import annotations

import datetime as dt
import math
import statistics

from pyspark.sql import functions as F

from panelrank.functions.dates import parse_trade_date, parse_vendor_date, years_back
from panelrank.functions.ranking import average_rank


def test_parse_trade_date_layouts_and_junk(spark):
    texts = ["20250724", "2025-07-24", "", "N/A", "0", "2025/3/7", "2025-02-30", "20250230", None, " 20250724"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_trade_date("s")).collect()]
    day = dt.date(2025, 7, 24)
    assert got == [day, day, None, None, None, None, None, None, None, None]
    vendor = [r[0] for r in df.select(parse_vendor_date("s")).collect()]
    assert vendor[0] == day and vendor[1] is None


def test_parse_integer_and_date_inputs(spark):
    df = spark.createDataFrame([(20250724, dt.date(2025, 7, 24))], "i int, d date")
    row = df.select(parse_trade_date("i"), parse_trade_date("d")).first()
    assert row[0] == row[1] == dt.date(2025, 7, 24)


def test_years_back_clamps_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    assert df.select(years_back("d", 3)).first()[0] == dt.date(2021, 2, 28)


def test_average_rank_descending_with_ties_and_null(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 4.0), (3, 4.0), (4, 4.0), (5, None)], "i int, v double")
    df = df.withColumn("g", F.lit(1))
    got = {r[0]: r[1] for r in df.select("i", average_rank("v", ["g"], descending=True)).collect()}
    assert got == {1: 1.0, 2: 3.0, 3: 3.0, 4: 3.0, 5: None}


def test_date_bounds(spark):
    from panelrank.functions.dates import date_bounds

    df = spark.createDataFrame([(dt.date(2024, 2, 29),)], "d date")
    row = df.select(*[c.alias(k) for k, c in date_bounds("d", 3, 365).items()]).first()
    assert (row["next_day"], row["years_back"], row["days_back"]) == ("20240301", "20210228", "20230301")
