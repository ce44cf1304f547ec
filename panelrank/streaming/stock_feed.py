"""Streaming stock load: landed stock bars appended to the stored table as they arrive.

The feed is read as a file stream in arrival order.  Each listed stock keeps one
piece of state, its mark (the latest date loaded).  A row of a listed stock with
a valid ``yyyyMMdd`` date after its mark and on or before the as-of date is
appended, and the mark moves to that date; any other row is dropped.  So a row
dated before a later-dated row that arrived earlier is never loaded.

Exactly-once output comes from the file sink's commit log and the query
checkpoint: a restart resumes from the last committed micro-batch.  The marks
start from the stored table's per-stock watermarks (or ``as_of - 366`` days),
attached to each row by a stream-static join.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from panelrank.functions.dates import as_date, parse_vendor_date
from panelrank.functions.numeric import finite_or_null
from panelrank.operators.cleaning import STOCK_BAR_COLUMNS

OUTPUT_COLUMNS = ["ts_code", "trade_date", *STOCK_BAR_COLUMNS, "etf_code", "arrival_id"]
OUTPUT_SCHEMA = StructType(
    [StructField("ts_code", StringType()), StructField("trade_date", DateType())]
    + [StructField(c, DoubleType()) for c in STOCK_BAR_COLUMNS]
    + [StructField("etf_code", StringType()), StructField("arrival_id", LongType())]
)
STATE_SCHEMA = StructType([StructField("mark", DateType())])
FEED_SCHEMA = StructType(
    [
        StructField("arrival_id", LongType()),
        StructField("batch_no", LongType()),
        StructField("ts_code", StringType()),
        StructField("trade_date", StringType()),
    ]
    + [StructField(c, DoubleType()) for c in STOCK_BAR_COLUMNS]
)


def starting_marks(listed: DataFrame, watermarks: DataFrame, as_of, default_days: int = 366) -> DataFrame:
    """Per listed stock (ts_code, etf_code): its initial mark ``_mark0``."""
    return listed.join(watermarks, "ts_code", "left").select(
        "ts_code", "etf_code",
        F.coalesce(F.col("watermark"), F.date_sub(as_date(as_of), default_days)).alias("_mark0"),
    )


def eligible_rows(feed: DataFrame, marks: DataFrame, as_of) -> DataFrame:
    """Feed rows of listed stocks with a valid date on or before ``as_of``, tagged with
    the ETF and the stock's initial mark (a stateless step, also valid on a stream)."""
    dated = feed.withColumn("trade_date", parse_vendor_date("trade_date")).where(
        F.col("trade_date").isNotNull() & (F.col("trade_date") <= as_date(as_of))
    )
    values = [finite_or_null(c).alias(c) for c in STOCK_BAR_COLUMNS]
    return dated.select("arrival_id", "ts_code", "trade_date", *values).join(marks, "ts_code")


def _advance(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Accept, in arrival order, the rows dated after the running mark; keep the new mark."""
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("arrival_id", kind="stable")
    dates = pd.to_datetime(pdf["trade_date"]).to_numpy(dtype="datetime64[D]")
    if state.exists:
        mark = np.datetime64(state.get[0], "D")
    else:
        mark = np.datetime64(pd.to_datetime(pdf["_mark0"].iloc[0]), "D")
    before = np.maximum.accumulate(np.concatenate([[mark], dates]))[:-1]
    accepted = pdf[dates > before]
    new_mark = max(mark, dates.max()) if len(dates) else mark
    state.update((pd.Timestamp(new_mark).date(),))
    yield accepted[OUTPUT_COLUMNS]


def accepted_stream(rows: DataFrame) -> DataFrame:
    """The stateful step: one mark per stock, rows taken in ``arrival_id`` order."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return rows.groupBy("ts_code").applyInPandasWithState(
        _advance, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def run_stream_load(
    spark: SparkSession,
    feed_path: str,
    marks: DataFrame,
    target: str,
    checkpoint: str,
    as_of,
    max_files_per_trigger: int | None = None,
) -> int:
    """Run the streaming load until the feed is drained; returns the micro-batch count.

    ``feed_path`` is a folder (or file) of landed Parquet files, read oldest
    first.  Rows are appended to the Parquet table at ``target``; progress lives
    in ``checkpoint``, so calling this again resumes where the last run stopped
    and appends nothing twice.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, pattern = _folder_and_pattern(spark, feed_path)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    feed = reader.parquet(folder)
    accepted = accepted_stream(eligible_rows(feed, marks, as_of))
    query = (
        accepted.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return len(query.recentProgress)


def _folder_and_pattern(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads a folder; a single file is read as its folder plus a name filter."""
    base = path.rstrip("/")
    files = spark.read.parquet(base).inputFiles()
    is_file = len(files) == 1 and files[0].rstrip("/").endswith("/" + base.rsplit("/", 1)[-1])
    if not is_file:
        return base, None
    folder, name = base.rsplit("/", 1)
    return folder, name


def batch_equivalent(feed: DataFrame, marks: DataFrame, as_of) -> DataFrame:
    """The same result computed as one batch window, for checking and backfills.

    A row is accepted when its date is after the largest of the stock's initial
    mark and the dates of its eligible rows that arrived earlier.
    """
    rows = eligible_rows(feed, marks, as_of)
    earlier = Window.partitionBy("ts_code").orderBy("arrival_id").rowsBetween(Window.unboundedPreceding, -1)
    marked = rows.withColumn("_mark", F.greatest(F.col("_mark0"), F.max("trade_date").over(earlier)))
    return marked.where(F.col("trade_date") > F.col("_mark")).select(*OUTPUT_COLUMNS)
