"""Loads and stored-table jobs: closed forms against run-by-run replays, idempotent
reruns, restarts, and the streaming load against its batch equivalent."""

from __future__ import annotations

import datetime as dt
import glob
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from panelrank.operators.loads import parsed_watermarks, replay_runs
from panelrank.plans import etf, jobs, loads
from panelrank.sources.landed import LandedTables
from panelrank.streaming.stock_feed import batch_equivalent, run_stream_load, starting_marks
from tests.conftest import data_dir
from tests.frames import assert_same_rows

AS_OF = dt.date(2026, 6, 30)
START = dt.date(2023, 6, 30)


def _replay_by_hand(rows):
    """Apply runs one at a time with a table-wide watermark (written for the test)."""
    table = {}
    for run in sorted({r[0] for r in rows}):
        per_key = {}
        for b, aid, code, day in sorted(r for r in rows if r[0] == run and r[3] <= AS_OF):
            per_key.setdefault((code, day), (b, aid, code, day))
        mark = max((k[1] for k in table), default=None)
        for (code, day), r in per_key.items():
            if (mark is None and day >= START) or (mark is not None and day > mark):
                table[(code, day)] = r
    return sorted(table.values())


def test_replay_matches_run_by_run(spark):
    rnd = random.Random(4)
    rows, aid = [], 0
    for run in range(1, 13):
        for _ in range(25):
            aid += 1
            day = START + dt.timedelta(days=rnd.randint(-40, 1200))
            rows.append((run, aid, f"C{rnd.randint(0, 3)}", day))
    df = spark.createDataFrame(rows, "batch_no int, arrival_id long, ts_code string, trade_date date")
    got = sorted(tuple(r) for r in replay_runs(df, AS_OF).select("batch_no", "arrival_id", "ts_code", "trade_date").collect())
    assert got == _replay_by_hand(rows)


def _split_feed(folder, out_dir, parts):
    table = pq.read_table(os.path.join(folder, "stock_feed.parquet")).sort_by("arrival_id")
    os.makedirs(out_dir, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(out_dir, f"run-{i:03d}.parquet"))
        t = 1_700_000_000 + i
        os.utime(os.path.join(out_dir, f"run-{i:03d}.parquet"), (t, t))


def test_stream_load_matches_batch_and_restarts(spark, scratch_dir):
    folder = data_dir("odd")
    landed = LandedTables(spark, folder)
    listed = loads.member_etf_map(spark, folder).select(F.col("con_code").alias("ts_code"), "etf_code")
    marks = starting_marks(listed, parsed_watermarks(landed.stock_daily.select("ts_code", "trade_date")), AS_OF)
    expected = batch_equivalent(landed.stock_feed, marks, AS_OF).toPandas()
    results = []
    for parts in (1, 4):
        root = os.path.join(scratch_dir, f"stream{parts}")
        _split_feed(folder, os.path.join(root, "feed"), parts)
        target, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
        run_stream_load(spark, os.path.join(root, "feed"), marks, target, ckpt, AS_OF, max_files_per_trigger=1)
        n = spark.read.parquet(target).count()
        run_stream_load(spark, os.path.join(root, "feed"), marks, target, ckpt, AS_OF, max_files_per_trigger=1)
        assert spark.read.parquet(target).count() == n
        results.append(spark.read.parquet(target).toPandas())
    for got in results:
        assert_same_rows(got, expected[list(got.columns)], key=["ts_code", "trade_date"])


def _files_by_month(store, table):
    return {m: sorted(os.listdir(m)) for m in glob.glob(os.path.join(store.path(table), "_month=*"))}


REFRESHES = {
    "etf_factors": (jobs.refresh_factor_table, jobs.read_factor_table, etf.etf_factor_table),
    "etf_score_robust": (jobs.refresh_score_table, jobs.read_score_table, etf.robust_scores_signals),
}


def test_stream_rule_matches_row_by_row_replay(spark):
    """The batch form of the streaming rule equals a plain loop over the feed in arrival order."""
    from panelrank.streaming.stock_feed import eligible_rows

    folder = data_dir("odd")
    landed = LandedTables(spark, folder)
    listed = loads.member_etf_map(spark, folder).select(F.col("con_code").alias("ts_code"), "etf_code")
    marks = starting_marks(listed, parsed_watermarks(landed.stock_daily.select("ts_code", "trade_date")), AS_OF)
    rows = eligible_rows(landed.stock_feed, marks, AS_OF).select("arrival_id", "ts_code", "trade_date", "_mark0").collect()
    mark, accepted = {}, set()
    for r in sorted(rows, key=lambda r: r["arrival_id"]):
        current = mark.get(r["ts_code"], r["_mark0"])
        if r["trade_date"] > current:
            accepted.add(r["arrival_id"])
            mark[r["ts_code"]] = r["trade_date"]
        else:
            mark[r["ts_code"]] = current
    got = {r["arrival_id"] for r in batch_equivalent(landed.stock_feed, marks, AS_OF).select("arrival_id").collect()}
    assert got == accepted and len(accepted) > 0
