"""Snapshot and incremental loads of landed bars into stored tables.

A vendor's rows are landed in feed tables; a *load* decides which of them enter
the stored table.  The loop over codes of a request-per-code loader becomes one
join: the feed is joined to per-code ranges, and watermarks are aggregates
joined back, never collected.

Two watermark rules are supported:

* table-wide (:func:`replay_runs`): each landing run adds only rows dated after
  the table's latest date, so a row that lands late is never loaded;
* per code (:func:`pending_ranges`, :func:`rows_in_ranges`): each code resumes
  after its own latest stored date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions.dates import as_date, parse_trade_date, years_back
from panelrank.operators.panel import first_by

KEY = ["ts_code", "trade_date"]


def lookback_start(as_of, years: int = 3) -> Column:
    """``as_of`` minus ``years`` calendar years (29 February becomes 28 February)."""
    return years_back(as_of_date(as_of), years)


def as_of_date(as_of) -> Column:
    return as_date(as_of) if not isinstance(as_of, Column) else as_of


def snapshot_load(bars: DataFrame, codes: DataFrame, as_of, years: int = 3) -> DataFrame:
    """Bars of the listed ``codes`` (column ``code``) from ``as_of - years`` to ``as_of``.

    Both bounds are inclusive.  The code list is a semi join, so listed codes
    without bars are simply absent.
    """
    listed = codes.select(F.col("code").alias("ts_code"))
    day = F.col("trade_date")
    return bars.join(listed, "ts_code", "left_semi").where(
        (day >= lookback_start(as_of, years)) & (day <= as_of_date(as_of))
    )


def table_watermark(target: DataFrame, date: str = "trade_date") -> DataFrame:
    """One row: the latest date of the table, NULL when it is empty."""
    return target.agg(F.max(date).alias("watermark"))


def key_watermarks(target: DataFrame, code: str = "ts_code", date: str = "trade_date") -> DataFrame:
    """Latest date per code; codes without any date are left out."""
    return (
        target.where(F.col(date).isNotNull())
        .groupBy(code)
        .agg(F.max(date).alias("watermark"))
        .withColumnRenamed(code, "ts_code")
    )


def parsed_watermarks(stored: DataFrame) -> DataFrame:
    """Per-code watermarks of a stored table whose dates are text in either layout."""
    return key_watermarks(stored.withColumn("trade_date", parse_trade_date("trade_date")))


def run_watermarks(candidates: DataFrame, start, seed_watermark=None) -> DataFrame:
    """Per landing run, the table-wide watermark before it: (batch_no, _before).

    ``W_after(b) = max(W_before(b), M_b)`` where ``M_b`` is the latest candidate
    date of run ``b`` on or after ``start``, so ``W_before`` is the running maximum
    of earlier runs' ``M``, seeded with the stored table's watermark.  The result
    has one row per run, which the landing schedule bounds (one run a day).
    """
    day = F.col("trade_date")
    per_run = candidates.groupBy("batch_no").agg(F.max(F.when(day >= start, day)).alias("_m"))
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    before = F.max("_m").over(earlier)
    if seed_watermark is not None:
        before = F.greatest(before, as_date(seed_watermark))
    return per_run.select("batch_no", before.alias("_before"))


def replay_runs(candidates: DataFrame, as_of, years: int = 3, seed_watermark=None) -> DataFrame:
    """Rows a table-wide-watermark load adds when it applies the landing runs in order.

    ``candidates`` are valid rows of listed codes with ``batch_no`` and
    ``arrival_id``.  Per run, one row per key (lowest ``arrival_id``) is a
    candidate if dated on or before ``as_of``.  An empty table takes candidates
    dated from ``as_of - years``; otherwise only those dated after the table's
    latest date.  Equivalent to applying the runs one by one, in one pass.
    ``seed_watermark`` is the stored table's watermark when it is not empty.
    """
    start = lookback_start(as_of, years)
    in_scope = candidates.where(F.col("trade_date") <= as_of_date(as_of))
    per_run = first_by(in_scope, ["batch_no", *KEY], ["arrival_id"])
    marks = run_watermarks(per_run, start, seed_watermark)
    day, before = F.col("trade_date"), F.col("_before")
    added = per_run.join(F.broadcast(marks), "batch_no").where(
        F.when(before.isNull(), day >= start).otherwise(day > before)
    )
    return added.drop("_before")


def landing_report(runs: DataFrame, candidates: DataFrame, stored: DataFrame, as_of, years: int = 3) -> DataFrame:
    """What each landing run added to a table loaded by :func:`replay_runs`, and what came too late.

    ``runs`` lists the runs (``batch_no``), ``candidates`` are those of the load, and
    ``stored`` is the table with the ``batch_no`` that added each row.  ``watermark`` is the
    table's latest date before the run, and ``missed`` counts the run's candidates up to
    that date that the table doesn't hold.  As everything is derived from the stored
    rows, the report is right however often a load was stopped and repeated.
    """
    start = lookback_start(as_of, years)
    per_run = stored.groupBy("batch_no").agg(F.count(F.lit(1)).alias("added"), F.max("trade_date").alias("_last"))
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    marks = runs.join(per_run, "batch_no", "left").select("batch_no", "added", F.max("_last").over(earlier).alias("watermark"))
    day = F.col("trade_date")
    late = candidates.where((day >= start) & (day <= as_of_date(as_of))).select("batch_no", *KEY).distinct()
    late = late.join(F.broadcast(marks.select("batch_no", "watermark")), "batch_no").where(day <= F.col("watermark"))
    missed = new_rows(late, stored).groupBy("batch_no").agg(F.count(F.lit(1)).alias("missed"))
    return marks.join(missed, "batch_no", "left").select(
        F.col("batch_no").cast("int").alias("batch_no"), "watermark",
        F.coalesce(F.date_add("watermark", 1), start).alias("start_date"),
        F.coalesce("added", F.lit(0)).alias("added"), F.coalesce("missed", F.lit(0)).alias("missed"),
    )


def merged_bars(stored: DataFrame, feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bring stored bars in line with a feed: one row per key of either, with a ``status``.

    Both sides have one row per (ts_code, trade_date), ``columns`` and ``etf_code``.  A key
    of the feed alone is ``added``.  Where both have it, each of ``columns`` takes the
    feed's value, or keeps the stored one if the feed has none; the row is ``corrected`` if
    that changes a value, else ``kept``.  A stored ``etf_code`` stays, also a missing one.
    """

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*KEY, F.struct(*columns, "etf_code").alias(name))

    both = side(stored, "old").unionByName(side(feed, "new"), allowMissingColumns=True)
    both = both.groupBy(*KEY).agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("old", "new")])
    old, new = F.col("old"), F.col("new")
    changed = F.lit(False)
    for c in columns:
        changed = changed | (new[c].isNotNull() & ~new[c].eqNullSafe(old[c]))
    status = F.when(old.isNull(), F.lit("added")).when(changed, F.lit("corrected")).otherwise(F.lit("kept"))
    return both.select(
        *KEY, *[F.coalesce(new[c], old[c]).alias(c) for c in columns],
        F.when(old.isNull(), new["etf_code"]).otherwise(old["etf_code"]).alias("etf_code"), status.alias("status"),
    )


def pending_ranges(listed: DataFrame, watermarks: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Per listed code, the inclusive range still to load.

    From the day after the code's watermark, or ``as_of - days`` without one, to
    ``as_of``; codes already up to date are dropped.  ``listed`` has ``ts_code``
    and may carry more columns (an ETF tag, say), which are kept.
    """
    end = as_of_date(as_of)
    joined = listed.join(watermarks, "ts_code", "left")
    start = F.coalesce(F.date_add("watermark", 1), F.date_sub(end, days))
    return joined.withColumns({"start_date": start, "end_date": end}).where(
        F.col("start_date") <= F.col("end_date")
    ).drop("watermark")


def rows_in_ranges(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Feed rows inside their code's range (an equi join on code with a range filter)."""
    day = F.col("trade_date")
    return feed.join(ranges, "ts_code").where((day >= F.col("start_date")) & (day <= F.col("end_date")))


def new_rows(batch: DataFrame, target: DataFrame, keys=KEY) -> DataFrame:
    """Drops batch rows whose key is already stored, so that an append is idempotent.

    Only the repeated keys are dropped, never the rest of a code's batch.
    """
    return batch.join(target.select(*keys).distinct(), list(keys), "left_anti")
