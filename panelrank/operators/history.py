"""Price histories: adjustment for payouts, and the days that are missing in them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions.numeric import growth
from panelrank.operators.factors import series_window

PRICES = ("open", "high", "low", "close")


def market_calendar(days: DataFrame) -> DataFrame:
    """``trade_date, day_no, day_before, day_after``: the distinct days of ``days`` in order.

    One row per trading day, so it can be sent to every task.
    """
    order = Window.orderBy("trade_date")
    return days.select("trade_date").distinct().select(
        "trade_date", F.row_number().over(order).alias("day_no"),
        F.lag("trade_date", 1).over(order).alias("day_before"), F.lead("trade_date", 1).over(order).alias("day_after"),
    )


def adjusted_prices(bars: DataFrame, calendar: DataFrame, series: Sequence[str] = ("ts_code",)) -> DataFrame:
    """Scale earlier prices so that a payout is no price move.

    On the day after a payout ``pre_close`` is lower than the close before.  Their ratio
    scales all earlier prices of the series.  It only counts if the bars stand on successive
    market days and both prices are above 0, as a gap may hide a real move.

    Returns the ``series`` columns, ``trade_date``, ``adj_factor`` (1 on the last bar),
    ``adj_open``, ``adj_high``, ``adj_low``, ``adj_close`` and ``adj_return``, the change of
    the adjusted close, rounded to ten decimals.
    """
    ordered = series_window(series)
    dated = bars.join(F.broadcast(calendar.select("trade_date", "day_before")), "trade_date")
    before = F.lag("close", 1).over(ordered)
    follows = F.lag("trade_date", 1).over(ordered) == F.col("day_before")
    scale = F.when(follows & (before > 0) & (F.col("pre_close") > 0), F.col("pre_close") / before).otherwise(F.lit(1.0))
    later = ordered.rowsBetween(1, Window.unboundedFollowing)
    scaled = dated.withColumn("_scale", scale).withColumn("adj_factor", F.coalesce(F.product("_scale").over(later), F.lit(1.0)))
    adjusted = scaled.select(*series, "trade_date", "adj_factor", *[(F.col(p) * F.col("adj_factor")).alias(f"adj_{p}") for p in PRICES])
    return adjusted.withColumn("adj_return", F.round(growth("adj_close", F.lag("adj_close", 1).over(ordered)), 10))


def missing_ranges(bars: DataFrame, calendar: DataFrame, landed: DataFrame) -> DataFrame:
    """Market days that each series of ``bars`` lacks between its first and last bar, as ranges.

    Two neighbouring bars that are more than one market day apart enclose a range, so no grid
    of all days is needed.  ``n_landed`` counts the range's days in ``landed`` (ts_code,
    trade_date).  ``moved`` tells whether the price moved meanwhile: the next ``pre_close``
    differs from the close before, a sign that trading was missed, not suspended.
    """
    ordered = series_window()
    dated = bars.join(F.broadcast(calendar), "trade_date")
    gaps = dated.select(
        "ts_code", F.lag("day_after", 1).over(ordered).alias("start_date"), F.col("day_before").alias("end_date"),
        (F.col("day_no") - F.lag("day_no", 1).over(ordered) - 1).cast("long").alias("n_days"),
        (F.col("pre_close") != F.lag("close", 1).over(ordered)).alias("moved"),
    ).where(F.col("n_days") > 0)
    days = landed.select("ts_code", "trade_date").distinct().join(F.broadcast(calendar.select("trade_date")), "trade_date", "left_semi")
    inside = gaps.select("ts_code", "start_date", "end_date").join(days, "ts_code").where(F.col("trade_date").between(F.col("start_date"), F.col("end_date")))
    counts = inside.groupBy("ts_code", "start_date").agg(F.count(F.lit(1)).alias("n_landed"))
    return gaps.join(counts, ["ts_code", "start_date"], "left").select(
        "ts_code", "start_date", "end_date", "n_days", F.coalesce("n_landed", F.lit(0)).alias("n_landed"), "moved"
    )
