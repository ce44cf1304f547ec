"""One account shared by all selected instruments, in equal parts.

On a day with ``k`` selected instruments each should make up ``1/k`` of the account.
Overnight the parts drift with the prices, so at each close the account sells what grew
too large or left the selection and buys what is missing.

All weights follow from two facts per instrument and day: whether it was held since the
previous day, and how its price moved since.  As the held parts were equal, an instrument's
part before trading is its price move over the sum of all held moves.  One pass by
instrument and one by day are enough; no day waits for the result of the day before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelrank.operators.backtest import positions
from panelrank.operators.factors import running, series_window


def account_weights(grid: DataFrame) -> DataFrame:
    """Adds the account's weights to a grid of (ts_code, trade_date, close, entry).

    ``old_weight`` is an instrument's part just before trading, ``target_weight`` the one
    after it and ``trade_weight`` their difference, rounded to ten decimals.  ``position``
    says whether it is selected, ``held`` whether it was on the previous grid day, and
    ``move`` is its price over that day's, NULL if either is missing.  Missing prices
    are carried forward.
    """
    series, day = series_window(), Window.partitionBy("trade_date")
    priced = positions(grid).withColumn("_px", F.last("close", ignorenulls=True).over(running()))
    moved = priced.withColumns(
        {
            "held": F.coalesce(F.lag("position", 1).over(series), F.lit(0)),
            "move": F.try_divide(F.col("_px"), F.lag("_px", 1).over(series)),
        }
    )
    value = F.col("held") * F.coalesce("move", F.lit(1.0))
    weights = moved.withColumns(
        {
            "old_weight": F.coalesce(F.try_divide(value, F.sum(value).over(day)), F.lit(0.0)),
            "target_weight": F.coalesce(F.try_divide(F.col("position"), F.sum("position").over(day)), F.lit(0.0)),
        }
    )
    trade = F.round(F.col("target_weight") - F.col("old_weight"), 10)
    return weights.withColumn("trade_weight", trade).select(
        "ts_code", "trade_date", "position", "held", "move", "old_weight", "target_weight", "trade_weight"
    )


def rebalance_orders(weights: DataFrame) -> DataFrame:
    """What the account trades each day: a row per instrument that it holds before or after."""
    action = F.when(F.col("old_weight") == 0, F.lit("buy")).when(F.col("target_weight") == 0, F.lit("sell")).otherwise(F.lit("adjust"))
    touched = weights.where((F.col("old_weight") > 0) | (F.col("target_weight") > 0))
    return touched.select("trade_date", "ts_code", action.alias("action"), "old_weight", "target_weight", "trade_weight")


def account_curve(weights: DataFrame, init_cash: float = 1_000_000.0, fee: float = 0.0001) -> DataFrame:
    """Per day the shared account's value after fees, and that of holding every instrument equally.

    ``fee`` is the cost of trading as a share of the amount traded.  The running products
    go over one row per trading day.
    """
    value = F.col("held") * F.coalesce("move", F.lit(1.0))
    daily = weights.groupBy("trade_date").agg(
        F.sum("position").cast("long").alias("n_held"),
        (F.coalesce(F.try_divide(F.sum(value), F.sum("held")), F.lit(1.0)) - 1).alias("gross"),
        F.sum(F.abs("trade_weight")).alias("turnover"),
        F.coalesce(F.avg(F.col("move") - 1), F.lit(0.0)).alias("_market"),
    )
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    returns = daily.withColumn("ret", (F.lit(1.0) + F.col("gross")) * (F.lit(1.0) - F.lit(fee) * F.col("turnover")) - 1)
    curve = returns.withColumns(
        {
            "equity": F.lit(init_cash) * F.product(F.lit(1.0) + F.col("ret")).over(so_far),
            "benchmark_equity": F.lit(init_cash) * F.product(F.lit(1.0) + F.col("_market")).over(so_far),
        }
    )
    drawdown = F.col("equity") / F.max("equity").over(so_far) - 1
    return curve.select("trade_date", "n_held", "turnover", "ret", "equity", drawdown.alias("drawdown"), "benchmark_equity")
