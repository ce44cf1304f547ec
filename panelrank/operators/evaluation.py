"""Checks of scores and instruments against what happened next."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions.numeric import growth
from panelrank.functions.ranking import average_rank
from panelrank.operators.distribution import attach_row
from panelrank.operators.factors import series_window
from panelrank.operators.ic import LABEL


def _correlation(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation, NULL when either side is constant or there are fewer than two pairs."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def predictive_power(scored: DataFrame, score: str = "etf_score", label: str = LABEL, tail: int = 5) -> DataFrame:
    """Per day, how well ``score`` put the instruments in the order of their next returns.

    Only instruments with both values count; days without any are left out.  ``rank_ic``
    is the correlation of the two average ranks.  ``top_return`` and ``bottom_return`` are
    the mean next returns of the best and the worst ``1/tail`` of the instruments by score,
    and ``spread`` is their difference.  Only ranks of the score are used, so any strictly
    increasing change of the scores leaves the result as it is.
    """
    both = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    ranked = both.select(
        "trade_date", F.col(label).alias("_next"),
        average_rank(score, ["trade_date"]).alias("_r"), average_rank(label, ["trade_date"]).alias("_s"),
        F.count(F.lit(1)).over(Window.partitionBy("trade_date")).alias("_n"),
    )
    top = F.avg(F.when(tail * F.col("_r") > (tail - 1) * F.col("_n"), F.col("_next")))
    bottom = F.avg(F.when(tail * F.col("_r") <= F.col("_n"), F.col("_next")))
    daily = ranked.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("n"), F.round(_correlation("_r", "_s"), 10).alias("rank_ic"),
        top.alias("top_return"), bottom.alias("bottom_return"),
    )
    return daily.withColumn("spread", F.col("top_return") - F.col("bottom_return"))


def tracking_quality(pairs: DataFrame, funds: DataFrame, indices: DataFrame) -> DataFrame:
    """How closely the funds of ``pairs`` (sw, etf_code) follow their indices.

    ``funds`` and ``indices`` hold (ts_code, trade_date, close).  Returns are taken from one
    common day to the next, so that a day missing on one side spans the same time on both.
    A pair without common days keeps its row, with ``n_days`` 0.
    """
    held = funds.where(F.col("close").isNotNull()).select(F.col("ts_code").alias("etf_code"), "trade_date", F.col("close").alias("_fund"))
    index = indices.where(F.col("close").isNotNull()).select(F.col("ts_code").alias("sw"), "trade_date", F.col("close").alias("_index"))
    days = pairs.join(held, "etf_code").join(index, ["sw", "trade_date"])
    series = series_window("sw")
    moved = days.withColumns({f"{c}_ret": growth(c, F.lag(c, 1).over(series)) for c in ("_fund", "_index")})
    e, i = F.col("_fund_ret"), F.col("_index_ret")

    def total(c: str) -> Column:
        return F.try_divide(F.max_by(c, "trade_date"), F.min_by(c, "trade_date"))

    found = moved.groupBy("sw").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.try_divide(F.covar_samp(e, i), F.var_samp(F.when(e.isNotNull(), i))).alias("beta"),
        _correlation(F.when(i.isNotNull(), e), F.when(e.isNotNull(), i)).alias("correlation"),
        F.stddev_samp(e - i).alias("tracking_error"),
        (total("_fund") - total("_index")).alias("tracking_difference"),
    )
    return pairs.join(found, "sw", "left").select(
        "sw", "etf_code", F.coalesce("n_days", F.lit(0)).alias("n_days"), "beta", "correlation", "tracking_error", "tracking_difference"
    )


def factor_premia(table: DataFrame, factors: Sequence[str], label: str = LABEL, least: int = 20) -> DataFrame:
    """What each factor earned while the others were held constant: a row per factor.

    ``table`` has a row per (ts_code, trade_date) with ``factors`` and ``label``.  Each day
    with at least ``least`` complete rows is one least-squares fit of the label on a
    constant and all factors; a day without a single solution doesn't count.  The days are
    fitted in parallel, each over its own instruments.

    Returns ``factor``, ``n_days``, ``mean_premium``, ``t_stat``, ``positive_share`` and
    ``single_premium``, the mean slope of the factor on its own over the same rows.
    """
    names = list(factors)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        x, y = rows[names].to_numpy(float), rows[label].to_numpy(float)
        full = np.column_stack([np.ones(len(x)), x])
        slopes, _, rank, _ = np.linalg.lstsq(full, y, rcond=None)
        counts = len(x) >= least and rank == full.shape[1]
        centred = x - x.mean(0)
        with np.errstate(invalid="ignore", divide="ignore"):
            single = centred.T @ (y - y.mean()) / (centred**2).sum(0)
        return pd.DataFrame({"factor": names, "premium": slopes[1:], "single": single, "counts": counts})

    complete = table.select("trade_date", *names, label).dropna()
    daily = complete.groupBy("trade_date").applyInPandas(fit, "factor string, premium double, single double, counts boolean").where("counts")
    earned = daily.groupBy("factor").agg(
        F.count(F.lit(1)).alias("n_days"), F.avg("premium").alias("mean_premium"), F.stddev_samp("premium").alias("_std"),
        (F.count_if(F.col("premium") > 0) / F.count(F.lit(1))).alias("positive_share"), F.avg("single").alias("single_premium"),
    )
    every = table.sparkSession.createDataFrame([(f,) for f in names], "factor string")
    t = F.try_divide(F.col("mean_premium"), F.col("_std") / F.sqrt("n_days"))
    return every.join(earned, "factor", "left").select(
        "factor", F.coalesce("n_days", F.lit(0)).alias("n_days"), "mean_premium", t.alias("t_stat"), "positive_share", "single_premium"
    )


def selection_luck(days: DataFrame, runs: int = 10_000, seed: int = 42) -> DataFrame:
    """Whether a selection beats random ones of the same size, in one row.

    ``days`` has a row per day: ``trade_date``, ``pool`` (the returns of all instruments to
    choose from) and ``chosen`` (those of the selected ones); days without a selection
    don't count.  Every run draws as many instruments from each day's pool, all equally
    likely, and compounds their mean returns.  A day's draws depend on ``seed`` and the
    day only, so the result does not depend on how the days are distributed.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        growth_of = np.ones(runs)
        for batch in batches:
            for day, pool, k in zip(batch["trade_date"], batch["pool"], batch["k"], strict=True):
                rng = np.random.default_rng([seed, day.toordinal()])
                for at in range(0, runs, 1000):  # bounds the memory of large pools
                    order = rng.random((min(1000, runs - at), len(pool)))
                    picks = np.argpartition(order, k - 1, axis=1)[:, :k]
                    growth_of[at : at + 1000] *= 1 + pool[picks].mean(1)
        yield pd.DataFrame({"run": np.arange(runs), "growth": growth_of})

    used = days.where(F.size("chosen") > 0)

    def compounded(returns: str) -> Column:
        total = F.aggregate(returns, F.lit(0.0), lambda a, x: a + x)
        return F.product(F.lit(1.0) + total / F.size(returns)) - 1

    facts = used.agg(F.count(F.lit(1)).alias("n_days"), compounded("chosen").alias("strategy_return"), compounded("pool").alias("expected_return"))
    drawn = used.select("trade_date", "pool", F.size("chosen").alias("k")).mapInPandas(draw, "run int, growth double")
    luck = attach_row(drawn.groupBy("run").agg((F.product("growth") - 1).alias("ret")), facts)
    at_least = F.round("ret", 10) >= F.round("strategy_return", 10)
    spread = luck.agg(
        F.avg("ret").alias("random_mean"), F.percentile("ret", F.lit(0.05)).alias("random_p05"), F.percentile("ret", F.lit(0.95)).alias("random_p95"),
        F.avg(at_least.cast("double")).alias("p_value"),
    )
    used_days = F.col("n_days") > 0
    return attach_row(facts, spread).select(
        "n_days", F.lit(runs).cast("long").alias("n_runs"),
        *[F.when(used_days, F.col(c)).alias(c) for c in ("strategy_return", "expected_return", "random_mean", "random_p05", "random_p95", "p_value")],
    )
