"""Do the scores foretell returns, and can an industry be traded through its ETF?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators.backtest import top_n_signals
from panelrank.operators.cleaning import clean_fund_bars, clean_index_bars
from panelrank.operators.evaluation import factor_premia as premia
from panelrank.operators.evaluation import predictive_power, selection_luck, tracking_quality
from panelrank.operators.factors import FACTOR_COLUMNS
from panelrank.operators.ic import LABEL, add_next_return, rolling_ic
from panelrank.operators.membership import industry_etfs
from panelrank.operators.scoring import add_zscores, daily_scores, robust_scores
from panelrank.plans.etf import etf_factors
from panelrank.session import materialize
from panelrank.sources.landed import LandedTables


def score_predictive_power(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how well the composite scores ordered the ETFs' next returns.

    The scores are weighted by ICs known before the day, so none has seen the return
    that it is tested on.
    """
    factors = add_next_return(etf_factors(spark, folder))
    wide = rolling_ic(factors, FACTOR_COLUMNS, ic_lag=1, carry=[LABEL])
    return predictive_power(daily_scores(wide, FACTOR_COLUMNS, carry=[LABEL]))


def factor_premia(spark: SparkSession, folder: str) -> DataFrame:
    """What each ETF factor earns when the others are held constant, to find redundant ones."""
    scored = add_zscores(add_next_return(etf_factors(spark, folder)), FACTOR_COLUMNS, prefix="z_")
    standard = scored.select("ts_code", "trade_date", *[F.col(f"z_{f}").alias(f) for f in FACTOR_COLUMNS], LABEL)
    return premia(standard, FACTOR_COLUMNS)


def selection_luck_test(spark: SparkSession, folder: str, n: int = 10, runs: int = 10_000) -> DataFrame:
    """Whether the daily top-``n`` selection beats random selections of the same size."""
    factors = add_next_return(etf_factors(spark, folder))
    scores = daily_scores(rolling_ic(factors, FACTOR_COLUMNS, ic_lag=1, carry=[LABEL]), FACTOR_COLUMNS, carry=[LABEL])
    ranked = robust_scores(scores, carry=[LABEL])
    entries = top_n_signals(ranked, n, carry=["etf_score", LABEL]).where(F.col("etf_score").isNotNull() & F.col(LABEL).isNotNull())
    # In the order of the codes, so that the same seed draws the same instruments.
    pool = F.array_sort(F.collect_list(F.struct("ts_code", F.col(LABEL).alias("ret"), "entry")))
    days = entries.groupBy("trade_date").agg(pool.alias("_pool"))
    days = days.select("trade_date", F.col("_pool.ret").alias("pool"), F.filter("_pool", lambda x: x["entry"])["ret"].alias("chosen"))
    return selection_luck(materialize(days, "daily_pools"), runs)


def etf_tracking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How closely each industry ETF follows its industry index."""
    landed = LandedTables(spark, folder)
    return tracking_quality(industry_etfs(landed.industry_etf), clean_fund_bars(landed.fund_bars), clean_index_bars(landed.index_bars))
