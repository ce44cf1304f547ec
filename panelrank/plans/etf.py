"""The ETF factor and scoring chain.

landed fund bars -> clean bars -> eight factors -> rolling IC -> daily
composite scores -> robust scores and signals.

The chain needs two exchanges after cleaning: one by instrument for the
time-series factors and ICs (which stay wide, so no pivot or join is needed),
and one by date for the cross-sectional statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.functions.ranking import average_rank
from panelrank.operators.cleaning import clean_fund_bars, clean_index_bars, clean_stock_daily
from panelrank.operators.factors import FACTOR_COLUMNS, factor_table, index_factor_input
from panelrank.operators.ic import ic_long, rolling_ic, wide_ic_rows
from panelrank.operators.industry import attach_loss_ratio, loss_ratio
from panelrank.operators.scoring import add_zscores, daily_scores, robust_scores
from panelrank.sources.landed import LandedTables

LOSS_FACTORS = [*FACTOR_COLUMNS, "loss_ratio"]


def _landed(spark: SparkSession, folder: str) -> LandedTables:
    return LandedTables(spark, folder)


# -- building blocks -------------------------------------------------------


def etf_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Eight factors for every clean ETF bar."""
    return factor_table(clean_fund_bars(_landed(spark, folder).fund_bars))


def etf_factors_with_loss(spark: SparkSession, folder: str) -> DataFrame:
    """ETF factors plus the constituent loss ratio as a ninth factor."""
    landed = _landed(spark, folder)
    losses = loss_ratio(clean_stock_daily(landed.stock_daily))
    return attach_loss_ratio(etf_factors(spark, folder), losses)


def etf_ic_wide(spark: SparkSession, folder: str, ic_lag: int = 0) -> DataFrame:
    """Factors with their rolling ICs side by side."""
    return rolling_ic(etf_factors(spark, folder), FACTOR_COLUMNS, ic_lag=ic_lag)


def etf_daily_scores(spark: SparkSession, folder: str, ic_lag: int = 0) -> DataFrame:
    """IC-weighted composite score per ETF and day."""
    return daily_scores(etf_ic_wide(spark, folder, ic_lag), FACTOR_COLUMNS)


# -- queries ---------------------------------------------------------------


def fund_bars_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Validated ETF bars, one row per ETF and day, first arrival kept."""
    return clean_fund_bars(_landed(spark, folder).fund_bars)


def index_bars_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Validated industry index bars with a derived previous close."""
    return clean_index_bars(_landed(spark, folder).index_bars)


def etf_factor_table(spark: SparkSession, folder: str) -> DataFrame:
    """The eight ETF factors (the ``etf_factors`` table)."""
    return etf_factors(spark, folder)


def index_factor_table(spark: SparkSession, folder: str) -> DataFrame:
    """The eight factors on industry index bars."""
    return factor_table(index_factor_input(clean_index_bars(_landed(spark, folder).index_bars)))


def factors_with_loss(spark: SparkSession, folder: str) -> DataFrame:
    """ETF factors with the constituent loss ratio as a ninth column."""
    return etf_factors_with_loss(spark, folder)


def factor_ic_table(spark: SparkSession, folder: str) -> DataFrame:
    """Long rolling-IC table (the ``etf_ts_ic`` table)."""
    return ic_long(etf_ic_wide(spark, folder), FACTOR_COLUMNS)


def ic_with_loss_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Long rolling-IC table over nine factors, the loss ratio included."""
    wide = rolling_ic(etf_factors_with_loss(spark, folder), LOSS_FACTORS)
    return ic_long(wide, LOSS_FACTORS)


def ic_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ETF and day with an IC, one ``<factor>_ic`` column per factor."""
    return wide_ic_rows(etf_ic_wide(spark, folder), FACTOR_COLUMNS)


def factor_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-sectional z-score of every factor on every day."""
    zs = add_zscores(etf_factors(spark, folder), FACTOR_COLUMNS)
    return zs.select("ts_code", "trade_date", *["z_" + f for f in FACTOR_COLUMNS])


def momentum_leaders(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Each day's leading ETFs by 21-row momentum (average rank, descending)."""
    present = etf_factors(spark, folder).where(F.col("momentum_21d").isNotNull())
    ranked = present.select(
        "ts_code", "trade_date", "momentum_21d",
        average_rank("momentum_21d", ["trade_date"], descending=True).alias("avg_rank"),
    )
    return ranked.where(F.col("avg_rank") <= F.lit(float(top_n)))


def daily_composite_scores(spark: SparkSession, folder: str) -> DataFrame:
    """IC-weighted sum of factor z-scores (the ``etf_score_daily`` table)."""
    return etf_daily_scores(spark, folder)


def causal_daily_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Composite scores weighted by the previous row's IC, free of look-ahead."""
    return etf_daily_scores(spark, folder, ic_lag=1)


def robust_scores_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Robust z-score, centred rank and long signal (the ``etf_score_robust`` table)."""
    return robust_scores(etf_daily_scores(spark, folder))


def robust_scores_ignore_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Robust scores where a missing score blanks only its own row."""
    return robust_scores(etf_daily_scores(spark, folder), skip_missing=True)


def long_short_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Robust scores with short signals (-1) enabled."""
    return robust_scores(etf_daily_scores(spark, folder), short_value=-1)


def loss_augmented_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Robust scores and signals from nine factors, the loss ratio included."""
    wide = rolling_ic(etf_factors_with_loss(spark, folder), LOSS_FACTORS)
    return robust_scores(daily_scores(wide, LOSS_FACTORS))


def score_heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Mean non-null score per ETF and day, the cells of a score heat map."""
    scores = robust_scores_signals(spark, folder).where(F.col("etf_score").isNotNull())
    return scores.groupBy("ts_code", "trade_date").agg(F.avg("etf_score").alias("mean_score"))


def industry_robust_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Robust scores and signals of the industry indices themselves.

    The same chain as for ETFs (eight factors, rolling IC, IC-weighted z-scores,
    robust z and centred rank), run on the index bars, so industries can be
    ranked directly, also the ones without an ETF.
    """
    bars = index_factor_input(clean_index_bars(_landed(spark, folder).index_bars))
    wide = rolling_ic(factor_table(bars), FACTOR_COLUMNS)
    return robust_scores(daily_scores(wide, FACTOR_COLUMNS))


def ic_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ETF and factor: how many ICs, their mean and sample deviation, the
    information ratio (mean over deviation, NULL when the deviation is 0 or
    undefined) and the share of positive ICs."""
    ic = factor_ic_table(spark, folder)
    agg = ic.groupBy("ts_code", "factor").agg(
        F.count("ts_ic").alias("n"),
        F.avg("ts_ic").alias("mean_ic"),
        F.stddev_samp("ts_ic").alias("std_ic"),
        (F.count_if(F.col("ts_ic") > F.lit(0.0)) / F.count("ts_ic")).alias("positive_share"),
    )
    ir = F.when(F.col("std_ic") != F.lit(0.0), F.col("mean_ic") / F.col("std_ic"))
    return agg.select("ts_code", "factor", "n", "mean_ic", "std_ic", ir.alias("ic_ir"), "positive_share")


DECAY_HORIZONS = (1, 5, 20)


def factor_decay(spark: SparkSession, folder: str) -> DataFrame:
    """How each factor's information fades with the holding period.

    For every ETF, factor and horizon h in 1, 5 and 20 rows: the Pearson
    correlation over the ETF's whole history of the factor with the forward
    return ``close[t+h] / close[t] - 1``, over rows where both are present; NULL
    below 20 such pairs or when either side is constant.  The forward returns are
    computed in the same window pass as the factors, and the correlation is a
    grouped aggregate per (ETF, factor, horizon).
    """
    from panelrank.functions.numeric import growth
    from panelrank.operators.factors import series_window

    bars = clean_fund_bars(_landed(spark, folder).fund_bars)
    fwd = {f"_fwd{h}": growth(F.lead("close", h).over(series_window()), "close") for h in DECAY_HORIZONS}
    table = factor_table(bars.withColumns(fwd), extra=list(fwd))
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("factor"), F.lit(h).alias("horizon"), F.col(f).alias("x"), F.col(f"_fwd{h}").alias("y"))
                for f in FACTOR_COLUMNS
                for h in DECAY_HORIZONS
            ]
        )
    )
    long = table.select("ts_code", pairs.alias("_p")).select("ts_code", "_p.*")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    agg = long.groupBy("ts_code", "factor", "horizon").agg(
        F.count(x).alias("n_pairs"),
        F.covar_samp(x, y).alias("_c"),
        F.stddev_samp(x).alias("_sx"),
        F.stddev_samp(y).alias("_sy"),
    )
    ic = F.try_divide(F.col("_c"), F.col("_sx") * F.col("_sy"))
    ic = F.when(ic.isNotNull(), F.least(F.greatest(ic, F.lit(-1.0)), F.lit(1.0)))
    return agg.select(
        "ts_code", "factor", F.col("horizon").cast("int").alias("horizon"), "n_pairs",
        F.when(F.col("n_pairs") >= F.lit(20), ic).alias("ic"),
    )
