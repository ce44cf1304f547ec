"""Cross-sectional scoring: z-scores, IC-weighted composite, robust z, ranks, signals.

Every statistic here is per trading day, over all instruments of that day, so
the whole stage needs one exchange by date; the windows below share it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions.numeric import clip_between
from panelrank.functions.ranking import average_rank
from panelrank.operators.ic import IC_SUFFIX

DATE = "trade_date"
MAD_SCALE = 1.4826
SCORE_COLUMNS = ["ts_code", "trade_date", "etf_score", "robust_z", "score_rank", "signal"]


def _day(date: str | Sequence[str] = DATE):
    return Window.partitionBy(date)


def zscore(column: str, date: str | Sequence[str] = DATE) -> Column:
    """``(x - mean) / sample std`` over the day's present values.

    ``date`` may list more columns, to compare within groups of a day.

    NULL where x is NULL, where the day has fewer than two values, or where the
    standard deviation is 0.  Values are summed in the order of ``ts_code``, so that
    the last bits don't depend on how the rows are stored.
    """
    day = _day(date).orderBy("ts_code").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    x = F.col(column)
    z = F.try_divide(x - F.avg(x).over(day), F.stddev_samp(x).over(day))
    return F.when(x.isNotNull() & (F.count(x).over(day) >= F.lit(2)), z)


def add_zscores(df: DataFrame, columns: Sequence[str], prefix: str = "z_", date: str | Sequence[str] = DATE) -> DataFrame:
    """Adds ``z_<column>`` for each column."""
    return df.withColumns({prefix + c: zscore(c, date) for c in columns})


def composite_score(z_cols: Sequence[str], ic_cols: Sequence[str]) -> Column:
    """``sum(z_f * ic_f)`` over factors where both are present; NULL if none is.

    The sum is not normalised by the number of terms or by the IC weights.
    """
    terms = [F.col(z) * F.col(ic) for z, ic in zip(z_cols, ic_cols)]
    total = F.lit(0.0)
    present = F.lit(False)
    for t in terms:
        total = total + F.coalesce(t, F.lit(0.0))
        present = present | t.isNotNull()
    return F.when(present, total)


def daily_scores(
    wide: DataFrame,
    factor_cols: Sequence[str],
    date: str = DATE,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
    suffixes: Sequence[str] = (IC_SUFFIX,),
) -> DataFrame:
    """One ``etf_score`` per row of a table holding factors and ``<factor>_ic``.

    Z-scores use every row of the day, with or without an IC.  With ``within`` rows are
    compared only with those of the day that agree in these columns.  ``within`` and
    ``carry`` columns are kept.  ICs under several ``suffixes`` give a score each, named
    ``etf_score<suffix>``, over the same z-scores.
    """
    z_cols = ["z_" + f for f in factor_cols]
    ic_cols = [f + suffix for f in factor_cols for suffix in suffixes]
    kept = ["ts_code", date, *within, *carry]
    with_z = add_zscores(wide.select(*kept, *factor_cols, *ic_cols), factor_cols, date=[*within, date])
    names = {suffix: "etf_score" + (suffix if len(suffixes) > 1 else "") for suffix in suffixes}
    scores = [composite_score(z_cols, [f + suffix for f in factor_cols]).alias(name) for suffix, name in names.items()]
    return with_z.select(*kept, *scores)


def winsorize(column: str, lo: float = 0.01, hi: float = 0.99, date: str | Sequence[str] = DATE) -> Column:
    """Clip to the day's linearly interpolated ``lo``/``hi`` quantiles; NULL stays NULL."""
    bounds = F.percentile(F.col(column), F.array(F.lit(lo), F.lit(hi))).over(_day(date))
    return clip_between(column, bounds.getItem(0), bounds.getItem(1))


def trade_signal(
    robust_z: str = "robust_z",
    score_rank: str = "score_rank",
    z: float = 0.8,
    rank: float = 0.8,
    short_value: int = 0,
) -> Column:
    """1 for a long, ``short_value`` for a short, else 0 (also for missing inputs)."""
    rz, sr = F.col(robust_z), F.col(score_rank)
    return (
        F.when((rz >= F.lit(z)) & (sr >= F.lit(rank)), F.lit(1))
        .when((rz <= F.lit(-z)) & (sr <= F.lit(-rank)), F.lit(short_value))
        .otherwise(F.lit(0))
        .cast("int")
    )


def robust_scores(
    scores: DataFrame,
    clip: tuple[float, float] = (0.01, 0.99),
    z: float = 0.8,
    rank: float = 0.8,
    short_value: int = 0,
    skip_missing: bool = False,
    date: str = DATE,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Adds ``robust_z``, ``score_rank`` and ``signal`` to daily scores.

    Per day the score is clipped to its quantiles ``clip``; ``robust_z`` is
    ``(c - median) / (1.4826 * MAD)`` and NULL where the MAD is 0.  Unless
    ``skip_missing``, one missing score makes the day's medians undefined, which
    blanks ``robust_z`` for the whole day.  ``score_rank`` maps the average
    ascending rank to (-1, 1].  The output ``etf_score`` is unclipped.  ``within`` and
    ``carry`` are those of :func:`daily_scores`.
    """
    group = [*within, date]
    day = _day(group)
    clipped = scores.withColumn("_c", winsorize("etf_score", clip[0], clip[1], group))
    centred = clipped.withColumn("_m", F.median("_c").over(day))
    with_mad = centred.withColumn("_mad", F.median(F.abs(F.col("_c") - F.col("_m"))).over(day))
    z_value = F.try_divide(F.col("_c") - F.col("_m"), F.lit(MAD_SCALE) * F.col("_mad"))
    z_value = F.when(F.col("_mad") != F.lit(0.0), z_value)
    if not skip_missing:
        complete = F.count("etf_score").over(day) == F.count(F.lit(1)).over(day)
        z_value = F.when(complete, z_value)
    ranked = with_mad.withColumns(
        {
            "robust_z": z_value,
            "score_rank": (
                F.try_divide(average_rank("_c", group), F.count("_c").over(day)) - F.lit(0.5)
            ) * F.lit(2.0),
        }
    )
    return ranked.select(
        "ts_code", date, *within, *carry, "etf_score", "robust_z", "score_rank",
        trade_signal(z=z, rank=rank, short_value=short_value).alias("signal"),
    )
