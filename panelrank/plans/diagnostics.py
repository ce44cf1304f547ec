"""Diagnostics of the robust score distribution (the tables behind its charts and tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelrank.operators import distribution as dist
from panelrank.plans.etf import robust_scores_signals
from panelrank.session import fresh_dir, materialize
from panelrank.sources.tables import TableStore

SAMPLE_SIZE = 5000
SAMPLE_SEED = 42


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return robust_scores_signals(spark, folder)


def _values(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null scores, written once to the shared folder.

    The exact order statistics pass over the values more than once (a range
    sample, then the ranking), so the scoring chain is computed and written once
    instead of once per pass; the checkpoint also cuts the lineage.
    """
    return materialize(dist.score_values(_scores(spark, folder)), "score_values")


def score_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Repeatable hash-ordered sample of at most 5,000 non-null scores."""
    present = _scores(spark, folder).where(F.col("etf_score").isNotNull()).select("ts_code", "trade_date", "etf_score")
    return dist.sample_rows(present, SAMPLE_SIZE, SAMPLE_SEED)


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Total, valid and missing score counts and the missing share."""
    return dist.missing_profile(_scores(spark, folder))


def describe_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, std, extremes and nine exact quantiles of all scores."""
    return dist.describe(_values(spark, folder))


def describe_scores_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """The score summary of each day's cross-section."""
    return dist.describe_by(_scores(spark, folder), ["trade_date"])


def score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """The nine summary quantiles, one row each, exact."""
    return dist.quantile_table(_values(spark, folder))


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """The nine summary quantiles from a mergeable sketch (rank error well under 1%)."""
    return dist.approx_quantile_table(_values(spark, folder))


def shape_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis."""
    return dist.shape_moments(_values(spark, folder))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Interquartile fences and the scores outside them."""
    return dist.iqr_outliers(_values(spark, folder))


def box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and the count of fliers."""
    return dist.box_summary(_values(spark, folder))


def score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-width histogram with floor(sqrt(n)) bins."""
    return dist.histogram(_values(spark, folder))


def score_kde(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Gaussian kernel density on 200 points."""
    return dist.kde(_values(spark, folder))


def score_kde_binned(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density on 200 points from linearly binned scores."""
    return dist.kde_binned(_values(spark, folder))


def score_ecdf(spark: SparkSession, folder: str) -> DataFrame:
    """Empirical distribution at each distinct score."""
    return dist.ecdf(_values(spark, folder))


def qq_normal(spark: SparkSession, folder: str) -> DataFrame:
    """Normal QQ table with the least-squares line."""
    return dist.qq_normal(_values(spark, folder))


def dagostino_k2(spark: SparkSession, folder: str) -> DataFrame:
    """D'Agostino-Pearson K-squared test of the score sample."""
    return dist.dagostino_k2(dist.score_values(score_sample(spark, folder)))


def shapiro_wilk(spark: SparkSession, folder: str) -> DataFrame:
    """Shapiro-Wilk test of the score sample."""
    return dist.shapiro_wilk(dist.score_values(score_sample(spark, folder)))


def shapiro_wilk_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Shapiro-Wilk test of each day's cross-section of scores.

    Days whose scores are all missing keep a row with NULL statistics.  The scores are
    written once and read for the days and for the tests.
    """
    by = ["trade_date"]
    scores = materialize(_scores(spark, folder).select(*by, "etf_score"), "day_scores")
    tested = dist.shapiro_wilk(dist.score_values(scores, by=by), by)
    return scores.select(*by).distinct().join(tested, by, "left").select(
        *by, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "w", "p_value"
    )


GROUP = ["grouping", "member"]


def grouped_scores(scores: DataFrame) -> DataFrame:
    """Each score three times: among all of them, those of its day and those of its ETF."""
    groups = {"all": F.lit("all"), "date": F.date_format("trade_date", "yyyy-MM-dd"), "etf": F.col("ts_code")}
    places = F.array(*[F.struct(F.lit(name).alias("grouping"), member.alias("member")) for name, member in groups.items()])
    return scores.select("ts_code", "trade_date", "etf_score", F.inline(places))


def write_distribution_tables(scores: DataFrame, store: TableStore) -> DataFrame:
    """Describe the scores of each day, each ETF and all together, and store the tables behind the charts.

    Writes ``score_report`` (see :func:`panelrank.operators.distribution.distribution_report`),
    ``score_histograms``, ``score_densities``, ``score_ecdfs`` and ``score_qq``, each with
    the columns ``grouping`` and ``member`` in front, makes them current together and
    returns the stored report.
    """
    scores = materialize(grouped_scores(scores), "scores_by_group")
    values = dist.score_values(scores, by=GROUP)
    report = dist.distribution_report(scores, GROUP, sample=SAMPLE_SIZE, seed=SAMPLE_SEED)
    if scores.isEmpty():  # the group of all scores is always there
        report = store.spark.createDataFrame([("all", "all", 0, 0)], "grouping string, member string, n_total long, n_missing long").unionByName(
            report, allowMissingColumns=True
        ).withColumn("n_outliers", F.lit(0).cast("long"))
    tables = {
        "score_report": report,
        "score_histograms": dist.histogram(values, by=GROUP),
        "score_densities": dist.kde(values, by=GROUP),
        "score_ecdfs": dist.ecdf(values, by=GROUP),
        "score_qq": dist.qq_normal(values, by=GROUP),
    }
    store.publish({name: [store.write_version(name, table)] for name, table in tables.items()})
    return store.read("score_report")


def score_distribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Full distribution report of the scores by day, by ETF and over all, written to a new store."""
    return write_distribution_tables(_scores(spark, folder), TableStore(spark, fresh_dir(spark, "distribution")))
