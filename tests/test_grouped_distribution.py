"""Distribution operators over many small groups and one very large one."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelrank.operators import distribution as dist
from panelrank.plans import diagnostics
from tests.conftest import data_dir
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(11)
    small = [(f"g{k}", float(x)) for k in range(1500) for x in rng.integers(-5, 6, k % 6) / 4]
    large = [("large", float(x)) for x in rng.normal(size=30_000).round(3)]
    return pd.DataFrame(small + large + [(None, 1.0), (None, 3.0)], columns=["g", "v"])


def test_quantiles_and_ranks_of_each_group_match_numpy(spark, frame):
    values = spark.createDataFrame(frame, "g string, v double").repartition(5)
    found = {r.g: tuple(r)[1:] for r in dist.quantile_row(values, by=["g"]).collect()}
    groups = {None if isinstance(g, float) else g: v.to_numpy() for g, v in frame.groupby("g", dropna=False)["v"]}
    assert found.keys() == groups.keys()
    for g, v in groups.items():
        assert np.allclose(found[g], np.quantile(v, dist.SUMMARY_PROBS), rtol=1e-12, atol=1e-12), g
    shares = dist.ecdf(values, by=["g"]).toPandas()
    for g, own in shares.groupby("g"):
        v = np.sort(groups[g])
        assert (own["n_le"].to_numpy() == np.searchsorted(v, own["value"], "right")).all()
        assert math.isclose(own["ecdf"].max(), 1.0)


OPERATORS = [
    dist.quantile_table, dist.describe, dist.shape_moments, dist.iqr_outliers, dist.box_summary, dist.histogram,
    dist.kde, dist.kde_binned, dist.qq_normal, dist.dagostino_k2,
]


@pytest.mark.parametrize("operator", OPERATORS, ids=lambda f: f.__name__)
def test_a_group_is_described_as_if_alone(spark, frame, operator):
    values = spark.createDataFrame(frame[frame["g"].isin(["g5", "g11", "g17", "large"])], "g string, v double")
    together = operator(values, by=["g"])
    for g in ("g11", "large"):
        alone = operator(values.where(F.col("g") == g).select("v"))
        assert_same_rows(together.where(F.col("g") == g).drop("g").toPandas(), alone.toPandas())


def test_report_repeats_the_ungrouped_results(spark):
    folder = data_dir("odd")
    report = diagnostics.score_distribution_report(spark, folder).toPandas()
    every = report[report["grouping"] == "all"].iloc[0]
    assert (report["grouping"] == "all").sum() == 1 and every["member"] == "all"
    expected = diagnostics.describe_scores(spark, folder).first().asDict() | diagnostics.shape_moments(spark, folder).first().asDict()
    expected |= diagnostics.missing_profile(spark, folder).first().asDict() | {"n_outliers": diagnostics.iqr_outliers(spark, folder).first().n_outliers}
    k2, w = diagnostics.dagostino_k2(spark, folder).first(), diagnostics.shapiro_wilk(spark, folder).first()
    expected |= {"k2": k2.k2, "k2_p_value": k2.p_value, "w": w.w, "w_p_value": w.p_value}
    for column in report.columns[2:]:
        assert every[column] == pytest.approx(expected[column], rel=1e-9), column
    days = diagnostics.describe_scores_by_date(spark, folder).toPandas()
    own = report[report["grouping"] == "date"].set_index("member")
    assert len(own) == len(days) and (own["n_missing"] == own["n_total"]).any()
    for r in days.itertuples():
        found = own.loc[str(r.trade_date)]
        assert found["n_total"] - found["n_missing"] == r.count
        assert [found["mean"], found["p01"], found["p75"]] == pytest.approx([r.mean, r.p01, r.p75], rel=1e-9, nan_ok=True)
