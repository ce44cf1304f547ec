"""Distribution diagnostics against brute-force NumPy and published examples."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelrank.operators import distribution as dist

V = [1.0, 2.0, 2.0, 4.0, 7.0, 11.0, 30.0]


def _values(spark, xs, partitions=3):
    return spark.createDataFrame([(float(x),) for x in xs], "v double").repartition(partitions)


def test_describe_worked_example(spark):
    row = dist.describe(_values(spark, V)).first()
    assert row["count"] == 7 and math.isclose(row["mean"], 8.142857, abs_tol=1e-6)
    assert math.isclose(row["std"], 10.253919, abs_tol=1e-6)
    assert (row["p25"], row["p50"], row["p75"]) == (2.0, 4.0, 9.0)
    assert row["min"] == 1.0 and row["max"] == 30.0


def test_quantiles_match_numpy_with_hot_value(spark):
    rng = np.random.default_rng(7)
    xs = np.concatenate([rng.normal(size=3000), np.zeros(2000), [-0.0] * 10])
    got = {r["prob"]: r["value"] for r in dist.quantile_table(_values(spark, xs, 6)).collect()}
    for p in dist.SUMMARY_PROBS:
        assert math.isclose(got[p], float(np.quantile(xs, p)), rel_tol=1e-12, abs_tol=1e-12)


def test_ranks_are_exact_across_partitions(spark):
    xs = [3.0, 1.0, 2.0, 2.0, 5.0, 5.0, 5.0, 4.0] * 50
    ranks = dist.ranked_values(_values(spark, xs, 5), partitions=4).orderBy("v").collect()
    sorted_xs = np.sort(xs)
    for r in ranks:
        assert r["n_le"] == int(np.searchsorted(sorted_xs, r["v"], side="right"))
        assert r["n_before"] == int(np.searchsorted(sorted_xs, r["v"], side="left"))


def test_empty_scores(spark):
    empty = spark.createDataFrame([], "v double")
    assert all(r["value"] is None for r in dist.quantile_table(empty).collect())
    assert dist.histogram(empty).count() == 0
    assert dist.kde(empty).count() == 0


def test_shape_moments_example(spark):
    row = dist.shape_moments(_values(spark, V)).first()
    assert math.isclose(row["skewness"], 2.070020, abs_tol=1e-6)
    assert math.isclose(row["kurtosis"], 4.479733, abs_tol=1e-6)


def test_iqr_and_box(spark):
    row = dist.iqr_outliers(_values(spark, V)).first()
    assert (row["lower"], row["upper"], row["n_outliers"]) == (-8.5, 19.5, 1)
    box = dist.box_summary(_values(spark, V)).first()
    assert (box["whisker_low"], box["whisker_high"], box["n_fliers"]) == (1.0, 11.0, 1)


def test_histogram_example_and_numpy(spark):
    rows = dist.histogram(_values(spark, V)).orderBy("bin").collect()
    assert [(r["bin_lo"], r["bin_hi"], r["count"]) for r in rows] == [(1.0, 15.5, 6), (15.5, 30.0, 1)]
    xs = np.random.default_rng(3).normal(size=997)
    rows = dist.histogram(_values(spark, xs)).orderBy("bin").collect()
    counts, edges = np.histogram(xs, bins=int(math.floor(math.sqrt(len(xs)))))
    assert [r["count"] for r in rows] == counts.tolist()
    assert np.allclose([r["bin_lo"] for r in rows], edges[:-1], rtol=0, atol=1e-12)
    single = dist.histogram(_values(spark, [2.0, 2.0, 2.0])).collect()
    assert [(r["bin"], r["count"]) for r in single] == [(0, 3)]


def _kde_ref(xs, points=200):
    xs = np.asarray(xs)
    h = xs.std(ddof=1) * len(xs) ** (-0.2)
    grid = np.linspace(xs.min(), xs.max(), points)
    u = (grid[:, None] - xs[None, :]) / h
    return grid, np.exp(-u * u / 2).sum(axis=1) / (len(xs) * h * math.sqrt(2 * math.pi))


def test_kde_exact_and_binned(spark):
    xs = np.concatenate([np.random.default_rng(5).standard_t(3, size=1500), [40.0]])
    grid, ref = _kde_ref(xs)
    exact = dist.kde(_values(spark, xs)).orderBy("j").collect()
    assert np.allclose([r["x"] for r in exact], grid, rtol=1e-12, atol=1e-12)
    assert np.allclose([r["density"] for r in exact], ref, rtol=1e-9, atol=1e-15)
    binned = dist.kde_binned(_values(spark, xs)).orderBy("j").collect()
    assert np.max(np.abs(np.array([r["density"] for r in binned]) - ref)) <= 0.005 * ref.max()
    step = grid[1] - grid[0]
    assert abs(sum(r["density"] for r in exact) * step - 1) < 0.05


def test_ecdf_and_qq(spark):
    xs = [3.0, 1.0, 2.0, 2.0, -0.0, 0.0]
    e = dist.ecdf(_values(spark, xs)).orderBy("value").collect()
    assert [(r["value"], r["n_le"]) for r in e] == [(0.0, 2), (1.0, 3), (2.0, 5), (3.0, 6)]
    assert e[-1]["ecdf"] == 1.0
    ys = np.random.default_rng(11).normal(size=300)
    qq = dist.qq_normal(_values(spark, ys)).orderBy("i").collect()
    assert [r["ordered"] for r in qq] == sorted(ys.tolist())
    theo = np.array([r["theoretical"] for r in qq])
    slope, intercept = np.polyfit(theo, np.sort(ys), 1)
    assert math.isclose(qq[0]["slope"], slope, rel_tol=1e-9) and math.isclose(qq[0]["intercept"], intercept, abs_tol=1e-9)
    assert math.isclose(qq[0]["r"], np.corrcoef(theo, np.sort(ys))[0, 1], rel_tol=1e-9)


def test_order_positions_spread_hot_value(spark):
    xs = [1.0] * 70000 + [0.5, 2.0]
    pos = dist.order_positions(_values(spark, xs, 4))
    got = pos.agg(F.count("*"), F.countDistinct("i"), F.min("i"), F.max("i")).first()
    assert tuple(got) == (70002, 70002, 1, 70002)
    assert pos.where(F.col("i") == 1).first()["v"] == 0.5 and pos.where(F.col("i") == 70002).first()["v"] == 2.0


def test_shapiro_wilk_published_example(spark):
    xs = [148, 154, 158, 160, 161, 162, 166, 170, 182, 195, 236]
    row = dist.shapiro_wilk(_values(spark, xs)).first()
    assert math.isclose(row["w"], 0.788815, abs_tol=1e-6)
    assert 0.0 < row["p_value"] < 0.05


def test_shapiro_wilk_normal_sample_and_groups(spark):
    rng = np.random.default_rng(2)
    rows = [(g, float(x)) for g in range(3) for x in rng.normal(size=200)]
    rows += [(3, 1.0), (3, 2.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r["g"]: r for r in dist.shapiro_wilk(df, by=["g"]).collect()}
    for g in range(3):
        assert 0.97 < got[g]["w"] <= 1.0 and got[g]["p_value"] > 0.001
    assert got[3]["w"] is None and got[3]["p_value"] is None


def test_dagostino_matches_formula(spark):
    xs = np.random.default_rng(9).exponential(size=400)
    row = dist.dagostino_k2(_values(spark, xs)).first()
    n = len(xs)
    d = xs - xs.mean()
    g1 = (d ** 3).mean() / (d ** 2).mean() ** 1.5
    g2 = (d ** 4).mean() / (d ** 2).mean() ** 2 - 3
    y = g1 * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    b = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w = math.sqrt(2 * (b - 1)) - 1
    z1 = math.asinh(y / math.sqrt(2 / (w - 1))) / math.sqrt(math.log(w) / 2)
    x = (g2 + 3 - 3.0 * (n - 1) / (n + 1)) / math.sqrt(24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5)))
    s = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = 6 + 8 / s * (2 / s + math.sqrt(1 + 4 / s ** 2))
    t = np.cbrt((1 - 2 / a) / (1 + x * math.sqrt(2 / (a - 4))))
    z2 = (1 - 2 / (9 * a) - t) / math.sqrt(2 / (9 * a))
    assert math.isclose(row["k2"], z1 ** 2 + z2 ** 2, rel_tol=1e-9)
    assert row["p_value"] < 0.001
    small = dist.dagostino_k2(_values(spark, [1.0, 2.0, 3.0])).first()
    assert small["k2"] is None


@pytest.mark.parametrize("n", [50, 5000])
def test_approx_quantiles_rank_error(spark, n):
    xs = np.random.default_rng(n).lognormal(size=n)
    got = dist.approx_quantile_table(_values(spark, xs)).collect()
    srt = np.sort(xs)
    for r in got:
        assert r["value"] in set(xs.tolist())
        below = np.searchsorted(srt, r["value"], side="left")
        at_most = np.searchsorted(srt, r["value"], side="right")
        assert below <= (r["prob"] + 0.01) * n and at_most >= (r["prob"] - 0.01) * n


def test_sample_rows_is_hash_ordered(spark):
    import hashlib
    import datetime as dt

    rows = [(f"C{i % 7}", dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "ts_code string, trade_date date, etf_score double")
    got = [(r[0], r[1]) for r in dist.sample_rows(df, 10, 42).collect()]
    ref = sorted(rows, key=lambda r: (hashlib.md5(f"42:{r[0]}:{r[1].isoformat()}".encode()).hexdigest(), r[0], r[1]))[:10]
    assert sorted(got) == sorted((r[0], r[1]) for r in ref)
    assert dist.sample_rows(df, 100, 42).count() == 60


def test_equal_scores_share_one_bin(spark):
    values = spark.createDataFrame([(1.5,)] * 9, "v double")
    assert [(r.bin, r["count"]) for r in dist.histogram(values).collect()] == [(0, 9)]


def test_approximate_quantiles_without_scores_are_null(spark):
    found = dist.approx_quantile_table(spark.createDataFrame([], "v double")).collect()
    assert len(found) == len(dist.SUMMARY_PROBS) and all(r.value is None for r in found)


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    values = spark.range(40_000).select(F.rand(3).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        top = dist.ranked_values(values).agg(F.max("n_le"), F.count("*")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(top) == (40_000, 40_000)
