"""Distribution diagnostics of a score column, as Spark jobs over the whole table.

Exact order statistics (quantiles, ECDF, normal QQ) come from
:func:`ranked_values`: distinct values are counted with map-side combining (a
value repeated a billion times is one row after the partial aggregate), range
partitioned, ranked within each partition, and offset by the counts of the
partitions before it.  No step gathers the whole column into one task or onto
the driver; the only single-task inputs are one-row statistics and per-partition
totals, bounded by the number of partitions.

Each function takes ``by``, a list of columns, and then describes every group on its own,
with these columns first in its result.  Ranges are cut by group and value together, so
thousands of small groups share a task and a very large one is spread over many.  A group
without values has no row.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelrank.functions.normal import norm_ppf, norm_sf
from panelrank.session import materialize

# Quantiles of the score summaries, in percent: 1, 5, 10, 25, 50, 75, 90, 95, 99.
SUMMARY_PROBS = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
QUANTILE_NAMES = ("p01", "p05", "p10", "p25", "p50", "p75", "p90", "p95", "p99")
KDE_POINTS = 200
_CHUNK = 65536


def score_values(scores: DataFrame, column: str = "etf_score", by: Sequence[str] = ()) -> DataFrame:
    """Non-null values as a column ``v``, beside the ``by`` columns; ``-0.0`` is folded into ``0.0``."""
    return scores.where(F.col(column).isNotNull()).select(*by, (F.col(column) + F.lit(0.0)).alias("v"))


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row frame to every row (broadcast on a constant key)."""
    return (
        df.withColumn("_k", F.lit(0))
        .join(F.broadcast(one_row.withColumn("_k", F.lit(0))), "_k")
        .drop("_k")
    )


def attach_stats(df: DataFrame, stats: DataFrame, by: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """Adds each group's row of ``stats`` to the rows of the group; a missing key is a group as well."""
    if not by:
        return attach_row(df, stats)
    own = {c: f"_of_{c}" for c in by}
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(o)) for c, o in own.items()])
    return df.join(stats.withColumnsRenamed(own), same, how).drop(*own.values())


def value_counts(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values with their multiplicity: (v, cnt)."""
    return values.groupBy(*by, "v").agg(F.count(F.lit(1)).alias("cnt"))


def ranked_values(values: DataFrame, partitions: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Distinct values with exact global ranks: (v, cnt, n_before, n_le).

    ``n_before`` counts values strictly smaller, ``n_le`` values at most ``v``.
    """
    spark = values.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = value_counts(values, by).repartitionByRange(parts, *by, "v").withColumn("_part", F.spark_partition_id())
    # Range bounds are sampled anew each time the plan runs, so both uses below read one written table.
    ranged = materialize(ranged, "value_ranges")
    local = ranged.withColumn(
        "_local_le",
        F.sum("cnt").over(
            Window.partitionBy("_part", *by).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    totals = ranged.groupBy("_part", *by).agg(F.min("v").alias("_pmin"), F.sum("cnt").alias("_ptotal"))
    offsets = totals.select(
        "_part", *by,
        F.coalesce(
            F.sum("_ptotal").over(Window.partitionBy(*by).orderBy("_pmin").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    joined = attach_stats(local, offsets, ["_part", *by]) if by else local.join(F.broadcast(offsets), "_part")
    n_le = F.col("_offset") + F.col("_local_le")
    return joined.select(*by, "v", "cnt", (n_le - F.col("cnt")).alias("n_before"), n_le.alias("n_le"))


def moments(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row: n, mean, sample std, min, max, population skewness g1 and kurtosis g2."""
    return values.groupBy(*by).agg(
        F.count("v").alias("n"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.skewness("v").alias("g1"),
        F.kurtosis("v").alias("g2"),
    )


def quantile_row(
    values: DataFrame, probs: Sequence[float] = SUMMARY_PROBS, names: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """One row with a column per probability: the linearly interpolated quantile.

    The quantile at ``p`` is the value at position ``(n - 1) p`` of the sorted
    values, counted from 0, interpolated between its neighbours.  NULL when there
    are no values.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    ranks = ranked_values(values, by=by)
    n_row = ranks.groupBy(*by).agg(F.sum("cnt").alias("_n"))
    targets = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - F.lit(1)) * F.lit(float(p))
        lo = F.floor(pos)
        hi = F.least(lo + F.lit(1), F.col("_n") - F.lit(1))
        targets.append(F.struct(F.lit(i).alias("i"), F.lit("lo").alias("side"), lo.alias("k")))
        targets.append(F.struct(F.lit(i).alias("i"), F.lit("hi").alias("side"), hi.alias("k")))
    target_row = n_row.select(*by, F.array(*targets).alias("_t"))
    hits = attach_stats(ranks, target_row, by).select(
        *by, "v", F.explode(F.filter("_t", lambda t: (t["k"] >= F.col("n_before")) & (t["k"] < F.col("n_le")))).alias("_hit")
    )
    picked = hits.groupBy(*by).agg(
        *[F.max(F.when((F.col("_hit.i") == i) & (F.col("_hit.side") == "lo"), F.col("v"))).alias(f"_lo{i}") for i in range(len(probs))],
        *[F.max(F.when((F.col("_hit.i") == i) & (F.col("_hit.side") == "hi"), F.col("v"))).alias(f"_hi{i}") for i in range(len(probs))],
    )
    with_n = attach_stats(picked, n_row, by)
    out = []
    for i, p in enumerate(probs):
        pos = (F.col("_n") - F.lit(1)) * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        out.append(F.when(frac == F.lit(0.0), lo).otherwise(lo + (hi - lo) * frac).alias(names[i]))
    return with_n.select(*by, *out)


def quantile_table(values: DataFrame, probs: Sequence[float] = SUMMARY_PROBS, by: Sequence[str] = ()) -> DataFrame:
    """A row (prob, value) per probability; value NULL when there are no values."""
    row = quantile_row(values, probs, by=by)
    pairs = F.array(*[F.struct(F.lit(float(p)).alias("prob"), F.col(f"q{i}").alias("value")) for i, p in enumerate(probs)])
    return row.select(*by, F.inline(pairs))


def approx_quantile_table(values: DataFrame, probs: Sequence[float] = SUMMARY_PROBS, accuracy: int = 10000) -> DataFrame:
    """Quantiles from a mergeable sketch (rank error about 1/accuracy); values are data points."""
    est = values.agg(F.percentile_approx("v", [float(p) for p in probs], accuracy).alias("_q"))
    none = F.array_repeat(F.lit(None).cast("double"), len(probs))  # without values there is no sketch
    est = est.select(F.coalesce("_q", none).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("prob"), F.col("_q").alias("value"))
    return est.select(F.inline(F.transform(pairs, lambda z: F.struct(z["prob"].alias("prob"), z["value"].alias("value")))))


def missing_profile(scores: DataFrame, column: str = "etf_score", by: Sequence[str] = ()) -> DataFrame:
    """Total, valid and missing counts and the missing share."""
    counts = scores.groupBy(*by).agg(F.count(F.lit(1)).alias("n_total"), F.count(column).alias("n_valid"))
    return counts.select(
        *by, "n_total", "n_valid", (F.col("n_total") - F.col("n_valid")).alias("n_missing"),
        F.try_divide(F.col("n_total") - F.col("n_valid"), F.col("n_total")).cast("double").alias("missing_share"),
    )


def describe(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample std, min, the nine summary quantiles and max, in one row."""
    stats = moments(values, by).select(*by, F.col("n").alias("count"), "mean", "std", "min", "max")
    qs = quantile_row(values, SUMMARY_PROBS, QUANTILE_NAMES, by)
    return attach_stats(stats, qs, by).select(*by, "count", "mean", "std", "min", *QUANTILE_NAMES, "max")


def describe_by(scores: DataFrame, by: Sequence[str], column: str = "etf_score") -> DataFrame:
    """The same summary per group; a group whose values are all missing has count 0.

    Each group's exact percentiles are held by one task, so ``by`` must give
    bounded groups (a trading day's cross-section, say).
    """
    x = F.col(column)
    q = F.percentile(x, F.array(*[F.lit(p) for p in SUMMARY_PROBS]))
    agg = scores.groupBy(*by).agg(
        F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), F.max(x).alias("max"), q.alias("_q"),
    )
    return agg.select(
        *by, "count", "mean", "std", "min",
        *[F.col("_q").getItem(i).alias(name) for i, name in enumerate(QUANTILE_NAMES)], "max",
    )


def shape_moments(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n, bias-corrected skewness (n >= 3) and excess kurtosis (n >= 4)."""
    m = moments(values, by)
    n = F.col("n").cast("double")
    skew = F.col("g1") * F.sqrt(n * (n - 1)) / (n - 2)
    kurt = ((n + 1) * F.col("g2") + 6) * (n - 1) / ((n - 2) * (n - 3))
    return m.select(
        *by, "n",
        F.when(F.col("n") >= 3, skew).alias("skewness"),
        F.when(F.col("n") >= 4, kurt).alias("kurtosis"),
    )


def _fences(values: DataFrame, k: float, by: Sequence[str]) -> DataFrame:
    q = quantile_row(values, (0.25, 0.5, 0.75), ("q1", "median", "q3"), by)
    iqr = F.col("q3") - F.col("q1")
    return q.select(*by, "q1", "median", "q3", iqr.alias("iqr"),
                    (F.col("q1") - F.lit(k) * iqr).alias("lower"), (F.col("q3") + F.lit(k) * iqr).alias("upper"))


def iqr_outliers(values: DataFrame, k: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, fences ``q1 - k iqr`` and ``q3 + k iqr``, and the values strictly outside."""
    fences = _fences(values, k, by)
    outside = (F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))
    counted = attach_stats(value_counts(values, by), fences, by).groupBy(*by).agg(
        F.sum(F.when(outside, F.col("cnt")).otherwise(F.lit(0))).alias("n_outliers"),
        F.sum("cnt").alias("_n"),
    )
    return attach_stats(fences, counted, by).select(
        *by, "q1", "q3", "iqr", "lower", "upper",
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("long").alias("n_outliers"),
        F.try_divide(F.col("n_outliers"), F.col("_n")).cast("double").alias("outlier_share"),
    )


def box_summary(values: DataFrame, k: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers at the extreme values inside the fences, and the count beyond."""
    fences = _fences(values, k, by)
    v = F.col("v")
    counted = attach_stats(value_counts(values, by), fences, by).groupBy(*by).agg(
        F.min(F.when(v >= F.col("lower"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("upper"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("lower")) | (v > F.col("upper")), F.col("cnt")).otherwise(F.lit(0))).alias("n_fliers"),
    )
    return attach_stats(fences, counted, by).select(
        *by, "q1", "median", "q3", "whisker_low", "whisker_high",
        F.coalesce(F.col("n_fliers"), F.lit(0)).cast("long").alias("n_fliers"),
    )


def histogram(values: DataFrame, bins: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins from min to max, ``floor(sqrt(n))`` of them by default.

    Bin ``i`` is ``[min + i w, min + (i + 1) w)``; the last also holds the
    maximum, and its upper edge is the maximum exactly.  Empty bins are listed.
    Equal values share one bin.
    """
    stats = values.groupBy(*by).agg(F.count("v").alias("_n"), F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    k = F.lit(bins) if bins else F.greatest(F.floor(F.sqrt(F.col("_n"))), F.lit(1))
    k = F.when(F.col("_lo") == F.col("_hi"), F.lit(1)).otherwise(k)
    stats = stats.where(F.col("_n") > 0).withColumn("_bins", k.cast("int"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_bins"))

    def edge(i: Column) -> Column:
        return F.col("_lo") + i * F.col("_w")

    raw = F.least(F.greatest(F.floor(F.try_divide(F.col("v") - F.col("_lo"), F.col("_w"))), F.lit(0)), F.col("_bins") - 1)
    raw = F.coalesce(raw, F.lit(0))
    placed = attach_stats(value_counts(values, by), stats, by).withColumn("_b", raw.cast("int"))
    placed = placed.withColumn("_b", F.when(F.col("v") < edge(F.col("_b")), F.col("_b") - 1).otherwise(F.col("_b")))
    placed = placed.withColumn(
        "_b",
        F.when((F.col("_b") < F.col("_bins") - 1) & (F.col("v") >= edge(F.col("_b") + 1)), F.col("_b") + 1).otherwise(F.col("_b")),
    )
    counts = placed.groupBy(*by, "_b").agg(F.sum("cnt").alias("count"))
    grid = stats.select(*by, "_lo", "_hi", "_w", "_bins", F.explode(F.sequence(F.lit(0), F.col("_bins") - 1)).alias("bin"))
    last = F.col("bin") == F.col("_bins") - 1
    return (
        attach_stats(grid, counts.withColumnRenamed("_b", "bin"), [*by, "bin"], "left")
        .select(
            *by,
            F.col("bin").cast("int").alias("bin"),
            edge(F.col("bin")).alias("bin_lo"),
            F.when(last, F.col("_hi")).otherwise(edge(F.col("bin") + 1)).alias("bin_hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _kde_params(values: DataFrame, points: int, by: Sequence[str]) -> DataFrame:
    stats = values.groupBy(*by).agg(F.count("v").alias("_n"), F.stddev_samp("v").alias("_s"), F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0))
    return stats.withColumns(
        {
            "_h": F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)),
            "_step": (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1)),
        }
    )


def _kde_from_weights(weighted: DataFrame, params: DataFrame, points: int, by: Sequence[str]) -> DataFrame:
    """Density on the grid from (center, weight) rows: a sum over rows x grid points,
    aggregated per grid point with partial aggregation (points rows per task)."""
    spread = attach_stats(weighted, params, by).select(
        *by, "_h", "_n", "_lo", "_step", "_center", "_weight",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"),
    )
    x = F.col("_lo") + F.col("j") * F.col("_step")
    u = (x - F.col("_center")) / F.col("_h")
    contrib = F.col("_weight") * F.exp(-u * u / F.lit(2.0))
    sums = spread.groupBy(*by, "j").agg(F.sum(contrib).alias("_sum"))
    return attach_stats(sums, params, by).select(
        *by,
        F.col("j").cast("int").alias("j"),
        (F.col("_lo") + F.col("j") * F.col("_step")).alias("x"),
        (F.col("_sum") * F.lit(_INV_SQRT_2PI) / (F.col("_n") * F.col("_h"))).alias("density"),
    )


def kde(values: DataFrame, points: int = KDE_POINTS, by: Sequence[str] = ()) -> DataFrame:
    """Gaussian kernel density on ``points`` even points from min to max.

    Bandwidth ``std * n^(-1/5)``; no rows for fewer than two values or zero spread.
    Work is (distinct values) x points.
    """
    params = _kde_params(values, points, by)
    weighted = value_counts(values, by).select(*by, F.col("v").alias("_center"), F.col("cnt").cast("double").alias("_weight"))
    return _kde_from_weights(weighted, params, points, by)


def kde_binned(values: DataFrame, points: int = KDE_POINTS, bins_per_bandwidth: int = 64, by: Sequence[str] = ()) -> DataFrame:
    """Approximate kernel density from linearly binned values.

    Values are spread over bin centres ``bandwidth / bins_per_bandwidth`` apart
    (each value split between its two neighbouring centres), so the work is
    (occupied bins) x points, at most the exact cost and usually far less.  The
    error is second order in the bin width: with 64 bins per bandwidth it stays
    well under 0.1% of the peak density.
    """
    params = _kde_params(values, points, by)
    width = F.col("_h") / F.lit(float(bins_per_bandwidth))
    placed = attach_stats(value_counts(values, by), params, by).withColumn("_pos", (F.col("v") - F.col("_lo")) / width)
    placed = placed.withColumns({"_b": F.floor("_pos"), "_f": F.col("_pos") - F.floor("_pos")})
    lower = placed.select(*by, F.col("_b").alias("_bin"), (F.col("cnt") * (F.lit(1.0) - F.col("_f"))).alias("_w"))
    upper = placed.select(*by, (F.col("_b") + 1).alias("_bin"), (F.col("cnt") * F.col("_f")).alias("_w"))
    binned = lower.unionByName(upper).groupBy(*by, "_bin").agg(F.sum("_w").alias("_weight"))
    centred = attach_stats(binned, params, by).select(
        *by, (F.col("_lo") + F.col("_bin") * F.col("_h") / F.lit(float(bins_per_bandwidth))).alias("_center"), "_weight"
    ).where(F.col("_weight") > 0)
    return _kde_from_weights(centred, params, points, by)


def ecdf(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Share of values at or below each distinct value."""
    ranks = ranked_values(values, by=by)
    n_row = ranks.groupBy(*by).agg(F.sum("cnt").alias("_n"))
    return attach_stats(ranks, n_row, by).select(
        *by, F.col("v").alias("value"), F.col("n_le").cast("long").alias("n_le"),
        (F.col("n_le") / F.col("_n")).alias("ecdf"),
    )


def order_positions(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every value with its 1-based position ``i`` in ascending order: (i, v).

    Each distinct value fans out into its ``cnt`` positions.  They are cut into chunks that
    are spread over tasks first, so no task expands more than a chunk of one value at once.
    """
    pieces = F.sequence(F.lit(0), F.floor((F.col("cnt") - 1) / F.lit(_CHUNK)))
    chunks = ranked_values(values, by=by).select(*by, "v", "n_before", "n_le", F.explode(pieces).alias("_chunk"))
    start = F.col("n_before") + F.col("_chunk") * F.lit(_CHUNK) + 1
    chunks = chunks.select(*by, "v", "n_le", start.alias("_start")).repartition(*by, "_start")
    positions = F.sequence(F.col("_start"), F.least(F.col("_start") + F.lit(_CHUNK - 1), F.col("n_le")))
    return chunks.select(*by, F.explode(positions).alias("i"), "v")


def qq_normal(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Normal QQ table: (i, theoretical, ordered) with the least-squares line and r.

    Plotting positions after Filliben (1975): ``m_n = 0.5^(1/n)``, ``m_1 = 1 - m_n``,
    otherwise ``(i - 0.3175) / (n + 0.365)``; ``n = 1`` gives 0.5.
    """
    pos = order_positions(values, by)
    n_row = values.groupBy(*by).agg(F.count("v").alias("_n"))
    n = F.col("_n").cast("double")
    last = F.pow(F.lit(0.5), F.lit(1.0) / n)
    m = (
        F.when(F.col("_n") == 1, F.lit(0.5))
        .when(F.col("i") == F.col("_n"), last)
        .when(F.col("i") == 1, F.lit(1.0) - last)
        .otherwise((F.col("i") - F.lit(0.3175)) / (n + F.lit(0.365)))
    )
    rows = attach_stats(pos, n_row, by).select(*by, "i", norm_ppf(m).alias("theoretical"), F.col("v").alias("ordered"))
    fit = rows.groupBy(*by).agg(
        F.covar_samp("theoretical", "ordered").alias("_c"), F.var_samp("theoretical").alias("_vt"),
        F.stddev_samp("theoretical").alias("_st"), F.stddev_samp("ordered").alias("_so"),
        F.avg("theoretical").alias("_mt"), F.avg("ordered").alias("_mo"),
    )
    line = fit.select(
        *by,
        F.try_divide(F.col("_c"), F.col("_vt")).alias("slope"),
        (F.col("_mo") - F.try_divide(F.col("_c"), F.col("_vt")) * F.col("_mt")).alias("intercept"),
        F.try_divide(F.col("_c"), F.col("_st") * F.col("_so")).alias("r"),
    )
    return attach_stats(rows, line, by).select(*by, "i", "theoretical", "ordered", "slope", "intercept", "r")


def sample_rows(
    df: DataFrame, n: int = 5000, seed: int = 42, keys: Sequence[str] = ("ts_code", "trade_date"), by: Sequence[str] = ()
) -> DataFrame:
    """A repeatable sample of at most ``n`` rows without replacement, from each ``by`` group if given.

    Rows are ordered by the MD5 digest of ``'<seed>:<key1>:<key2>...'`` (dates as
    ``yyyy-MM-dd``), ties by the keys, and the first ``n`` are kept.  This is a
    top-n, evaluated per partition (per part of a group) before one small merge.
    """
    parts = [F.lit(str(seed))]
    for k in keys:
        c = F.col(k)
        parts.append(F.date_format(c, "yyyy-MM-dd") if dict(df.dtypes)[k] == "date" else c.cast("string"))
    marked = df.withColumn("_digest", F.md5(F.concat_ws(":", *parts)))
    if not by:
        return marked.orderBy("_digest", *keys).limit(n).drop("_digest")
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marked = marked.withColumn("_part", F.pmod(F.xxhash64("_digest"), F.lit(tasks)))
    for group in ([*by, "_part"], by):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("_digest", *keys))
        marked = marked.withColumn("_place", place).where(F.col("_place") <= n)
    return marked.select(*df.columns)


def dagostino_k2(values: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """D'Agostino-Pearson K-squared normality test: n, k2, p_value (NULL below 8 values)."""
    m = moments(values, by)
    n = F.col("n").cast("double")
    g1, g2 = F.col("g1"), F.col("g2")
    y = g1 * F.sqrt((n + 1) * (n + 3) / (F.lit(6.0) * (n - 2)))
    beta2 = F.lit(3.0) * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    w2 = F.sqrt(F.lit(2.0) * (beta2 - 1)) - 1
    delta = F.lit(1.0) / F.sqrt(F.log(F.sqrt(w2)))
    alpha = F.sqrt(F.lit(2.0) / (w2 - 1))
    z1 = delta * F.asinh(y / alpha)
    x = (g2 + 3 - F.lit(3.0) * (n - 1) / (n + 1)) / F.sqrt(
        F.lit(24.0) * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    )
    s = F.lit(6.0) * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * F.sqrt(F.lit(6.0) * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    a = F.lit(6.0) + F.lit(8.0) / s * (F.lit(2.0) / s + F.sqrt(F.lit(1.0) + F.lit(4.0) / (s * s)))
    t = F.cbrt((F.lit(1.0) - F.lit(2.0) / a) / (F.lit(1.0) + x * F.sqrt(F.lit(2.0) / (a - 4))))
    z2 = (F.lit(1.0) - F.lit(2.0) / (F.lit(9.0) * a) - t) / F.sqrt(F.lit(2.0) / (F.lit(9.0) * a))
    k2 = z1 * z1 + z2 * z2
    ok = F.col("n") >= 8
    return m.select(*by, "n", F.when(ok, k2).alias("k2"), F.when(ok, F.exp(-k2 / 2)).alias("p_value"))


# Royston (1992) polynomial corrections of the two largest Shapiro-Wilk weights, in powers of u = n^-1/2.
_SW_AN = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
_SW_AN1 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
# Royston (1995, AS R94) normalising transforms of W: small samples (4..11) in n, larger in ln n.
_SW_SMALL_GAMMA = (-2.273, 0.459)
_SW_SMALL_MEAN = (0.5440, -0.39978, 0.025054, -0.0006714)
_SW_SMALL_LOGSD = (1.3822, -0.77857, 0.062767, -0.0020322)
_SW_MEAN = (-1.5861, -0.31082, -0.083751, 0.0038915)
_SW_LOGSD = (-0.4803, -0.082676, 0.0030302)


def _poly(x: Column, coefficients: Sequence[float]) -> Column:
    acc = F.lit(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        acc = acc * x + F.lit(c)
    return acc


def shapiro_wilk(values: DataFrame, by: Sequence[str] = (), max_n: int = 5000) -> DataFrame:
    """Shapiro-Wilk W and p-value per group (Royston's approximation, AS R94).

    ``values`` has ``v`` and the ``by`` columns; each group must be bounded
    (``max_n`` values at most are tested, as W's approximation is calibrated up
    to 5000), and is ranked within one task.  Groups outside 3..max_n get NULL
    statistics.
    """
    keys = list(by) or ["_g"]
    data = values if by else values.withColumn("_g", F.lit(0))
    group = Window.partitionBy(*keys)
    ordered = group.orderBy("v")
    n = F.col("_n").cast("double")
    ranked = data.withColumns({"_i": F.row_number().over(ordered), "_n": F.count(F.lit(1)).over(group)})
    ranked = ranked.withColumn("_m", norm_ppf((F.col("_i") - F.lit(0.375)) / (n + F.lit(0.25))))
    # Per-group constants, each computed once as a column so the expression tree stays small.
    ranked = ranked.withColumns(
        {
            "_mm": F.sum(F.col("_m") * F.col("_m")).over(group),
            "_mn": norm_ppf((n - F.lit(0.375)) / (n + F.lit(0.25))),
            "_mn1": norm_ppf((n - F.lit(1.375)) / (n + F.lit(0.25))),
            "_u": F.lit(1.0) / F.sqrt(n),
        }
    )
    ranked = ranked.withColumns(
        {
            "_an": F.col("_mn") / F.sqrt(F.col("_mm")) + _poly(F.col("_u"), _SW_AN),
            "_an1": F.col("_mn1") / F.sqrt(F.col("_mm")) + _poly(F.col("_u"), _SW_AN1),
        }
    )
    an, an1, mn, mn1, mm = F.col("_an"), F.col("_an1"), F.col("_mn"), F.col("_mn1"), F.col("_mm")
    ranked = ranked.withColumns(
        {
            "_phi_big": (mm - 2 * mn * mn - 2 * mn1 * mn1) / (F.lit(1.0) - 2 * an * an - 2 * an1 * an1),
            "_phi_small": (mm - 2 * mn * mn) / (F.lit(1.0) - 2 * an * an),
        }
    )
    i, nn = F.col("_i"), F.col("_n")
    inner_big = F.col("_m") / F.sqrt(F.col("_phi_big"))
    inner_small = F.col("_m") / F.sqrt(F.col("_phi_small"))
    weight = (
        F.when(nn == 3, F.when(i == 1, -F.sqrt(F.lit(0.5))).when(i == 3, F.sqrt(F.lit(0.5))).otherwise(F.lit(0.0)))
        .when(nn <= 5, F.when(i == nn, an).when(i == 1, -an).otherwise(inner_small))
        .otherwise(
            F.when(i == nn, an).when(i == nn - 1, an1).when(i == 1, -an).when(i == 2, -an1).otherwise(inner_big)
        )
    )
    weighted = ranked.withColumn("_a", weight)
    agg = weighted.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_a") * F.col("v")).alias("_num"),
        (F.var_pop("v") * F.count(F.lit(1))).alias("_ss"),
    )
    w = F.least(F.try_divide(F.col("_num") * F.col("_num"), F.col("_ss")), F.lit(1.0))
    with_w = agg.withColumn("w", F.when((F.col("n") >= 3) & (F.col("n") <= max_n), w))
    nd = F.col("n").cast("double")
    with_w = with_w.withColumns({"_w1": F.log(F.lit(1.0) - F.col("w")), "_gamma": _poly(nd, _SW_SMALL_GAMMA), "_ln_n": F.log(nd)})
    w1, gamma, ln_n = F.col("_w1"), F.col("_gamma"), F.col("_ln_n")
    small_y = -F.log(gamma - w1)
    small_p = F.when(w1 >= gamma, F.lit(0.0)).otherwise(
        norm_sf((small_y - _poly(nd, _SW_SMALL_MEAN)) / F.exp(_poly(nd, _SW_SMALL_LOGSD)))
    )
    big_p = norm_sf((w1 - _poly(ln_n, _SW_MEAN)) / F.exp(_poly(ln_n, _SW_LOGSD)))
    three_p = F.greatest(
        F.lit(6.0 / math.pi) * (F.asin(F.sqrt(F.col("w"))) - F.lit(math.asin(math.sqrt(0.75)))), F.lit(0.0)
    )
    p = F.when(F.col("n") == 3, three_p).when(F.col("n") <= 11, small_p).otherwise(big_p)
    p = F.when(F.col("w") >= F.lit(1.0), F.lit(1.0)).otherwise(p)
    out_keys = list(by)
    return with_w.select(*out_keys, "n", "w", F.when(F.col("w").isNotNull(), p).alias("p_value"))


def distribution_report(
    scores: DataFrame, by: Sequence[str], column: str = "etf_score", sample: int = 5000, seed: int = 42, k: float = 1.5
) -> DataFrame:
    """All summary numbers of each group of ``scores`` (ts_code, trade_date, ``column`` and ``by``) in one row.

    Counts, moments, quantiles, the number of values beyond the group's own fences, and the
    normality tests of a sample of at most ``sample`` values.  A group without values
    keeps its row; what is undefined is NULL.
    """
    scores = materialize(scores.select("ts_code", "trade_date", *by, column), "grouped_scores")
    values = score_values(scores, column, by)
    quantiles = materialize(quantile_row(values, SUMMARY_PROBS, QUANTILE_NAMES, by), "group_quantiles")
    low, high = F.col("p25"), F.col("p75")
    fences = quantiles.select(*by, (low - k * (high - low)).alias("_low"), (high + k * (high - low)).alias("_high"))
    outside = (F.col("v") < F.col("_low")) | (F.col("v") > F.col("_high"))
    outliers = attach_stats(value_counts(values, by), fences, by).groupBy(*by).agg(F.sum(F.when(outside, F.col("cnt")).otherwise(0)).alias("n_outliers"))
    present = scores.where(F.col(column).isNotNull())
    tested = materialize(score_values(sample_rows(present, sample, seed, by=by), column, by), "group_samples")
    report = missing_profile(scores, column, by)
    for part in (
        moments(values, by).select(*by, "mean", "std"),
        shape_moments(values, by).drop("n"),
        quantiles,
        outliers,
        dagostino_k2(tested, by).select(*by, "k2", F.col("p_value").alias("k2_p_value")),
        shapiro_wilk(tested, by, sample).select(*by, "w", F.col("p_value").alias("w_p_value")),
    ):
        report = attach_stats(report, part, by, "left")
    return report.select(
        *by, "n_total", "n_missing", "mean", "std", "skewness", "kurtosis", *QUANTILE_NAMES,
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"), "k2", "k2_p_value", "w", "w_p_value",
    )
