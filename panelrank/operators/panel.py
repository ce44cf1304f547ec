"""General panel operators: projection, missing values, deduplication, set operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelrank.functions.numeric import finite_or_null

KEY = ("ts_code", "trade_date")


def conform_columns(
    df: DataFrame, rename: Mapping[str, str] | None = None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Rename columns, then keep (and order) the listed ones."""
    out = df.withColumnsRenamed(dict(rename)) if rename else df
    return out.select(*keep) if keep else out


def drop_missing(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows missing any of ``subset`` (all columns by default); NaN counts as missing."""
    return df.dropna(how="any", subset=list(subset) if subset else None)


def finite_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn NaN and infinities of ``columns`` into NULL."""
    return df.withColumns({c: finite_or_null(c) for c in columns})


def fill_code(batch: DataFrame, code: str, column: str = "ts_code") -> DataFrame:
    """Add the requested instrument code to a batch that arrived without one."""
    if column in batch.columns:
        return batch
    return batch.select(F.lit(code).alias(column), *batch.columns)


def self_mapped_rows(df: DataFrame, code: str = "ts_code", mapped: str = "etf_code") -> DataFrame:
    """Rows whose ``etf_code`` names the instrument itself; none if there is no such column."""
    if mapped not in df.columns:
        return df.limit(0)
    return df.where(F.col(mapped) == F.col(code))


def universe(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-missing values of ``column`` (a code list)."""
    return df.select(F.col(column).alias(alias or column)).dropna().distinct()


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    values: Sequence[str] | None = None,
    nulls_last: bool = True,
) -> DataFrame:
    """Keep one row per key: the first in ``order_by`` order (ascending, NULLs last).

    This is a grouped ``min`` of a struct that leads with the ordering fields, so
    copies of one key are collapsed by partial aggregation before the shuffle; a
    hot key costs one row per map task, not one row per copy.  With
    ``nulls_last=False`` the ordering columns are compared as given (Spark orders
    NULL first), which keeps the compared struct flat when the caller has already
    mapped NULLs to a sentinel.
    """
    values = [c for c in (values or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order_by]
    if nulls_last:
        ordering = [
            F.struct(o.isNull().alias("_null"), o.alias("_value")).alias(f"_o{i}") for i, o in enumerate(order_cols)
        ]
    else:
        ordering = [o.alias(f"_o{i}") for i, o in enumerate(order_cols)]
    packed = F.struct(*ordering, F.struct(*[F.col(v) for v in values]).alias("_row"))
    return df.groupBy(*keys).agg(F.min(packed).alias("_first")).select(
        *keys, *[F.col("_first._row").getField(v).alias(v) for v in values]
    )


def dedupe(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row per key in ``order_by`` order, with the input's column order."""
    return first_by(df, keys, order_by).select(*df.columns)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union all, by column name; columns missing from a batch are NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def common_keys(a: DataFrame, b: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` present on both sides."""
    return a.select(column).intersect(b.select(column))


def sort_panel(df: DataFrame, within_partitions: bool = False) -> DataFrame:
    """Order by code, then date; per partition only, for writing sorted files."""
    if within_partitions:
        return df.sortWithinPartitions(*KEY)
    return df.orderBy(*KEY)


def preview(df: DataFrame, n: int = 50, order_by: Sequence[str] = KEY) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n)
