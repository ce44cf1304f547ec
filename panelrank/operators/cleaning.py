"""Validation of landed bars: parsed dates, NULL for NaN/inf, one row per key.

Landed tables repeat keys (re-sends, corrections, late rows), mix date layouts
and carry junk dates.  Cleaning parses each row's date on its own, quarantines
rows whose date names no calendar day, and keeps the first arrival per
``(ts_code, trade_date)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.functions.dates import parse_trade_date
from panelrank.functions.numeric import finite_or_null
from panelrank.operators.panel import first_by

# Bar columns of landed ETF bars, in output order.
FUND_BAR_COLUMNS = ["pre_close", "open", "high", "low", "close", "change", "pct_chg", "vol", "amount"]
# Bar columns of landed industry-index bars, in output order.
INDEX_BAR_COLUMNS = [
    "name", "open", "low", "high", "close", "change", "pct_change",
    "vol", "amount", "pe", "pb", "float_mv", "total_mv",
]
# Bar columns of stock bars, in output order.
STOCK_BAR_COLUMNS = ["open", "high", "low", "close", "pre_close", "change", "pct_chg", "vol", "amount"]

QUARANTINE_COLUMNS = ["source", "arrival_id", "reason", "ts_code", "trade_date"]


def _finite(columns, skip=()):
    return [F.col(c) if c in skip else finite_or_null(c).alias(c) for c in columns]


def valid_dated(df: DataFrame) -> DataFrame:
    """Rows whose ``trade_date`` text names a real day, with the date parsed."""
    return df.withColumn("trade_date", parse_trade_date("trade_date")).where(F.col("trade_date").isNotNull())


def invalid_dated(df: DataFrame) -> DataFrame:
    """Rows whose ``trade_date`` is not a real day, raw text kept, for quarantine."""
    return df.where(parse_trade_date("trade_date").isNull())


def clean_fund_bars(fund_bars: DataFrame) -> DataFrame:
    """Validated ETF bars: one row per key, the lowest ``arrival_id`` winning.

    Columns: ts_code, trade_date (date), the nine bar columns, arrival_id.
    Every landed date is kept, also ones after the as-of date.
    """
    rows = valid_dated(fund_bars).select("ts_code", "trade_date", "arrival_id", *_finite(FUND_BAR_COLUMNS))
    first = first_by(rows, ["ts_code", "trade_date"], ["arrival_id"], ["arrival_id", *FUND_BAR_COLUMNS])
    return first.select("ts_code", "trade_date", *FUND_BAR_COLUMNS, "arrival_id")


def clean_index_bars(index_bars: DataFrame) -> DataFrame:
    """Validated index bars, first arrival per key, with ``pre_close = close - change``."""
    rows = valid_dated(index_bars).select(
        "ts_code", "trade_date", "arrival_id", *_finite(INDEX_BAR_COLUMNS, skip=("name",))
    )
    first = first_by(rows, ["ts_code", "trade_date"], ["arrival_id"], ["arrival_id", *INDEX_BAR_COLUMNS])
    return first.select(
        "ts_code", "trade_date", *INDEX_BAR_COLUMNS,
        (F.col("close") - F.col("change")).alias("pre_close"), "arrival_id",
    )


def clean_stock_daily(stock_daily: DataFrame) -> DataFrame:
    """The stored stock bars with dates parsed per row and one row per stock and day.

    Exact copies (also one day written in both layouts) collapse.  Rows of one key
    that still differ are ranked: a present ``etf_code`` first, then more present
    values, then the smallest values column by column, NULL last.
    """
    columns = [*STOCK_BAR_COLUMNS, "etf_code"]
    rows = valid_dated(stock_daily).select("ts_code", "trade_date", *_finite(columns, skip=("etf_code",)))
    present = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    # Values are finite or NULL here, so +inf sorts a NULL after every value, and
    # the etf_code comparison only matters between two present codes.
    last = F.lit(float("inf"))
    order = [
        F.col("etf_code").isNull(), -present,
        *[F.coalesce(F.col(c), last) for c in STOCK_BAR_COLUMNS], F.col("etf_code"),
    ]
    # One keyed aggregate: copies and rival versions of a key are reduced map-side
    # (partial aggregation), so the largest table is shuffled once, already deduplicated.
    deduped = first_by(rows, ["ts_code", "trade_date"], order, columns, nulls_last=False)
    return deduped.select("ts_code", "trade_date", *columns)


def quarantine_reasons(df: DataFrame, source: str, close: str = "close") -> DataFrame:
    """Rows of one landed table that fail validation, one row per failed check.

    Checks: ``bad_date`` (trade_date names no real day), ``missing_close``
    (close NULL, NaN or infinite), ``bad_range`` (high < low, both present).
    """
    reasons = F.array(
        F.when(parse_trade_date("trade_date").isNull(), F.lit("bad_date")),
        F.when(finite_or_null(close).isNull(), F.lit("missing_close")),
        F.when(finite_or_null("high") < finite_or_null("low"), F.lit("bad_range")),
    )
    return (
        df.select(
            F.lit(source).alias("source"), "arrival_id", "ts_code", "trade_date",
            F.explode(F.array_compact(reasons)).alias("reason"),
        )
        .select(*QUARANTINE_COLUMNS)
    )


def bar_quarantine(fund_bars: DataFrame, index_bars: DataFrame, stock_feed: DataFrame) -> DataFrame:
    """Failing rows of the three landed bar feeds, each with its reason."""
    return (
        quarantine_reasons(fund_bars, "fund_bars")
        .unionByName(quarantine_reasons(index_bars, "index_bars"))
        .unionByName(quarantine_reasons(stock_feed, "stock_feed"))
    )
