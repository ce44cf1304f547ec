"""Industry membership: code lists, the stock -> ETF map, industry membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrank.operators.industry import present_code

# Columns of the vendor's industry membership table, in order.
MEMBER_COLUMNS = ["l1_code", "l1_name", "l2_code", "l2_name", "con_code", "con_name", "in_date", "out_date", "is_new"]


def load_universe(industry_etf: DataFrame, industry_list: DataFrame) -> DataFrame:
    """Distinct (kind, code): ETF codes of the industry map and listed index codes.

    ``nan`` or empty text in the map means no ETF.  Codes are kept as written.
    """
    funds = industry_etf.select(F.lit("fund").alias("kind"), present_code("etf_code").alias("code"))
    indices = industry_list.select(F.lit("index").alias("kind"), F.col("ts_code").alias("code"))
    return funds.unionByName(indices).where(F.col("code").isNotNull()).distinct()


def industry_etfs(industry_etf: DataFrame) -> DataFrame:
    """Industries that have an ETF: (sw, etf_code)."""
    return industry_etf.select("sw", present_code("etf_code").alias("etf_code")).where(F.col("etf_code").isNotNull())


def member_etf_map(members: DataFrame, industry_etf: DataFrame) -> DataFrame:
    """One row per current member of an industry with an ETF: (con_code, etf_code, industry_code).

    A stock current in several such industries takes the smallest ETF code (and
    that industry).  Ended spells (``out_date`` set) are ignored.
    """
    current = members.where(F.col("out_date").isNull()).select("con_code", "l1_code")
    joined = current.join(industry_etfs(industry_etf), current["l1_code"] == F.col("sw"))
    best = joined.groupBy("con_code").agg(F.min(F.struct("etf_code", "l1_code")).alias("_b"))
    return best.select("con_code", F.col("_b.etf_code").alias("etf_code"), F.col("_b.l1_code").alias("industry_code"))


def industry_names(industry_list: DataFrame) -> DataFrame:
    """One name per listed industry code: the smallest in code-point order."""
    return industry_list.groupBy("ts_code").agg(F.min("name").alias("industry_name"))


def industry_member_list(members: DataFrame, industry_list: DataFrame) -> DataFrame:
    """Distinct member rows of listed industries, with ``industry_code`` and the list's name."""
    names = industry_names(industry_list)
    distinct = members.select(*MEMBER_COLUMNS).distinct()
    joined = distinct.join(names, distinct["l1_code"] == names["ts_code"])
    return joined.select(*MEMBER_COLUMNS, F.col("l1_code").alias("industry_code"), "industry_name")
