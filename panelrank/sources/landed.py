"""Access to the landed input tables of one folder (one Parquet file or folder per table)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Names of the landed tables this library reads.
TABLES = (
    "industry_list",
    "industry_etf",
    "industry_members",
    "index_bars",
    "fund_bars",
    "stock_daily",
    "stock_feed",
)


@dataclass(frozen=True)
class LandedTables:
    """The landed tables under ``folder``, read lazily as ``<folder>/<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.read(name)
        raise AttributeError(name)
