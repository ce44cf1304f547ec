"""Sources and sinks: landed Parquet tables, CSV, stored tables and JDBC."""
from panelrank.sources.landed import LandedTables

__all__ = [
    "LandedTables",
]
