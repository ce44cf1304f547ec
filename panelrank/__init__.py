"""panelrank: multi-factor research on market panel data, built on Spark DataFrames.

A panel has one row per instrument (``ts_code``) and trading day (``trade_date``).
The library cleans landed daily bars, derives momentum, moving-average, volatility
and constituent-loss factors, weights them by their rolling correlation with the
next return, turns the result into robust cross-sectional scores and signals,
measures a top-N strategy and describes the score distribution.

Every operator is a ``DataFrame -> DataFrame`` function made of built-in Spark
windows, joins and aggregates, so it composes with ``DataFrame.transform`` and
leaves planning to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
