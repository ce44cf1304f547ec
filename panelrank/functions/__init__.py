"""Column-expression helpers: every function returns a Spark ``Column``.

They stay inside whole-stage code generation; none of them is a Python UDF.
"""

from panelrank.functions.dates import parse_trade_date, parse_vendor_date, years_back
from panelrank.functions.numeric import finite_or_null, growth, ratio, clip_between
from panelrank.functions.ranking import average_rank

__all__ = [
    "parse_trade_date",
    "parse_vendor_date",
    "years_back",
    "finite_or_null",
    "growth",
    "ratio",
    "clip_between",
    "average_rank",
]
