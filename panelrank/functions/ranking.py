"""Average ranks within a window partition, ties sharing the mean of their positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def average_rank(
    value: Column | str, partition_by: Sequence[str], descending: bool = False
) -> Column:
    """Rank of ``value`` in its partition with ties averaged; NULL for NULL values.

    Ascending, the rank is ``1 + #smaller + #other equal / 2``; descending it is
    ``1 + #larger + #other equal / 2``.  NULLs sort last and so never shift the
    ranks of present values.
    """
    v = F.col(value) if isinstance(value, str) else value
    order = v.desc_nulls_last() if descending else v.asc_nulls_last()
    ordered = Window.partitionBy(*partition_by).orderBy(order)
    peers = ordered.rangeBetween(Window.currentRow, Window.currentRow)
    avg_rank = F.rank().over(ordered) + (F.count(F.lit(1)).over(peers) - F.lit(1)) / F.lit(2.0)
    return F.when(v.isNotNull(), avg_rank.cast("double"))
