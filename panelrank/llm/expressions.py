"""Column expressions that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

#: Largest number of rows, of some tens of bytes each, that is sent to every executor.
BROADCAST_ROWS = 1_000_000


def sendable(keys: DataFrame) -> DataFrame:
    """``keys``, a written table, marked for sending to every executor if it is small enough.

    Beyond ``BROADCAST_ROWS`` rows a join shuffles both sides instead.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, evaluated once per row even where a lambda uses it for each element."""
    return F.transform(F.array(value), body)[0]


def upto(size: Column) -> Column:
    """The integers from 0 to ``size - 1``; none if ``size`` isn't positive."""
    return F.when(size > 0, F.sequence(F.lit(0), size - 1)).otherwise(F.array().cast("array<int>"))
