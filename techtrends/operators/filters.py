"""Row filters over aggregates and time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def filter_period(df: DataFrame, column: str, start, end=None) -> DataFrame:
    """Rows with ``start <= column <= end``; both bounds inclusive, no end means unbounded."""
    cond = F.col(column) >= F.lit(start)
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.where(cond)


def filter_threshold(df: DataFrame, column: str, minimum) -> DataFrame:
    """Rows whose ``column`` is strictly above ``minimum``; nulls drop."""
    return df.where(F.col(column) > F.lit(minimum))
