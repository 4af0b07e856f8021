"""Top-k, edge rows and 'top n plus others'.

Every ranking first cuts the data to at most k rows with ``orderBy().limit()``,
which Spark runs as a distributed top-k (each task keeps its own k best,
one task merges k x tasks rows). Ranks are then numbered over those k rows
only, so no window ever spans the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k_ranked(df: DataFrame, order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (all rows when ``k`` is None), numbered 1..k."""
    head = df.orderBy(*order)
    if k is not None:
        head = head.limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank_col, *[c for c in df.columns])


def edge_rows(df: DataFrame, ascending: list[Column], descending: list[Column], n: int) -> DataFrame:
    """First and last ``n`` rows of an order, tagged ``position`` and ``rank``.

    ``descending`` is the exact reverse of ``ascending``; rank 1 of ``last``
    is the very last row.
    """
    first = top_k_ranked(df, ascending, n).withColumn("position", F.lit("first"))
    last = top_k_ranked(df, descending, n).withColumn("position", F.lit("last"))
    cols = ["position", "rank"] + list(df.columns)
    return first.select(*cols).unionByName(last.select(*cols))


def top_n_with_others(df: DataFrame, key: str, value: str, n: int = 7,
                      others_label: str = "others") -> DataFrame:
    """Rows 1..n by ``value`` descending (then ``key`` ascending, nulls last), plus one
    ``others`` row of rank n+1 summing the remaining values when any remain.

    The remaining rows are found with an anti join against the n kept keys
    (null-safe, since a null key is a group of its own); the kept set has at
    most n rows, so that join broadcasts a bounded side.
    """
    order = [F.col(value).desc(), F.col(key).asc_nulls_last()]
    top = top_k_ranked(df, order, n)
    kept_keys = F.broadcast(top.select(F.col(key).alias("_kept")))
    rest = df.join(kept_keys, df[key].eqNullSafe(F.col("_kept")), "left_anti")
    others = (rest.agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias(value))
              .where(F.col("_n") > 0)
              .select(F.lit(n + 1).cast("int").alias("rank"), F.lit(others_label).alias(key),
                      F.col(value).cast(df.schema[value].dataType).alias(value)))
    return top.select("rank", key, value).unionByName(others)


def drop_first_period(df: DataFrame, column: str) -> DataFrame:
    """Remove the rows of the earliest value of ``column`` (an incomplete first period).

    The minimum is a scalar subquery, evaluated once; no window spans the data.
    """
    first = df.select(F.min(column)).scalar()
    return df.where(F.col(column) > first)
