"""Long-to-wide pivots and series totals.

Pivots take their output columns as an explicit list, so no pass over the
data is needed to discover them, and aggregate with one conditional
aggregate per column (a single hash aggregation with a map-side partial).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def pivot_sum(df: DataFrame, index: str, column: str, value: str,
              values: list[tuple[str, str]]) -> DataFrame:
    """Long to wide, summing ``value``; a missing cell is 0.

    ``values`` lists (value of ``column``, output column name). Only rows whose
    ``column`` is listed count, and an index value appears when it has at
    least one such row.
    """
    keys = [v for v, _ in values]
    kept = df.where(F.col(column).isin(*keys))
    aggs = [F.coalesce(F.sum(F.when(F.col(column) == F.lit(v), F.col(value))), F.lit(0))
            .cast("bigint").alias(name) for v, name in values]
    return kept.groupBy(index).agg(*aggs)


def pivot_unique(df: DataFrame, index: str, column: str, value: str,
                 values: list[tuple[str, str]]) -> DataFrame:
    """Long to wide without aggregation; a missing cell is null, two rows for one
    cell fail the job."""
    keys = [v for v, _ in values]
    kept = df.where(F.col(column).isin(*keys))
    aggs = []
    for v, name in values:
        hit = F.col(column) == F.lit(v)
        cell = F.max(F.when(hit, F.col(value)))
        aggs.append(F.when(F.count_if(hit) > 1,
                           F.raise_error(F.lit(f"two rows for one cell of column {name}")).cast(
                               df.schema[value].dataType))
                    .otherwise(cell).alias(name))
    return kept.groupBy(index).agg(*aggs)


def yearly_totals(wide: DataFrame, date_col: str, series: list[str]) -> DataFrame:
    """Sum each series per calendar year, from the first to the last year present.

    Years inside the range with no row, and all-null sums, are 0.
    """
    sums = wide.groupBy(F.year(date_col).alias("year")).agg(
        *[F.sum(s).alias(s) for s in series])
    years = (wide.agg(F.min(F.year(date_col)).alias("lo"), F.max(F.year(date_col)).alias("hi"))
             .where(F.col("lo").isNotNull())
             .select(F.explode(F.sequence("lo", "hi")).alias("year")))
    return (years.join(sums, "year", "left")
            .select(F.col("year").cast("int").alias("year"),
                    *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in series]))


def column_totals(wide: DataFrame, series: list[str]) -> DataFrame:
    """Grand total of each series column as rows (``series``, ``total``); 0 when all null."""
    totals = wide.agg(*[F.coalesce(F.sum(s), F.lit(0)).cast("bigint").alias(s) for s in series])
    return totals.unpivot([], series, "series", "total")
