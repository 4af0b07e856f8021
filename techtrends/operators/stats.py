"""Summary statistics of a numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from techtrends.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def describe_numeric(df: DataFrame, column: str, exact: bool = True,
                     accuracy: int = 10_000) -> DataFrame:
    """One row: n, mean, sample std (null below two values), min, quartiles, max.

    Exact quartiles interpolate linearly between the values at positions
    floor(h) and ceil(h), h = (n - 1) p; ``df`` is then read three times.
    Approximate quartiles come from a mergeable sketch whose rank error is at
    most n / ``accuracy``, with memory independent of the data.
    """
    x = F.col(column).cast("double")
    q = (F.lit(None).cast("array<double>") if exact
         else F.percentile_approx(x, F.array(*[F.lit(p) for p in QUARTILES]), accuracy))
    row = df.agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                 F.min(x).alias("min"), q.alias("_q"), F.max(x).alias("max"))
    if exact:
        row = row.withColumn("_q", exact_quantiles(df, [], column, QUARTILES, accuracy).select("quantiles").scalar())
    return row.select(
        F.col("n").cast("bigint"), "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"), "min",
        F.col("_q")[0].cast("double").alias("q25"), F.col("_q")[1].cast("double").alias("q50"),
        F.col("_q")[2].cast("double").alias("q75"), "max")
