"""Exact quantiles of groups of any size.

Spark's exact percentile keeps all distinct values of a group in one task. Here
a sketch first brackets each wanted rank between two values. All rows below the
bracket are only counted, and just the few distinct values inside it are put
in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def exact_quantiles(df: DataFrame, keys: list[str], column: str, probabilities: list[float],
                    accuracy: int = 10_000) -> DataFrame:
    """``keys`` and ``quantiles``: per group, the linearly interpolated quantiles of a numeric column.

    The quantile p of n values lies at position (n - 1) p of their order, counted
    from 0; between two values it is their weighted mean. Null values don't
    count, and groups without any value have no row. ``df`` is read twice. A
    task orders about 4 n / ``accuracy`` values of a group at most.
    """
    named = [F.col(f"`{k}`").alias(f"key_{i}") for i, k in enumerate(keys)] or [F.col(f"`{column}`").isNull().alias("key_0")]
    own = [f"key_{i}" for i in range(len(named))]
    rows = df.select(*named, F.col(f"`{column}`").alias("value")).where("value IS NOT NULL")
    # A rank of the sketch is off by n / accuracy at most; the smallest groups are bracketed by their extremes
    ends = [[min(1.0, max(0.0, p + side * 2 / accuracy)) for p in probabilities] for side in (-1, 1)]
    sketch = lambda at: F.percentile_approx("value", F.array(*map(F.lit, at)), accuracy)
    wide = lambda bound, extreme: F.when(F.count("value") < accuracy, F.array_repeat(extreme("value"), len(probabilities))).otherwise(bound)
    brackets = rows.groupBy(*own).agg(F.count("value").alias("n"), wide(sketch(ends[0]), F.min).alias("low"),
                                      wide(sketch(ends[1]), F.max).alias("high"))
    brackets = brackets.select(*(F.col(k).alias(f"of_{k}") for k in own), "n", F.posexplode(F.arrays_zip("low", "high")).alias("number", "bracket"))
    if not keys:  # one group, whose few brackets go to all tasks
        brackets = F.broadcast(brackets)
    same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in own]
    counts = (rows.join(brackets, same).where("value <= bracket.high")
              .groupBy(*own, "number", "n", F.when(F.col("value") >= F.col("bracket.low"), F.col("value")).alias("value"))
              .agg(F.count(F.lit(1)).alias("count")))
    upto = F.sum("count").over(Window.partitionBy(*own, "number").orderBy(F.col("value").asc_nulls_first()))
    position = (F.col("n") - 1) * F.element_at(F.array(*map(F.lit, probabilities)), F.col("number") + 1)
    at = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("value")))
    found = (counts.withColumn("upto", upto).withColumn("position", position).groupBy(*own, "number", "position")
             .agg(at(F.floor("position")).alias("low"), at(F.ceil("position")).alias("high")))
    quantile = F.col("low") + (F.col("high") - F.col("low")) * (F.col("position") - F.floor("position"))
    ordered = F.array_sort(F.collect_list(F.struct("number", quantile.cast("double").alias("quantile"))))
    return (found.groupBy(*own).agg(F.transform(ordered, lambda q: q["quantile"]).alias("quantiles"))
            .select(*(F.col(f"key_{i}").alias(k) for i, k in enumerate(keys)), "quantiles"))
