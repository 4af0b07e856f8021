"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from techtrends.llm.stored import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every node with an edge to another node; the component is its smallest id.

    Alternates large and small stars: every node's larger neighbours, then its
    smaller ones, are tied to the smallest it knows. The number of rounds grows
    with the logarithm of the graph's size. Each round is written to the shared
    folder, so a lost executor costs one round at most. Edges with a null end
    and loops are ignored.
    """
    pairs = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())

    def saved(rows: DataFrame) -> tuple[DataFrame, tuple]:
        rows = stored(rows, "components")
        return rows, tuple(rows.select(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    pairs, state = saved(pairs)
    while state[0]:
        both = pairs.union(pairs.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.union(least.where("m < u")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs, after = saved(small.union(least).distinct())
        if after == state:
            break
        state = after
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        pairs.select("v", F.col("v").alias("w")).distinct())
