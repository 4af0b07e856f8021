"""Exact top-k search by inner product over integer vectors.

Queries and candidates are dealt into blocks. Every pair of a query block and
a candidate block is a tile: one matrix product and one partial selection in
one task. The lists that a query gets from its tiles are then merged in a tree
of small groups, so no task ever holds more than a few lists of one query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from techtrends.sources.tables import read_table

TILE_SCHEMA = "query_id long, vec_id long, score long, tile long"


def _matrix(column: pa.Array, scale: int) -> np.ndarray:
    """Vectors as floor(scale * x); shorter ones are filled up with zeros."""
    sizes = np.diff(np.asarray(column.offsets))
    values = np.floor(np.asarray(column.flatten()).astype(np.float64) * scale)
    out = np.zeros((len(column), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products: doubles while every sum fits them, whole numbers of any size otherwise."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(width, 1) < 2.0 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def _tile_top(k: int, scale: int):
    def search(key: tuple, queries: pa.Table, items: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if queries.num_rows and items.num_rows:
            items = items.sort_by("vec_id")
            ids = items.column("vec_id").to_numpy()
            query_ids = queries.column("vec_id").to_numpy()
            vectors = _matrix(items.column("vector").combine_chunks(), scale)
            for first in range(0, len(query_ids), 256):
                asked = query_ids[first:first + 256]
                part = queries.column("vector").slice(first, 256).combine_chunks()
                scores = inner_products(_matrix(part, scale), vectors)
                scores[asked[:, None] == ids] = np.iinfo(np.int64).min  # however often the query itself is stored
                n = min(k, len(ids))
                bound = np.partition(scores, len(ids) - n, axis=1)[:, len(ids) - n]
                for q, row, least in zip(asked, scores, bound):
                    best = np.flatnonzero(row >= least)
                    best = best[ids[best] != q]
                    best = best[np.argsort(~row[best], kind="stable")[:k]]  # ~x falls as x grows
                    found.append((np.full(len(best), q), ids[best], row[best]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2],
                         "tile": np.full(len(columns[0]), key[1].as_py())})
    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block_rows: int = 8192,
          fan_in: int = 16) -> DataFrame:
    """The ``k`` best-scoring vectors of every query: (query_id, rank, vec_id, score).

    ``vectors`` has ``vec_id`` and ``vector``; rows for which ``is_query``
    holds are queries, every other row and every other query is a candidate.
    Components count as floor(scale * x) and the score is their exact integer
    inner product (held at the ends of the 64-bit range beyond it). Ties go
    to the smaller vec_id. Rows with a null vec_id or vector, or with a null
    or non-finite component, take no part; shorter vectors count as filled up
    with zeros. A query without any candidate has no rows. Rows that repeat a
    vec_id are candidates in their own right, except for the query of that id.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite)
    n_items, n_queries = usable.select(F.count("*"), F.count_if(is_query)).first()
    across, down = (max(1, math.ceil(n / block_rows)) for n in (n_items, n_queries))
    across = max(across, min(64, math.ceil(n_items / 1024)))
    block = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    queries = (usable.where(is_query).select(F.col("vec_id").cast("long"), "vector").distinct()
               .select("vec_id", "vector", F.pmod(block, F.lit(down)).alias("q"), every(across).alias("c")))
    items = usable.select(F.col("vec_id").cast("long"), "vector", F.pmod(block, F.lit(across)).alias("c"),
                          every(down).alias("q"))
    best = (queries.groupBy("q", "c").cogroup(items.groupBy("q", "c"))
            .applyInArrow(_tile_top(k, scale), TILE_SCHEMA))
    entry = F.struct((-F.col("score").cast("decimal(20,0)")).alias("order"), "vec_id", "score")
    lists = best.groupBy("query_id", "tile").agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("top"))
    while True:
        across = math.ceil(across / fan_in)
        lists = (lists.groupBy("query_id", F.floor(F.col("tile") / fan_in).alias("tile"))
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top")))
        if across <= 1:
            break
    return (lists.select("query_id", F.posexplode("top").alias("place", "found"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "found.vec_id", "found.score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every 50th vector of the ``embeddings`` table."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return top_k(vectors, F.col("vec_id") % 50 == 0)
