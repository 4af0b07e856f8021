"""Exact Jaccard join of documents on their word n-grams (shingles).

Two documents of similar size that link differ in few shingles. Hashing the
shingles into more groups than that leaves at least one group equal, so
documents that share no equal group can't link. Some more groups than needed
let every document ignore its commonest ones, so passages that many documents
share tie nothing together. What is connected through equal groups forms a
family. Inside a family, the number of shingles in each
group is a point; a tree of bounding boxes over these points bounds the
overlap of two documents by the sum of the coordinates' minima, and the pairs
that pass are verified on the shingles themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from techtrends.llm.components import connected_components
from techtrends.llm.grid import grid_cells
from techtrends.llm.stored import stored
from techtrends.llm.texts import WORD_PATTERN, hashed_words, mix, slices
from techtrends.sources.tables import read_table

SIZE_STEP = 1.5
DIRECT = 64  # so few points are compared one by one, without the tree


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text, A-Z in lower case.

    A text with fewer words is one shingle, one without words has none.
    """
    hashes, rows = hashed_words(column, lower=True)
    factors = mix(np.arange(7, 7 + words, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i, factor in enumerate(factors):
        runs += hashes[i:i + len(runs)] * factor
    runs = mix(runs)
    out = []
    for begin, end in zip(rows[:-1], rows[1:]):
        if end - begin >= words:
            out.append(np.unique(runs[begin:end - words + 1]))
        elif end > begin:
            short = (hashes[begin:end] * factors[:end - begin]).sum(dtype=np.uint64) + np.uint64(end - begin)
            out.append(mix(np.array([short], np.uint64)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def group_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """(signature, size class, spare) for the document's shingle groups, one set per size class that it belongs to.

    A class holds documents of certain sizes and the larger ones they may
    link with. Two linked documents of a class differ in at most ``differ``
    groups, so even without its ``spare`` commonest groups each still has one
    that both hold. Empty groups count as the commonest; only a document with
    more of them than it may ignore announces them.
    """
    n, low, out, number = len(shingles), 1, [np.empty((3, 0), np.uint64)], 0
    while n and low <= n:
        high = max(low, math.ceil(low * SIZE_STEP) - 1)
        largest = high * 100 // percent
        if n <= largest:
            differ = (high + largest) * (100 - percent) // (100 + percent)
            groups = differ + 2 + differ // 4 if differ else 1
            group = ((shingles >> np.uint64(32)) * np.uint64(groups)) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            content = mix(np.add.reduceat(mix(shingles), first))
            own = np.uint64(number) << np.uint64(40)
            signatures = mix(content ^ mix(own + group[first] + np.uint64(1)))
            spare = groups - differ - 1 - (groups - len(first))
            if spare < 0:
                empty = np.setdiff1d(np.arange(groups, dtype=np.uint64), group[first])
                signatures = np.append(signatures, mix(mix(own + empty + np.uint64(1)) + np.uint64(99)))
            out.append(np.stack([signatures, *(np.full(len(signatures), x, np.uint64) for x in (number, max(0, spare)))]))
        low, number = high + 1, number + 1
    return np.concatenate(out, axis=1)


COPIES = 1 << 20  # the size class of signatures that stand for whole sets


def _announce(words: int, percent: int, most: int = 500_000):
    """Rows (signature, size_class, docs); documents that meet within a task share a row, however many there are.

    Of documents with equal sets only the first announces its groups; the others are tied to it by the whole set.
    """
    def gathered(parts: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        ids = np.repeat([p[0] for p in parts], [p[1].shape[1] for p in parts]).astype(np.int64)
        signatures, size_class, spare = np.concatenate([p[1] for p in parts], axis=1)
        order = np.lexsort((ids, signatures))
        ids, signatures = ids[order], signatures[order]
        new = np.flatnonzero(np.concatenate(([True], signatures[1:] != signatures[:-1]))[:len(ids)])
        docs = pa.StructArray.from_arrays([pa.array(ids), pa.array(spare[order].astype(np.int32))], names=["doc_id", "spare"])
        return pa.RecordBatch.from_arrays(
            [pa.array(signatures[new].view(np.int64)), pa.array(size_class[order][new].astype(np.int32)),
             pa.ListArray.from_arrays(pa.array(np.append(new, len(ids)).astype(np.int32)), docs)],
            names=["signature", "size_class", "docs"])

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held, seen = [], 0, set()
        for batch in slices(batches, "text"):
            for doc, shingles in zip(batch.column("doc_id").to_pylist(), shingle_sets(batch.column("text"), words)):
                if not len(shingles):
                    continue
                whole = mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))
                parts.append((doc, np.stack([whole, np.array([COPIES], np.uint64), np.array([0], np.uint64)])))
                if int(whole[0]) not in seen:
                    seen.add(int(whole[0]))
                    parts.append((doc, group_signatures(shingles, percent)))
                held += parts[-1][1].shape[1]
            if held >= most:
                yield gathered(parts)
                parts, held, seen = [], 0, set()
        if held:
            yield gathered(parts)
    return announce


def candidate_ties(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): ties between documents with an equal group; whatever links is connected through them."""
    same = Window.partitionBy("signature")
    commonest = Window.partitionBy("doc_id", "size_class").orderBy(F.desc("n"), "signature")
    tokens = docs.mapInArrow(_announce(words, percent),
                             "signature long, size_class int, docs array<struct<doc_id: long, spare: int>>")
    shared = (tokens.withColumn("n", F.sum(F.size("docs")).over(same))
              .withColumn("first", F.min(F.col("docs")[0]["doc_id"]).over(same)).where("n > 1"))
    return (shared.select("signature", "size_class", "n", "first", F.inline("docs"))
            .withColumn("place", F.row_number().over(commonest)).where("place > spare AND doc_id != first")
            .select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct())


class CountTree:
    """Bounding boxes over count vectors; only upper corners matter for an upper bound of overlaps."""

    def __init__(self, points: np.ndarray, fan_out: int = 16):
        self.points, self.fan_out = points, fan_out
        self.order = self._tiled(np.arange(len(points)))
        self.levels = [points[self.order]]
        while len(self.levels[-1]) > fan_out:
            below = self.levels[-1]
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), fan_out)))

    def _tiled(self, rows: np.ndarray) -> np.ndarray:
        """Rows in leaf order: halved along the coordinate that spreads most until a leaf is left."""
        parts, done = [rows], []
        while parts:
            part = parts.pop()
            if len(part) <= self.fan_out:
                done.append(part)
                continue
            values = self.points[part]
            part = part[np.argsort(values[:, np.argmax(values.std(0))], kind="stable")]
            half = len(part) // 2 // self.fan_out * self.fan_out or self.fan_out
            parts += [part[half:], part[:half]]
        return np.concatenate(done)

    def search(self, point: np.ndarray, least: float) -> np.ndarray:
        """Points whose overlap with ``point`` may reach ``least``."""
        nodes = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            nodes = nodes[np.minimum(self.levels[depth][nodes], point).sum(1) >= least]
            if depth:
                nodes = (nodes[:, None] * self.fan_out + np.arange(self.fan_out)).ravel()
                nodes = nodes[nodes < len(self.levels[depth - 1])]
        return self.order[nodes]


def family_links(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every document of a family the smallest index it is linked with, directly or through others.

    Pairs that are already connected are not verified again, so a family of
    near copies takes about as many checks as it has members.
    """
    sizes = np.array([len(s) for s in sets])
    width = 1 << max(6, min(12, int(sizes.max()).bit_length() - 1))
    points = np.zeros((len(sets), width), np.int32)
    for i, s in enumerate(sets):
        points[i] = np.bincount((s & np.uint64(width - 1)).astype(np.int64), minlength=width)
    tree, root = CountTree(points), np.arange(len(sets))
    shingles, first = np.concatenate(sets), np.cumsum(sizes) - sizes
    for i, own in enumerate(sets):
        unmet = ((root != root[i]) & (100 * sizes >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes))
        unmet[:i] = False
        near, least = np.flatnonzero(unmet), percent * sizes[i] / 100
        if len(near) > DIRECT:
            near = tree.search(points[i], least)
            near = near[unmet[near]]
        else:
            near = near[np.minimum(points[near], points[i]).sum(1) >= least]
        if not len(near):
            continue
        begin = np.cumsum(sizes[near]) - sizes[near]
        theirs = shingles[np.arange(sizes[near].sum()) + np.repeat(first[near] - begin, sizes[near])]
        common = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        both = np.add.reduceat(common.astype(np.int64), begin)
        joined = np.unique(root[near[100 * both >= percent * (sizes[i] + sizes[near] - both)]])
        if len(joined):
            joined = np.append(joined, root[i])
            root[np.isin(root, joined)] = joined.min()
    return root


def _link_cell(words: int, percent: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        ids, family = (table.column(c).to_numpy() for c in ("doc_id", "family"))
        sets = shingle_sets(table.column("text").chunk(0), words)
        at = np.flatnonzero(np.concatenate(([True], family[1:] != family[:-1], [True])))
        roots = [family_links(sets[i:j], percent) + i for i, j in zip(at[:-1], at[1:]) if j - i > 1]
        mine = [np.arange(i, j) for i, j in zip(at[:-1], at[1:]) if j - i > 1]
        mine, roots = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (mine, roots))
        linked = mine != roots
        return pa.table({"a": ids[mine[linked]], "b": ids[roots[linked]]})
    return link


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80, cell_bytes: int = 6 << 20) -> DataFrame:
    """(doc_id, n_shingles, component_id): documents linked by the Jaccard similarity of their shingles.

    Two documents link when their distinct ``words``-word shingles overlap by
    ``percent`` or more; ``component_id`` is the smallest doc_id reachable by
    links. Texts without words (or null) link with nothing. Rows without a
    doc_id are returned without a component; rows that repeat a doc_id are
    returned as they are and share a component. No task gets more than about
    ``cell_bytes`` of text at once, whatever the size of a family.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.where(F.col("doc_id").isNotNull())
    families = connected_components(candidate_ties(known, words, percent))
    content = ["family", "hash", "bytes"]
    members = (families.select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
               .join(known.select("doc_id", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("bytes")), "doc_id"))
    members = stored(members, "family-members")
    texts = members.groupBy(content).agg(F.min("doc_id").alias("doc_id"))
    copies = (members.join(texts.withColumnRenamed("doc_id", "first"), content).where("doc_id != first")
              .select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    cells = grid_cells(texts.drop("hash"), "family", F.col("doc_id"), cell_bytes)
    links = (known.join(cells, "doc_id").groupBy("cell", "i", "j")
             .applyInArrow(_link_cell(words, percent), "a long, b long"))
    components = connected_components(stored(links.union(copies), "links"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes = [len(s) for s in shingle_sets(batch.column("text"), words)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64())})

    counted = docs.mapInArrow(count, "doc_id long, n_shingles long")
    return (counted.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def one_per_component(docs: DataFrame, **options) -> DataFrame:
    """The documents without those linked to one with a smaller doc_id; all columns stay.

    Of rows with the same doc_id and text one stays. Rows that have neither a
    doc_id nor a word are not known to be the same, so all of them stay.
    """
    unknown = F.col("doc_id").isNull() & ~F.coalesce(F.col("text").rlike(WORD_PATTERN), F.lit(False))
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), "doc_id", F.xxhash64("text").alias("hash"),
                         F.octet_length("text").alias("bytes"), F.when(unknown, F.monotonically_increasing_id()).alias("unknown"))
    docs = stored(packed.dropDuplicates(["doc_id", "hash", "bytes", "unknown"]).select("doc"), "documents").select("doc.*")
    linked = link_documents(docs, **options).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(linked, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the ``documents`` table by 4-word shingles that overlap by 85% or more."""
    return link_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)
