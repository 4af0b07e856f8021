"""Group documents whose SimHash fingerprints differ in few bits.

Each fingerprint is known once, however many documents have it. Fingerprints
within the radius agree on some of a few bit blocks, so only those that do are
compared. The comparison is bit-sliced: a plane holds one bit of 64
fingerprints, and a handful of word operations adds a plane's differences to
64 distances at once, kept as carry-save counters across words. A block of 64
is abandoned as soon as every distance in it exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh64_intdigest

from techtrends.llm.components import connected_components
from techtrends.llm.grid import grid_cells
from techtrends.llm.stored import stored
from techtrends.llm.texts import LOWER_ASCII, slices
from techtrends.sources.tables import read_table

BITS, LANES = 64, 64
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
SEED = 42


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a text's ``words``-word shingles, repeats included; 0 without words."""
    parts = text.translate(LOWER_ASCII.tobytes()).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
    n = min(words, len(parts))
    begin, end = begins[:len(parts) - n + 1].tolist(), (begins[n:] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begin, end)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 15):
        part = hashes[first:first + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every row."""
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            found = np.array([fingerprint(t or b"", words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(prints, "doc_id long, fingerprint long")


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Plane b, word w, lane j: bit b of fingerprint 64 w + j."""
    padded = np.zeros(-(-len(prints) // LANES) * LANES, "<u8")
    padded[:len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def near_lanes(prints: np.ndarray, planes: np.ndarray, query: np.ndarray, block: np.ndarray, wanted: np.ndarray,
               radius: int, check_every: int = 8) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which ``wanted`` lanes of each block lie within ``radius`` of its query; (query, block, lanes) where any does.

    The counters start so high that they overflow at the first difference too many.
    """
    start = (1 << radius.bit_length()) - 1 - radius
    counters = [np.full(len(query), ALL if start >> i & 1 else 0, np.uint64) for i in range(radius.bit_length())]
    beyond = ~wanted
    for b in range(BITS):
        carry = planes[b][block] ^ (np.uint64(0) - (prints[query] >> np.uint64(b) & np.uint64(1)))
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        beyond |= carry
        if b % check_every == check_every - 1:
            left = np.flatnonzero(beyond != ALL)
            if len(left) < len(query):
                query, block, beyond, *counters = (x[left] for x in (query, block, beyond, *counters))
    return query, block, ~beyond


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest known member for every index) after linking a[i] with b[i] for all i."""
    while True:
        apart = root[a] != root[b]
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]


def linked_within(prints: np.ndarray, group: np.ndarray, radius: int, most: int = 1 << 17) -> np.ndarray:
    """For every fingerprint the first index that it is linked with inside its group; groups lie together."""
    n = len(prints)
    root, planes = np.arange(n), bit_planes(prints)
    last = np.append(np.flatnonzero(group[1:] != group[:-1]), n - 1)
    end = last[np.searchsorted(last, np.arange(n))] + 1
    # Every fingerprint meets the later ones of its group, in blocks from its own on
    blocks = np.where(end - np.arange(n) > 1, (end - 1) // LANES - np.arange(n) // LANES + 1, 0)
    upto = np.cumsum(blocks)
    first = 0
    while first < n:
        stop = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + most, "right")))
        own = np.arange(first, stop)
        query = np.repeat(own, blocks[own])
        block = query // LANES + np.arange(len(query)) - np.repeat(np.cumsum(blocks[own]) - blocks[own], blocks[own])
        low, high = (np.clip(x - block * LANES, 0, LANES) for x in (query + 1, end[query]))
        below = lambda k: np.where(k >= LANES, ALL, (np.uint64(1) << (k % LANES).astype(np.uint64)) - np.uint64(1))
        query, block, near = near_lanes(prints, planes, query, block, below(high) & ~below(low), radius)
        cell, lane = np.nonzero(np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        root = join_roots(root, query[cell], block[cell] * LANES + lane)
        first = stop
    return root


def _link_cell(radius: int):
    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("fingerprint", "ascending")])
        group, prints = (table.column(c).to_numpy() for c in ("group", "fingerprint"))
        root = linked_within(prints.view(np.uint64), group, radius)
        linked = root != np.arange(len(root))
        return pa.table({"a": prints[linked], "b": prints[root[linked]]})
    return link


def agreeing_blocks(n: int, radius: int, group_size: int = 1000) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` agree on one of them.

    Of b blocks, b - radius stay equal. More blocks make longer keys; there are
    as many as keep random groups of ``n`` fingerprints near ``group_size``.
    """
    b = radius + 1
    while b < 12 and n / 2 ** (BITS * (b - radius) // b) > group_size:
        b += 1
    edges = [BITS * i // b for i in range(b + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(block[i] for i in kept) for kept in combinations(range(b), b - radius)]


def link_fingerprints(docs: DataFrame, words: int = 5, radius: int = 3, cell_prints: int = 1 << 16) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints that differ in ``radius`` bits or fewer.

    ``fingerprint`` is a signed 64-bit number: bit b is set if over half of the
    text's word shingles (A-Z in lower case, repeats counted) have it set in
    their XXH64. A text with fewer words is one shingle; null texts and those
    without words have fingerprint 0 and are linked like any other.
    ``component_id`` is the smallest doc_id reachable by links. Rows without a
    doc_id are linked with nothing and have no component; rows that repeat one
    are placed by their own texts. No task compares more than about
    ``cell_prints`` different fingerprints at once, whatever a group's size.
    """
    prints = stored(document_fingerprints(docs, words), "fingerprints")
    known = stored(prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                   "distinct-fingerprints")
    signed = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(signed(mask)))
                     for i, mask in enumerate(agreeing_blocks(known.count(), radius))))
    members = known.select("fingerprint", F.explode(keys).alias("group"), F.lit(8).alias("bytes"))
    cells = grid_cells(members, "group", F.col("fingerprint"), 8 * cell_prints)
    links = cells.groupBy("cell", "i", "j").applyInArrow(_link_cell(radius), "a long, b long")
    linked = (connected_components(stored(links.distinct(), "links")).withColumnRenamed("id", "fingerprint")
              .join(known, "fingerprint"))
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    places = known.join(linked.join(least, "component").select("fingerprint", "least"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first").alias("component_id"))
    return prints.join(places, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints (hexadecimal) and components of the ``documents`` table by 3-word shingles."""
    linked = link_fingerprints(read_table(spark, data_dir, "documents"), words=3)
    return linked.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
