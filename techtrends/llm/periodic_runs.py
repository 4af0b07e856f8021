"""Find passages that repeat themselves back to back, and collapse them to one period.

A passage's suffix automaton links every state to the longest shorter one, so
the states from a word's own up to the root stand for everything that ends
there. Each word recolours that path with its position. The path falls into
segments by their old colour: a segment's colour is where its strings last
ended, and a last end no further back than the string is long means a square.
Squares of one period and start make a run. The paths are kept in splay trees
(a link-cut forest), so a word recolours few segments, not a whole path.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from techtrends.llm.texts import hashed_words, mix, slices

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_TYPE = "struct<start: long, length: long, period: long>"


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length and link of every state (0 is none, 1 the root), and the state of every prefix."""
    following, length, link, prefixes, last = [{}, {}], [0, 0], [0, 0], [], 1
    for word in words:
        state = len(length)
        length.append(length[last] + 1)
        following.append({})
        link.append(1)
        while last and word not in following[last]:
            following[last][word] = state
            last = link[last]
        if last:
            target = following[last][word]
            if length[target] != length[last] + 1:
                old, target = target, len(length)
                length.append(length[last] + 1)
                following.append(following[old].copy())
                link.append(link[old])
                link[old] = target
                while last and following[last].get(word) == old:
                    following[last][word] = target
                    last = link[last]
            link[state] = target
        prefixes.append(state)
        last = state
    return length, link, prefixes


class LastEnds:
    """For every state the position at which it last ended, changed for whole paths to the root at a time.

    States coloured together form a path; its splay tree is ordered by depth
    and its root knows the colour. ``up`` leads from there to the next path.
    """

    def __init__(self, link: list[int]):
        self.up, self.end = list(link), [-1] * len(link)
        self.left, self.right = [0] * len(link), [0] * len(link)

    def _splay(self, x: int) -> None:
        """Make ``x`` the root of its path's tree."""
        up, left, right = self.up, self.left, self.right
        while True:
            p = up[x]
            if not p or left[p] != x and right[p] != x:
                return
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            if inner and (left[g] == p) == (left[p] == x):
                self._rotate(p)
            elif inner:
                self._rotate(x)
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        p = up[x]
        g = up[p]
        if left[p] == x:
            moved = left[p] = right[x]
            right[x] = p
        else:
            moved = right[p] = left[x]
            left[x] = p
        if moved:
            up[moved] = p
        if g and left[g] == p:
            left[g] = x
        elif g and right[g] == p:
            right[g] = x
        else:
            self.end[x] = self.end[p]
        up[x], up[p] = g, x

    def recolour(self, state: int, position: int) -> Iterator[tuple[int, int]]:
        """Colour the path from ``state`` to the root; yields each old segment's lowest state and colour."""
        below, at = 0, state
        while at:
            self._splay(at)
            end, cut = self.end[at], self.right[at]
            if end >= 0:
                yield at, end
            if cut:
                self.end[cut] = end
            self.right[at] = below
            below, at = at, self.up[at]
        self.end[below] = position
        self._splay(state)


def find_runs(words: list[int], min_length: int, repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of ``min_length`` words and ``repeats`` periods or more, by start and period."""
    length, link, prefixes = suffix_automaton(words)
    ends, last = LastEnds(link), {}
    for position, state in enumerate(prefixes):
        for lowest, end in ends.recolour(state, position):
            period = position - end
            if period <= length[lowest]:
                last[end - length[lowest] + 1, period] = position
    return sorted((start, end - start + 1, period) for (start, period), end in last.items()
                  if end - start + 1 >= max(min_length, repeats * period))


def repetitive_stretches(column: pa.Array, min_length: int, repeats: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(row, first word, word hashes) of the stretches that can hold a run.

    A run repeats all of its sequences of a certain length a period later or
    earlier, so a word outside every repeated sequence is in no run.
    """
    hashes, rows = hashed_words(column)
    size = max(1, min_length * (repeats - 1) // repeats)
    row = np.repeat(np.arange(len(column)), np.diff(rows))
    starts = np.flatnonzero(np.arange(len(hashes)) + size <= rows[1:][row])
    factors = mix(np.arange(11, 11 + size, dtype=np.uint64)) | np.uint64(1)
    grams = mix(row[starts].astype(np.uint64) + np.uint64(1))
    for i, factor in enumerate(factors):
        grams += hashes[starts + i] * factor
    order = np.argsort(grams)
    same = grams[order[1:]] == grams[order[:-1]]
    depth = np.zeros(len(hashes) + 1, np.int64)
    again = starts[np.unique(np.concatenate([order[1:][same], order[:-1][same]]))]
    np.add.at(depth, again, 1)
    np.add.at(depth, again + size, -1)
    covered = np.concatenate(([False], np.cumsum(depth[:-1]) > 0, [False]))
    edge = np.zeros(len(hashes) + 1, bool)
    edge[rows] = True
    begins = np.flatnonzero(covered[1:] & (~covered[:-1] | edge))
    ends = np.flatnonzero(covered[:-1] & (~covered[1:] | edge))
    for begin, end in zip(begins, ends):
        if end - begin >= min_length:
            yield int(row[begin]), int(begin - rows[row[begin]]), hashes[begin:end]


def collapse_runs(docs: DataFrame, min_length: int = 24, repeats: int = 3) -> DataFrame:
    """Every row's runs and its words without repetitions: (doc_id, runs, strongest, collapsed).

    A run is a stretch of at least ``min_length`` words and ``repeats`` periods
    whose words equal those one (smallest) period before, extended as far as
    that holds. ``runs`` has their start (a word number from 0), length and
    period; ``strongest`` is the one with most periods (null without a run,
    the first among equals). ``collapsed`` joins by single spaces the words
    that no run holds beyond its first period. Null and empty texts have no
    words. Repeated rows are judged one by one. A run takes memory in
    proportion to its words, other text doesn't.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(batch.num_rows)]
            for row, first, hashes in repetitive_stretches(batch.column("text"), min_length, repeats):
                words = np.unique(hashes, return_inverse=True)[1].tolist()
                runs[row] += [(first + start, n, period) for start, n, period in find_runs(words, min_length, repeats)]
            collapsed = []
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), runs):
                words = (text or b"").split()
                if found:
                    kept = np.ones(len(words), bool)
                    for start, n, period in found:
                        kept[start + period:start + n] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                collapsed.append(b" ".join(words))
            strongest = [max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None) for found in runs]
            named = lambda run: run and dict(zip(("start", "length", "period"), run))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([[named(r) for r in found] for found in runs], pa.list_(RUN)),
                 pa.array(map(named, strongest), RUN), pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=["doc_id", "runs", "strongest", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        collapse, f"doc_id long, runs array<{RUN_TYPE}>, strongest {RUN_TYPE}, collapsed string")
