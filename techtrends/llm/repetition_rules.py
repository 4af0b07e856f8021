"""Quality rules for documents that repeat themselves.

A suffix array over a document's words brings equal passages together. The
intervals of its longest-common-prefix array are the maximal repeated word
sequences; a document is rejected when the union of their spans covers too
much of it or when the longest one is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from techtrends.llm.texts import IN_WORD, flat, hash_spans, mix, running_hash, slices, word_spans
from techtrends.sources.tables import read_table

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
IN_LINE = np.arange(256) != ord("\n")
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, longest_repeat long")


def _ranks(keys: np.ndarray) -> np.ndarray:
    """For every key its place in sorted order; equal keys share the place of their first."""
    if not len(keys):
        return np.empty(0, np.int64)
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    out = np.empty(len(order), np.int64)
    out[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return out


def _within(row: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that differ between rows."""
    return mix(hashes ^ mix(row.astype(np.uint64) + np.uint64(1)))


def longest_repeats(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For every word, the length of the longest sequence from it on that its row also has elsewhere.

    ``rows`` holds where each row's words begin and end. Suffixes are sorted by
    prefix doubling, which sorts only those still tied; rows never tie. The
    ranks of each doubling then give the common prefix of neighbours.
    """
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    end = rows[row + 1]
    levels, step, tied = [_ranks(_within(row, words))], 1, np.arange(n)
    while True:
        rank = levels[-1]
        tied = tied[np.bincount(rank[tied], minlength=n)[rank[tied]] > 1]
        if not len(tied):
            break
        old = rank[tied]
        following = np.where(tied + step < end[tied], rank[np.minimum(tied + step, n - 1)] + 1, 0)
        places = _ranks(old * (n + 1) + following)
        # Places within a tied group start at the group's own place
        least = np.searchsorted(np.sort(old), old)
        rank = rank.copy()
        rank[tied] = old + places - least
        levels.append(rank)
        step *= 2
    order = np.argsort(levels[-1])
    # Neighbours that share 1, 2, 4, ... words; from the most down, what they share is added up
    sharing, pairs = [], np.arange(n - 1)
    for rank in levels:
        pairs = pairs[rank[order[pairs]] == rank[order[pairs + 1]]]
        sharing.append(pairs)
    common = np.zeros(n - 1, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        pairs = sharing[level]
        a, b = order[pairs] + common[pairs], order[pairs + 1] + common[pairs]
        inside = (a < end[order[pairs]]) & (b < end[order[pairs + 1]])
        pairs, a, b = pairs[inside], a[inside], b[inside]
        common[pairs[levels[level][a] == levels[level][b]]] += 1 << level
    out = np.zeros(n, np.int64)
    out[order[1:]] = common
    out[order[:-1]] = np.maximum(out[order[:-1]], common)
    return out


def _per_row(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[at])


def measure(column: pa.Array, min_repeat: int) -> dict[str, np.ndarray]:
    """Word, symbol, line and repetition counts of every text."""
    data, at = flat(column)
    begins, ends, rows = word_spans(data, at)
    sums = running_hash(data)
    repeats = longest_repeats(hash_spans(sums, begins, ends), rows)
    long_enough = np.where(repeats >= min_repeat, repeats, 0)
    depth = np.zeros(len(repeats) + 1, np.int64)
    np.add.at(depth, np.arange(len(repeats)), long_enough > 0)
    np.add.at(depth, np.arange(len(repeats)) + long_enough, -1 * (long_enough > 0))
    line_begins, line_ends, _ = word_spans(data, at, IN_LINE)
    worded = np.searchsorted(begins, line_ends) > np.searchsorted(begins, line_begins)
    line_begins, line_ends = line_begins[worded], line_ends[worded]
    line_row = np.searchsorted(at, line_begins, "right") - 1
    firsts = np.unique(_within(line_row, hash_spans(sums, line_begins, line_ends)), return_index=True)[1]
    lines = np.bincount(line_row, minlength=len(column)) - np.bincount(line_row[firsts], minlength=len(column))
    longest = np.zeros(len(column), np.int64)
    np.maximum.at(longest, np.repeat(np.arange(len(column)), np.diff(rows)), repeats)
    return {"n_words": np.diff(rows), "word_chars": _per_row(IN_WORD[data] & (data & 0xC0 != 0x80), at),
            "n_symbols": _per_row(SYMBOLS[data], at), "n_dup_lines": lines,
            "n_repeat_words": _per_row(np.cumsum(depth)[:-1] > 0, rows), "longest_repeat": longest}


def judge_repetition(docs: DataFrame, min_repeat: int = 8, most_covered: float = 0.25, longest: int = 100) -> DataFrame:
    """One row per row of ``docs`` with its counts and whether it is kept.

    ``n_repeat_words`` counts words in sequences of ``min_repeat`` words that
    the text has twice or more. The base rules reject texts under 20 words or
    with over 30% of such words; the stricter limits ``most_covered`` (a share
    of all words) and ``longest`` (words of the longest repeat) decide about
    the rest. Null and empty texts have no words and are rejected.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            m = measure(batch.column("text"), min_repeat)
            failed = (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])
            kept = ~failed & (m["n_repeat_words"] <= most_covered * m["n_words"]) & (m["longest_repeat"] <= longest)
            columns = {"doc_id": batch.column("doc_id")} | m | {"base_failed": failed, "kept": kept}
            yield pa.RecordBatch.from_pydict({c.split()[0]: columns[c.split()[0]] for c in SCHEMA.split(", ")})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, SCHEMA)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts and verdicts of the ``documents`` table."""
    return judge_repetition(read_table(spark, data_dir, "documents"))
