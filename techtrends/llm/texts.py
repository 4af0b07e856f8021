"""Text batches as byte arrays: words, their hashes and per-document slices.

Spark hands text to Python in Arrow batches. The functions here view such a
batch as one array of UTF-8 bytes, so that words are found and hashed for all
of its documents at once. A word is a run of characters other than space, tab,
line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F, types as T

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
IN_WORD = np.ones(256, bool)
IN_WORD[[0x20, *range(0x09, 0x0E)]] = False
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | T.StructType) -> DataFrame:
    """``rows.mapInArrow`` in batches of about 1 MB.

    Spark's own limit of 10,000 rows makes batches of texts so large that their
    copies in the JVM and in Python fill an executor. Spark reads the limit in
    bytes when the rows are computed, so it stays set for the session; one that
    the session already has is kept.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES, "1") == "1":  # what an unset limit gives here
        conf.set(BATCH_BYTES, str(1 << 20))
    return rows.mapInArrow(function, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = (1 << 20) - 1) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each piece stays near ``max_bytes`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each row begins (and the last one ends); null is empty."""
    column = pc.fill_null(column, "" if pa.types.is_string(column.type) else b"")
    at = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    return data, at - at[0]


def word_spans(data: np.ndarray, at: np.ndarray,
               member: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every run of member bytes (words), and where each row's runs begin and end."""
    inside = np.concatenate(([False], member[data], [False]))
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    begins = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return begins, ends, np.searchsorted(begins, at)


class Powers:
    """Powers of an odd number and of its inverse modulo 2^64, made as far as they are needed."""

    def __init__(self, base: int = 0x9E3779B97F4A7C15):
        self.bases = base, pow(base, -1, 1 << 64)
        self.tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            for i, base in enumerate(self.bases):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                self.tables[i] = np.multiply.accumulate(factors)
        return self.tables


POWERS = Powers()


def running_hash(data: np.ndarray) -> np.ndarray:
    """Sums of the byte codes times rising powers, from which ``hash_spans`` reads any span's hash."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * POWERS.upto(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def hash_spans(sums: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the content of each span; ``sums`` is the ``running_hash`` of the bytes."""
    return mix((sums[ends] - sums[begins]) * POWERS.upto(len(sums))[1][begins] + (ends - begins).astype(np.uint64))


def hashed_words(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of a text column and the index of each row's first word."""
    data, at = flat(column)
    begins, ends, rows = word_spans(data, at)
    return hash_spans(running_hash(LOWER_ASCII[data] if lower else data), begins, ends), rows


def fold(doc_id: str = "doc_id", folds: int = 4) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def unused_names(taken: list[str], *names: str) -> list[str]:
    """The given column names, each with as many underscores as keep it apart from the ``taken`` ones, whatever their case."""
    lower, free = {t.lower() for t in taken}, []
    for name in names:
        while name.lower() in lower:
            name += "_"
        free.append(name)
    return free
