"""Remove long substrings that occur more than once in a corpus.

A repeated string of ``size`` bytes holds the same rarest piece (its anchor)
wherever it occurs, so only places that share an anchor are compared. Places
with equal surroundings are settled by counting. Different surroundings of one
anchor are put in suffix order, deep and shallow: a multikey sort on the first
bytes, then, for the groups that are still equal, a blind trie that looks only
at the bytes where it branches. Suffixes that stay together for ``size`` bytes
are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from techtrends.llm.grid import grid_cells
from techtrends.llm.stored import stored
from techtrends.llm.texts import flat, hash_spans, map_texts, running_hash, slices
from techtrends.sources.tables import read_table

ANCHOR_SCHEMA = "row long, key long, around long, lo int, hi int, anchor int, n int"
PLACE_BITS = np.uint64(0x7FFFFFFF)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values."""
    n = len(values) - width + 1
    blocks = np.full((-(-len(values) // width) + 1) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    from_left = np.minimum.accumulate(blocks, axis=1).ravel()
    from_right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(from_right[:n], from_left[width - 1:width - 1 + n])


def find_anchors(column: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """(row, key, around, lo, hi, anchor) for every run of starts lo..hi whose strings share an anchor.

    ``key`` stands for the anchor's content and ``around`` for everything from
    lo to the end of the last string. Positions count from the row's begin.
    """
    data, at = flat(column)
    gram = size // 2
    if len(data) < size:
        return (np.empty(0, np.int64),) * 6
    sums, places = running_hash(data), np.arange(len(data) - gram + 1)
    keys = hash_spans(sums, places, places + gram)
    least = sliding_min(keys & ~PLACE_BITS | places.astype(np.uint64), size - gram + 1)
    row = np.repeat(np.arange(len(column)), np.diff(at))[:len(least)]
    starts = np.flatnonzero(places[:len(least)] + size <= at[row + 1])
    anchor = (least[starts] & PLACE_BITS).astype(np.int64)
    first = np.ones(len(starts), bool)
    first[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    lo = starts[first]
    hi = starts[np.append(np.flatnonzero(first)[1:], len(starts)) - 1] if len(starts) else lo
    anchor, row = anchor[first], row[lo]
    around = hash_spans(sums, lo, hi + size) + (anchor - lo).astype(np.uint64)
    return row, keys[anchor].view(np.int64), around.view(np.int64), lo - at[row], hi - at[row], anchor - at[row]


def known_repeats(row: np.ndarray, key: np.ndarray, around: np.ndarray, lo: np.ndarray,
                  hi: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Places whose surroundings occur several times in a batch, settled at once.

    Returns one place for each different surroundings, whether they occur
    again, and (row, lo, hi) of the starts that do, neighbouring ones joined.
    So a text that goes on in one letter, or copies of a text, are few rows.
    """
    order = np.lexsort((around, key))
    new = np.append(True, (key[order[1:]] != key[order[:-1]]) | (around[order[1:]] != around[order[:-1]]))[:len(order)]
    several = np.diff(np.append(np.flatnonzero(new), len(order))) > 1
    again = np.sort(order[np.repeat(several, np.diff(np.append(np.flatnonzero(new), len(order))))])
    row, lo, hi = row[again], lo[again], hi[again]
    first = np.append(True, (row[1:] != row[:-1]) | (lo[1:] != hi[:-1] + 1))[:len(again)]
    return order[new], several, (row[first], lo[first], hi[np.append(first[1:], True)[:len(again)]])


class BlindTrie:
    """Strings of one length. A branch looks at one byte only; where a new string ends up is then checked once, in full."""

    def __init__(self) -> None:
        self.root: list | tuple | None = None  # a branch is [position, {byte: below}], a leaf (string, number)

    def add(self, string: bytes, number: int) -> int:
        """The number of the equal string that is there already, else ``number``."""
        node = self.root
        if node is None:
            self.root = string, number
            return number
        while isinstance(node, list):
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        other, known = node
        if other == string:
            return known
        differ = int.from_bytes(other) ^ int.from_bytes(string)
        place = len(string) - (differ.bit_length() + 7) // 8
        above, node = None, self.root
        while isinstance(node, list) and node[0] < place:
            above, node = node, node[1][string[node[0]]]
        if isinstance(node, list) and node[0] == place:
            node[1][string[place]] = string, number
            return number
        branch = [place, {other[place]: node, string[place]: (string, number)}]
        if above:
            above[1][string[above[0]]] = branch
        else:
            self.root = branch
        return number


def equal_for(data: bytes, starts: np.ndarray, groups: np.ndarray, size: int, shallow: int = 32) -> np.ndarray:
    """Which suffixes share their first ``size`` bytes with another suffix of their group.

    Groups are split by 8 bytes at a time while these are few, then each goes into a trie.
    """
    words = np.ndarray((max(0, len(data) - 7),), ">u8", data, strides=(1,))
    alive, group = np.arange(len(starts)), groups
    for depth in range(0, min(shallow, size - 7), 8):
        word = words[starts[alive] + depth].astype(np.uint64)
        order = np.lexsort((word, group))
        ordered, word = group[order], word[order]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (ordered[1:] != ordered[:-1]) | (word[1:] != word[:-1])
        together = ~(new[:-1] & new[1:])
        alive, group = alive[order][together], np.cumsum(new[:-1])[together]
    out, trie, last = np.zeros(len(starts), bool), BlindTrie(), None
    for number, start, own in zip(alive.tolist(), starts[alive].tolist(), group.tolist()):
        if own != last:
            trie, last = BlindTrie(), own
        known = trie.add(data[start:start + size], number)
        if known != number:
            out[number] = out[known] = True
    return out


def _sort_cell(size: int):
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        row, key, lo, hi, anchor = (table.column(c).to_numpy().astype(np.int64) for c in ("row", "key", "lo", "hi", "anchor"))
        data, at = flat(table.column("content").chunk(0))
        count = hi - lo + 1
        of = np.repeat(np.arange(len(row)), count)
        shift = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        # Equal strings have their anchor at the same distance
        number = np.unique(key, return_inverse=True)[1]
        repeated = equal_for(data.tobytes(), at[of] + shift, number[of] * (size + 1) + (anchor - lo)[of] - shift + size, size)
        of, start = of[repeated], (lo[of] + shift)[repeated]
        first = np.ones(len(of), bool)
        first[1:] = (of[1:] != of[:-1]) | (start[1:] != start[:-1] + 1)
        last = np.append(first[1:], True)[:len(of)]
        return pa.table({"row": row[of[first]], "lo": start[first].astype(np.int32), "hi": start[last].astype(np.int32)})
    return compare


def _cut_contents(size: int):
    fields = ("key", "lo", "hi", "anchor", "cell", "i", "j")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            places = batch.column("places")
            data, at = flat(batch.column("text"))
            counts = np.diff(np.asarray(places.offsets))
            of = np.repeat(np.arange(batch.num_rows), counts)
            columns = dict(zip(fields, (places.flatten().field(f) for f in fields)))
            lo, hi = (columns[c].to_numpy() + at[of] for c in ("lo", "hi"))
            whole = data.tobytes()
            contents = pa.array([whole[a:b + size] for a, b in zip(lo, hi)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("row").take(pa.array(of)), *columns.values(), contents],
                                             names=["row", *fields, "content"])
    return cut


def _remove(size: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, at = flat(batch.column("text"))
            spans, kept = [], []
            for i, starts in enumerate(batch.column("starts").to_pylist()):
                text, merged, after = data[at[i]:at[i + 1]].tobytes(), [], []
                for start in sorted((s["lo"], s["hi"] + size) for s in starts or ()):
                    if merged and start[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], start[1])
                    else:
                        merged.append([*start])
                for a, b in zip([0] + [m[1] for m in merged], [m[0] for m in merged] + [len(text)]):
                    after.append(text[a:b])
                kept.append(b"".join(after))
                spans.append([{"begin": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(at)),
                pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"])
    return remove


def remove_repeated_substrings(docs: DataFrame, size: int = 400, cell_bytes: int = 4 << 20) -> DataFrame:
    """Documents without the bytes covered by a ``size``-byte string that also starts elsewhere.

    Returns doc_id, n_bytes, removed (array of begin and end of the maximal
    removed runs, in bytes) and kept (the other bytes, joined). Every
    occurrence goes, the first included; overlapping occurrences within one
    text count. Texts are judged as given, as UTF-8 bytes; null is empty.
    Repeated rows are copies of each other, so their long texts go entirely.
    A task compares about ``cell_bytes`` of surroundings at once.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row", F.xxhash64("doc_id", "text"))

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            row, key, around, lo, hi, anchor = find_anchors(batch.column("text"), size)
            one, several, (same_row, same_lo, same_hi) = known_repeats(row, key, around, lo, hi)
            column = lambda values, kind: pa.concat_arrays([pa.array(values[one], kind), pa.nulls(len(same_row), kind)])
            both = lambda values, more: pa.array(np.append(values[one], more).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(np.append(row[one], same_row))), column(key, pa.int64()), column(around, pa.int64()),
                 both(lo, same_lo), both(hi, same_hi), column(anchor, pa.int32()),
                 pa.concat_arrays([pa.array(several + 1, pa.int32()), pa.nulls(len(same_row), pa.int32())])],
                names=["row", "key", "around", "lo", "hi", "anchor", "n"])

    anchors = stored(map_texts(docs.select("row", "text"), announce, ANCHOR_SCHEMA), "anchors")
    settled = anchors.where("key IS NULL").select("row", "lo", "hi")
    # Stored before the join, so that Spark can split a key that very many places share
    keys = stored(anchors.where("key IS NOT NULL").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key"), "anchor-keys")
    shared = stored(anchors.join(keys, "key"), "anchors")
    classes = stored(shared.groupBy("key", "around")
                     .agg(F.sum("n").alias("n"), F.min(F.struct("row", "lo", "hi", "anchor")).alias("one")), "surroundings")
    equal = shared.join(classes.where("n > 1").select("key", "around"), ["key", "around"]).select("row", "lo", "hi")
    several = stored(classes.groupBy("key").count().where("count > 1").select("key"), "anchor-keys")
    compared = classes.join(several, "key").select("key", "one.*", (F.col("one.hi") - F.col("one.lo") + size).alias("bytes"))
    cells = grid_cells(compared, "key", F.struct("row", "lo"), cell_bytes)
    places = cells.groupBy("row").agg(F.collect_list(F.struct("key", "lo", "hi", "anchor", "cell", "i", "j")).alias("places"))
    fields = ("row long, key long, lo int, hi int, anchor int, cell struct<large: int, of: long>, i int, j int, "
              "content binary")
    partly = (map_texts(docs.dropDuplicates(["row"]).join(places, "row").select("row", "text", "places"), _cut_contents(size), fields)
              .groupBy("cell", "i", "j").applyInArrow(_sort_cell(size), "row long, lo int, hi int"))
    starts = settled.union(equal).union(partly).groupBy("row").agg(F.collect_set(F.struct("lo", "hi")).alias("starts"))
    return map_texts(docs.join(stored(starts, "repeats"), "row", "left").select("doc_id", "text", "starts"), _remove(size),
                     "doc_id long, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of the ``documents`` table without repeated 400-byte strings; characters cut in half are replaced in ``text``."""
    left = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
