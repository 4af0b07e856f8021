"""Pack tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut; full pieces are sequences at once.
The other pieces are packed best-fit in every partition, nearly full sequences
leave, and the underfull ones become items of the next round in fewer, larger
partitions. A sequence holds at most as many pieces as tokens, so an item
carries its pieces along and no later join puts them back together.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from techtrends.llm.stored import stored
from techtrends.llm.texts import slices
from techtrends.sources.tables import read_table

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
BIN_SCHEMA = "fill int, pieces array<long>, lengths array<int>, closed boolean"
INNER_SPACE = re.compile(r"\s \s")


# How byte-level vocabularies cut text before they merge bytes: letters, digits and other characters with the space before them.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Characters whose class is the same in all versions of Unicode
SETTLED = re.compile("[\t\n\r\x20-\x7e\xa1-\u024f]*")
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The characters that stand for bytes in the vocabulary: printed ones for themselves, the others from U+0100 on
BYTE_NAMES = {b: 0x100 + i for i, b in enumerate(sorted(set(range(256)) - set(PRINTED)))}
SPACE_NAME = chr(BYTE_NAMES[0x20])


class WordIds(dict):
    """The token ids of words as bytes (unsigned 32-bit, little-endian), encoded when first asked for.

    A new word is put together from its pieces, of which there are far fewer.
    """

    def __init__(self, tokenizer, most_words: int):
        super().__init__()
        self.tokenizer, self.tokenize, self.most_words = tokenizer, tokenizer.model.tokenize, most_words

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most_words:
            self.clear()
        if word.isascii() and word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            ids = self.piece_ids(word.replace(" ", SPACE_NAME))
        elif SETTLED.fullmatch(word):
            pieces = PIECE.findall(word)
            ids = (b"".join(map(self.__getitem__, pieces)) if len(pieces) > 1
                   else self.piece_ids(word.encode().decode("latin-1").translate(BYTE_NAMES)))
        else:
            ids = self.whole_ids(word)
        self[word] = ids
        return ids

    def piece_ids(self, named: str) -> bytes:
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenize(named)])

    def whole_ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()


class CachingEncoder:
    """Token ids of whole texts, remembering the ids of recent words.

    The vocabulary splits a text before every space that precedes a word and
    never merges across that point, so words with their leading space can be
    encoded one by one. A text with longer runs of white space around a space,
    or with a special token's string, is encoded whole.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        self.known = WordIds(tokenizer, most_words)
        self.special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def __call__(self, text: str) -> bytes:
        if "\0" in text or INNER_SPACE.search(text) or any(s in text for s in self.special):
            return self.known.whole_ids(text)
        return b"".join(map(self.known.__getitem__, text.replace(" ", "\0 ").split("\0")))


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> CachingEncoder:
    """One encoder per Python worker, so that a task starts with the words of those before it."""
    return CachingEncoder(path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Cut the ids of every document (its tokens, then ``end_id``) into pieces of at most ``length``.

    Only longer documents are cut; their first piece takes the remainder, the
    others are full. ``ids_crc32`` is the CRC-32 of a piece's ids as unsigned
    little-endian 32-bit numbers. A null text is an empty one.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(tokenizer_path)
        for batch in slices(batches, "text", 1 << 20):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                stops = range(total % length or length, total + 1, length) if total > length else (total,)
                start = 0
                for piece, stop in enumerate(stops):
                    rows.append((doc, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start = stop
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(fills: list[int], length: int) -> list[list[int]]:
    """Best-fit decreasing: the items of each bin, by index into ``fills``."""
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set while a bin with room r is open
    bins: list[list[int]] = []
    for item in sorted(range(len(fills)), key=lambda i: (-fills[i], i)):
        size = fills[item]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(item)
        else:
            room, at = length, len(bins)
            bins.append([item])
        room -= size
        by_room[room].append(at)
        rooms |= 1 << room
    return bins


def _pack_partition(length: int, slack: int, block: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared_encoder.cache_clear()  # the texts are tokenised by now, so the worker can free its words
        waiting: list[tuple[int, list[int], list[int]]] = []

        def packed() -> pa.RecordBatch:
            out = []
            for items in best_fit([w[0] for w in waiting], length):
                fill = sum(waiting[i][0] for i in items)
                out.append((fill, [p for i in items for p in waiting[i][1]],
                            [n for i in items for n in waiting[i][2]], fill >= length - slack))
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
                pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.bool_()))],
                names=["fill", "pieces", "lengths", "closed"])

        for batch in batches:
            waiting += zip(*(batch.column(c).to_pylist() for c in ("fill", "pieces", "lengths")))
            if len(waiting) >= block:
                yield packed()
        if waiting:
            yield packed()
    return pack


def pack_pieces(pieces: DataFrame, length: int = 1024, slack: int = 8, block: int = 100_000,
                fan_in: int = 8) -> DataFrame:
    """Give every piece its place: the columns of ``pieces`` plus sequence_id and offset.

    ``pieces`` must have a unique ``piece_id`` and a ``length``. Sequences
    that lack at most ``slack`` tokens leave after each round; a round ends
    the work when all underfull ones were packed together, or when it merged
    less than one in a hundred. No task packs more than about ``block`` items
    at once.
    """
    items = pieces.where(F.col("length") < length).select(
        F.col("length").cast("int").alias("fill"), F.array("piece_id").alias("pieces"),
        F.array(F.col("length").cast("int")).alias("lengths"))
    n_open = items.count()
    parts, done = max(1, -(-n_open // (block // 10))), []
    while n_open:
        bins = stored(items.repartition(parts, F.xxhash64("pieces"))
                      .mapInArrow(_pack_partition(length, slack, block), BIN_SCHEMA), "packing")
        left = bins.where(~F.col("closed")).count()
        if parts == 1 and n_open <= block or left > 0.99 * n_open:
            done.append(bins)
            break
        done.append(bins.where("closed"))
        items, n_open = bins.where(~F.col("closed")).select("fill", "pieces", "lengths"), left
        parts = max(-(-parts // fan_in), -(-n_open // block))
    full = pieces.where(F.col("length") >= length).select(
        "piece_id", F.col("piece_id").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    for bins in done:
        starts = F.transform("lengths", lambda n, i: F.aggregate(F.slice("lengths", F.lit(1), i), F.lit(0), lambda a, b: a + b))
        full = full.union(bins.select(F.col("pieces")[0].alias("sequence_id"), F.explode(F.arrays_zip(
            F.col("pieces").alias("piece"), starts.alias("offset"))).alias("at"))
            .select("at.piece", "sequence_id", F.col("at.offset").cast("long")))
    return pieces.join(full, "piece_id").drop("piece_id")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024) -> DataFrame:
    """Tokenise and pack documents: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    ``docs`` has ``doc_id`` and ``text``. Every document has at least one
    piece, as an end token closes it; repeated rows are packed one by one.
    """
    # The ids depend on how rows fall into partitions, so they are written down before they are used
    pieces = tokenized_pieces(docs, tokenizer_path, length).withColumn("piece_id", F.monotonically_increasing_id())
    return pack_pieces(stored(pieces, "pieces"), length)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table in sequences of 1,024 byte-level BPE tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
