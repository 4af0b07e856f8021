"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words, ordered from long to short, so mostly from
rare to common. Words that only one of two lines has can part few of the pairs
of neighbours in that order, so two similar lines share such a pair among the
first ones of both. Only lines that share one meet. Where the shared pair
stands, how many words the lines have and a short signature of these rule out
most of them; the Jaccard similarity of the others is verified. Lines meet in
semi joins, so a line that thousands of documents vary gives no table of all
pairs of its variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from techtrends.llm.stored import stored
from techtrends.operators.shaping import evaluate_once
from techtrends.sources.tables import read_table

OTHER_SPACES = "\t\v\f\r"
PARTITIONS = "spark.sql.shuffle.partitions"
SLICES = 4  # lines with all their words are exchanged in so many steps, to need less disk at once
BITMAP_BYTES = 4096  # of each part that Spark's bitmap functions make


def text_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line) for every line of every text; between words there are only spaces."""
    text = F.when(F.col("text").rlike(f"[{OTHER_SPACES}]"), F.translate("text", OTHER_SPACES, " " * len(OTHER_SPACES))).otherwise(F.col("text"))
    return docs.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))


def line_words(line: str) -> Column:
    """A number for every distinct word of a line, long words first.

    Any order common to all lines gives right results; this one tells rare
    words from common ones without a table of counts.
    """
    def number(word: Column) -> Column:
        length = F.shiftleft(F.negative(F.octet_length(word)).cast("long"), 58)
        return length.bitwiseOR(F.shiftrightunsigned(F.xxhash64(word), 6))
    # Splitting at single spaces is much faster than by a pattern, but gives empty words
    return F.array_remove(F.array_distinct(F.sort_array(F.transform(F.split(line, " "), number))), number(F.lit("")))


def may_match(a: np.ndarray | Column, b: np.ndarray | Column, differ: np.ndarray | Column | int, percent: int) -> np.ndarray | Column:
    """Length and position filters for the shapes of two lines with a common pair whose signatures differ in ``differ`` bits.

    A shape is the number of words times 65,536 plus the pair's place. Both
    lines have the same order. So words before the pair can only equal words
    before it, and later words only later ones.
    """
    least, greatest = (F.least, F.greatest) if isinstance(a, Column) else (np.minimum, np.maximum)
    place_a, place_b = a % 65536, b % 65536
    size_a, size_b = (a - place_a) / 65536, (b - place_b) / 65536
    common = least(place_a, place_b) + least(size_a - place_a, size_b - place_b)
    # Sizes and places beyond what a shape can hold rule nothing out
    return (greatest(size_a, size_b) >= 0x7FFF) | (
        (common * (100 + percent) >= (size_a + size_b) * percent) & (differ * (100 + percent) <= (size_a + size_b) * (100 - percent)))


def _meet(a: str, b: str, percent: int) -> Column:
    """Whether rows of the aliases ``a`` and ``b`` share a pair of words and may be similar."""
    differ = F.bit_count(F.col(f"{a}.signature").bitwiseXOR(F.col(f"{b}.signature")))
    return (F.col(f"{a}.key") == F.col(f"{b}.key")) & may_match(F.col(f"{a}.shape"), F.col(f"{b}.shape"), differ, percent)


def _before(a: str, b: str) -> Column:
    doc_a, line_a, doc_b, line_b = (F.col(f"{x}.{c}") for x in (a, b) for c in ("doc_id", "line_no"))
    return (doc_a < doc_b) | ((doc_a == doc_b) & (line_a < line_b))


def _similar(a: str, b: str, percent: int) -> Column:
    both = F.size(F.array_intersect(f"{a}.words", f"{b}.words"))
    return both * 100 >= (F.size(f"{a}.words") + F.size(f"{b}.words") - both) * percent


def line_sets(docs: DataFrame, min_words: int, percent: int) -> DataFrame:
    """(doc_id, line_no, size, signature, keys, copy) of every line with ``min_words`` words or more.

    ``keys`` are the pairs of neighbours in the line's prefix. In sets so small
    that one word more or less makes them too different there are none. Each
    word flips a bit of the signature, so lines that differ in d words differ
    in d bits at most. ``copy`` marks lines with the same words as an earlier one.
    """
    words = evaluate_once(text_lines(docs).select("doc_id", "line_no", line_words("line").alias("words")))
    size = F.size("words")
    last = F.floor(2 * size * (100 - percent) / 100).cast("int")
    keys = F.when(100 * size >= (size + 1) * percent,
                  F.transform(F.slice("words", 1, last + 1), lambda word, i: F.xxhash64(word, F.get("words", i + 1))))
    signature = F.aggregate("words", F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(63).cast("int"))))
    sets = words.where(size >= max(1, min_words)).select(
        "doc_id", "line_no", F.least(size, F.lit(0x7FFF)).alias("size"), signature.alias("signature"), keys.alias("keys"), F.xxhash64("words").alias("whole"))
    return sets.selectExpr("doc_id", "line_no", "size", "signature", "keys",
                           "rank() OVER (PARTITION BY whole ORDER BY doc_id, line_no) > 1 AS copy")


def _slot(n: int) -> Column:
    """A number below ``n`` for every line."""
    return F.pmod(F.xxhash64("doc_id", "line_no"), F.lit(n))


def _wanted_words(docs: DataFrame, ends: DataFrame, volume: int) -> DataFrame:
    """(at, words): the distinct words of the lines ``ends`` (at: doc_id and line_no) and of a few others.

    Tasks recognise the lines by one bit each, so no text is exchanged. There
    are 32 MB of bits at most; if that is little for a corpus, more lines than
    needed are returned, never fewer.
    """
    parts = -(-min(max(volume // 32, 1 << 15), 1 << 28) // (8 * BITMAP_BYTES))
    slot = _slot(parts * 8 * BITMAP_BYTES)
    bits = (ends.select("at.*").select((slot + 1).alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    every = docs.sparkSession.range(1, parts + 1).withColumnRenamed("id", "part").join(bits, "part", "left")
    marks = stored(every.select("part", F.coalesce("bits", F.lit(bytes(BITMAP_BYTES))).alias("bits"))
                   .agg(F.expr("listagg(bits) WITHIN GROUP (ORDER BY part)").alias("marks")), "line-marks")
    byte = F.conv(F.hex(F.substring(marks.scalar(), (F.shiftright(slot, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    wanted = F.getbit(byte, slot.bitwiseAND(7).cast("int")) == 1
    return text_lines(docs).where(wanted).select(F.struct("doc_id", "line_no").alias("at"), line_words("line").alias("words"))


@contextmanager
def _tasks(spark: SparkSession, least: int) -> Iterator[None]:
    """Exchanges have ``least`` partitions or more meanwhile."""
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(max(int(before), least)))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def repeated_lines(docs: DataFrame, min_words: int = 1, percent: int = 80, bucket_bytes: int = 16 << 20) -> DataFrame:
    """(doc_id, line_no) of every line that repeats an earlier one, by order of doc_id, then line.

    Lines that share a pair of words with others are first compared with the
    earliest of them; those without a match there meet all. The keys of about
    ``bucket_bytes`` of text go to one task.
    """
    if percent < 70:
        raise ValueError("lines must be similar by 70 percent or more")
    docs = docs.select("doc_id", "text")
    volume = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    place = ["doc_id", "line_no"]
    with _tasks(docs.sparkSession, -(-volume // bucket_bytes)):
        sets = stored(line_sets(docs, min_words, percent), "line-sets")
        keys = (sets.where("NOT copy").select(*place, "size", "signature", F.posexplode("keys").alias("place", "key"))
                .select("key", *place, (F.col("size") * 65536 + F.least("place", F.lit(0xFFFF))).alias("shape"), "signature"))
        near = stored(keys.alias("a").join(keys.alias("b"), _meet("a", "b", percent) & (_before("a", "b") | _before("b", "a")), "left_semi"), "near-lines")

    def with_words(rows: DataFrame, words: DataFrame) -> DataFrame:
        return rows.join(words.select("at.*", "words"), place)

    first = near.groupBy("key").agg(F.min(F.struct(*place, "shape", "signature")).alias("first")).select("key", "first.*")
    pairs = stored(near.alias("b").join(first.alias("a"), _meet("a", "b", percent) & _before("a", "b"))
                   .select(F.struct("a.doc_id", "a.line_no").alias("earlier"), F.struct("b.doc_id", "b.line_no").alias("later")).distinct(), "line-pairs")
    words = stored(_wanted_words(docs, near.select(F.struct(*place).alias("at")), volume), "line-words")
    settled = stored(pairs.join(words.alias("a"), F.col("earlier") == F.col("a.at")).join(words.alias("b"), F.col("later") == F.col("b.at"))
                     .where(_similar("a", "b", percent)).select("later.*").distinct(), "repeated-lines")

    later = stored(near.join(settled, place, "left_anti").alias("b")
                   .join(near.alias("a"), _meet("a", "b", percent) & _before("a", "b"), "left_semi"), "near-lines")
    earlier = stored(near.alias("a").join(later.alias("b"), _meet("a", "b", percent) & _before("a", "b"), "left_semi"), "near-lines")
    rest = settled
    for part in range(SLICES):
        a, b = (with_words(rows.where(F.pmod("key", F.lit(SLICES)) == part), words).alias(name) for name, rows in (("a", earlier), ("b", later)))
        met = b.join(a, _meet("a", "b", percent) & _before("a", "b") & _similar("a", "b", percent), "left_semi")
        rest = rest.union(stored(met.select(*place), "repeated-lines"))
    return sets.where("copy").select(*place).union(rest).distinct()


def _without_lines(text: str, gone: str) -> Column:
    """The text without the lines whose numbers are in the array ``gone``."""
    lines = F.array(F.struct(F.split(text, "\n").alias("all"), F.col(gone).alias("gone")))  # bound once, not split again for every line
    left = lambda x: F.transform(F.array_except(F.sequence(F.lit(0), F.size(x["all"]) - 1), x["gone"]), lambda i: F.get(x["all"], i))
    return F.transform(lines, lambda x: F.array_join(left(x), "\n"))[0]


def drop_repeated_lines(docs: DataFrame, min_words: int = 1, percent: int = 80, count: str = "n_lines_removed") -> DataFrame:
    """``docs`` with all columns, the text without lines that repeat an earlier one, and how many lines went.

    Lines are compared by their distinct words, as written, from ``min_words``
    of them on; shorter lines stay, as do blank ones. Two lines match when ``percent`` or more
    (70 at least) of their words are common. "Earlier" goes by doc_id, then by line. Null
    texts stay null. ``doc_id`` should identify a row: rows without one are
    left as they are, rows that share one lose the same lines. The
    new column is called ``count`` and replaces one of that name.
    """
    known = docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    gone = stored(repeated_lines(known, min_words, percent).groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")), "repeated-lines")
    kept = [c for c in docs.columns if c != count]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"))
    joined = rows.join(gone, F.col("row.doc_id").cast("long") == F.col("doc_id"), "left")
    left = F.when(F.col("gone").isNotNull(), _without_lines("row.text", "gone")).otherwise(F.col("row.text"))
    return joined.withColumn("left", left).select(
        *(F.col("left").alias("text") if c == "text" else F.col(f"row.`{c}`") for c in kept),
        F.coalesce(F.size("gone"), F.lit(0)).alias(count))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without lines that repeat an earlier line."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
