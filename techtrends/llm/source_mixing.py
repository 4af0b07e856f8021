"""Mix the sources of a corpus to target weights.

Every source gets a budget of words. Whole passes over the source (epochs)
come first; what is left of the budget is drawn without replacement by
weighted sampling: each document gets the key E / w, with E exponentially
distributed and w its quality weight, and documents are taken in key order
until their sizes add up to the budget (Efraimidis and Spirakis). The running
sums are computed over narrow key ranges first, so a source that holds a third
of the corpus is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from techtrends.llm.stored import stored
from techtrends.llm.texts import WORD_PATTERN
from techtrends.sources.tables import read_table

SHARES = (3.0, 1.0, 2.0)


def quality_weight(text: Column, size: Column) -> Column:
    """A weight from 0.1 to 1 that falls with the number of ``#*$%&|<>`` characters per word."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - symbols / F.greatest(size, F.lit(1))), F.lit(1.0))


def source_budgets(sizes: DataFrame, volume: float = 1.5, most_epochs: float = 2.0) -> DataFrame:
    """(source, source_size, n_docs, target) from (source, size) rows.

    Sources in code point order, null last, weigh 3, 1, 2, 3, 1, 2, ... and
    share ``volume`` times all words. No target exceeds ``most_epochs`` times
    its source: the excess goes to the others by weight until none is above.
    That fixed point gives every source min(level * weight, most_epochs *
    size), and sorting the sources by the level at which each is full yields
    the level in one pass. The work is on one row per source.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.element_at(F.array(*map(F.lit, SHARES)), (F.row_number().over(order) - 1) % len(SHARES) + 1)
    full = F.col("source_size") * most_epochs
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * volume - F.coalesce(F.sum(full).over(before), F.lit(0.0)))
             / F.sum("weight").over(onwards))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
            .withColumn("weight", weights).withColumn("full_at", full / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .select("source", "source_size", "n_docs",
                    F.when(F.col("level") < F.col("full_at"), F.col("level") * F.col("weight"))
                    .otherwise(full).alias("target")))


def mix_sources(docs: DataFrame, seed: int = 17, volume: float = 1.5, most_epochs: float = 2.0,
                docs_per_range: int = 5000) -> DataFrame:
    """How much of each document the mix takes: (doc_id, size, source_size, target, taken).

    ``docs`` has ``doc_id``, ``text`` and ``source``; sizes count words. Every
    document of a source is taken as often as whole epochs fit its target;
    the rest of the target is drawn by weighted sampling, and the document at
    which the budget ends is taken in part, so the words taken from a source
    are its target rounded to a whole number. Draws depend only on ``seed``
    and the document, so reruns agree. A null text has size 0, null sources
    form one source, an empty table gives an empty result. Rows that repeat a
    document or have no doc_id are rows of their own, each with its own draw.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    return _row_shares(rows, seed, volume, most_epochs, docs_per_range).drop("_row")


def _key_shares(sized: DataFrame) -> DataFrame:
    """(source, levels): what share of a source's rows has which quality weight, in 64 steps.

    A weight w has keys beyond x with a chance of exp(-w x). These levels thus
    say how many of the source's keys lie below any x.
    """
    total = F.sum("n").over(Window.partitionBy("source"))
    steps = (sized.groupBy("source", F.round(F.col("weight") * 64).alias("step"))
             .agg(F.count("*").alias("n"), F.avg("weight").alias("weight")).withColumn("share", F.col("n") / total))
    return steps.groupBy("source").agg(F.collect_list(F.struct("share", "weight")).alias("levels"))


def _keys_below() -> Column:
    """The expected share of a source's keys below ``key``. It rises with the key, so equal steps of it are even ranges."""
    return 1 - F.aggregate("levels", F.lit(0.0), lambda left, level: left + level["share"] * F.exp(-level["weight"] * F.col("key")))


def _with_keys(sized: DataFrame) -> DataFrame:
    """``sized`` and the sampling key of every row.

    Equal rows are numbered, so that each has a key of its own. They are
    counted within their part of the table first: a row that is repeated
    millions of times is numbered by many tasks.
    """
    earlier = Window.partitionBy("same").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (sized.groupBy("same", "part").count().withColumn("before", F.sum("count").over(earlier))
              .where("before > 0").drop("count"))
    nth = F.row_number().over(Window.partitionBy("same", "part").orderBy("_row")) + F.coalesce("before", F.lit(0))
    uniform = (F.shiftrightunsigned(F.xxhash64("same", "nth"), 11) + 0.5) / F.lit(2.0 ** 53)
    return (sized.join(before, ["same", "part"], "left").withColumn("nth", nth)
            .withColumn("key", -F.log(uniform) / F.col("weight")).drop("part", "before", "weight"))


def _row_shares(rows: DataFrame, seed: int = 17, volume: float = 1.5, most_epochs: float = 2.0,
                docs_per_range: int = 5000) -> DataFrame:
    """``mix_sources`` for rows that have an id of their own, ``_row``, which the result has as well."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    same = F.xxhash64(F.lit(seed), "doc_id", F.col("source").isNull(), "source", "text")
    sized = rows.select("_row", "doc_id", "source", "text", size.alias("size"), same.alias("same"))
    sized = stored(sized.select("_row", F.shiftright("_row", 33).alias("part"), "doc_id", "source", "size", "same",
                                quality_weight(F.col("text"), F.col("size")).alias("weight")), "mixing")

    levels = _key_shares(sized).withColumnRenamed("source", "l_of")
    budgets = source_budgets(sized, volume, most_epochs).withColumnRenamed("source", "of")
    budgets = budgets.join(levels, F.col("of").eqNullSafe(F.col("l_of"))).drop("l_of")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    drawn = (_with_keys(sized).join(budgets, F.col("source").eqNullSafe(F.col("of")))
             .withColumn("epochs", epochs)
             .withColumn("rest", F.round(F.col("target")).cast("long") - F.col("epochs") * F.col("source_size"))
             .withColumn("range", F.floor(_keys_below() * F.ceil(F.col("n_docs") / docs_per_range))).drop("levels"))
    ranges = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (drawn.groupBy("of", "range").agg(F.sum("size").alias("range_size"))
              .select(F.col("of").alias("s_of"), F.col("range").alias("s_range"),
                      F.coalesce(F.sum("range_size").over(ranges), F.lit(0)).alias("start")))
    within = Window.partitionBy("of", "range").orderBy("key", "same", "nth").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("start") - F.coalesce(F.sum("size").over(within), F.lit(0))
    return (drawn.join(starts, F.col("of").eqNullSafe(F.col("s_of")) & (F.col("range") == F.col("s_range")))
            .select("_row", "doc_id", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left)))
                    .cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus with the columns of ``docs``: one row per time a document is taken.

    The document at which a source's budget ends is cut after the words taken
    of it; documents of size 0 go. Rows are told apart by an id that is stored
    with them, so doc_id may be null or repeated. Other columns are kept,
    whatever they are called.
    """
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")),
                      "mixing")
    shares = _row_shares(numbered.select("_row", "doc.doc_id", "doc.source", "doc.text"), **options)
    taken = shares.where("taken > 0").select("_row", "size", "taken")
    whole, cut = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    part = F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*" + WORD_PATTERN), F.lit(0))
    copies = F.concat(F.array_repeat(F.col("doc.text"), whole.cast("int")),
                      F.when(cut > 0, F.array(F.array_join(F.slice(part, 1, cut.cast("int")), "")))
                      .otherwise(F.array().cast("array<string>")))
    rows = numbered.join(taken, "_row").withColumn("copy", F.explode(copies))
    return rows.select(*[F.col("copy").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each row of the ``documents`` table a mix by source weights takes."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
