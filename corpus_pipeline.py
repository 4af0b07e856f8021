"""From raw documents to packed training sequences.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame: the documents
it keeps, with the columns of ``docs``, and in the last stage the pieces of the
packed sequences. ``run`` writes each stage's result to the shared folder and
reads it back, so a lost executor never costs more than one stage.

Other columns are kept, whatever they are called. Rows without a doc_id and
repeated rows are documents like any other until the near duplicates go: there
one row of those with equal doc_id and text stays. Null and empty texts are
judged by the classifier like others; those that stay have no lines to lose
and link with nothing, and the mix leaves them out, as they have no words. An
empty table passes through all stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from techtrends.llm.line_dedup import drop_repeated_lines
from techtrends.llm.quality_classifier import score_quality
from techtrends.llm.sequence_packing import pack_documents
from techtrends.llm.shingle_join import one_per_component
from techtrends.llm.source_mixing import mixed_documents
from techtrends.llm.stored import stored
from techtrends.llm.texts import WORD_PATTERN, unused_names
from techtrends.sources.tables import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is such a column, follows a text that a stage has changed."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the ``labels`` table."""
    score, good = unused_names(docs.columns, "score", "good")
    scored = score_quality(docs, read_table(spark, sf_dir, "labels"), names=(score, good))
    return scored.where(F.col(good) == 1).drop(score, good)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that repeat an earlier one; documents that consisted of such lines go."""
    removed, = unused_names(docs.columns, "n_lines_removed")
    left = drop_repeated_lines(docs, count=removed)
    emptied = (F.col(removed) > 0) & ~F.col("text").rlike(WORD_PATTERN)
    return _with_length(left.where(F.coalesce(~emptied, F.lit(True))).drop(removed))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group linked by 5-word shingles that overlap by 80% or more."""
    return one_per_component(docs, words=5, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in their target proportions; a document taken twice has two rows."""
    return _with_length(mixed_documents(docs))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", without_near_duplicates),
    ("mixing sources to target weights", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
