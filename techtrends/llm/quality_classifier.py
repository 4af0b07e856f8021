"""Supervised subword embeddings that score the quality of a text.

Words, pairs of neighbouring words and byte 4-grams are hashed into buckets,
each with a learned vector. A document is the average of its features'
vectors, and a softmax layer turns it into class probabilities. Stochastic
gradient descent fits both on a bounded sample. As averaging and the softmax's
input are linear, scoring needs one number per bucket: its vector's
contribution to the difference of the two class scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from techtrends.llm.texts import flat, fold, hash_spans, map_texts, mix, running_hash, slices, word_spans
from techtrends.sources.tables import read_table

BUCKET_BITS = 18


def hashed_features(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words, word pairs and byte 4-grams: buckets, and where each row's begin and end.

    A word that repeats its predecessor makes the same pair whatever the word,
    so that runs of one word are a feature the model can learn.
    """
    data, at = flat(column)
    begins, ends, rows = word_spans(data, at)
    words = hash_spans(running_hash(data), begins, ends)
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), words[1:] * np.uint64(3) + words[:-1])
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    grams = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    bucket = lambda h: (mix(h) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    gram_buckets = (grams * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)

    def runs(buckets: np.ndarray, edges: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A row has ``n`` features fewer than words or bytes, but not less than none."""
        begin, end = edges[:-1], np.maximum(edges[:-1], edges[1:] - n)
        return buckets, np.minimum(begin, len(buckets)), np.minimum(end, len(buckets))

    return [runs(bucket(words), rows, 0), runs(bucket(pairs), rows, 1), runs(gram_buckets, at, 3)]


def fit(texts: list[str], labels: np.ndarray, dim: int = 16, epochs: int = 6, rate: float = 2.0,
        seed: int = 5) -> np.ndarray:
    """Train on labelled texts; returns each bucket's contribution to the score of class 1 over class 0.

    The last entry is the bias. With no texts, every score is one half.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (1 << BUCKET_BITS, dim)).astype(np.float32)
    layer, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    docs = []
    for text in texts:
        kinds = hashed_features(pa.array([text]))
        buckets, counts = np.unique(np.concatenate([b[i[0]:j[0]] for b, i, j in kinds]), return_counts=True)
        docs.append((buckets, (counts / max(1, counts.sum())).astype(np.float32)))
    steps, done = epochs * len(docs), 0
    for _ in range(epochs):
        for i in rng.permutation(len(docs)):
            buckets, share = docs[i]
            mean = share @ vectors[buckets]
            odds = layer @ mean + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[labels[i]] -= 1
            step = rate * (1 - done / steps)
            # A feature's own share of a document is small, so vectors move by the share's root
            vectors[buckets] -= step * np.sqrt(share)[:, None] * (error @ layer)
            layer -= step * np.outer(error, mean)
            bias -= 0.05 * step * error
            done += 1
    return np.append(vectors @ (layer[1] - layer[0]), bias[1] - bias[0]).astype(np.float64)


def score_texts(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of class 1 of every text."""
    total, count = np.zeros(len(column)), np.zeros(len(column))
    for buckets, begin, end in hashed_features(column):
        sums = np.concatenate([[0.0], np.cumsum(weights[buckets])])
        total += sums[end] - sums[begin]
        count += end - begin
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + weights[-1], -500, 500)))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, size: int, most_chars: int) -> tuple[list[str], np.ndarray]:
    """At most ``size`` labelled texts outside fold 2, drawn by a hash of their ids.

    Of a text longer than ``most_chars`` a passage of that length is taken,
    and of rows with the same doc_id one, so the sample is bounded.
    """
    drawn = (labels.where(F.col(label).isin(0, 1) & (fold() != 2)).select("doc_id", F.col(label).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "label").limit(size))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - most_chars + 1)) + 1
    rows = (docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "label", F.substring("text", start.cast("int"), F.lit(most_chars)).alias("text"))
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")).orderBy("doc_id", "label").collect())
    return [r.text for r in rows], np.array([r.label for r in rows], np.int64)


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_size: int = 4000, sample_chars: int = 20_000,
                  threshold: float = 0.7, names: tuple[str, str] = ("score", "predicted")) -> DataFrame:
    """Every row of ``docs`` with its probability of label 1 and whether that reaches ``threshold``.

    The model learns from at most ``sample_size`` rows of ``labels`` (doc_id
    and a 0/1 column) whose document is not held out (fold 2), and from at most
    ``sample_chars`` characters of each; everything else
    covers all documents and their whole texts. Only the text decides a score;
    a null text counts as empty, and an empty one gets the model's bias. With
    no labels, scores are 0.5. The two new columns are called ``names`` and
    replace any of ``docs`` that are called so.
    """
    weights = docs.sparkSession.sparkContext.broadcast(fit(*training_sample(docs, labels, label, sample_size, sample_chars)))
    kept = [c for c in docs.columns if c not in names]
    scored = docs.select([F.col(f"`{c}`") for c in kept])
    schema = scored.withColumn(names[0], F.lit(0.0)).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = pa.array(score_texts(batch.column("text"), weights.value))
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, names[0]])

    return map_texts(scored, score, schema).withColumn(names[1], (F.col(names[0]) >= threshold).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, read_table(spark, data_dir, "labels"))
    return scored.select("doc_id", F.coalesce(fold() == 2, F.lit(False)).alias("held_out"), "score", "predicted")
