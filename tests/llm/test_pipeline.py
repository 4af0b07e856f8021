"""The corpus pipeline, stage by stage. All documents and labels are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

FOREIGN = ["size", "taken", "_id", "_row", "_linked", "_gone", "_score", "_good", "score", "good", "n_lines_removed", "row", "doc", "copy", "words"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in FOREIGN)


def text_of(rng: random.Random, good: bool, n: int = 60) -> str:
    words = ["river", "stone", "garden", "letter", "window", "morning", "paper", "bridge"] if good else ["$$$", "click", "BUY", "###", "win|now"]
    return "\n".join(" ".join(rng.choice(words) + str(rng.randint(0, 99)) * good for _ in range(12)) for _ in range(n // 12))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good and bad documents, exact and near copies, a line that many share, and odd rows; and the folder of their labels."""
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    texts = [text_of(rng, i % 3 > 0) for i in range(150)]
    texts[1] = "All of this text is free to share with others\n" + texts[1]
    texts[2] = "All of this text is free to share with others\n" + texts[2]
    labels = [(i, int(i % 3 > 0), 0) for i in range(150)]
    copies = [texts[4], texts[4] + " more", None, "", texts[7]]
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), *FOREIGN) for i, t in enumerate(texts + copies)] + [(None, texts[8], None, None, None, *FOREIGN)] * 2
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    return docs, folder


def kept_whole(before, after) -> None:
    assert after.columns == before.columns
    rows = after.collect()
    assert rows and all([r[c] for c in FOREIGN] == FOREIGN for r in rows)


def test_stages_take_effect_and_keep_other_columns(spark, corpus):
    docs, folder = corpus
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality classifier"](spark, docs, folder).cache()
    kept_whole(docs, good)
    ids = {r.doc_id for r in good.collect()}
    assert len(ids & {i for i in range(150) if i % 3}) >= 98 and len(ids & {i for i in range(0, 150, 3)}) <= 2

    lines = stages["line dedup"](spark, docs, folder).cache()
    kept_whole(docs, lines)
    texts = {r.doc_id: r.text for r in lines.where("doc_id IS NOT NULL").collect()}
    assert "free to share" in texts[1] and "free to share" not in texts[2] and 150 not in texts and texts[152] is None
    assert all(r.n_chars == len(r.text) for r in lines.where("text IS NOT NULL").collect())

    single = stages["n-gram Jaccard join"](spark, docs, folder).cache()
    kept_whole(docs, single)
    found = Counter(r.doc_id for r in single.collect())
    assert found == Counter([*(i for i in range(150)), 152, 153, None])

    mixed = stages["mixing sources to target weights"](spark, docs, folder).cache()
    kept_whole(docs, mixed)
    count = lambda df: df.select(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert abs(count(mixed) - 1.5 * count(docs)) <= 2


def test_the_whole_pipeline_packs_what_is_left(spark, corpus):
    docs, folder = corpus
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    assert ids and len(ids & set(range(0, 150, 3))) <= 2
    room = Counter()
    for r in packed:
        room[r.sequence_id] += r.length
    assert max(room.values()) <= 1024 and len(room) <= 1.2 * sum(room.values()) / 1024 + 1
    docs.limit(0).write.parquet(f"{folder}/empty/documents.parquet")
    spark.read.parquet(f"{folder}/labels.parquet").limit(0).write.parquet(f"{folder}/empty/labels.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/empty").count() == 0


def test_low_quality_weights_make_even_ranges(spark):
    from techtrends.llm import source_mixing
    rng = random.Random(1)
    rows = [(i, "# " * 20 if i % 10 else "a b c d e f g h i j k l m", "x") for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = docs.select(F.monotonically_increasing_id().alias("_row"), F.lit(0).alias("part"), "source", F.xxhash64("doc_id").alias("same"),
                        source_mixing.quality_weight(F.col("text"), F.lit(20)).alias("weight"))
    keyed = source_mixing._with_keys(sized).join(source_mixing._key_shares(sized), "source")
    counts = [r["count"] for r in keyed.groupBy(F.floor(source_mixing._keys_below() * 40)).count().collect()]
    assert len(counts) == 40 and max(counts) < 2 * 500
