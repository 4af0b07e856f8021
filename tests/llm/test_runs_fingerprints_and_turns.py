"""Periodic runs, fingerprint groups and conversation repair against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from techtrends.llm import conversation_repair, periodic_runs, simhash_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, runs string, fingerprint double, first string"
TURNS = "conv_id long, turn long, role string, text string, place string, audit double"


def plain_runs(words: list, min_length: int, repeats: int) -> list[tuple[int, int, int]]:
    """Runs by trying every period at every place."""
    n, found = len(words), []
    for period in range(1, n // repeats + 1):
        at = period
        while at < n:
            end = at
            while end < n and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            smaller = any(all(words[k] == words[k - d] for k in range(start + d, end)) for d in range(1, period) if period % d == 0)
            if end > at and length >= max(min_length, repeats * period) and not smaller:
                found.append((start, length, period))
            at = end + 1
    return sorted(found)


@pytest.mark.parametrize("min_length, repeats", [(24, 3), (6, 2), (1, 2)])
def test_runs_of_random_words(min_length, repeats):
    rng = random.Random(min_length)
    for _ in range(300):
        words: list[int] = []
        for _ in range(rng.randint(0, 8)):
            words += [rng.randint(0, 2) for _ in range(rng.randint(1, 9))] * rng.randint(1, 6)
        assert periodic_runs.find_runs(words, min_length, repeats) == plain_runs(words, min_length, repeats)


def test_documents_lose_their_repetitions(spark):
    long = " ".join(f"w{i}" for i in range(30))
    texts = [None, "", " \n", "a " * 24, "a " * 23, "x y\tz\n" * 9 + "x q", f"{long} {long}\n{long} end", "a b " * 12 + "c " * 24, "é è " * 500]
    docs = spark.createDataFrame([(i, t, "r", 1.0, None) for i, t in enumerate(texts + texts[3:4])] + [(None, "b " * 30, None, None, None)], DOCS)
    got = periodic_runs.collapse_runs(docs.repartition(2)).collect()
    assert len(got) == len(texts) + 2
    for r in got:
        words = WORD.findall((texts + texts[3:4])[r.doc_id] or "") if r.doc_id is not None else ["b"] * 30
        runs = plain_runs(words, 24, 3)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs and r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = max((length / period for _, length, period in runs), default=None)
        assert (r.strongest and r.strongest.length / r.strongest.period) == best
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def plain_fingerprint(text: str | None, words: int) -> int:
    parts = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))] if parts else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int], radius: int) -> list[int]:
    label, values = np.arange(len(prints)), np.array(prints, np.uint64)
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= radius) for v in values]
    while True:
        lower = np.array([label[x].min() for x in near])
        if (lower == label).all():
            return label.tolist()
        label = lower


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_bit_planes_find_all_near_fingerprints(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(0, 2 ** 63, 60, dtype=np.uint64)
    prints = centres[rng.integers(0, 60, 500)]
    for _ in range(3):
        prints ^= np.uint64(1) << rng.integers(0, 64, 500).astype(np.uint64)
    assert simhash_dedup.linked_within(prints, np.zeros(500, np.int64), radius, most=700).tolist() == groups(prints.tolist(), radius)


@pytest.mark.parametrize("n", [0, 10, 10 ** 9, 10 ** 12])
def test_near_fingerprints_agree_on_a_block(n):
    masks, rng = simhash_dedup.agreeing_blocks(n, 3), random.Random(n)
    for _ in range(200):
        flipped = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not flipped & mask for mask in masks)


@pytest.mark.parametrize("cell_prints", [1 << 16, 8])
def test_documents_with_near_fingerprints_are_linked(spark, cell_prints):
    rng = random.Random(6)
    texts = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(200)) for _ in range(12)]
    texts += [f"{t} more" for t in texts] + [t.upper() for t in texts[:3]] + [None, "", " \t", "One", "one two", "one TWO", "one two three"]
    docs = spark.createDataFrame([(i, t, "r", 1.0, None) for i, t in enumerate(texts)] + [(None, "x y", None, None, None)] * 2, DOCS)
    prints = [plain_fingerprint(t, 3) for t in texts]
    got = simhash_dedup.link_fingerprints(docs.repartition(3), words=3, cell_prints=cell_prints).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in got if r.doc_id is not None} == dict(
        enumerate(zip(prints, groups(prints, 3))))
    assert [r.component_id for r in got if r.doc_id is None] == [None, None]
    assert simhash_dedup.link_fingerprints(docs.limit(0)).count() == 0


def plain_repair(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, tuple]:
    """The cheapest edits by trying all of them."""
    after = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    given = {"u": "user", "a": "assistant"}

    @lru_cache(None)
    def best(i: int, state: str, inserted: int) -> tuple:
        ways = [(0, "", ())] if i == len(rows) and state in ("", "a") else []

        def add(cost: int, edit: str, turn: tuple, rest: tuple) -> None:
            ways.append((cost + rest[0], edit + rest[1], turn + rest[2]))
        if i < len(rows):
            role, text, fault = rows[i]
            add(4, "D", (), best(i + 1, state, 0))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                if (state, role[:1]) in after:
                    add(more, "K", ((role, text),), best(i + 1, after[state, role[:1]], 0))
                for initial, name in given.items():
                    if (state, initial) in after:
                        add(more + 3, "R", ((name, text),), best(i + 1, after[state, initial], 0))
        for initial, name in given.items():
            if inserted < 3 and (state, initial) in after:
                add(3, "I", ((name, ""),), best(i, after[state, initial], inserted + 1))
        return min(ways, default=(10 ** 9, "", ()), key=lambda w: w[:2])
    return best(0, "", 0)


def test_conversations_get_the_cheapest_repair(spark):
    rng, table = random.Random(9), []
    for conversation in range(150):
        for turn in range(rng.randint(1, 8)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", f"Fact {turn}.", f"Broken {turn}", "", " \n", "Why?\n ", None])
            table += [(conversation, rng.choice([turn, turn, turn + 2, None]), role, text, "p", 2.0)] * rng.choice([1, 1, 1, 2])
    turns = spark.createDataFrame([*table, (None, 1, "user", "Hi.", None, None)], TURNS)
    audits, mended = conversation_repair.repair_conversations(turns.repartition(3))
    repaired = defaultdict(list)
    for r in mended.orderBy("conv_id", "place").collect():
        repaired[r.conv_id].append((r.role, r.text))
        assert r.place == len(repaired[r.conv_id])
    got = {r.conv_id: r for r in audits.collect()}
    assert set(got) == set(range(150))
    for conversation, r in got.items():
        rows = sorted(((t is not None, t or 0, role or " ", text if text is not None else " ")
                       for c, t, role, text, *_ in table if c == conversation))
        seen, judged = set(), []
        for *_, role, text in rows:
            end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
            judged.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"))
            seen.add((role, text))
        numbers = {t for known, t, *_ in rows if known}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [r.blank, r.duplicate, r.truncated] == [sum(j[2] == f for j in judged) for f in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit, left = plain_repair(judged)
        assert (r.cost, r.audit, tuple(repaired[conversation])) == (cost, audit, left)
    nothing, none = conversation_repair.repair_conversations(turns.limit(0))
    assert nothing.count() == none.count() == 0


def test_the_signature_graph_stays_small():
    graph, rng = conversation_repair.SignatureGraph(), random.Random(3)
    for _ in range(3000):
        graph.repair("".join(rng.choices("suaoSUAOx", k=rng.randint(0, 30))))
    assert len(graph.nodes) < 500 and graph.repair("ua" * 50_000)[:2] == (0, "K" * 100_000)


def test_digests_of_lines_in_order(spark):
    rows = spark.createDataFrame([(i % 3, i, f"é{i}") for i in range(3000)], "k long, at long, line string")
    got = dict(conversation_repair.text_digests(rows.repartition(5), "k", "at", "line").collect())
    assert got == {k: hashlib.sha256("\n".join(f"é{i}" for i in range(k, 3000, 3)).encode()).hexdigest() for k in range(3)}
    assert conversation_repair.text_digests(rows.where(F.lit(False)), "k", "at", "line").count() == 0
