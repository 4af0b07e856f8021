"""Repair the turn structure of conversations with the fewest, cheapest edits.

A well-formed conversation is an optional system turn, then user and assistant
in turn, ending with the assistant. Every turn becomes one symbol (its role and
whether it is damaged), so a conversation is a short word, its signature. The
signatures are read from the end into a word graph in which they share their
endings. Endings that cost the same and are edited alike from every state of
the grammar are one node, so the graph stays small however many or long the
conversations are, and the cheapest way on is worked out once per node and
grammar state for all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

from techtrends.llm.stored import stored

SPACES = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a role's initial, by the state before; a conversation may end in START or ASSISTANT
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ALTERNATE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}


class Way(NamedTuple):
    """The best edits from one grammar state up to and including the next turn."""

    edits: str
    cost: int
    state: int


class Node(NamedTuple):
    """What is best for all signature endings that belong together, by grammar state.

    ``ahead`` is the cost of the whole ending over that of the cheapest state;
    ``order`` says which state's edits come first in the alphabet.
    """

    ways: tuple[Way, ...]
    ahead: tuple[int, ...]
    order: tuple[int, ...]


class SignatureGraph:
    """Nodes for signature endings, made from the end and shared by all conversations.

    Symbols are a role's initial (``s``, ``u``, ``a``, or ``o`` for others), in upper
    case when the turn breaks off, or ``x`` for a turn that has to go.
    """

    def __init__(self) -> None:
        self.nodes: list[Node] = []
        self.numbers: dict[Node, int] = {}
        self.before: dict[tuple[str, int], int] = {}
        closing = tuple(Way("I" * n, INSERT * n, ASSISTANT) for n in (0, 2, 1, 0))
        self.end = self._number(closing, [w.cost for w in closing], [w.edits for w in closing])

    def _number(self, ways: tuple[Way, ...], costs: list[int], audits: list) -> int:
        ranks = sorted(set(audits))
        node = Node(ways, tuple(c - min(costs) for c in costs), tuple(map(ranks.index, audits)))
        number = self.numbers.setdefault(node, len(self.nodes))
        if number == len(self.nodes):
            self.nodes.append(node)
        return number

    def preceded(self, symbol: str, number: int) -> int:
        """The node of an ending that starts with ``symbol`` and goes on as node ``number``."""
        key = symbol, number
        if key not in self.before:
            rest = self.nodes[number]
            best = [min((way.cost + rest.ahead[way.state], way.edits, rest.order[way.state], way)
                        for way in _ways(symbol, state)) for state in range(4)]
            self.before[key] = self._number(tuple(b[3] for b in best), [b[0] for b in best], [b[1:3] for b in best])
        return self.before[key]

    def repair(self, signature: str) -> tuple[int, str, bool]:
        """The least cost, its edits (K keep, R new role, D delete, I insert) and whether a system turn leads."""
        path = [self.end]
        for symbol in reversed(signature):
            path.append(self.preceded(symbol, path[-1]))
        cost, edits, state, system = 0, [], START, False
        for number in reversed(path):
            way = self.nodes[number].ways[state]
            cost, state = cost + way.cost, way.state
            edits.append(way.edits)
            system |= state == SYSTEM
        return cost, "".join(edits), system


def _ways(symbol: str, state: int) -> Iterator[Way]:
    """Ways to treat one turn: up to two turns inserted before it, then it is deleted, kept or given the role due."""
    role, unfinished = symbol.lower(), UNFINISHED * symbol.isupper()
    for inserted in range(3):
        edits, cost = "I" * inserted, INSERT * inserted
        yield Way(edits + "D", cost + DELETE, state)
        if role != "x":
            if state in AFTER.get(role, ()):
                yield Way(edits + "K", cost + unfinished, AFTER[role][state])
            yield Way(edits + "R", cost + unfinished + REROLE, ALTERNATE[state])
        state = ALTERNATE[state]


@lru_cache(maxsize=1)
def shared_graph() -> SignatureGraph:
    """One graph per Python worker, kept from task to task."""
    return SignatureGraph()


def judged_turns(turns: DataFrame) -> DataFrame:
    """Turns in order (``place`` counts from 1) with their first fault and their signature symbol."""
    initial = F.substring("role", 1, 1)
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    said_before = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    known = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    pair = F.concat(F.lag(initial).over(order), initial)
    rows = known.select(
        "*", F.row_number().over(order).cast("long").alias("place"), (~pair.isin("su", "ua", "au")).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn"))
    words = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(words == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.substring(words, -1, 1).isin(".", "!", "?"), "truncated"))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault") == "truncated", F.upper(role)).when(F.col("fault").isNotNull(), "x").otherwise(role)
    return rows.withColumn("again", said_before).withColumn("fault", fault).withColumn("symbol", symbol).drop("again")


def _signatures(judged: DataFrame, block: int = 8192) -> DataFrame:
    """One row per conversation with its counts and signature, put together from blocks of its turns."""
    faults = ("blank", "duplicate", "truncated")
    parts = judged.groupBy("conv_id", F.floor(F.col("place") / block).alias("block")).agg(
        F.min("turn").alias("first"), F.max("turn").alias("last"), F.count_if("new_turn").alias("turns"),
        *(F.count_if(F.col("fault") == f).alias(f) for f in faults), F.count_if("illegal").alias("illegal"),
        F.expr("listagg(symbol, '') WITHIN GROUP (ORDER BY place)").alias("part"))
    gaps = F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0))
    return parts.groupBy("conv_id").agg(gaps.alias("gaps"), *(F.sum(c).alias(c) for c in (*faults, "illegal")),
                                        F.expr("listagg(part, '') WITHIN GROUP (ORDER BY block)").alias("signature"))


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    graph = shared_graph()
    for batch in batches:
        found = [graph.repair(s) for s in batch.column("signature").to_pylist()]
        columns = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.string(), pa.bool_()))]
        kept = [c for c in batch.schema.names if c != "signature"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=[*kept, "cost", "audit", "system"])


def _edits(batches: Iterator[pa.RecordBatch], most: int = 100_000) -> Iterator[pa.RecordBatch]:
    """For every edit but deletions: the turn it takes (null for an inserted one), its new place, its new role if any."""
    for batch in batches:
        kind, rows = batch.schema.field("conv_id").type, []

        def written() -> pa.RecordBatch:
            columns = zip(*rows) if rows else [[]] * 4
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.int64(), pa.string()))],
                                             names=["conv_id", "place", "new_place", "new_role"])
            rows.clear()
            return out

        for conversation, audit, system in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "system"))):
            place = new_place = 0
            for edit in audit:
                place += edit != "I"
                if edit == "D":
                    continue
                new_place += 1
                role = None if edit == "K" else ("assistant", "user")[(new_place - system) % 2]
                rows.append((conversation, None if edit == "I" else place, new_place, role))
                if len(rows) >= most:
                    yield written()
        yield written()


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with every conversation and how to mend it, and the mended turns.

    ``turns`` has conv_id, turn, role and text. The first result has one row
    per conversation: conv_id, gaps in the turn numbers, turns that are blank,
    duplicate (role and text were there before) or truncated (no ``.``, ``!`` or ``?``
    ends them), illegal pairs of neighbouring roles, and the cost and audit of
    the cheapest repair. The audit has a letter per edit, in order: K keeps a
    turn, R gives it the role that is due (3), D deletes it (4; blank and
    duplicate turns always go), I inserts an empty turn (3). A truncated turn
    that stays costs 3 more. Among equally cheap repairs the audit that comes
    first in the alphabet wins. The second result holds the mended
    conversations: conv_id, place (from 1), role, text.

    Turns are read by number, those without one first, then by role and text;
    a null role or text is a space. Turns without a conv_id belong to no
    conversation and take no part. Repeated rows are duplicates.
    """
    judged = stored(judged_turns(turns), "judged-turns")
    signatures = _signatures(judged)
    kept = [f for f in signatures.schema.fields if f.name != "signature"]
    schema = T.StructType([*kept, T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
                           T.StructField("system", T.BooleanType())])
    audits = stored(signatures.mapInArrow(_audit, schema), "audits")
    id_type = audits.schema["conv_id"].dataType.simpleString()
    edits = audits.select("conv_id", "audit", "system").mapInArrow(
        _edits, f"conv_id {id_type}, place long, new_place long, new_role string")
    taken = edits.where("place IS NOT NULL").join(judged.select("conv_id", "place", "role", "text"), ["conv_id", "place"])
    mended = taken.select("conv_id", F.col("new_place").alias("place"), F.coalesce("new_role", "role").alias("role"), "text").union(
        edits.where("place IS NULL").select("conv_id", "new_place", "new_role", F.lit("")))
    return audits.drop("system"), mended


def text_digests(rows: DataFrame, key: str, order: str, line: str) -> DataFrame:
    """(key, sha256): the lowercase SHA-256 of every key's lines, joined by line feeds in the given order.

    Lines are hashed as they come, so a key may have any number of them.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            done, kind = [], batch.schema.field(key).type
            for k, text in zip(*(batch.column(c).to_pylist() for c in (key, line))):
                if state is None or k != current:
                    done += [(current, state.hexdigest())] if state else []
                    current, state = k, hashlib.sha256(text.encode())
                else:
                    state.update(b"\n" + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                             names=[key, "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], names=[key, "sha256"])

    id_type = rows.schema[key].dataType.simpleString()
    return (rows.select(key, order, line).repartition(key).sortWithinPartitions(key, order)
            .select(key, line).mapInArrow(digest, f"`{key}` {id_type}, sha256 string"))
