"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text byte by byte in both directions and gives every
position a distribution over the languages; a document's is the mean over its
positions. Texts are read in windows side by side, so that one step advances
thousands of positions at once. Backpropagation through time trains the
network on snippets of a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from techtrends.llm.texts import flat, fold, slices
from techtrends.sources.tables import read_table

WINDOW = 96
Params = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _states(params: Params, side: str, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list[tuple]]:
    """Hidden states (time, window, unit) of one direction; with ``keep``, what training needs too."""
    table, gates, candidate = (params[f"{side}_{n}"] for n in ("input", "gates", "candidate"))
    units = candidate.shape[0]
    state = np.zeros((codes.shape[1], units), np.float32)
    states, memory = np.empty((*codes.shape, units), np.float32), []
    for t in range(len(codes)) if side == "forward" else range(len(codes) - 1, -1, -1):
        x = table[codes[t]]
        both = _sigmoid(x[:, :2 * units] + state @ gates)
        update, reset = both[:, :units], both[:, units:]
        new = np.tanh(x[:, 2 * units:] + (reset * state) @ candidate)
        if keep:
            memory.append((t, state, update, reset, new))
        state = state + update * (new - state)
        states[t] = state
    return states, memory


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def position_probabilities(params: Params, codes: np.ndarray) -> np.ndarray:
    """Distributions over the languages for byte codes of shape (time, window)."""
    scores = sum(_states(params, side, codes)[0] @ params[f"{side}_output"] for side in ("forward", "backward"))
    return _softmax(scores + params["bias"])


def gradients(params: Params, codes: np.ndarray, labels: np.ndarray) -> tuple[float, Params]:
    """Mean loss over all positions and its gradient, by backpropagation through time."""
    runs = {side: _states(params, side, codes, keep=True) for side in ("forward", "backward")}
    chances = _softmax(sum(runs[s][0] @ params[f"{s}_output"] for s in runs) + params["bias"])
    windows = np.arange(codes.shape[1])
    loss = -float(np.log(chances[:, windows, labels] + 1e-9).mean())
    error = chances
    error[:, windows, labels] -= 1
    error /= codes.size
    out = {"bias": error.sum((0, 1))}
    for side, (states, memory) in runs.items():
        gates, candidate, output = (params[f"{side}_{n}"] for n in ("gates", "candidate", "output"))
        units = candidate.shape[0]
        out |= {f"{side}_{n}": np.zeros_like(params[f"{side}_{n}"]) for n in ("input", "gates", "candidate")}
        out[f"{side}_output"] = np.tensordot(states, error, ((0, 1), (0, 1)))
        later = np.zeros_like(states[0])
        for t, state, update, reset, new in reversed(memory):
            total = later + error[t] @ output.T
            d_new = total * update * (1 - new ** 2)
            d_held = d_new @ candidate.T
            d_gates = np.concatenate([total * (new - state) * update * (1 - update),
                                      d_held * state * reset * (1 - reset)], 1)
            later = total * (1 - update) + d_held * reset + d_gates @ gates.T
            out[f"{side}_candidate"] += (reset * state).T @ d_new
            out[f"{side}_gates"] += state.T @ d_gates
            np.add.at(out[f"{side}_input"], codes[t], np.concatenate([d_gates, d_new], 1))
    return loss, out


def fit(snippets: list[bytes], labels: np.ndarray, n_labels: int, units: int = 8, steps: int = 350,
        batch: int = 192, seed: int = 3) -> Params:
    """Train on labelled snippets; each step reads one window of random snippets (Adam)."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    params: Params = {"bias": np.zeros(n_labels, np.float32)}
    for side in ("forward", "backward"):
        params |= {f"{side}_input": normal(256, 3 * units), f"{side}_gates": normal(units, 2 * units),
                   f"{side}_candidate": normal(units, units), f"{side}_output": normal(units, n_labels)}
    usable = np.array([i for i, s in enumerate(snippets) if s], np.int64)
    first, second = ({k: np.zeros_like(v) for k, v in params.items()} for _ in range(2))
    by_label = [usable[labels[usable] == c] for c in range(n_labels)]
    by_label = [x for x in by_label if len(x)]
    for step in range(1, steps + 1) if by_label else ():
        chosen = np.array([rng.choice(by_label[i % len(by_label)]) for i in range(batch)])
        codes = np.zeros((WINDOW // 2, batch), np.uint8)
        for column, i in enumerate(chosen):
            start = rng.integers(0, max(1, len(snippets[i]) - len(codes) + 1))
            part = np.frombuffer(snippets[i], np.uint8)[start:start + len(codes)]
            codes[:, column] = np.resize(part, len(codes))
        _, slopes = gradients(params, codes, labels[chosen])
        rate = 0.02 * (1 - step / (steps + 1))
        for k, slope in slopes.items():
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope ** 2
            params[k] = (params[k] - rate * first[k] / (1 - 0.9 ** step)
                         / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return params


def document_probabilities(params: Params, column: pa.Array, side_by_side: int = 4096) -> np.ndarray:
    """The mean distribution over all byte positions of every text (zeros for an empty one)."""
    data, at = flat(column)
    sizes = np.diff(at)
    n = -(-sizes // WINDOW)  # windows per text; the last one may be shorter
    text = np.repeat(np.arange(len(sizes)), n)
    begin = at[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * WINDOW
    length = np.minimum(at[text + 1] - begin, WINDOW)
    sums = np.zeros((len(sizes), len(params["bias"])))
    order = np.argsort(-length, kind="stable")
    for first in range(0, len(order), side_by_side):
        part = order[first:first + side_by_side]
        longest = int(length[part[0]])
        place = np.arange(longest)[:, None]
        inside = place < length[part]
        codes = data[np.minimum(begin[part] + place, len(data) - 1)] * inside
        chances = position_probabilities(params, codes)
        np.add.at(sums, text[part], np.einsum("tbc,tb->bc", chances, inside.astype(np.float32)))
    return sums / np.maximum(sizes, 1)[:, None]


def training_sample(docs: DataFrame, per_language: int, snippet: int, most_languages: int) -> tuple[list[bytes], list[str]]:
    """Snippets of up to ``per_language`` documents of each of the commonest languages, none from fold 2.

    Languages are counted first. Each then announces only the documents whose
    hash lies in a share that holds about twice as many as wanted, so what is
    sorted depends on the number of languages, not on that of documents.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold() != 2))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    common = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages)
    shares = common.select("lang", (F.lit(2 * per_language * (1 << 40)) / F.col("count")).alias("share"))
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.lit(1), F.length("text") - snippet + 1)) + 1
    own = Window.partitionBy("lang").orderBy("place", "doc_id")
    rows = (usable.join(F.broadcast(shares), "lang").withColumn("place", place).where("place < share")
            .select("doc_id", "lang", "place", F.substring("text", start.cast("int"), F.lit(snippet)).alias("part"))
            .withColumn("_n", F.row_number().over(own)).where(F.col("_n") <= per_language)
            .orderBy("lang", "_n").collect())
    return [r.part.encode() for r in rows], [r.lang for r in rows]


def identify_languages(docs: DataFrame, per_language: int = 500, snippet: int = 400,
                       most_languages: int = 200) -> DataFrame:
    """The language of every whole text: (doc_id, held_out, lang_pred, score).

    The network learns from a snippet each of at most ``per_language``
    documents with a non-null ``lang`` outside fold 2, for the ``most_languages``
    commonest values. A text that is null or
    has no letter is ``und`` with score 0, as is every text when nothing could
    be learned. Repeated rows are scored one by one.
    """
    snippets, langs = training_sample(docs, per_language, snippet, most_languages)
    names = sorted(set(langs))
    labels = np.array([names.index(x) for x in langs], np.int64)
    model = docs.sparkSession.sparkContext.broadcast(fit(snippets, labels, len(names)) if names else None)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 2 << 20):
            best, score = ["und"] * batch.num_rows, np.zeros(batch.num_rows)
            if model.value:
                chances = document_probabilities(model.value, batch.column("text"))
                known = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
                best = [names[i] if k else "und" for i, k in zip(chances.argmax(1), known)]
                score = np.where(known, np.clip(chances.max(1), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(best, pa.string()),
                                              pa.array(score)], names=["doc_id", "held_out", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (docs.select(F.col("doc_id").cast("long"), F.coalesce(fold() == 2, F.lit(False)).alias("held_out"), "text",
                        lettered.alias("lettered"))
            .mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every row of the ``documents`` table."""
    return identify_languages(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
