"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in windows of ``WINDOW`` bytes, once forwards and once
backwards, and gives every byte position a probability for each language.  A
document's probabilities are the mean over all its positions, so a text of any
length is read whole and in bounded memory.

Defined results: a null text, or one without a letter, is ``und`` with score
0; repeated rows get equal predictions; an empty table gives an empty result.
When no row carries a language to learn from, every text is ``und``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm import gru
from tidewater.llm.texts import flat_bytes, map_arrow, row_chunks
from tidewater.session import stash

UNDETERMINED = "und"
WINDOW = 64
LANES = 4096
LEAST = 8  # windows of each language in a training step
_LETTER = regex.compile(r"\p{L}")


@dataclass
class LanguageModel:
    """Weights of both directions and of the output layer, and the languages they know."""

    languages: list[str]
    ahead: dict[str, np.ndarray]
    back: dict[str, np.ndarray]
    out: dict[str, np.ndarray]


def cut_windows(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each window of all rows begins, its length, and each row's number of windows."""
    lengths = np.diff(ends)
    counts = -(-lengths // WINDOW)
    row = np.repeat(np.arange(len(lengths)), counts)
    place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = ends[row] + place * WINDOW
    return begin, np.minimum(WINDOW, ends[row + 1] - begin), counts


def read_windows(data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of windows (WINDOW, n), filled up with byte 0."""
    step = np.arange(WINDOW)[:, None]
    symbols = np.take(data, begin + step, mode="clip") if len(data) else np.zeros((WINDOW, 0), np.uint8)
    symbols[step >= size] = 0
    return symbols


def train(
    texts: list[bytes], labels: list[str], units: int | None = None, steps: int = 300, lanes: int = 160, seed: int = 1
) -> LanguageModel:
    """Fit the network so that every position of a text names the text's language.

    Each step takes equally many random windows of every language: ``lanes``
    in all, or more where that would leave a language under ``LEAST``.  The
    more languages there are to tell apart, the more units the network has.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    begin, size, counts = cut_windows(ends)
    goal = np.repeat(np.searchsorted(languages, labels), counts)
    pools = np.split(np.argsort(goal, kind="stable"), np.cumsum(np.bincount(goal))[:-1])
    each = max(LEAST, -(-lanes // len(languages)))
    units = units or int(np.clip(len(languages), 8, 32))
    ahead, back = gru.new_layer(rng, 256, units), gru.new_layer(rng, 256, units)
    out = {"out": np.zeros((len(languages), 2 * units), "f4"), "bias": np.zeros((len(languages), 1), "f4")}
    weights = {f"{d}.{k}": w for d, layer in (("a", ahead), ("b", back)) for k, w in layer.items()} | out
    adam = gru.Adam(weights, rate=0.02)
    zero = np.zeros((units, each * len(pools)), "f4")
    for step in range(steps):
        pick = np.concatenate([rng.choice(pool, each) for pool in pools])
        x, inside = read_windows(data, begin[pick], size[pick]), np.arange(WINDOW)[:, None] < size[pick]
        fore, tape = gru.unroll(ahead, x, zero)
        aft, tape_back = gru.unroll(back, x[::-1], zero)
        both = np.concatenate([fore[1:], aft[:0:-1]], axis=1).transpose(1, 0, 2)
        flat = both.reshape(2 * units, -1)
        error = gru.softmax(out["out"] @ flat + out["bias"])
        error[np.tile(goal[pick], WINDOW), np.arange(flat.shape[1])] -= 1
        error *= inside.ravel() / max(1, inside.sum())
        states = (out["out"].T @ error).reshape(both.shape).transpose(1, 0, 2)
        grads = {"out": error @ flat.T, "bias": error.sum(axis=1, keepdims=True)}
        found = gru.gradients(ahead, x, fore, tape, states[:, :units])
        grads |= {f"a.{k}": g for k, g in found.items()}
        found = gru.gradients(back, x[::-1], aft, tape_back, states[::-1, units:])
        grads |= {f"b.{k}": g for k, g in found.items()}
        adam.update(grads, rate=0.02 * (1 - 0.9 * step / steps))
    return LanguageModel(languages, ahead, back, out)


def position_sums(model: LanguageModel, symbols: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Probabilities (languages, lanes) summed over the positions of each window."""
    lanes, units = symbols.shape[1], model.ahead["recur"].shape[1]
    out, bias = model.out["out"], model.out["bias"]
    state, stepper = np.zeros((units, lanes), "f4"), gru.Stepper(model.ahead, lanes)
    logits = np.empty((WINDOW, len(bias), lanes), "f4")
    for t in range(WINDOW):
        stepper.step(state, symbols[t])
        np.matmul(out[:, :units], state, out=logits[t])
    state, stepper = np.zeros((units, lanes), "f4"), gru.Stepper(model.back, lanes)
    total = np.zeros((len(bias), lanes), "f4")
    full = bool((size == WINDOW).all())
    for t in range(WINDOW - 1, -1, -1):
        stepper.step(state, symbols[t])
        now = logits[t]
        now += out[:, units:] @ state
        now += bias
        now = gru.softmax(now)
        total += now if full else now * (t < size)
    return total


def document_probabilities(model: LanguageModel, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mean probabilities (languages, rows) over all byte positions of each row; empty rows are 0."""
    pooled = np.zeros((len(model.languages), len(ends) - 1))
    # The more languages, the fewer windows at once, so that memory does not grow with them.
    piece = WINDOW * max(16, LANES * 16 // max(16, len(model.languages)))
    for first, last in row_chunks(ends, piece):
        # Only a run of one row can be longer than a piece; it is cut between windows.
        for begin in range(ends[first], ends[last], piece):
            edges = np.clip(ends[first : last + 1], begin, begin + piece) if last - first == 1 else ends[first : last + 1]
            starts, size, counts = cut_windows(edges)
            sums = position_sums(model, read_windows(data, starts, size), size)
            filled = np.flatnonzero(counts)
            pooled[:, first + filled] += np.add.reduceat(sums, (np.cumsum(counts) - counts)[filled], axis=1)
            if last - first > 1:
                break
    return pooled / np.maximum(np.diff(ends), 1)


def sample_languages(documents: DataFrame, text: str, label: str, most: int) -> DataFrame:
    """(pick, text, label) of at most ``most`` different texts of every label, chosen by their hash."""
    known = documents.where(F.col(label).isNotNull() & (F.length(text) > 0))
    known = known.select(F.xxhash64(text).alias("pick"), F.col(text).alias("text"), F.col(label).alias("label"))
    hashes = stash(known.select("label", "pick").distinct(), "text-hashes")
    sizes = hashes.groupBy("label").agg(F.count("pick").alias("n"))
    # Hashes are spread evenly, so those under a limit are about twice as many as needed; only they are ranked.
    near = hashes.join(F.broadcast(sizes), "label").where((F.col("pick") / 2.0**64 + 0.5) * F.col("n") <= 2 * most)
    place = F.row_number().over(Window.partitionBy("label").orderBy("pick"))
    picks = near.withColumn("place", place).where(F.col("place") <= most).select("label", "pick")
    # A sampled text gives up to 4,096 characters: training needs variety, not length.
    rows = known.join(F.broadcast(picks), ["label", "pick"], "left_semi")
    return rows.select("pick", F.substring("text", 1, 4096).alias("text"), "label").distinct()


def fit_languages(
    documents: DataFrame, text: str = "text", label: str = "lang", per_language: int = 300
) -> LanguageModel | None:
    """Train on at most ``per_language`` texts of each language that occurs as a label.

    None if no row has a label and a text.
    """
    sample = sorted(tuple(row) for row in sample_languages(documents, text, label, per_language).collect())
    return train([row[1].encode() for row in sample], [row[2] for row in sample]) if sample else None


def identify_languages(
    documents: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[Column] | None = None
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its text alone.

    ``keep`` lists the columns to carry along (default: all).  A column
    that already has one of the two names is replaced.
    """
    wanted = documents.select(*(keep or ["*"]), F.col(text).alias("_text"))
    wanted = wanted.drop("lang_pred", "score")
    names = [f.name for f in wanted.schema.fields[:-1]]

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column(batch.num_columns - 1)
        lettered = np.array([bool(t and _LETTER.search(t)) for t in column.to_pylist()], bool)
        found, score = np.full(len(lettered), UNDETERMINED, object), np.zeros(len(lettered))
        if model is not None and lettered.any():
            shares = document_probabilities(model, *flat_bytes(column))
            found[lettered] = np.array(model.languages, object)[shares.argmax(axis=0)[lettered]]
            score[lettered] = np.clip(shares.max(axis=0)[lettered], 0, 1)
        columns = [batch.column(i) for i in range(batch.num_columns - 1)]
        return pa.RecordBatch.from_arrays(
            [*columns, pa.array(found, pa.string()), pa.array(score, pa.float64())], [*names, "lang_pred", "score"]
        )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted.schema.fields[:-1])
    return map_arrow(wanted, predict, f"{fields}, lang_pred string, score double".lstrip(", "))
