"""Language-model scores of whole texts: a gated recurrent network with a class-factored softmax.

Tokens are lower-case words and one end for each text.  All training texts are counted.
The most frequent tokens have their own output weights; the others are grouped by how
they end, and inside such a group a token's share follows its count.  The network gives
the probability of the next token's class and, for a frequent token, of the token
within its class, so a step computes two small softmaxes instead of one over all words.
It reads a text in windows and carries its state from one window to the next, so
a text of any length is scored whole.  It learns from all training texts in the tasks
that read them; between rounds the tasks' weights are averaged.

Two sums need the count of rare tokens.  Counts of the ``KNOWN`` most frequent tokens
travel with the tasks; the few tokens beyond them are joined with the table of all
counts.  Tokens are identified by 64-bit hashes.

Defined results: a null text is empty and consists of its end; repeated rows get equal
scores; unseen tokens count as 0; without training texts all counts are 0; an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass
from heapq import heapify, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm import gru
from tidewater.llm.texts import WHITE_SPACE, byte_set, flat_bytes, map_arrow, row_chunks, span_hashes, word_spans
from tidewater.session import stash

KNOWN = 1 << 18  # tokens whose counts every task holds
FREQUENT = 2000  # tokens with output weights of their own
CLASSES = 32  # of frequent tokens, and as many of the others
STEPS = 32  # tokens in a window
STRETCH = 16 * STEPS  # tokens over which training carries the state
ROUNDS = 4  # of training, after each of which the tasks' weights are averaged
PIECES = 64  # in which weights travel, so that many tasks share the averaging
BLOCK = 512  # tokens whose class shares are computed at once, so that they stay in the processor's cache
END = np.uint64(0)
_BREAKS = byte_set(WHITE_SPACE)
_SLOTS = (1 << 20) - 1


def tokens_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending groups of all tokens, each row's end included, and tokens by row."""
    hashes, groups, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint8)], [np.zeros(0, np.int64)]
    for first, last in row_chunks(ends, 1 << 18):
        part, edges = data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        starts, stops, words = word_spans(part, edges, _BREAKS)
        at = np.cumsum(words)  # the ends stand behind the words of their rows
        last_two = part[stops - 1].astype(np.int64) * 7 + part[np.maximum(stops - 2, starts)]
        hashes.append(np.insert(span_hashes(part, starts, stops), at, END))
        groups.append(np.insert((last_two % CLASSES).astype(np.uint8), at, 0))
        counts.append(words + 1)
    return np.concatenate(hashes), np.concatenate(groups), np.concatenate(counts)


def count_tokens(documents: DataFrame, text: str = "text") -> DataFrame:
    """(token, n, ending) of all texts."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, groups, _ = tokens_of(*flat_bytes(batch.column(0)))
        found = pa.array(hashes.view(np.int64)).dictionary_encode()
        numbers = found.indices.to_numpy()  # in the order of first occurrence
        first = np.flatnonzero(np.diff(np.maximum.accumulate(numbers), prepend=-1))
        columns = [found.dictionary, pa.array(np.bincount(numbers)), pa.array(groups[first].astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, ["token", "n", "ending"])

    counted = map_arrow(documents.select(text), count, "token bigint, n bigint, ending int")
    return counted.groupBy("token").agg(F.sum("n").alias("n"), F.min("ending").alias("ending"))


class Vocabulary:
    """The most frequent tokens with their counts, and the sizes of the ending groups of all others.

    The first ``own`` tokens, the end token first, have output weights.
    """

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, total: int, distinct: int, sizes: np.ndarray):
        self.tokens, self.counts, self.total, self.distinct = tokens, counts, total, distinct
        self.own = min(FREQUENT, len(tokens))
        self.rest = sizes[0] + 0.1 * (sizes[1] + 1)  # tokens of each group, plus 0.1 for each kind and an unseen one
        # Two tables by different bits of the hash; a token that fits in neither is looked up in the full counts.
        self.first, self.second = np.full(_SLOTS + 1, -1, np.int32), np.full(_SLOTS + 1, -1, np.int32)
        order = np.arange(len(tokens), dtype=np.int32)[::-1]
        self.first[tokens[order] & np.uint64(_SLOTS)] = order
        lost = order[self.first[tokens[order] & np.uint64(_SLOTS)] != order]
        self.second[tokens[lost] >> np.uint64(44)] = lost
        # Classes of about equal shares of the square roots of the counts.
        share = np.cumsum(np.sqrt(counts[: self.own] + 1.0))
        limits = np.searchsorted(share, share[-1] * np.arange(1, CLASSES) / CLASSES)
        self.edges = np.concatenate([[0], limits, [self.own]])
        self.class_of = np.searchsorted(self.edges[1:], np.arange(self.own), side="right")

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each token, -1 for those not among the most frequent."""
        place = self.first[hashes & np.uint64(_SLOTS)]
        wrong = np.flatnonzero(self.tokens[place] != hashes)
        other = self.second[hashes[wrong] >> np.uint64(44)]
        place[wrong] = np.where(self.tokens[other] == hashes[wrong], other, -1)
        return place


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of a table of token counts."""
    end = int(END)
    order = [F.desc(F.col("token") == end), F.desc("n"), "token"]
    top = counts.orderBy(*order).limit(KNOWN).toArrow()
    tokens, n, endings = (top.column(c).to_numpy() for c in ("token", "n", "ending"))
    if not len(tokens) or tokens[0] != end:
        tokens, n, endings = np.append(end, tokens), np.append(0, n), np.append(0, endings)
    sizes = np.zeros((2, CLASSES))
    for ending, total, kinds in counts.groupBy("ending").agg(F.sum("n"), F.count("n")).collect():
        sizes[:, ending] = total, kinds
    total, distinct = int(sizes[0].sum()), int(sizes[1].sum())
    own = slice(0, min(FREQUENT, len(tokens)))
    sizes[0] -= np.bincount(endings[own], n[own], CLASSES)
    sizes[1] -= np.bincount(endings[own], n[own] > 0, CLASSES)
    return Vocabulary(tokens.astype(np.int64).view(np.uint64), n.astype(np.int64), total, distinct, sizes)


@dataclass
class Schedule:
    """Texts laid out in lanes, window after window."""

    begin: np.ndarray  # (windows, lanes): first token, -1 if the lane has ended
    size: np.ndarray  # tokens in the window
    fresh: np.ndarray  # whether a text starts here


def plan_lanes(counts: np.ndarray, most: int) -> Schedule:
    """Give every text to the lane with the least work, longest first."""
    windows = -(-counts // STEPS)
    lanes = int(np.clip(windows.sum() // max(1, windows.max()), 1, most))
    load, starts = [(0, lane) for lane in range(lanes)], np.cumsum(counts) - counts
    heapify(load)
    lane, row = np.empty(len(counts), np.int64), np.empty(len(counts), np.int64)
    for text in np.argsort(-windows, kind="stable").tolist():
        row[text], lane[text] = load[0]
        heapreplace(load, (load[0][0] + int(windows[text]), load[0][1]))
    text = np.repeat(np.arange(len(counts)), windows)
    within = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = row[text] + within, lane[text]
    shape = (max(load)[0], lanes)
    begin, size, fresh = np.full(shape, -1), np.zeros(shape, np.int64), np.zeros(shape, bool)
    begin[at], fresh[at] = starts[text] + within * STEPS, within == 0
    size[at] = np.minimum(STEPS, counts[text] - within * STEPS)
    return Schedule(begin, size, fresh)


def _windows(plan: Schedule, symbols: np.ndarray):
    """For each window: active lanes, inputs (the token before each), token places, and which are real."""
    step = np.arange(STEPS)[:, None]
    for begin, size, fresh in zip(plan.begin, plan.size, plan.fresh):
        lanes = np.flatnonzero(begin >= 0)
        places = np.minimum(begin[lanes] + step, len(symbols) - 1)
        inputs = symbols[np.maximum(places - 1, 0)]  # before a text stands the end of another
        inputs[0, begin[lanes] == 0] = 0
        yield lanes, fresh[lanes], inputs, places, step < size[lanes]


def _choose(logits: np.ndarray, chosen: np.ndarray, learning: bool) -> np.ndarray:
    """Log-probability of the ``chosen`` row in each column; for ``learning``, ``logits`` become the loss gradients."""
    at = chosen, np.arange(len(chosen))
    logits -= logits.max(axis=0)
    found = logits[at]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if learning:
        logits /= total
        logits[at] -= 1
    return found - np.log(total)


class LanguageModel:
    """Weights of the network, and log-probabilities of token sequences."""

    def __init__(self, vocabulary: Vocabulary, units: int = 24, seed: int = 1):
        self.vocabulary, rng, own = vocabulary, np.random.default_rng(seed), vocabulary.own
        self.layer = gru.new_layer(rng, own + CLASSES, units)
        mass = np.append(np.add.reduceat(np.append(vocabulary.counts[:own], 0), np.minimum(vocabulary.edges[:-1], own)), vocabulary.rest)
        mass[:CLASSES][np.diff(vocabulary.edges) == 0] = 0
        self.out = {
            # The last column is the bias.
            "classes": np.pad(np.log(np.maximum(mass, 1e-9)).astype("f4")[:, None], ((0, 0), (units, 0))),
            "words": np.pad(np.log(vocabulary.counts[:own] + 0.1).astype("f4")[:, None], ((0, 0), (units, 0))),
        }

    def symbols(self, places: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Input numbers of tokens: their place if they have output weights, else their ending group."""
        own = self.vocabulary.own
        return np.where((places >= 0) & (places < own), places, own + groups.astype(np.int32))

    def _judge(self, state: np.ndarray, wanted: np.ndarray, grads: dict | None = None):
        """Natural log-probabilities of ``wanted`` symbols after ``state`` (units, n).

        With ``grads``, adds the loss gradients to it and returns those of ``state`` too.
        """
        out, edges, own = self.out, self.vocabulary.edges, self.vocabulary.own
        frequent = wanted < own
        kind = np.where(frequent, self.vocabulary.class_of[np.minimum(wanted, own - 1)], CLASSES + wanted - own)
        # In the order of their classes, the symbols of a class are a slice.
        order = np.argsort(kind.astype(np.uint8), kind="stable")
        kind, wanted, units = kind[order], wanted[order], len(state)
        inputs = np.ones((units + 1, len(order)), "f4")  # the last row meets the bias
        np.take(state, order, axis=1, out=inputs[:units], mode="clip")
        limits = np.searchsorted(kind, np.arange(CLASSES + 1))
        found, learning = np.empty(len(order), "f4"), grads is not None
        if learning:
            back = np.empty_like(state)
            grads["classes"], grads["words"] = np.zeros_like(out["classes"]), np.zeros_like(out["words"])
        for start in range(0, len(order), BLOCK):
            some = slice(start, start + BLOCK)
            shares = out["classes"] @ inputs[:, some]
            found[some] = _choose(shares, kind[some], learning)
            if learning:
                back[:, some] = out["classes"][:, :units].T @ shares
                grads["classes"] += shares @ inputs[:, some].T
        for k in np.flatnonzero(np.diff(limits)):
            some, words = slice(limits[k], limits[k + 1]), slice(edges[k], edges[k + 1])
            weights, here = out["words"][words], inputs[:, some]
            shares = weights @ here
            found[some] += _choose(shares, wanted[some] - edges[k], learning)
            if learning:
                back[:, some] += weights[:, :units].T @ shares
                np.matmul(shares, here.T, out=grads["words"][words])
        logs = np.empty_like(found)
        logs[order] = found
        if not learning:
            return logs
        onto = np.empty_like(back)
        onto[:, order] = back
        return logs, onto

    def weights(self) -> dict[str, np.ndarray]:
        return {f"layer.{k}": w for k, w in self.layer.items()} | self.out

    def with_weights(self, flat: np.ndarray) -> LanguageModel:
        """A model with the same vocabulary and the weights ``flat``, all arrays end to end."""
        model, old = copy(self), self.weights()
        parts = np.split(flat.astype("f4"), np.cumsum([w.size for w in old.values()])[:-1])
        new = {k: part.reshape(w.shape).copy() for (k, w), part in zip(old.items(), parts)}
        model.layer = {k: new[f"layer.{k}"] for k in self.layer}
        model.out = {k: new[k] for k in self.out}
        return model

    def flat_weights(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights().values()])

    def train(self, symbols: np.ndarray, counts: np.ndarray, adam: gru.Adam, rate: float, lanes: int = 128) -> None:
        """Truncated backpropagation through time over whole texts, window by window.

        The state is carried for ``STRETCH`` tokens, so that one long text doesn't leave the other lanes idle.
        """
        stretches = -(-counts // STRETCH)
        sizes = np.full(stretches.sum(), STRETCH)
        sizes[np.cumsum(stretches) - 1] = counts - (stretches - 1) * STRETCH
        plan, units = plan_lanes(sizes, lanes), self.layer["recur"].shape[1]
        state = np.zeros((units, plan.begin.shape[1]), "f4")
        for active, fresh, inputs, places, real in _windows(plan, symbols):
            begin = np.where(fresh, 0, state[:, active]).astype("f4")
            states, tape = gru.unroll_lanes(self.layer, inputs, begin)
            grads: dict[str, np.ndarray] = {}
            flat = states[1:].transpose(1, 0, 2)[:, real]
            _, back = self._judge(flat, symbols[places[real]], grads)
            onto = np.zeros((STEPS, units, len(active)), "f4")
            onto.transpose(1, 0, 2)[:, real] = back
            grads |= {f"layer.{k}": g for k, g in gru.lane_gradients(self.layer, inputs, states, tape, onto).items()}
            adam.update({k: g / float(real.sum()) for k, g in grads.items()}, rate=rate)
            state[:, active] = states[-1]

    def log10(self, symbols: np.ndarray, counts: np.ndarray, lanes: int = 512) -> np.ndarray:
        """log10 probability of each text, up to the shares of rare tokens inside their groups."""
        plan, units = plan_lanes(counts, lanes), self.layer["recur"].shape[1]
        out, state = np.zeros(int(counts.sum())), np.zeros((units, plan.begin.shape[1]), "f4")
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def judge() -> None:
            where = np.concatenate([at for _, at in waiting])
            out[where] = self._judge(np.concatenate([states for states, _ in waiting], axis=1), symbols[where])
            waiting.clear()

        for active, fresh, inputs, places, real in _windows(plan, symbols):
            now = np.where(fresh, 0, state[:, active]).astype("f4")
            stepper, states = gru.Stepper(self.layer, len(active)), np.empty((units, *real.shape), "f4")
            for t in range(STEPS):
                stepper.step(now, inputs[t])
                states[:, t] = now
            state[:, active] = now
            waiting.append((states[:, real], places[real]))
            if sum(len(at) for _, at in waiting) >= 1 << 13:
                judge()
        if waiting:
            judge()
        out = np.bincount(np.repeat(np.arange(len(counts)), counts), out, len(counts))
        return out / np.log(10)


def train_round(model: LanguageModel, texts: DataFrame, rate: float) -> LanguageModel:
    """Train on all ``texts`` where they lie: the mean of the tasks' weights, by the tokens each has read."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, read = model.with_weights(model.flat_weights()), 0
        adam = gru.Adam(own.weights())
        for batch in batches:
            if batch.num_rows:
                hashes, groups, sizes = tokens_of(*flat_bytes(batch.column(0)))
                own.train(own.symbols(own.vocabulary.find(hashes), groups), sizes, adam, rate)
                read += len(hashes)
        if read:
            pieces = [piece.tobytes() for piece in np.array_split(own.flat_weights(), PIECES)]
            columns = [pa.array(range(PIECES), pa.int32()), pa.array([read] * PIECES, pa.int64()), pa.array(pieces)]
            yield pa.RecordBatch.from_arrays(columns, ["piece", "n", "weights"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        read: dict[int, int] = {}
        for batch in batches:
            for piece, n, weights in zip(*(batch.column(i).to_pylist() for i in range(3))):
                sums[piece] = sums.get(piece, 0) + n * np.frombuffer(weights, "f4").astype(float)
                read[piece] = read.get(piece, 0) + n
        means = [(sums[piece] / read[piece]).astype("f4").tobytes() for piece in sums]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(means, pa.binary())], ["piece", "weights"])

    learnt = texts.mapInArrow(learn, "piece int, n bigint, weights binary").withColumn("task", F.spark_partition_id())
    # In a fixed order, sums of fractions are the same in every run.
    learnt = learnt.repartition("piece").sortWithinPartitions("piece", "task").select("piece", "n", "weights")
    pieces = sorted(tuple(row) for row in learnt.mapInArrow(average, "piece int, weights binary").collect())
    return model.with_weights(np.frombuffer(b"".join(w for _, w in pieces), "f4")) if pieces else model


def fit_language_model(training: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[LanguageModel, DataFrame]:
    """Count all training texts and fit the network on all of them, each read whole in one of ``ROUNDS`` rounds.

    Returns the model and the stored table of token counts.
    """
    counts = stash(count_tokens(training, text), "token-counts")
    model = LanguageModel(read_vocabulary(counts))
    turn = F.pmod(F.xxhash64(key), F.lit(ROUNDS))
    for number in range(ROUNDS):
        model = train_round(model, training.where(turn == number).select(text), 0.02 * (1 - 0.9 * number / ROUNDS))
    return model, counts


def score_texts(
    documents: DataFrame, model: LanguageModel, counts: DataFrame, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` to the ``keep`` columns (default: all).

    ``score`` is the network's log10 probability of the text; ``base_score`` is that of
    the tokens' own frequencies, smoothed by 0.1.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in keep or documents.columns if c not in new]
    vocabulary = model.vocabulary
    rows = documents.select(*kept, F.monotonically_increasing_id().alias("_row"), F.col(text).alias("_text"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, groups, sizes = tokens_of(*flat_bytes(batch.column(len(kept) + 1)))
        places = vocabulary.find(hashes)
        symbols = model.symbols(places, groups)
        row = np.repeat(np.arange(len(sizes)), sizes)
        seen = np.where(places >= 0, vocabulary.counts[places], 0)
        shares = np.where(places >= 0, np.log10(seen + 0.1), 0)
        rare = symbols >= vocabulary.own
        inside = np.where(rare, shares - np.log10(vocabulary.rest)[np.where(rare, groups, 0)], 0)
        left = places < 0
        edges = np.append(0, np.cumsum(np.bincount(row[left], minlength=len(sizes)))).astype(np.int32)
        columns = [
            pa.array(sizes),
            pa.array(np.bincount(row, seen > 0, len(sizes)).astype(np.int64)),
            pa.array(np.bincount(row, shares, len(sizes))),
            pa.array(model.log10(symbols, sizes) + np.bincount(row, inside, len(sizes))),
            pa.ListArray.from_arrays(pa.array(edges), pa.array(hashes[left].view(np.int64))),
        ]
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*kept, "_row", *names])

    names = ["n_tokens", "_known", "_base", "_score", "_left"]
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    fields += "n_tokens bigint, _known bigint, _base double, _score double, _left array<bigint>"
    scored = stash(map_arrow(rows, run, fields), "token-scores")
    left = scored.select("_row", F.explode("_left").alias("token")).join(counts.select("token", "n"), "token", "left")
    left = left.groupBy("_row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("_more"), F.count("n").alias("_found")
    )
    base = np.log10(vocabulary.total + 0.1 * (vocabulary.distinct + 1))
    more = F.coalesce("_more", F.lit(0.0))
    return scored.join(left, "_row", "left").select(
        *kept,
        "n_tokens",
        (F.col("_known") + F.coalesce("_found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("bigint").alias("train_tokens"),
        (F.col("_base") + more - F.col("n_tokens") * F.lit(float(base))).alias("base_score"),
        (F.col("_score") + more).alias("score"),
    )
