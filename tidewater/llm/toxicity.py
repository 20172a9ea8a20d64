"""Toxicity scores from a subsequence string kernel and a support vector machine.

The kernel compares two words by the triples of letters that both contain in the
same order, also with other characters between them; every character that a triple
spans makes it count less.  So ``idi-ot`` and ``id1ot`` stay close to ``idiot``.  Words of
labelled texts train a support vector machine in the space that a set of landmark
words spans (the Nyström method).  Its decision is a weighted sum of kernels with the
landmarks, which folds into one weight for each triple; scoring a text is then a
pass over its characters, with all words of whole texts.  A document is as toxic as its
most toxic word, turned into a probability.

Defined results: null and wordless texts have no toxic word and get the lowest score; repeated
rows get equal scores; without labels of both classes to learn from, every score is 0;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import WHITE_SPACE, byte_set, flat_bytes, map_arrow, row_chunks, sample_labelled, word_spans

DECAY = 0.7
REACH = 5  # characters from the first to the last letter of a triple
_TRIPLES = 1 << 15
_BREAKS = byte_set(WHITE_SPACE)


def _letters() -> np.ndarray:
    """Letter numbers of bytes: 1 to 26 for A-Z and a-z, 27 to 31 for parts of other letters, 0 for the rest.

    Digits that are written for letters count as those.
    """
    table = np.zeros(256, np.int32)
    table[ord("a") : ord("z") + 1] = table[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    table[128:] = 27 + np.arange(128) % 5
    for digit, letter in zip("013457", "oieast"):
        table[ord(digit)] = table[ord(letter)]
    return table


_LETTERS = _letters()
_WEIGHT = DECAY ** np.arange(REACH + 2, dtype=np.float32)


def _norms() -> np.ndarray:
    """What a word of each length (the last: or more) is divided by: the norm if its triples all differ."""
    lengths = np.arange(65)
    square = sum((b - 1) * np.maximum(0, lengths - b) * _WEIGHT[b + 1] ** 2 for b in range(2, REACH + 1))
    return np.sqrt(np.maximum(square, _WEIGHT[3] ** 2)).astype("f4")


_NORMS = _norms()


def _only_letters(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters and word breaks of the rows, so that other characters inside a word don't part it.

    White space between single letters (``i d i o t``) is left out too.
    """
    space = _BREAKS[data]
    keep = space | (_LETTERS[data] > 0)
    data, ends = data[keep], np.append(0, np.cumsum(keep))[ends]
    space = np.concatenate([[True, True], space[keep], [True, True]])
    keep = ~(space[2:-2] & space[:-4] & space[4:] & ~space[1:-3] & ~space[3:-1])
    return data[keep], np.append(0, np.cumsum(keep))[ends]


def word_triples(word: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of the letter triples in a word, and their weights over the word's norm."""
    letters = _LETTERS[np.frombuffer(word, np.uint8)]
    letters = letters[letters > 0]
    numbers, weights = [np.zeros(0, np.int32)], [np.zeros(0, "f4")]
    for b in range(2, min(REACH, len(letters) - 1) + 1):
        first, last = letters[:-b], letters[b:]
        for a in range(1, b):
            middle = letters[a : a - b]
            numbers.append(first << 10 | middle << 5 | last)
            weights.append(np.full(len(first), _WEIGHT[b + 1], "f4"))
    return np.concatenate(numbers), np.concatenate(weights) / _NORMS[min(len(letters), 64)]


@dataclass
class ToxicityModel:
    """Weights by triple, the machine's bias, and the slope and offset of its probabilities."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def decisions(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The machine's decision for every word, and the number of words of each row."""
        data, ends = _only_letters(data, ends)
        starts, stops, counts = word_spans(data, ends, _BREAKS)
        if not len(starts):
            return np.zeros(0, "f4"), counts
        letters = np.concatenate([_LETTERS[data], np.zeros(REACH, np.int32)])
        n = len(data)
        room = np.zeros(n, np.int32)  # characters left in the word
        sizes = stops - starts
        inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        room[np.repeat(starts, sizes) + inside] = np.repeat(sizes, sizes) - inside
        value, first = np.zeros(n, "f4"), letters[:n] << 10
        for b in range(2, REACH + 1):
            outer = first | letters[b : n + b]
            now = sum(self.weights[outer | letters[a : n + a] << 5] for a in range(1, b))
            value += np.where(room > b, now * _WEIGHT[b + 1], 0)
        return np.add.reduceat(value, starts) / _NORMS[np.minimum(sizes, 64)] + self.bias, counts

    def strongest(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The highest decision over the words of each row; a row without words gets that of an empty word."""
        best = np.full(len(ends) - 1, self.bias, "f4")
        decisions, counts = self.decisions(data, ends)
        if not len(decisions):
            return best
        filled = np.flatnonzero(counts)
        best[filled] = np.maximum.reduceat(decisions, (np.cumsum(counts) - counts)[filled])
        return np.maximum(best, self.bias)

    def score(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        parts = [
            self.strongest(data[ends[a] : ends[b]], ends[a : b + 1] - ends[a]) for a, b in row_chunks(ends, 1 << 21)
        ]
        return 1 / (1 + np.exp(-(self.slope * np.concatenate([*parts, []]) + self.offset)))


def support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights (the last one the bias) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        part = x[inside] * cost[inside, None]
        new = np.linalg.solve(part.T @ x[inside] + ridge * np.eye(len(w)), part.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability that y is 1, by damped Newton steps."""
    a = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), a.T @ (y - p) - 0.1 * w)
    return float(w[0]), float(w[1])


def _count_words(texts: list[bytes]) -> Counter:
    """In how many texts each word occurs; texts that mostly repeat earlier ones are left out."""
    seen: set[int] = set()
    found: Counter = Counter()
    for text in texts:
        words = text.lower().split()
        runs = {hash(run) for run in zip(*(words[i:] for i in range(6)))}
        if len(runs & seen) * 3 <= len(runs):
            found.update({w.strip(b".,;:!?\"'()*#$%&") for w in words if len(w) > 1} - {b""})
        seen |= runs
    return found


def _fit_words(bad: list[bytes], good: list[bytes], marks: list[bytes]) -> ToxicityModel:
    """The machine that tells ``bad`` from ``good`` words in the space of the landmarks ``marks``."""
    basis = np.zeros((len(marks), _TRIPLES), "f4")
    for row, word in zip(basis, marks):
        np.add.at(row, *word_triples(word))
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(float))
    use = values > 1e-4 * values.max()
    whiten = vectors[:, use] / np.sqrt(values[use])
    columns = np.ascontiguousarray(basis.T)
    near = np.stack([weights @ columns[numbers] for numbers, weights in map(word_triples, bad + good)])
    y = np.repeat([1.0, -1.0], [len(bad), len(good)])
    w = support_vectors(near @ whiten, y, np.where(y > 0, 100 / len(bad), 300 / len(good)))
    return ToxicityModel(((whiten @ w[:-1]) @ basis).astype("f4"), float(w[-1]))


def train(texts: list[bytes], labels: list[int], landmarks: int = 240, seed: int = 1, folds: int = 5) -> ToxicityModel:
    """Fit on whole texts with label 0 or 1.

    Probabilities come from the decisions of machines that each have not seen one of the
    ``folds`` parts of the texts, so those machines are of nearly the same scale as the final one.
    """
    decisions = np.zeros(len(texts))
    for fold in range(folds if len(texts) >= folds else 0):
        seen = [i for i in range(len(texts)) if i % folds != fold]
        machine = _train_machine([texts[i] for i in seen], [labels[i] for i in seen], landmarks, seed)
        for i in range(fold, len(texts), folds):
            decisions[i] = machine.strongest(np.frombuffer(texts[i], np.uint8), np.array([0, len(texts[i])]))[0]
    model = _train_machine(texts, labels, landmarks, seed)
    if decisions.any():
        model.slope, model.offset = _logistic(decisions, np.array(labels, float))
    return model


def _train_machine(texts: list[bytes], labels: list[int], landmarks: int, seed: int) -> ToxicityModel:
    """Fit the machine on words.

    A toxic text holds some toxic words among many harmless ones.  Words that
    occur in a fair part of the toxic texts and hardly in others stand for
    class 1, words of the other texts for class 0.  Each further round adds the
    harmless words that came closest and leaves out supposedly toxic ones that
    look harmless.
    """
    rng = np.random.default_rng(seed)
    clean, toxic = (_count_words([t for t, y in zip(texts, labels) if y == c]) for c in (0, 1))
    n_toxic, n_clean = max(1, sum(labels)), max(1, len(labels) - sum(labels))
    bad = [w for w, n in toxic.items() if n >= max(3, 0.015 * n_toxic) and n / n_toxic > 20 * clean[w] / n_clean]
    bad = sorted(bad, key=lambda w: (-toxic[w], w))[:1000]
    ranked = sorted(clean, key=lambda w: (-clean[w], w))
    if not bad or not ranked:
        return ToxicityModel(np.zeros(_TRIPLES, "f4"), -1.0)
    good = ranked[:1500] + [ranked[i] for i in rng.permutation(len(ranked))[:2500]]
    every = np.frombuffer(b"\n".join(ranked), np.uint8)
    edges = np.append(0, np.cumsum([len(w) + 1 for w in ranked]))
    edges[-1] = len(every)
    hard = good[: landmarks // 4]
    for _ in range(3):
        marks = list(dict.fromkeys(bad[: landmarks // 2] + hard[: landmarks // 4] + good[: landmarks // 4]))
        model = _fit_words(bad, good, marks)
        close = model.strongest(every, edges)
        hard = [ranked[i] for i in np.argsort(-close, kind="stable")[:1500]]
        good = list(dict.fromkeys(good + hard))
        at = [model.strongest(np.frombuffer(w, np.uint8), np.array([0, len(w)]))[0] for w in bad]
        bad = [w for w, d in zip(bad, at) if d > 0] or bad
    return model


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    per_class: int = 1500,
) -> ToxicityModel | None:
    """Train on at most ``per_class`` labelled rows of each class; None if a class has none."""
    known = labels.where(F.col(label).isin(0, 1)).select(key, label)
    sides = [[r[0] for r in sample_labelled(known, key, label, [c], per_class).select(key).collect()] for c in (0, 1)]
    if not all(sides):
        return None
    toxic = set(sides[1])
    rows = documents.where(F.col(key).isin(sides[0] + sides[1]) & F.col(text).isNotNull())
    # A sampled text gives up to 20,000 characters, so the sample is bounded.
    sample = sorted(rows.select(key, F.substring(text, 1, 20_000)).collect())
    return train([t.encode() for _, t in sample], [int(k in toxic) for k, _ in sample])


def score_toxicity(
    documents: DataFrame, model: ToxicityModel | None, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) to the ``keep`` columns (default: all)."""
    kept = [c for c in keep or documents.columns if c not in ("score", "predicted")]
    rows = documents.select(*kept, F.col(text).alias("_text"))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, ends = flat_bytes(batch.column(len(kept)))
        score = model.score(data, ends) if model else np.zeros(batch.num_rows)
        columns = [*batch.columns[:-1], pa.array(score, pa.float64()), pa.array((score >= 0.5).astype(np.int32))]
        return pa.RecordBatch.from_arrays(columns, [*kept, "score", "predicted"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return map_arrow(rows, run, f"{fields}score double, predicted int")
