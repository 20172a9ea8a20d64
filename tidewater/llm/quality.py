"""Document quality by hierarchical empirical Bayes.

A classifier reads evidence for quality from a document's own text.  Where a document
comes from says more: the evidence of its site is averaged and shrunk toward the
global mean, the more so the fewer documents the site has, and that of the site's
section (path) is shrunk toward the site's in the same way.  How strongly to shrink is
estimated from how much sites, and sections within sites, differ beyond chance.  A
document's final probability joins its own evidence with the prior of its section, in
which it does not count itself.

All averages are grouped sums, so a site with a third of all documents is summed up
where its rows lie.

Defined results: null and empty texts have the evidence of an empty text; null sites and
sections are groups of their own; repeated rows get equal results; without labels of both
classes, the evidence is 0.5 everywhere; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import flat_bytes, map_arrow, row_chunks, sample_labelled
from tidewater.session import stash

# Groups of bytes whose shares describe a text.
_GROUPS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".,;:'\"-()", b"!?",
    b"*#$%&@^~+=<>_\\/", b"|[]{}`", bytes(range(128, 256)),
]
_GROUP_OF = np.full(256, len(_GROUPS), np.uint8)
for _number, _members in enumerate(_GROUPS):
    _GROUP_OF[list(_members)] = _number


def features(texts: pa.Array) -> np.ndarray:
    """One row of figures for each text: shares of byte groups, repetition of words and lines, and length."""
    data, ends = flat_bytes(texts)
    out = np.zeros((len(texts), len(_GROUPS) + 5))
    for first, last in row_chunks(ends, 1 << 22):
        groups = _GROUP_OF[data[ends[first] : ends[last]]]
        sizes = np.diff(ends[first : last + 1])
        row = np.repeat(np.arange(last - first), sizes) * (len(_GROUPS) + 1)
        shares = np.bincount(row + groups, minlength=(last - first) * (len(_GROUPS) + 1))
        out[first:last, : len(_GROUPS) + 1] = shares.reshape(last - first, -1) / np.maximum(sizes, 1)[:, None]
    for i, text in enumerate(texts.to_pylist()):
        words, lines = (text or "").split(), (text or "").split("\n")
        n = max(1, len(words))
        out[i, -4:] = len(set(words)) / n**0.9, len(set(lines)) / len(lines), len(text or "") / n / 10, np.log1p(len(words)) / 10
    return np.sqrt(np.maximum(out, 0))


@dataclass
class QualityModel:
    """A logistic classifier on standardised features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        x = np.clip((features(texts) - self.centre) / self.scale, -8, 8)
        logit = np.column_stack([x, x * x, np.ones(len(x))]) @ self.weights
        return 1 / (1 + np.exp(-np.clip(logit, -6, 6)))


def train(raw: np.ndarray, labels: list[int], share: float) -> QualityModel:
    """Fit on the features of labelled texts; ``share`` is the share of label 1 among all labels."""
    y = np.array(labels, float)
    centre, scale = raw.mean(axis=0), raw.std(axis=0) + 1e-3
    x = np.clip((raw - centre) / scale, -8, 8)
    a = np.column_stack([x, x * x, np.ones(len(x))])
    ridge, w = np.eye(a.shape[1]), np.zeros(a.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve((a * (p * (1 - p) + 1e-4)[:, None]).T @ a + ridge, a.T @ (y - p) - ridge @ w)
    # The sample has other shares of the classes than the labels.
    w[-1] += np.log(share / (1 - share)) - np.log(y.mean() / (1 - y.mean()))
    return QualityModel(centre, scale, w)


def text_features(documents: DataFrame, key: str, text: str) -> DataFrame:
    """(key, figures) of every row, from its whole text."""
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = pa.array(features(batch.column(1)).tolist(), pa.list_(pa.float64()))
        return pa.RecordBatch.from_arrays([batch.column(0), found], ["key", "figures"])

    return map_arrow(rows, read, f"key {rows.schema['key'].dataType.simpleString()}, figures array<double>")


def fit_quality(
    documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
    per_class: int = 2000,
) -> QualityModel | None:
    """Train on at most ``per_class`` labelled rows of each class; None if a class has none."""
    known = labels.where(F.col(label).isin(0, 1)).select(key, label)
    total = {value: n for value, n in known.groupBy(label).count().collect()}
    if len(total) < 2:
        return None
    sides = [{r[0] for r in sample_labelled(known, key, label, [c], per_class).select(key).collect()} for c in (0, 1)]
    rows = documents.where(F.col(key).isin([*sides[0], *sides[1]]))
    sample = sorted(tuple(row) for row in text_features(rows, key, text).collect())
    y = [int(k in sides[1]) for k, _ in sample]
    return train(np.array([x for _, x in sample]), y, total[1] / sum(total.values())) if 0 < sum(y) < len(y) else None


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: Column) -> float:
    """How many documents of its own a group needs to count as much as its prior.

    ``groups`` has n, s and q (documents, sum and sum of squares of their evidence)
    and ``mean`` the prior mean: the variance within groups over the variance between
    them, as the analysis of variance estimates both.
    """
    own = F.col("s") / F.col("n")
    within, between, rows, count, size = groups.agg(
        F.sum(F.col("q") - F.col("n") * own * own),
        F.sum(F.col("n") * (own - mean) ** 2),
        F.sum("n"),
        F.count("n"),
        F.sum(F.col("n") * F.col("n")),
    ).first()
    if not rows or rows <= count or count < 2:
        return 1e6
    noise = max(within / (rows - count), 1e-9)
    spread = (between - (count - 1) * noise) / (rows - size / rows)
    return float(min(1e6, noise / spread)) if spread > 0 else 1e6


def judge_quality(
    documents: DataFrame, model: QualityModel | None, key: str = "doc_id", text: str = "text", site: str = "source",
    path: str = "lang",
) -> DataFrame:
    """(key, evidence, site_quality, path_quality, quality, keep) of every row.

    ``quality`` is the probability that the document is good, ``keep`` whether it is 0.5 or more.
    """
    rows = documents.select(
        F.col(key).alias("_key"), F.col(site).cast("string").alias("site"), F.col(path).cast("string").alias("path"),
        F.col(text).alias("text"),
    )
    kind = rows.schema["_key"].dataType.simpleString()

    def read(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = model.evidence(batch.column(3)) if model else np.full(batch.num_rows, 0.5)
        return pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found)], ["_key", "site", "path", "evidence"])

    rows = stash(map_arrow(rows, read, f"_key {kind}, site string, path string, evidence double"), "evidence")
    e = F.col("evidence")
    paths = rows.groupBy("site", "path").agg(F.count(e).alias("n"), F.sum(e).alias("s"), F.sum(e * e).alias("q"))
    paths = stash(paths, "site-sections")
    sites = paths.groupBy("site").agg(*(F.sum(c).alias(c) for c in "nsq"))
    total, number = sites.agg(F.sum("s"), F.sum("n")).first()
    mean = total / number if number else 0.5
    strong = _strength(sites, F.lit(mean))
    sites = sites.select(
        F.col("site").alias("_site"), ((F.col("s") + strong * mean) / (F.col("n") + strong)).alias("site_quality")
    )
    paths = paths.join(sites, F.col("site").eqNullSafe(F.col("_site"))).drop("_site")
    strong = _strength(paths, F.col("site_quality"))
    paths = stash(
        paths.select(F.col("site").alias("_site"), F.col("path").alias("_path"), "n", "s", "site_quality"), "site-priors"
    )
    same = F.col("site").eqNullSafe(F.col("_site")) & F.col("path").eqNullSafe(F.col("_path"))
    others = (F.col("s") - e + strong * F.col("site_quality")) / (F.col("n") - 1 + strong)
    prior = F.greatest(F.lit(1e-4), F.least(F.lit(1 - 1e-4), others))
    logit = _logit(e) + _logit(prior) - F.lit(float(np.log(mean / (1 - mean))))
    quality = 1 / (1 + F.exp(-logit))
    return rows.join(paths, same, "left").select(
        F.col("_key").alias(key), "evidence", "site_quality", prior.alias("path_quality"), quality.alias("quality"),
        (quality >= 0.5).alias("keep"),
    )
