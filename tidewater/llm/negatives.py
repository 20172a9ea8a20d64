"""Hard negatives for embeddings, searched in a multiway hyperplane tree with distance ranges.

An anchor's positives are its best rows of the same label.  Its hard negatives for a
positive are the best rows of other labels whose score lies in a window below that
positive's score.  A score is the inner product of the integer vectors.

The tree.  Split points part the space: a row belongs to the split point it is closest
to, so hyperplanes bound the parts.  Each split point stores the least and the greatest
distance to the rows of every part.  The top level is fitted on a bounded sample and
holds all rows, one Spark partition key for each part; a task splits its rows again down
to small leaves.  A window of scores is an annulus of distances around the anchor.  By
the triangle inequality a split point at distance d from the anchor leaves a part out if
its stored range does not meet the annulus moved by d.  Leaves are compared exactly.

No row is left out of the index, and the search is exact.  A part with too many rows, such
as a large group of copies, is dealt over several tasks.

Defined results: rows with a null label, a null vector or a null or non-finite component
take no part, nor do vectors whose length differs from the sample's; of rows that repeat
an id the one with the least label and vector counts; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import stash

SPLITS = 32  # split points of the top level
FAN = 16  # split points of a node inside a task
LEAF = 512  # rows of a leaf at most, unless they are all alike
SAMPLE = 4096  # rows that the split points are chosen from
_TAG = 20  # low bits of a key that hold the row's place, so that ties go to the smaller id
_NONE = np.iinfo(np.int64).min


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of ``a`` and those of ``b``."""
    square = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(square, 0))


def choose_splits(points: np.ndarray, count: int) -> np.ndarray:
    """Split points far from each other: each next one is the farthest from those chosen."""
    chosen = [0]
    away = distances(points, points[:1])[:, 0]
    while len(chosen) < min(count, len(points)) and away.max() > 0.5:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def meets(gap: np.ndarray, near: np.ndarray, far: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether a part may hold a row at ``near`` to ``far`` from the anchor.

    ``gap`` is the distance from the anchor to a split point, whose distances to the
    part's rows range from ``low`` to ``high``.  Half a unit makes up for rounding.
    """
    return (low <= gap + far + 0.5) & (high >= np.maximum(gap - far, near - gap) - 0.5)


@dataclass
class Node:
    """Rows ``rows`` of a task's index; an inner node has split points, their ranges and children."""

    rows: np.ndarray
    norms: tuple[float, float]
    splits: np.ndarray | None = None
    low: np.ndarray | None = None
    high: np.ndarray | None = None
    children: list[Node] | None = None


def grow(points: np.ndarray, rows: np.ndarray, depth: int = 0) -> Node:
    """The tree over ``points[rows]``."""
    own = points[rows]
    square = (own * own).sum(axis=1)
    node = Node(rows, (float(square.min()), float(square.max())))
    if len(rows) <= LEAF or depth == 8:
        return node
    step = max(1, len(rows) // 1024)
    splits = choose_splits(own[::step], FAN)
    if len(splits) < 2:
        return node
    away = distances(own, splits)
    part = away.argmin(axis=1)
    held = [np.flatnonzero(part == i) for i in range(len(splits))]  # each holds its split point at least
    node.splits = splits
    node.low = np.stack([away[h].min(axis=0) for h in held], axis=1)  # [split point, part]
    node.high = np.stack([away[h].max(axis=0) for h in held], axis=1)
    node.children = [grow(points, rows[h], depth + 1) for h in held]
    return node


def annulus(square: np.ndarray, norms: tuple, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distances at which rows of squared length ``norms`` score from ``low`` to ``high``."""
    return np.sqrt(np.maximum(square + norms[0] - 2 * high, 0)), np.sqrt(np.maximum(square + norms[1] - 2 * low, 0))


class Search:
    """The best rows of one batch of anchors in a task's tree, for score windows of each anchor."""

    def __init__(self, points: np.ndarray, labels: np.ndarray, same: bool, most: int):
        self.points, self.labels, self.same, self.most = points, labels, same, most
        self.tree = grow(points, np.arange(len(points)))

    def best(self, anchors: np.ndarray, labels: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Keys of the ``most`` best rows of each anchor with scores from ``low`` to ``high``."""
        self.anchors, self.own = anchors, labels
        self.square, self.low, self.high = (anchors * anchors).sum(axis=1), low.astype(float), high.astype(float)
        self.keys = np.full((len(anchors), self.most), _NONE)
        self._visit(self.tree, np.arange(len(anchors)))
        return self.keys

    def _floor(self, who: np.ndarray) -> np.ndarray:
        """The least score that can still enter an anchor's list."""
        worst = self.keys[who].min(axis=1)
        return np.where(worst == _NONE, self.low[who], np.maximum(self.low[who], worst >> _TAG))

    def _visit(self, node: Node, who: np.ndarray) -> None:
        if node.children is None:
            return self._leaf(node, who)
        gap = distances(self.anchors[who], node.splits)
        # The parts around the anchors first: good rows found early rule out the others.
        for child in np.argsort(gap.mean(axis=0)).tolist():
            part = node.children[child]
            near, far = annulus(self.square[who], part.norms, self._floor(who), self.high[who])
            may = meets(gap, near[:, None], far[:, None], node.low[:, child], node.high[:, child]).all(axis=1) & (near <= far)
            if may.any():
                self._visit(part, who[may])

    def _leaf(self, node: Node, who: np.ndarray) -> None:
        for rows in np.array_split(node.rows, -(-len(node.rows) // (4 * LEAF))):
            scores = self.anchors[who] @ self.points[rows].T
            fits = (scores >= self._floor(who)[:, None]) & (scores <= self.high[who][:, None])
            fits &= (self.labels[rows][None] == self.own[who][:, None]) == self.same
            some = np.flatnonzero(fits.any(axis=1))
            if not len(some):
                continue
            keys = (scores[some].astype(np.int64) << _TAG) + ((1 << _TAG) - 1 - rows)
            keys = np.concatenate([self.keys[who[some]], np.where(fits[some], keys, _NONE)], axis=1)
            cut = keys.shape[1] - self.most
            self.keys[who[some]] = np.partition(keys, cut, axis=1)[:, cut:]


def _vectors(column: pa.Array) -> np.ndarray:
    """A column of packed 32-bit integers as rows of a matrix."""
    return np.stack([np.frombuffer(v, np.int32) for v in column.to_pylist()]).astype(np.float64)


def clean_vectors(rows: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, v) with integer components packed in ``v``; rows that can't take part are left out."""
    values = F.transform(vector, lambda x: F.floor(F.lit(256.0) * x.cast("double")))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(8e6))) & (F.size(vector) > 0)
    kept = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(usable, F.lit(False)))
    kept = kept.select(F.col(key).cast("bigint").alias("id"), F.col(label).cast("bigint").alias("label"), values.cast("array<int>").alias("v"))
    once = kept.groupBy("id").agg(F.min(F.struct("label", "v")).alias("s")).select("id", "s.label", "s.v")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, np.int32).tobytes() for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(packed, pa.binary())], ["id", "label", "v"])

    return once.mapInArrow(pack, "id bigint, label bigint, v binary")


class VectorIndex:
    """All rows under the parts of the top level, with the distance ranges of its split points."""

    def __init__(self, rows: DataFrame, most: int):
        sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE).select("v").collect()
        self.width = len(sample[0].v) if sample else 0
        rows = rows.where(F.length("v") == self.width)
        points = np.array([np.frombuffer(r.v, np.int32) for r in sample if len(r.v) == self.width], np.float64)
        self.splits = splits = choose_splits(points, SPLITS) if len(points) else points

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    part = distances(_vectors(batch.column("v")), splits).argmin(axis=1)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part.astype(np.int32))], [*batch.schema.names, "part"])

        self.rows = stash(rows.mapInArrow(place, "id bigint, label bigint, v binary, part int"), "placed-vectors")

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                part, own = batch.column("part").to_numpy(), _vectors(batch.column("v")) if batch.num_rows else None
                for p in np.unique(part):
                    away, square = distances(own[part == p], splits), (own[part == p] ** 2).sum(axis=1)
                    columns = [[int(p)], [len(away)], [away.min(axis=0)], [away.max(axis=0)], [square.min()], [square.max()]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "n", "low", "high", "short", "long"])

        ranges = self.rows.mapInArrow(measure, "part bigint, n bigint, low array<double>, high array<double>, short double, long double")
        least = [F.min(F.col("low")[i]).alias(f"l{i}") for i in range(len(splits))]
        greatest = [F.max(F.col("high")[i]).alias(f"h{i}") for i in range(len(splits))]
        found = ranges.groupBy("part").agg(F.sum("n").alias("n"), F.min("short").alias("short"), F.max("long").alias("long"), *least, *greatest)
        self.parts = [
            (r.part, -(-r.n // most), (r.short, r.long), np.array([r[f"l{i}"] for i in range(len(splits))]),
             np.array([r[f"h{i}"] for i in range(len(splits))]))
            for r in found.collect()
        ] if len(splits) else []

    def search(self, anchors: DataFrame, same: bool, most: int) -> DataFrame:
        """(anchor, slot, low, high, id, score): the ``most`` best rows for every window of an anchor.

        ``anchors`` has (id, label, v, slot, low, high).  ``same`` asks for rows of the
        anchor's label, else of any other.  Each task gives its own best.
        """
        parts, splits = self.parts, self.splits
        kinds = "part int, piece int, asks boolean, id bigint, label bigint, v binary, slot int, low bigint, high bigint"

        def aim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                own = _vectors(batch.column("v"))
                gap, square = distances(own, splits), (own * own).sum(axis=1)
                low, high = (batch.column(c).to_numpy().astype(float) for c in ("low", "high"))
                for part, pieces, norms, least, greatest in parts:
                    near, far = annulus(square, norms, low, high)
                    may = meets(gap, near[:, None], far[:, None], least, greatest).all(axis=1)
                    sent = batch.take(pa.array(np.flatnonzero(may)))
                    for piece in range(pieces):
                        n = len(sent)
                        fixed = [pa.array(np.full(n, part, np.int32)), pa.array(np.full(n, piece, np.int32)), pa.array(np.ones(n, bool))]
                        yield pa.RecordBatch.from_arrays([*fixed, *[sent.column(c) for c in ("id", "label", "v", "slot", "low", "high")]],
                                                         ["part", "piece", "asks", "id", "label", "v", "slot", "low", "high"])

        asks = anchors.select("id", "label", "v", "slot", "low", "high").mapInArrow(aim, kinds)
        pieces = F.create_map(*[F.lit(int(x)) for p in parts for x in p[:2]])
        held = self.rows.select(
            "part", F.pmod(F.xxhash64("id"), pieces[F.col("part")]).cast("int").alias("piece"), F.lit(False).alias("asks"),
            "id", "label", "v", F.lit(0).alias("slot"), F.lit(0).cast("bigint").alias("low"), F.lit(0).cast("bigint").alias("high"),
        )
        dealt = held.unionAll(asks).repartition("part", "piece").sortWithinPartitions("part", "piece", "asks", "id", "slot")

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            now, parts_held, index, ids = None, [], None, None
            for batch in batches:
                place = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("part", "piece", "asks")], axis=1)
                edges = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(axis=1), True]) if len(place) else []
                for a, b in zip(edges[:-1], edges[1:]):
                    run, asking = batch.slice(a, b - a), bool(place[a, 2])
                    if tuple(place[a, :2]) != now:
                        now, parts_held, index = tuple(place[a, :2]), [], None
                    if not asking:
                        parts_held.append(run)
                        continue
                    if index is None and parts_held:
                        rows = pa.Table.from_batches(parts_held)
                        ids = rows.column("id").to_numpy()
                        index = Search(_vectors(rows.column("v")), rows.column("label").to_numpy(), same, most + same)
                        parts_held = []
                    for at in range(0, run.num_rows if index else 0, 2048):
                        some = run.slice(at, 2048)
                        low, high = some.column("low").to_numpy(), some.column("high").to_numpy()
                        keys = index.best(_vectors(some.column("v")), some.column("label").to_numpy(), low, high)
                        who, rank = np.nonzero(keys != _NONE)
                        key = keys[who, rank]
                        hit = ids[(1 << _TAG) - 1 - (key & ((1 << _TAG) - 1))]
                        anchor = some.column("id").to_numpy()[who]
                        other = anchor != hit
                        columns = [anchor, some.column("slot").to_numpy()[who], low[who], high[who], hit, key >> _TAG]
                        yield pa.RecordBatch.from_arrays([pa.array(c[other]) for c in columns], ["anchor", "slot", "low", "high", "id", "score"])

        found = dealt.mapInArrow(find, "anchor bigint, slot int, low bigint, high bigint, id bigint, score bigint")
        order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
    window: tuple[int, int] = (50, 95), most: int = 200_000,
) -> DataFrame:
    """Hard negatives of every anchor and positive: (anchor_id, positive_id, rank, negative_id, scores).

    ``rows`` is the result of ``clean_vectors``; ``anchors`` has the ids of those that
    serve as anchors.  A negative's score is from ``window[0]`` to ``window[1]`` percent of the
    positive's.  ``most`` bounds the rows that one task indexes, below 2 ** 20.
    """
    index = VectorIndex(rows, most)
    if not index.parts:
        return rows.sparkSession.createDataFrame([], (
            "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
        ))
    asking = stash(index.rows.join(anchors.select("id").distinct(), "id", "left_semi"), "anchors")
    everything = [F.lit(0).alias("slot"), F.lit(-(1 << 42)).alias("low"), F.lit(1 << 42).alias("high")]
    best = index.search(asking.select("id", "label", "v", *everything), same=True, most=positives)
    best = stash(best.select("anchor", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    low, high = F.ceil(score * window[0] / F.lit(100)), F.floor(score * window[1] / F.lit(100))
    windows = best.select(F.col("anchor").alias("id"), "slot", low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))
    found = index.search(asking.join(windows.where("low <= high"), "id"), same=False, most=negatives)
    return found.select("anchor", "slot", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        best, ["anchor", "slot"]
    ).select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")
