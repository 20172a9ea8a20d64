"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint has 64 bits; bit i is 1 if over half of the document's
word-shingle hashes have it.  Documents link if their fingerprints differ in at
most ``distance`` bits, and linked documents form components.

Finding the links.  Equal fingerprints are one entry from the start.  With the
64 bits cut into ``distance + 1`` groups, linked fingerprints agree on all bits
of one group at least, so entries meet in a bucket for each group.  A bucket
that holds too many entries is cut further by the same argument on its other
bits, so no task holds an unbounded bucket.  Inside a bucket the entries are
sorted by Gray rank, in which neighbours share most bits.  Runs of neighbours
become nodes that hold their shared bits as a mask and a pattern, each upper
node taking over what its children share.  A search adds up differences from
the top and leaves out a whole node once they exceed the distance.

Defined results: a null or wordless text has fingerprint zero and links like any
other; repeated rows fall into one component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.texts import map_arrow
from tidewater.session import stash

SEED = 42
_FAN = 8  # children of a node
_PAIRS = 1 << 21  # search pairs held at a time


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles (fewer words: the whole sequence)."""
    words = (text or "").encode().lower().split()  # lower-cases A-Z, splits at ASCII white space
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else iter([words])
    ones = np.zeros(64, np.int64)
    for begin in range(0, count, 1 << 16):
        n = min(1 << 16, count - begin)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64, n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def with_fingerprints(documents: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(key, fp) of every row; ``fp`` holds the 64 bits as a signed integer."""
    kind = documents.schema[key].dataType.simpleString()

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        bits = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], [key, "fp"])

    return map_arrow(documents.select(key, text), compute, f"`{key}` {kind}, fp bigint")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each 64-bit number in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _levels(bits: np.ndarray, bucket: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """The index over sorted entries, leaves first: (mask, pattern, first child, end child) of each node.

    A node covers up to ``_FAN`` nodes of the level below, all of one bucket; its mask
    has the bits on which everything below agrees.
    """
    n = len(bits)
    levels = [(np.full(n, ~np.uint64(0)), bits, np.arange(n), np.arange(1, n + 1))]
    while True:
        mask, pattern, _, _ = levels[-1]
        edge = np.flatnonzero(np.diff(bucket, prepend=-1))
        size = np.diff(edge, append=len(bucket))
        if size.max(initial=0) <= 1:
            return levels
        start = np.concatenate([np.arange(a, a + s, _FAN) for a, s in zip(edge, size)]) if len(edge) < 64 else (
            np.flatnonzero((np.arange(len(bucket)) - np.repeat(edge, size)) % _FAN == 0)
        )
        always = np.bitwise_and.reduceat(pattern & mask, start)
        never = np.bitwise_and.reduceat(~pattern & mask, start)
        levels.append((always | never, always, start, np.append(start[1:], len(bucket))))
        bucket = bucket[start]


def _search(bits: np.ndarray, bucket: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of linked entries (i, j), i < j, within the same bucket."""
    levels = _levels(bits, bucket)
    roots = np.searchsorted(bucket, bucket)  # any leaf of the bucket leads to its root
    for _, _, start, _ in levels[1:]:
        roots = np.searchsorted(start, roots, side="right") - 1
    mask, pattern, _, _ = levels[-1]
    todo = [
        (len(levels) - 1, i, roots[i], np.bitwise_count((bits[i] ^ pattern[roots[i]]) & mask[roots[i]]).astype(np.int64))
        for i in np.array_split(np.arange(len(bits)), -(-len(bits) // (1 << 16)))
    ]
    while todo:
        level, query, node, apart = todo.pop()
        near = apart <= distance
        query, node, apart = query[near], node[near], apart[near]
        if level == 0:
            yield query, node
            continue
        mask, pattern, start, end = levels[level]
        fan = end[node] - start[node]
        if fan.sum() > _PAIRS and len(query) > 1:
            half = len(query) // 2
            todo += [(level, query[:half], node[:half], apart[:half]), (level, query[half:], node[half:], apart[half:])]
            continue
        child = np.arange(int(fan.sum())) - np.repeat(np.cumsum(fan) - fan, fan) + np.repeat(start[node], fan)
        query, above, apart = np.repeat(query, fan), np.repeat(mask[node], fan), np.repeat(apart, fan)
        below_mask, below, _, _ = levels[level - 1]
        # Only the bits that the upper node has not judged yet can add differences.
        apart = apart + np.bitwise_count((bits[query] ^ below[child]) & below_mask[child] & ~above)
        if level == 1:
            later = child > query
            query, child, apart = query[later], child[later], apart[later]
        todo.append((level - 1, query, child, apart))


def link_entries(bits: np.ndarray, bucket: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (entry, root) that connect all entries within ``distance`` of each other in a bucket.

    There is at most one link for each entry, however many entries are close together.
    """
    order = np.lexsort((gray_rank(bits), bucket))
    bits, bucket = bits[order], bucket[order]
    root = np.arange(len(bits))
    for i, j in _search(bits, bucket, distance):
        while (apart := root[i] != root[j]).any():
            i, j = i[apart], j[apart]
            least = np.minimum(root[i], root[j])
            np.minimum.at(root, root[i], least)
            np.minimum.at(root, root[j], least)
            while (root[root] != root).any():
                root = root[root]
    moved = np.flatnonzero(root != np.arange(len(root)))
    return bits[moved], bits[root[moved]]


def _cuts(free: list[int], groups: int) -> list[int]:
    """The bit positions ``free`` cut into ``groups`` masks."""
    return [sum(1 << int(i) for i in part) for part in np.array_split(np.array(free), groups)]


def _signed(mask: int) -> int:
    """64 bits as the signed integer that Spark stores."""
    return mask - (1 << 64) if mask >> 63 else mask


def near_fingerprints(entries: DataFrame, distance: int, most: int = 10_000) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``fp`` of ``entries`` within ``distance`` bits.

    ``entries`` holds every fingerprint once.  Buckets of over ``most``
    entries are cut further while bits remain to cut by.
    """
    groups = distance + 1

    def keyed(rows: DataFrame, fixed: int) -> DataFrame:
        """A row for each group of the bits outside ``fixed``, with the bits of both as its bucket."""
        free = [i for i in range(64) if not fixed >> i & 1]
        kinds = [F.struct(F.lit(_signed(m | fixed)).alias("mask")) for m in _cuts(free, groups)]
        return rows.select("fp", F.explode(F.array(*kinds)).alias("k")).select(
            "fp", "k.mask", F.col("fp").bitwiseAND(F.col("k.mask")).alias("shared")
        )

    found, level = [], keyed(entries.select("fp"), 0)
    for depth in range(3):
        crowded = level.groupBy("mask", "shared").count().where(F.col("count") > most).select("mask", "shared")
        masks = [row[0] for row in crowded.select("mask").distinct().collect()] if depth < 2 else []
        if not masks:
            found.append(level)
            break
        found.append(level.join(crowded, ["mask", "shared"], "left_anti").select("fp", "mask", "shared"))
        full = level.join(crowded, ["mask", "shared"], "left_semi")
        level = reduce(
            DataFrame.unionAll, [keyed(full.where(F.col("mask") == m), m % (1 << 64)) for m in masks]
        )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(parts: list[pa.RecordBatch], last: bool) -> tuple[pa.RecordBatch, list[pa.RecordBatch]]:
            """Links among the complete buckets, and the rows of the last bucket if more may follow."""
            rows = pa.Table.from_batches(parts)
            fp, mask, shared = (rows.column(c).to_numpy() for c in ("fp", "mask", "shared"))
            fresh = np.ones(len(fp), bool)
            fresh[1:] = (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])
            whole = len(fp) if last else int(np.flatnonzero(fresh)[-1])
            a, b = link_entries(fp[:whole].view(np.uint64), np.cumsum(fresh[:whole]), distance)
            out = pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
            return out, rows.slice(whole).to_batches()

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= 200_000:
                out, held = links(held, last=False)
                yield out
        if sum(x.num_rows for x in held):
            yield links(held, last=True)[0]

    buckets = reduce(DataFrame.unionAll, found).repartition("mask", "shared").sortWithinPartitions("mask", "shared")
    return buckets.mapInArrow(link, "a bigint, b bigint")


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """(key, fingerprint, component_id) of every row; a component is named after its least key."""
    rows = stash(with_fingerprints(documents, key, text, shingle), "fingerprints")
    entries = rows.groupBy("fp").agg(F.min(key).alias("least"))
    roots = connected_components(near_fingerprints(entries, distance), "a", "b")
    entries = entries.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    named = entries.groupBy("root").agg(F.min("least").alias("component_id"))
    named = entries.join(named, "root").select(F.col("fp").alias("entry"), "component_id")
    return rows.join(named, F.col("fp") == F.col("entry"), "left").select(
        key, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )
