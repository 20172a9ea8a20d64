"""Near-duplicate documents by MinHash bands with sequential Bayesian verification.

A document's set holds its distinct word shingles.  Two documents link if the
Jaccard similarity of their sets reaches a threshold; linked documents form components.

1. Documents with equal sets are one entry from the start.  Each entry has a signature
   of minimum hashes, cut into bands; entries that agree on a band share a bucket, and
   buckets with a common entry form a cloud.  A pair just at the default threshold shares
   no band with a chance of one in a million.
2. A task takes a whole cloud, or a single bucket of a cloud that is too large, and
   compares its pairs one batch of the signature at a time.  After each batch the
   agreements so far bound the posterior probability that the similarity reaches the
   threshold; a pair below the chosen miss probability is dropped.
3. Surviving pairs are confirmed on the full sets, made again from the whole texts.

Entries that confirmed links already connect are not compared again, so a large group of
close copies costs about one comparison for each member instead of one for each pair.
A bucket that is too large for one task is dealt into parts.  Its least entry meets all
parts first, and what that does not connect meets them in a second pass.

Defined results: texts without words have an empty set and link with nothing; rows that
repeat a key are one document, linked by any of its texts; a null key takes the component
of the texts equal to its own; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import connected_components
from tidewater.llm.texts import WHITE_SPACE, byte_set, flat_bytes, map_arrow, row_chunks, scramble, span_hashes, word_spans
from tidewater.session import stash

BANDS, ROWS = 24, 5  # bands of a signature, minimum hashes of a band
BATCH = 24  # minimum hashes compared between two looks at the posterior
_CHUNK = 1 << 22  # bytes of text hashed at a time
_FACTORS = np.random.default_rng(11).integers(1, 2**62, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.random.default_rng(12).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """For every text the sorted distinct 64-bit hashes of its word shingles.

    A text of fewer words has the whole sequence as its only shingle.
    """
    data, ends = flat_bytes(texts)
    breaks = byte_set(WHITE_SPACE)
    for a, b in row_chunks(ends, _CHUNK):
        part = data[ends[a] : ends[b]]
        starts, stops, counts = word_spans(part, ends[a : b + 1] - ends[a], breaks)
        words = span_hashes(part, starts, stops)
        size = max(len(words) - shingle + 1, 0)
        runs = scramble(reduce(np.add, (words[i : i + size] * _MIX[i] for i in range(shingle))))
        first = np.cumsum(counts) - counts
        for at, n in zip(first.tolist(), counts.tolist()):
            if n >= shingle:
                yield np.unique(runs[at : at + n - shingle + 1])
            else:
                yield scramble((words[at : at + n] * _MIX[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n)) if n else words[:0]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of every hash function over each set (none of them empty), one row for each set."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    return np.stack([np.minimum.reduceat(flat * factor, starts) for factor in _FACTORS], axis=1)


def fewest_agreements(threshold: float, miss: float) -> list[int]:
    """For each batch end the fewest agreements at which a pair goes on.

    With k of m hashes equal and nothing known before, the similarity reaches the
    threshold t with the probability that m + 1 throws of chance t succeed at most k times.
    """
    bounds = []
    for m in range(BATCH, BANDS * ROWS + 1, BATCH):
        chance, k = 0.0, -1
        while chance < miss:
            k += 1
            chance += comb(m + 1, k) * threshold**k * (1 - threshold) ** (m + 1 - k)
        bounds.append(k)
    return bounds


def _with_sets(documents: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(key, n_shingles, d1, d2, bands, signature) of every row; empty sets have nulls from d1 on."""
    kind = documents.schema[key].dataType.simpleString()

    def compute(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = list(shingle_sets(batch.column(1), shingle))
        sizes = np.array([len(s) for s in sets])
        full = sizes > 0
        digests, bands, marks = np.zeros((len(sets), 2), np.int64), [None] * len(sets), [None] * len(sets)
        filled = np.flatnonzero(full)
        for part in np.array_split(filled, -(-int(sizes.sum()) // (1 << 20)) or 1):
            if not len(part):
                continue
            held = [sets[i] for i in part]
            least = signatures(held)
            keys = (least.reshape(-1, BANDS, ROWS) * _MIX[:ROWS]).sum(axis=2, dtype=np.uint64)
            keys = scramble(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            short = (least >> np.uint64(48)).astype(np.uint16)
            for i, s, k, m in zip(part, held, keys, short):
                digests[i] = np.array([s.sum(dtype=np.uint64), scramble(s ^ _MIX[9]).sum(dtype=np.uint64)]).view(np.int64)
                bands[i], marks[i] = k, m.tobytes()
        return pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(sizes), pa.array(digests[:, 0], mask=~full), pa.array(digests[:, 1], mask=~full),
                pa.array(bands, pa.list_(pa.int64())), pa.array(marks, pa.binary()),
            ],
            [key, "n_shingles", "d1", "d2", "bands", "signature"],
        )

    layout = f"`{key}` {kind}, n_shingles bigint, d1 bigint, d2 bigint, bands array<bigint>, signature binary"
    return map_arrow(documents.select(key, text), compute, layout)


class _Sets:
    """Full sets as numbers from zero on, to count what one set shares with many others."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(np.r_[0, self.sizes])
        self.flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
        self.marked = np.zeros(int(self.flat.max()) + 1, bool)

    def shared(self, i: int, others: np.ndarray) -> np.ndarray:
        """The size of the intersection of set i with each of the others."""
        own = self.flat[self.ends[i] : self.ends[i + 1]]
        self.marked[own] = True
        size = self.sizes[others]
        first = np.cumsum(size) - size
        hits = self.marked[self.flat[np.arange(int(size.sum())) + np.repeat(self.ends[others] - first, size)]]
        self.marked[own] = False
        return np.add.reduceat(hits, first, dtype=np.int64)


def link_sets(sets: list[np.ndarray], marks: np.ndarray, roots: np.ndarray, bounds: list[int], percent: int) -> list[tuple[int, int]]:
    """Confirmed links (i, j) that connect all near sets; equal ``roots`` are connected already."""
    full, found, roots = _Sets(sets), [], roots.copy()
    sizes, apart = full.sizes, np.arange(len(sets))
    for i in range(len(sets) - 1):
        if i % 64 == 0 and (roots == roots[0]).all():
            break
        near = apart[i + 1 :][roots[i + 1 :] != roots[i]]
        # The sizes alone bound the similarity.
        near = near[100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])]
        equal = np.zeros(len(near), int)
        for step, bound in enumerate(bounds):
            if not len(near):
                break
            span = slice(step * BATCH, (step + 1) * BATCH)
            equal = equal + (marks[near, span] == marks[i, span]).sum(axis=1)
            near, equal = near[equal >= bound], equal[equal >= bound]
        if len(near):
            shared = full.shared(i, near)
            near = near[100 * shared >= percent * (sizes[near] + sizes[i] - shared)]
            found += [(i, j) for j in near.tolist()]
            roots[np.isin(roots, roots[near])] = roots[i]
    return found


def _link(rows: DataFrame, kind: str, shingle: int, percent: int, miss: float, most: int) -> DataFrame:
    """Confirmed links (a, b) within every part of a unit.

    ``rows`` has (unit, part, guest, entry, root, signature, text).  A part holds its own rows
    in memory; guests from other parts pass by in blocks.
    """
    bounds = fewest_agreements(percent / 100, miss)

    def search(held: list[tuple], guests: list[tuple], entry_type: pa.DataType) -> pa.RecordBatch:
        entries, roots, marks, sets = zip(*held, *guests)
        codes = pa.array(roots).dictionary_encode().indices.to_numpy()
        found = link_sets(list(sets), np.frombuffer(b"".join(marks), np.uint16).reshape(len(marks), -1), codes, bounds, percent)
        return pa.RecordBatch.from_arrays([pa.array([entries[f[i]] for f in found], entry_type) for i in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, guests, weight, searched = None, [], [], 0, False
        for batch in batches:
            entry_type = batch.schema.field("entry").type
            places = zip(batch.column("unit").to_pylist(), batch.column("part").to_pylist())
            columns = (batch.column(c).to_pylist() for c in ("guest", "entry", "root", "signature"))
            for place, guest, entry, root, mark, own in zip(places, *columns, shingle_sets(batch.column("text"), shingle)):
                if place != now or weight > most and guest:
                    if len(held) + len(guests) > 1 and (guests or not searched):
                        yield search(held, guests, entry_type)
                    searched, guests, weight = True, [], 0
                    if place != now:
                        now, held, searched = place, [], False
                (guests if guest else held).append((entry, root, mark, own))
                weight += len(own) if guest else 0
        if len(held) + len(guests) > 1 and (guests or not searched):
            yield search(held, guests, entry_type)

    dealt = rows.repartition("unit", "part").sortWithinPartitions("unit", "part", "guest", "entry")
    return dealt.mapInArrow(run, f"a {kind}, b {kind}").where("a <> b")


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80,
    miss: float = 1e-6, most: int = 2_000_000,
) -> DataFrame:
    """(key, n_shingles, component_id, kept) of every row; a component is named after its least key.

    Sets are near if 100 * intersection >= ``percent`` * union.  ``miss`` bounds the
    probability of dropping a near pair at one look; ``most`` bounds the shingles of the
    sets that a task holds, a single longer text aside.
    """
    kind = documents.schema[key].dataType.simpleString()
    rows = stash(_with_sets(documents, key, text, shingle), "minhash-sets")
    equal = rows.where("n_shingles > 0").groupBy("d1", "d2").agg(F.min(key).alias("entry"), F.count(F.lit(1)).alias("n"))
    equal = stash(equal.where(F.col("entry").isNotNull() & (F.col("n") > 1)).drop("n"), "equal-sets")
    named = rows.join(equal, ["d1", "d2"], "left").withColumn("entry", F.coalesce("entry", key))
    banded = named.where(F.col(key) == F.col("entry")).select("entry", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("entry").alias("low"), F.max("entry").alias("high")).where("low <> high")
    members = stash(banded.join(shared.select("bucket", "low"), "bucket").distinct(), "shared-buckets")
    clouds = stash(connected_components(members, "entry", "low").withColumnRenamed("root", "cloud"), "clouds")
    marks = rows.where("n_shingles > 0").select(F.col(key).alias("entry"), "n_shingles", "signature")
    texts = documents.select(F.col(key).alias("entry"), F.col(text).alias("text"))
    # Rows that repeat a key pair each of its signatures with each of its texts, which loses no link.
    held = marks.join(clouds, F.col("entry") == F.col("node")).drop("node")
    held = stash(held.join(texts, "entry"), "candidates")
    weight = held.groupBy("cloud").agg(F.sum("n_shingles").alias("weight"))
    sized = held.select("entry", "cloud", "n_shingles").join(weight, "cloud")
    whole = sized.where(F.col("weight") <= most).select(F.xxhash64("cloud").alias("unit"), "entry", "n_shingles")
    parted = sized.where(F.col("weight") > most).join(members, "entry").select(F.col("bucket").alias("unit"), "entry", "n_shingles")
    units = stash(whole.unionAll(parted).distinct(), "units")

    def links(now: DataFrame, first: bool) -> DataFrame:
        size = now.groupBy("unit").agg(
            F.ceil(F.sum("n_shingles") / most).cast("int").alias("parts"), F.min("root").alias("least"), F.max("root").alias("greatest")
        ).where("least <> greatest" if first else "least <> greatest and parts > 1")
        own = F.pmod(F.xxhash64("entry"), F.col("parts")).cast("int")
        travels = F.col("root") == F.col("least") if first else F.col("root") != F.col("least")
        places = F.when(travels, F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array(own))
        dealt = now.join(size, "unit").select("unit", "entry", "root", own.alias("own"), F.explode(places).alias("part"))
        dealt = dealt.withColumn("guest", F.col("part") != F.col("own")).join(held.select("entry", "signature", "text"), "entry")
        return stash(_link(dealt, kind, shingle, percent, miss, most), "confirmed-links")

    found = links(units.withColumn("root", F.col("entry")), first=True)
    roots = connected_components(found, "a", "b")
    connected = units.join(roots, F.col("entry") == F.col("node"), "left").withColumn("root", F.coalesce("root", "entry"))
    more = links(connected.drop("node"), first=False)
    if not more.isEmpty():
        roots = connected_components(found.unionAll(more), "a", "b")
    component = F.coalesce("root", "entry")
    return named.join(roots, F.col("entry") == F.col("node"), "left").select(
        key, "n_shingles", component.alias("component_id"), F.coalesce(F.col(key) == component, F.lit(False)).alias("kept")
    )
