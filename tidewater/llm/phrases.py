"""Lempel-Ziv phrase fingerprints: document likeness in the sense of compression.

A text is parsed from left to right into the phrases that an LZ78 compressor
would put into its dictionary: each phrase is the shortest string that is not in
the dictionary yet.  Texts that compress well together share many phrases.  The
fingerprint keeps the ``KEPT`` least hashes of a text's phrase set, and the
likeness of two fingerprints estimates the share of phrases that both texts have
among those of either; for sets of up to ``KEPT`` phrases it is exact.

Defined results: a null text is empty; an empty text has an empty fingerprint, which
is like another empty one (1) and unlike any other (0); equal texts have equal
fingerprints; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import map_arrow, scramble

KEPT = 64
_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def _parse(text: str, known: set[str], phrase: str = "") -> tuple[list[str], str]:
    """New phrases of ``text``, added to ``known``, and the unfinished phrase at its end."""
    new = []
    for char in text:
        phrase += char
        if phrase not in known:
            known.add(phrase)
            new.append(phrase)
            phrase = ""
    return new, phrase


def _hashes(phrases: list[str]) -> np.ndarray:
    """The ``KEPT`` least 32-bit hashes of different phrases, sorted."""
    if not phrases:
        return np.zeros(0, np.uint32)
    codes = np.frombuffer("".join(phrases).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, phrases), np.int64, len(phrases))
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    found = np.add.reduceat((codes + np.uint64(1)) * _POWERS[place % len(_POWERS)], starts)
    return least((scramble(found) >> np.uint64(32)).astype(np.uint32))


def least(hashes: np.ndarray) -> np.ndarray:
    if len(hashes) > 4 * KEPT:
        # Equal hashes are rare, so a few more than needed hold enough different ones.
        few = np.unique(np.partition(hashes, 2 * KEPT)[: 2 * KEPT])
        if len(few) >= KEPT:
            return few[:KEPT]
    return np.unique(hashes)[:KEPT]


class Parsed:
    """A text's fingerprint, and what is needed to replace the text's end."""

    def __init__(self, text: str, tail: int = 0):
        """``tail``: number of characters at the end that may be replaced later."""
        self.text, self.cut = text, len(text) - tail
        self.known: set[str] = set()
        head, self.open = _parse(text[: self.cut], self.known)
        self.head = _hashes(head)
        self.new, _ = _parse(text[self.cut :], self.known, self.open)
        self.hashes = least(np.concatenate([self.head, _hashes(self.new)]))

    def replaced(self, end: str) -> tuple[str, np.ndarray]:
        """The text with another end, and its fingerprint; the common part isn't parsed again."""
        self.known.difference_update(self.new)
        new, _ = _parse(end, self.known, self.open)
        self.new = new
        return self.text[: self.cut] + end, least(np.concatenate([self.head, _hashes(new)]))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1, of two fingerprints."""
    a, b = set(a.tolist()), set(b.tolist())
    union = sorted(a | b)[:KEPT]
    return len(a.intersection(b, union)) / len(union) if union else 1.0


def as_text(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def _in_order(documents: DataFrame, key: str, text: str, block_rows: int, most_blocks: int) -> DataFrame:
    """(block, guest, key, text), sorted by key in blocks of neighbours.

    Every block ends with a guest, the first row of the next block, so each row
    is followed by its successor; the last block's guest is the very first row.
    """
    ids = documents.select(key)
    blocks = max(1, min(most_blocks, ids.count() // block_rows))
    spread = ids.repartitionByRange(blocks, key).groupBy(F.spark_partition_id()).agg(F.min(key).alias("first"))
    starts = np.array(sorted({row[1] for row in spread.collect() if row[1] is not None} or {0}), np.int64)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = batch.column(0).fill_null(int(starts[0])).to_numpy(zero_copy_only=False)
        block = np.maximum(np.searchsorted(starts, keys, side="right") - 1, 0)
        # Rows below the first start can't be; a null key sorts into the first block.
        first = np.flatnonzero(starts[block] == keys)
        rows = np.concatenate([np.arange(len(keys)), first])
        blocks = np.concatenate([block, (block[first] - 1) % len(starts)])
        guest = np.arange(len(rows)) >= len(keys)
        taken = batch if not len(first) else pa.RecordBatch.from_arrays([c.take(pa.array(rows)) for c in batch.columns], names)
        return pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(guest), *taken.columns], ["block", "guest", *names])

    names = [key, text]
    placed = map_arrow(documents.select(key, text), place, f"block bigint, guest boolean, `{key}` bigint, `{text}` string")
    return placed.repartition("block").sortWithinPartitions("block", "guest", key, text)


def compare_with_edits(
    documents: DataFrame, key: str = "doc_id", text: str = "text", edit: int = 4, block_rows: int = 2_000,
    most_blocks: int = 20_000,
) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare both with each other.

    The edit replaces the last ``1 / edit`` of the characters by the first as many
    of the next document in key order (of the first document, after the last).
    Returns key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited (likeness to the edited text) and near_next (to the next document).
    Keys are integers; rows with equal keys follow each other by their text.
    """
    names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = pa.schema(
        [(key, pa.int64()), ("n_chars", pa.int64()), *((n, pa.string()) for n in names[2:5]), *((n, pa.float64()) for n in names[5:])]
    )

    def finish(number: int, now: Parsed, following: Parsed) -> tuple:
        end = following.text[: len(now.text) - now.cut]
        edited, hashes = now.replaced(end) if end != now.text[now.cut :] else (now.text, now.hashes)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        near = likeness(now.hashes, hashes), likeness(now.hashes, following.hashes)
        return number, len(now.text), digest, as_text(now.hashes), as_text(hashes), *near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = None  # the row that waits for its successor
        for batch in batches:
            out = []
            for block, guest, number, value in zip(*(column.to_pylist() for column in batch.columns)):
                if guest and (earlier is None or earlier[0] != block):
                    continue  # a further row with the guest's key
                parsed = Parsed(value or "", len(value or "") // edit)
                if earlier is not None and earlier[0] == block:
                    out.append(finish(*earlier[1:], parsed))
                earlier = None if guest else (block, number, parsed)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

    types = {"int64": "bigint", "string": "string", "double": "double"}
    return _in_order(documents, key, text, block_rows, most_blocks).mapInArrow(
        run, ", ".join(f"`{f.name}` {types[str(f.type)]}" for f in schema)
    )
