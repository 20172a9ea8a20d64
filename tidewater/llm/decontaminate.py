"""Benchmark decontamination: documents that contain passages of benchmark items.

This is a prefix-filtered set join between documents and windows of ``window``
consecutive item words.  A window counts only if all its words occur, so its
necessary prefix is its single rarest word: a document without that word
cannot contain the window.  Words are ranked by their count over all documents.
Where a document has the word, its position and the window's length fix the
only place where the window can lie; that place is then compared word by word.

Defined results: null and wordless texts have no words and no hits; a null item
id is written as ``null``; repeated rows get equal results; an empty benchmark
hits nothing; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import map_arrow
from tidewater.session import stash

# Bytes of words stay (A-Z as a-z), all others become spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def word_counts(documents: DataFrame, text: str, wanted: set[bytes]) -> dict[bytes, int]:
    """How often each of ``wanted`` occurs in all documents."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found: Counter = Counter()
        for value in batch.column(0).to_pylist():
            found.update(filter(wanted.__contains__, words_of(value)))
        return pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "n"]
        )

    counted = map_arrow(documents.select(text), count, "word binary, n bigint").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in counted.collect()}


class WindowIndex:
    """Item windows by their rarest word and its place in them."""

    def __init__(self, items: list[tuple[str, list[bytes]]], counts: dict[bytes, int], window: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        places: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
        for name, words in items:
            size = min(window, len(words))
            for start in range(len(words) - size + 1 if words else 0):
                here = words[start : start + size]
                self.items[b" ".join(here)].add(name)
                at = min(range(size), key=lambda i: (counts.get(here[i], 0), here[i], i))
                places[here[at]].add((at, size))
        self.places = {word: sorted(found) for word, found in places.items()}

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of ``words`` that are item windows, and the items they belong to."""
        spans, items = [], set()
        if self.places.keys().isdisjoint(words):
            return spans, items
        for i, word in enumerate(words):
            for at, size in self.places.get(word, ()):
                start = i - at
                if start < 0 or start + size > len(words):
                    continue
                if found := self.items.get(b" ".join(words[start : start + size])):
                    spans.append((start, start + size))
                    items |= found
        return spans, items


def _covered(spans: np.ndarray) -> int:
    """Number of positions inside any of the spans (start, end)."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.concatenate([[0], np.maximum.accumulate(spans[:, 1])[:-1]])
    return int(np.maximum(0, spans[:, 1] - np.maximum(spans[:, 0], reach)).sum())


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = 13, one_in: int = 20, keep: list[str] | None = None, block_chars: int = 50_000_000,
) -> DataFrame:
    """Add what each document shares with benchmark items to its columns.

    ``n_words``, ``n_hit`` (words inside a window of any item), ``items`` (ids of
    those items, sorted as text) and ``contaminated``: whether at least one word
    in ``one_in`` is hit.  Columns with these names are replaced; ``keep`` names
    the other columns to return (default: all).

    The benchmark is taken in blocks of about ``block_chars`` characters, each sent
    to every task.  A benchmark of more than one block takes a pass over the
    documents for each; findings are stored between passes.
    """
    size = benchmark.agg(F.sum(F.length(item_text))).first()[0] or 0
    blocks = -(-size // block_chars) or 1
    new = ["n_words", "n_hit", "items", "contaminated"]
    kept = [c for c in keep or documents.columns if c not in new]
    rows = documents.select(
        *kept,
        F.col(text).alias("_text"),
        F.lit(None).cast("array<int>").alias("_spans"),
        F.lit(None).cast("array<string>").alias("_items"),
    )
    names = rows.columns

    def fields(frame: DataFrame) -> str:
        return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in frame.schema.fields)

    for block in range(blocks):
        part = benchmark.where(F.coalesce(F.pmod(F.xxhash64(item_text), F.lit(blocks)), F.lit(0)) == block)
        part = part.select(F.coalesce(F.col(item).cast("string"), F.lit("null")), item_text)
        items = [(name, words_of(value)) for name, value in part.collect()]
        index = WindowIndex(items, word_counts(documents, text, {w for _, words in items for w in words}), window)
        last = block == blocks - 1

        def search(batch: pa.RecordBatch, index: WindowIndex = index, last: bool = last) -> pa.RecordBatch:
            n_words, all_spans, all_items = [], [], []
            for value, spans, items in zip(*(column.to_pylist() for column in batch.columns[-3:])):
                words = words_of(value)
                more, found = index.find(words)
                n_words.append(len(words))
                all_spans.append((spans or []) + [x for span in more for x in span])
                all_items.append(sorted(found.union(items or ())))
            items = pa.array(all_items, pa.list_(pa.string()))
            if not last:
                return pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(all_spans, pa.list_(pa.int32())), items], names)
            words = np.array(n_words, np.int64)
            hit = np.array([_covered(np.array(x).reshape(-1, 2)) if x else 0 for x in all_spans], np.int64)
            bad = (hit > 0) & (one_in * hit >= words)
            return pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], pa.array(words), pa.array(hit), items, pa.array(bad)], [*kept, *new]
            )

        if last:
            out = "n_words bigint, n_hit bigint, items array<string>, contaminated boolean"
            return map_arrow(rows, search, fields(rows.select(*kept)) + out)
        rows = stash(map_arrow(rows, search, fields(rows)[:-2]), "contamination")
