"""Arrow text columns as flat numpy bytes, sampling of labelled rows, and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space, and tab to carriage return.
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"


def crc_fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo ``folds`` (null key: null)."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def map_arrow(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str
) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``, a narrow step without a shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (out := function(batch)) is not None:
                yield out

    return df.mapInArrow(run, schema)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and the n + 1 offsets of its rows.

    Nulls are empty.  Nothing is copied unless the column holds nulls.
    """
    column = column.fill_null("") if column.null_count else column
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    ends = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def row_chunks(ends: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows (from, to) of at most ``most`` bytes; a longer row is a run of its own."""
    start = 0
    while start < len(ends) - 1:
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, side="right")) - 1)
        yield start, stop
        start = stop


def sample_labelled(df: DataFrame, key: str, label: str, classes: list, most: int) -> DataFrame:
    """At most ``most`` rows of each class, chosen by the hash of their key.

    The choice reads only the key and label columns; the rows are then
    fetched by their keys, of which there are at most ``most`` per class.
    """
    small = df.select(key, label)
    picks = None
    for value in classes:
        pick = small.where(F.col(label) == F.lit(value)).orderBy(F.xxhash64(key), key).limit(most).select(key)
        picks = pick if picks is None else picks.unionAll(pick)
    keys = [row[0] for row in picks.collect()] if picks is not None else []
    return df.where(F.col(key).isin(keys)) if keys else df.limit(0)


def _mixer(seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    values = rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    base = np.uint64(0x9E3779B97F4A7C15)
    return values, np.cumprod(np.full(1 << 12, base, np.uint64), dtype=np.uint64)


_VALUES, _POWERS = _mixer(7)


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit numbers, so that any bits of the result can serve as a key."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end) of ``data``, with A-Z read as a-z.

    The spans are in order and do not overlap.  Equal spans have equal
    hashes; two of n different spans collide with a chance of about n^2 / 2^65.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    shift = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(shift, lengths)
    inside = data[within + np.repeat(starts, lengths)]
    parts = _VALUES[inside] * _POWERS[within & (len(_POWERS) - 1)]
    if lengths.max() > len(_POWERS):  # a later lap must not look like an earlier one
        parts ^= (within >> 12).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    return scramble(np.add.reduceat(parts, shift) + lengths.astype(np.uint64))


def word_spans(data: np.ndarray, ends: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``, and the number of words of each row.

    ``breaks`` (256 booleans) marks the bytes between words; a row's end
    also ends a word.
    """
    inside = ~breaks[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = ends[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, ends))
    return starts, np.flatnonzero(last) + 1, counts


def byte_set(members: bytes) -> np.ndarray:
    """256 booleans, true for the bytes in ``members``."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table
