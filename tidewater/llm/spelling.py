"""Spelling variants: words one code point apart, found with a two-way FM-index.

Two words are near if one inserted, deleted or replaced code point turns one into the
other.  Such an error lies in one half of a word, so the other half matches exactly.  A
search starts at the outer end of the exact half and goes on across the other half with
one error.  The index over the delimited words is read from right to left, and the index
over the reversed words gives the search from left to right.

An interval of suffix ranks stands for all places where the part read so far occurs.
Reading one more code point narrows it by two rank lookups, and an empty interval ends
the branch.  All words of an index block are searched side by side in numpy.

Words meet in a task only if they share an exact half, so each task indexes a small part
of the vocabulary.  An index block holds a bounded number of words; words that share a
half but lie in different blocks are searched in every one of these blocks.

Defined results: null texts have no words, a null key counts as empty text in the
checksum, and an empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import map_arrow
from tidewater.session import stash

BLOCK = 20_000  # words of one index block
_END = 1  # code of the delimiter; 0 ends the text


class FmIndex:
    """Suffix ranks over words written one after another, each behind and before a delimiter."""

    def __init__(self, words: list[str]):
        text = "\n" + "\n".join(words) + "\n"
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.alphabet = np.unique(points)  # the delimiter comes first
        codes = np.append(np.searchsorted(self.alphabet, points) + _END, 0)
        order = _suffixes(codes)
        self.last = last = codes[order - 1]
        self.size = len(self.alphabet) + 1
        counts = np.bincount(codes, minlength=self.size)
        self.before = np.cumsum(counts) - counts
        # Places of every code in the transform, one run for each code, for rank lookups by bisection.
        span = len(codes) + 1
        self.span, self.places = span, np.sort(last.astype(np.int64) * span + np.arange(len(codes)))
        self.starts = np.searchsorted(self.places, np.arange(self.size) * span)
        self.word_at = np.cumsum(codes == _END)[order] - 1  # word that begins behind a delimiter

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Codes of code points; -1 for those outside the alphabet."""
        at = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == points, at + _END, -1)

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after reading ``code`` to the left of what is read."""
        known = np.maximum(code, 0)
        begin = self.before[known] - self.starts[known]
        low = begin + np.searchsorted(self.places, known * self.span + low)
        high = begin + np.searchsorted(self.places, known * self.span + high)
        return low, np.where(code < 0, low, high)


    def letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(interval, code) for every letter that occurs to the left of an interval."""
        count = high - low
        wide = np.flatnonzero(count > self.size)
        slim = np.flatnonzero(count <= self.size)
        count = count[slim]
        ranks = np.repeat(low[slim] - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
        seen = np.unique(np.repeat(slim, count) * self.size + self.last[ranks])
        every = np.arange(_END + 1, self.size)
        at = np.concatenate([seen // self.size, np.repeat(wide, len(every))])
        code = np.concatenate([seen % self.size, np.tile(every, len(wide))])
        return at[code > _END], code[code > _END]


def _suffixes(codes: np.ndarray) -> np.ndarray:
    """The order of all suffixes, by doubling the compared length."""
    rank, width = codes.astype(np.int64), 1
    while True:
        later = np.zeros(len(rank), np.int64)
        later[:-width] = rank[width:] + 1
        key = rank * (len(rank) + codes.max() + 2) + later
        order = np.argsort(key, kind="stable")
        fresh = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
        rank = np.empty(len(rank), np.int64)
        rank[order] = fresh
        if fresh[-1] == len(rank) - 1:
            return order
        width *= 2


def near_by_tail(index: FmIndex, queries: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(query, word of the index) for words one error apart whose error lies before the exact tail.

    The tail of a query of n code points has n // 2 of them, so two tails never overlap.
    """
    lengths = np.array([len(q) for q in queries])
    points = np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32)
    codes, offsets = index.codes(points), np.cumsum(lengths) - lengths
    # A state: query, code points of it still to read, errors so far, interval.
    query = np.arange(len(queries))
    low, high = index.extend(np.zeros(len(query), np.int64), np.full(len(query), index.span - 1), np.full(len(query), _END))
    left, wrong = lengths.copy(), np.zeros(len(query), bool)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(query):
        # All code points are read: with one error the word must begin here.
        ready = (left == 0) & wrong
        a, b = index.extend(low[ready], high[ready], np.full(int(ready.sum()), _END))
        hits = b - a
        ranks = np.repeat(a - np.cumsum(hits) + hits, hits) + np.arange(int(hits.sum()))
        found.append((np.repeat(query[ready], hits), index.word_at[ranks]))
        # One error may come before the code point read next, the first included.
        free = np.flatnonzero(~wrong & (left <= lengths[query] - lengths[query] // 2))
        each, added = index.letters(low[free], high[free])
        each = free[each]
        a, b = index.extend(low[each], high[each], added)
        replaced = left[each] > 0
        replaced[replaced] = codes[offsets[query[each[replaced]]] + left[each[replaced]] - 1] != added[replaced]
        parts = [(query[each], left[each], a, b), (query[each][replaced], left[each][replaced] - 1, a[replaced], b[replaced])]
        drop = free[left[free] > 0]
        parts.append((query[drop], left[drop] - 1, low[drop], high[drop]))
        go = np.flatnonzero(left > 0)
        a, b = index.extend(low[go], high[go], codes[offsets[query[go]] + left[go] - 1])
        errors = np.concatenate([np.ones(sum(len(p[0]) for p in parts), bool), wrong[go]])
        parts.append((query[go], left[go] - 1, a, b))
        query, left, low, high = (np.concatenate(x) for x in zip(*parts))
        keep = low < high
        query, left, low, high, wrong = query[keep], left[keep], low[keep], high[keep], errors[keep]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _halves(words: DataFrame) -> DataFrame:
    """(half, backward, indexed, word) rows that bring all words sharing an exact half together.

    ``backward`` rows hold reversed words, so that the exact half is always the tail.  An
    indexed word stands under every tail length that a word one code point longer or
    shorter may have.
    """
    sides = words.select(
        F.explode(F.array(F.struct(F.lit(False).alias("backward"), F.col("word")),
                          F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("word")))).alias("s")
    ).select("s.*").withColumn("n", F.length("word"))
    tail = F.floor(F.col("n") / 2).cast("int")
    lengths = F.array_distinct(F.array(*[F.floor((F.col("n") + more) / 2).cast("int") for more in (-1, 0, 1)]))
    roles = F.concat(
        F.transform(lengths, lambda k: F.struct(F.lit(True).alias("indexed"), k.alias("k"))),
        F.array(F.struct(F.lit(False).alias("indexed"), tail.alias("k"))),
    )
    rows = sides.select("backward", "word", "n", F.explode(roles).alias("r"))
    return rows.select(F.expr("right(word, r.k)").alias("half"), "backward", "r.indexed", "word")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for every ordered pair of distinct ``word`` values one code point apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def search(indexed: list[str], asked: list[str], backward: bool) -> pa.RecordBatch:
            query, hit = near_by_tail(FmIndex(indexed), asked)
            pairs = {(asked[q], indexed[w]) for q, w in zip(query.tolist(), hit.tolist())}
            turn = slice(None, None, -1) if backward else slice(None)
            out = [(q[turn], w[turn]) for q, w in pairs if q != w]
            return pa.RecordBatch.from_arrays([pa.array([p[i] for p in out], pa.string()) for i in (0, 1)], ["word", "near"])

        # Rows come by direction and half, the indexed words of a half before those that ask.
        blocks: list[list[str]] = [[]]
        asked: list[str] = []
        now: tuple = (None, None)
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("backward", "half", "indexed", "word"))
            for backward, half, is_indexed, word in zip(*columns):
                if (backward, half) != now:
                    if now[0] is not None and (backward != now[0] or len(blocks) > 1 or len(blocks[0]) >= BLOCK):
                        for block in blocks:
                            if block and asked:
                                yield search(block, asked, now[0])
                        blocks, asked = [[]], []
                    now = (backward, half)
                if is_indexed:
                    if len(blocks[-1]) >= 2 * BLOCK:
                        blocks.append([])
                    blocks[-1].append(word)
                else:
                    asked.append(word)
                    if len(asked) >= 4 * BLOCK:  # a half that so many words share
                        for block in blocks:
                            yield search(block, asked, now[0])
                        asked = []
        for block in blocks:
            if block and asked:
                yield search(block, asked, now[0])

    dealt = _halves(words).repartition("backward", "half").sortWithinPartitions("backward", "half", F.col("indexed").desc(), "word")
    return dealt.mapInArrow(run, "word string, near string").distinct()


def corpus_words(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shortest: int = 7, fewest: int = 2, slip: int = 31
) -> DataFrame:
    """(word, n): the words of all texts, in lower case for A-Z, with their number of occurrences.

    Where the checksum of document and word is a multiple of ``slip``, one code point is
    left out of the word, which plants known misspellings; 0 turns this off.
    """
    runs = re.compile("[A-Za-zÀ-ÿ]{%d,}" % shortest)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        total: Counter = Counter()
        for doc, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            # Lower case in UTF-8 bytes changes A-Z alone.
            found = runs.findall((body or "").encode().lower().decode())
            total.update(found)
            begin = zlib.crc32(f"{'' if doc is None else doc}:".encode())
            for word in set(found) if slip else ():
                h = zlib.crc32(word.encode(), begin)
                if h % slip == 0:
                    n = found.count(word)
                    total[word] -= n
                    if len(word) > shortest:
                        total[word[: h % len(word)] + word[h % len(word) + 1 :]] += n
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], ["word", "n"])

    counts = map_arrow(documents.select(key, text), count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for words with their counts ``n``.

    ``form`` is the most frequent near word if it occurs ``times`` as often; ``root`` is the
    last word on the way from form to form.  Counts grow along that way, so it ends.
    """
    words = stash(words.select("word", "n"), "words")
    pairs = near_words(words.select("word"))
    near = pairs.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    # The greatest count, then the least word: order by the negative count.
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best")
    )
    out = words.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    strong = F.col("form_n") >= times * F.col("n")
    out = stash(out.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(strong, F.col("best.near")).alias("form"), F.when(strong, F.col("form_n")).alias("form_n"),
    ), "forms")
    links = out.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        # Every word skips to the root of its root, which halves the way left.
        ahead = links.select(F.col("word").alias("at"), F.col("root").alias("next"))
        moved = links.join(ahead, F.col("root") == F.col("at"), "left")
        moved = stash(moved.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("went")), "roots")
        links = moved.select("word", "root")
        if moved.where("went").isEmpty():
            break
    return out.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))
