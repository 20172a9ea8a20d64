"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two neighbouring bytes that never occur side by side inside a vocabulary token
can never end up in one token, so the text may be cut between them.  Cuts
before single spaces divide a text into short chunks, the tokenizer's split
pattern divides a chunk into words, and the remaining certain cuts divide a word
into fragments.  Every fragment is encoded on its own and the token ids are put
end to end.  All new fragments of a batch are merged together, one merge of each
at a time, in numpy.  Chunks repeat, so their ids are remembered; the memory has a
fixed size and does not affect the result.

Defined results: a null text is encoded as an empty one, which has no tokens;
repeated rows get equal ids; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tidewater.llm.texts import flat_bytes, map_arrow, row_chunks

# The split pattern of the byte-level pre-tokenizer.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_WIDE_SPACE = regex.compile(r"\s\s|\A\s|\s\Z")
_REMEMBERED = 600_000  # chunks
_SHORT = 32  # bytes of a fragment that is merged together with others
_NEVER = np.iinfo(np.int32).max


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes, in
    order, for the characters from U+0100.
    """
    own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = sorted(set(range(256)) - set(own))
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes and decodes texts by the vocabulary and merges of a tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        model, before = parsed["model"], parsed["pre_tokenizer"]
        known = (model["type"], before["type"], before["add_prefix_space"], before.get("use_regex", True))
        if known != ("BPE", "ByteLevel", False, True) or parsed["normalizer"] or parsed["post_processor"]:
            raise ValueError("not a plain byte-level BPE tokenizer")
        alphabet, vocabulary = byte_alphabet(), model["vocab"]
        self.tokens = {i: bytes(alphabet[c] for c in token) for token, i in vocabulary.items()}
        self.singles = [vocabulary[c] for c, _ in sorted(alphabet.items(), key=lambda pair: pair[1])]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (k, vocabulary[a + b]) for k, (a, b) in enumerate(merges)}
        pairs = np.array([(a << 32 | b, rank, new) for (a, b), (rank, new) in self.merges.items()])
        self.pairs = pairs[np.argsort(pairs[:, 0])].T.copy()
        self.certain_cut = np.ones((256, 256), bool)
        for token in self.tokens.values():
            for pair in zip(token, token[1:]):
                self.certain_cut[pair] = False
        self.added = {}
        for token in parsed["added_tokens"]:
            if token["single_word"] or token["lstrip"] or token["rstrip"]:
                raise ValueError(f"unsupported added token: {token['content']}")
            self.added[token["content"]] = np.uint32(token["id"]).tobytes()
            self.tokens[token["id"]] = token["content"].encode()
        longest_first = sorted(self.added, key=len, reverse=True)
        self.marks = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})") if self.added else None
        self.chunks: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Column of ``pairs`` of each pair of ids, -1 for pairs that don't merge."""
        wanted = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs[0], wanted), self.pairs.shape[1] - 1)
        return np.where(self.pairs[0][at] == wanted, at, -1)

    def _merge_short(self, ids: np.ndarray) -> np.ndarray:
        """Merge all rows of ``ids`` (fragments, bytes) at once; unused places end up as -1.

        As in any BPE, the pair of the earliest merge goes first, the leftmost
        of equals.
        """
        done = np.full(ids.shape, -1, np.int64)
        row = np.arange(len(ids))
        at = np.where((ids[:, 1:] >= 0), self._ranks(ids[:, :-1], np.maximum(ids[:, 1:], 0)), -1)
        places = np.arange(ids.shape[1])
        while len(row):
            rank = np.where(at >= 0, self.pairs[1][at], _NEVER)
            best = rank.argmin(axis=1)
            every = np.arange(len(row))
            active = rank[every, best] < _NEVER
            done[row[~active]] = ids[~active]
            row, ids, at, best = row[active], ids[active], at[active], best[active]
            every = np.arange(len(row))
            new = self.pairs[2][at[every, best]]
            # Everything right of the merged pair moves one place to the left.
            ids = np.where(places > best[:, None], np.pad(ids[:, 1:], ((0, 0), (0, 1)), constant_values=-1), ids)
            ids[every, best] = new
            at = np.where(places[:-1] > best[:, None], np.pad(at[:, 1:], ((0, 0), (0, 1)), constant_values=-1), at)
            for left in (best - 1, best):
                ok = (left >= 0) & (left < at.shape[1])
                ok[ok] = ids[every[ok], left[ok] + 1] >= 0
                edge = (left >= 0) & (left < at.shape[1]) & ~ok
                at[every[edge], left[edge]] = -1
                at[every[ok], left[ok]] = self._ranks(ids[every[ok], left[ok]], ids[every[ok], left[ok] + 1])
        return done

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The ids of one long fragment, with a heap of candidate pairs over a linked list."""
        after, back, merges = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1)), self.merges
        heap = [(merges[p][0], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in merges]
        heapify(heap)
        while heap:
            _, i, left, right = heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue  # one of the two has been merged meanwhile
            ids[i], ids[j] = merges[left, right][1], -1
            after[i] = after[j]
            if after[j] >= 0:
                back[after[j]] = i
            for a, b in ((back[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (ids[a], ids[b]) in merges:
                    heappush(heap, (merges[ids[a], ids[b]][0], a, ids[a], ids[b]))
        return [x for x in ids if x >= 0]

    def _learn(self, chunks: list[str]) -> None:
        """Encode ``chunks`` together and remember their ids."""
        words = [_SPLIT.findall(chunk) for chunk in chunks]
        raw = [word.encode() for found in words for word in found]
        data = np.frombuffer(b"".join(raw), np.uint8)
        if not len(data):
            self.chunks.update(dict.fromkeys(chunks, b""))
            return
        first = np.zeros(len(data), bool)
        first[1:] = self.certain_cut[data[:-1], data[1:]]
        word_ends = np.cumsum([len(word) for word in raw])
        first[0] = True
        first[word_ends[:-1]] = True
        starts = np.flatnonzero(first)
        sizes = np.diff(starts, append=len(data))
        singles = np.array(self.singles)
        ids = np.full(len(data), -1, np.int64)  # each fragment's ids begin at its first byte
        ids[starts[sizes == 1]] = singles[data[starts[sizes == 1]]]
        shortest = 2
        for longest in (4, 8, 16, _SHORT):
            pick = np.flatnonzero((sizes >= shortest) & (sizes <= longest))
            shortest = longest + 1
            place = np.arange(longest)
            for begin in range(0, len(pick), 50_000):
                some = pick[begin : begin + 50_000]
                inside = place < sizes[some, None]
                spots = starts[some, None] + place
                found = np.where(inside, singles[np.take(data, spots, mode="clip")], -1)
                ids[spots[inside]] = self._merge_short(found)[inside]
        for k in np.flatnonzero(sizes > _SHORT):
            found = self._merge_long(singles[data[starts[k] : starts[k] + sizes[k]]].tolist())
            ids[starts[k] : starts[k] + len(found)] = found
        used = ids >= 0
        before = np.concatenate([[0], np.cumsum(used)])
        counts = np.cumsum([len(found) for found in words])
        ends = 4 * before[np.concatenate([[0], word_ends])[counts]]
        out, begin = ids[used].astype(np.uint32).tobytes(), 0
        for chunk, end in zip(chunks, ends.tolist()):
            self.chunks[chunk] = out[begin:end]
            begin = end

    def _cut(self, text: str) -> list[str]:
        """The chunks of a text, cut before every single space between other characters."""
        # Runs of white space are split by what follows them, so those stay whole.
        first, *rest = _LONE_SPACE.split(text) if _WIDE_SPACE.search(text) else text.split(" ")
        return [first, *map(" ".__add__, rest)]

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; an added token's own text becomes that token."""
        if len(self.chunks) > _REMEMBERED:
            self.chunks.clear()
        cut = []
        for text in texts:
            pieces = self.marks.split(text) if self.marks and self.marks.search(text) else [text]
            cut.append([c for p in pieces for c in ([p] if p in self.added else self._cut(p))])
        self.chunks.update(self.added)
        if new := set().union(*cut).difference(self.chunks):
            self._learn(list(new))
        return [np.frombuffer(b"".join(map(self.chunks.__getitem__, chunks)), np.uint32) for chunks in cut]

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


# A space between two characters that are no white space.
_LONE_SPACE = regex.compile(r"(?<=\S) (?=\S)")
_ENCODERS: dict[str, Encoder] = {}


def load_definition(path: str) -> bytes:
    """A tokenizer file, packed so that it can travel with the tasks."""
    with open(path, "rb") as file:
        return zlib.compress(file.read())


def encoder(definition: bytes) -> Encoder:
    """The encoder of a packed definition, kept with its memory by the Python process."""
    name = hashlib.sha256(definition).hexdigest()
    if name not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[name] = Encoder(zlib.decompress(definition).decode())
    return _ENCODERS[name]


def encode_documents(
    documents: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", digests: bool = False
) -> DataFrame:
    """(key, n_tokens, ids, decoded) of every row.

    With ``digests``, the token ids (as little-endian unsigned 32-bit
    integers) and the decoded text (as UTF-8) are given as SHA-256 in
    ``ids_sha256`` and ``decoded_sha256`` instead.
    """
    definition = load_definition(tokenizer)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = encoder(definition)
        counts, ids_out, decoded_out = [], [], []
        for first, last in row_chunks(flat_bytes(batch.column(1))[1], 4_000_000):
            texts = [value or "" for value in batch.column(1)[first:last].to_pylist()]
            for ids in coder.encode_batch(texts):
                decoded = coder.decode(ids)
                counts.append(len(ids))
                ids_out.append(hashlib.sha256(ids.astype("<u4")).hexdigest() if digests else ids.astype(np.int32))
                decoded_out.append(hashlib.sha256(decoded.encode()).hexdigest() if digests else decoded)
        columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_out, ids_type), pa.array(decoded_out, pa.string())]
        return pa.RecordBatch.from_arrays(columns, names)

    ids_type = pa.string() if digests else pa.list_(pa.int32())
    names = [key, "n_tokens", *(("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded"))]
    kind = documents.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, n_tokens bigint, {names[2]} {'string' if digests else 'array<int>'}, {names[3]} string"
    return map_arrow(documents.select(key, text), run, schema)
