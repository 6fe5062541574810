"""Byte-level BPE with numpy matrices.

Texts are split into pieces by a pattern, and each distinct piece is encoded
once. Pieces of similar length share a padded matrix of token ids. In every
round each row merges its leftmost pair of lowest rank; ranks of pairs come from
a hash table, and rows without a pair to merge leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.llm.tables import map_text

#: How a text is split before merging; the vocabularies were made with this pattern.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int32(2**31 - 1)
#: Longer pieces are merged one by one with a heap, as a matrix takes a round per merge.
LONG_BYTES = 256
#: Distinct words a worker remembers, about.
CACHE = 150_000


class Encoder:
    """Token ids of texts for one table of ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.bytes = np.array([ranks.get(bytes([b]), _NONE) for b in range(256)], np.int32)
        pairs = {(ranks[t[:k]] << 32) | ranks[t[k:]]: r for t, r in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.size = 1 << max(4, (4 * len(pairs)).bit_length())
        self.keys, self.values = np.full(self.size, -1, np.int64), np.full(self.size, _NONE, np.int32)
        keys, values = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        self.probes = 0
        while len(keys):
            place = self._place(keys, self.probes)
            free = np.flatnonzero(self.keys[place] == -1)
            _, first = np.unique(place[free], return_index=True)
            won = free[first]
            self.keys[place[won]], self.values[place[won]] = keys[won], values[won]
            left = np.ones(len(keys), bool)
            left[won] = False
            keys, values, self.probes = keys[left], values[left], self.probes + 1
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, bytes | None] = {}

    def _place(self, keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return ((mixed >> np.uint64(24)).astype(np.int64) + probe) & (self.size - 1)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that two neighbours merge into, or a number above all ranks."""
        keys = (left.astype(np.int64) << 32) | right.astype(np.int64)
        place = self._place(keys, 0)
        out = np.where(self.keys[place] == keys, self.values[place], _NONE)
        open_ = np.flatnonzero((self.keys[place] != keys) & (self.keys[place] != -1))
        for probe in range(1, self.probes):
            if not len(open_):
                break
            place = self._place(keys[open_], probe)
            hit = self.keys[place] == keys[open_]
            out[open_[hit]] = self.values[place[hit]]
            open_ = open_[~hit & (self.keys[place] != -1)]
        return out

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit numbers."""
        out = [b""] * len(pieces)
        sizes = np.array([len(p) for p in pieces], np.int64)
        for i in np.flatnonzero(sizes > LONG_BYTES).tolist():
            out[i] = self._encode_long(pieces[i])
        low = 0
        for high in (1, 2, 4, 6, 8, 10, 12, 16, 24, 40, 80, LONG_BYTES):
            rows = np.flatnonzero((sizes > low) & (sizes <= high))
            for first in range(0, len(rows), 1 << 15):
                self._merge(rows[first:first + (1 << 15)], pieces, high, out)
            low = high
        return out

    def _merge(self, rows: np.ndarray, pieces: list[bytes], width: int, out: list[bytes]) -> None:
        raw = np.frombuffer(b"".join([pieces[i].ljust(width, b"\0") for i in rows.tolist()]), np.uint8)
        size = np.array([len(pieces[i]) for i in rows.tolist()])
        ids = self.bytes[raw].reshape(-1, width)
        rank = np.full((len(rows), width), _NONE, np.int32)
        at = np.arange(width)
        if width > 1:
            inside = at[None, 1:] < size[:, None]
            rank[:, :-1][inside] = self.pair_ranks(ids[:, :-1][inside], ids[:, 1:][inside])
        while len(rows):
            best = rank.argmin(axis=1)
            line = np.arange(len(rows))
            merged = rank[line, best]
            done = merged == _NONE
            if done.any():
                found, step = ids[done].astype("<u4").tobytes(), 4 * ids.shape[1]
                for k, (i, n) in enumerate(zip(rows[done].tolist(), size[done].tolist())):
                    out[i] = found[k * step:k * step + 4 * n]
                keep = ~done
                rows, ids, rank, size, best, merged = (x[keep] for x in (rows, ids, rank, size, best, merged))
                line = np.arange(len(rows))
                if not len(rows):
                    break
            # Everything after the merged pair moves one column to the left.
            source = np.minimum(at[None, :] + (at[None, :] > best[:, None]), ids.shape[1] - 1)
            ids, rank = np.take_along_axis(ids, source, 1), np.take_along_axis(rank, source, 1)
            ids[line, best] = merged
            size = size - 1
            rank[:, -1] = _NONE
            for side in (best - 1, best):
                fits = (side >= 0) & (side + 1 < size)
                here = np.flatnonzero(fits)
                rank[here, side[here]] = self.pair_ranks(ids[here, side[here]], ids[here, side[here] + 1])
                ends = np.flatnonzero((side >= 0) & ~fits)
                rank[ends, side[ends]] = _NONE
            width = int(size.max())
            ids, rank, at = ids[:, :width], rank[:, :width], at[:width]

    def _encode_long(self, piece: bytes) -> bytes:
        ids = self.bytes[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        first = self.pair_ranks(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != _NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids):
                    merged = self.ranks.get(self.tokens[ids[a]] + self.tokens[ids[b]])
                    if merged is not None:
                        heapq.heappush(heap, (merged, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, four bytes each.

        The pattern always splits before a space between two characters that are
        no white space. What stands between such spaces is looked up whole; texts
        with other white space beside a space are split by the pattern throughout.
        """
        out = []
        for low, high in _portions(texts):
            split = [t.split(" ") for t in texts[low:high]]
            if len(self.known) > CACHE:
                self.known.clear()
            self._learn(list(set().union(*split).difference(self.known)))
            ids: list[bytes | None] = []
            for parts in split:
                try:
                    ids.append(b"".join(map(self.known.__getitem__, parts[1:])))
                except TypeError:
                    ids.append(None)
            # What comes before the first space, or the whole text, takes the pattern.
            whole = [i is None or (len(p) > 1 and p[0][-1:].isspace()) for p, i in zip(split, ids)]
            rest = [text if w else p[0] for text, w, p in zip(texts[low:high], whole, split)]
            out += [r if w else r + i for r, w, i in zip(self._split_encode(rest), whole, ids)]
        return out

    def _learn(self, parts: list[str]) -> None:
        """Remember the ids of each part after a space, or None beside white space."""
        self.known.update(dict.fromkeys(parts))
        # Plain words are one piece each, which spares them the pattern.
        plain = [p for p in parts if p.isascii() and p.isalpha()]
        self.known.update(zip(plain, self.encode_pieces([b" " + p.encode() for p in plain])))
        safe = [p for p in parts if p and not (p.isascii() and p.isalpha()) and not p[0].isspace() and not p[-1].isspace()]
        self.known.update(zip(safe, self._split_encode([" " + p for p in safe])))

    def _split_encode(self, texts: list[str]) -> list[bytes]:
        split = [self.pattern.findall(t) for t in texts]
        pieces = list(set().union(*split))
        ids = dict(zip(pieces, self.encode_pieces([p.encode("utf-8", "replace") for p in pieces])))
        return [b"".join(map(ids.__getitem__, parts)) for parts in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _portions(texts: list[str], size: int = 1 << 21):
    """Ranges of texts of about ``size`` characters."""
    low = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= size:
            yield low, i + 1
            low, total = i + 1, 0
    if low < len(texts):
        yield low, len(texts)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A rank file (lines of a base64 token and its rank); its size is the vocabulary's."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first().content)


@lru_cache(maxsize=2)
def encoder(rank_file: bytes) -> Encoder:
    """The encoder of a rank file, made once in each worker."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return Encoder({base64.b64decode(token): int(rank) for token, rank in lines})


def tokenize(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
             digests: bool = False) -> DataFrame:
    """Return the id, ``n_tokens`` and ``ids``, or SHA-256 digests instead of ``ids``.

    The digests are ``ids_sha256`` (ids as little-endian unsigned 32-bit numbers)
    and ``decoded_sha256`` (the bytes decoded from them). Null and empty texts
    have no tokens. Repeated rows give repeated results; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks_path))

    def function(_ids: pa.Array, texts: pa.Array) -> dict:
        own = encoder(shared.value)
        counts, one, two, ends, parts = [], [], [], [0], []
        for ids in own.encode_texts([t or "" for t in texts.to_pylist()]):
            counts.append(len(ids) // 4)
            if digests:
                one.append(hashlib.sha256(ids).hexdigest())
                two.append(hashlib.sha256(own.decode(ids)).hexdigest())
            else:
                ends.append(ends[-1] + len(ids) // 4)
                parts.append(ids)
        if digests:
            return {"n_tokens": pa.array(counts, pa.int64()), "ids_sha256": one, "decoded_sha256": two}
        return {"n_tokens": pa.array(counts, pa.int64()), "ids": pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(parts), "<i4")))}

    text = T.StringType()
    fields = [("ids_sha256", text), ("decoded_sha256", text)] if digests else [("ids", T.ArrayType(T.IntegerType()))]
    return map_text(docs, function, [("n_tokens", T.LongType()), *fields], id_col, text_col,
                    finish=lambda: encoder(shared.value).known.clear(), rows_at_once=512)


def detokenize(tokens: DataFrame, ranks_path: str, ids_col: str = "ids", out: str = "text") -> DataFrame:
    """Add the text that each row's token ids stand for; null ids give null."""
    shared = tokens.sparkSession.sparkContext.broadcast(read_ranks(tokens.sparkSession, ranks_path))

    @F.pandas_udf("string")
    def decode(ids):
        own = encoder(shared.value)
        return ids.map(lambda x: None if x is None else own.decode(np.asarray(x, "<u4").tobytes()).decode("utf-8", "replace"))

    return tokens.withColumn(out, decode(F.col(ids_col)))
