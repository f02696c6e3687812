"""Byte-level byte-pair encoding and decoding with a file of merge ranks.

A text is split into pieces by a pattern, and each piece is merged by itself.
New pieces are sorted into buckets by length and laid out as the rows of padded
matrices. In each round every row merges its leftmost pair of lowest rank, so
every row loses one column and the matrix stays rectangular when it is
compacted. Pair ranks come from a hash table held in arrays. A piece longer than
the last bucket is merged from a heap, which avoids quadratic time.

Ids equal those of the ``tiktoken`` library for the same ranks and pattern,
without special tokens.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewake.llm.tasks import map_batches

#: How the vocabulary's texts are cut into pieces; published with the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longest piece of each bucket, in bytes.
BUCKETS = (4, 8, 12, 16, 24, 32, 64, 128, 256)
#: Matrix cells merged at a time; small matrices stay in the cache.
CELLS = 1 << 17
#: Pieces that are looked up together; a long text takes several turns.
TOGETHER = 200_000
#: Distinct pieces whose ids one Python worker remembers.
REMEMBERED_PIECES = 200_000
_NO_MERGE = np.int32(2**31 - 1)


class PairRanks:
    """Merge rank of each pair of ids, in an open-addressed hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> None:
        bits = (4 * len(ranks)).bit_length()
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.ranks = np.full(1 << bits, _NO_MERGE, np.int32)
        keys = self._keys(left, right)
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.ranks[slots[placed]] = ranks[placed]
            keys, ranks, slots = keys[~placed], ranks[~placed], (slots[~placed] + 1) & self.mask

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of many pairs; ``_NO_MERGE`` where a pair never merges."""
        keys = self._keys(left, right)
        slots = self._slots(keys)
        held = self.keys[slots]
        found = np.where(held == keys, self.ranks[slots], _NO_MERGE)
        open_ = np.nonzero((held != keys) & (held >= 0))
        keys, slots = keys[open_], slots[open_]
        while len(keys):
            slots = (slots + 1) & self.mask
            held = self.keys[slots]
            hit = held == keys
            found[tuple(axis[hit] for axis in open_)] = self.ranks[slots[hit]]
            on = ~hit & (held >= 0)
            open_ = tuple(axis[on] for axis in open_)
            keys, slots = keys[on], slots[on]
        return found


class ByteBpe(dict):
    """A codec; as a dict it maps each piece seen so far to its ids."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, "rb") as f:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.padding = max(self.tokens) + 1
        self.bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        rank = self.ranks.get
        pairs = [
            (a, b, r)
            for token, r in self.ranks.items()
            for cut in range(1, len(token))
            if (a := rank(token[:cut])) is not None and (b := rank(token[cut:])) is not None
        ]
        self.pairs = PairRanks(*np.array(pairs, np.int32).T)
        self.split = regex.compile(PATTERN)

    def learn(self, pieces: set[str]) -> None:
        """Find and remember the ids of pieces not seen before."""
        if len(self) + len(pieces) > REMEMBERED_PIECES:
            self.clear()
        new = list(pieces.difference(self))
        self.update(zip(new, self.merge([p.encode("utf-8") for p in new]), strict=True))

    def merge(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Ids of each piece."""
        out = [(self.ranks[p],) if p in self.ranks else () for p in pieces]
        sizes = np.array([0 if ids else len(p) for p, ids in zip(pieces, out, strict=True)], np.int64)
        shorter = 0
        for longest in BUCKETS:
            rows = np.flatnonzero((sizes > shorter) & (sizes <= longest))
            shorter = longest
            for at in range(0, len(rows), CELLS // longest):
                self._merge_rows(pieces, sizes, rows[at : at + CELLS // longest], longest, out)
        for row in np.flatnonzero(sizes > shorter):
            out[row] = self._merge_long(pieces[row])
        return out

    def _merge_rows(self, pieces: list[bytes], sizes: np.ndarray, rows: np.ndarray, width: int, out: list[tuple[int, ...]]) -> None:
        """Merge the pieces of one bucket, one in each row of a matrix; the last column is always padding."""
        left = sizes[rows]
        parts = np.full((len(rows), width + 1), self.padding, np.int32)
        parts[np.arange(width + 1) < left[:, None]] = self.bytes[np.frombuffer(b"".join([pieces[r] for r in rows]), np.uint8)]
        ranks = self.pairs.find(parts[:, :-1], parts[:, 1:])
        while True:
            lines = np.arange(len(rows))
            at = ranks.argmin(axis=1)
            lowest = ranks[lines, at]
            live = lowest < _NO_MERGE
            if not live.all():
                done = ~live
                ids = parts[done]
                ids = ids[ids != self.padding].tolist()
                ends = np.cumsum(left[done]).tolist()
                for row, start, end in zip(rows[done].tolist(), [0, *ends], ends, strict=False):
                    out[row] = tuple(ids[start:end])
                rows, left, parts, ranks, at, lowest = (x[live] for x in (rows, left, parts, ranks, at, lowest))
                if not len(rows):
                    return
                lines = np.arange(len(rows))
            parts[lines, at] = lowest  # a token's rank is its id
            columns = np.arange(parts.shape[1])
            parts = parts[columns != at[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[columns[:-1] != at[:, None]].reshape(len(rows), -1)
            ranks[lines, at] = self.pairs.find(parts[lines, at], parts[lines, at + 1])
            inner = np.flatnonzero(at)
            i = at[inner]
            ranks[inner, i - 1] = self.pairs.find(parts[inner, i - 1], parts[inner, i])
            left = left - 1

    def _merge_long(self, piece: bytes) -> tuple[int, ...]:
        """Merge one long piece; the heap holds ``rank << 40 | position`` of its pairs."""
        parts = self.bytes[np.frombuffer(piece, np.uint8)]
        n = len(parts)
        rank_at = self.pairs.find(parts, np.append(parts[1:], self.padding))
        heap = [r << 40 | i for i, r in enumerate(rank_at.tolist()) if r < _NO_MERGE]
        heapq.heapify(heap)
        parts, rank_at = parts.tolist(), rank_at.tolist()
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        token, rank = self.tokens, self.ranks.get
        while heap:
            r, i = divmod(heapq.heappop(heap), 1 << 40)
            if rank_at[i] != r:
                continue  # one of the two has been merged since
            j = after[i]
            parts[i], parts[j], rank_at[j] = r, -1, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0:
                    pair = rank(token[parts[k]] + token[parts[after[k]]]) if after[k] < n else None
                    rank_at[k] = -1 if pair is None else pair
                    if pair is not None:
                        heapq.heappush(heap, pair << 40 | k)
        return tuple(p for p in parts if p >= 0)

    def encode_many(self, texts: list[str | None]) -> Iterator[list[int]]:
        """Ids of each text in turn; new pieces of many short texts are merged together."""
        held: list[list[str]] = []
        size = 0
        for text in texts:
            if len(text or "") > TOGETHER:
                yield from self._look_up(held)
                held, size = [], 0
                found = (m.group() for m in self.split.finditer(text))
                yield list(chain.from_iterable(ids for part in iter(lambda: list(islice(found, TOGETHER)), []) for ids in self._look_up([part])))
                continue
            held.append(self.split.findall(text or ""))
            size += len(held[-1])
            if size >= TOGETHER:
                yield from self._look_up(held)
                held, size = [], 0
        yield from self._look_up(held)

    def _look_up(self, texts: list[list[str]]) -> Iterator[list[int]]:
        self.learn(set(chain.from_iterable(texts)))
        for pieces in texts:
            yield list(chain.from_iterable(map(self.__getitem__, pieces)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The codec of one rank file, loaded once in each Python worker."""
    return ByteBpe(path)


Result = tuple[T.DataType, Callable[[list[int], bytes], object]]
#: Results of the codec itself: the ids of a text, and the bytes decoded from them.
IDS_AND_BYTES: Mapping[str, Result] = {
    "ids": (T.ArrayType(T.IntegerType()), lambda ids, decoded: ids),
    "decoded": (T.BinaryType(), lambda ids, decoded: decoded),
}


def encode_and_decode(
    docs: DataFrame, vocabulary: str, keep: list[str], results: Mapping[str, Result] = IDS_AND_BYTES, text: str = "text"
) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns the columns in ``keep`` and one column for each entry of
    ``results``: a type and a function of (ids, decoded bytes). Digests can be
    asked for instead of the ids themselves, so that long results need not
    leave the task. Null and empty texts give no ids and no bytes. Every input
    row gives one row, repeated ones too; an empty table gives an empty one.
    Other columns are ignored, and a name in ``results`` wins over an equal one
    in ``keep``.
    """
    keep = [c for c in keep if c not in results]
    schema = T.StructType([*(docs.schema[c] for c in keep), *(T.StructField(c, t) for c, (t, _) in results.items())])

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        codec = byte_bpe(vocabulary)
        out: dict[str, list] = {c: [] for c in results}
        for ids in codec.encode_many(batch.column(len(keep)).to_pylist()):
            decoded = codec.decode(ids)
            for c, (_, result) in results.items():
                out[c].append(result(ids, decoded))
        return {c: batch.column(i) for i, c in enumerate(keep)} | out

    return map_batches(docs.select(*keep, docs[text].alias("_text")), schema, work)
