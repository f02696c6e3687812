"""Byte-pair encoding and decoding with a word-end vocabulary.

A word is merged on a contiguous rank array: its parts and the merge ranks of
adjacent parts are held side by side, the smallest rank is found by a scan, the
boundary there is deleted and the two neighbouring ranks are looked up again.
Many short words are merged together, one in each line of the arrays. Scans
suit short words only; a word longer than the last of ``WIDTHS`` is merged from
a heap, which gives the same parts without quadratic time.

The vocabulary file is the JSON form of the ``tokenizers`` library, and ids
equal that library's for ``encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tidewake.llm.tasks import map_batches

#: Short words are merged together in arrays of these widths, in bytes.
WIDTHS = (8, 16, 32, 64, 256)
#: Bytes of short words that the arrays hold at a time; small arrays stay in the cache.
CELLS = 1 << 17
#: Characters of text whose new words are merged together.
TOGETHER = 1_000_000
#: Distinct words whose ids one Python worker remembers.
REMEMBERED_WORDS = 200_000
_NO_MERGE = 1 << 60
# str.split() also splits at these four separators, which are not white space
# in the vocabulary's split pattern.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class WordBpe(dict):
    """A codec; as a dict it maps a stretch of text without white space to its ids."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"] or ""
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        ids = np.array([(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in merges], np.int64)
        self.size = max(self.vocab.values()) + 1
        self.merged = ids[:, 2]
        self.by_pair = {(a, b): rank for rank, (a, b) in enumerate(ids[:, :2].tolist())}
        pairs = ids[:, 0] * self.size + ids[:, 1]
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        # Ids of single bytes inside a word and at its end.
        self.inner = np.array([self.vocab[s] for s in byte_symbols()], np.int64)
        self.last = np.array([self.vocab[s + self.end] for s in byte_symbols()], np.int64)
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "|\n")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in (self.vocab | self.special).items()}

    def learn(self, stretches: set[str]) -> None:
        """Find and remember the ids of stretches not seen before."""
        if len(self) + len(stretches) > REMEMBERED_WORDS:
            self.clear()
        new = list(stretches.difference(self))
        if not new:
            return
        plain = unicodedata.normalize("NFC", "\n".join(new))
        # lower() turns a final capital sigma into another letter than its own
        # lower case; the vocabulary takes characters one by one.
        plain = "".join(map(str.lower, plain)) if "Σ" in plain else plain.lower()
        words = self.split.findall(plain + "\n")
        distinct = list({*words} - {"\n"})
        ids = dict(zip(distinct, self.merge(distinct), strict=True))
        found = map(ids.get, words)  # None ends a stretch
        for stretch in new:
            joined = next(found) or ()
            while joined and (more := next(found)):
                joined += more
            self[stretch] = joined

    def merge(self, words: list[str]) -> list[tuple[int, ...]]:
        """Ids of each word by repeated merges of its adjacent pair of lowest rank."""
        encoded = [w.encode("utf-8") for w in words]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        out: list[tuple[int, ...]] = [()] * len(words)
        shorter = 0
        for width in WIDTHS:
            rows = np.flatnonzero((sizes > shorter) & (sizes <= width))
            shorter = width
            for at in range(0, len(rows), CELLS // width):
                self._merge_short(encoded, sizes, rows[at : at + CELLS // width], width, out)
        for row in np.flatnonzero(sizes > shorter):
            out[row] = self._merge_long(encoded[row])
        return out

    def _merge_short(
        self, encoded: list[bytes], sizes: np.ndarray, rows: np.ndarray, width: int, out: list[tuple[int, ...]]
    ) -> None:
        """Merge words of at most ``width`` bytes, one word in each line of the arrays."""
        if not len(rows):
            return
        left = sizes[rows]
        columns = np.arange(width + 1)
        parts = np.full((len(rows), width + 1), -1, np.int64)
        parts[columns < left[:, None]] = self.inner[np.frombuffer(b"".join([encoded[r] for r in rows]), np.uint8)]
        lines = np.arange(len(rows))
        parts[lines, left - 1] = self.last[[encoded[r][-1] for r in rows]]
        ranks = np.full((len(rows), width + 1), _NO_MERGE, np.int64)
        ranks[:, :-1] = self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            i = ranks.argmin(axis=1)
            lowest = ranks[lines, i]
            live = lowest < _NO_MERGE
            if not live.all():
                done = ~live
                flat = parts[done][columns < left[done, None]].tolist()
                start = 0
                for row, n in zip(rows[done].tolist(), left[done].tolist(), strict=True):
                    out[row] = tuple(flat[start : start + n])
                    start += n
                rows, left, parts, ranks, i, lowest = (x[live] for x in (rows, left, parts, ranks, i, lowest))
                lines = np.arange(len(rows))
                if not len(rows):
                    return
            # Delete the boundary after part i: what stands right of it moves up.
            moved = columns[:-1] > i[:, None]
            np.copyto(parts[:, :-1], parts[:, 1:].copy(), where=moved)
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=moved | (columns[:-1] == i[:, None]))
            left = left - 1
            parts[lines, left] = -1
            parts[lines, i] = self.merged[lowest]
            ranks[lines, i] = self.rank(parts[lines, i], parts[lines, i + 1])
            before = np.flatnonzero(i)
            j = i[before]
            ranks[before, j - 1] = self.rank(parts[before, j - 1], parts[before, j])

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge ranks of pairs of ids; ``_NO_MERGE`` where none applies."""
        keys = np.where((a < 0) | (b < 0), -1, a * self.size + b)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.order[at], _NO_MERGE)

    def _merge_long(self, word: bytes) -> tuple[int, ...]:
        """Merge a long word from a heap of its adjacent pairs."""
        parts: list[int] = [*self.inner[list(word[:-1])].tolist(), int(self.last[word[-1]])]
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        rank = self.by_pair.get
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if (r := rank((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue  # one of the two has been merged since
            parts[i], parts[j] = int(self.merged[r]), -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (r := rank((parts[left], parts[right]))) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return tuple(p for p in parts if p >= 0)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; a null text counts as empty."""
        if not text:
            return []
        if self.special_split and "<" in text and self.special_split.search(text):
            return [
                i
                for part in self.special_split.split(text)
                for i in ([self.special[part]] if part in self.special else self.encode(part))
            ]
        return list(chain.from_iterable(self.look_up([self.stretches(text)])[0]))

    def stretches(self, text: str) -> list[str]:
        """The parts of a text between white space."""
        return [s for s in _WHITE_SPACE.split(text) if s] if _SEPARATORS.search(text) else text.split()

    def look_up(self, texts: list[list[str]]) -> list[list[tuple[int, ...]]]:
        """Ids of the stretches of several texts; new ones are merged together."""
        self.learn(set(chain.from_iterable(texts)))
        return [list(map(self.__getitem__, stretches)) for stretches in texts]

    def encode_many(self, texts: list[str | None]) -> Iterator[list[int]]:
        """Ids of each text in turn, merging the new words of many texts at once."""
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text or "")
            if size >= TOGETHER or i == len(texts) - 1:
                group = texts[start : i + 1]
                plain = [not t or "<" not in t for t in group]
                found = iter(self.look_up([self.stretches(t or "") for t, p in zip(group, plain, strict=True) if p]))
                for t, p in zip(group, plain, strict=True):
                    yield list(chain.from_iterable(next(found))) if p else self.encode(t)
                start, size = i + 1, 0

    def decode(self, ids: list[int]) -> str:
        """Tokens joined by spaces: this vocabulary defines no other decoding."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The codec of one vocabulary file, loaded once in each Python worker."""
    return WordBpe(path)


Coded = Callable[[list[int], str], object]
#: Results of the codec itself: the ids of a text, and the text decoded from them.
IDS_AND_TEXT: Mapping[str, tuple[T.DataType, Coded]] = {
    "ids": (T.ArrayType(T.IntegerType()), lambda ids, decoded: ids),
    "decoded": (T.StringType(), lambda ids, decoded: decoded),
}


def encode_and_decode(
    docs: DataFrame,
    vocabulary: str,
    keep: list[str],
    results: Mapping[str, tuple[T.DataType, Coded]] = IDS_AND_TEXT,
    text: str = "text",
) -> DataFrame:
    """Encode every text and decode its ids again.

    Returns the columns in ``keep`` and one column for each entry of
    ``results``: a type and a function of (ids, decoded text). By default those
    are the ids and the decoded text; digests and counts can be asked for
    instead, so that long results need not leave the task. Null and empty texts
    give no ids and an empty decoded text. Rows keep their number, repeated
    rows and other columns do not matter, and names in ``results`` win over
    equal names in ``keep``.
    """
    keep = [c for c in keep if c not in results]
    schema = T.StructType([*(docs.schema[c] for c in keep), *(T.StructField(c, t) for c, (t, _) in results.items())])
    source = docs.select(*keep, docs[text].alias("_text"))

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        codec = word_bpe(vocabulary)
        out: dict[str, list] = {c: [] for c in results}
        for ids in codec.encode_many(batch.column(len(keep)).to_pylist()):
            decoded = codec.decode(ids)
            for c, (_, result) in results.items():
                out[c].append(result(ids, decoded))
        return {c: batch.column(i) for i, c in enumerate(keep)} | out

    return map_batches(source, schema, work)
