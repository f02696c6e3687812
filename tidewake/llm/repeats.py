"""Find and remove byte strings that an earlier document already has.

The suffixes of all texts are ordered only as deep as a repeat must be long, by
passes from the most significant digit on, and a suffix leaves as soon as its
group shows whether it repeats:

1. Of every ``LENGTH`` bytes one position, the anchor, is chosen by content (the
   smallest hash of the ``DIGIT``-byte strings within), so equal strings choose
   equal anchors. The first digit is the string at the anchor, the second all
   that surrounds it within reach. Where both agree with an earlier document,
   everything around the anchor repeats; where no other document has the first,
   nothing does.
2. Only suffixes whose first digit is shared while the surroundings differ, such
   as the ends of a copied passage, are ordered by all ``LENGTH`` bytes. For them
   the surroundings travel themselves, and each string in them is one more digit.
   Equal groups are exactly the repeated strings.

Digits are compared by hashes of 64 bits each, two for every string. They travel
packed by buckets of their first digit; what a group of documents repeats within
itself is settled there, so a common passage sends one entry for each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewake.llm.tasks import map_stream, whole_runs

#: Bytes of a repeat, of the first digit, and how far an anchor's surroundings reach before it.
LENGTH, DIGIT = 50, 20
REACH = LENGTH - DIGIT
#: Text bytes that a task hashes at a time.
TOGETHER = 1 << 18
#: Text bytes whose anchors share a bucket, on average.
BUCKET = 1 << 24
#: Stands for a null document id, which counts as the last.
LAST = (1 << 63) - 1

_VALUES = np.random.default_rng(3).integers(0, 1 << 63, 257, np.uint64) * np.uint64(2) + np.uint64(1)
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of two hashes."""
    h = a * _A
    h += b
    h ^= h >> np.uint64(29)
    h *= _B
    h ^= h >> np.uint64(32)
    return h


def _least(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    n = 1
    while 2 * n <= width:
        x = pick(x[:-n], x[n:])
        n *= 2
    return pick(x[: len(x) - (width - n)], x[width - n :]) if n < width else x


@dataclass
class Hashed:
    """Several texts in one line, parted by gaps, with their anchors."""

    line: np.ndarray  # bytes; 256 in the gaps
    starts: np.ndarray  # of each text
    ends: np.ndarray
    anchors: np.ndarray  # positions
    owner: np.ndarray  # text of each anchor
    digit: np.ndarray  # hash of the string at each anchor
    around: np.ndarray  # hash of all bytes within reach of each anchor


def hashed(texts: list[bytes]) -> Hashed:
    """Choose the anchors of some texts and hash what stands there."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + LENGTH) - sizes
    ends = starts + sizes
    inside = np.zeros(int(ends[-1]) + 2 * LENGTH, np.int8)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends, -1)
    line = np.full(len(inside), 256, np.int16)
    line[np.cumsum(inside, dtype=np.int8).astype(bool)] = np.frombuffer(b"".join(texts), np.uint8)
    sixteen = _VALUES[line]
    for n in (1, 2, 4, 8):
        sixteen = _mixed(sixteen[:-n], sixteen[n:])
    digits = _mixed(sixteen[:-4], sixteen[4:])
    least = _least(digits, REACH + 1, np.minimum)
    valid = np.zeros(len(least) + 1, np.int8)
    long = sizes >= LENGTH
    np.add.at(valid, starts[long], 1)
    np.add.at(valid, ends[long] - LENGTH + 1, -1)
    least *= np.cumsum(valid[:-1], dtype=np.int8).astype(np.uint64)
    # An anchor is the smallest of some LENGTH bytes around it.
    most = _least(np.concatenate([np.zeros(REACH, np.uint64), least]), REACH + 1, np.maximum)
    anchors = np.flatnonzero((most == digits[: len(most)]) & (most > 0))
    around = sixteen[anchors - REACH]
    for ahead in range(16 - REACH, LENGTH, 16):
        around = _mixed(around, sixteen[anchors + ahead])
    owner = np.searchsorted(starts, anchors, side="right") - 1
    return Hashed(line, starts, ends, anchors, owner, digits[anchors], around)


def _groups(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut into groups of about ``TOGETHER`` bytes, with their texts as bytes."""
    for batch in batches:
        start, size, texts = 0, 0, []
        for i, value in enumerate(batch.column(text)):
            texts.append((value.as_py() or "").encode("utf-8", "surrogatepass"))
            size += len(texts[-1])
            if size >= TOGETHER or i == batch.num_rows - 1:
                yield batch.slice(start, i + 1 - start), texts
                start, size, texts = i + 1, 0, []


_LONG = T.LongType()
PACKED = T.StructType([T.StructField("bucket", _LONG), T.StructField("entries", T.BinaryType())])
ENTRY = np.dtype([("first", "<u8"), ("second", "<u8"), ("doc", "<i8")])
#: An anchor with the strings around it: those inside the text, by bit, and the bytes.
DEEP = np.dtype([*ENTRY.descr, ("inside", "<u4"), ("bytes", "u1", (REACH + LENGTH,))])
#: What a document learns of its anchors: digits of those whose surroundings repeat
#: (state 1) or are to be ordered further (2), or the strings that repeat, by bit.
FOUND = T.StructType(
    [T.StructField("doc_id", _LONG), T.StructField("state", T.IntegerType()), T.StructField("digits", T.BinaryType()), T.StructField("strings", T.BinaryType())]
)


def _packed(entries: np.ndarray, bucket: np.ndarray) -> dict[str, object]:
    """Entries by bucket, column by column so that document ids and text compress."""
    order = np.lexsort((entries["doc"], bucket))
    entries, bucket = entries[order], bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=-1))
    parts = np.split(entries, starts[1:])[: len(starts)]
    return {"bucket": bucket[starts], "entries": [b"".join(p[c].tobytes() for c in p.dtype.names) for p in parts]}


def _unpacked(packed: list[bytes], kind: np.dtype) -> np.ndarray:
    parts = []
    for data in packed:
        part, at = np.empty(len(data) // kind.itemsize, kind), 0
        for c in kind.names:
            part[c] = np.frombuffer(data, kind[c], len(part), at)
            at += part[c].nbytes
        parts.append(part)
    return np.concatenate(parts)


def _bucket(digit: np.ndarray, buckets: int) -> np.ndarray:
    return ((digit >> np.uint64(8)) % np.uint64(buckets)).astype(np.int64)


def _anchored(h: Hashed, docs: np.ndarray, buckets: int) -> dict[str, object]:
    """Entries of the anchors of a group of documents.

    Of equal digits only the first document goes to the bucket of the digit.
    The others are known to repeat it, and go to buckets of their own, numbered
    from ``buckets`` on, so that they spread evenly.
    """
    order = np.lexsort((docs, h.around, h.digit))
    entries = np.empty(len(order), ENTRY)
    entries["first"], entries["second"], entries["doc"] = h.digit[order], h.around[order], docs[order]
    new = np.ones(len(entries), bool)
    new[1:] = entries[1:] != entries[:-1]
    entries = entries[new]
    repeated = _repeated(entries)
    bucket = np.where(repeated, buckets + entries["doc"] % buckets, _bucket(entries["first"], buckets))
    return _packed(entries, bucket)


def _deep(h: Hashed, docs: np.ndarray, chosen: np.ndarray, buckets: int) -> dict[str, object]:
    """Entries of chosen anchors with their surroundings."""
    at, owner = h.anchors[chosen], h.owner[chosen]
    entries = np.empty(len(at), DEEP)
    entries["first"], entries["second"], entries["doc"] = h.digit[chosen], h.around[chosen], docs[chosen]
    starts = at[:, None] - REACH + np.arange(REACH + 1)
    inside = (starts >= h.starts[owner][:, None]) & (starts + LENGTH <= h.ends[owner][:, None])
    entries["inside"] = (inside << np.arange(REACH + 1)).sum(axis=1)
    entries["bytes"] = h.line[at[:, None] + np.arange(-REACH, LENGTH)]
    return _packed(entries, _bucket(entries["first"], buckets))


def _repeated(entries: np.ndarray) -> np.ndarray:
    """Which of some sorted entries have the digits of an entry with a smaller document."""
    same = np.zeros(len(entries), bool)
    same[1:] = (entries["first"][1:] == entries["first"][:-1]) & (entries["second"][1:] == entries["second"][:-1])
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(entries))))
    return entries["doc"] > entries["doc"][head]


def _runs_of(column: np.ndarray) -> np.ndarray:
    """Where the runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]])) if len(column) else np.empty(0, np.int64)


def _by_two_digits(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries that repeat an earlier document, or share only their first digit with another, and their states."""
    entries = entries[np.lexsort((entries["doc"], entries["second"], entries["first"]))]
    state = np.where(_repeated(entries), 1, 2)
    heads = _runs_of(entries["first"])
    differ = np.ones(len(heads), bool)
    for c in ("second", "doc"):
        differ &= np.minimum.reduceat(entries[c], heads) != np.maximum.reduceat(entries[c], heads)
    keep = (state == 1) | np.repeat(differ, np.diff([*heads, len(entries)]))
    return entries[keep], state[keep]


def _by_all_bytes(entries: np.ndarray) -> np.ndarray:
    """For each entry, the strings around it that an earlier document has, by bit."""
    found = np.zeros(len(entries), np.uint32)
    for start in range(0, len(heads := _runs_of(entries["first"])), 1 << 13):
        part = slice(heads[start], [*heads, len(entries)][min(start + (1 << 13), len(heads))])
        level = _VALUES[entries["bytes"][part]]
        for n in (1, 2, 4, 8, 16):
            level = _mixed(level[:, :-n], level[:, n:])
        strings = _mixed(level[:, : REACH + 1], level[:, LENGTH - 32 : LENGTH - 32 + REACH + 1])
        places = np.arange(REACH + 1)
        strings = _mixed(strings, entries["first"][part][:, None] + places.astype(np.uint64) * _C)
        row, place = np.nonzero(entries["inside"][part][:, None] >> places.astype(np.uint32) & 1)
        keys, docs = strings[row, place], entries["doc"][part][row]
        order = np.lexsort((docs, keys))
        runs = _runs_of(keys[order])
        first = np.repeat(docs[order][runs], np.diff([*runs, len(order)]))
        again = order[docs[order] > first]
        np.bitwise_or.at(found, row[again] + part.start, np.uint32(1) << place[again].astype(np.uint32))
    return found


def _order(packed: DataFrame, buckets: int, kind: np.dtype) -> DataFrame:
    """What each document learns once the entries of all documents are ordered."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for table in whole_runs(batches, "bucket"):
            numbers = table["bucket"].to_numpy()
            edges = _runs_of(numbers)
            for start, stop in zip(edges, [*edges[1:], len(numbers)], strict=True):
                entries = _unpacked(table["entries"].slice(start, stop - start).to_pylist(), kind)
                strings = np.zeros(len(entries), np.uint32)
                if kind is DEEP:
                    entries = entries[np.argsort(entries["first"], kind="stable")]
                    strings = _by_all_bytes(entries)
                    entries, strings = entries[strings > 0], strings[strings > 0]
                    state = np.full(len(entries), 3)
                elif numbers[start] >= buckets:
                    state = np.ones(len(entries), np.int64)
                else:
                    entries, state = _by_two_digits(entries)
                    strings = np.zeros(len(entries), np.uint32)
                if not len(entries):
                    continue
                order = np.lexsort((state, entries["doc"]))
                entries, state, strings = entries[order], state[order], strings[order]
                rows = _runs_of(entries["doc"] * 4 + state)
                yield {
                    "doc_id": entries["doc"][rows],
                    "state": state[rows].astype(np.int32),
                    "digits": [d.tobytes() for d in np.split(entries["second"], rows[1:])],
                    "strings": [d.tobytes() if kind is DEEP else None for d in np.split(strings, rows[1:])],
                }

    return map_stream(packed.repartition("bucket").sortWithinPartitions("bucket"), FOUND, work)


def _of_state(state: int) -> Column:
    return F.transform(F.filter("told", lambda t: t["state"] == state), lambda t: t["digits"])


def _told(h: Hashed, digits: list[list[bytes] | None], strings: list[list[bytes] | None] | None = None) -> np.ndarray:
    """For each anchor what its own text was told of its digits: 0 for nothing, else the strings by bit or 1."""
    own = [np.frombuffer(b"".join(d or ()), "<u8") for d in digits]
    salt = np.arange(1, len(own) + 1).astype(np.uint64) * _C
    known = np.concatenate([_mixed(d, np.broadcast_to(s, d.shape)) for d, s in zip(own, salt, strict=True)])
    out = np.zeros(len(h.anchors), np.uint32)
    if len(known):
        value = np.ones(len(known), np.uint32) if strings is None else np.frombuffer(b"".join(b"".join(s or ()) for s in strings), "<u4")
        order = np.argsort(known)
        keys = _mixed(h.around, salt[h.owner])
        at = np.minimum(np.searchsorted(known[order], keys), len(known) - 1)
        out = np.where(known[order][at] == keys, value[order][at], out)
    return out


#: Results for each document, from its bytes and the start and end of every removed run.
KEPT = {"kept": (T.BinaryType(), lambda data, runs: without(data, runs))}


def without(data: bytes, runs: list[tuple[int, int]]) -> bytes:
    """The bytes outside some runs."""
    edges = [0, *(e for run in runs for e in run), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(docs: DataFrame, results: Mapping[str, tuple[T.DataType, Callable[[bytes, list[tuple[int, int]]], object]]] = KEPT) -> DataFrame:
    """Remove every byte inside a string of ``LENGTH`` bytes that also starts in a document of smaller doc_id.

    Texts are taken as UTF-8 and whole; strings are judged on the input, never
    cross documents, and may overlap. Returns doc_id and ``results`` for every
    row: by default the remaining bytes. Null and empty texts lose nothing, rows
    of equal doc_id do not count as earlier than each other, and a null doc_id
    counts as the last.
    """
    texts = docs.select(F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST)).alias("doc_id"), docs["text"])
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // BUCKET + 1

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for rows, data in _groups(batches, 1):
            h = hashed(data)
            yield _anchored(h, rows.column(0).to_numpy()[h.owner], buckets)

    # Gathered as one column, which both uses below read from the same shuffle.
    found = _order(map_stream(texts, PACKED, anchors), buckets, ENTRY).groupBy("doc_id")
    found = found.agg(F.collect_list(F.struct("state", "digits")).alias("told"))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for rows, data in _groups(batches, 1):
            h = hashed(data)
            chosen = np.flatnonzero(_told(h, rows.column(2).to_pylist()))
            yield _deep(h, rows.column(0).to_numpy()[h.owner], chosen, buckets)

    # Both joins send the texts by doc_id, which Spark does once.
    unsure = texts.join(found.select("doc_id", _of_state(2).alias("further")).where(F.size("further") > 0), "doc_id")
    deep = _order(map_stream(unsure, PACKED, surroundings), buckets, DEEP).groupBy("doc_id")
    deep = deep.agg(F.collect_list("digits").alias("digits"), F.collect_list("strings").alias("strings"))
    told = texts.join(found.select("doc_id", _of_state(1).alias("repeated")), "doc_id", "left").join(deep, "doc_id", "left")
    schema = T.StructType([T.StructField("doc_id", _LONG), *(T.StructField(c, t) for c, (t, _) in results.items())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for rows, data in _groups(batches, 1):
            out: dict[str, list] = {c: [] for c in results}
            for value, runs in zip(data, _runs(data, *(rows.column(k).to_pylist() for k in (2, 3, 4))), strict=True):
                for c, (_, result) in results.items():
                    out[c].append(result(value, runs))
            yield {"doc_id": [None if d == LAST else d for d in rows.column(0).to_pylist()]} | out

    return map_stream(told, schema, cut)


def _runs(data: list[bytes], repeated: list, digits: list, strings: list) -> list[list[tuple[int, int]]]:
    """Removed runs of each text."""
    out: list[list[tuple[int, int]]] = [[] for _ in data]
    known = [bool(r or d) for r, d in zip(repeated, digits, strict=True)]
    if not any(known):
        return out
    h = hashed([d if k else b"" for d, k in zip(data, known, strict=True)])
    depth = np.zeros(len(h.line) + 1, np.int64)
    sure = _told(h, repeated) > 0
    at, owner = h.anchors[sure], h.owner[sure]
    np.add.at(depth, np.maximum(h.starts[owner], at - REACH), 1)
    np.add.at(depth, np.minimum(h.ends[owner], at + LENGTH), -1)
    some = _told(h, digits, strings)
    row, place = np.nonzero(some[:, None] >> np.arange(REACH + 1, dtype=np.uint32) & 1)
    at = h.anchors[row] - REACH + place
    np.add.at(depth, at, 1)
    np.add.at(depth, at + LENGTH, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        i = int(np.searchsorted(h.starts, a, side="right")) - 1
        out[i].append((a - int(h.starts[i]), b - int(h.starts[i])))
    return out
