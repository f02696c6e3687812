"""Near-duplicate texts by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found over anchor points. The 64 bits
are cut into three blocks; with at most five differing bits in all, one block
differs in one bit at most. In each block the anchors are a covering code: the
(15,11) Hamming code on the first 15 bits, every value on the rest, so that
each block lies within one bit of an anchor. A fingerprint is sent to every
anchor within that radius plus the one bit that may differ, and compared there
with the fingerprints whose nearest anchor it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewake.llm.components import components
from tidewake.llm.tasks import map_batches, map_stream, pairs_in_runs, smallest_linked, whole_runs
from tidewake.operators.lineage import cut_lineage

SEED = 42
#: First bit and width of each block.
BLOCKS = ((0, 21), (21, 21), (42, 22))
CODED = 15
#: Differing bits for which the blocks guarantee a meeting.
MOST_BITS = 5


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text's word shingles; 0 without words.

    Letters A-Z are lowered and words end at ASCII white space. A text with
    fewer words than a shingle counts as one shingle. A bit is set if more than
    half of the shingles' hashes, repeats included, have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_digest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(last), 1 << 14):
        stops = last[at : at + (1 << 14)]
        digests = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[at : at + len(stops)].tolist(), stops, strict=True)])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def _syndrome(bits: int) -> int:
    """Which of the 15 coded bits to flip to reach the code (1-15), or 0."""
    s = 0
    for i in range(CODED):
        if bits >> i & 1:
            s ^= i + 1
    return s


def _flips(width: int) -> list[np.ndarray]:
    """For each syndrome, the bit flips that lead to an anchor within two bits; the nearest anchor is first."""
    out: list[list[int]] = [[] for _ in range(CODED + 1)]
    for n in range(3):
        for places in combinations(range(width), n):
            flip = sum(1 << p for p in places)
            out[_syndrome(flip & ((1 << CODED) - 1))].append(flip)
    # The nearest anchor leaves the bits that are not coded as they are.
    return [np.array(sorted(f, key=lambda x: (x.bit_count(), x >> CODED != 0)), np.int64) for f in out]


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, anchor and whether it is the row's nearest, for every anchor that a fingerprint is sent to."""
    syndromes = np.array([_syndrome(b) for b in range(1 << CODED)], np.int64)
    rows, keys, nearest = [], [], []
    for k, (first, width) in enumerate(BLOCKS):
        bits = (prints >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
        syndrome = syndromes[bits & ((1 << CODED) - 1)]
        for s, flips in enumerate(_flips(width)):
            at = np.flatnonzero(syndrome == s)
            rows.append(np.repeat(at, len(flips)))
            keys.append((bits[at, None] ^ flips).ravel() | k << 32)
            nearest.append(np.tile(np.arange(len(flips)) == 0, len(at)))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(nearest)


PRINT = T.StructField("print", T.LongType())


def add_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Return (doc_id, print): the fingerprint of each text as a signed long."""
    source = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    schema = T.StructType([T.StructField("doc_id", T.LongType()), PRINT])

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
        return {"doc_id": batch.column(0), "print": prints.view(np.int64)}

    return map_batches(source, schema, work)


def link_fingerprints(prints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints of (print, id) differing in at most ``bits`` bits.

    Fingerprints must be distinct. Within an anchor a chain of links is replaced
    by links to its first member, so their number stays below that of the rows.
    """
    if not 0 <= bits <= MOST_BITS:
        raise ValueError(f"at most {MOST_BITS} differing bits can be found")
    sent = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("away", T.BooleanType()), PRINT, T.StructField("id", T.LongType())])

    def send(batch: pa.RecordBatch) -> dict[str, object]:
        rows, keys, nearest = anchors(batch.column(0).to_numpy().view(np.uint64))
        take = pa.array(rows)
        return {"anchor": keys, "away": ~nearest, "print": batch.column(0).take(take), "id": batch.column(1).take(take)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for table in whole_runs(batches, "anchor"):
            values = table["print"].to_numpy().view(np.uint64)
            left, right = [], []
            for i, j in pairs_in_runs(table["anchor"].to_numpy(), ~table["away"].to_numpy()):
                near = np.flatnonzero(np.bitwise_count(values[i] ^ values[j]) <= bits)
                left.append(i[near])
                right.append(j[near])
            if left:
                ids = table["id"].to_numpy()
                first = smallest_linked(len(ids), np.concatenate(left), np.concatenate(right))
                linked = np.flatnonzero(first != np.arange(len(ids)))
                yield {"a": ids[linked], "b": ids[first[linked]]}

    met = map_batches(prints.select("print", "id"), sent, send).repartition("anchor").sortWithinPartitions("anchor", "away")
    return map_stream(met, T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())]), compare)


def near_duplicates(docs: DataFrame, shingle: int = 4, bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``bits`` differing bits.

    Returns one row for each input row: doc_id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest doc_id of the group. Texts without
    words, null ones too, have fingerprint zero and are linked like any other.
    A null doc_id is grouped but never names a group, unless the group has no
    other. Repeated rows are kept.
    """
    prints = cut_lineage(add_fingerprints(docs, shingle))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("id")).where("id is not null")
    groups = components(link_fingerprints(distinct, bits))
    named = distinct.join(groups, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "print", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
