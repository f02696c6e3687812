"""Near-duplicate embeddings within a label.

Vectors that may be close meet in the buckets of several hash tables: a table
applies two random rotations and takes the largest coordinate of each. Only
codes go to the buckets: the signs of a vector after one more random rotation,
its coordinates there in four bits each, and correction factors. Counting common
bits gives an unbiased estimate of every inner product together with its
confidence bound. Vectors whose bound reaches the threshold with any other of
their bucket are fetched, such pairs are computed exactly, and only exact values
make links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewake.llm.components import components
from tidewake.llm.tasks import map_batches, map_stream, pairs_in_runs, smallest_linked, whole_runs
from tidewake.llm.vectors import matrix, rotations, unit, usable
from tidewake.operators.lineage import cut_lineage

#: Chance that a pair right at the threshold shares no bucket; closer pairs are missed far less.
MISS = 0.001
#: Half-width of the confidence bound in standard units of the estimate.
SURE = 4.0
#: Rows of one bucket that are compared in one piece.
PIECE = 2048
#: Bits of a coordinate in a code, and numbers stored after the bits.
PLANES, FACTORS = 4, 5


def table_count(dim: int, threshold: float) -> int:
    """Hash tables that keep the chance to miss a pair at ``MISS``, whatever the dimension.

    How often a rotation leaves both vectors the same largest coordinate is
    counted on random pairs at the threshold.
    """
    rng, met, n = np.random.default_rng(3), 0, 1024
    for _ in range(16):
        a, b = rng.standard_normal((2, n, dim))
        b -= a * ((a * b).sum(axis=1) / (a * a).sum(axis=1))[:, None]
        b *= (np.linalg.norm(a, axis=1) / np.maximum(np.linalg.norm(b, axis=1), 1e-300))[:, None]
        b = threshold * a + math.sqrt(max(0.0, 1 - threshold**2)) * b
        top = np.abs(a).argmax(axis=1)
        met += int(((top == np.abs(b).argmax(axis=1)) & (a[np.arange(n), top] * b[np.arange(n), top] > 0)).sum())
    share = min((max(met, 1) / (16 * n)) ** 2, 1 - 1e-9)
    return math.ceil(math.log(MISS) / math.log1p(-share))


def bucket_keys(units: np.ndarray, tables: int) -> np.ndarray:
    """For each vector its bucket in every table."""
    n, dim = units.shape
    keys = np.zeros((n, tables), np.int64)
    for k, rotation in enumerate(rotations(dim, 2 * tables, 7)):
        turned = units @ rotation
        top = np.abs(turned).argmax(axis=1)
        keys[:, k // 2] = keys[:, k // 2] * 2 * dim + 2 * top + (turned[np.arange(n), top] > 0)
    return keys


def encode(units: np.ndarray) -> pa.Array:
    """One binary code for each unit vector: sign bits, four planes of coordinate bits, then factors."""
    n, dim = units.shape
    turned = units @ rotations(dim, 1, 11)[0]
    signs = turned > 0
    low = turned.min(axis=1, initial=0)
    step = np.maximum(turned.max(axis=1, initial=0) - low, 1e-300) / 15
    # One random shift for each coordinate keeps rounding free of bias.
    levels = np.clip((turned - low[:, None]) / step[:, None] + np.random.default_rng(13).random(dim), 0, 15).astype(np.uint8)
    bits = np.zeros((n, 1 + PLANES, -(-dim // 64) * 64), bool)
    bits[:, 0, :dim] = signs
    for plane in range(PLANES):
        bits[:, 1 + plane, :dim] = levels >> plane & 1
    factors = np.stack([np.abs(turned).sum(axis=1) / np.sqrt(dim), low, step, levels.sum(axis=1), np.full(n, dim)], axis=1)
    lines = np.concatenate([np.packbits(bits, axis=2).reshape(n, -1), factors.view(np.uint8).reshape(n, -1)], axis=1)
    return pa.array([line.tobytes() for line in lines], pa.binary())


class Codes:
    """Codes made by ``encode``, compared by counting bits."""

    def __init__(self, codes: pa.ChunkedArray) -> None:
        lines = np.frombuffer(b"".join(codes.to_pylist()), np.uint64).reshape(len(codes), -1)
        words = lines[:, :-FACTORS].reshape(len(codes), 1 + PLANES, -1)
        self.signs, self.planes = words[:, 0], words[:, 1:]
        self.factor, self.low, self.step, self.levels, dim = np.ascontiguousarray(lines[:, -FACTORS:]).view(np.float64).T
        self.dim = dim[0]
        self.ones = np.bitwise_count(self.signs).sum(axis=1, dtype=np.int64)
        self.spread = np.maximum(0, 1 - self.factor**2) / max(1, self.dim - 1)

    def at_most(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Upper confidence bounds of the inner products of rows i and j."""
        signs, common = self.signs[j], np.zeros(len(i))
        for plane in range(PLANES):
            common += np.bitwise_count(self.planes[i, plane] & signs).sum(axis=1, dtype=np.int64) * float(1 << plane)
        product = self.low[i] * (2 * self.ones[j] - self.dim) + self.step[i] * (2 * common - self.levels[i])
        # Rounding adds at most a quarter of a squared step to the variance.
        error = SURE * np.sqrt(self.spread[j] + self.step[i] ** 2 / 4)
        return (product / np.sqrt(self.dim) + error) / self.factor[j]


def link_vectors(rows: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    ``rows`` has vec_id, embedding and label. Returns one row for each input
    row: vec_id, n_links (other vectors linked directly), component_id (the
    smallest vec_id reachable) and kept (whether that is its own). Null labels
    and vectors that are null, zero, of another length than most, or hold null
    or non-finite components link with nothing. Equal vectors are taken
    together, repeated rows count as vectors of their own, and a null vec_id
    never names a component.
    """
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    good = usable(rows.where("label is not null and vec_id is not null"), "embedding")
    same = [F.xxhash64(F.lit(k), "embedding").alias(f"same{k}") for k in (1, 2)]
    groups = ["label", "same1", "same2"]
    distinct = cut_lineage(
        good.select("vec_id", "embedding", "label", *same)
        .groupBy(*groups)
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    linked = _links(distinct, threshold)
    counts = linked.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "id")
    found = (
        distinct.select(*groups, "id", "copies")
        .join(counts, "id", "left")
        .join(components(linked.select("a", "b")), "id", "left")
        .select(*groups, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component"))
    )
    known = good.select("vec_id", "label", *same).join(found, groups).select("vec_id", "links", "component")
    alone = rows.join(known.select("vec_id").distinct(), "vec_id", "left_anti")
    every = known.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return every.select(
        "vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _links(distinct: DataFrame, threshold: float) -> DataFrame:
    """Partial link counts of distinct vectors, and links (a, b) that join what is linked."""
    first = distinct.select(F.size("embedding")).first()
    tables = table_count(first[0], threshold) if first else 1
    long = T.LongType()
    placed = T.StructType([T.StructField("id", long), distinct.schema["label"], T.StructField("table", long), T.StructField("key", long)])

    def place(batch: pa.RecordBatch) -> dict[str, object]:
        keys = bucket_keys(unit(matrix(batch.column(2))), tables)
        rows = np.repeat(np.arange(len(keys)), tables)
        take = pa.array(rows)
        return {"id": batch.column(0).take(take), "label": batch.column(1).take(take), "table": np.tile(np.arange(tables), len(keys)), "key": keys.ravel()}

    met = map_batches(distinct.select("id", "label", "embedding"), placed, place)
    met = met.select("id", "table", F.xxhash64("label", "table", "key").alias("bucket"))
    sizes = met.groupBy("bucket").count().where("count > 1")
    # A large bucket is dealt into pieces, and every two pieces meet once.
    own = F.pmod(F.xxhash64("id"), F.col("pieces"))
    pieces = (
        met.join(sizes.select("bucket", F.ceil(F.col("count") / PIECE).alias("pieces")), "bucket")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)))
        .select("id", "table", "own", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), (F.col("own") == F.col("other")).alias("alone"))
    )
    coded = T.StructType([T.StructField("id", long), T.StructField("code", T.BinaryType())])
    codes = cut_lineage(map_batches(distinct.select("id", "embedding"), coded, lambda b: {"id": b.column(0), "code": encode(unit(matrix(b.column(1))))}))
    sent = pieces.join(codes, "id").repartition("meeting").sortWithinPartitions("meeting")

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for table in whole_runs(batches, "meeting"):
            own, alone, codes = table["own"].to_numpy(), table["alone"].to_numpy(), Codes(table["code"])
            close = np.zeros(len(own), bool)
            for i, j in pairs_in_runs(table["meeting"].to_numpy(), most=1 << 17):
                near = (alone[i] | (own[i] != own[j])) & (codes.at_most(i, j) >= threshold)
                close[i[near]] = close[j[near]] = True
            if close.any():
                table = table.filter(pa.array(close)).combine_chunks()
                yield {c: table[c].chunk(0) for c in table.column_names}

    close = map_stream(sent, sent.schema, estimate)
    ready = close.join(distinct.select("id", "label", "copies", "embedding"), "id").repartition("meeting").sortWithinPartitions("meeting")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        for table in whole_runs(batches, "meeting"):
            ids, own, copies, which, alone = (table[c].to_numpy() for c in ("id", "own", "copies", "table", "alone"))
            labels = np.unique(table["label"].to_numpy(), return_inverse=True)[1]
            units = unit(matrix(table["embedding"]))
            codes, keys = Codes(table["code"]), bucket_keys(units, tables)
            counts, left, right = np.zeros(len(ids)), [], []
            for i, j in pairs_in_runs(table["meeting"].to_numpy(), most=1 << 17):
                fit = (labels[i] == labels[j]) & (alone[i] | (own[i] != own[j]))
                i, j = i[fit], j[fit]
                for test in (
                    lambda i, j: codes.at_most(i, j) >= threshold,
                    lambda i, j: np.einsum("nd,nd->n", units[i], units[j]) >= threshold,
                    # A pair counts in the first table where it shares a bucket.
                    lambda i, j: (keys[i] == keys[j]).argmax(axis=1) == which[i],
                ):
                    passed = test(i, j)
                    i, j = i[passed], j[passed]
                counts += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                left.append(i)
                right.append(j)
            linked = np.flatnonzero(counts)
            if len(linked):
                first = smallest_linked(len(ids), np.concatenate(left), np.concatenate(right))
                yield {"a": ids[linked], "b": ids[first[linked]], "links": counts[linked].astype(np.int64)}

    return cut_lineage(map_stream(ready, T.StructType([T.StructField(c, long) for c in ("a", "b", "links")]), compare))
