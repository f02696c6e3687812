"""Nearest neighbours by multiprobe hashing with p-stable projections.

A hash table projects vectors on a few random Gaussian directions and cuts each
projection into cells; the cells of a vector together are its bucket. A query
visits buckets in the order of their estimated chance to hold a neighbour, until
those chances add up to the wanted share. The candidates of all tables are
merged and ranked by exact distance. Where the k-th of them lies farther off than
the tables expect, the query visits tables of wider cells, with that distance as
the one to cover.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewake.llm.tasks import map_batches, map_stream
from tidewake.llm.vectors import matrix, usable
from tidewake.operators.lineage import cut_lineage

#: Vectors from which the distance of a k-th neighbour is estimated.
SAMPLE = 2000
#: Vectors of one bucket that a task holds at a time.
PIECE = 8192


@dataclass(frozen=True)
class Tables:
    """Hash tables fitted to the distance at which neighbours are expected."""

    dim: int
    radius: float
    count: int = 2
    projections: int = 2
    share: float = 0.82  # of a query's neighbours that one table should find
    seed: int = 5

    @property
    def width(self) -> float:
        return 1.5 * self.radius

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Position of each vector in units of cells: row, table, projection."""
        rng = np.random.default_rng(self.seed)
        directions = rng.standard_normal((self.dim, self.count * self.projections))
        return (vectors @ directions / self.width + rng.random(self.count * self.projections)).reshape(len(vectors), self.count, self.projections)

    def wider(self, level: int) -> Tables:
        """Other tables, for neighbours ``2 ** level`` times as far off."""
        return replace(self, radius=self.radius * 2.0**level, seed=self.seed + 1 + level)

    def probes(self, at: np.ndarray, radius: float) -> np.ndarray:
        """Cells to visit from position ``at`` in one table, most promising first.

        A neighbour at distance ``radius`` lies off the query by a normal step in
        every projection, which gives each cell its chance of success.
        """
        reach = math.ceil(4 * radius / self.width) + 1
        cells = np.floor(at)[:, None] + np.arange(-reach, reach + 1)
        edges = (np.concatenate([cells, cells[:, -1:] + 1], axis=1) - at[:, None]) * self.width / radius
        below = np.array([[0.5 * (1 + math.erf(x / math.sqrt(2))) for x in line] for line in edges])
        chance = np.diff(below, axis=1)
        grid = np.stack(np.meshgrid(*cells, indexing="ij"), axis=-1).reshape(-1, self.projections)
        chances = np.prod(np.stack(np.meshgrid(*chance, indexing="ij"), axis=-1), axis=-1).ravel()
        order = np.argsort(-chances, kind="stable")
        return grid[order[: int(np.searchsorted(np.cumsum(chances[order]), self.share)) + 1]]

    def bucket(self, table: int, cells: np.ndarray) -> str:
        return f"{self.seed}:{table}:" + ",".join(str(int(c)) for c in cells)


def fit_tables(vectors: DataFrame, k: int) -> Tables | None:
    """Estimate the distance of a k-th neighbour from at most ``SAMPLE`` vectors.

    A sample is thinner than the table, so the estimate errs on the far side and
    costs probes, not neighbours. None for an empty table.
    """
    sample = vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    if not len(sample):
        return None
    x = matrix(sample["embedding"])
    squares = (x * x).sum(axis=1)
    apart = np.sqrt(np.maximum(0, squares[:, None] + squares - 2 * x @ x.T))
    radius = float(np.median(np.partition(apart, min(k, len(x) - 1), axis=1)[:, min(k, len(x) - 1)]))
    return Tables(x.shape[1], radius or float(np.sqrt(squares.max())))


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest found vectors of each query by Euclidean distance, itself left out.

    Both tables have vec_id and embedding. Returns query_id, rank (from 1),
    vec_id and score, the exact distance; ties go to the smaller vec_id. A query
    for which fewer than ``k`` turn up is compared with every vector, so small
    tables give all there are. Vectors that are null, zero, of another length
    than most, or hold null or non-finite components take no part, nor do null
    ids. Repeated rows of a vec_id count once.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    rows = cut_lineage(usable(rows, "embedding"))
    asked = queries.select(F.col("vec_id").cast("long").alias("vec_id")).distinct()
    asked = cut_lineage(rows.join(asked, "vec_id", "left_semi").dropDuplicates(["vec_id"]))
    # Of equal vectors only the smallest ids can rank; one more stands in for the query itself.
    same = Window.partitionBy(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")).orderBy("vec_id")
    rows = rows.distinct().withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).drop("place")
    tables = fit_tables(rows, k)
    if tables is None:
        return _ranked(_search(rows.withColumn("bucket", F.lit("")), asked.withColumn("bucket", F.lit("")), k), k)
    first = _search(_placed(rows, tables), _placed(asked.withColumn("radius", F.lit(tables.radius)), tables), k)
    found = _search_farther(rows, asked, cut_lineage(_ranked(first, k)), tables, k)
    full = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = cut_lineage(asked.join(full, "vec_id", "left_anti"))
    if short.isEmpty():
        return found
    every = _ranked(_search(rows.withColumn("bucket", F.lit("")), short.withColumn("bucket", F.lit("")), k), k)
    return found.join(F.broadcast(short.select(F.col("vec_id").alias("query_id"))), "query_id", "left_anti").union(every)


def _search_farther(rows: DataFrame, asked: DataFrame, found: DataFrame, tables: Tables, k: int) -> DataFrame:
    """Search again for queries whose k-th found vector is farther off than ``tables`` expect.

    No true neighbour is farther than that vector, so its distance is the one to cover.
    """
    level = F.round(F.log2(F.col("score") / tables.radius)).cast("int")
    far = found.where((F.col("rank") == k) & (F.col("score") > tables.radius))
    far = cut_lineage(asked.join(far.select(F.col("query_id").alias("vec_id"), F.col("score").alias("radius"), level.alias("level")), "vec_id"))
    levels = [r["level"] for r in far.select("level").distinct().collect()]  # doublings of a distance, so few
    if not levels:
        return found
    places = reduce(DataFrame.union, [_placed(rows, tables.wider(n)) for n in levels])
    visits = reduce(DataFrame.union, [_placed(far.where(F.col("level") == n).drop("level"), tables.wider(n)) for n in levels])
    return cut_lineage(_ranked(found.drop("rank").union(_search(places, visits, k)), k))


def _placed(rows: DataFrame, tables: Tables) -> DataFrame:
    """Rows once for each bucket they lie in or, as queries with a ``radius`` to cover, visit."""
    probe = "radius" in rows.columns
    schema = T.StructType([*rows.select("vec_id", "embedding").schema, T.StructField("bucket", T.StringType())])

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        at, take, buckets = tables.project(matrix(batch.column(1))), [], []
        for i, position in enumerate(at):
            for table, own in enumerate(position):
                for cells in tables.probes(own, batch.column(2)[i].as_py()) if probe else [np.floor(own)]:
                    take.append(i)
                    buckets.append(tables.bucket(table, cells))
        taken = batch.take(pa.array(take, pa.int64()))
        return {"vec_id": taken.column(0), "embedding": taken.column(1), "bucket": buckets}

    return map_batches(rows.select("vec_id", "embedding", *["radius"] * probe), schema, work)


def _search(rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of each query in every piece of a shared bucket."""
    sizes = rows.groupBy("bucket").agg(F.ceil(F.count("*") / PIECE).alias("pieces"))
    piece = F.pmod(F.xxhash64("vec_id"), F.col("pieces"))
    dealt = rows.join(sizes, "bucket").withColumn("piece", piece).withColumn("asks", F.lit(False))
    posed = asked.join(sizes, "bucket").withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))).withColumn("asks", F.lit(True))
    columns = [F.xxhash64("bucket", "piece").alias("meeting"), "asks", "vec_id", "embedding"]
    ready = dealt.select(*columns).union(posed.select(*columns)).repartition("meeting").sortWithinPartitions("meeting", "asks")
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("vec_id", T.LongType()), T.StructField("score", T.DoubleType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        # Vectors of a meeting come first and are held; its queries stream past.
        held_key, ids, held = None, [], []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(keys) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, stop in zip([0, *edges], [*edges, len(keys)], strict=True):
                part = batch.slice(start, stop - start)
                if keys[start] != held_key:
                    held_key, ids, held = keys[start], [], []
                if not asks[start]:
                    ids.append(part.column(2).to_numpy())
                    held.append(matrix(part.column(3)))
                elif held:
                    ids, held = [np.concatenate(ids)], [np.concatenate(held)]
                    yield _closest(part.column(2).to_numpy(), matrix(part.column(3)), ids[0], held[0], k)

    return map_stream(ready, schema, work)


def _closest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> dict[str, object]:
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    squares = (vectors * vectors).sum(axis=1)
    for query_id, q in zip(query_ids, queries, strict=True):
        rough = squares - 2 * vectors @ q
        rough[ids == query_id] = np.inf
        most = min(k, len(ids)) - 1
        # Rounding may swap near ties, so all that come close are computed exactly.
        edge = np.partition(rough, most)[most]
        near = np.flatnonzero((rough <= edge + 1e-9 * (1 + abs(edge))) & (ids != query_id))
        exact = np.sqrt(((vectors[near] - q) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], exact))[:k]
        out["query_id"] += [query_id] * len(best)
        out["vec_id"] += ids[near][best].tolist()
        out["score"] += exact[best].tolist()
    return out


def _ranked(found: DataFrame, k: int) -> DataFrame:
    by_query = Window.partitionBy("query_id").orderBy("score", "vec_id")
    unique = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return unique.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
