"""Trie of the beginnings that conversations share.

A node is a sequence of turns that starts at least one conversation. Nodes carry
a 128-bit key of their whole sequence. Totals over subtrees are found by
time-forward processing: nodes are sorted by reverse level order, and each sends
its totals to its parent through a priority queue that spills to disk, so a node
finds all that its children sent when its turn comes.

That runs twice. Nodes with many conversations below them form the top of the
trie; their number is bounded by ``TOP``. All others fall into shards, the
subtrees that hang from the top, and are processed shard by shard in parallel.
The totals of shard roots are summed for each parent and then passed up through
the top.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewake.llm.tasks import map_stream
from tidewake.workspace import run_dir

#: Most nodes that the top of the trie can have.
TOP = 1 << 16
#: Messages that a queue holds in memory.
HELD = 200_000
#: Rows that one batch of results has at most.
ROWS = 20_000
#: Decimal ids that stand in one row on their way to a digest.
LISTED = 5_000
#: Words are separated by these characters.
WORD = r"[^\x20\x09-\x0D]+"


def _schema(**columns: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in columns.items():
        schema.add(name, kind)
    return schema


PATHS = _schema(conv_id="long", depth="long", key="binary", parent="binary", words="long", last="boolean")
TOTALS = _schema(key="binary", n_children="long", n_leaves="long", saved_tokens="long")


class Inbox:
    """A priority queue of (address, value, ...) tuples; sorted runs go to disk when it grows."""

    def __init__(self, held: int = HELD) -> None:
        self.held = held
        self.heap: list[tuple] = []
        self.runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self.spilled = 0

    def push(self, message: tuple) -> None:
        heapq.heappush(self.heap, message)
        if len(self.heap) >= self.held:
            file = tempfile.TemporaryFile()
            self.heap.sort()
            for at in range(0, len(self.heap), 1000):
                pickle.dump(self.heap[at : at + 1000], file)
            file.seek(0)
            self.heap = []
            self.spilled += 1
            run = self._read(file)
            heapq.heappush(self.runs, (next(run), self.spilled, run))

    @staticmethod
    def _read(file) -> Iterator[tuple]:
        with file:
            while True:
                try:
                    yield from pickle.load(file)
                except EOFError:
                    return

    def take(self, address: tuple) -> Iterator[tuple]:
        """All messages to ``address``, which is the lowest one left."""
        while self.heap and self.heap[0][0] == address:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][0] == address:
            message, n, run = self.runs[0]
            following = next(run, None)
            if following is None:
                heapq.heappop(self.runs)
            else:
                heapq.heapreplace(self.runs, (following, n, run))
            yield message


def _in_batches(rows: Iterator[tuple], names: list[str], most: int = ROWS) -> Iterator[dict[str, object]]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield dict(zip(names, zip(*held), strict=True))
            held = []
    if held:
        yield dict(zip(names, zip(*held), strict=True))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def paths(turns: DataFrame) -> DataFrame:
    """One row for each turn of each conversation: the key of all turns up to it, and of those before it."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    ordered = said.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "digest")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held = None
        for conv_id, _, digest, words in _rows(batches):
            same = held is not None and held[0] == conv_id
            if held is not None:
                yield (*held, not same)
            depth, before = (held[1], held[2]) if same else (0, b"")
            held = (conv_id, depth + 1, hashlib.blake2b(before + digest, digest_size=16).digest(), before, words)
        if held is not None:
            yield (*held, True)

    return map_stream(ordered, PATHS, lambda batches: _in_batches(walk(batches), PATHS.names))


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Children, leaves and saved tokens of the subtree below each node of one partition.

    Reads key, parent, depth, cut (whether the parent is elsewhere), saved, and
    what is known from children elsewhere: n_children, n_leaves, saved_tokens.
    """
    columns = ["depth", "key", "parent", "cut", "saved", *TOTALS.names[1:]]
    ordered = nodes.select(*columns).sortWithinPartitions(F.desc("depth"), "key")

    def pass_up(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        inbox = Inbox()
        for depth, key, parent, cut, saved, children, leaves, total in _rows(batches):
            total += saved
            for _, more_leaves, more_saved in inbox.take((-depth, key)):
                children += 1
                leaves += more_leaves
                total += more_saved
            leaves = leaves or 1
            if not cut:
                inbox.push(((1 - depth, parent), leaves, total))
            yield key, children, leaves, total

    return map_stream(ordered, TOTALS, lambda batches: _in_batches(pass_up(batches), TOTALS.names))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending conv_ids of each key, comma-joined.

    Ids of one key may fill many tasks: they are joined piece by piece there,
    and only those pieces meet.
    """
    ordered = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, ids = None, []
        for next_key, conv_id in _rows(batches):
            if ids and (next_key != key or len(ids) == LISTED):
                yield key, ids[0], ",".join(map(str, ids))
                ids = []
            key = next_key
            ids.append(conv_id)
        if ids:
            yield key, ids[0], ",".join(map(str, ids))

    listed = _schema(key="binary", first="long", ids="string")
    pieces = map_stream(ordered.select("key", "conv_id"), listed, lambda batches: _in_batches(join(batches), listed.names, 1000))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, state = None, None
        for next_key, _, ids in _rows(batches):
            if state is not None and next_key == key:
                state.update(b"," + ids.encode())
                continue
            if state is not None:
                yield key, state.hexdigest()
            key, state = next_key, hashlib.sha256(ids.encode())
        if state is not None:
            yield key, state.hexdigest()

    schema = _schema(key="binary", ends_sha256="string")
    together = pieces.repartition("key").sortWithinPartitions("key", "first")
    return map_stream(together, schema, lambda batches: _in_batches(digest(batches), schema.names))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, top: int = TOP) -> DataFrame:
    """All nodes of the trie of conversations (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name further conversations that have no
    turns. Returns for each node conv_id (the smallest that starts with it),
    depth (its number of turns), parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (words that need not be stored or computed again: those of each
    node's last turn times its conversations but one, summed over the subtree)
    and ends_sha256 (digest of the ids of conversations that end there).

    A null turn comes first; a null role or text counts as empty; turns of equal
    number come in a fixed order that depends on their contents, repeated ones
    included. Rows without conv_id and other columns are ignored. No
    conversations give no nodes, not even the root.
    """
    spark = turns.sparkSession
    folder = run_dir(spark, "prefix-trie")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    steps = stored(paths(turns), "paths")
    talked = steps.where("last").select("conv_id", "key")
    silent = talked.limit(0)
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
        silent = named.join(talked, "conv_id", "left_anti").select("conv_id", F.lit(b"").alias("key"))
    ends = stored(talked.union(silent), "ends")
    root = ends.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.select(F.lit(b"").alias("key"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), "conv_id", "n_convs")
    shared = steps.groupBy("key").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth", "words")), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")
    )
    nodes = stored(shared.unionByName(root), "nodes").withColumns(
        {"saved": (F.col("n_convs") - 1) * F.col("words"), **{c: F.lit(0).cast("long") for c in TOTALS.names[1:]}}
    )

    # A node is in the top if more conversations than this start with it; turns bound their number.
    many = steps.count() // top + 1
    in_top = (F.col("n_convs") > many) | (F.col("depth") == 0)
    upper = nodes.where(in_top)
    upper_keys = F.broadcast(upper.select("key"))
    shards = steps.join(upper_keys, "key", "left_anti").groupBy("conv_id").agg(F.min_by("key", "depth").alias("shard"))
    lower = nodes.where(~in_top).join(shards, "conv_id").withColumn("cut", F.col("key") == F.col("shard"))
    below = stored(subtree_totals(lower.repartition("shard")), "below")

    upper_parents = F.broadcast(upper.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id")))
    hanging = nodes.where(~in_top).select("key", "parent").join(upper_parents.select("parent"), "parent").join(below, "key")
    arrived = hanging.groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")
    )
    crown = upper.drop(*TOTALS.names[1:]).join(arrived, "key", "left").fillna(0, TOTALS.names[1:])
    above = subtree_totals(crown.withColumn("cut", F.col("depth") == 0).coalesce(1))

    # Parents in the top can have any number of children, so they are sent to them.
    known = nodes.drop(*TOTALS.names[1:])
    lower_parents = known.where(~in_top).select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    named = known.where("parent is not null").join(upper_parents, "parent").unionByName(
        known.join(upper_keys.select(F.col("key").alias("parent")), "parent", "left_anti").join(lower_parents, "parent")
    ).unionByName(known.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return (
        named.join(below.unionByName(above), "key")
        .join(id_digests(ends), "key", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS.names[1:],
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
