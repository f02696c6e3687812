"""Phrases whose words stand together more often than chance, per language.

Words are numbered by frequency. Each text becomes a sequence of those numbers,
and neighbouring numbers are pairs in a square table that is cut into tiles. A
tile with many pairs is counted in a dense array that its pairs address
directly; pairs in sparse tiles are sorted and counted as coordinates. Frequent
pairs are numbered by frequency again, which turns a sequence of words into one
of two-word phrases, whose neighbours in turn make the three-word phrases, and
so on. A phrase can only be frequent if both shorter phrases in it are.

Only the ``RANKED`` most frequent words or phrases of each length get a number
and are sent to every task, so that what tasks hold stays bounded. All others
keep a 62-bit key, pass a bit filter of fixed size and are counted as
coordinates. Counts are exact sums over all texts either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewake.llm.tasks import map_batches, map_stream
from tidewake.workspace import run_dir

#: Items of each length that get a number.
RANKED = 1 << 18
#: Tiles have this many numbers on each side.
SIDE = 1 << 10
#: From this many pairs on, a tile is counted densely.
DENSE = SIDE * SIDE // 16
#: Words whose pairs one task counts together.
TOGETHER = 1 << 19
#: Words in a row of stored sequences. Tasks get thousands of rows at a time, so rows are short.
ROW = 1 << 7
#: Counts that a task hands over at a time.
COUNTS = 1 << 16
#: Bits (as a power of two) of the filter for items without a number.
FILTER = 26
#: Keys of items without a number have this bit set.
_UNRANKED = 1 << 62
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_END = "\n"


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers."""
    x = values.astype(np.uint64) * _SPREAD
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def _pair_keys(left: np.ndarray, right: np.ndarray, ranked: int) -> np.ndarray:
    """Key of each pair: its cell in the table where both have numbers, a mixed key otherwise."""
    mixed = (_mixed(_mixed(left) + right.astype(np.uint64)) >> np.uint64(2)).astype(np.int64) | _UNRANKED
    return np.where((left < ranked) & (right < ranked), ranked + left * ranked + right, mixed)


class Numbering(NamedTuple):
    """Numbers of the most frequent items of one length, and a filter for the other frequent ones."""

    keys: np.ndarray
    numbers: np.ndarray
    rest: np.ndarray | None
    ranked: int

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key; the key itself where it may be frequent without a number; else -1."""
        at = np.searchsorted(self.keys, keys)
        other = -1
        if self.rest is not None:
            slots = _slots(keys)
            other = np.where(self.rest[slots >> 6] >> (slots & 63) & 1 == 1, keys, -1)
        return np.where(self.keys[at] == keys, self.numbers[at], other)

    def follow(self, sequence: np.ndarray) -> np.ndarray:
        """The sequence of phrases one word longer."""
        left, right = sequence[:-1], sequence[1:]
        known = (left >= 0) & (right >= 0)
        out = np.full(len(left), -1, np.int64)
        out[known] = self.ids(_pair_keys(left[known], right[known], self.ranked))
        return out


def _slots(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys) >> np.uint64(64 - FILTER)).astype(np.int64)


def number(frequent: DataFrame, ranked: int) -> Broadcast[Numbering]:
    """Number at most ``ranked`` of the most frequent rows of a stored table (key, f)."""
    # Whole classes of similar frequency get numbers, so no global sort is needed.
    step = F.floor(F.log2("f") * 64)
    classes = sorted(frequent.groupBy(step.alias("class")).count().collect(), reverse=True)
    total = np.cumsum([r["count"] for r in classes])
    n = int(np.searchsorted(total, ranked, side="right"))
    numbered = step >= (classes[n - 1]["class"] if n else 1 << 30)
    top = frequent.where(numbered).select("key", "f").toArrow()
    keys, f = top["key"].to_numpy(), top["f"].to_numpy()
    by_frequency = np.lexsort((keys, -f))
    numbers = np.empty(len(keys), np.int64)
    numbers[by_frequency] = np.arange(len(keys))
    # A last key above all others ends every search.
    keys, numbers = np.append(keys, np.iinfo(np.int64).max), np.append(numbers, -1)
    order = np.argsort(keys)
    rest = None
    if n < len(classes):
        rest = np.zeros(1 << FILTER - 6, np.int64)
        slots = map_batches(
            frequent.where(~numbered).select("key"),
            T.StructType([T.StructField("slot", T.LongType())]),
            lambda batch: {"slot": _slots(batch.column(0).to_numpy())},
        )
        bits = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("bits")).toArrow()
        rest[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(Numbering(keys[order], numbers[order], rest, ranked))


def _with_ids(frequent: DataFrame, numbering: Broadcast[Numbering]) -> DataFrame:
    """Add the id that a row's item has in sequences."""
    schema = T.StructType([*frequent.schema, T.StructField("id", T.LongType())])
    names = frequent.columns
    at = names.index("key")
    return map_batches(
        frequent, schema, lambda b: dict(zip(names, b.columns, strict=True)) | {"id": numbering.value.ids(b.column(at).to_numpy())}
    )


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, pa.Array]]:
    """Words of a batch (lang, text) per language: places in a list of distinct words, and that list.

    ``_END`` closes each piece.
    """
    langs = pc.fill_null(batch.column(0), "und")
    for lang in pc.unique(langs):
        texts = pc.fill_null(batch.column(1).filter(pc.equal(langs, lang)), "")
        texts = pc.replace_substring(pc.ascii_lower(texts), "\t", " ")
        texts = pc.replace_substring_regex(texts, r"[.,;:!?\x0A-\x0D]", f" {_END} ")
        words = pc.split_pattern(pc.binary_join_element_wise(texts, _END, " "), " ").flatten()
        coded = words.filter(pc.not_equal(words, "")).dictionary_encode()
        yield lang.as_py(), coded.indices.to_numpy(), coded.dictionary


def _word_key(lang: str, word: str) -> int:
    """Key of a word; negative for ``_END``."""
    return -1 if word == _END else xxhash.xxh3_64_intdigest(f"{lang} {word}") >> 2 | _UNRANKED


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences f of each word of each language."""

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        parts = [(lang, np.bincount(places), words) for lang, places, words in _by_language(batch)]
        return {
            "lang": pa.concat_arrays([pa.repeat(lang, len(words)) for lang, _, words in parts]),
            "phrase": pa.concat_arrays([words for *_, words in parts]),
            "f": np.concatenate([f for _, f, _ in parts]),
        }

    counted = map_batches(docs, T.StructType.fromDDL("lang string, phrase string, f long"), work)
    return counted.where(F.col("phrase") != _END).groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _with_keys(words: DataFrame) -> DataFrame:
    """Add the key of each word (lang, phrase, f)."""

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        langs, words, f = batch.columns
        return {"lang": langs, "phrase": words, "f": f, "key": list(map(_word_key, langs.to_pylist(), words.to_pylist()))}

    return map_batches(words, T.StructType.fromDDL("lang string, phrase string, f long, key long"), work)


def _rows_of_ids(ids: np.ndarray) -> pa.Array:
    """Cut a sequence that ends with -1 into binary rows of about ``ROW`` ids that end with -1 too, so no phrase is cut."""
    ends = np.flatnonzero(ids == -1) + 1
    cuts = np.unique(ends[np.searchsorted(ends, np.append(np.arange(ROW, len(ids), ROW), len(ids)))])
    offsets = (np.append(0, cuts) * ids.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])


def _ids_of_rows(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Sequences in a batch (wide, ids) of such rows, joined."""
    for wide, kind in ((False, np.int32), (True, np.int64)):
        joined = b"".join(batch.column(1).filter(pc.equal(batch.column(0), wide)).to_pylist())
        yield np.frombuffer(joined, kind).astype(np.int64)


def encode(docs: DataFrame, numbering: Broadcast[Numbering]) -> DataFrame:
    """Texts as sequences of word ids; -1 stands for one or more rare words or ends of pieces."""

    def work(batch: pa.RecordBatch) -> dict[str, object]:
        parts = [
            numbering.value.ids(np.array([_word_key(lang, w) for w in words.to_pylist()], np.int64))[places]
            for lang, places, words in _by_language(batch)
        ]
        ids = np.concatenate(parts)
        ids = ids[np.append(True, (ids[1:] >= 0) | (ids[:-1] >= 0))]
        wide = bool(ids.max() >= 1 << 31)
        rows = _rows_of_ids(ids.astype(np.int64 if wide else np.int32))
        return {"wide": pa.repeat(wide, len(rows)), "ids": rows}

    return map_batches(docs, T.StructType.fromDDL("wide boolean, ids binary"), work)


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the runs of equal rows in sorted columns."""
    changed = (ordered[:, 1:] != ordered[:, :-1]).any(axis=0)
    starts = np.flatnonzero(np.append(ordered.shape[1] > 0, changed))
    return starts, np.diff(np.append(starts, ordered.shape[1]))


def count_tiles(
    left: np.ndarray, right: np.ndarray, ranked: int = RANKED, dense: int = DENSE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs with their counts: dense tiles by direct address, all others as sorted coordinates."""
    side = -(-ranked // SIDE)
    in_table = (left < ranked) & (right < ranked)
    a, b = left[in_table], right[in_table]
    tiles = (a // SIDE * side + b // SIDE).astype(np.uint16)
    cells = a % SIDE * SIDE + b % SIDE
    order = np.argsort(tiles, kind="stable")
    tiles, cells = tiles[order].astype(np.int64), cells[order]
    starts, lengths = _runs(tiles[None])
    full = lengths >= dense
    found, sparse = [], np.ones(len(cells), bool)
    for start, n in zip(starts[full].tolist(), lengths[full].tolist(), strict=True):
        counts = np.bincount(cells[start : start + n])
        used = np.flatnonzero(counts)
        found.append((np.full(len(used), tiles[start]), used, counts[used]))
        sparse[start : start + n] = False
    coordinates, counts = np.unique(tiles[sparse] * SIDE * SIDE + cells[sparse], return_counts=True)
    found.append((coordinates // (SIDE * SIDE), coordinates % (SIDE * SIDE), counts))
    tile, cell, n = (np.concatenate(x) for x in zip(*found, strict=True))
    # Items without a number lie outside the table.
    others = np.stack([left[~in_table], right[~in_table]])
    others = others[:, np.lexsort(others[::-1])]
    starts, lengths = _runs(others)
    return (
        np.append(tile // side * SIDE + cell // SIDE, others[0, starts]),
        np.append(tile % side * SIDE + cell % SIDE, others[1, starts]),
        np.append(n, lengths),
    )


def count_pairs(sequences: DataFrame, numberings: list[Broadcast[Numbering]], ranked: int) -> DataFrame:
    """Count neighbouring phrases; ``numberings`` lead from words to the phrases that are paired."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        def counted(held: list[np.ndarray]) -> Iterator[dict[str, object]]:
            sequence = np.concatenate(held)
            for numbering in numberings:
                sequence = numbering.value.follow(sequence)
            known = (sequence[:-1] >= 0) & (sequence[1:] >= 0)
            left, right, n = count_tiles(sequence[:-1][known], sequence[1:][known], ranked)
            for start in range(0, len(n), COUNTS):
                part = slice(start, start + COUNTS)
                a, b = left[part], right[part]
                # A cell of the table names its pair, which need not be sent beside it.
                cell = pa.array((a < ranked) & (b < ranked))
                yield {
                    "key": _pair_keys(a, b, ranked),
                    "left": pc.if_else(cell, None, pa.array(a)),
                    "right": pc.if_else(cell, None, pa.array(b)),
                    "f": n[part],
                }

        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER // ROW // 4):
                held += _ids_of_rows(batch.slice(start, TOGETHER // ROW // 4))
                size += len(held[-2]) + len(held[-1])
                if size >= TOGETHER:
                    yield from counted(held)
                    held, size = [], 0
        if held:
            yield from counted(held)

    pairs = map_stream(sequences, T.StructType.fromDDL("key long, left long, right long, f long"), work)
    return pairs.groupBy("key", "left", "right").agg(F.sum("f").alias("f")).withColumns(
        {"left": F.expr(f"coalesce(left, (key - {ranked}) div {ranked})"), "right": F.expr(f"coalesce(right, (key - {ranked}) % {ranked})")}
    )


def _lengthened(pairs: DataFrame, shorter: DataFrame) -> DataFrame:
    """Phrases of frequent pairs, with the counts of all that they begin and end with."""
    left = shorter.select(
        F.col("id").alias("left"), "lang", F.col("phrase").alias("start"), F.col("starts").alias("left_starts"), F.col("f").alias("left_f")
    )
    right = shorter.select(
        F.col("id").alias("right"), F.substring_index("phrase", " ", -1).alias("last"), F.col("ends").alias("right_ends"), F.col("f").alias("right_f")
    )
    return pairs.join(left, "left").join(right, "right").select(
        "lang",
        F.concat_ws(" ", "start", "last").alias("phrase"),
        "key",
        "f",
        F.concat("left_starts", F.array("f")).alias("starts"),
        F.concat("right_ends", F.array("f")).alias("ends"),
        # A shorter phrase that never stands without this one.
        F.when(F.col("f") == F.col("left_f"), F.col("left")).alias("left_only_here"),
        F.when(F.col("f") == F.col("right_f"), F.col("right")).alias("right_only_here"),
    )


def _weakest_cut(words: int) -> str:
    """SQL for the lowest-scoring cut of a phrase of ``words`` words: (score, words before the cut, l, r)."""
    exact = "cast({} as decimal(19, 0))".format
    cuts = (
        f"struct({exact('1000 * n')} * {exact('f')} div ({exact(f'starts[{k - 1}]')} * {exact(f'ends[{words - k - 1}]')}) as score, "
        f"{k} as k, starts[{k - 1}] as l, ends[{words - k - 1}] as r)"
        for k in range(1, words)
    )
    return f"array_min(array({', '.join(cuts)}))"


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, ranked: int = RANKED) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, at least ``least`` times in its texts.

    Reads the columns lang and text and ignores others. Letters A to Z count as
    their lower case; phrases do not cross ``. , ; : ! ?`` or line ends. With a
    occurrences of the phrase, n words in the language and l and r occurrences
    of the parts before and after a cut, the score is 1000 * a * n / (l * r),
    rounded down, for the cut where it is lowest. A phrase that only ever stands
    inside one longer phrase gives way to that one. Returns lang, rank, phrase,
    a, l, r, n, score. ``ranked`` bounds what each task holds, not the result.

    A null lang counts as ``und`` and a null text as empty; repeated rows count
    each time; an empty table gives no rows. Ties in score are ordered by a,
    largest first, then by phrase.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "collocations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col("lang").cast("string"), F.col("text").cast("string"))
    words = stored(count_words(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    frequent = stored(_with_keys(words.where(F.col("f") >= least)), "frequent").withColumns({"starts": F.array("f"), "ends": F.array("f")})
    numbering = number(frequent, ranked)
    sequences = stored(encode(docs, numbering), "sequences")
    numberings: list[Broadcast[Numbering]] = []
    shorter = _with_ids(frequent, numbering)
    lengths: list[DataFrame] = []
    for size in range(2, longest + 1):
        pairs = count_pairs(sequences, numberings, ranked).where(F.col("f") >= least)
        frequent = stored(_lengthened(pairs, shorter), f"phrases-{size}")
        numberings.append(number(frequent, ranked))
        shorter = _with_ids(frequent, numberings[-1])
        scored = shorter.join(totals, "lang").withColumn("cut", F.expr(_weakest_cut(size)))
        lengths.append(scored.select("lang", "phrase", "f", "n", "cut", "id"))
        if size > 2:
            covered = frequent.select(F.explode(F.array("left_only_here", "right_only_here")).alias("id")).where("id is not null")
            lengths[-2] = lengths[-2].join(covered.distinct(), "id", "left_anti")
    every = lengths[0]
    for phrases in lengths[1:]:
        every = every.unionByName(phrases)
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("f"), "phrase")
    ranked = every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "n", F.col("cut.score").alias("score")
    )
