"""Token ids in binary files from which single documents can be read.

Each file holds one independent zstandard frame for each document, in order of
document id, then a skippable frame with the document ids, and at the end a
seek table in the public "seekable" layout: compressed size, plain size and
checksum (low half of XXH64) of every frame, then their number. Any zstandard
program can decompress a whole file; ``read_documents`` decompresses only the
documents asked for.

Ids are little-endian unsigned numbers of two bytes where the vocabulary allows
it, else of four. Files are written by tasks through ``pyarrow.fs``, so the
folder may be a shared disk or an object store. A repeated task writes another
file, and only files listed in the returned table count.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tidewake.llm.byte_bpe import PATTERN
from tidewake.llm.tasks import map_stream
from tidewake.llm.word_bpe import byte_symbols

IDS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Gap in signed 64-bit ids that stands for a null document id.
NULL_ID = -(1 << 63)

FILES = T.StructType(
    [
        T.StructField("part", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("n_docs", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
    ]
)


class LibraryEncoder:
    """Ids as the ``tokenizers`` library gives them for a byte-level vocabulary in its JSON form.

    ``tiktoken`` gives the same ids several times faster, but refuses very long
    runs of white space; the library itself encodes those texts.
    """

    def __init__(self, path: str) -> None:
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        special = {t.content: i for i, t in self.library.get_added_tokens_decoder().items()}
        self.size = self.library.get_vocab_size()
        to_byte = {s: b for b, s in enumerate(byte_symbols())}
        vocabulary = self.library.get_vocab(with_added_tokens=False).items()
        ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in vocabulary if t not in special}
        self.fast = tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.int64)


@lru_cache(maxsize=2)
def library_encoder(path: str) -> LibraryEncoder:
    """The encoder of one vocabulary file, loaded once in each Python worker."""
    return LibraryEncoder(path)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder; Hadoop's names for S3 are understood too."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Encode ``text`` and write its ids, each document closed by ``end_id``.

    Documents are written in ascending ``doc_id`` order, null ids first and
    repeated ids side by side; null and empty texts hold only the end id, and
    an empty table gives no file. Returns one row for each file (part, path,
    n_docs, n_tokens) in document order of ``part``; computing that table again
    writes the files again, so store it.
    """
    ordered = (
        docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"].alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        encoder = library_encoder(vocabulary)
        width = 2 if max(encoder.size - 1, end_id) < 1 << 16 else 4
        end = np.array([end_id], f"<u{width}")
        pack = zstandard.ZstdCompressor().compress
        store, root = _store(folder)
        path = f"{root}/{uuid.uuid4().hex}.zst"
        doc_ids: list[int] = []
        table, n_tokens, out = bytearray(), 0, None
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "")
                plain = np.concatenate([ids.astype(end.dtype), end]).tobytes()
                frame = pack(plain)
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                out.write(frame)
                table += struct.pack("<3I", len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF)
                doc_ids.append(NULL_ID if doc_id is None else doc_id)
                n_tokens += len(ids) + 1
        if out is None:
            return
        packed_ids = bytes([width]) + np.array(doc_ids, "<i8").tobytes()
        out.write(struct.pack("<2I", IDS_MAGIC, len(packed_ids)) + packed_ids)
        out.write(struct.pack("<2I", TABLE_MAGIC, len(table) + 9) + table)
        out.write(struct.pack("<IBI", len(doc_ids), 0x80, FOOTER_MAGIC))
        out.close()
        part = TaskContext.get().partitionId()
        yield {"part": [part], "path": [path], "n_docs": [len(doc_ids)], "n_tokens": [n_tokens]}

    return map_stream(ordered, FILES, work)


class TokenFile:
    """Reader of one file: its index is read at once, frames when asked for."""

    def __init__(self, store: fs.FileSystem, path: str) -> None:
        self.file = store.open_input_file(path)
        size = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC:
            raise ValueError(f"{path} has no seek table")
        at = size - 9 - 12 * n
        self.table = np.frombuffer(self.file.read_at(12 * n, at), "<u4").reshape(n, 3)
        at -= 8 + 8 * n + 1
        packed = self.file.read_at(8 * n + 1, at)
        self.width, self.doc_ids = packed[0], np.frombuffer(packed, "<i8", offset=1)
        self.starts = np.cumsum(self.table[:, 0], dtype=np.int64) - self.table[:, 0]
        self.unpack = zstandard.ZstdDecompressor().decompress

    def ids(self, i: int) -> np.ndarray:
        """Ids of the i-th document, after a check of its sum."""
        packed, plain, digest = map(int, self.table[i])
        data = self.unpack(self.file.read_at(packed, int(self.starts[i])), max_output_size=plain)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != digest:
            raise ValueError(f"frame {i} does not match its checksum")
        return np.frombuffer(data, f"<u{self.width}")


#: What ``read_token_files`` can return of each document: its ids, or their checksum.
IDS: Mapping[str, tuple[T.DataType, Callable[[np.ndarray], object]]] = {
    "ids": (T.ArrayType(T.LongType()), lambda ids: ids.tolist()),
}
CHECKSUM: Mapping[str, tuple[T.DataType, Callable[[np.ndarray], object]]] = {
    "ids_crc32": (T.LongType(), lambda ids: zlib.crc32(ids.astype("<u4").tobytes())),
}


def read_token_files(
    files: DataFrame,
    folder: str,
    results: Mapping[str, tuple[T.DataType, Callable[[np.ndarray], object]]] = IDS,
    only: set[int] | None = None,
) -> DataFrame:
    """Read documents back: doc_id, start (ids before it in all files), n_tokens and ``results``.

    ``files`` is the stored table of ``write_token_files``. With ``only``, a
    small set of document ids, no other document is decompressed.
    """
    # One row for each file: few enough to be numbered in one task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    listed = listed.select("path", "first").repartition(max(1, files.count()))
    fields = [T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()), T.StructField("n_tokens", T.LongType())]
    schema = T.StructType([*fields, *(T.StructField(c, t) for c, (t, _) in results.items())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
        store, _ = _store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(store, row["path"])
                sizes = file.table[:, 1] // file.width
                starts = row["first"] + np.cumsum(sizes, dtype=np.int64) - sizes
                wanted = range(len(sizes)) if only is None else [i for i, d in enumerate(file.doc_ids.tolist()) if d in only]
                for at in range(0, len(wanted), 1000):
                    out: dict[str, list] = {f.name: [] for f in schema}
                    for i in wanted[at : at + 1000]:
                        ids = file.ids(i)
                        doc_id = int(file.doc_ids[i])
                        out["doc_id"].append(None if doc_id == NULL_ID else doc_id)
                        out["start"].append(int(starts[i]))
                        out["n_tokens"].append(len(ids))
                        for c, (_, result) in results.items():
                            out[c].append(result(ids))
                    yield out

    return map_stream(listed, schema, work)
