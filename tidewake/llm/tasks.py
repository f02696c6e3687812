"""Small helpers for work that runs inside Spark tasks on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


#: Bytes of input that ``map_batches`` hands over at a time.
PART = 1 << 22


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut into parts of about ``PART`` bytes, so that results held in Python stay small."""
    for batch in batches:
        step = max(1, batch.num_rows * PART // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def map_batches(
    df: DataFrame, schema: StructType, work: Callable[[pa.RecordBatch], dict[str, object]]
) -> DataFrame:
    """Apply ``work`` to all rows, part by part; it returns the columns named in ``schema``."""
    return map_stream(df, schema, lambda batches: map(work, _parts(batches)))


def map_stream(
    df: DataFrame,
    schema: StructType,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[dict[str, object]]],
) -> DataFrame:
    """Like ``map_batches`` for work that sees one partition's batches in order."""
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.RecordBatch.from_arrays(
                [
                    columns[f.name]
                    if isinstance(columns[f.name], pa.Array)
                    else pa.array(columns[f.name], type=f.type)
                    for f in arrow_schema
                ],
                schema=arrow_schema,
            )

    return df.mapInArrow(run, schema)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by the long column ``key`` so that no key spans two of them.

    Memory is bounded by one batch plus the rows of one key.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(batch.schema.get_field_index(key)).to_numpy()
        # Rows before the first change belong to the key held so far, if it is the same.
        last = int(np.searchsorted(keys, keys[-1], side="left"))
        if held:
            open_key = held[-1].column(held[-1].schema.get_field_index(key))[-1].as_py()
            if keys[-1] == open_key:
                held.append(batch)
                continue
        if held or last:
            yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
        held = [batch.slice(last)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def pairs_in_runs(keys: np.ndarray, leads: np.ndarray | None = None, most: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs i < j of equal key in sorted ``keys``, where row i is one of ``leads`` (all by default).

    Pairs come in parts of about ``most`` and are never held together.
    """
    ends = np.searchsorted(keys, keys, side="right")
    counts = ends - np.arange(len(keys)) - 1
    if leads is not None:
        counts = np.where(leads, counts, 0)
    rows = np.flatnonzero(counts)
    through = np.cumsum(counts[rows])
    start = 0
    while start < len(rows):
        done = through[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(through, done + most, side="right")))
        n = counts[rows[start:stop]]
        i = np.repeat(rows[start:stop], n)
        first = np.repeat(np.cumsum(n) - n, n)
        yield i, i + 1 + np.arange(len(i)) - first
        start = stop


def smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` rows the first row that it reaches over the links i-j."""
    reached = np.arange(n)
    while True:
        before = reached.copy()
        low = np.minimum(reached[i], reached[j])
        np.minimum.at(reached, i, low)
        np.minimum.at(reached, j, low)
        reached = reached[reached]
        if (reached == before).all():
            return reached
