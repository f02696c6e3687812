"""Small dimension tables: size-checked broadcast and spreading rows over a small table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest table that is broadcast to every task, in bytes.
BROADCAST_BYTES = 128 << 20
#: Most keys of a batch that are broadcast to find those already stored.
BROADCAST_MAX_ROWS = 100_000
#: Most rows of a table that are compiled into a per-row ``explode``.
SPREAD_MAX_ROWS = 10_000


def table_bytes(df: DataFrame) -> int:
    """Size of a table of plain columns as rows in memory: eight bytes a column, and the texts."""
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.typeName() in ("string", "binary")]
    row = sum(texts, F.lit(16 + 8 * len(df.columns))).cast("long")
    return df.agg(F.sum(row).alias("bytes")).first()["bytes"] or 0


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only when its measured size is small; otherwise leave the join to the planner."""
    return F.broadcast(df) if table_bytes(df) <= max_bytes else df


def without_present_keys(
    df: DataFrame, existing: DataFrame | None, key: str, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in the (large) table ``existing``.

    When a count proves the keys of ``df`` few (one micro-batch, say), they
    are broadcast and ``existing`` is only scanned map-side for them, so an
    append-only table that grows without end is never shuffled per batch; the
    matches, at most one per key of ``df``, come back as a small broadcast
    table for the anti join. More keys than ``max_rows`` fall back to an
    ordinary anti join that shuffles both sides. Null keys never match.
    """
    if existing is None:
        return df
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    if keys.count() > max_rows:
        return df.join(existing.select(key), key, "left_anti")
    present = existing.select(key).join(F.broadcast(keys), key, "left_semi").distinct()
    return df.join(F.broadcast(present), key, "left_anti")


def spread_over(df: DataFrame, small: DataFrame, alias: str, max_rows: int = SPREAD_MAX_ROWS) -> DataFrame:
    """Pair every row of ``df`` with every row of the table ``small``, as struct column ``alias``.

    Up to ``max_rows`` rows (scenarios, say) become one literal array that each
    row explodes, so the pairing is a narrow per-row generator inside
    whole-stage codegen, not a join. A larger table is dealt into blocks of
    about that size, and every row is joined with each block.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        blocks = small.count() // max_rows + 1
        block = F.pmod(F.xxhash64(*small.columns), F.lit(blocks))
        dealt = small.select(F.struct(*small.columns).alias(alias), block.alias("_block"))
        return df.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1)))).join(dealt, "_block").drop("_block")
    fields = small.schema.fields

    def lit_struct(r) -> Column:
        return F.struct(*[F.lit(r[f.name]).cast(f.dataType).alias(f.name) for f in fields])

    if not rows:
        return df.limit(0).withColumn(alias, F.lit(None).cast(small.schema))
    return df.withColumn(alias, F.explode(F.array(*[lit_struct(r) for r in rows])))
