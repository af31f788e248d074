"""Selective joins of wide rows against a narrow key table that avoid shuffling unmatched rows.

Small key sets are broadcast. Larger ones are encoded in a Bloom filter of at most ``MAX_BLOCKS`` bitmaps (64 MB in
total), and only rows that pass the filter enter the exact shuffle join. Key sets large enough to saturate the
filter are joined without one. All three strategies return the same rows.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import with_column_evaluated_once
from tillwatch.primitives import joins

MAX_BLOCKS = 16_384

_BLOCK_BITS = 32_768
_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 2


def join_matching(
    rows: DataFrame, key: Column, table: DataFrame, on: str, size: int
) -> DataFrame:
    """Inner-join ``rows`` to a materialized ``table`` where ``key`` equals column ``on``, adding its other columns.

    ``size`` is the row count of ``table``. Both join keys must have the same type. Null keys never match.
    """
    if _should_use_bloom_filter(size):
        rows, _ = _split_by_bloom_filter(rows, key, table.select(on), size)
    key_alias = f"_{uuid4().hex}"
    return rows.join(
        joins.broadcast_if_small(table.withColumnRenamed(on, key_alias), size),
        key == F.col(key_alias),
    ).drop(key_alias)


def drop_matching(
    rows: DataFrame, key: Column, table: DataFrame, on: str, size: int
) -> DataFrame:
    """Return the ``rows`` with no match in ``table``: the anti-join counterpart of :func:`join_matching`."""
    key_alias = f"_{uuid4().hex}"
    keys = table.select(F.col(on).alias(key_alias))
    join_condition = key == F.col(key_alias)
    if not _should_use_bloom_filter(size):
        return rows.join(
            joins.broadcast_if_small(keys, size), join_condition, "left_anti"
        )
    candidates, unmatched = _split_by_bloom_filter(rows, key, keys, size)
    # Use an outer join and a null check, because Spark would push an anti join below the Bloom filter.
    return unmatched.union(
        candidates.join(keys, join_condition, "left")
        .filter(F.col(key_alias).isNull())
        .drop(key_alias)
    )


def _should_use_bloom_filter(size: int) -> bool:
    return (
        joins.MAX_BROADCAST_ROWS < size <= MAX_BLOCKS * _BLOCK_BITS // _MIN_BITS_PER_KEY
    )


def _split_by_bloom_filter(
    rows: DataFrame, key: Column, keys: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against the single column of ``keys``."""
    num_blocks = F.lit(min(size * _BITS_PER_KEY // _BLOCK_BITS + 1, MAX_BLOCKS))
    temp_cols = hash_col, block_col, bitmap_col = [f"_{uuid4().hex}" for _ in range(3)]
    bit_positions = [
        F.shiftright(hash_col, shift).bitwiseAND(_BLOCK_BITS - 1)
        for shift in (16, 32, 48)
    ]

    def is_bit_set(bit: Column) -> Column:
        byte = F.substring(bitmap_col, (F.shiftright(bit, 3) + 1).cast("int"), 1)
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), bit % 8).eqNullSafe(1)

    hashes = keys.select(F.xxhash64(*keys.columns).alias(hash_col))
    key_bits = hashes.select(
        F.pmod(hash_col, num_blocks).alias(block_col),
        F.explode(F.array(*bit_positions)).alias("bit"),
    )
    # Per-task bitmaps would be very sparse, so bit positions are cheaper to shuffle than partial aggregates.
    bitmaps = (
        key_bits.repartition(block_col)
        .groupBy(block_col)
        .agg(F.bitmap_construct_agg("bit").alias(bitmap_col))
    )
    hashed_rows = with_column_evaluated_once(rows, hash_col, F.xxhash64(key))
    joined = hashed_rows.join(
        F.broadcast(bitmaps), F.pmod(hash_col, num_blocks) == F.col(block_col), "left"
    )
    might_match = F.least(*map(is_bit_set, bit_positions))
    return joined.filter(might_match).drop(*temp_cols), joined.filter(
        ~might_match
    ).drop(*temp_cols)
