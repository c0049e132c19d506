"""Joins that return every pair of matching rows, also where many rows share a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1000


def join_in_blocks(left: DataFrame, right: DataFrame, keys: list[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Inner join on ``keys``; the tables share no other column name.

    A key with n rows on one side and m on the other gives n x m pairs, however
    few bytes its rows take.  Both sides are therefore dealt into blocks of
    about ``block_rows`` rows per key, and every block of one side meets every
    block of the other in a partition of its own.  The blocks follow from the
    rows' contents, so a repeated task deals them alike.
    """
    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))

    shared = blocks(left, "_left_blocks").join(blocks(right, "_right_blocks"), keys)

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64(*df.columns), F.col(f"{own}s")).cast("int").alias(own)
        met = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other)
        return df.join(shared, keys).select(*df.columns, mine, met)

    return dealt(left, "_left_block", "_right_block").join(
        dealt(right, "_right_block", "_left_block"), [*keys, "_left_block", "_right_block"]).drop("_left_block", "_right_block")
