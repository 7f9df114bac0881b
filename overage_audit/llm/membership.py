"""A Bloom filter that grows with its members, made and used with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_MEMBER = 16
# Bound of a filter. Its words are broadcast: at most MOST_BITS / 64 rows of two
# numbers. A fuller filter lets more rows pass, never fewer.
MOST_BITS = 1 << 29


def filter_size(members: int) -> int:
    """Bits of a filter for so many members."""
    return min(max(1 << (members * BITS_PER_MEMBER).bit_length(), 1 << 16), MOST_BITS)


def _flagged(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """Each of ``rows``, whole, as ``_row``, with ``_maybe``: false where
    ``column`` is surely not a member."""
    bits = filter_size(members.count())
    position = lambda c: F.pmod(F.xxhash64(c), F.lit(bits))
    words = (
        members.select(position(F.col(members.columns[0])).alias("at"))
        .groupBy(F.expr("shiftright(at, 6)").alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("_mask"))
    )
    return (
        rows.select(F.struct("*").alias("_row"), position(F.col(column)).alias("_at"))
        .join(F.broadcast(words), F.expr("shiftright(_at, 6) = _word"), "left")
        .withColumn("_maybe", F.expr("coalesce((shiftright(_mask, cast(_at & 63 as int)) & 1) = 1, false)"))
        .drop("_at", "_word", "_mask")
    )


def split_possible(rows: DataFrame, column: str, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` may be among the only column of ``members``,
    and those where it surely isn't (nulls too)."""
    flagged = _flagged(rows, column, members)
    return flagged.filter("_maybe").select("_row.*"), flagged.filter("not _maybe").select("_row.*")


def keep_possible(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` may be among the only column of ``members``.
    Spares a later join from shuffling the others."""
    return split_possible(rows, column, members)[0]


def drop_members(rows: DataFrame, column: str, members: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` is not among the only column of ``members``;
    only those that might be are shuffled."""
    flagged = _flagged(rows, column, members)
    doubtful = flagged.filter("_maybe").join(
        members.toDF("_member"), F.col("_row")[column] == F.col("_member"), "left_anti")
    return flagged.filter("not _maybe").unionByName(doubtful).select("_row.*")
