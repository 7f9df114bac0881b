"""Exact duplicate texts by two-pass Bloom filtering, in DataFrame functions.

Pass one hashes every text to two positions of a bit array and marks the
positions that more than one row hits. Pass two looks each row up in the
marked bits: a row with an unmarked position is certainly unique and passes
straight through. Only the others are shuffled by digest and grouped.

The bit array grows with the rows, up to a bound that every executor can hold.
Beyond it more unique rows are shuffled; the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overage_audit.llm.common import materialize
from overage_audit.llm.membership import filter_size

SEEDS = (17, 71)


def _position(digest: Column, seed: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(bits))


def _repeated_bits(digests: DataFrame, bits: int) -> DataFrame:
    """Words (``word``, ``mask``) of the bit array with the positions that at
    least two rows hit."""
    hits = digests.select(
        F.explode(F.array(*[_position(F.col("_digest"), s, bits) for s in SEEDS])).alias("at")
    )
    marked = hits.groupBy("at").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return marked.groupBy(F.expr("shiftright(at, 6)").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("mask")
    )


def _look_up(rows: DataFrame, marked: DataFrame, bits: int) -> DataFrame:
    """``rows`` with ``_maybe``: whether every position of the digest is marked."""
    flags = []
    for i, seed in enumerate(SEEDS):
        words = F.broadcast(marked.select(F.col("word").alias(f"_w{i}"), F.col("mask").alias(f"_m{i}")))
        at = f"_at{i}"
        rows = rows.withColumn(at, _position(F.col("_digest"), seed, bits))
        rows = rows.join(words, F.expr(f"shiftright({at}, 6)") == F.col(f"_w{i}"), "left")
        flags.append(F.expr(f"coalesce((shiftright(_m{i}, cast({at} & 63 as int)) & 1) = 1, false)"))
    extra = [f"{c}{i}" for i in range(len(SEEDS)) for c in ("_w", "_m", "_at")]
    return rows.withColumn("_maybe", flags[0] & flags[1]).drop(*extra)


def _digest(text: str) -> Column:
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     filter_bits: int | None = None) -> DataFrame:
    """One row per row of ``docs``: its id, ``keep_id`` (the largest id with
    the same text), ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty. Texts are equal only when every byte is.
    Repeated rows count towards ``group_size``; those that carry the largest
    id are all marked as kept. An empty table gives an empty result.
    """
    digests = materialize(
        docs.select(F.col(id_col).alias("_id"), _digest(text_col).alias("_digest")), "digests"
    )
    filter_bits = filter_bits or filter_size(digests.count())
    rows = _look_up(digests, _repeated_bits(digests, filter_bits), filter_bits)
    groups = materialize(
        rows.filter("_maybe").groupBy("_digest").agg(
            F.max("_id").alias("_keep"), F.count(F.lit(1)).alias("_size")
        ),
        "duplicate-groups",
    )
    unique = rows.filter("not _maybe").select(
        "_id", "_digest", F.col("_id").alias("_keep"), F.lit(1).cast("long").alias("_size")
    )
    grouped = rows.filter("_maybe").join(groups, "_digest").select("_id", "_digest", "_keep", "_size")
    return unique.unionByName(grouped).select(
        F.col("_id").alias(id_col),
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    filter_bits: int | None = None) -> DataFrame:
    """``docs`` with one row for each distinct text: the one with the largest
    id. Rows whose text is certainly unique are never shuffled; columns stay
    as they are."""
    digests = materialize(
        docs.select(F.col(id_col).alias("_id"), _digest(text_col).alias("_digest")), "digests"
    )
    filter_bits = filter_bits or filter_size(digests.count())
    marked = materialize(_repeated_bits(digests, filter_bits), "repeated-bits")
    groups = materialize(
        _look_up(digests, marked, filter_bits).filter("_maybe").groupBy("_digest").agg(F.max("_id").alias("_keep")),
        "duplicate-groups",
    )
    rows = _look_up(docs.select(F.struct("*").alias("_row"), _digest(text_col).alias("_digest")), marked, filter_bits)
    survivors = (
        rows.filter("_maybe")
        .join(groups.withColumnRenamed("_digest", "_group"),
              (F.col("_digest") == F.col("_group")) & F.col("_row")[id_col].eqNullSafe(F.col("_keep")), "left_semi")
        .dropDuplicates(["_digest"])
    )
    return rows.filter("not _maybe").unionByName(survivors).select("_row.*")
