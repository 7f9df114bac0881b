"""Mixing sources to target weights by capped water-filling.

Each source asks for its weight's share of the mix but may not be repeated
more than ``max_epochs`` times. What a capped source cannot supply is shared
among the others by weight, until no source is above its cap. That fixed
point has a closed form: with sources sorted by cap / weight, the first
uncapped source fixes one water level, and every target is
``min(cap, level * weight)``.

Sampling is seeded: every document is taken for the whole repetitions of its
source, and documents in hash order are taken once more until the target is
reached, the last of them in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from overage_audit.llm.common import WORD_PATTERN, materialize

# Hash slots that order the documents of a source; the slot in which the
# target is reached is the only one whose documents are sorted.
SLOTS = 1 << 16


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """(``source``, ``source_size``, ``target``) for a table of ``source`` and
    ``size``. Sources in code-point order, null last, take ``weights`` in turn."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    everything = Window.partitionBy()
    by_cap = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("mix") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("mix", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("level", F.min(F.when(F.col("level") < F.col("fill"), F.struct("fill", "level"))).over(everything)["level"])
        .select("source", "source_size",
                F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target"))
    )


def _measured(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """Each row of ``docs`` (whole, as ``_row``) with its words and its seeded
    place in the order of its source."""
    place = F.xxhash64(F.col(id_col), F.lit(seed))
    return docs.select(
        F.struct("*").alias("_row"),
        F.col(id_col).alias("_id"),
        F.col(source_col).alias("_source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("_size"),
        place.alias("_place"),
        F.pmod(place, F.lit(SLOTS)).alias("_slot"),
    )


def _plan(sizes: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Per source: target, whole repetitions, and the slot in which the words
    still missing after them (``rest``) run out, with the words before it."""
    targets = materialize(
        source_targets(sizes.select(F.col("_source").alias("source"), F.col("_size").alias("size")),
                       weights, share, max_epochs)
        .withColumn("whole", F.coalesce(F.expr("try_divide(target, source_size)"), F.lit(0.0)).cast("long"))
        .withColumn("rest", F.floor(F.col("target")) - F.col("whole") * F.col("source_size")),
        "targets",
    )
    earlier = Window.partitionBy("s").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = sizes.groupBy(F.col("_source").alias("s"), "_slot").agg(F.sum("_size").alias("words"))
    same = F.col("source").eqNullSafe(F.col("s"))
    cuts = (
        slots.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .join(targets, same)
        .filter("before <= rest")
        .groupBy("s").agg(F.max(F.struct("_slot", "before")).alias("cut"))
    )
    return materialize(
        targets.join(cuts, same).select(
            F.col("source").alias("_of"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
            F.col("whole").alias("_whole"), F.col("rest").alias("_rest"),
            F.col("cut._slot").alias("_cut"), F.col("cut.before").alias("_before")),
        "mix-plan",
    )


def _take(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Measured ``rows`` with ``_taken``; only those in the slot where a
    source's target is reached are sorted."""
    rows = rows.join(plan, F.col("_source").eqNullSafe(F.col("_of")))
    clear = rows.filter("_slot <> _cut").withColumn("_more", F.expr("if(_slot < _cut, _size, 0L)"))
    earlier = Window.partitionBy("_source").orderBy("_place", "_id", "_size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_rest") - F.col("_before") - F.coalesce(F.sum("_size").over(earlier), F.lit(0))
    at_cut = rows.filter("_slot = _cut").withColumn("_more", F.greatest(F.lit(0), F.least(F.col("_size"), left)))
    return clear.unionByName(at_cut).withColumn("_taken", F.col("_whole") * F.col("_size") + F.col("_more"))


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, max_epochs: float = 2,
        seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: id, ``size`` (words of the text, 0 when
    null), ``source_size``, ``target`` and ``taken`` (words the mix takes,
    repetitions counted).

    The words taken from a source add up to its target, rounded down. A null
    source is a source of its own. Equal seeds give equal mixes; rows that
    repeat an id share its place in the order. Empty tables give no rows.
    """
    columns = [F.col(c) for c in dict.fromkeys((id_col, text_col, source_col))]
    measured = _measured(docs.select(*columns), seed, id_col, text_col, source_col)
    sizes = materialize(measured.select("_id", "_source", "_size", "_place", "_slot"), "sizes")
    return _take(sizes, _plan(sizes, weights, share, max_epochs)).select(
        F.col("_id").alias(id_col), F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"), F.col("_taken").alias("taken"),
    )


def repeat_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                     max_epochs: float = 2, seed: int = 7, id_col: str = "doc_id", text_col: str = "text",
                     source_col: str = "source") -> DataFrame:
    """The mix itself: each document as often as :func:`mix` takes it, with the
    columns of ``docs``. Texts stay whole: a part counts as a repetition from
    one half on. Documents without words cost nothing and stay once."""
    measured = _measured(docs, seed, id_col, text_col, source_col)
    sizes = materialize(measured.select("_id", "_source", "_size", "_place", "_slot"), "sizes")
    times = F.expr("if(_size = 0, 1, cast(round(_taken / _size) as int))")
    return (
        _take(measured, _plan(sizes, weights, share, max_epochs))
        .withColumn("_times", times)
        .filter("_times > 0")
        .withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times"))))
        .select("_row.*")
    )
