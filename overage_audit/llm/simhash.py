"""Near-duplicate texts by SimHash and meet-in-the-middle ball hashing.

Every text has a 64-bit fingerprint, and similar texts have fingerprints that
differ in few bits. Two of them differ in at most four bits exactly when some
number lies within two bits of both. So every fingerprint emits all numbers
within two bits of itself, its variants, and fingerprints that share a variant
are linked. Nothing else is compared.

A fingerprint has 2,081 variants, but their leading bits take few values. One
row for each of these values is shuffled, and the variants are spelled out
where they meet. The more fingerprints there are, the more bits lead, so that
the variants which meet in one place stay about as many at every size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from overage_audit.llm.common import join_split, materialize
from overage_audit.llm.components import connected_components

SHINGLE = 4
SEED = 42
# Bits that each of two linked fingerprints may be away from their common variant.
HALF_RADIUS = 2
# Shingles whose bits are counted in one step.
STEP = 1 << 16


def fingerprint(text: bytes | None) -> int:
    """The SimHash of the four-word shingles of a text, repeats included. ASCII
    capitals count as small letters and ASCII white space parts words, which is
    what ``bytes`` does. Fewer words make one shingle; without any it is 0."""
    line = b" ".join((text or b"").lower().split())
    if not line:
        return 0
    blanks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = [0, *(blanks + 1).tolist()], [*blanks.tolist(), len(line)]
    shingles = map(line.__getitem__, map(slice, starts, ends[SHINGLE - 1:] or ends[-1:]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), STEP):
        octets = hashes[at:at + STEP].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def flips(width: int, most: int) -> np.ndarray:
    """Numbers of ``width`` bits with at most ``most`` of them set: 0, 1 or 2."""
    single = np.uint64(1) << np.arange(width, dtype=np.uint64)
    one, other = np.triu_indices(width)
    some = {0: single[:0], 1: single, 2: single[one] | single[other]}
    return np.concatenate([np.zeros(1, np.uint64), some[most]])


def meetings(heads: np.ndarray, prints: np.ndarray, head_bits: int) -> np.ndarray:
    """Pairs (smallest, other) of the fingerprints that share a variant, among
    the variants whose leading bits are ``heads``."""
    tail = np.uint64(64 - head_bits)
    moved = (prints & ((np.uint64(1) << tail) - np.uint64(1))) | (heads << tail)
    flipped = np.bitwise_count((prints >> tail) ^ heads)
    parts = [(prints[flipped == used], moved[flipped == used], flips(64 - head_bits, HALF_RADIUS - used))
             for used in range(HALF_RADIUS + 1)]
    variants = np.concatenate([(near[:, None] ^ masks).ravel() for _, near, masks in parts])
    ordered = np.sort(variants)
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(shared):
        return np.empty((0, 2), np.uint64)
    chosen = np.flatnonzero(np.isin(variants, shared))
    owners = np.concatenate([np.repeat(own, len(masks)) for own, _, masks in parts])[chosen]
    order = np.lexsort((owners, variants[chosen]))
    owners, meeting = owners[order], variants[chosen][order]
    starts = np.flatnonzero(np.concatenate([[True], meeting[1:] != meeting[:-1]]))
    smallest = np.repeat(owners[starts], np.diff(np.append(starts, len(owners))))
    pairs = np.unique(np.stack([smallest, owners], axis=1)[smallest != owners], axis=0)
    return pairs[np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= 2 * HALF_RADIUS]


def contracted(pairs: np.ndarray) -> np.ndarray:
    """Pairs (smallest, other) that connect the same numbers as ``pairs``, one for each other."""
    numbers, ends = np.unique(pairs, return_inverse=True)
    ends, label, before = ends.reshape(-1, 2), np.arange(len(numbers)), None
    while before is None or (label != before).any():
        before, label = label, label.copy()
        for side in (0, 1):
            np.minimum.at(label, before[ends[:, side]], before[ends].min(axis=1))
            np.minimum.at(label, ends[:, side], before[ends].min(axis=1))
        label = label[label]
    others = label != np.arange(len(numbers))
    return np.stack([numbers[label], numbers], axis=1)[others]


def similar_prints(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect the distinct numbers in ``prints``'
    only column exactly as far as steps of at most four differing bits do.
    Where many meet, each is linked to the smallest it reaches there. Families
    meet again and again, mostly with the same links, so these stay about as
    many as their members."""
    name = prints.columns[0]
    head_bits = min(32, max(1, prints.count().bit_length() - 6))
    masks = F.array(*[F.lit(int(m)) for m in flips(head_bits, HALF_RADIUS)])
    emitted = (
        prints.select(F.col(name).alias("print"), F.explode(masks).alias("mask"))
        .select(F.shiftrightunsigned("print", 64 - head_bits).bitwiseXOR(F.col("mask")).alias("head"), "print")
        .repartition("head").sortWithinPartitions("head")
    )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            a, b = contracted(meetings(rows[0], rows[1], head_bits)).T.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        held = np.empty((2, 0), np.uint64)
        for batch in batches:
            held = np.concatenate([held, [c.to_numpy().view(np.uint64) for c in batch.columns]], axis=1)
            ready = np.searchsorted(held[0], held[0][-1]) if held.size else 0
            if ready:
                yield links(held[:, :ready])
                held = held[:, ready:]
        if held.size:
            yield links(held)

    return emitted.mapInArrow(meet, "a long, b long").distinct()


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` as 16 hex digits and
    ``component_id``, the smallest id it reaches over links of fingerprints
    that differ in at most four bits.

    Null, empty and blank texts have fingerprint 0 and are linked like any
    other. Rows that repeat an id keep a row each, grouped by its own text.
    An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py()) for t in batch.column(1)), np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = materialize(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, f"id {id_type}, print long"), "fingerprints")
    prints = materialize(rows.groupBy("print").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")), "prints")
    families = connected_components(materialize(similar_prints(prints.select("print")), "print-links"))
    placed = prints.join(families.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    lowest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    named = materialize(placed.join(lowest, "component").select("print", "n", "component_id"), "print-groups")
    return join_split(rows, named, "print", "n").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
