"""Near-duplicate texts: an exact Jaccard join of word n-grams by parity sketches.

A text's set is its distinct five-word shingles. Shingles are dealt by hash to
the words of a sketch, and each word is the XOR of its shingles' hashes. One
differing shingle changes one word, so the Hamming distance of two sketches,
in words, is at most the symmetric difference of the sets. A similarity of
0.8 bounds that difference by D = (|A| + |B|) / 9.

Pigeonhole: two linked sets agree in all but D words. With the words of both
ordered alike, the first D + 1 of each must therefore share one. Those words
are the join keys; words with many shingles come first, as they say most. The
number of words grows with the size band of the larger set, and a set that can
be the smaller one of a pair across bands takes part in both. Sets of less than
eight shingles fill too few words to tell them apart; their keys are the set
itself and the set without each one of its shingles.

Large families of similar texts would meet in the same keys over and over. So
a first pass links each text to one member of its family through a few keys
and contracts what is connected. The second pass uses all keys, but only pairs
texts of different components. Every pair is verified on the whole texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overage_audit.llm.common import materialize
from overage_audit.llm.components import connected_components
from overage_audit.llm.membership import drop_members, keep_possible

SHINGLE = 5
# Keys of a text that the contracting pass uses.
FIRST_KEYS = 8
# Bits of the small parity sketch that rules out most pairs before their texts are read.
PARITY_BITS = 512
# Sketches that the empty words of a small set are tied through, one after another.
MOST_SKETCHES = 3


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text. ASCII capitals count as
    small letters, and only ASCII white space parts words, which is what
    ``bytes`` does. Fewer than five words make one shingle."""
    if not os.environ.get("PYTHONHASHSEED", "").isdigit():
        raise RuntimeError("workers need a fixed PYTHONHASHSEED to agree on hashes")
    cut = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    words = np.fromiter(map(hash, chain.from_iterable(cut)), np.int64).view(np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    rolled = words.copy()
    for i in range(1, SHINGLE):
        rolled = rolled[:max(len(words) - i, 0)] * factor + words[i:] if len(words) > i else rolled[:0]
    rolled = mix(rolled)
    out, at = [], 0
    for own in cut:
        n = len(own)
        if n >= SHINGLE:
            out.append(np.unique(rolled[at:at + n - SHINGLE + 1]))
        elif n:
            whole = np.uint64(n)
            for w in words[at:at + n]:
                whole = np.uint64((int(whole) * int(factor) + int(w)) % 2**64)
            out.append(mix(np.array([whole])))
        else:
            out.append(np.empty(0, np.uint64))
        at += n
    return out


def most_different(n: np.ndarray | int) -> np.ndarray | int:
    """The largest symmetric difference of a set of ``n`` with a similar one."""
    return (n + n * 5 // 4) // 9


def _tiny_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of a set of less than eight shingles. A similar one of these sizes
    lacks at most one of them, so the two share the hash of the smaller set.
    Sets of four or less are similar only to their equals."""
    whole = np.bitwise_xor.reduce(shingles)
    return mix(np.append(whole, whole ^ shingles) if len(shingles) > 4 else np.array([whole]))


def _sketch_keys(sets: list[np.ndarray], band: np.ndarray, depth: int = 0) -> list[np.ndarray]:
    """The words of each sketch that a similar set of the same ``band`` must
    share one of. An empty word says nothing about a set. Where too few others
    are left, it is tied in turn to each key of a sketch dealt anew."""
    n = np.array([len(s) for s in sets])
    most = most_different(2 ** band - 1)
    length = most + 1 + np.where(most > 0, (most * 3 + 19) // 20 + 1, 0)
    first = np.cumsum(length) - length
    flat = np.concatenate(sets)
    dealt = mix(flat + np.uint64(depth)) if depth else flat
    word = np.repeat(first, n) + ((dealt >> np.uint64(32)) % np.repeat(length, n).astype(np.uint64)).astype(np.int64)
    order = np.argsort(word, kind="stable")
    filled, start = np.unique(word[order], return_index=True)
    value, count = np.zeros(length.sum(), np.uint64), np.bincount(word, minlength=length.sum())
    value[filled] = np.bitwise_xor.reduceat(flat[order], start)
    place = np.arange(length.sum()) - np.repeat(first, length)
    value = mix(value + (np.repeat(band, length) * 2**40 + place).astype(np.uint64))
    row = np.repeat(np.arange(len(sets)), length)
    order = np.lexsort((value, -count, row))
    chosen = order[place < np.repeat(most_different(n) + 1, length)]
    ends = np.cumsum(np.minimum(most_different(n) + 1, length))[:-1]
    keys, empty = np.split(value[chosen], ends), np.split(count[chosen] == 0, ends)
    vague = [i for i, e in enumerate(empty) if e.any()] if depth < MOST_SKETCHES - 1 else []
    if vague:
        for i, further in zip(vague, _sketch_keys([sets[i] for i in vague], band[vague], depth + 1)):
            tied = mix(keys[i][empty[i]][:, None] + further[None, :]).ravel()
            keys[i] = np.concatenate([keys[i][~empty[i]], tied])
    return keys


def join_keys(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The join keys of each set, those of its own band before others."""
    sizes = np.array([len(s) for s in sets])
    own_band, next_band = np.frexp(sizes)[1], np.frexp(sizes * 5 // 4)[1]
    keys = [[_tiny_keys(s)] if 0 < len(s) < 8 else [] for s in sets]
    for band, wanted in ((own_band, sizes >= 8), (next_band, (next_band != own_band) & (next_band > 3))):
        chosen = np.flatnonzero(wanted)
        if len(chosen):
            for i, found in zip(chosen, _sketch_keys([sets[i] for i in chosen], band[chosen].astype(np.int64))):
                keys[i].append(found)
    return [np.concatenate(k) if k else np.empty(0, np.uint64) for k in keys]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _row_name(id_col: str, text_col: str) -> list[Column]:
    """What tells rows apart: id, and a hash of the text as rows may share an id."""
    return [F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("version")]


def _profiles(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per text: id, version, size of its set, a hash that names the set, sketch and keys."""
    numbers = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                sets = shingle_sets(part.column(2).to_pylist())
                names = [int(np.bitwise_xor.reduce(mix(s + np.uint64(len(s)))).view(np.int64)) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(map(len, sets), pa.int64()), pa.array(names, pa.int64()),
                     pa.array([parity_sketch(s) for s in sets], numbers),
                     pa.array([k.view(np.int64) for k in join_keys(sets)], numbers)],
                    ["id", "version", "n", "set", "sketch", "keys"])

    return docs.select(*_row_name(id_col, text_col), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, version long, n long, set long, sketch array<long>, keys array<long>")


def _can_link(a: str, b: str) -> str:
    """Whether sizes and parity sketches allow two sets to be similar."""
    distance = " + ".join(f"bit_count({a}.sketch[{i}] ^ {b}.sketch[{i}])" for i in range(PARITY_BITS // 64))
    return f"9 * greatest(abs({a}.n - {b}.n), {distance}) <= {a}.n + {b}.n"


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of sets that are similar, by their texts."""
    pairs = materialize(pairs, "candidates")
    wanted = materialize(
        pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets, "set").select("id", "version", "set"),
        "wanted")
    texts = docs.select(*_row_name(id_col, text_col), F.col(text_col).alias("text"))
    texts = materialize(
        keep_possible(texts, "id", wanted.select("id")).join(wanted, ["id", "version"]).select("set", "text")
        .dropDuplicates(["set"]),
        "texts")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                if len(known) > 2000:
                    known.clear()
                a, b = part.column(0).to_pylist(), part.column(1).to_pylist()
                texts = {**dict(zip(a, part.column(2))), **dict(zip(b, part.column(3)))}
                new = [k for k in texts if k not in known]
                known.update(zip(new, shingle_sets([texts[k].as_py() for k in new])))
                shared = [len(np.intersect1d(known[x], known[y], assume_unique=True)) for x, y in zip(a, b)]
                linked = [100 * s >= 80 * (len(known[x]) + len(known[y]) - s) for x, y, s in zip(a, b, shared)]
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return materialize(
        pairs.join(texts.select(F.col("set").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("set").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"),
        "verified")


def _family_links(profiles: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs that tie large families together: each set with the smallest set
    of its first keys, and with the one most like it among these."""
    members = profiles.select("set", F.explode(F.slice("keys", 1, FIRST_KEYS)).alias("key")).distinct()
    hubs = materialize(members.groupBy("key").agg(F.min("set").alias("hub"), F.max("set").alias("last"))
                       .filter("hub <> last").select("key", "hub"), "hubs")
    near = members.join(hubs, "key").filter("set <> hub").select("hub", "set").distinct()
    x, y = sets.alias("x"), sets.alias("y")
    near = near.join(x, F.col("hub") == F.col("x.set")).join(y, near["set"] == F.col("y.set")).filter(_can_link("x", "y"))
    distance = F.expr(" + ".join(f"bit_count(x.sketch[{i}] ^ y.sketch[{i}])" for i in range(PARITY_BITS // 64)))
    return near.groupBy(F.col("y.set").alias("b")).agg(
        F.array_distinct(F.array(F.min("hub"), F.min(F.struct(distance.alias("d"), "hub"))["hub"])).alias("hubs")
    ).select(F.explode("hubs").alias("a"), "b")


def _cross_pairs(profiles: DataFrame, sets: DataFrame, families: DataFrame) -> DataFrame:
    """Pairs of sets that share a key but not yet a component."""
    placed = materialize(
        sets.join(families.withColumnRenamed("node", "set"), "set", "left")
        .select("set", "n", "sketch", F.coalesce("component", "set").alias("component")), "placed")
    keys = profiles.join(placed.select("set", "component"), "set").select("set", "component", F.explode("keys").alias("key"))
    mixed = materialize(
        keys.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .filter("low <> high").select("key"), "mixed-keys")
    members = keep_possible(profiles.select("set", F.explode("keys").alias("key")), "key", mixed)
    members = materialize(members.join(mixed, "key", "left_semi").distinct().join(placed, "set"), "members")
    return members.alias("x").join(
        members.alias("y"),
        F.expr(f"x.key = y.key and x.component < y.component and {_can_link('x', 'y')}"),
    ).select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct()


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per row of ``docs``: id, version, size of its set and component."""
    profiles = materialize(_profiles(docs, id_col, text_col), "profiles")
    sets = materialize(
        profiles.filter("n > 0").groupBy("set").agg(
            F.min(F.struct("id", "version")).alias("first"), F.first("n").alias("n"), F.first("sketch").alias("sketch")
        ).select("set", "first.id", "first.version", "n", "sketch"), "sets")
    family = _verified(_family_links(profiles, sets), sets, docs, id_col, text_col)
    families = connected_components(family)
    cross = _verified(_cross_pairs(profiles, sets, families), sets, docs, id_col, text_col)
    links = family.unionByName(cross)
    placed = sets.select("set", "id").join(
        connected_components(links).withColumnRenamed("node", "set"), "set", "left"
    ).withColumn("component", F.coalesce("component", "set"))
    lowest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    named = materialize(placed.join(lowest, "component").select("set", "component_id"), "components")
    return profiles.join(named, "set", "left").select(
        "id", "version", "n", F.coalesce("component_id", "id").alias("component_id"))


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_shingles`` and ``component_id``, the
    smallest id it reaches over links of similarity 0.8 or more.

    Null and empty texts have no shingles and are linked with nothing. Texts
    with equal sets are one to the join and always end up together; repeated
    ids keep a row each, grouped by its own text.
    """
    return _grouped(docs, id_col, text_col).select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without near-duplicates: of each group, the smallest id stays.
    Rows that share an id are dropped or kept each by its own text."""
    groups = materialize(_grouped(docs, id_col, text_col), "similar-groups")
    others = groups.filter("component_id <> id").select(F.struct("id", "version").alias("name")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), F.struct(*_row_name(id_col, text_col)).alias("name"))
    return drop_members(rows, "name", others).select("doc.*")
