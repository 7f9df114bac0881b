"""A Merkle manifest of a dataset: one root for all rows, and for each row a
witness that proves it against the root.

Rows are leaves of one tree for each source, and the roots of the sources are
leaves of the top tree. Sixteen nodes in a row make one of the next level.

Witnesses grow while leaves are appended in order. A new leaf joins the open
run of its level. When the run is full, every leaf below it learns its
node's neighbours there, and the run's digest is appended one level up. So
each later sibling completes what the earlier ones know. To do this on many
machines, leaves are appended in aligned blocks of 4,096, three whole levels.
The roots of the blocks are then appended like leaves, and hand what they
learn back to their block.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from overage_audit.llm.common import materialize

WIDTH = 16
# Levels of the tree that one task grows: WIDTH ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 3

STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(columns: list[Column]) -> Column:
    """SHA-256 (lower-case hex) of the columns' values. A null counts as ``-``,
    any other value as its length in UTF-8 bytes, a colon and its text."""
    texts = [c.cast("string") for c in columns]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


class GrowingTree:
    """Digests appended in order, each with its witness so far: for every
    finished level the digests before and after its node in their run."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[str, str]]] = []
        # Of each level, the nodes of the open run: digest and first leaf.
        self.open: list[list[tuple[str, int]]] = [[]]

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, first))
        if len(self.open[level]) == WIDTH:
            self._close(level)

    def _close(self, level: int) -> None:
        run = self.open[level]
        digests = [d for d, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for i, ((_, first), end) in enumerate(zip(run, ends)):
            step = "".join(digests[:i]), "".join(digests[i + 1:])
            for leaf in range(first, end):
                self.witnesses[leaf].append(step)
        self.open[level] = []
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def finish(self, levels: int | None) -> str:
        """Close the open runs of the lowest ``levels``, or of all until one
        node is left, and return that node."""
        level = 0
        while level < levels if levels is not None else len(self.open) > level + 1 or len(self.open[level]) > 1:
            if self.open[level]:
                self._close(level)
            level += 1
        return self.open[level][0][0]


def _block_tree(leaves: pa.Table, levels: int) -> tuple[GrowingTree, str]:
    tree = GrowingTree()
    for digest in leaves["digest"].to_pylist():
        tree.append(digest)
    return tree, tree.finish(None if leaves["alone"][0].as_py() else levels)


def _climb(nodes: DataFrame, largest: int, above: Callable[[DataFrame], DataFrame], levels: int) -> DataFrame:
    """``row``, ``witness`` and ``roots`` of ``nodes``: ``tree``, ``at`` (place
    in it), ``digest``, ``nodes`` (of the tree) and ``row``. ``largest`` is the
    greatest node count. ``above`` gets the root of each tree (``tree``,
    ``digest``) and tells its own ``witness`` and ``roots`` from there on."""
    size = WIDTH ** levels
    blocks = nodes.withColumn("block", F.expr(f"at div {size}")).withColumn("alone", F.col("nodes") <= size)

    def block_root(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("at")
        return pa.table({"tree": leaves["tree"][:1], "block": leaves["block"][:1],
                         "digest": [_block_tree(leaves, levels)[1]], "nodes": leaves["nodes"][:1]})

    roots = materialize(blocks.drop("row").groupBy("tree", "block").applyInArrow(
        block_root, "tree string, block long, digest string, nodes long"), "block-roots")
    if largest > size:
        appended = roots.select("tree", F.col("block").alias("at"), "digest", F.expr(f"(nodes + {size - 1}) div {size}").alias("nodes"),
                                F.struct("tree", "block").alias("row"))
        known = _climb(appended, -(-largest // size), above, levels).select("row.*", "witness", "roots")
    else:
        known = above(roots.select("tree", "digest")).select("tree", F.lit(0).cast("long").alias("block"), "witness", "roots")
    known = materialize(known, "block-witnesses")

    def extend(leaves: pa.Table, block: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("at")
        further = [(s["before"], s["after"]) for s in block["witness"][0].as_py()]
        steps = [own + further for own in _block_tree(leaves, levels)[0].witnesses]
        flat = [step for own in steps for step in own]
        before, after = (pa.array([step[side] for step in flat], pa.string()) for side in (0, 1))
        return pa.table({
            "row": leaves["row"],
            "witness": pa.ListArray.from_arrays(
                pa.array([0, *accumulate(map(len, steps))], pa.int32()), pa.StructArray.from_arrays([before, after], ["before", "after"])),
            "roots": pa.array([block["roots"][0].as_py()] * len(leaves), pa.list_(pa.string()))})

    row_type = nodes.schema["row"].dataType.simpleString()
    return blocks.groupBy("tree", "block").cogroup(known.groupBy("tree", "block")).applyInArrow(
        extend, f"row {row_type}, witness {STEPS}, roots array<string>")


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``at``, their place from 0 within their ``tree`` by
    ``order``, and ``nodes``, the number of rows there. Every task counts its own
    range of the sorted rows; only these counts are added up."""
    placed = materialize(
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("part", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()), "sorted")
    ranges = placed.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("line").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes"))
    return placed.join(ranges, ["tree", "part"]).select(*rows.columns, (F.col("line") + F.col("shift")).alias("at"), "nodes")


def _trees(rows: DataFrame, above: Callable[[DataFrame], DataFrame], levels: int, *order: str) -> DataFrame:
    """``row``, ``witness`` and ``roots`` of ``rows`` (``tree``, ``digest``, ``row`` and the columns of ``order``)."""
    nodes = materialize(_numbered(rows, *order).select("tree", "at", "digest", "nodes", "row"), "leaves")
    return _climb(nodes, nodes.agg(F.max("nodes")).first()[0] or 0, above, levels)


def witnessed(leaves: DataFrame, id_col: str = "doc_id", source_col: str = "source", leaf_col: str = "leaf",
              levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with ``subroot`` of their source's tree, ``root`` of the whole
    manifest and ``witness``: for each level from the leaf to the root, the
    digests ``before`` and ``after`` its node.

    Leaves are ordered by id within their source, and sources by their UTF-8
    bytes, null first. Rows that share an id are ordered by digest. A single
    leaf is its source's root, and a single source's root is the manifest's.
    Other columns are kept, but for those of the three names above; an empty
    table gives an empty result.
    """
    names = [c for c in leaves.columns if c not in ("subroot", "root", "witness")]

    def root_of_all(roots: DataFrame) -> DataFrame:
        return roots.select("tree", F.array().cast(STEPS).alias("witness"), F.array("digest").alias("roots"))

    def root_of_sources(roots: DataFrame) -> DataFrame:
        sources = roots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest", F.struct("tree", "digest").alias("row"))
        return _trees(sources, root_of_all, levels, "name").select(
            "row.tree", "witness", F.concat(F.array("row.digest"), "roots").alias("roots"))

    # The mark puts every source, also an empty one, after null.
    tree = F.coalesce(F.concat(F.lit(":"), F.col(source_col).cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.struct(*names).alias("row"))
    return _trees(rows, root_of_sources, levels, "id", "digest").select(
        *[F.col("row")[c].alias(c) for c in names], F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "witness")


def folded(leaf: Column, witness: Column) -> Column:
    """The root that ``leaf`` and its ``witness`` lead to."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def check_received(docs: DataFrame, columns: list[str], received: dict[str, str],
                   id_col: str = "doc_id", source_col: str = "source", levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the manifest of ``docs`` and prove each row as it was received.

    A leaf is made of ``columns``; ``received`` names, for some of them, the
    column with the value that arrived. One row per row of ``docs``: id,
    ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all digests of the
    witness), ``folded_root`` (where the received leaf leads) and ``verified``.
    """
    leaves = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), leaf_digest([F.col(c) for c in columns]).alias("leaf"),
        leaf_digest([F.col(received.get(c, c)) for c in columns]).alias("received"))
    proven = witnessed(leaves, "id", levels=levels).withColumn("folded_root", folded(F.col("received"), F.col("witness")))
    siblings = F.transform("witness", lambda step: F.concat(step["before"], step["after"]))
    return proven.select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", F.sha2(F.array_join(siblings, "").cast("binary"), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
