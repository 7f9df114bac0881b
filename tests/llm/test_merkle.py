"""The manifest against a plain recursive tree, on small rows made up here."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from overage_audit.llm import merkle

COLUMNS = ["doc_id", "source", "text"]


def digest(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """Root and, for each node, its siblings of every level, bottom to top."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for i in range(len(run)):
                for leaf in below[start + i]:
                    proofs[leaf].append("".join(run[:i] + run[i + 1:]))
        below = [sum(below[i:i + 16], []) for i in range(0, len(nodes), 16)]
        nodes = [digest("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], ["".join(p) for p in proofs]


def plain_manifest(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    sources = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        sources[row[1]].append((row[0], digest("".join(map(field, row)))))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for _, leaf in sources[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    return {i: (leaf, trees[s][0], root, digest(proof + further))
            for s, further in zip(names, above) for (i, leaf), proof in zip(sources[s], trees[s][1])}


@pytest.mark.parametrize("levels", [1, 3])
@pytest.mark.parametrize("sizes", [
    {"a": 1}, {None: 1, "": 1, "é": 2, "b": 16, "B": 17}, {"a": 600, None: 257, "z": 15}, {f"s{i}": 1 + i % 3 for i in range(300)}])
def test_manifest_equals_a_plain_tree(spark, sizes, levels):
    """Also with blocks of one level, so that roots are appended several times."""
    names = [s for s, n in sizes.items() for _ in range(n)]
    rows = [(i * 7919 % 100_003, s, None if i % 5 == 0 else f"Text é {i}" if i % 3 else "") for i, s in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr(
        "*", "lower(text) as arrived", "1 as tree", "'x' as digest", "2 as root")
    got = {r.doc_id: r for r in merkle.check_received(docs, COLUMNS, {"text": "arrived"}, levels=levels).collect()}
    want = plain_manifest(rows)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
    for i, _, text in rows:
        assert got[i].verified == (not text) == (got[i].folded_root == got[i].root)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (2, None, None)], "doc_id long, source string, text string")
    rows = merkle.check_received(docs, COLUMNS, {}).collect()
    assert len(rows) == 4 and all(r.verified for r in rows) and len({r.proof_sha256 for r in rows}) == 3
    assert merkle.check_received(docs.limit(0), COLUMNS, {}).count() == 0
