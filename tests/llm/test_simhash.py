"""SimHash groups against brute force, on small rows made up here."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from overage_audit.llm import simhash

DOCS = "doc_id long, text string, id string, print int, n int, component_id int"


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def lowest_reachable(prints: list[int]) -> list[int]:
    lowest = list(range(len(prints)))
    while True:
        nearest = [min(lowest[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4) for a in prints]
        if nearest == lowest:
            return lowest
        lowest = nearest


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=5)) for _ in range(n))


def test_groups_equal_brute_force(spark):
    """Made-up texts: odd ones, and families of copies with some words changed."""
    r = random.Random(3)
    texts = [None, "", " \n\t", "one", "ONE", "One two", "a b c d", "a b c d É é", "x" * 50_000, words(1, 30_000), words(1, 30_000)]
    for family in range(15):
        base = words(family, r.choice([30, 200, 600])).split()
        for _ in range(10):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(len(copy))] = words(r.random(), 1)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x", 1, 2, 3) for i, t in enumerate(texts)], DOCS)
    prints = [plain_fingerprint(t) for t in texts]
    got = {x.doc_id: (x.fingerprint, x.component_id) for x in simhash.similar_groups(docs).collect()}
    assert got == {i: (f"{p:016x}", low) for i, (p, low) in enumerate(zip(prints, lowest_reachable(prints)))}
    assert len(set(lowest_reachable(prints))) < len(set(prints))
    assert simhash.similar_groups(docs.limit(0)).count() == 0
    twice = simhash.similar_groups(docs.union(docs)).collect()
    assert sorted((x.doc_id, x.component_id) for x in twice) == sorted((i, c) for i, (_, c) in got.items() for _ in "ab")


def test_links_connect_all_close_numbers(spark):
    """Pairs up to six bits apart, and a family that shares many variants."""
    r = np.random.default_rng(4)
    prints = {0, 1, 2**63, 2**64 - 1}
    for family in range(200):
        base = int(r.integers(0, 2**63)) * 2 + 1
        for _ in range(2 if family else 60):
            changed = r.choice(64, r.integers(0, 7 if family else 3), replace=False)
            prints.add(base ^ sum(1 << int(b) for b in changed))
    prints = sorted(prints)
    signed = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "p long")
    links = [(a % 2**64, b % 2**64) for a, b in simhash.similar_prints(signed).collect()]
    assert len(links) < 3 * len(prints)
    place, low = {p: i for i, p in enumerate(prints)}, list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            low[place[a]] = low[place[b]] = min(low[place[a]], low[place[b]])
    assert low == lowest_reachable(prints)


def test_meetings_are_close():
    """Every pair met differs in one to four bits, and contraction keeps what is connected."""
    r = np.random.default_rng(6)
    flips = (np.uint64(1) << r.integers(0, 56, (300, 3)).astype(np.uint64)).sum(axis=1)
    prints = np.unique(np.uint64(0xABCD << 48) ^ flips)
    pairs = simhash.meetings(np.full(len(prints), 0xAB, np.uint64), prints, 8)
    assert len(pairs) > len(prints) and (np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]) <= 4).all() and (pairs[:, 0] < pairs[:, 1]).all()
    few = simhash.contracted(pairs)
    assert len(few) < len(prints) and set(few.ravel().tolist()) == set(pairs.ravel().tolist())
    chain = np.array([[i + 1, i] for i in range(50)], np.uint64)
    assert simhash.contracted(chain).tolist() == [[0, i] for i in range(1, 51)]


def test_a_common_key_is_joined_apart(spark):
    from overage_audit.llm.common import join_split
    rows = spark.range(6000).selectExpr("id", "if(id < 4000, 0, id) as k")
    groups = rows.groupBy("k").count().selectExpr("k", "count as n", "k * 2 as twice")
    got = join_split(rows, groups, "k", "n")
    assert got.columns == ["id", "k", "twice"]
    assert got.count() == 6000 and got.filter("twice = 2 * k").count() == 6000
