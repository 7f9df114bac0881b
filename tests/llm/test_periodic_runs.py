"""Periodic runs against a plain search, on small word lists made up here."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import numpy as np

from overage_audit.llm import periodic_runs


def plain_runs(words):
    """All maximal stretches of each period, with only the smallest one kept."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(24, 3 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def texts():
    r = random.Random(7)
    yield from ([], ["a"], ["a"] * 23, ["a"] * 24, ["a", "b"] * 12, list("abcabcab") * 3 + ["x"])
    for _ in range(400):
        words = []
        while len(words) < r.choice([20, 60, 300]):
            block = r.choices("abc" if r.random() < 0.6 else "abcdefghijklmnop", k=r.choice([1, 2, 3, 5, 8, 13, 40]))
            words += (block * r.randint(1, 9))[:r.randint(1, 200)]
        yield words


def test_runs_equal_a_plain_search():
    several = 0
    for words in texts():
        runs = periodic_runs.find_runs([w.encode() for w in words])
        assert list(map(tuple, runs.tolist())) == plain_runs(words)
        several += len(runs) > 1
    assert several > 50


def test_small_steps_find_the_same(monkeypatch):
    words = [w.encode() for w in (list("abcdefghij") * 30 + ["x"] * 50) * 2]
    whole = periodic_runs.find_runs(words)
    monkeypatch.setattr(periodic_runs, "STEP", 100)
    assert np.array_equal(whole, periodic_runs.find_runs(words)) and len(whole)


def test_extensions_equal_plain_comparison():
    r = np.random.default_rng(5)
    for n in (1, 2, 7, 30, 200):
        words = np.tile(r.integers(1, 3, max(1, n // 3)), 4)[:n].astype(np.int64)
        extensions = periodic_runs.Extensions(words)
        a, b = np.triu_indices(n + 1, 1)
        want = [next((k for k in range(n - j) if words[i + k] != words[j + k]), n - j) for i, j in zip(a, b)]
        assert extensions.common(a, b).tolist() == want


def test_report(spark):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    rows = [None, "", " \n ", "é 日 " * 30, "x y " + "a b c\t" * 9 + "z " + "d\n" * 27, "one two", " ".join(map(str, range(90_000)))]
    docs = spark.createDataFrame([(i, t, "k", 5) for i, t in enumerate(rows)], "doc_id long, text string, runs string, start int")
    got = {r.doc_id: r for r in periodic_runs.summarize_repeats(docs).collect()}
    for i, text in enumerate(rows):
        words = (text or "").encode().decode().split()
        runs = plain_runs(words) if len(words) < 1000 else []
        dropped = {j for s, n, q in runs for j in range(s + q, s + n)}
        assert got[i].collapsed_sha256 == sha(" ".join(w for j, w in enumerate(words) if j not in dropped))
        assert got[i].runs_sha256 == sha("".join(f"{s},{n},{q}\n" for s, n, q in runs))
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (got[i].n_runs, got[i].start, got[i].length, got[i].period) == (len(runs), *best)
        assert got[i].exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert got[4].n_runs == 2
    assert periodic_runs.summarize_repeats(docs.limit(0)).count() == 0
    assert periodic_runs.collapse_repeats(docs.union(docs)).count() == 2 * len(rows)
