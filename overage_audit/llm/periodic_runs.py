"""Passages that repeat periodically, such as a line or a block copied over and over.

A run is a stretch of words with smallest period q, at least three periods
and 24 words long, that can't be extended on either side. Its first grid point
(a multiple of q) and the next one begin with the same nine words. So the
harmonic grid, all multiples of all periods, is searched for such pairs, which
takes about n log n looks. From each pair found, the longest common extensions
to both sides give the run.

Extensions come from a difference cover. Of seven positions in a row three are
sampled, such that any two positions reach sampled ones after the same few
steps. Only suffixes at sampled positions are sorted. An extension compares
those few words and then looks up the smallest common prefix between the two
suffixes, in a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
# Words that a run's first two grid points have in common at least: with period
# q they are MIN_WORDS - 2q + 1 or, if more, (MIN_PERIODS - 2) * q + 1.
COMMON = 9
# Grid points looked at in one step; bounds the memory for very long texts.
STEP = 1 << 21

# Every difference modulo CYCLE is one of two elements of COVER.
COVER, CYCLE = (0, 1, 3), 7
PLACE = np.array([COVER.index(i) if i in COVER else -1 for i in range(CYCLE)])
SHIFT = np.array([[next(d for d in range(CYCLE) if (i + d) % CYCLE in COVER and (j + d) % CYCLE in COVER)
                   for j in range(CYCLE)] for i in range(CYCLE)])


def renumbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Ranks, from 1, of the pairs of two columns of small numbers."""
    return np.unique(first * (second.max() + 1) + second, return_inverse=True)[1] + 1


class Extensions:
    """Longest common extensions in a sequence of word numbers (from 1)."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self.words = np.concatenate([words, np.zeros(2 * CYCLE, np.int64)])
        every = np.arange(self.n)
        at = every[PLACE[every % CYCLE] >= 0]
        # Ranks of the samples by their first CYCLE, 2 * CYCLE, 4 * CYCLE ... words.
        rank = self.words[at]
        for i in range(1, CYCLE):
            rank = renumbered(rank, self.words[at + i])
        self.ranks = [self._padded(rank)]
        while rank.max() < len(at):
            rank = renumbered(rank, self._ahead(self.ranks[-1], np.arange(len(at)), len(self.ranks) - 1))
            self.ranks.append(self._padded(rank))
        self.order = rank - 1
        # Common prefix of each sorted suffix with the next, and minima over 2, 4, 8 ... of them.
        by_rank = np.argsort(rank)
        self.least = [self._common(at[by_rank[:-1]], at[by_rank[1:]])]
        width = 1
        while 2 * width <= len(self.least[0]):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    @staticmethod
    def _padded(rank: np.ndarray) -> np.ndarray:
        return np.append(rank, 0)

    @staticmethod
    def _ahead(ranks: np.ndarray, sample: np.ndarray, level: int) -> np.ndarray:
        """Ranks of the suffixes CYCLE * 2**level words after ``sample``; 0 beyond the end."""
        return ranks[np.minimum(sample + (len(COVER) << level), len(ranks) - 1)]

    def _sample(self, at: np.ndarray) -> np.ndarray:
        return at // CYCLE * len(COVER) + PLACE[at % CYCLE]

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefixes of different sampled suffixes: by doubled ranks, then words."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.ranks) - 1, -1, -1):
            ranks, last = self.ranks[level], len(self.ranks[level]) - 1
            x, y = (np.minimum(self._sample(p + length), last) for p in (a, b))
            length += np.where(ranks[x] == ranks[y], CYCLE << level, 0)
        return length + self._leading(a + length, b + length, np.full(len(a), CYCLE))

    def _leading(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of the next ``most`` words agree before the first that doesn't."""
        count, same = np.zeros(len(a), np.int64), np.ones(len(a), bool)
        for i in range(CYCLE):
            same &= (i < most) & (self.words[np.minimum(a + i, self.n + i)] == self.words[np.minimum(b + i, self.n + i)])
            count += same
        return count

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For positions ``a`` < ``b`` (up to n), how many words from them on agree."""
        steps = SHIFT[a % CYCLE, b % CYCLE]
        length = self._leading(a, b, steps)
        further = np.flatnonzero((length == steps) & (b + steps < self.n))
        x, y = (self.order[self._sample((p + steps)[further])] for p in (a, b))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            of, least = level == k, self.least[k]
            length[further[of]] += np.minimum(least[low[of]], least[high[of] - (1 << k)])
        return length


def repeated_starts(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points (position, period) that begin with the same COMMON words as
    the next one, by a hash of these words."""
    n, factor = len(words), np.uint64(0x9E3779B97F4A7C15)
    grams = np.zeros(n - COMMON + 1, np.uint64)
    for i in range(COMMON):
        grams = grams * factor + words[i:i + len(grams)].view(np.uint64)
    periods = np.arange(1, n // MIN_PERIODS + 1)
    points = (len(grams) - 1 - periods) // periods + 1
    ends = np.cumsum(points)
    first = 0
    while first < len(periods):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - points[first] + STEP)))
        own = points[first:last]
        period = np.repeat(periods[first:last], own)
        at = (np.arange(len(period)) - np.repeat(np.cumsum(own) - own, own)) * period
        same = grams[at] == grams[at + period]
        yield at[same], period[same]
        first = last


def find_runs(words: list[bytes]) -> np.ndarray:
    """Rows (start, length, period) of all runs, in this order."""
    none = np.empty((0, 3), np.int64)
    if len(words) < MIN_WORDS:
        return none
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    forward = backward = None
    found = none
    for at, period in repeated_starts(hashes):
        if not len(at):
            continue
        if forward is None:
            numbers: dict[bytes, int] = {}
            exact = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for w in words), np.int64, len(words))
            forward, backward = Extensions(exact), Extensions(exact[::-1])
        start = at - backward.common(len(words) - at - period, len(words) - at)
        length = at + period + forward.common(at, at + period) - start
        long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found = np.concatenate([found, np.stack([start, length, period], axis=1)[long]])
        # A run is met at many grid points, and under multiples of its period.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        fresh = np.ones(len(found), bool)
        fresh[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
        found = found[fresh]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, each run cut down to its first period."""
    if not len(runs):
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)])


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``runs`` (array of start, length and
    period, in words from 0) and ``collapsed``, the text without repetitions,
    its words joined by single blanks.

    ASCII white space parts words; they are compared as they stand. Null and
    empty texts have no runs and collapse to an empty text. Rows are
    independent: repeated rows give repeated results, an empty table none.
    """
    fields = ("start", "length", "period")
    run_type = pa.struct([(f, pa.int64()) for f in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                cut = [(t or b"").split() for t in part.column(1).to_pylist()]
                runs = [find_runs(words) for words in cut]
                every = np.concatenate(runs)
                offsets = np.cumsum([0, *map(len, runs)])
                yield pa.RecordBatch.from_arrays([
                    part.column(0),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(every[:, i]) for i in range(3)], fields=list(run_type))),
                    pa.array(map(collapse, cut, runs), pa.binary()),
                ], ["id", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(
        run, f"id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed binary"
    ).select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))


def summarize_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``n_runs``, the run with most periods
    (``start``, ``length``, ``period``, ``exponent_milli``; null without runs,
    ties to the smallest start, then period), and digests of all runs and of
    the collapsed text."""
    # Quotients of numbers below 2**26 differ as doubles whenever they differ at all.
    ranked = F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length")))
    best = F.array_min(ranked)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_repeats(docs, id_col, text_col).withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
