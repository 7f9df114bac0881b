"""Text quality by hierarchical empirical Bayes.

A classifier reads each text on its own, its shape and its words; what it can't
tell, the place a text comes from often can. Grouped aggregation gives every site and every section
of a site its mean evidence. A section with few texts is shrunk towards its
site and a site towards the whole corpus, as strongly as the spread between
them suggests. A text's final score joins its own evidence with the posterior
of its section.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from overage_audit.llm.common import materialize

# Bound of the training sample, in labelled texts of each kind.
TEXTS_OF_A_KIND = 4000
# Numbers that words are hashed to.
WORD_BUCKETS = 1 << 15
UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
SENTENCE = b".,;:?'\"-"


def features(text: str) -> list[float]:
    """Shape of a text: length, variety and repetition of its words, and the
    shares of capitals, digits and unusual marks."""
    data = text.encode("utf-8", "replace")
    words, lines = data.split(), data.split(b"\n")
    size, n = max(len(data), 1), max(len(words), 1)
    without = lambda drop: (size - len(data.translate(None, drop))) / size
    return [
        math.log1p(len(words)), len(set(words)) / n, len(set(words)) / math.sqrt(n), len(data) / n / 10,
        len(set(lines)) / len(lines), without(UPPER), without(LETTERS), without(DIGITS), without(PUNCTUATION),
        without(PUNCTUATION) - without(SENTENCE), sum(map(bytes.__eq__, words, words[1:])) / n, data.count(b"http") / n,
    ]


def _expand(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, x * x, np.abs(x), np.ones((len(x), 1))], axis=1)


class Logistic:
    """Logistic regression on standardised features, their squares and sizes."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 30):
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        design = _expand(self._standard(x))
        self.weights = np.zeros(design.shape[1])
        for _ in range(steps):  # Newton's method
            p = 1 / (1 + np.exp(-np.clip(design @ self.weights, -30, 30)))
            curve = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(design.shape[1])
            self.weights += np.linalg.solve(curve, design.T @ (y - p) - ridge * self.weights)

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.spread, -5, 5)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_expand(self._standard(x)) @ self.weights, -30, 30)))


def word_buckets(text: str) -> np.ndarray:
    """The distinct words of a text, in small letters, hashed."""
    words = set(text.lower().encode("utf-8", "replace").split())
    return np.unique(np.fromiter((zlib.crc32(w) % WORD_BUCKETS for w in words), np.int64, len(words)))


class WordWeights:
    """How much more often good texts hold each hashed word than bad ones do.

    The labelled texts are dealt to two halves. A training text is weighed by
    the other half only, so the classifier learns what words tell about texts
    they weren't counted on; any other text gets the mean of both."""

    def __init__(self, counts: np.ndarray, texts: np.ndarray):
        share = (counts + 1) / (texts[:, :, None] + 2)  # by half, kind, bucket
        self.weights = np.log(share[:, 1] / share[:, 0])

    def features(self, text: str, half: int | None = None) -> list[float]:
        weights = self.weights.mean(axis=0) if half is None else self.weights[1 - half]
        found = weights[word_buckets(text)]
        return [found.sum() / math.sqrt(len(found)), found.mean()] if len(found) else [0.0, 0.0]


def _train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> tuple[Logistic, WordWeights] | None:
    """Classifier and word weights, or None without labels of both kinds."""
    known = labels.select(F.col(id_col).alias("id"), F.col("quality").cast("int").alias("good"))
    order = F.xxhash64("id")
    sample = known.filter("good = 1").orderBy(order).limit(TEXTS_OF_A_KIND).unionByName(
        known.filter("good = 0").orderBy(order).limit(TEXTS_OF_A_KIND))
    texts = materialize(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
        .select("text", "good", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)).cast("int").alias("half")), "labelled-texts")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last bucket of each half and kind counts its texts.
        counts = np.zeros((2, 2, WORD_BUCKETS + 1), np.int64)
        for batch in batches:
            for text, good, half in zip(*(c.to_pylist() for c in batch.columns)):
                counts[half, good, word_buckets(text or "")] += 1
                counts[half, good, -1] += 1
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], ["at", "n"])

    rows = texts.mapInArrow(count_words, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros((2, 2, WORD_BUCKETS + 1))
    counts.ravel()[[r["at"] for r in rows]] = [r["n"] for r in rows]
    if not counts[:, :, -1].sum(axis=0).all():
        return None
    words = WordWeights(counts[:, :, :-1], counts[:, :, -1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t or "") + words.features(t or "", half)
                 for t, half in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column(1)], ["x", "good"])

    rows = texts.mapInArrow(run, "x array<double>, good int").collect()
    return Logistic(np.array([r.x for r in rows]), np.array([r.good for r in rows])), words


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrinkage(groups: DataFrame) -> float:
    """How many texts' worth of prior a group gets, by the method of moments:
    many when groups differ no more than chance explains."""
    mean = F.sum("total") / F.sum("n")
    m = groups.agg(mean.alias("m")).first().m
    if m is None:
        return 1.0
    row = groups.agg(F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - m, 2)).alias("between"),
                     F.sum(F.col("squares") - F.col("total") * F.col("total") / F.col("n")).alias("within"),
                     F.sum("n").alias("n"), F.count(F.lit(1)).alias("k")).first()
    within = row.within / max(row.n - row.k, 1)
    spread = max((row.between - (row.k - 1) * within) / row.n, 1e-6)
    return float(min(max(within / spread, 1.0), 1e6))


def score_sites(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                site_col: str = "source", section_col: str = "lang", threshold: float = 0.5,
                examples: DataFrame | None = None, example_id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, ``evidence`` (the classifier's own
    probability that the text is good), ``site_rate``, ``section_rate`` (the
    posteriors), ``quality`` (all joined) and ``keep``.

    ``labels`` has ``quality`` 0 or 1 for some ids of ``examples``, a table with
    the columns ``example_id`` and ``text``, or of ``docs`` itself. Repeated rows
    count and are scored one by one; an empty table gives no rows. Null sites and sections are
    groups of their own; a null text counts as empty. Without labels of both
    kinds every text has evidence one half.
    """
    trained = _train(docs, labels, id_col, text_col) if examples is None else _train(examples, labels, example_id, "text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                found = np.full(part.num_rows, 0.5)
                if trained:
                    model, words = trained
                    found = model.predict(np.array(
                        [features(t or "") + words.features(t or "") for t in part.column(3).to_pylist()]))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(np.clip(found, 0.001, 0.999))],
                                                 ["id", "site", "section", "evidence"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(site_col).cast("string").alias("site"),
                        F.col(section_col).cast("string").alias("section"), F.col(text_col).alias("text"))
    scored = materialize(texts.mapInArrow(judge, f"id {id_type}, site string, section string, evidence double"), "evidence")

    sums = (F.count(F.lit(1)).alias("n"), F.sum("evidence").alias("total"), F.sum(F.pow("evidence", F.lit(2))).alias("squares"))
    sections = materialize(scored.groupBy("site", "section").agg(*sums), "sections")
    sites = sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    overall = sections.agg(F.sum("total") / F.sum("n")).first()[0] or 0.5
    to_site, to_all = _shrinkage(sections), _shrinkage(sites)
    site_rate = (F.col("total") + F.lit(to_all * overall)) / (F.col("n") + to_all)
    sites = sites.select(F.col("site").alias("of"), site_rate.alias("site_rate"))
    section_rate = (F.col("total") + F.lit(to_site) * F.col("site_rate")) / (F.col("n") + to_site)
    rates = materialize(
        sections.join(sites, F.col("site").eqNullSafe(F.col("of"))).select(
            F.col("site").alias("s"), F.col("section").alias("t"), "site_rate", section_rate.alias("section_rate")),
        "section-rates",
    )
    joined = _odds(F.col("evidence")) + _odds(F.col("section_rate")) - F.lit(math.log(overall / (1 - overall)))
    return (
        scored.join(rates, F.col("site").eqNullSafe(F.col("s")) & F.col("section").eqNullSafe(F.col("t")))
        .withColumn("quality", 1 / (1 + F.exp(-joined)))
        .select(F.col("id").alias(id_col), "evidence", "site_rate", "section_rate", "quality",
                (F.col("quality") >= threshold).alias("keep"))
    )
