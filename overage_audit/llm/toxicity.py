"""Toxic texts by a bidirectional gated recurrent network, trained in numpy.

A text is read in overlapping windows of words. Each word enters as the sum of
what its spelling as a whole and its character four-grams say; a recurrent
layer reads the window both ways and attention pools its states into one
score. The score of a text is that of its most toxic window, so length doesn't
dilute it.

Labels cover whole texts. In training, each labelled text is represented by
the window the network finds most toxic so far, along with random ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, STRIDE = 32, 16
BUCKETS, WORD_SIZE, CHAR_SIZE, HIDDEN = 1 << 14, 8, 12, 8
# Words a task remembers, about 400 bytes each; a full memory starts afresh.
MEMORY = 100_000
# Bounds of the training sample: labelled texts of each kind.
TOXIC_TEXTS, CLEAN_TEXTS = 2000, 4000
# Stands for a text without words; a dash is never a word.
NO_WORDS = ["-"]

Scored = Iterator[tuple[pa.RecordBatch, np.ndarray]]

# White space, digits and ASCII punctuation part words.
PARTS = {c: " " for c in range(128) if not chr(c).isalpha()}


def split_words(text: str) -> list[str]:
    return text.lower().translate(PARTS).split()


def window_starts(n: int) -> range | list[int]:
    """Overlapping windows that cover ``n`` words, the last one at the end."""
    return [0] if n <= WINDOW else [*range(0, n - WINDOW, STRIDE), n - WINDOW]


def spellings(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of each word, buckets of all four-grams, and where each word's start."""
    whole = np.array([zlib.crc32(w.encode("utf-8", "replace")) % BUCKETS for w in words], np.int64)
    letters = np.frombuffer("".join([f"^{w}$$" for w in words]).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    lengths = np.array([len(w) for w in words], np.int64)
    starts = np.cumsum(lengths + 3) - lengths - 3
    grams = letters[:-3] * 1_000_003 + letters[1:-2] * 10_007 + letters[2:-1] * 101 + letters[3:]
    grams = (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)).astype(np.int64) % BUCKETS
    inside = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
    return whole, grams[inside], np.cumsum(lengths) - lengths


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows of ``values`` that share an ``index``."""
    order = np.argsort(index, kind="stable")
    at, first = np.unique(index[order], return_index=True)
    out = np.zeros((size, values.shape[1]), np.float32)
    out[at] = np.add.reduceat(values[order], first, axis=0)
    return out


class Network:
    """Weights and passes. Gates are kept as (direction, window, 3 * HIDDEN)."""

    def __init__(self, seed: int = 1):
        r = np.random.default_rng(seed)
        size = WORD_SIZE + CHAR_SIZE
        normal = lambda *shape, scale: (r.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {
            "words": normal(BUCKETS, WORD_SIZE, scale=0.1), "grams": normal(BUCKETS, CHAR_SIZE, scale=0.1),
            "into": normal(size, 6 * HIDDEN, scale=size ** -0.5), "bias": np.zeros(6 * HIDDEN, np.float32),
            "again": normal(2, HIDDEN, 3 * HIDDEN, scale=HIDDEN ** -0.5),
            "attend": normal(2 * HIDDEN, scale=0.1), "out": normal(2 * HIDDEN, scale=0.3), "base": np.full(1, -1, np.float32),
        }

    def word_inputs(self, spelled: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        whole, grams, starts = spelled
        lengths = np.diff(starts, append=len(grams))[:, None]
        chars = np.add.reduceat(self.weights["grams"][grams], starts, axis=0) / np.sqrt(lengths)
        return np.concatenate([self.weights["words"][whole], chars], axis=1).astype(np.float32)

    def gates(self, inputs: np.ndarray) -> np.ndarray:
        return inputs @ self.weights["into"] + self.weights["bias"]

    def forward(self, gates: np.ndarray, there: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows from ``gates`` (window, word, 6 * HIDDEN); ``there``
        tells words from padding. ``keep`` receives what training needs."""
        n, length, _ = gates.shape
        both = np.empty((length, 2, n, 3 * HIDDEN), np.float32)
        both[:, 0] = gates[:, :, :3 * HIDDEN].transpose(1, 0, 2)
        both[:, 1] = gates[:, ::-1, 3 * HIDDEN:].transpose(1, 0, 2)
        full = there.all()
        state = np.zeros((2, n, HIDDEN), np.float32)
        states = np.empty((n, length, 2 * HIDDEN), np.float32)
        for t in range(length):
            again = state @ self.weights["again"]
            zr = sigmoid(both[t, :, :, :2 * HIDDEN] + again[:, :, :2 * HIDDEN])
            z, r = zr[:, :, :HIDDEN], zr[:, :, HIDDEN:]
            new = np.tanh(both[t, :, :, 2 * HIDDEN:] + r * again[:, :, 2 * HIDDEN:])
            after = new + z * (state - new)
            on = None if full else np.stack([there[:, t], there[:, length - 1 - t]])[:, :, None]
            if keep is not None:
                keep.append((state, again, z, r, new, on))
            state = after if full else np.where(on, after, state)
            states[:, t, :HIDDEN], states[:, length - 1 - t, HIDDEN:] = state
        weight = states @ self.weights["attend"]
        weight = np.exp(weight - weight.max(axis=1, keepdims=True)) * there
        weight /= weight.sum(axis=1, keepdims=True)
        pooled = np.einsum("nt,nth->nh", weight, states)
        if keep is not None:
            keep += [states, weight, pooled]
        return pooled @ self.weights["out"] + self.weights["base"]

    def gradients(self, spelled: tuple, rows: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss of windows, whose words are ``rows`` of ``spelled``."""
        w, keep = self.weights, []
        inputs = self.word_inputs(spelled)
        logits = self.forward(self.gates(inputs)[rows], there, keep)
        states, weight, pooled = keep[-3:]
        error = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
        by_pooled = error[:, None] * w["out"]
        by_weight = np.einsum("nh,nth->nt", by_pooled, states)
        by_weight = weight * (by_weight - (weight * by_weight).sum(axis=1, keepdims=True))
        by_states = weight[:, :, None] * by_pooled[:, None] + by_weight[:, :, None] * w["attend"]
        found = {"out": pooled.T @ error, "base": error.sum(keepdims=True),
                 "attend": np.einsum("nt,nth->h", by_weight, states), "again": np.zeros_like(w["again"])}
        n, length = rows.shape
        by_gates = np.empty((n, length, 6 * HIDDEN), np.float32)
        back = np.zeros((2, n, HIDDEN), np.float32)
        for t in range(length - 1, -1, -1):
            state, again, z, r, new, on = keep[t]
            back = back + np.stack([by_states[:, t, :HIDDEN], by_states[:, length - 1 - t, HIDDEN:]])
            here = back if on is None else back * on
            to_new = here * (1 - z) * (1 - new * new)
            to_z = here * (state - new) * z * (1 - z)
            to_r = to_new * again[:, :, 2 * HIDDEN:] * r * (1 - r)
            to_again = np.concatenate([to_z, to_r, to_new * r], axis=2)
            found["again"] += state.transpose(0, 2, 1) @ to_again
            gate = np.concatenate([to_z, to_r, to_new], axis=2)
            by_gates[:, t, :3 * HIDDEN], by_gates[:, length - 1 - t, 3 * HIDDEN:] = gate
            through = here * z + to_again @ w["again"].transpose(0, 2, 1)
            back = through if on is None else through + back * ~on
        by_word = sum_by(rows.ravel(), by_gates.reshape(-1, 6 * HIDDEN), len(inputs))
        found["into"], found["bias"] = inputs.T @ by_word, by_word.sum(axis=0)
        by_input = by_word @ w["into"].T
        whole, grams, starts = spelled
        lengths = np.diff(starts, append=len(grams))
        found["words"] = sum_by(whole, by_input[:, :WORD_SIZE], BUCKETS)
        found["grams"] = sum_by(grams, np.repeat(by_input[:, WORD_SIZE:] / np.sqrt(lengths)[:, None], lengths, axis=0), BUCKETS)
        return found


def window_rows(lengths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For texts of ``lengths`` words laid end to end: the words of each window,
    which of them exist, and each text's first window."""
    starts, ends, first, at = [], [], [], 0
    for n in lengths:
        first.append(len(starts))
        own = window_starts(n)
        starts += [at + s for s in own]
        ends += [at + n] * len(own)
        at += n
    rows = np.array(starts, np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
    there = rows < np.array(ends, np.int32)[:, None]
    rows[~there] = 0
    return rows, there, np.array(first)


class Scorer:
    """Scores texts and remembers the gates of words it has met."""

    def __init__(self, network: Network):
        self.network = network
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.gates = np.empty((1024, 6 * HIDDEN), np.float32)

    def learn(self, words: list[str]) -> None:
        end = len(self.known) + len(words)
        if end > len(self.gates):
            grown = np.empty((max(end, 2 * len(self.gates)), 6 * HIDDEN), np.float32)
            grown[:len(self.known)] = self.gates[:len(self.known)]
            self.gates = grown
        self.gates[len(self.known):end] = self.network.gates(self.network.word_inputs(spellings(words)))
        self.known.update(zip(words, range(len(self.known), end)))

    def score(self, texts: list[str]) -> np.ndarray:
        """Logit of each text's most toxic window."""
        if len(self.known) > MEMORY:
            self.forget()
        cut = [split_words(t) or NO_WORDS for t in texts]
        if new := [w for w in dict.fromkeys(chain.from_iterable(cut)) if w not in self.known]:
            self.learn(new)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64)
        rows, there, first = window_rows(list(map(len, cut)))
        logits = np.concatenate([
            self.network.forward(self.gates[at[rows[i:i + 2048]]], there[i:i + 2048]) for i in range(0, len(rows), 2048)])
        return np.maximum.reduceat(logits, first)


def train(texts: list[str], toxic: np.ndarray, rounds: int = 10, steps: int = 60, batch: int = 128,
          seed: int = 1) -> Network:
    """A network from whole texts and their labels. Every other round all windows
    of all texts are scored, to choose those that stand for them."""
    network, r = Network(seed), np.random.default_rng(seed)
    number: dict[str, int] = {}
    cut = [np.array([number.setdefault(w, len(number)) for w in split_words(t) or NO_WORDS], np.int32) for t in texts]
    words = list(number)
    whole, grams, starts = spellings(words)
    ends = np.append(starts[1:], len(grams))

    def spelled_by(used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The spellings of some of the words."""
        lengths = ends[used] - starts[used]
        own = np.repeat(starts[used] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return whole[used], grams[own], np.cumsum(lengths) - lengths

    rows, there, first = window_rows(list(map(len, cut)))
    rows = np.concatenate(cut)[rows]
    first, worst = np.append(first, len(rows)), None
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.weights.items()}
    for turn in range(rounds):
        chosen = first[:-1] + (r.random(len(texts)) * np.diff(first)).astype(int)
        owners = np.arange(len(texts))
        if turn > 1:
            if turn % 2 == 0:
                logits = np.concatenate([
                    network.forward(network.gates(network.word_inputs(spelled_by(used)))[local.reshape(-1, WINDOW)], there[i:i + 2048])
                    for i in range(0, len(rows), 2048) for used, local in [np.unique(rows[i:i + 2048], return_inverse=True)]])
                worst = np.array([a + logits[a:b].argmax() for a, b in zip(first[:-1], first[1:])])
            clean = np.flatnonzero(toxic == 0)
            chosen, owners = np.concatenate([worst, chosen[clean]]), np.concatenate([owners, clean])
        for step in range(turn * steps + 1, (turn + 1) * steps + 1):
            part = r.integers(0, len(chosen), batch)
            used, local = np.unique(rows[chosen[part]], return_inverse=True)
            found = network.gradients(spelled_by(used), local.reshape(len(part), WINDOW), there[chosen[part]], toxic[owners[part]])
            rate = 0.01 * min(1, 2 - 2 * step / (rounds * steps + 1))
            for k, g in found.items():
                mean, square = moments[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                network.weights[k] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return network


def held_out(id_col: str) -> Column:
    """A quarter of the rows, by id, whose labels training never sees."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def training_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> tuple[list[str], np.ndarray]:
    """The whole texts of a bounded sample of labelled rows, and their labels."""
    known = labels.filter(~held_out(id_col)).select(F.col(id_col).alias("id"), "toxic")
    order = F.xxhash64("id")
    sample = known.filter("toxic = 1").orderBy(order).limit(TOXIC_TEXTS).unionByName(
        known.filter("toxic = 0").orderBy(order).limit(CLEAN_TEXTS))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").toArrow()
    rows = sorted(zip(texts["id"].to_pylist(), texts["text"].to_pylist(), texts["toxic"].to_pylist()), key=lambda row: (row[0], row[1] or ""))
    return [text or "" for _, text, _ in rows], np.array([toxic for *_, toxic in rows], np.float32)


def _scored(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> Callable[[Iterator[pa.RecordBatch]], Scored]:
    """What scores batches of ``docs`` in a task, by a network trained on ``labels``."""
    texts, toxic = training_texts(docs, labels, id_col, text_col)
    network = train(texts, toxic) if 0 < toxic.sum() < len(toxic) else None
    at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Scored:
        scorer = network and Scorer(network)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [t or "" for t in part.column(at).to_pylist()]
                yield part, sigmoid(scorer.score(texts).astype(np.float64)) if scorer else np.zeros(len(texts))

    return score


def score_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``toxic_score`` (0 to 1) and ``toxic_predicted`` (1 from
    ``threshold`` on), from a network trained on ``labels`` (``toxic`` 0 or 1).

    Null and empty texts, and others without words, count as one word of their
    own, in training too. Repeated rows get equal scores, an empty table gives
    an empty result, and columns that have the two new names are replaced.
    Without labels of both kinds nothing can be learned and every score is 0.
    """
    docs = docs.drop("toxic_score", "toxic_predicted")
    scored = _scored(docs, labels, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in scored(batches):
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                [*part.schema.names, "toxic_score", "toxic_predicted"])

    schema = docs.select("*", F.lit(0.0).alias("toxic_score"), F.lit(0).alias("toxic_predicted")).schema
    return docs.mapInArrow(run, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               threshold: float = 0.3) -> DataFrame:
    """``docs`` without the rows that :func:`score_texts` predicts toxic, all columns as they are."""
    scored = _scored(docs, labels, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in scored(batches):
            yield part.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)
